"""Tests for paginated extraction into the landing area."""

import io
import json
import urllib.parse
import urllib.request
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from shirepulse.errors import SnapshotError, UnknownDatasetError
from shirepulse.frames import create_literal_df
from shirepulse.plans.extract import SourceConfig, extract_snapshot
from shirepulse.sources.portal import DumpPortal, HttpPortal
from shirepulse.sources.registry import Registry
from tests.portals import FakePortal
from tests.rows import LARGE_DATA_CONF, settings

RUN_TIME = datetime(2025, 4, 7, 6)


@dataclass
class Extractor:
    spark: object
    root: Path

    @property
    def folder(self) -> Path:
        return self.root / "id-1" / "20250407T060000Z"

    def run(self, portal, dataset="shires", run_time=RUN_TIME, **options):
        source = SourceConfig(portal, page_size=3, **options)
        registry = Registry.of(self.spark, {"shires": "id-1"})
        return extract_snapshot(
            self.spark, source, registry, dataset, str(self.root), run_time
        )

    def pages(self) -> list[list]:
        page_names = json.loads((self.folder / "manifest.json").read_text())["pages"]
        assert sorted(path.name for path in self.folder.iterdir()) == [
            "manifest.json",
            *page_names,
        ]
        return [json.loads((self.folder / name).read_bytes()) for name in page_names]


@pytest.fixture
def extractor(spark, tmp_path) -> Extractor:
    return Extractor(spark, tmp_path / "landing")


def make_numbered_records(count: int) -> list[str]:
    return [json.dumps({"n": n}) for n in range(count)]


@pytest.mark.parametrize("count", [0, 1, 3, 4, 6, 20, 21, 47])
def test_extracts_each_record_exactly_once_in_order(extractor, count):
    snapshot = extractor.run(FakePortal(make_numbered_records(count)))
    assert extractor.pages() == [
        [{"n": n} for n in range(count)[start : start + 3]]
        for start in range(0, count, 3)
    ]
    assert snapshot.total_records == count


def test_manifest_describes_the_snapshot(extractor):
    extractor.run(FakePortal(make_numbered_records(4)))
    assert json.loads((extractor.folder / "manifest.json").read_text()) == {
        "dataset_id": "id-1",
        "extract_timestamp": "20250407T060000Z",
        "total_records": 4,
        "pages": ["page_0000.json", "page_0001.json"],
    }


def test_pages_preserve_raw_json_but_unescape_non_ascii(extractor):
    preserved = [json.dumps(text) for text in ["\\" + "u00f1", "\0", chr(0xD83D)]] + [
        "1.10",
        "1e400",
    ]
    extractor.run(FakePortal([f"[{', '.join([json.dumps('ñ😀'), *preserved])}]"]))
    page_text = (extractor.folder / "page_0000.json").read_bytes().decode()
    assert page_text == f'[["ñ😀", {", ".join(preserved)}]]'


def test_unknown_dataset_raises(extractor):
    with pytest.raises(UnknownDatasetError):
        extractor.run(FakePortal(make_numbered_records(1)), dataset="boroughs")
    assert not extractor.root.exists()


def test_failed_request_closes_connections_and_rerun_succeeds(extractor, tmp_path):
    log_path = tmp_path / "log"
    with pytest.raises(PySparkException, match="request failed"):
        extractor.run(
            FakePortal(make_numbered_records(10), failing_offset=6, log=str(log_path)),
            connections=1,
        )
    assert not (extractor.folder / "manifest.json").exists()
    # One connection probes for the end of the dataset, and each of the two task attempts opens its own.
    assert log_path.read_text().split() == ["open", "close"] * 3

    extractor.run(FakePortal(make_numbered_records(10)))
    assert sum(extractor.pages(), []) == [{"n": n} for n in range(10)]


def test_task_retry_does_not_duplicate_records(extractor):
    snapshot = extractor.run(
        FakePortal(make_numbered_records(10), failing_offset=6, failing_attempts=1),
        connections=1,
    )
    assert (snapshot.total_records, sum(extractor.pages(), [])) == (
        10,
        [{"n": n} for n in range(10)],
    )


def test_committed_snapshots_are_immutable(extractor):
    extractor.run(FakePortal(make_numbered_records(4)))
    assert extractor.run(FakePortal(make_numbered_records(9))).total_records == 4
    assert (
        extractor.run(
            FakePortal(make_numbered_records(9)), run_time=datetime(2025, 4, 14)
        ).total_records
        == 9
    )
    assert list(map(len, extractor.pages())) == [3, 1]


def test_stale_pages_from_larger_extract_are_not_committed(extractor):
    with pytest.raises(PySparkException):
        extractor.run(
            FakePortal(make_numbered_records(10), failing_offset=9), connections=1
        )
    with pytest.raises(SnapshotError, match="later run time"):
        extractor.run(FakePortal(make_numbered_records(2)))


def test_dataset_that_grows_during_extract_is_fully_read(extractor):
    assert (
        extractor.run(
            FakePortal(
                make_numbered_records(4), later_records=make_numbered_records(10)
            )
        ).total_records
        == 10
    )
    assert list(map(len, extractor.pages())) == [3, 3, 3, 1]


def test_dataset_that_shrinks_during_extract_is_not_committed(extractor):
    with pytest.raises(SnapshotError, match="changed"):
        extractor.run(
            FakePortal(
                make_numbered_records(10), later_records=make_numbered_records(4)
            )
        )
    assert not (extractor.folder / "manifest.json").exists()


def test_dump_serves_any_range_in_id_order(spark, tmp_path):
    records_df = create_literal_df(
        spark,
        [(n * 7 % 50 * 3, str(n * 7 % 50)) for n in range(50)],
        "row_id bigint, payload string",
    )
    with settings(spark, LARGE_DATA_CONF):
        portal = DumpPortal.from_records(
            records_df, "id-1", str(tmp_path), records_per_file=4
        )
    with closing(portal.connect(None, 60)) as connection:
        for limit, offset in [
            (50, 0),
            (1, 49),
            (9, 3),
            (10, 45),
            (5, 50),
            (5, 900),
            (1, 0),
        ]:
            assert (
                json.loads(connection.get("id-1", limit, offset))
                == list(range(50))[offset : offset + limit]
            )


def test_large_dump_is_sorted_with_bounded_rows_per_task(spark, tmp_path):
    records_df = spark.range(4000).selectExpr(
        "id * 7 % 4000 AS row_id", "string(id * 7 % 4000) AS payload"
    )
    portal = DumpPortal.from_records(
        records_df, "id-1", str(tmp_path), records_per_file=100
    )
    dump_df = spark.read.parquet(str(tmp_path / "id-1"))
    task_counts_df = dump_df.groupBy(F.split("_metadata.file_name", "-")[1]).count()
    assert max(row["count"] for row in task_counts_df.collect()) <= 200
    with closing(portal.connect(None, 60)) as connection:
        assert json.loads(connection.get("id-1", 5000, 0)) == list(range(4000))


# The token and URL are dummy test values.
@pytest.mark.parametrize("token", [None, "made-up-token"])
def test_http_requests_include_order_token_and_timeout(monkeypatch, token):
    opener = Mock(**{"open.return_value": io.BytesIO('["ñ"]'.encode())})
    monkeypatch.setattr(urllib.request, "build_opener", lambda: opener)
    source = SourceConfig(HttpPortal("https://portal.example/"), token)
    with source.connect() as connection:
        assert connection.get("id-1", 1000, 2000) == '["ñ"]'

    (request,), kwargs = opener.open.call_args
    url, _, query = request.full_url.partition("?")
    assert url == "https://portal.example/resource/id-1.json"
    assert dict(urllib.parse.parse_qsl(query)) == {
        "$order": ":id",
        "$limit": "1000",
        "$offset": "2000",
    }
    assert (request.get_header("X-app-token"), kwargs) == (token, {"timeout": 60})
    assert "made-up-token" not in repr(source)
    opener.close.assert_called_once()
