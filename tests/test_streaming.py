"""Tests that streaming output matches an uninterrupted run despite out-of-order data and pre-commit failures."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shirepulse.operators.audit import get_valid_snapshots
from shirepulse.operators.pages import explode_page_records
from shirepulse.operators.snapshots import listed_pages
from shirepulse.queries import inputs, streams
from shirepulse.sources.registry import Registry
from shirepulse.sources.tables import stream_table, table_path
from shirepulse.streaming.estimates import CurrentEstimates, SliceFigures
from shirepulse.streaming.ingest import SnapshotIngest
from shirepulse.streaming.monitors import LoadGaps, WeeklyQuality
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    MONDAY,
    make_arrow_table,
    manifest,
    page,
    record,
    settings,
    make_snapshot_files,
)
from tests.stops import stopped_before_writing


class Inbox:
    """A landing directory that simulates incremental file arrival for the standard source tables."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, str(folder)

    def add(self, table_name: str, rows) -> None:
        table_dir = Path(table_path(self.folder, table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def add_share(
        self, data_dir: str, table_name: str, batch_index: int, num_batches: int
    ) -> None:
        rows = pq.read_table(table_path(data_dir, table_name))
        self.add(
            table_name,
            rows.take(
                random.Random(5).sample(range(len(rows)), len(rows))[
                    batch_index::num_batches
                ]
            ),
        )

    def run(self, job, *source_tables: str) -> None:
        job.start(
            *(stream_table(self.spark, self.folder, name) for name in source_tables)
        ).awaitTermination()

    def replay(
        self,
        job_factory,
        data_dir: str,
        source_tables: list[str],
        failure_points: list[str],
    ) -> None:
        """Feed the sources in batches. For each batch after the first, fail before a table's commit and restart."""
        for batch_index, failure_point in enumerate([None, *failure_points]):
            for name in source_tables:
                self.add_share(data_dir, name, batch_index, len(failure_points) + 1)
            if failure_point:
                with stopped_before_writing(f"{failure_point}/_commits"):
                    self.run(job_factory(), *source_tables)
            self.run(job_factory(), *source_tables)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


RAW_JOBS = [
    (
        CurrentEstimates,
        [],
        ["current_estimates"] * 2,
        streams.STREAM_CURRENT_ESTIMATES_SQL,
    ),
    (SliceFigures, [], ["histogram", "slice_figures"], streams.STREAM_SLICE_KPIS_SQL),
    (WeeklyQuality, [], ["weekly_quality"] * 2, streams.STREAM_QUALITY_BY_WEEK_SQL),
    (
        LoadGaps,
        [streams.GAPS_AS_OF],
        ["periods", "alerts"],
        streams.STREAM_LOAD_GAPS_SQL,
    ),
]
parametrize_raw_jobs = pytest.mark.parametrize(
    ("kind", "options", "tables", "sql"),
    RAW_JOBS,
    ids=[job_class.__name__ for job_class, *_ in RAW_JOBS],
)


@parametrize_raw_jobs
def test_exactly_once_after_pre_commit_failure(
    spark, inbox, odd_dir, tmp_path, kind, options, tables, sql
):
    def create_job():
        return kind(spark, str(tmp_path / "job"), *options)

    inbox.replay(create_job, odd_dir, ["raw_estimates"], tables)
    assert_matches_sql(create_job().table.read(), sql, odd_dir)


@parametrize_raw_jobs
def test_replay_of_fully_written_batch_is_idempotent(
    spark, inbox, odd_dir, tmp_path, kind, options, tables, sql
):
    class FailAfterWriteJob(kind):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

    job_args = spark, str(tmp_path / "job"), *options
    for batch_index in range(2):
        inbox.add_share(odd_dir, "raw_estimates", batch_index, 2)
        with pytest.raises(Exception, match="stopped by the test"):
            inbox.run(FailAfterWriteJob(*job_args), "raw_estimates")
        inbox.run(kind(*job_args), "raw_estimates")
    assert_matches_sql(kind(*job_args).table.read(), sql, odd_dir)


def test_snapshots_are_ingested_once_regardless_of_file_order(
    spark, inbox, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("shirepulse.storage.table.MAX_FOLDERS", 3)
    archive = inputs.archive(spark, odd_dir)
    registry = inputs.registry(spark, odd_dir)

    def create_job():
        return SnapshotIngest(spark, str(tmp_path / "job"), registry)

    failure_points = ["raw_history", "admitted", "refused", "pending"]
    inbox.replay(
        create_job, odd_dir, ["snapshot_manifests", "snapshot_pages"], failure_points
    )
    assert_matches_sql(
        create_job().loaded_snapshots(), streams.STREAM_SNAPSHOT_INGEST_SQL, odd_dir
    )
    pages_df = archive.pages(
        listed_pages(registry.only_registered(get_valid_snapshots(archive)))
    )
    assert_same_rows(
        create_job().history.read(), explode_page_records(pages_df.drop("file_name"))
    )


@contextmanager
def unreadable(folder: Path) -> Iterator[None]:
    """Temporarily corrupt the existing Parquet files under `folder` so that any scan of them fails."""
    original_files = {path: path.read_bytes() for path in folder.rglob("*.parquet")}
    assert original_files
    for path in original_files:
        path.write_bytes(b"unreadable")
    yield
    for path, content in original_files.items():
        path.write_bytes(content)


def test_small_late_batches_do_not_scan_target_table(spark, inbox, tmp_path):
    job = CurrentEstimates(spark, str(tmp_path / "job"))
    inbox.add(
        "raw_estimates",
        make_arrow_table("raw_estimates", (record(str(n)) for n in range(1000))),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        inbox.run(job, "raw_estimates")
    for n in range(34):
        rows = [
            record(
                str(n), "99", _loaded_at=MONDAY + timedelta(days=-100 if n % 2 else 1)
            )
        ]
        inbox.add("raw_estimates", make_arrow_table("raw_estimates", rows))
    with unreadable(tmp_path / "job"):
        query = job.start(
            stream_table(spark, inbox.folder, "raw_estimates", files_per_batch=1)
        )
        query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [1] * 34
    expected = [
        (str(n), 99.0 if n in range(0, 34, 2) else 10.0, 1 + (n < 34))
        for n in range(1000)
    ]
    assert_same_rows(
        job.table.read().select("locationid", "data_value", "rows_seen"), expected
    )


def test_slice_statistics_update_state_only_for_counties_in_batch(
    spark, inbox, tmp_path
):
    job = SliceFigures(spark, str(tmp_path / "job"))
    inbox.add(
        "raw_estimates",
        make_arrow_table("raw_estimates", (record(str(n)) for n in range(100))),
    )
    inbox.run(job, "raw_estimates")
    inbox.add("raw_estimates", make_arrow_table("raw_estimates", [record("7", "NaN")]))
    query = job.start(stream_table(spark, inbox.folder, "raw_estimates"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert_same_rows(
        job.table.read().select("counties", "with_data", "mean_pct"), [(100, 99, 10.0)]
    )


def test_invalid_snapshots_are_rejected_and_pending_pages_are_not_rescanned(
    spark, inbox, tmp_path
):
    def ingest_files(*files: dict) -> None:
        inbox.add(
            "snapshot_pages",
            make_arrow_table("snapshot_pages", (f for f in files if "file_name" in f)),
        )
        inbox.add(
            "snapshot_manifests",
            make_arrow_table(
                "snapshot_manifests", (f for f in files if "file_name" not in f)
            ),
        )
        inbox.run(job, "snapshot_manifests", "snapshot_pages")

    def get_pending_snapshots():
        return job.unloaded_snapshots().filter("NOT is_final").drop("stamp", "is_final")

    first_page = {
        **page("slow", 1, 0, [record("waited")]),
        "arrived_at": MONDAY - timedelta(days=3),
    }
    dataset_ids = ["torn", "short", "garbled", "slow", "quick"]
    job = SnapshotIngest(
        spark,
        str(tmp_path / "job"),
        Registry.of(spark, {name: name for name in dataset_ids}),
    )
    ingest_files(
        *(page("torn", 1, 0, "[{"), manifest("torn", 1, 1, [0, 1])),
        *(page("short", 1, 0, []), manifest("short", 1, 1, [0])),
        *(
            manifest("garbled", 1, "many", []),
            first_page,
            *make_snapshot_files("stray", 1),
        ),
    )
    with unreadable(tmp_path / "job" / "waiting"):
        ingest_files(
            page("torn", 1, 1, [record()]),
            *make_snapshot_files("quick", 1, record("at once")),
        )
    assert_same_rows(job.pending.read().select("dataset_id"), [("slow",)])
    assert_same_rows(
        get_pending_snapshots(),
        [("slow", "no_manifest", None, first_page["arrived_at"])],
    )
    ingest_files(manifest("slow", 1, 1, [0, 1]))
    assert_same_rows(
        get_pending_snapshots(), [("slow", "missing_page", 1, first_page["arrived_at"])]
    )
    ingest_files(page("slow", 1, 1, []))
    assert_same_rows(
        job.unloaded_snapshots().filter("is_final").select("dataset_id", "status"),
        [
            ("torn", "bad_page"),
            ("short", "wrong_total"),
            ("garbled", "bad_manifest"),
            ("stray", "unknown_dataset"),
        ],
    )
    assert_same_rows(
        job.history.read().select("locationid"), [("waited",), ("at once",)]
    )
    assert job.pending.read().isEmpty() and len(job.vacated_folders()) == 4


def test_revision_lowers_maximum_and_late_row_is_ignored(spark, inbox, tmp_path):
    job = SliceFigures(spark, str(tmp_path / "job"))
    for day, value, expected_max in [
        (10, "50", 50.0),
        (20, "5", 10.0),
        (15, "90", 10.0),
    ]:
        rows = [
            record("1", value, _loaded_at=MONDAY.replace(day=day)),
            record("2", "10"),
        ]
        inbox.add("raw_estimates", make_arrow_table("raw_estimates", rows))
        inbox.run(job, "raw_estimates")
        assert_same_rows(
            job.table.read().select("counties", "max_pct"), [(2, expected_max)]
        )


def test_late_rows_split_gaps_and_clear_alerts(spark, inbox, tmp_path):
    job = LoadGaps(spark, str(tmp_path / "job"), as_of=MONDAY.replace(day=21))
    for days, expected_statuses in [([1, 21], ["error"]), ([9], ["warn"]), ([17], [])]:
        rows = [record(_loaded_at=MONDAY.replace(day=day)) for day in days]
        inbox.add("raw_estimates", make_arrow_table("raw_estimates", rows))
        inbox.run(job, "raw_estimates")
        assert [row.status for row in job.table.read().collect()] == expected_statuses

    job.as_of = MONDAY.replace(day=31)
    job.refresh_alerts()
    assert_same_rows(job.table.read().select("gap_end", "status"), [(None, "warn")])
