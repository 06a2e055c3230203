"""Tests for selecting, publishing and loading snapshots from an on-disk landing area."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shirepulse.errors import SnapshotError, UnknownDatasetError
from shirepulse.operators import audit, boundaries, snapshots
from shirepulse.plans.load import (
    load_declared,
    load_inferred,
    quarantine_rejects,
    reload_changed,
)
from shirepulse.plans.publish import publish_snapshots
from shirepulse.queries import ingest, inputs
from shirepulse.schema import BUSINESS_COLUMNS
from shirepulse.sources import landing
from shirepulse.sources.landing import FolderArea
from shirepulse.sources.registry import Registry
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.warehouse import RAW
from tests.compare import assert_same_rows
from tests.rows import archive, manifest, page, record, make_snapshot_files, stamp
from tests.stops import stopped_before_writing


@pytest.fixture(scope="module")
def area(spark, tmp_path_factory) -> FolderArea:
    """``good`` has two committed snapshots and an incomplete one. ``torn`` has corrupt pages and a missing page."""
    files = [
        *(page("good", 1, 0, [record("old")]), manifest("good", 1, 1, [0])),
        page(
            "good",
            2,
            0,
            [{"locationid": "a", "geolocation": {"coordinates": [1.5, 2]}, "Year": 1}],
        ),
        *(
            page("good", 2, 1, [{"locationid": "b", "year": 2023, ":@zone": "7"}]),
            manifest("good", 2, 2, [0, 1]),
        ),
        page("good", 3, 0, [record("crashed")]),
        *(
            page("torn", 1, 0, [record("c"), 5]),
            page("torn", 1, 1, "[{"),
            manifest("torn", 1, 9, [0, 1, 2]),
        ),
        *(page("stray", 1, 0, [record("d")]), manifest("stray", 1, 1, [0])),
    ]
    return archive(spark, *files).unpack(str(tmp_path_factory.mktemp("landing area")))


@pytest.fixture(scope="module")
def registry(spark) -> Registry:
    return Registry.of(spark, {"Good": "good", "Torn": "torn", "Never": "never"})


def old_manifest_path(area: FolderArea) -> str:
    return f"{area.root}/good/{stamp(1)}/manifest.json"


def collect_loaded_ids(warehouse) -> list[str]:
    return sorted(
        row.locationid
        for row in warehouse.spark.table(warehouse.sql_name(RAW)).collect()
    )


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_unpacked_landing_area_matches_archive(spark, odd_dir):
    packed = inputs.archive(spark, odd_dir)
    unpacked = inputs.unpack_landing_area(spark, odd_dir)
    assert_same_rows(unpacked.manifests(), packed.manifests())
    assert_same_rows(unpacked.pages(), packed.pages())
    assert_same_rows(
        unpacked.narrow("pause", stamp(3)).page_files(),
        packed.narrow("pause", stamp(3)).page_files(),
    )


def test_unpack_uses_small_batches_and_restores_conf(spark, tmp_path, monkeypatch):
    conf_keys = [
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxBytesPerBatch",
    ]
    original_conf = list(map(spark.conf.get, conf_keys))
    observed_confs = set()
    expand_rows = landing.expand_rows

    def spy_expand_rows(*args):
        observed_confs.add(tuple(map(spark.conf.get, conf_keys)))
        return expand_rows(*args)

    monkeypatch.setattr(landing, "expand_rows", spy_expand_rows)
    archive(spark, *make_snapshot_files("good", 1, record())).unpack(str(tmp_path))
    assert (observed_confs, len(read_files(tmp_path))) == ({("16", "2097152")}, 2)
    assert list(map(spark.conf.get, conf_keys)) == original_conf


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a file or folder name"):
        archive(spark, page("..", 1, 0, [])).unpack(str(tmp_path / "area"))
    assert not read_files(tmp_path)


def test_audit_flags_non_utf8_page_as_bad(spark, tmp_path):
    area = archive(spark, manifest("good", 1, 1, [0])).unpack(str(tmp_path))
    (tmp_path / "good" / stamp(1) / "page_0000.json").write_bytes(
        '[{"locationname": "Peña"}]'.encode("latin-1")
    )
    assert audit.audit_landing_area(area).first().status == "bad_page"


def test_pinned_manifest_overrides_latest_snapshot(spark, area, registry):
    def select_snapshots(*pinned):
        status_df = snapshots.get_dataset_status(area, registry, *pinned)
        return status_df.filter("status = 'ok'").select(
            "dataset_id", "stamp", "newer_unfinished"
        )

    assert_same_rows(select_snapshots(), [("good", stamp(2), 1), ("torn", stamp(1), 0)])
    pinned = FolderArea.of_manifest(spark, old_manifest_path(area))
    assert_same_rows(
        select_snapshots(pinned), [("good", stamp(1), 2), ("torn", stamp(1), 0)]
    )
    with pytest.raises(SnapshotError, match="no well-formed manifest"):
        select_snapshots(area.narrow("good", stamp(3)))


def test_publish_reports_rejected_datasets_and_is_idempotent(area, registry, tmp_path):
    result = publish_snapshots(area, registry, str(tmp_path))
    initial_files = read_files(tmp_path)
    assert sorted(initial_files) == [
        f"raw/good/{stamp(2)}/{name}.json"
        for name in ["manifest", "page_0000", "page_0001"]
    ]
    assert_same_rows(result.published.select("stage_path"), [(f"good/{stamp(2)}",)])
    assert_same_rows(
        result.refused.drop("stamp"),
        [
            ("torn", "missing_page"),
            ("never", "no_snapshot"),
            ("stray", "unknown_dataset"),
        ],
    )
    assert publish_snapshots(area, registry, str(tmp_path)).files_copied == 3
    assert read_files(tmp_path) == initial_files


def test_manifest_is_not_published_if_page_copy_fails(area, registry, tmp_path):
    folder = tmp_path / "raw" / "good" / stamp(1)
    (folder / "page_0000.json" / "in the way").mkdir(parents=True)
    with pytest.raises(PySparkException):
        publish_snapshots(
            area, registry, str(tmp_path), "Good", old_manifest_path(area)
        )
    assert not (folder / "manifest.json").exists()


def test_inferred_load_preserves_all_keys_and_overwrites_table(
    area, registry, warehouse
):
    assert (
        load_inferred(
            area, registry, warehouse, "Good", old_manifest_path(area)
        ).row_count
        == 1
    )
    assert collect_loaded_ids(warehouse) == ["old"]

    result = load_inferred(area, registry, warehouse)
    assert (result.row_count, collect_loaded_ids(warehouse)) == (2, ["a", "b"])
    assert result.rows.columns == [
        "dataset_id",
        "stamp",
        ":@zone",
        "Year_",
        "geolocation",
        "locationid",
        "year",
        "_loaded_at",
    ]
    first, second = result.rows.orderBy("locationid").collect()
    assert (first.geolocation, first.Year_, first.year) == (
        (None, [1.5, 2.0]),
        "1",
        None,
    )
    assert (second.geolocation, second.year, second[":@zone"]) == (None, "2023", "7")
    assert_same_rows(
        result.refused.drop("stamp"),
        [("torn", "bad_page"), ("never", "no_snapshot"), ("stray", "unknown_dataset")],
    )


def test_nested_value_unsupported_by_variant_falls_back_to_string(
    spark, registry, warehouse
):
    nested = '{"h":{"c":1,"c":2},"locationid":"inner"}'
    area = archive(
        spark,
        page("good", 1, 0, f'[{{"a.`b": {nested}, "locationid": "x"}}]'),
        manifest("good", 1, 1, [0]),
    )
    row = load_inferred(area, registry, warehouse).rows.first()
    assert (row.locationid, row["a.`b"].toPython()) == ("x", nested)


def test_inferred_load_preserves_all_null_columns_and_json_like_strings(
    spark, tables, warehouse
):
    notes = ["[1.50,  2]", '{"a": 1}', ' "quoted" ']
    files = [
        *make_snapshot_files(
            "plain", 1, *({"release_note": note, "never": None} for note in notes)
        ),
        *make_snapshot_files(
            "nested", 1, {"release_note": {"a": [1]}}, {"release_note": 7.25}
        ),
    ]
    data_dir = tables(files=files)
    loaded_df = ingest.load_raw_inferred(spark, data_dir)
    assert_same_rows(
        loaded_df.select("release_note"), zip([*notes, '{"a":[1]}', "7.25"])
    )
    assert (
        "never"
        in load_inferred(
            archive(spark, *files), inputs.registry(spark, data_dir), warehouse
        ).rows.columns
    )


def test_inferred_load_supports_wide_schemas(spark, registry, warehouse):
    wide_record = {f"key_{n}": str(n) for n in range(2001)}
    row = load_inferred(
        archive(spark, *make_snapshot_files("good", 1, wide_record)),
        registry,
        warehouse,
    ).rows.first()
    assert wide_record.items() <= row.asDict().items()


def test_geolocation_is_loaded_as_struct_without_data_loss(spark, registry, warehouse):
    def load_centres(*centres):
        records = [
            record(str(n), geolocation=centre) for n, centre in enumerate(centres)
        ]
        return load_inferred(
            archive(spark, *make_snapshot_files("good", 1, *records)),
            registry,
            warehouse,
        ).rows

    rows = load_centres({"type": "Point", "coordinates": [-90.125, 40]}, None)
    assert_same_rows(boundaries.extract_reported_centres(rows), [("0", -90.125, 40.0)])
    assert "geolocation_" not in rows.columns
    malformed_centres = [
        {"type": 5, "coordinates": ["1", 2], "street": "High"},
        "nowhere",
    ]
    rows = load_centres(*malformed_centres).orderBy("locationid").collect()
    assert [row.geolocation for row in rows] == [(None, [None, 2.0]), (None, None)]
    assert [row.geolocation_.toPython() for row in rows] == malformed_centres


def test_publish_uses_custom_prefix(area, registry, tmp_path):
    publish_snapshots(area, registry, str(tmp_path), "Good", prefix="archive/v2/")
    assert f"archive/v2/good/{stamp(2)}/manifest.json" in read_files(tmp_path)


def test_reload_rewrites_only_datasets_with_a_newer_snapshot(spark, tmp_path):
    names = ["same", "newer", "torn", "emptied"]
    files = [
        file
        for name in names
        for file in make_snapshot_files(name, 1, record(f"old {name}"))
    ]
    files += [
        *make_snapshot_files("newer", 2, record("new", extra="key")),
        *make_snapshot_files("torn", 2, 5),
        *make_snapshot_files("emptied", 2),
    ]
    table = MultipartTable(spark, str(tmp_path))
    reload_args = (
        archive(spark, *files),
        Registry.of(spark, {name: name for name in names}),
        table,
    )
    reload_changed(*reload_args, before=datetime(2025, 2, 10, 2))
    initial_folders = table.folders()
    with stopped_before_writing("_commits"):
        reload_changed(*reload_args)
    with pytest.raises(UnknownDatasetError):
        reload_changed(*reload_args, ["newer", "stray"])
    assert table.folders() == initial_folders

    for reloaded in (True, False):
        result = reload_changed(*reload_args)
        unchanged = [(name, stamp(1), False, 1) for name in ("same", "torn")]
        assert_same_rows(
            result.datasets,
            [
                *unchanged,
                ("newer", stamp(2), reloaded, 1),
                ("emptied", stamp(2), reloaded, 0),
            ],
        )
        assert_same_rows(result.refused, [("torn", stamp(2), "bad_page")])
    assert [table.folders()[name] == initial_folders[name] for name in names[:3]] == [
        True,
        False,
        True,
    ]
    stored_df = table.read().select("locationid", "extra")
    assert_same_rows(
        stored_df, [("old same", None), ("old torn", None), ("new", "key")]
    )


def test_declared_load_uses_stage_path_and_overwrites_rows(area, registry, warehouse):
    loaded_at = datetime(2025, 3, 9, 2, 30)
    result = load_declared(
        area, registry, warehouse, "Good", f"good/{stamp(1)}//", loaded_at
    )
    assert result.rows.columns == [
        "dataset_id",
        "stamp",
        *BUSINESS_COLUMNS,
        "_loaded_at",
    ]
    assert_same_rows(
        result.rows.select("locationid", "_loaded_at"), [("old", loaded_at)]
    )
    for _ in range(2):
        assert load_declared(area, registry, warehouse).row_count == 3
    assert collect_loaded_ids(warehouse) == ["a", "b", "c"]


def test_rejected_load_leaves_table_unchanged(area, registry, warehouse):
    load_declared(area, registry, warehouse, "Good")
    error_cases = [
        (load_inferred, ["stray"], UnknownDatasetError, "No dataset"),
        (load_declared, ["stray"], UnknownDatasetError, "No dataset"),
        (load_declared, [""], UnknownDatasetError, "No dataset"),
        (load_inferred, ["Never"], SnapshotError, "no_snapshot"),
        (load_inferred, ["Torn"], SnapshotError, "bad_page"),
        (
            load_inferred,
            ["Torn", old_manifest_path(area)],
            SnapshotError,
            "not a snapshot of",
        ),
        (load_declared, ["Good", f"good/{stamp(3)}"], SnapshotError, "no_snapshot"),
        (load_declared, [None, f"good/{stamp(1)}"], ValueError, "Name the dataset"),
    ]
    for load, args, error, message in error_cases:
        with pytest.raises(error, match=message):
            load(area, registry, warehouse, *args)
    assert collect_loaded_ids(warehouse) == ["a", "b"]


def test_quarantine_rejects_is_idempotent(spark, area, registry):
    quarantine = inputs.new_table(spark, "rejects")
    quarantine_rejects(area, registry, quarantine, "Torn")
    assert_same_rows(
        quarantine_rejects(area, registry, quarantine).drop("dataset_id", "stamp"),
        [
            ("page_0000.json", 1, "not_object", "5"),
            ("page_0001.json", -1, "bad_page", "[{"),
            ("page_0002.json", -1, "missing_page", None),
        ],
    )
