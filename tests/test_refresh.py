"""Tests for builds, full refreshes and merges: publishing, quality gating and crash recovery."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shirepulse.errors import SnapshotError
from shirepulse.operators import models
from shirepulse.operators.models import stage
from shirepulse.plans import merge
from shirepulse.plans.backfill import backfill
from shirepulse.plans.build import build_models
from shirepulse.plans.extract import SourceConfig
from shirepulse.plans.refresh import refresh_local, refresh_published
from shirepulse.queries import inputs
from shirepulse.sources.registry import Registry
from shirepulse.storage import files
from shirepulse.storage.warehouse import LONG_MEASURES, MART, RAW, STAGING
from tests.compare import assert_same_rows
from tests.portals import FakePortal
from tests.rows import (
    LARGE_DATA_CONF,
    archive,
    manifest,
    page,
    make_raw_df,
    record,
    settings,
    make_snapshot_files,
    stamp,
)
from tests.stops import stopped_before_writing

CLEAN_RECORDS = [
    record("1"),
    record("2"),
    record("2", datavaluetypeid="CrdPrv"),
    record("59", stateabbr="US"),
]
DUPLICATE_RECORDS = [record("3"), record("3")]


def collect_mart_ids(warehouse) -> list[str]:
    """Return the mart's sorted county IDs, asserting that the long view and approved raw rows have the same IDs."""
    layer_dfs = [
        warehouse.spark.table(warehouse.sql_name(relation))
        for relation in (MART, LONG_MEASURES)
    ]
    mart_ids, *other_ids = (
        [row.locationid for row in df.collect()]
        for df in [*layer_dfs, stage(warehouse.approved_raw())]
    )
    assert all(set(ids) == set(mart_ids) for ids in other_ids)
    return sorted(mart_ids)


@pytest.fixture
def refresh(spark, tmp_path, warehouse, catalog):
    def run_refresh(job, records, day):
        source = SourceConfig(FakePortal(list(map(json.dumps, records))), page_size=3)
        folders = ["landing", "shared"] if job is refresh_published else ["landing"]
        registry = Registry.of(spark, {"shires": "id-1"})
        roots = (str(tmp_path / name) for name in folders)
        return job(
            source,
            registry,
            "shires",
            *roots,
            warehouse,
            catalog,
            datetime(2025, 4, day),
        )

    return run_refresh


def test_published_layers_match_operator_output(spark, odd_dir, warehouse, catalog):
    warehouse.publish_table(RAW, inputs.raw(spark, odd_dir))
    with settings(spark, LARGE_DATA_CONF):
        build = build_models(warehouse, catalog, "warn")
    assert len(build.checks.outcomes) == 13
    staged_df = inputs.staged(spark, odd_dir)
    expected = {
        STAGING: staged_df,
        LONG_MEASURES: models.long_measures(staged_df),
        MART: models.build_county_mart(staged_df, catalog),
    }
    for relation, expected_df in expected.items():
        assert_same_rows(spark.table(warehouse.sql_name(relation)), expected_df)
    entries = [
        spark.catalog.getTable(warehouse.sql_name(relation)) for relation in expected
    ]
    assert [entry.tableType for entry in entries] == ["VIEW", "VIEW", "EXTERNAL"]
    assert len({entry.database for entry in entries}) == 3

    _, mart_dir = files.locate(*warehouse.table(MART).folders())
    sort_keys = [
        (row["stateabbr"], row["locationname"] is None, row["locationname"] or "")
        for row in pq.read_table(mart_dir).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_strict_build_keeps_previous_long_view_and_mart_when_staging_fails(
    spark, warehouse, catalog
):
    def run_build(records, mode):
        warehouse.publish_table(RAW, make_raw_df(spark, records))
        return [
            layer.status for layer in build_models(warehouse, catalog, mode).layers
        ], collect_mart_ids(warehouse)

    assert run_build(CLEAN_RECORDS, "strict") == (["ok", "ok", "ok"], ["1", "2"])
    assert run_build(DUPLICATE_RECORDS, "strict") == (
        ["failed", "skipped", "skipped"],
        ["1", "2"],
    )
    assert run_build(DUPLICATE_RECORDS, "warn") == (["failed", "ok", "ok"], ["3"])
    assert run_build([record("4", locationname=None)], "strict") == (
        ["ok", "ok", "failed"],
        ["4"],
    )


def test_local_refresh_replaces_the_mart_only_if_staging_passes(refresh, warehouse):
    assert refresh(refresh_local, CLEAN_RECORDS, 1).published
    failed_run = refresh(refresh_local, DUPLICATE_RECORDS, 2)
    assert (failed_run.published, len(failed_run.checks.outcomes)) == (False, 13)
    assert_same_rows(failed_run.mart.select("locationid"), [("3",)])
    with pytest.raises(SnapshotError, match="bad_page"):
        refresh(refresh_local, [record("5"), 17], 3)
    assert collect_mart_ids(warehouse) == ["1", "2"]


def test_published_refresh_recovers_from_crash_at_each_step(refresh, warehouse):
    for commit_path in [
        "manifest.json",
        "raw/estimates/_commits",
        "county_health/_commits",
    ]:
        with stopped_before_writing(commit_path):
            refresh(refresh_published, [*CLEAN_RECORDS, 17], 1)
    steps = refresh(refresh_published, [*CLEAN_RECORDS, 17], 1).steps
    assert [step[1:] for step in steps] == [
        ("ok", count) for count in [5, 3, 4, 3, 0, 2, 2, 0]
    ]

    steps = refresh(refresh_published, DUPLICATE_RECORDS, 2).steps
    assert [step.status for step in steps] == ["ok"] * 4 + ["failed"] + ["skipped"] * 3
    assert collect_mart_ids(warehouse) == ["1", "2"]


def test_mart_update_is_crash_safe_and_idempotent(spark, warehouse, catalog):
    initial = [
        record("1", "10"),
        record("2", "20"),
        record("3", datavaluetypeid="CrdPrv", locationname="Early"),
    ]
    updates = [
        record("1", "5"),
        record("2", year="2022", totalpopulation="2000"),
        record("3", "30"),
    ]
    merge.initialize_mart(make_raw_df(spark, initial), warehouse, catalog)
    mart_table = warehouse.parted_table(merge.INCREMENTAL_MART)
    with stopped_before_writing("county_health_by_state/_commits"):
        merge.update_mart(make_raw_df(spark, updates), warehouse, catalog)
    assert_same_rows(
        mart_table.read(),
        models.build_county_mart(stage(make_raw_df(spark, initial)), catalog),
    )

    changes_df = merge.update_mart(make_raw_df(spark, updates), warehouse, catalog)
    assert_same_rows(
        changes_df.select(
            "locationname", "year", "totalpopulation", "diabetes_pct", "outcome"
        ),
        [
            ("Shire 2", 2023, 2000, 20.0, "updated"),
            ("Shire 2", 2022, 2000, 10.0, "inserted"),
            ("Shire 3", 2023, 1000, 30.0, "inserted"),
            ("Early", 2023, 1000, 30.0, "inserted"),
        ],
    )
    assert merge.update_mart(make_raw_df(spark, updates), warehouse, catalog).isEmpty()
    assert_same_rows(
        mart_table.read(),
        models.build_county_mart(stage(make_raw_df(spark, initial + updates)), catalog),
    )


def test_county_update_rewrites_only_its_state_partition(spark, warehouse, catalog):
    merge.initialize_mart(
        make_raw_df(spark, map(record, ["01001", "01002", "02001", "03001"])),
        warehouse,
        catalog,
    )
    partitioned_tables = [
        warehouse.parted_table(relation)
        for relation in (merge.INCREMENTAL_MART, merge.COUNTY_DIM)
    ]
    folders_before = [table.folders() for table in partitioned_tables]
    merge.update_mart(make_raw_df(spark, [record("01002", "20")]), warehouse, catalog)
    for table, folders in zip(partitioned_tables, folders_before, strict=True):
        assert [
            state
            for state, folder in table.folders().items()
            if folder != folders[state]
        ] == ["01"]
    actual_df = partitioned_tables[0].read().select("locationid", "diabetes_pct")
    assert_same_rows(
        actual_df, [("01001", 10.0), ("01002", 20.0), ("02001", 10.0), ("03001", 10.0)]
    )


def test_backfill_serves_latest_valid_snapshot_per_dataset(spark, catalog, tmp_path):
    def run_backfill(dir_name: str, *files: dict):
        area = archive(spark, *files).unpack(str(tmp_path / dir_name))
        return backfill(area, registry, catalog, str(tmp_path / "target"), "archive/v2")

    registry = Registry.of(spark, {name: name for name in "abcd"})
    files = [
        *make_snapshot_files("a", 1, record("1")),
        *make_snapshot_files(
            "a",
            2,
            record("1", "5"),
            record("1", "7", measureid="COPD"),
            record("59", stateabbr="US"),
        ),
        *make_snapshot_files(
            "a", 3, *DUPLICATE_RECORDS, record("4", "101", category="Other")
        ),
        *(page("a", 4, 0, [record("1")]), manifest("a", 4, 2, [0])),
        *make_snapshot_files("b", 1, record("1", "30", locationname="Another name")),
        *make_snapshot_files("b", 2, record("1", year="soon")),
        *make_snapshot_files("c", 1),
        *make_snapshot_files("stray", 1, record("1")),
    ]
    with stopped_before_writing("marts/_commits"):
        run_backfill("landing", *files)
    result = run_backfill("landing", *files)
    expected = [
        ("a", 1, 1, 0, "superseded", None, None),
        ("a", 2, 3, 0, "served", 1, 12.0),
        ("a", 3, 3, 3, "held_back", None, None),
        ("b", 1, 1, 0, "served", 1, 30.0),
        ("b", 2, 1, None, "held_back", None, None),
        ("c", 1, 0, 0, "served", 0, 0.0),
    ]
    keys = [
        f"archive/v2/{name}/{stamp(week)}/manifest.json" for name, week, *_ in expected
    ]
    assert_same_rows(
        result.snapshots,
        [
            (name, stamp(week), key, *rest)
            for key, (name, week, *rest) in zip(keys, expected)
        ],
    )
    assert sorted((tmp_path / "target").rglob("manifest.json")) == [
        tmp_path / "target" / key for key in keys
    ]
    failed_checks_df = result.checks.filter("violations > 0").select("column_name")
    assert_same_rows(failed_checks_df, zip(["category", "data_value", "natural_key"]))
    assert (len(result.marts.columns), result.unserved.first().dataset_id) == (49, "d")

    marts_df = run_backfill(
        "later",
        *make_snapshot_files("a", 3, *DUPLICATE_RECORDS),
        *make_snapshot_files("b", 3, record("2")),
    ).marts
    assert_same_rows(
        marts_df.select("dataset_id", "stamp", "locationid"),
        [("a", stamp(2), "1"), ("b", stamp(3), "2")],
    )


def test_backfill_of_many_datasets_limits_mart_file_count(spark, catalog, tmp_path):
    names = [str(n) for n in range(60)]
    files = [
        file
        for name in names
        for file in make_snapshot_files(name, 1, record("1", name))
    ]
    area = archive(spark, *files).unpack(str(tmp_path / "landing"))
    result = backfill(
        area,
        Registry.of(spark, {name: name for name in names}),
        catalog,
        str(tmp_path / "target"),
    )
    assert len(result.marts.inputFiles()) <= 16
    totals_df = result.snapshots.select("dataset_id", "mart_rows", "value_sum")
    assert_same_rows(totals_df, [(name, 1, float(name)) for name in names])


def test_estimate_merge_is_crash_safe_and_idempotent(spark):
    loaded_at = datetime(2025, 2, 3, 2)
    target = inputs.new_table(spark, "current")
    registry = Registry.of(spark, {"X": "x"})
    area = archive(
        spark,
        page("x", 1, 0, [record(n, None) for n in "123"]),
        manifest("x", 1, 3, [0]),
    )
    merge.initialize_current_estimates(
        make_raw_df(
            spark, [record("0"), record("1"), record("2", _loaded_at=loaded_at)]
        ),
        target,
    )
    before_df = target.read()
    with stopped_before_writing("_commits"):
        merge.merge_snapshots(area, registry, target)
    assert_same_rows(target.read(), before_df)

    for outcomes in (["updated", "stale", "inserted"], ["stale"] * 3):
        merged_df = merge.merge_snapshots(area, registry, target)
        assert_same_rows(
            merged_df.select("locationid", "outcome"), zip("123", outcomes, strict=True)
        )
        assert_same_rows(
            target.read().select("locationid", "data_value"),
            zip("0123", [10.0, None] * 2, strict=True),
        )
