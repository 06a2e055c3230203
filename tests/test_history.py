"""Tests for snapshot diffs, version history and schema drift against hand-computed results."""

from datetime import datetime, timedelta
from math import nan

import pytest

from shirepulse.queries import snapshots
from tests.compare import assert_same_rows
from tests.rows import manifest, page, record, make_snapshot_files, stamp

KEY_DETAILS = ["dataset_id", "year", "measureid", "datavaluetypeid"]


@pytest.fixture(scope="module")
def four_weeks(tables) -> str:
    """Write valid snapshots for weeks 1, 2 and 4, and one with a record count mismatch for week 3."""
    weeks = {
        1: [
            ("same", "12.5"),
            ("back", "1"),
            ("gone", "2"),
            ("null", None),
            ("nan", "NaN"),
            ("up", "3"),
        ],
        2: [
            ("same", "12.50"),
            ("gone", "2"),
            ("null", None),
            ("nan", "NaN"),
            ("nan", "5"),
            ("up", "3"),
            ("up", None),
        ],
        4: [
            ("same", 12.5),
            ("back", "1"),
            ("null", "0"),
            ("nan", "NaN"),
            ("up", "3"),
            ("up", "4"),
            (None, "9"),
        ],
    }
    files = [
        file
        for week, rows in weeks.items()
        for file in make_snapshot_files("x", week, *(record(*row) for row in rows))
    ]
    return tables(
        files=[
            *files,
            page("x", 3, 0, [record("same", "99")]),
            manifest("x", 3, 2, [0]),
        ]
    )


def test_diff_compares_two_latest_valid_snapshots(spark, four_weeks):
    changes = [("back", "added", None, 1.0), ("gone", "removed", 2.0, None)]
    changes += [("null", "revised", None, 0.0), ("up", "revised", 3.0, 4.0)]
    expected = [
        (name, change, stamp(2), stamp(4), old, new)
        for name, change, old, new in changes
    ]
    assert_same_rows(
        snapshots.snapshot_diff(spark, four_weeks).drop(*KEY_DETAILS), expected
    )


def test_version_history_and_as_of_lookup_at_version_boundary(
    spark, four_weeks, empty_dir, tmp_path
):
    assert_same_rows(
        snapshots.estimate_history(spark, four_weeks, str(tmp_path)).drop(*KEY_DETAILS),
        [
            ("same", 1, 12.5, stamp(1), None),
            ("nan", 1, nan, stamp(1), None),
            ("gone", 1, 2.0, stamp(1), stamp(4)),
            *(("back", 1, 1.0, stamp(1), stamp(2)), ("back", 2, 1.0, stamp(4), None)),
            *(("null", 1, None, stamp(1), stamp(4)), ("null", 2, 0.0, stamp(4), None)),
            *(("up", 1, 3.0, stamp(1), stamp(4)), ("up", 2, 4.0, stamp(4), None)),
        ],
    )
    changed_at = datetime(2025, 2, 24, 2)
    active_versions = {
        datetime(2025, 1, 1): {},
        changed_at
        - timedelta(microseconds=1): {
            "same": 1,
            "nan": 1,
            "gone": 1,
            "null": 1,
            "up": 1,
        },
        changed_at: {"same": 1, "nan": 1, "back": 2, "null": 2, "up": 2},
    }
    actual_df = snapshots.estimates_as_of(
        spark, empty_dir, list(active_versions), str(tmp_path)
    )
    expected = [
        (as_of, *version)
        for as_of, versions in active_versions.items()
        for version in versions.items()
    ]
    assert_same_rows(actual_df.select("as_of", "locationid", "version_no"), expected)


def test_schema_drift_detects_added_removed_and_retyped_keys(spark, tables):
    files = [
        *make_snapshot_files(
            "x", 1, {"a": "1", "b": 1, "c": True}, {"a": "2", "b": None}
        ),
        *make_snapshot_files("x", 2),
        *make_snapshot_files(
            "x", 3, {"a": "1", "A": [], "c": None}, {"a": 1.5, "b": 2}, {"a": {}}
        ),
        *make_snapshot_files("x", 4, {"c": False}),
    ]
    expected = {
        1: [
            ("a", 2, "string", "first"),
            ("b", 1, "number", "first"),
            ("c", 1, "boolean", "first"),
        ],
        3: [
            ("a", 3, "number,object,string", "retyped"),
            ("A", 1, "array", "added"),
            ("b", 1, "number", "same"),
            ("c", 0, None, "removed"),
        ],
        4: [
            ("c", 1, "boolean", "added"),
            *((key, 0, None, "removed") for key in "aAb"),
        ],
    }
    actual_df = snapshots.snapshot_schema_drift(spark, tables(files=files))
    assert_same_rows(
        actual_df,
        [("x", stamp(week), *row) for week, rows in expected.items() for row in rows],
    )
