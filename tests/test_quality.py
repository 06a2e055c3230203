"""Tests that each data quality check passes on valid rows and fails only on the violation it targets."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from shirepulse.operators import diagnostics, models, quality
from shirepulse.plans.build import quarantine_bad_rows
from shirepulse.queries import inputs
from shirepulse.queries.quality import approx_load_counts
from shirepulse.queries.shared_sql import KEY_COLUMNS, LAYER_CTES, KEY_NOT_NULL
from shirepulse.schema import LOADED_AT
from tests.compare import to_tuples, assert_same_rows, run_sql
from tests.rows import MONDAY, make_raw_df, record, make_staged_df


@pytest.mark.parametrize(
    ("second_row", "failures"),
    [
        (record("2", "100"), []),
        (record("2", "N/A"), []),
        (record(None), [("staging", "not_null", "locationid")]),
        (
            record("2", year=None),
            [("staging", "not_null", "year"), ("mart", "not_null", "year")],
        ),
        (record("2", measureid=None), [("staging", "not_null", "measureid")]),
        (
            record("2", datavaluetypeid=None),
            [("staging", "not_null", "datavaluetypeid")],
        ),
        (record("2", category=None), [("staging", "not_null", "category")]),
        (
            record("2", datavaluetypeid="crdprv"),
            [("staging", "accepted_values", "datavaluetypeid")],
        ),
        (record("2", category=""), [("staging", "accepted_values", "category")]),
        (record("2", "-0.1"), [("staging", "value_range", "data_value")]),
        (record("2", "NaN"), [("staging", "value_range", "data_value")]),
        (record("1", "7", year=" 2023"), [("staging", "unique", "natural_key")]),
        (record("2", locationname=None), [("mart", "not_null", "locationname")]),
    ],
)
def test_checks_detect_expected_violations(spark, catalog, second_row, failures):
    staged_df = make_staged_df(spark, [record("1", "0"), second_row])
    report = quality.check_layers(staged_df, catalog)
    assert len(report.outcomes) == 13
    assert report.failures == [(*check, 1) for check in failures]
    assert report.passed == (not failures)


def test_freshness_thresholds_are_exclusive(spark):
    ages = [
        timedelta(8),
        timedelta(8, 0.9),
        timedelta(8, 1),
        timedelta(15),
        timedelta(15, 1),
        timedelta(0, -1.5),
    ]
    results = quality.freshness(
        make_raw_df(spark, [record()]), *(MONDAY + age for age in ages)
    ).collect()
    assert [row.status for row in results] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
        "pass",
    ]
    assert results[-1].age_seconds == -1


def test_freshness_defaults_to_now_and_is_timezone_aware(spark):
    now = datetime.now(UTC)
    raw_df = make_raw_df(spark, [record(_loaded_at=now.replace(tzinfo=None))])
    assert 0 <= quality.freshness(raw_df).first().age_seconds < 600
    assert (
        quality.freshness(raw_df, now.astimezone(timezone(timedelta(hours=9))))
        .first()
        .age_seconds
        == 0
    )


def test_cast_failures_report_fatal_year_without_raising(spark):
    raw_df = make_raw_df(
        spark,
        [
            record(year="x"),
            record(year="x", stateabbr="US"),
            record(year="y", stateabbr=None),
        ],
    )
    assert_same_rows(
        diagnostics.find_cast_failures(raw_df),
        [("year", "x", 2, 1, True), ("year", "y", 1, 0, False)],
    )


def test_quarantine_is_lossless_and_remaining_rows_pass_checks(spark, odd_dir, catalog):
    raw_df = inputs.raw(spark, odd_dir)
    valid_table = inputs.new_table(spark, "kept")
    quarantine = inputs.new_table(spark, "bad")
    for _ in range(2):
        quarantine_bad_rows(raw_df, catalog, valid_table, quarantine)
    assert quality.check_staging(valid_table.read()).passed
    assert_same_rows(
        valid_table.read().union(quarantine.read().drop("reason")),
        models.stage(raw_df, keep=[LOADED_AT]),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approximate_load_counts_are_within_five_percent(spark, data_root, scale):
    data_dir = str(data_root / scale)
    exact_sql = f"""
        WITH {LAYER_CTES}
        SELECT ['state_week', 'state', 'week', 'all'][grouping(stateabbr, week) + 1], stateabbr, week,
               count(*), count(DISTINCT locationid), count(DISTINCT ({KEY_COLUMNS}))
        FROM (SELECT *, date_trunc('week', _loaded_at)::DATE AS week FROM staged WHERE {KEY_NOT_NULL})
        GROUP BY CUBE (stateabbr, week)"""
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2)
        for row in to_tuples(run_sql(exact_sql, data_dir))
    }
    assert {
        row[:4]: row[4:] for row in approx_load_counts(spark, data_dir).collect()
    } == expected


def test_approximate_load_counts_omit_grand_total_for_empty_input(spark, empty_dir):
    assert approx_load_counts(spark, empty_dir).isEmpty()
