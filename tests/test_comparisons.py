"""Test clean estimates and the downstream comparison queries against hand-calculated results."""

from math import sqrt

import pytest

from shirepulse.queries import comparisons
from shirepulse.queries.models import clean_estimates
from tests.compare import assert_same_rows
from tests.rows import limits, record

SLICE_COLUMNS = ["year", "measureid"]


@pytest.fixture(scope="module")
def five_counties(tables) -> str:
    """Write four QA counties (10, 20, 20, 40 percent; 100, 300, 0, 600 adults) and one in QB (30; null adults)."""
    counties = [
        ("1", 10, "QA", "100"),
        ("2", 20, "QA", "300"),
        ("3", 20, "QA", "0"),
        ("4", 40, "QA", "600"),
    ]
    return tables(
        record(locationid, str(value), stateabbr=state, totalpop18plus=adults)
        for locationid, value, state, adults in [*counties, ("5", 30, "QB", None)]
    )


def test_clean_estimates_keep_max_valid_value_with_widest_confidence_limits(
    spark, tables
):
    rows = [
        *(
            record("1", "20", **limits(*interval))
            for interval in [(18, 22), (17, "NaN"), ("NaN", 21), ("", "")]
        ),
        record("1", "19", **limits(1, 99)),
        *(record("1", value) for value in ["100.1", "NaN", None]),
        record(
            "1",
            "90",
            datavaluetypeid="CrdPrv",
            stateabbr="AA",
            totalpop18plus="900",
            year=None,
        ),
        record("2", "0", totalpop18plus=None),
        record("2", "100", totalpop18plus="many", year=" 2022 "),
        *(
            record("3", **overrides)
            for overrides in [
                {"measureid": "diabetes"},
                {"year": None},
                {"data_value": "-0.1"},
            ]
        ),
        *(record(None), record("59", stateabbr="US")),
    ]
    assert_same_rows(
        clean_estimates(spark, tables(rows)),
        [
            ("1", 2023, "DIABETES", "AA", 900, 20.0, 17.0, 22.0),
            ("2", 2023, "DIABETES", "QA", None, 0.0, None, None),
            ("2", 2022, "DIABETES", "QA", None, 100.0, None, None),
        ],
    )


def test_tied_counties_share_a_rank_and_leave_a_gap(spark, five_counties):
    ranks_df = comparisons.county_ranks(spark, five_counties).drop(
        *SLICE_COLUMNS, "stateabbr", "data_value"
    )
    expected = [
        ("4", 1, 1, 100.0),
        ("5", 2, 1, 80.0),
        ("2", 3, 2, 60.0),
        ("3", 3, 2, 60.0),
        ("1", 5, 4, 20.0),
    ]
    assert_same_rows(ranks_df, expected)


def test_rollup_weights_only_counties_with_positive_adult_population(
    spark, five_counties
):
    assert_same_rows(
        comparisons.state_rollup(spark, five_counties).drop(*SLICE_COLUMNS),
        [
            ("state", "QA", 4, 1000, 22.5, 31.0, 10.0, 40.0),
            ("state", "QB", 1, 0, 30.0, None, 30.0, 30.0),
            ("nation", None, 5, 1000, 24.0, 31.0, 10.0, 40.0),
        ],
    )


def test_disparity_weighted_percentile_threshold_is_inclusive(spark, five_counties):
    gini = (100 * 300 * 10 + 100 * 600 * 30 + 300 * 600 * 20) / (1000 * 31_000)
    disparity_df = comparisons.state_disparity(spark, five_counties)
    assert_same_rows(
        disparity_df.drop(*SLICE_COLUMNS), [("QA", 3, 10.0, 40.0, 40.0, gini)]
    )


def test_legend_keeps_ties_in_one_class(spark, five_counties):
    expected = [
        (1, 10.0, 10.0, 1, 100),
        (2, 20.0, 20.0, 2, 300),
        (4, 30.0, 30.0, 1, 0),
        (5, 40.0, 40.0, 1, 600),
    ]
    assert_same_rows(
        comparisons.map_legend(spark, five_counties).drop(*SLICE_COLUMNS), expected
    )


def test_national_gap_and_reconciliation(spark, tables):
    national_values = [
        ("15", "2023"),
        ("20", "2023"),
        ("20", "2023"),
        ("101", "2023"),
        ("50", "soon"),
        ("5", "2021"),
    ]
    intervals = [(20.1, 40), (20, 40), (1, 20), (1, 19.9), (40, 21), ("", 40)]
    data_dir = tables(
        [
            *(
                record("59", value, stateabbr="US", year=year)
                for value, year in national_values
            ),
            record("59", "70", stateabbr="US", datavaluetypeid="CrdPrv"),
            *(
                record(str(n), "30", **limits(*interval))
                for n, interval in enumerate(intervals)
            ),
            record("old", "8", year="2022", **limits(7, 9)),
        ]
    )
    expected_labels = ["above", "similar", "similar", "below", "unknown", "unknown"]
    assert_same_rows(
        comparisons.national_gap(spark, data_dir).drop(*SLICE_COLUMNS, "data_value"),
        [
            *((str(n), 20.0, 10.0, label) for n, label in enumerate(expected_labels)),
            ("old", None, None, "unknown"),
        ],
    )
    assert_same_rows(
        comparisons.national_reconciliation(spark, data_dir).drop("measureid"),
        [
            (2023, 6, 30.0, 20.0, 10.0),
            (2022, 1, 8.0, None, None),
            (2021, 0, None, 5.0, None),
        ],
    )


def test_year_over_year_compares_only_consecutive_years(spark, tables):
    estimates_by_county = {
        "up": [("10", 9, 11), ("15", 11.1, 16)],
        "touch": [("10", 9, 11), ("12", 11, 13)],
        "down": [("10", 9, 11), ("5", 4, 8.9)],
        "zero": [("0", 2, 1), ("5", 4, 6)],
    }
    rows = [
        record(locationid, value, year=year, **limits(low, high))
        for locationid, estimates in estimates_by_county.items()
        for year, (value, low, high) in zip(["2022", "2023"], estimates, strict=True)
    ]
    assert_same_rows(
        comparisons.year_over_year(
            spark, tables([*rows, record("gap", year="2021"), record("gap")])
        ).drop(*SLICE_COLUMNS),
        [
            ("up", 15.0, 10.0, 5.0, 50.0, "up"),
            ("touch", 12.0, 10.0, 2.0, 20.0, "unclear"),
            ("down", 5.0, 10.0, -5.0, -50.0, "down"),
            ("zero", 5.0, 0.0, 5.0, None, "unknown"),
        ],
    )


def test_compares_crude_and_age_adjusted_values(spark, tables):
    crude_values = [
        ("1", "12.5"),
        ("1", "11"),
        ("1", "101"),
        ("2", "NaN"),
        ("only crude", "5"),
    ]
    rows = [
        record("1"),
        record("1"),
        record("2"),
        *(record(*row, datavaluetypeid="CrdPrv") for row in crude_values),
    ]
    rows += [
        record("3", datavaluetypeid=value_type, totalpop18plus=None)
        for value_type in ("CrdPrv", "AgeAdjPrv")
    ]
    assert_same_rows(
        comparisons.crude_vs_adjusted(spark, tables(rows)).drop(*SLICE_COLUMNS),
        [
            ("1", 10.0, 12.5, 2.5, 100.0),
            ("2", 10.0, None, None, None),
            ("3", 10.0, 10.0, 0.0, None),
        ],
    )


def test_burden_score_inverts_prevention_measures_except_uninsured_rate(spark, tables):
    values_by_measure = {
        "DIABETES": [10, 30],
        "COPD": [7, 7],
        "DENTAL": [60, 80],
        "CHECKUP": [1, 2],
        "ACCESS2": [5, 6],
    }
    values_by_measure["LPA"] = [9]
    rows = [
        record(str(n), str(value), measureid=measureid)
        for measureid, values in values_by_measure.items()
        for n, value in enumerate(values)
    ]
    assert_same_rows(
        comparisons.category_scores(spark, tables(rows)).drop("year"),
        [
            ("0", "Health Outcomes", 2, -0.5),
            ("1", "Health Outcomes", 2, 0.5),
            ("0", "Prevention", 3, 1 / 3),
            ("1", "Prevention", 3, -1 / 3),
            ("0", "Health Risk Behaviors", 1, 0.0),
        ],
    )


def test_scatter_bins_round_down_and_count_each_county_name_variant(spark, tables):
    values_by_county = {
        "1": ["10.9", "100"],
        "2": ["10", "100"],
        "3": ["0", "99.9"],
        "4": ["5", "100.1"],
        "5": ["NaN", "5"],
    }
    rows = [
        record(locationid, value, measureid=measureid, year=year)
        for locationid, values in values_by_county.items()
        for measureid, value in zip(["DIABETES", "OBESITY"], values, strict=True)
        for year in ("2023", None)
    ]
    scatter_df = comparisons.measure_scatter(
        spark, tables([*rows, record("3", None, locationname="", totalpopulation=None)])
    )
    expected_cells = [(10, 100, 2, 2000), (0, 99, 2, 1000)]
    assert_same_rows(
        scatter_df,
        [(2023, "diabetes_pct", "obesity_pct", *cell) for cell in expected_cells],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, tables):
    # QA and QB both have Q1 = 20 and Q3 = 30, so their 1.5 * IQR fences are 5 and 45.
    values_by_state = {
        "QA": [5, 20, 25, 30, 45],
        "QB": [4.9, 20, 25, 30, 45.1],
        "QC": [7, 7, 7],
        "QD": [1, 2, 4, 100],
    }
    rows = [
        record(f"{s}{n}", str(v), stateabbr=s)
        for s, values in values_by_state.items()
        for n, v in enumerate(values)
    ]
    assert_same_rows(
        comparisons.outlier_estimates(spark, tables(rows)).select(
            "locationid", "q1", "q3", "side"
        ),
        [
            ("QB0", 20.0, 30.0, "low"),
            ("QB4", 20.0, 30.0, "high"),
            ("QD3", 1.75, 28.0, "high"),
        ],
    )


@pytest.mark.parametrize(
    ("other_state", "between"),
    [([], 5 * sqrt(2 / 2)), ([10, 20], (0.02 + 50) / 3 - 5)],
    ids=["variance at its floor", "variance pooled over the states"],
)
def test_narrow_interval_reduces_shrinkage_when_between_county_variance_is_low(
    spark, tables, other_state, between
):
    rows = [
        record("narrow", "20.1", **limits(0, 3.92)),
        record("wide", "19.9", **limits(0, 11.76)),
    ]
    rows += [
        record("none", "20"),
        *(record(str(value), str(value), stateabbr="QB") for value in other_state),
    ]
    narrow_weight = between / (between + 1)
    wide_weight = between / (between + 9)
    assert_same_rows(
        comparisons.smoothed_estimates(spark, tables(rows)).drop(
            *SLICE_COLUMNS, "data_value"
        ),
        [
            ("narrow", 1.0, 20.0, narrow_weight, 20 + 0.1 * narrow_weight),
            ("wide", 3.0, 20.0, wide_weight, 20 - 0.1 * wide_weight),
            ("none", None, 20.0, None, None),
            *((str(value), None, 15.0, None, None) for value in other_state),
        ],
    )
