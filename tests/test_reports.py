"""Tests for violation reports, raw data diagnostics and dashboard queries against hand-computed results."""

from math import nan

from shirepulse.queries import dashboard, quality
from tests.compare import assert_same_rows
from tests.rows import MONDAY, limits, record

EXCLUDED_RECORDS = [
    record(None, "999", stateabbr=state, category="Other")
    for state in ("US", "US", None, None)
]


def test_not_null_check_reports_each_null_column_per_row(spark, tables):
    rows = [
        *[record(None, category=None)] * 2,
        record("1", year=None, locationname=None),
        record("", measureid=" "),
    ]
    actual_df = quality.check_not_null(spark, tables(rows + EXCLUDED_RECORDS))
    assert_same_rows(
        actual_df.select("layer", "column_name", "locationid", "measureid"),
        [
            *[
                ("staging", "locationid", None, "DIABETES"),
                ("staging", "category", None, "DIABETES"),
            ]
            * 2,
            ("staging", "year", "1", "DIABETES"),
            ("mart", "year", "1", None),
            ("mart", "locationname", "1", None),
        ],
    )


def test_accepted_values_check_requires_exact_match(spark, tables):
    rows = [
        record(category=name) for name in ["", "", "Prevention ", "Prevention", None]
    ]
    rows += [record(datavaluetypeid=name) for name in ["crdprv", "CrdPrv", None]]
    assert_same_rows(
        quality.check_accepted_values(spark, tables(rows + EXCLUDED_RECORDS)),
        [
            ("category", "", 2),
            ("category", "Prevention ", 1),
            ("datavaluetypeid", "crdprv", 1),
        ],
    )


def test_unique_key_check_ignores_values_and_treats_nulls_as_equal(spark, tables):
    rows = [
        record("1"),
        record("1", "11", year=" 2023"),
        record("1"),
        record("01"),
        *[record(None, year=None)] * 2,
    ]
    actual_df = quality.check_unique_key(
        spark, tables([*rows, record("1", datavaluetypeid="CrdPrv"), *EXCLUDED_RECORDS])
    )
    assert_same_rows(
        actual_df,
        [
            ("1", 2023, "DIABETES", "AgeAdjPrv", 3),
            (None, None, "DIABETES", "AgeAdjPrv", 2),
        ],
    )


def test_range_check_has_inclusive_bounds_and_rejects_nan(spark, tables):
    rows = [
        record("1", value)
        for value in ["0", "100", "-0.1", "100.1", "100.1", "NaN", "2e2", "200%", None]
    ]
    actual_df = quality.check_value_range(spark, tables(rows + EXCLUDED_RECORDS))
    assert_same_rows(
        actual_df.select("data_value"), zip([-0.1, 100.1, 100.1, nan, 200.0])
    )


def test_consistency_check_reports_each_violated_rule(spark, tables):
    rows = [
        record("on the limits", **limits(10, 10), totalpop18plus="1000"),
        record(
            "unknown",
            "NaN",
            **limits("NaN", 1),
            data_value_footnote_symbol="*",
            measureid="GOUT",
        ),
        record("inverted", **limits(12, 11)),
        record("outside", **limits(10.1, 11), data_value_footnote_symbol="*"),
        record("adults", totalpop18plus="1001", category="Prevention"),
    ]
    assert_same_rows(
        quality.check_consistency(spark, tables(rows + EXCLUDED_RECORDS)).select(
            "locationid", "rule"
        ),
        [
            ("inverted", "inverted_interval"),
            ("outside", "value_outside_interval"),
            ("outside", "value_despite_suppression"),
            ("adults", "more_adults_than_residents"),
            ("adults", "category_not_as_in_catalog"),
        ],
    )


def test_name_conflicts_prefer_most_frequent_spelling_then_sort_order(spark, tables):
    names = {
        "1": ["b", "b", "a"],
        "2": [None, "a", "B"],
        "3": ["a", "a"],
        None: ["a", "b"],
    }
    rows = [
        record(county, locationname=name)
        for county, spellings in names.items()
        for name in spellings
    ]
    assert_same_rows(
        quality.county_name_conflicts(spark, tables(rows)).drop(
            "stateabbr", "statedesc"
        ),
        [
            ("1", "b", 2, 2, True),
            ("1", "a", 2, 1, False),
            *(("2", name, 3, 1, name == "B") for name in names["2"]),
        ],
    )


def test_ids_missing_leading_zeros_map_to_longest_variant(spark, tables):
    actual_df = quality.county_id_repairs(
        spark, tables(map(record, ["0010", "010", "10", "10", "100", "07", None]))
    )
    assert_same_rows(actual_df, [("010", "0010", 1), ("10", "0010", 2)])


def test_row_counts_reconcile_between_raw_and_long_layers(spark, tables):
    rows = [
        record("1"),
        record("1"),
        record("2"),
        record(None),
        record(None, datavaluetypeid=None),
    ]
    rows += [
        record("1", stateabbr="us", datavaluetypeid="CrdPrv"),
        record("2", stateabbr="US"),
    ]
    assert_same_rows(
        quality.layer_reconciliation(spark, tables(rows + EXCLUDED_RECORDS)),
        [
            ("QA", 5, 0, 1, 1, 2, 5),
            ("us", 1, 0, 1, 0, 0, 0),
            ("US", 3, 3, 0, 0, 0, 0),
            (None, 2, 2, 0, 0, 0, 0),
        ],
    )


def test_raw_profile_reports_string_column_statistics(spark, tables):
    names = ["b", "b", "B", "B", "", "  ", "\t", "😀😀😀", None, None, None]
    profile_df = quality.raw_profile(
        spark, tables(record(locationname=name, stateabbr="US") for name in names)
    )
    assert profile_df.count() == 21
    assert_same_rows(
        profile_df.filter("column_name IN ('locationname', 'measure')"),
        [
            ("locationname", 11, 3, 2, 6, 3, "B", 2),
            ("measure", 11, 11, 0, 0, None, None, 0),
        ],
    )


def test_measure_coverage_counts_each_county_once_by_best_status(spark, tables):
    rows = [
        *(
            record("valued", "101"),
            record("valued", None, stateabbr="QZ", data_value_footnote_symbol="*"),
        ),
        *(
            record("hidden", "NaN", data_value_footnote_symbol=""),
            record("hidden", "N/A"),
        ),
        *(
            record("garbled", "N/A"),
            record("other", measureid="GOUT"),
            record("other", year=None),
        ),
        record("crude", stateabbr="QB", datavaluetypeid="CrdPrv"),
    ]
    assert_same_rows(
        quality.measure_coverage(spark, tables(rows + EXCLUDED_RECORDS)),
        [
            ("QA", 2023, "DIABETES", 4, 1, 1, 1, 1),
            ("QB", 2023, "DIABETES", 1, 0, 0, 0, 1),
        ],
    )


def test_catalog_drift_compares_staged_measures_to_catalog(spark, tables):
    later_load = MONDAY.replace(day=20)
    rows = [
        *(
            record(str(n // 2), short_question_text=text)
            for n, text in enumerate(["b", "a", None, None])
        ),
        record(None, category="Other", _loaded_at=later_load),
        *(
            record(measureid="diabetes"),
            record(measureid="COPD", datavaluetypeid="CrdPrv"),
            record(measureid=None),
        ),
    ]
    drift_df = quality.catalog_drift(spark, tables(rows + EXCLUDED_RECORDS))
    assert drift_df.count() == 41
    assert_same_rows(
        drift_df.filter("staged_rows > 0 OR measureid = 'LPA'"),
        [
            ("DIABETES", "matched", 5, 2, "a", "Health Outcomes", MONDAY, later_load),
            (
                "diabetes",
                "not_in_catalog",
                1,
                1,
                None,
                "Health Outcomes",
                MONDAY,
                MONDAY,
            ),
            ("COPD", "no_estimates", 1, 0, None, "Health Outcomes", MONDAY, MONDAY),
            ("LPA", "no_estimates", 0, 0, None, None, None, None),
        ],
    )


def test_distinct_years_lists_available_years(spark, tables):
    rows = [record("1", None, year=year) for year in ["2021", " 2021", "2023", None]]
    rows += [
        record(None, year="2020"),
        record(year="2024", datavaluetypeid="CrdPrv"),
        record(year="1", stateabbr="US"),
    ]
    assert_same_rows(
        dashboard.distinct_years(spark, tables(rows)), [(2023, 1), (2021, 2)]
    )


def test_top_counties_are_limited_to_twenty_per_slice_despite_ties(spark, tables):
    rows = [record(f"{n:02d}", locationname="Tied") for n in range(30)]
    rows += [
        record("x", value, measureid="GOUT", locationname=name)
        for value, name in [("101", " A"), ("NaN", None)]
    ]
    rows += [record("y", "50", year=None), record("y", "50", measureid=None)]
    assert_same_rows(
        dashboard.top_counties_all_slices(spark, tables(rows)).drop("year"),
        [
            *(("DIABETES", n + 1, f"{n:02d}", "Tied, QA", 10.0) for n in range(20)),
            *(("GOUT", 1, "x", " A, QA", 101.0), ("GOUT", 2, "x", None, 101.0)),
        ],
    )
