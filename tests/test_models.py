"""Tests for the staging, long-format and mart models using handcrafted rows."""

import math

import pytest
from pyspark.errors import PySparkException

from shirepulse.operators import models
from shirepulse.schema import BUSINESS_COLUMNS
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import make_raw_df, record, settings, make_staged_df, write_tables


def test_staging_drops_only_national_and_null_state_rows(spark):
    rows = [
        record(stateabbr=state) for state in ["US", None, "QA", "QA", "us", "US ", ""]
    ] + [record("59")]
    assert_same_rows(
        make_staged_df(spark, rows).select("stateabbr"),
        zip(["QA", "QA", "us", "US ", "", "QA"]),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts_are_lenient(spark, ansi):
    expected = [
        ("12.5", 12.5, 13),
        ("-12.5", -12.5, -13),
        ("12.49", 12.49, 12),
        ("1e3", 1000.0, 1000),
        ("\t7 \n", 7.0, 7),
        ("2147483647.4", 2147483647.4, 2147483647),
        ("3000000000", 3e9, None),
        ("1e-999999999", 0.0, 0),
        ("NaN", math.nan, None),
        *(
            (text, None, None)
            for text in [
                "",
                "N/A",
                "12,5",
                "12.5%",
                "1,234",
                "\N{ARABIC-INDIC DIGIT TWO}",
                "\N{NO-BREAK SPACE}7",
                None,
            ]
        ),
    ]
    rows = [record(text, text, totalpopulation=text) for text, _, _ in expected]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            make_staged_df(spark, rows).select(
                "locationid", "data_value", "totalpopulation"
            ),
            expected,
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("year", ["x", "", "2023.0", "99999999999"])
def test_malformed_year_in_county_row_raises(spark, year, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="Malformed year"
    ):
        make_staged_df(spark, [record(year=year)]).collect()


def test_malformed_year_raises_despite_column_pruning(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_estimates=[record(), record(year="soon")])
    with pytest.raises(PySparkException, match="Malformed year"):
        models.stage(read_table(spark, data_dir, "raw_estimates")).count()


def test_malformed_year_in_dropped_row_does_not_raise(spark):
    rows = [
        record(year="n/a", stateabbr=None),
        record(year="all", stateabbr="US"),
        record(year=" 2023"),
    ]
    assert make_staged_df(spark, rows).filter("year = 2023").count() == 1


def test_missing_business_columns_default_to_null(spark):
    staged_df = models.stage(
        make_raw_df(spark, [record("01001")]).select("stateabbr", "locationid")
    )
    assert staged_df.schema == make_staged_df(spark, []).schema
    assert staged_df.first().asDict() == {
        **dict.fromkeys(BUSINESS_COLUMNS),
        "stateabbr": "QA",
        "locationid": "01001",
    }


def test_population_is_aggregated_across_years_and_value_types(spark):
    rows = [
        record(year="2022"),
        record(datavaluetypeid="CrdPrv", totalpopulation="5000", totalpop18plus="1"),
    ]
    long_df = models.long_measures(make_staged_df(spark, rows))
    assert_same_rows(
        long_df.select("year", "totalpopulation", "totalpop18plus"), [(2022, 5000, 800)]
    )


def test_name_variants_fan_out_rows_and_null_ids_are_dropped(spark):
    rows = [
        record("1", "5", locationname="Ash"),
        record("1", "6", locationname="ASH"),
        record(None),
    ]
    long_df = models.long_measures(make_staged_df(spark, rows))
    assert_same_rows(
        long_df.select("locationname", "data_value"),
        [("Ash", 5.0), ("Ash", 6.0), ("ASH", 5.0), ("ASH", 6.0)],
    )


def test_mart_takes_max_value_and_keeps_counties_with_unknown_measures(spark, catalog):
    rows = [
        record("1", "10"),
        record("1", "12"),
        record("2", "NaN"),
        record("2", "99"),
        record("3", measureid="GOUT"),
    ]
    mart_df = models.build_county_mart(make_staged_df(spark, rows), catalog)
    assert len(mart_df.columns) == 47
    assert_same_rows(
        mart_df.select("locationid", "diabetes_pct"),
        [("1", 12.0), ("2", math.nan), ("3", None)],
    )


def test_standard_catalog_matches_catalog_table(spark, sample_dir, catalog):
    stored_catalog = Catalog.from_table(
        read_table(spark, sample_dir, "measure_catalog")
    )
    assert [m._replace(display_label="") for m in stored_catalog] == [
        m._replace(display_label="") for m in catalog
    ]
