"""Data quality reports that profile the raw data and show how the models transform it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate, create_literal_df, filter_not_null
from shirepulse.functions.conversions import CONVERSIONS, nan_as_null
from shirepulse.functions.times import week_start
from shirepulse.operators.estimates import get_county_attributes
from shirepulse.operators.models import (
    IS_COUNTY_ROW,
    filter_age_adjusted,
    select_business_columns,
    with_name_variant_count,
)
from shirepulse.schema import (
    AGE_ADJUSTED,
    BUSINESS_COLUMNS,
    ESTIMATE_KEY,
    LOADED_AT,
    NATURAL_KEY,
    SLICE_KEY,
    NAME_VARIANT_KEY,
)
from shirepulse.sources.catalog import Catalog
from shirepulse.storage.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_PRECISION = 14


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def find_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Return each raw value that staging cannot cast, with total and retained row counts and whether it is fatal."""
    failed_values = [
        F.when(F.expr(convert(name)).isNull(), F.col(name)).alias(name)
        for name, convert in CONVERSIONS.items()
    ]
    return (
        select_business_columns(raw_df)
        .select(F.expr(IS_COUNTY_ROW).alias("kept"), *failed_values)
        .dropna(how="all", subset=list(CONVERSIONS))
        .unpivot("kept", list(CONVERSIONS), "column_name", "raw_text")
        .filter("raw_text IS NOT NULL")
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"), F.count_if("kept").alias("kept_rows"))
        .withColumn(
            "fatal", (F.col("column_name") == "year") & (F.col("kept_rows") > 0)
        )
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each business column: null, blank and exact distinct counts, maximum length and most frequent value."""
    value = F.col("value")
    value_counts_df = (
        select_business_columns(raw_df)
        .unpivot([], BUSINESS_COLUMNS, "column_name", "value")
        .groupBy("column_name", value)
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    placeholders_df = create_literal_df(
        raw_df.sparkSession,
        [(name, None, 0) for name in BUSINESS_COLUMNS],
        "column_name string, value string, rows bigint",
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("negated"), value))
    )
    return (
        value_counts_df.unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_rows"),
            _count_rows_where(F.trim(value) == "").alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["negated"]).alias("top_rows"),
        )
    )


def find_name_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return the name variants of counties that have several, flagging each county's most frequent as ``preferred``."""
    variants_df = (
        filter_not_null(staged_df, ["locationid"])
        .groupBy(NAME_VARIANT_KEY)
        .agg(F.count("*").alias("staged_rows"))
    )
    nulls_last_keys = [
        expr for name in NAME_VARIANT_KEY[1:] for expr in (F.isnull(name), F.col(name))
    ]
    sort_key = F.struct(-F.col("staged_rows"), *nulls_last_keys)
    conflicts_df = (
        variants_df.groupBy("locationid")
        .agg(F.count("*").alias("spellings"), F.min(sort_key).alias("best"))
        .filter("spellings > 1")
    )
    return join_aggregate(variants_df, conflicts_df, ["locationid"]).select(
        *NAME_VARIANT_KEY,
        "spellings",
        "staged_rows",
        (sort_key == F.col("best")).alias("preferred"),
    )


def suggest_id_repairs(staged_df: DataFrame) -> DataFrame:
    """Return county ids missing leading zeros, with the longest matching id in the data and their row counts.

    Upstream spreadsheets strip leading zeros. This splits a county across two ids, one of which has no map boundary.
    """
    id_counts_df = (
        filter_not_null(staged_df, ["locationid"])
        .groupBy("locationid")
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("significant", F.ltrim("locationid", F.lit("0")))
    )
    # Ids in a window partition differ only in zero padding, so its size is bounded by the longest id's length.
    longest_id = F.first("locationid").over(
        Window.partitionBy("significant").orderBy(F.length("locationid").desc())
    )
    return id_counts_df.select(
        "locationid", longest_id.alias("repaired_id"), "staged_rows"
    ).filter("locationid <> repaired_id")


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Reconcile raw and long-table row counts per raw state code, including fan-out from name variants."""
    is_county_row = F.expr(IS_COUNTY_ROW).eqNullSafe(True)
    is_adjusted = F.col("adjusted")
    row_counts_df = checkpoint(
        select_business_columns(raw_df)
        .groupBy(
            *NAME_VARIANT_KEY,
            F.col("datavaluetypeid").eqNullSafe(AGE_ADJUSTED).alias("adjusted"),
        )
        .agg(F.count("*").alias("rows"))
    )
    matched_count = F.when(
        is_county_row & is_adjusted & F.isnotnull("locationid"), F.col("rows")
    ).otherwise(0)
    return (
        with_name_variant_count(row_counts_df, row_counts_df.filter(is_county_row))
        .groupBy("stateabbr")
        .agg(
            F.sum("rows").alias("raw_rows"),
            _count_rows_where(~is_county_row).alias("dropped_rows"),
            _count_rows_where(is_county_row & ~is_adjusted).alias("other_type_rows"),
            _count_rows_where(
                is_county_row & is_adjusted & F.isnull("locationid")
            ).alias("no_id_rows"),
            F.sum(matched_count * (F.col("spellings") - 1)).alias("added_rows"),
            F.sum(matched_count * F.col("spellings")).alias("long_rows"),
        )
    )


def compute_measure_coverage(staged_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the counties per state and slice whose value is present, suppressed, unreadable or absent."""
    statuses = ["with_value", "suppressed", "unreadable"]
    status_index = (
        F.when(nan_as_null("data_value").isNotNull(), statuses.index("with_value"))
        .when(F.isnotnull("data_value_footnote_symbol"), statuses.index("suppressed"))
        .otherwise(statuses.index("unreadable"))
    )
    estimate_status_df = (
        filter_age_adjusted(staged_df)
        .filter(F.isnotnull("year") & F.col("measureid").isin(catalog.ids))
        .groupBy(ESTIMATE_KEY)
        .agg(F.min(status_index).alias("class"))
    )
    counties_df = get_county_attributes(staged_df)
    observed_df = checkpoint(
        estimate_status_df.join(counties_df, "locationid", "left")
        .groupBy("stateabbr", *SLICE_KEY)
        .agg(
            *(
                F.count_if(F.col("class") == i).alias(name)
                for i, name in enumerate(statuses)
            )
        )
    )
    # Every state is expected to report a catalog measure in each year that any state reports it.
    expected_df = (
        counties_df.groupBy("stateabbr")
        .agg(F.count("*").alias("counties"))
        .withColumn("measureid", F.explode(F.lit(catalog.ids)))
        .join(observed_df.select(SLICE_KEY).distinct(), "measureid")
    )
    return (
        expected_df.join(observed_df, ["stateabbr", *SLICE_KEY], "left")
        .fillna(0, statuses)
        .withColumn("absent", F.col("counties") - sum(map(F.col, statuses)))
    )


def detect_catalog_drift(staged_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return every measure in the staged rows or the catalog, with its match status and load times.

    The mart and the menu silently omit measures that are ``not_in_catalog``, such as new or renamed ones.
    """
    non_null_df = filter_not_null(staged_df, ["measureid"])
    descriptions_df = checkpoint(
        non_null_df.groupBy("measureid", "short_question_text", "category").agg(
            F.count("*").alias("rows"),
            F.min(LOADED_AT).alias("first"),
            F.max(LOADED_AT).alias("last"),
        )
    )
    measures_df = descriptions_df.groupBy("measureid").agg(
        F.sum("rows").alias("staged_rows"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )
    text_columns = ["short_question_text", "category"]
    for name in text_columns:
        value_counts_df = (
            filter_not_null(descriptions_df, [name])
            .groupBy("measureid", name)
            .agg(F.sum("rows").alias("rows"))
        )
        most_frequent_df = value_counts_df.groupBy("measureid").agg(
            F.min(F.struct(-F.col("rows"), name))[name].alias(name)
        )
        measures_df = measures_df.join(most_frequent_df, "measureid", "left")
    county_counts_df = (
        filter_age_adjusted(non_null_df)
        .groupBy("measureid")
        .agg(F.count_distinct("locationid").alias("counties"))
    )
    catalog_df = create_literal_df(
        staged_df.sparkSession, zip(catalog.ids), "measureid string"
    ).withColumn("listed", F.lit(True))
    status = F.when(F.isnull("listed"), "not_in_catalog").when(
        F.col("counties") == 0, "no_estimates"
    )
    return (
        measures_df.join(county_counts_df, "measureid", "left")
        .join(catalog_df, "measureid", "full")
        .fillna(0)
        .withColumn("status", status.otherwise("matched"))
        .select(
            "measureid",
            "status",
            "staged_rows",
            "counties",
            *text_columns,
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def approximate_load_counts(staged_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct county and key counts per state and load week, with totals.

    HyperLogLog sketches are built once at the finest grain, then merged for the totals.
    """
    keys_by_metric = {"approx_counties": ["locationid"], "approx_keys": NATURAL_KEY}
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_PRECISION).alias(name)
        for name, key in keys_by_metric.items()
    ]
    has_state = F.isnotnull("stateabbr")
    has_week = F.isnotnull("week_start")
    grain = (
        F.when(has_state & has_week, "state_week")
        .when(has_state, "state")
        .when(has_week, "week")
    )
    return (
        filter_not_null(staged_df, NATURAL_KEY)
        .groupBy("stateabbr", week_start(LOADED_AT).alias("week_start"))
        .agg(F.count("*").alias("rows"), *sketches)
        .cube("stateabbr", "week_start")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
        .select(grain.otherwise("all").alias("grain"), "*")
    )
