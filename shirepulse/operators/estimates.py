"""Cleaned estimates: one valid age-adjusted value per county, year and catalog measure.

The long table keeps duplicates and county name variants because the dashboard expects them. Statistics must
count each county once, so they all use these deduplicated estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import filter_not_null
from shirepulse.functions.conversions import is_percentage, nan_as_null
from shirepulse.operators.models import filter_age_adjusted, pivot
from shirepulse.schema import ESTIMATE_KEY
from shirepulse.sources.catalog import Catalog


def get_county_attributes(staged: DataFrame) -> DataFrame:
    """Return one row per county id with its minimum state code and maximum adult population (``adults``)."""
    # min() on a string column needs a sort aggregate, so reduce the rows with a hash aggregate first.
    return (
        filter_not_null(staged, ["locationid"])
        .groupBy("locationid", "stateabbr")
        .agg(F.max("totalpop18plus").alias("adults"))
        .groupBy("locationid")
        .agg(F.min("stateabbr").alias("stateabbr"), F.max("adults").alias("adults"))
    )


def filter_valid_rows(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep staged rows that have a county id, a year, a catalog measure and a value between 0 and 100."""
    catalog_rows = staged.filter(F.col("measureid").isin(catalog.ids))
    return filter_not_null(catalog_rows, ["locationid", "year"]).filter(
        is_percentage("data_value")
    )


def clean_estimates(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate estimates, keeping the maximum valid value and the widest confidence limits reported for it.

    Select only the columns you need so that Spark can prune the limit aggregates or the county join.
    """

    def max_limit_at_max_value(limit: Column) -> Column:
        return F.max(F.struct("data_value", limit.alias("limit")))["limit"]

    estimates = (
        filter_valid_rows(filter_age_adjusted(staged), catalog)
        .groupBy(ESTIMATE_KEY)
        .agg(
            F.max("data_value").alias("data_value"),
            (-max_limit_at_max_value(-nan_as_null("low_confidence_limit"))).alias(
                "low_limit"
            ),
            max_limit_at_max_value(nan_as_null("high_confidence_limit")).alias(
                "high_limit"
            ),
        )
    )
    # Every estimate has a matching county. A left join lets Spark eliminate the join when its columns are unused.
    return estimates.join(get_county_attributes(staged), "locationid", "left").select(
        *ESTIMATE_KEY, "stateabbr", "adults", "data_value", "low_limit", "high_limit"
    )


def collect_measure_ids(estimates: DataFrame) -> list[str]:
    """Collect the sorted, distinct measure ids of cleaned estimates. The catalog bounds the result size."""
    return sorted(
        row.measureid for row in estimates.select("measureid").distinct().collect()
    )


def assemble_vectors(
    estimates: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot cleaned estimates into one ``vector`` per key, in ``measures`` order, with null for missing values."""
    columns = {measureid: f"entry_{i}" for i, measureid in enumerate(measures)}
    return pivot(estimates, keys, columns).select(
        *keys, F.array(*columns.values()).cast("array<double>").alias("vector")
    )
