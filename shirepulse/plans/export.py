"""Export county tables as CSV, one export per year and measure."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.functions.conversions import nan_as_null
from shirepulse.operators.dashboard import TABLE_COLUMNS, get_measure_slice, value_order
from shirepulse.operators.models import long_measures
from shirepulse.operators.ordering import sort_with_salt
from shirepulse.sources.catalog import Catalog
from shirepulse.storage import files
from shirepulse.storage.csv_folders import CSV_OPTIONS, write_csv_folders

# Display headers for the county table's columns.
HEADERS = ["FIPS", "County", "State", "State Name", "Population", "Prevalence (%)"]

_NAME_PREFIX = "county_health"
_NAME_PATTERN = rf"^{_NAME_PREFIX}_(.+)_(-?\d+)\.csv$"
_EXPORT_SCHEMA = "fips string, county string, state_code string, state_name string, population int, prevalence_pct double"


def _write_exports(
    rows: DataFrame, target: str, required_names: Iterable[str]
) -> list[str]:
    name = F.concat(
        F.concat_ws("_", F.lit(_NAME_PREFIX), "measureid", "year"), F.lit(".csv")
    )
    ordered = sort_with_salt(
        rows.select(name.alias("export_name"), *TABLE_COLUMNS),
        ["export_name", *value_order()],
    )
    formatted = ordered.withColumn("data_value", nan_as_null("data_value")).toDF(
        "export_name", *HEADERS
    )
    return write_csv_folders(formatted, "export_name", target, required_names)


def export_slice(staged: DataFrame, year: int, measureid: str, target: str) -> str:
    """Create or overwrite ``<target>/county_health_<measureid>_<year>.csv`` and return its path.

    The export is a folder of part files, each with a header. In file name order, rows are sorted by descending value.
    """
    name = f"{_NAME_PREFIX}_{measureid}_{year}.csv"
    (folder,) = _write_exports(
        get_measure_slice(staged, year, measureid), target, [name]
    )
    return folder


def export_all_slices(staged: DataFrame, catalog: Catalog, target: str) -> list[str]:
    """Create or overwrite the exports for every year and catalog measure with a single sort, and return their paths.

    If a slice no longer has any rows, its existing export is overwritten with an empty one.
    """
    matches = (
        re.match(_NAME_PATTERN, name)
        for name in files.list_folder_names(
            files.qualify_path(staged.sparkSession, target)
        )
    )
    existing_names = [
        match[0] for match in matches if match and match[1] in catalog.ids
    ]
    rows = long_measures(staged).filter(
        F.isnotnull("year") & F.col("measureid").isin(catalog.ids)
    )
    return _write_exports(rows, target, existing_names)


def read_exports(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read CSV exports, treating empty fields as null."""
    return spark.read.schema(_EXPORT_SCHEMA).options(**CSV_OPTIONS).csv(list(folders))


def summarize_exports(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read back exports and compute control totals: row count, null count, distinct FIPS count and value sum."""
    folder_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    totals = (
        read_exports(spark, folders)
        .withColumn("export_name", folder_name)
        .groupBy("export_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("prevalence_pct")).alias("empty_values"),
            F.count_distinct("fips").alias("distinct_fips"),
            F.sum("prevalence_pct").alias("value_sum"),
        )
    )
    return totals.select(
        "export_name",
        F.regexp_extract("export_name", _NAME_PATTERN, 2).cast("int").alias("year"),
        F.regexp_extract("export_name", _NAME_PATTERN, 1).alias("measureid"),
        *totals.columns[1:],
    )
