"""Readers for the standard input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from shirepulse.schema import BUSINESS_COLUMNS, LOADED_AT
from shirepulse.storage import files

# Explicit schemas avoid a schema inference job, and columns missing from a file are read as null.
SCHEMAS = {
    "raw_estimates": (
        ", ".join(f"{name} string" for name in BUSINESS_COLUMNS)
        + ", geolocation struct<type: string, coordinates: array<double>>"
        + f", computed_region string, {LOADED_AT} timestamp_ntz"
    ),
    "portal_records": "row_id bigint, payload string",
    "snapshot_pages": (
        "dataset_id string, stamp string, file_name string, body string, arrived_at timestamp_ntz"
    ),
    "snapshot_manifests": "dataset_id string, stamp string, body string, arrived_at timestamp_ntz",
    "dataset_registry": "dataset_id string, dataset_name string",
    "county_boundaries": "feature_id string, feature_name string, geometry_json string",
    "measure_catalog": (
        "measureid string, category string, display_label string, mart_column string,"
        " category_pos int, label_pos int, mart_pos int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard input table."""
    return files.join(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a standard input table as a stream, in micro-batches small enough to replay after a failure."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only through a glob pattern; this one matches just the table.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
