"""Helpers for reading the standard input tables and creating scratch locations for query output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shirepulse.operators import estimates, models
from shirepulse.schema import ESTIMATE_KEY
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.landing import ArchivedArea, FolderArea
from shirepulse.sources.registry import Registry
from shirepulse.sources.tables import read_table
from shirepulse.storage.scratch import materialize, new_scratch_folder
from shirepulse.storage.table import Table
from shirepulse.storage.warehouse import Warehouse

# Default query filters.
DEFAULT_YEAR = 2023
DEFAULT_MEASURE = "DIABETES"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table."""
    return read_table(spark, data_dir, "raw_estimates")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table and apply the staging model."""
    return models.stage(raw(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the measure catalog."""
    return Catalog.from_table(read_table(spark, data_dir, "measure_catalog"))


def read_clean_estimates(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the clean estimates, optionally filtered to one year."""
    df = estimates.clean_estimates(staged(spark, data_dir), catalog(spark, data_dir))
    return df if year is None else df.filter(df["year"] == year)


def materialize_estimates(
    spark: SparkSession, data_dir: str, *columns: str, year: int | None = None
) -> DataFrame:
    """Materialize the key, value and extra ``columns`` of the clean estimates for reuse across multiple passes."""
    return materialize(
        read_clean_estimates(spark, data_dir, year).select(
            *ESTIMATE_KEY, "data_value", *columns
        )
    )


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county boundary features."""
    return read_table(spark, data_dir, "county_boundaries")


def registry(spark: SparkSession, data_dir: str) -> Registry:
    """Return the registry of datasets that may be loaded from the landing area."""
    return Registry(read_table(spark, data_dir, "dataset_registry"))


def archive(spark: SparkSession, data_dir: str) -> ArchivedArea:
    """Return the archived landing area."""
    return ArchivedArea(
        *(
            read_table(spark, data_dir, name)
            for name in ("snapshot_manifests", "snapshot_pages")
        )
    )


def unpack_landing_area(spark: SparkSession, data_dir: str) -> FolderArea:
    """Unpack the archived landing area into a scratch folder for jobs that read or copy files."""
    return archive(spark, data_dir).unpack(new_scratch_folder(spark, "landing"))


def new_table(spark: SparkSession, name: str, target: str | None = None) -> Table:
    """Return a table at ``target``, defaulting to a new shared scratch folder."""
    return Table(spark, target or new_scratch_folder(spark, name))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with unique namespaces in a new shared scratch folder."""
    return Warehouse(
        spark, new_scratch_folder(spark, "warehouse"), f"health_{uuid.uuid4().hex[:12]}"
    )


def stored(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with ``df`` and read it back."""
    table.replace(df)
    return table.read()
