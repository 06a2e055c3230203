"""Publish the model layers to a warehouse, running data quality checks between layers."""

from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from shirepulse.operators import models, quality
from shirepulse.operators.quality import QualityReport
from shirepulse.schema import LOADED_AT
from shirepulse.sources.catalog import Catalog
from shirepulse.storage.table import Table
from shirepulse.storage.warehouse import (
    LONG_MEASURES,
    MART,
    RAW,
    STAGING,
    Warehouse,
    parquet_relation,
)


class BuildMode(StrEnum):
    """Whether a failed staging check blocks downstream layers (strict) or is only reported (warn)."""

    STRICT = "strict"
    WARN = "warn"


class Layer(NamedTuple):
    """The build status of a layer. ``failed`` means that it was published but failed its own checks."""

    name: str
    stored_as: str
    status: str = "skipped"
    row_count: int | None = None
    failed_checks: int | None = None

    def published(self, report: QualityReport) -> "Layer":
        """Return a copy marked as published, with the status and counts from its quality report."""
        status = "ok" if report.passed else "failed"
        return self._replace(
            status=status, row_count=report.rows, failed_checks=len(report.failures)
        )


@dataclass
class BuildResult:
    """The status of the three layers and the results of all checks that ran."""

    staging: Layer = Layer("staging", "view")
    long_measures: Layer = Layer("long_measures", "view")
    mart: Layer = Layer("mart", "table")
    checks: QualityReport = QualityReport()

    @property
    def layers(self) -> list[Layer]:
        """The layers in build order."""
        return [self.staging, self.long_measures, self.mart]


def _staging_sql_for_table(warehouse: Warehouse, raw_name: str) -> str:
    return models.staging_view_sql(raw_name, warehouse.spark.table(raw_name).columns)


def publish_staging(warehouse: Warehouse, raw_name: str | None = None) -> DataFrame:
    """Define the staging view over the SQL relation ``raw_name``, by default the warehouse's raw table."""
    if raw_name is None:
        warehouse.attach(RAW)
    return warehouse.publish_view(
        STAGING, _staging_sql_for_table(warehouse, raw_name or warehouse.sql_name(RAW))
    )


def publish_long_measures(warehouse: Warehouse, raw_name: str | None = None) -> None:
    """Define the long-format view, pinned to the current raw table version so later rejected loads cannot affect it.

    A ``raw_name`` outside the warehouse is not versioned, so use a unique name for each load.
    """
    raw_name = raw_name or parquet_relation(
        warehouse.spark, *warehouse.table(RAW).folders()
    )
    warehouse.publish_view(
        LONG_MEASURES,
        models.long_measures_view_sql(_staging_sql_for_table(warehouse, raw_name)),
    )
    warehouse.approve_raw(raw_name)


def publish_mart(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Overwrite the mart table, sorted by state and county name."""
    return warehouse.publish_table(MART, models.sort_mart(mart))


def build_models(
    warehouse: Warehouse,
    catalog: Catalog,
    mode: BuildMode | str = BuildMode.STRICT,
    raw_name: str | None = None,
) -> BuildResult:
    """Publish staging, long measures and the mart in order. Skipped layers are left unchanged."""
    is_strict = BuildMode(mode) is BuildMode.STRICT
    result = BuildResult()
    staged = publish_staging(warehouse, raw_name)
    result.checks = quality.check_staging(staged, catalog.categories)
    result.staging = result.staging.published(result.checks)
    if is_strict and not result.checks.passed:
        return result
    publish_long_measures(warehouse, raw_name)
    result.long_measures = result.long_measures.published(
        QualityReport(rows=models.count_long_rows(staged))
    )
    mart = publish_mart(warehouse, models.build_county_mart(staged, catalog))
    mart_checks = quality.check_mart(mart)
    result.mart = result.mart.published(mart_checks)
    result.checks += mart_checks
    return result


def quarantine_bad_rows(
    raw: DataFrame, catalog: Catalog, valid_table: Table, quarantine_table: Table
) -> None:
    """Write the rows that pass all staging checks to ``valid_table`` and quarantine the rest with reasons."""
    valid_rows, invalid_rows = quality.split_valid_invalid_rows(
        models.stage(raw, keep=[LOADED_AT]), catalog.categories
    )
    quarantine_table.replace(invalid_rows)
    valid_table.replace(valid_rows)
