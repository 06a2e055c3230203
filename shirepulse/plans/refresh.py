"""End-to-end refresh, from the paginated source to the validated mart.

Every step overwrites its output atomically, so retrying the same call after a failure at any point produces the
same tables. A retry with the same ``run_time`` also reuses a fully landed snapshot.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from shirepulse.functions.times import to_naive_utc
from shirepulse.operators import models, quality
from shirepulse.operators.quality import QualityReport
from shirepulse.plans.build import (
    Layer,
    build_models,
    publish_long_measures,
    publish_mart,
    publish_staging,
)
from shirepulse.plans.extract import SourceConfig, extract_snapshot
from shirepulse.plans.load import load_declared, load_inferred
from shirepulse.plans.publish import publish_snapshots
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.landing import FolderArea
from shirepulse.sources.registry import Registry
from shirepulse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LocalRefreshResult:
    """The new ``mart`` rows, whether they replaced the stored mart, and the results of all 13 quality checks."""

    mart: DataFrame
    published: bool
    checks: QualityReport


class StepResult(NamedTuple):
    """The result of one refresh step. ``amount`` is the number of rows or files written, or of failed checks."""

    name: str
    status: str
    amount: int | None


@dataclass(frozen=True)
class PublishedRefreshResult:
    """The results of each step and of the quality checks that ran."""

    steps: list[StepResult]
    checks: QualityReport


def refresh_local(
    source: SourceConfig,
    registry: Registry,
    dataset: str,
    landing_root: str,
    warehouse: Warehouse,
    catalog: Catalog,
    run_time: datetime | None = None,
) -> LocalRefreshResult:
    """Extract, load directly from the landing area with an inferred schema, then build and validate the models.

    Intended for development: all checks run and the new mart is returned even if some fail. The stored long-format
    view and mart are replaced only if the staging checks pass.
    """
    spark = warehouse.spark
    run_time = to_naive_utc(run_time)
    snapshot = extract_snapshot(
        spark, source, registry, dataset, landing_root, run_time
    )
    load_inferred(
        FolderArea.at(spark, landing_root),
        registry,
        warehouse,
        dataset,
        snapshot.manifest,
        run_time,
    )
    staged_df = publish_staging(warehouse)
    staging_checks = quality.check_staging(staged_df, catalog.categories)
    mart_df = models.build_county_mart(staged_df, catalog)
    if staging_checks.passed:
        publish_long_measures(warehouse)
        mart_df = publish_mart(warehouse, mart_df)
    return LocalRefreshResult(
        mart_df, staging_checks.passed, staging_checks + quality.check_mart(mart_df)
    )


def _write_step_result(layer: Layer) -> StepResult:
    return StepResult(
        layer.name, "skipped" if layer.row_count is None else "ok", layer.row_count
    )


def _check_step_result(layer: Layer) -> StepResult:
    return StepResult(f"{layer.name}_checks", layer.status, layer.failed_checks)


def refresh_published(
    source: SourceConfig,
    registry: Registry,
    dataset: str,
    landing_root: str,
    shared_root: str,
    warehouse: Warehouse,
    catalog: Catalog,
    run_time: datetime | None = None,
) -> PublishedRefreshResult:
    """Run the production refresh: extract, publish to shared storage, load from it, and build with checks enforced."""
    spark = warehouse.spark
    run_time = to_naive_utc(run_time)
    snapshot = extract_snapshot(
        spark, source, registry, dataset, landing_root, run_time
    )
    landing_area = FolderArea.at(spark, landing_root)
    publish_result = publish_snapshots(
        landing_area, registry, shared_root, dataset, snapshot.manifest
    )
    stage_path = publish_result.published.first().stage_path
    load_result = load_declared(
        publish_result.stage, registry, warehouse, dataset, stage_path, run_time
    )
    build_result = build_models(warehouse, catalog)
    steps = [
        StepResult("extract", "ok", snapshot.total_records),
        StepResult("publish", "ok", publish_result.files_copied),
        StepResult("load", "ok", load_result.row_count),
        _write_step_result(build_result.staging),
        _check_step_result(build_result.staging),
        _write_step_result(build_result.long_measures),
        _write_step_result(build_result.mart),
        _check_step_result(build_result.mart),
    ]
    return PublishedRefreshResult(steps, build_result.checks)
