"""Backfill a warehouse from a snapshot archive, serving each dataset's latest snapshot that passes the checks.

Each step processes all snapshots together, keyed by folder, so the Spark job count does not grow with their number.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.operators import models, quality
from shirepulse.operators.audit import filter_valid_manifests
from shirepulse.operators.pages import (
    BUSINESS_FIELDS_PARSER,
    RECORD_COUNT_PARSER,
    count_records,
    explode_page_records,
)
from shirepulse.operators.snapshots import get_committed_snapshots, listed_pages
from shirepulse.plans.publish import STAGE_PREFIX, copy_snapshots, get_stage_area
from shirepulse.schema import SNAPSHOT_KEY
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.landing import MANIFEST, FolderArea, stage_path
from shirepulse.sources.registry import Registry
from shirepulse.storage import files
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.scratch import checkpoint
from shirepulse.storage.table import Table


@dataclass(frozen=True)
class BackfillResult:
    """The status of the ``snapshots``, the results of their ``checks``, and the stored ``marts``.

    ``unserved`` lists the registered datasets without a passing snapshot. Their existing marts are left unchanged.
    """

    snapshots: DataFrame
    checks: DataFrame
    marts: DataFrame
    unserved: DataFrame


def _stage_snapshots(raw: DataFrame) -> DataFrame:
    """Stage snapshots, nulling malformed years so they cannot fail the batch. Affected snapshots are not served."""
    return models.stage(
        raw.withColumn(
            "year", F.when(~F.expr(models.HAS_MALFORMED_YEAR), F.col("year"))
        ),
        keep=SNAPSHOT_KEY,
    )


def _check_snapshots(
    snapshots: DataFrame, raw: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return ``raw_rows``, ``outcomes`` and ``failed_checks`` per snapshot. A malformed year nulls the last two."""
    has_malformed_year = F.expr(models.HAS_MALFORMED_YEAR)
    raw_stats = raw.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("raw_rows"), F.bool_or(has_malformed_year).alias("malformed")
    )
    check_results = quality.compute_staging_check_results(
        _stage_snapshots(raw), catalog.categories, by=SNAPSHOT_KEY
    )
    failure_count = F.zeroifnull(
        F.array_size(F.filter("outcomes", lambda result: result["violations"] > 0))
    )
    can_stage = ~F.col("malformed").eqNullSafe(True)
    return (
        snapshots.join(raw_stats, SNAPSHOT_KEY, "left")
        .join(check_results, SNAPSHOT_KEY, "left")
        .select(
            *SNAPSHOT_KEY,
            F.zeroifnull("raw_rows").alias("raw_rows"),
            F.when(can_stage, failure_count).alias("failed_checks"),
            F.when(can_stage, F.col("outcomes")).alias("outcomes"),
        )
    )


def _with_status(check_results: DataFrame) -> DataFrame:
    passed = F.col("failed_checks") == 0
    latest_passing = F.max(F.when(passed, F.col("stamp"))).over(
        Window.partitionBy("dataset_id")
    )
    status = (
        F.when(F.col("stamp") == latest_passing, "served")
        .when(passed, "superseded")
        .otherwise("held_back")
    )
    return check_results.withColumn("status", status)


def _build_report(
    snapshot_results: DataFrame, marts: DataFrame, catalog: Catalog, prefix: str
) -> DataFrame:
    row_sum = F.aggregate(
        F.array_compact(F.array(catalog.mart_columns)),
        F.lit(0.0),
        lambda acc, value: acc + value,
    )
    totals = marts.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("mart_rows"), F.sum(row_sum).alias("value_sum")
    )
    return snapshot_results.join(totals, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        F.concat_ws("/", F.lit(prefix.strip("/")), stage_path(), F.lit(MANIFEST)).alias(
            "manifest_key"
        ),
        "raw_rows",
        "failed_checks",
        "status",
        *(
            F.when(F.col("status") == "served", F.zeroifnull(name)).alias(name)
            for name in ("mart_rows", "value_sum")
        ),
    )


def backfill(
    area: FolderArea,
    registry: Registry,
    catalog: Catalog,
    target: str,
    prefix: str = STAGE_PREFIX,
) -> BackfillResult:
    """Publish every valid snapshot of the registered datasets under ``<target>/<prefix>``, then load and check each.

    Records are loaded into ``<target>/warehouse/raw``. Each dataset's part of ``<target>/warehouse/marts`` is
    replaced with the mart of its latest snapshot that passes the staging checks. The backfill is idempotent.
    """
    spark = area.spark
    candidates = checkpoint(registry.only_registered(get_committed_snapshots(area)))
    valid_snapshots = checkpoint(
        filter_valid_manifests(
            candidates,
            count_records(area.pages(listed_pages(candidates), RECORD_COUNT_PARSER)),
        )
    )
    stage_area = get_stage_area(spark, target, prefix)
    copy_snapshots(area, valid_snapshots, stage_area)

    raw = Table(spark, files.join(target, "warehouse", "raw"))
    raw.replace(
        explode_page_records(
            stage_area.pages(
                listed_pages(valid_snapshots), BUSINESS_FIELDS_PARSER
            ).drop("file_name")
        )
    )
    snapshot_results = checkpoint(
        _with_status(_check_snapshots(valid_snapshots, raw.read(), catalog))
    )

    served = snapshot_results.filter("status = 'served'").select(SNAPSHOT_KEY)
    marts = MultipartTable(spark, files.join(target, "warehouse", "marts"))
    # Broadcast the served snapshot keys (one per dataset). Without the hint, the join may shuffle all records.
    mart = models.build_county_mart(
        _stage_snapshots(
            raw.read().join(F.broadcast(served), SNAPSHOT_KEY, "left_semi")
        ),
        catalog,
        by=SNAPSHOT_KEY,
    )
    marts.replace_parts(mart, F.col("dataset_id"), dict(served.collect()))
    stored_marts = marts.read()
    return BackfillResult(
        _build_report(snapshot_results, stored_marts, catalog, prefix),
        snapshot_results.select(*SNAPSHOT_KEY, F.inline("outcomes")),
        stored_marts,
        registry.datasets.join(served, "dataset_id", "left_anti"),
    )
