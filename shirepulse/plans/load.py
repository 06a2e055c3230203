"""Load snapshot pages into raw tables. Each load atomically overwrites the table or its datasets' partitions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.functions.times import utc_literal
from shirepulse.operators.discovery import (
    ALL_FIELDS_PARSER,
    infer_columns,
    parse_records,
)
from shirepulse.operators.pages import (
    BUSINESS_FIELDS_PARSER,
    explode_page_records,
    rejects,
)
from shirepulse.operators.snapshots import listed_pages
from shirepulse.plans.selection import Selection, select_snapshots
from shirepulse.schema import SNAPSHOT_KEY, LOADED_AT, PAGE_KEY
from shirepulse.sources.landing import LandingArea
from shirepulse.sources.registry import Registry
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.scratch import materialize
from shirepulse.storage.table import Table
from shirepulse.storage.warehouse import RAW, Relation, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The loaded ``rows``, their count, and the rejected datasets (``refused``) with a reason for each."""

    rows: DataFrame
    row_count: int
    refused: DataFrame


@dataclass(frozen=True)
class ReloadResult:
    """The ``stamp``, ``row_count`` and ``reloaded`` flag of each stored dataset, plus the rejected datasets."""

    datasets: DataFrame
    refused: DataFrame


def _overwrite_raw_table(
    warehouse: Warehouse,
    table: Relation,
    df: DataFrame,
    loaded_at: datetime | None,
    rejected_df: DataFrame,
) -> LoadResult:
    loaded_df = warehouse.publish_table(
        table, df.withColumn(LOADED_AT, utc_literal(loaded_at))
    )
    result = LoadResult(loaded_df, warehouse.table(table).written_rows(), rejected_df)
    logger.info("%s now has %d rows", warehouse.sql_name(table), result.row_count)
    return result


def load_declared(
    area: LandingArea,
    registry: Registry,
    warehouse: Warehouse,
    dataset: str | None = None,
    stage_path: str | None = None,
    loaded_at: datetime | None = None,
    table: Relation = RAW,
) -> LoadResult:
    """Load the manifest's pages into the raw ``table`` with a fixed schema, skipping malformed input.

    The schema consists of the snapshot key, the 21 business columns as strings, and the load timestamp.
    Use ``quarantine_rejects`` to capture the skipped input.
    """
    selection = select_snapshots(area, registry, dataset, stage_path=stage_path)
    pages_df = selection.area.pages(
        listed_pages(selection.snapshots), BUSINESS_FIELDS_PARSER
    ).drop("file_name")
    return _overwrite_raw_table(
        warehouse, table, explode_page_records(pages_df), loaded_at, selection.refused
    )


def _read_with_inferred_schema(selection: Selection) -> tuple[DataFrame, Selection]:
    """Read all page files in the selection. Return the records and selection, excluding snapshots with a bad page."""
    area = selection.area
    records_df = materialize(
        parse_records(
            area.pages(area.page_files(selection.snapshots), ALL_FIELDS_PARSER)
        )
    )
    selection = selection.without(records_df.filter("keys IS NULL"), "bad_page")
    # At most one row per dataset. Without the broadcast hint, every pass over the records would shuffle them.
    rejected_keys_df = F.broadcast(selection.refused.select(SNAPSHOT_KEY))
    return (
        infer_columns(records_df.join(rejected_keys_df, SNAPSHOT_KEY, "left_anti")),
        selection,
    )


def load_inferred(
    area: LandingArea,
    registry: Registry,
    warehouse: Warehouse,
    dataset: str | None = None,
    manifest: str | None = None,
    loaded_at: datetime | None = None,
    table: Relation = RAW,
) -> LoadResult:
    """Overwrite the raw ``table`` using an inferred schema, with one column per key found in any record.

    Reads every page file in the selected snapshots, including those not listed in the manifest. The entire dataset
    is rejected if any of its pages is not a JSON array containing only objects.
    """
    records_df, selection = _read_with_inferred_schema(
        select_snapshots(area, registry, dataset, manifest)
    )
    return _overwrite_raw_table(
        warehouse, table, records_df, loaded_at, selection.refused
    )


def reload_changed(
    area: LandingArea,
    registry: Registry,
    table: MultipartTable,
    datasets: Sequence[str] | None = None,
    before: datetime | None = None,
) -> ReloadResult:
    """Reload only datasets whose latest snapshot is newer than the stored one, reading as ``load_inferred`` does.

    The table is partitioned by dataset, so unchanged and rejected datasets keep their existing rows. ``datasets``
    limits the load to a subset of the registry, and ``before`` excludes snapshots taken at or after that time.
    """
    spark = table.spark
    selection = select_snapshots(area, registry, before=before)
    if datasets is not None:
        is_requested = F.col("dataset_id").isin(
            [registry.resolve(name) for name in datasets]
        )
        selection = Selection(
            area,
            selection.snapshots.filter(is_requested),
            selection.refused.filter(is_requested),
            None,
        )
    stored_df = create_literal_df(
        spark, table.labels().items(), "dataset_id string, stored string"
    )
    changed_df = selection.snapshots.join(stored_df, "dataset_id", "left").filter(
        "stored IS NULL OR stamp > stored"
    )
    records_df, selection = _read_with_inferred_schema(
        replace(selection, snapshots=changed_df)
    )
    reloaded_stamps = dict(selection.snapshots.select(SNAPSHOT_KEY).collect())
    table.replace_parts(records_df, F.col("dataset_id"), reloaded_stamps)

    report_rows = [
        (dataset_id, stamp, dataset_id in reloaded_stamps)
        for dataset_id, stamp in table.labels().items()
    ]
    counts_df = table.read().groupBy("dataset_id").agg(F.count("*").alias("row_count"))
    report_df = create_literal_df(
        spark, report_rows, "dataset_id string, stamp string, reloaded boolean"
    )
    return ReloadResult(
        report_df.join(counts_df, "dataset_id", "left").fillna(0), selection.refused
    )


def quarantine_rejects(
    area: LandingArea,
    registry: Registry,
    quarantine_table: Table,
    dataset: str | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """Upsert the rejects that ``load_declared`` skips into the quarantine table and return the full table."""
    selection = select_snapshots(area, registry, dataset, stage_path=stage_path)
    listed_pages_df = materialize(listed_pages(selection.snapshots))
    quarantine_table.upsert(
        rejects(selection.area, listed_pages_df), [*PAGE_KEY, "element_pos"]
    )
    return quarantine_table.read()
