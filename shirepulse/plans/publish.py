"""Copy snapshots from the landing area to shared storage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.operators.snapshots import listed_pages
from shirepulse.plans.selection import select_snapshots
from shirepulse.schema import SNAPSHOT_KEY, PAGE_KEY
from shirepulse.sources.landing import MANIFEST, FolderArea, stage_path
from shirepulse.sources.registry import Registry
from shirepulse.storage import files

STAGE_PREFIX = "raw"


@dataclass(frozen=True)
class PublishResult:
    """The ``stage`` to load from, the ``published`` snapshots with their stage paths, and the rejected datasets."""

    stage: FolderArea
    published: DataFrame
    refused: DataFrame
    files_copied: int


def get_stage_area(
    spark: SparkSession, target: str, prefix: str = STAGE_PREFIX
) -> FolderArea:
    """Return the area holding snapshots published to ``target`` under a prefix such as ``raw`` or ``archive/v2``."""
    return FolderArea.at(spark, files.join(str(target), *prefix.strip("/").split("/")))


def copy_snapshots(
    source: FolderArea, snapshots_df: DataFrame, stage: FolderArea
) -> int:
    """Copy each snapshot's manifest and listed pages byte for byte, and return the number of files copied.

    Manifests are copied in a second job after all pages are written, so an interrupted run never publishes a
    partial snapshot and is safe to retry.
    """

    def copy_to_stage(df: DataFrame, file_name: Column) -> int:
        return files.copy_files(
            df.withColumns(
                {"source": source.uri(file_name), "target": stage.uri(file_name)}
            )
        )

    page_count = copy_to_stage(listed_pages(snapshots_df), F.col("file_name"))
    return page_count + copy_to_stage(snapshots_df, F.lit(MANIFEST))


def publish_snapshots(
    area: FolderArea,
    registry: Registry,
    target: str,
    dataset: str | None = None,
    manifest: str | None = None,
    prefix: str = STAGE_PREFIX,
) -> PublishResult:
    """Copy each selected snapshot to ``<target>/<prefix>/<dataset_id>/<stamp>/``.

    Defaults to the latest snapshot of every registered dataset. Corrupt files are copied as is, but a snapshot
    is rejected if a page listed in its manifest is missing.
    """
    selection = select_snapshots(area, registry, dataset, manifest)
    files_df = selection.area.page_files(selection.snapshots)
    selection = selection.without(
        listed_pages(selection.snapshots).join(files_df, PAGE_KEY, "left_anti"),
        "missing_page",
    )
    stage = get_stage_area(area.spark, target, prefix)
    files_copied = copy_snapshots(selection.area, selection.snapshots, stage)
    published_df = selection.snapshots.select(
        *SNAPSHOT_KEY, stage_path().alias("stage_path")
    )
    return PublishResult(stage, published_df, selection.refused, files_copied)
