"""Select the snapshots for a publish or load job."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.errors import SnapshotError
from shirepulse.frames import union_by_name
from shirepulse.functions.times import format_snapshot_timestamp
from shirepulse.operators.snapshots import get_committed_snapshots, newest
from shirepulse.schema import SNAPSHOT_KEY
from shirepulse.sources.landing import FolderArea, LandingArea
from shirepulse.sources.registry import Registry
from shirepulse.storage.scratch import checkpoint


@dataclass(frozen=True)
class Selection:
    """The ``snapshots`` selected from an area, and the rejected datasets (``refused``) with a ``reason`` for each.

    A job over all datasets skips the rejected ones. A job for a single named ``dataset`` fails fast on
    rejection, before writing anything.
    """

    area: LandingArea
    snapshots: DataFrame
    refused: DataFrame
    dataset: str | None

    def __post_init__(self) -> None:
        if self.dataset is not None and (rejection := self.refused.first()):
            raise SnapshotError(
                f"Dataset {self.dataset!r} is refused: {rejection.reason}."
            )

    def without(self, invalid_df: DataFrame, reason: str) -> "Selection":
        """Return a new selection with the snapshots in ``invalid_df`` rejected for ``reason``."""
        invalid_keys_df = checkpoint(invalid_df.select(SNAPSHOT_KEY).distinct())
        return Selection(
            self.area,
            self.snapshots.join(invalid_keys_df, SNAPSHOT_KEY, "left_anti"),
            union_by_name(
                [self.refused, invalid_keys_df.withColumn("reason", F.lit(reason))]
            ),
            self.dataset,
        )


def select_snapshots(
    area: LandingArea,
    registry: Registry,
    dataset: str | None = None,
    manifest: str | None = None,
    stage_path: str | None = None,
    before: datetime | None = None,
) -> Selection:
    """Select the latest committed snapshot of every registered dataset, or only of ``dataset`` if given.

    With ``dataset``, pass a ``manifest`` path or a ``stage_path`` within the area to select a specific snapshot.
    With ``before``, only snapshots with an earlier timestamp are considered.
    """
    registered_df = registry.datasets.select(
        "dataset_id", F.lit(True).alias("registered")
    )
    if dataset is not None:
        dataset_id = registry.resolve(dataset)
        snapshot_dataset_id, stamp = dataset_id, None
        if manifest:
            area = FolderArea.of_manifest(registered_df.sparkSession, manifest)
            snapshot_dataset_id = area.dataset_id
            stamp = area.stamp
        elif stage_path:
            snapshot_dataset_id, _, stamp = stage_path.rstrip("/").rpartition("/")
        if snapshot_dataset_id != dataset_id:
            raise SnapshotError(
                f"{manifest or stage_path} is not a snapshot of {dataset!r} ({dataset_id})."
            )
        area = area.narrow(dataset_id, stamp)
        registered_df = registered_df.filter(F.col("dataset_id") == dataset_id)
    elif manifest or stage_path:
        raise ValueError("Name the dataset that the snapshot belongs to.")
    reason = F.when(F.isnull("registered"), "unknown_dataset").when(
        F.isnull("stamp"), "no_snapshot"
    )
    candidates_df = (
        get_committed_snapshots(area).filter(
            F.col("stamp") < format_snapshot_timestamp(before)
        )
        if before
        else get_committed_snapshots(area)
    )
    latest_df = checkpoint(
        newest(candidates_df)
        .join(registered_df, "dataset_id", "full")
        .withColumn("reason", reason)
    )
    return Selection(
        area,
        latest_df.filter("reason IS NULL").drop("registered", "reason"),
        latest_df.filter("reason IS NOT NULL").select(*SNAPSHOT_KEY, "reason"),
        dataset,
    )
