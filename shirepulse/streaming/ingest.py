"""Ingest each snapshot exactly once, as soon as its manifest and all its pages have arrived and pass validation."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shirepulse.frames import union_by_name
from shirepulse.operators.audit import audit_snapshots
from shirepulse.operators.pages import count_records, explode_page_records
from shirepulse.operators.snapshots import listed_pages, parse_manifests
from shirepulse.schema import SNAPSHOT_KEY, PAGE_KEY
from shirepulse.sources.registry import Registry
from shirepulse.storage import files
from shirepulse.storage.scratch import materialize, scratch_scope
from shirepulse.streaming.job import StreamJob


def _audit_file_metadata(file_metadata: DataFrame) -> DataFrame:
    """Audit snapshots from their file metadata. Rows with a null ``file_name`` are manifests."""
    return audit_snapshots(
        file_metadata.filter("file_name IS NULL"),
        file_metadata.filter("file_name IS NOT NULL"),
    )


class SnapshotIngest(StreamJob):
    """Tracks ``admitted`` and ``refused`` snapshots and appends the records of admitted ones to ``history``.

    Files can arrive out of order and days apart. A snapshot is validated whenever one of its files arrives, and is
    permanently rejected once no later file could make it valid. Until then, its file metadata and record counts are
    stored in ``pending`` and its pages are staged in per-batch directories. Snapshots can therefore be of any size,
    and a batch reads only its own pages and those of the snapshots it admits.
    """

    def __init__(self, spark: SparkSession, root: str, registry: Registry) -> None:
        super().__init__(spark, root)
        self.registry = registry
        self.history = self._table("raw_history")
        self.admitted = self._table("admitted")
        self.refused = self._table("refused")
        self.pending = self._table("pending")

    def start(
        self,
        manifests: DataFrame,
        pages: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on manifest and page streams that have the schemas of the archived landing area tables."""
        return self._start(union_by_name([pages, manifests]), trigger_interval)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        staging_dir = files.join(self.root, "waiting", f"{batch_id}-{uuid.uuid4().hex}")
        pages = batch.filter("file_name IS NOT NULL").select(*PAGE_KEY, "body")
        with scratch_scope():
            affected_keys = materialize(
                self._unsettled(batch.select(SNAPSHOT_KEY).distinct())
            )
            file_metadata = materialize(self._noted(batch, affected_keys, staging_dir))
            final_statuses = materialize(self._verdicts(affected_keys, file_metadata))
            ready_manifests = file_metadata.filter("file_name IS NULL").join(
                final_statuses.filter("status = 'sound'"), SNAPSHOT_KEY, "left_semi"
            )
            ready_page_metadata = materialize(
                file_metadata.join(listed_pages(ready_manifests), PAGE_KEY, "left_semi")
            )
            pending_files = self._unsettled(file_metadata).join(
                final_statuses, SNAPSHOT_KEY, "left_anti"
            )

            previous_dirs = [
                row.room
                for row in ready_page_metadata.select("room").distinct().collect()
                if row.room != staging_dir
            ]
            staged_pages = self.spark.read.schema(pages.schema).parquet(*previous_dirs)
            admitted_pages = pages.unionByName(staged_pages).join(
                ready_page_metadata, PAGE_KEY, "left_semi"
            )
            self.history.append(
                explode_page_records(admitted_pages.drop("file_name")), batch_id
            )
            ready_times = (
                ready_manifests.unionByName(ready_page_metadata)
                .groupBy(SNAPSHOT_KEY)
                .agg(F.max("arrived_at").alias("ready_at"))
            )
            self.admitted.append(ready_times, batch_id)
            self.refused.append(final_statuses.filter("status <> 'sound'"), batch_id)
            pages.join(
                pending_files.filter("records IS NOT NULL"), PAGE_KEY, "left_semi"
            ).write.parquet(staging_dir)
            # Update the pending table last so that a replayed batch starts from the same files.
            self.pending.replace(pending_files, batch_id)

    def loaded_snapshots(self) -> DataFrame:
        """Return admitted snapshots with their row and county counts, flagging the latest for each dataset."""
        admitted = self.admitted.read()
        by_snapshot = self.history.read().groupBy(SNAPSHOT_KEY)
        counts = by_snapshot.agg(
            F.count("*").alias("loaded_rows"),
            F.count_distinct("locationid").alias("distinct_counties"),
        )
        latest_stamps = admitted.groupBy("dataset_id").agg(
            F.max("stamp").alias("newest")
        )
        return (
            admitted.join(latest_stamps, "dataset_id")
            .join(counts, SNAPSHOT_KEY, "left")
            .fillna(0)
            .select(
                *counts.columns,
                "ready_at",
                (F.col("stamp") == F.col("newest")).alias("is_current"),
            )
        )

    def unloaded_snapshots(self) -> DataFrame:
        """Return every snapshot that was seen but not admitted, with the reason in ``status``.

        Rejected snapshots have ``is_final`` set and need a new extract. The rest are waiting for their manifest or
        pages: ``waiting_since`` is the arrival time of the first file and ``missing_pages`` counts outstanding pages.
        """
        pending = self.pending.read()
        first_arrivals = pending.groupBy(SNAPSHOT_KEY).agg(
            F.min("arrived_at").alias("waiting_since")
        )
        pending_statuses = _audit_file_metadata(pending).select(
            *SNAPSHOT_KEY, "status", F.lit(False).alias("is_final"), "missing_pages"
        )
        return union_by_name(
            [
                pending_statuses.join(first_arrivals, SNAPSHOT_KEY),
                self.refused.read().withColumn("is_final", F.lit(True)),
            ]
        )

    def vacated_folders(self) -> list[str]:
        """Return staging directories with no pending pages. They can be deleted while the job is not running."""
        staging_root = files.join(self.root, "waiting")
        active_dirs = {
            row.room for row in self.pending.read().select("room").distinct().collect()
        }
        return sorted(
            {
                files.join(staging_root, name)
                for name in files.list_folder_names(staging_root)
            }
            - active_dirs
        )

    def _unsettled(self, df: DataFrame) -> DataFrame:
        for table in (self.admitted, self.refused):
            if table.exists():
                df = df.join(table.read(), SNAPSHOT_KEY, "left_anti")
        return df

    def _noted(
        self, batch: DataFrame, affected_keys: DataFrame, staging_dir: str
    ) -> DataFrame:
        """Return metadata for pending and new files. Finalized snapshots and unknown datasets are never parsed."""
        new_files = batch.join(
            self.registry.only_registered(affected_keys), SNAPSHOT_KEY, "left_semi"
        )
        new_metadata = [
            count_records(new_files.filter("file_name IS NOT NULL")),
            parse_manifests(new_files.filter("file_name IS NULL")),
        ]
        pending_metadata = [self.pending.read()] if self.pending.exists() else []
        return union_by_name(
            [
                union_by_name(new_metadata).withColumn("room", F.lit(staging_dir)),
                *pending_metadata,
            ]
        )

    def _verdicts(
        self, affected_keys: DataFrame, file_metadata: DataFrame
    ) -> DataFrame:
        """Return the affected snapshots whose ``status`` is final, regardless of any files that arrive later."""
        audited = _audit_file_metadata(
            file_metadata.join(affected_keys, SNAPSHOT_KEY, "left_semi")
        )
        status = F.when(F.col("bad_pages") > 0, "bad_page").otherwise(
            F.coalesce("status", F.lit("unknown_dataset"))
        )
        snapshot_statuses = affected_keys.join(audited, SNAPSHOT_KEY, "left").select(
            *SNAPSHOT_KEY, status.alias("status")
        )
        return snapshot_statuses.filter("status NOT IN ('no_manifest', 'missing_page')")
