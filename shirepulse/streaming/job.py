"""Base class for Structured Streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shirepulse.storage import files
from shirepulse.storage.table import Table


class StreamJob:
    """A streaming job that stores its checkpoint and tables under ``root`` on shared storage.

    Spark replays an interrupted batch on restart. Writes are idempotent: each table commits the batch ID with its
    rows and skips batches already committed, so restarting on the same root neither loses nor duplicates data.
    No job uses a watermark, because loads can arrive weeks late and must still be processed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""
        raise NotImplementedError

    def _table(self, name: str) -> Table:
        return Table(self.spark, files.join(self.root, name))

    def _start(
        self, df: DataFrame, trigger_interval: str | None, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``. Without one, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", files.join(self.root, "checkpoint"))
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
            .start()
        )
