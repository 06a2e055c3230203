"""Streaming monitors for raw rows. Aggregation state is about one row per US state and week, regardless of volume."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shirepulse.functions.times import seconds_between, utc_literal, week_start
from shirepulse.operators.models import IS_COUNTY_ROW, stage
from shirepulse.operators.quality import (
    WEEKLY_THRESHOLDS,
    FreshnessThresholds,
    row_violation_conditions,
)
from shirepulse.schema import CATEGORIES, LOADED_AT
from shirepulse.streaming.job import StreamJob


class WeeklyQuality(StreamJob):
    """Maintains ``table`` with counts of staged rows and of each quality violation, per load week and state."""

    def __init__(
        self, spark: SparkSession, root: str, categories: Sequence[str] = CATEGORIES
    ) -> None:
        super().__init__(spark, root)
        self.categories = categories
        self.table = self._table("weekly_quality")

    def start(
        self, raw: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows."""
        violations = row_violation_conditions(self.categories)
        counts = (
            stage(raw, keep=[LOADED_AT])
            .groupBy(week_start(LOADED_AT).alias("week_start"), "stateabbr")
            .agg(
                F.count("*").alias("staged_rows"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in violations.items()
                ),
                F.count_if(reduce(or_, violations.values())).alias("bad_rows"),
            )
        )
        return self._start(counts, trigger_interval, "complete")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Never skip a replayed batch: Spark only commits its state store when the batch is computed.
        self.table.replace(batch)


class LoadGaps(StreamJob):
    """Maintains ``table`` with every gap between a state's loads that exceeds the freshness thresholds.

    Loads are grouped into tumbling windows as long as the warning threshold. A gap within one window cannot trigger
    an alert, so each window stores only its first and last load time. Alerts are recomputed from these, retracting
    any that late data invalidates. A state's last gap is open-ended and measured up to ``as_of``, which defaults
    to the time of the update.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: datetime | None = None,
        limits: FreshnessThresholds = WEEKLY_THRESHOLDS,
    ) -> None:
        super().__init__(spark, root)
        self.as_of, self.limits = as_of, limits
        self.table = self._table("alerts")
        self._periods = self._table("periods")

    def start(
        self, raw: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows."""
        epoch_seconds = seconds_between(
            utc_literal(datetime(1970, 1, 1)), F.col(LOADED_AT)
        )
        periods = (
            raw.filter(IS_COUNTY_ROW)
            .groupBy(
                "stateabbr",
                F.floor(epoch_seconds / self.limits.warn_after.total_seconds()).alias(
                    "period"
                ),
            )
            .agg(
                F.min(LOADED_AT).alias("first_load"),
                F.max(LOADED_AT).alias("last_load"),
            )
        )
        return self._start(periods, trigger_interval, "complete")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._periods.replace(batch)
        self.refresh_alerts()

    def refresh_alerts(self) -> None:
        """Recompute the alerts. No batch runs while the stream is idle, so a scheduler should also call this."""
        next_load = F.lead("first_load").over(
            Window.partitionBy("stateabbr").orderBy("period")
        )
        gap_seconds = seconds_between(
            F.col("gap_start"), F.coalesce("gap_end", utc_literal(self.as_of))
        )
        self.table.replace(
            self._periods.read()
            .select(
                "stateabbr",
                F.col("last_load").alias("gap_start"),
                next_load.alias("gap_end"),
            )
            .withColumn("gap_seconds", gap_seconds)
            .withColumn("status", self.limits.status(F.col("gap_seconds")))
            .filter("status <> 'pass'")
        )
