"""Streaming jobs that maintain current values and summary statistics from raw rows and their revisions.

The current row for a key is the latest one, with ties broken by the largest value. Current rows are kept in Spark's
state store, so each micro-batch looks up and writes only its own keys, regardless of table size.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shirepulse.frames import union_by_name, filter_not_null
from shirepulse.functions.conversions import nan_as_null
from shirepulse.operators.models import filter_age_adjusted, stage
from shirepulse.schema import ESTIMATE_KEY, LOADED_AT, NATURAL_KEY, SLICE_KEY
from shirepulse.storage.scratch import materialize, scratch_scope
from shirepulse.streaming.job import StreamJob

# Pandas cannot distinguish null from NaN, so each value is tagged with its kind. Rows sort by (time, kind, value).
_NULL, _NUMBER, _NAN = range(3)
_READING_COLUMNS = ["time", "kind", "value"]
_ENTRY_SCHEMA = "year int, measureid string, time string, kind int, value double"


class CurrentEstimates(StreamJob):
    """Maintains ``table`` with the current value, first and last load times, and row count per natural key."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = self._table("current_estimates")

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows."""
        latest = F.max(F.struct(LOADED_AT, "data_value"))
        by_key = filter_not_null(stage(raw_df, keep=[LOADED_AT]), NATURAL_KEY).groupBy(
            NATURAL_KEY
        )
        current_df = by_key.agg(
            latest["data_value"].alias("data_value"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            latest[LOADED_AT].alias("last_loaded_at"),
            F.count("*").alias("rows_seen"),
        )
        return self._start(current_df, trigger_interval, "update")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Never skip a replay: Spark saves state only when the batch is evaluated, and a replay upserts the same rows.
        self.table.upsert(batch_df, NATURAL_KEY)


def _get_latest_per_chunk(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk to the latest row per estimate, reducing skew from hot keys before the shuffle."""
    for chunk in chunks:
        yield chunk.sort_values(_READING_COLUMNS).drop_duplicates(
            ESTIMATE_KEY, keep="last"
        )


def _emit_reading_deltas(
    _county: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a county's state and emit deltas: ``counties`` is -1 for a replaced reading and +1 for a new one."""
    previous = (
        {tuple(entry[:2]): tuple(entry[2:]) for entry in state.get[0]}
        if state.exists
        else {}
    )
    updated = dict(previous)
    for chunk in chunks:
        for entry in zip(
            *(chunk[name].tolist() for name in (*SLICE_KEY, *_READING_COLUMNS)),
            strict=True,
        ):
            updated[entry[:2]] = max(entry[2:], updated.get(entry[:2], ()))
    state.update(([(*key, *reading) for key, reading in updated.items()],))
    changes = (
        (-1, previous.items() - updated.items()),
        (1, updated.items() - previous.items()),
    )
    deltas = [
        (*key, *reading, sign) for sign, entries in changes for key, reading in entries
    ]
    yield pd.DataFrame(deltas, columns=[*SLICE_KEY, *_READING_COLUMNS, "counties"])


class SliceFigures(StreamJob):
    """Maintains ``table`` with summary statistics of current county values per year and measure.

    A revision can lower a maximum, so the job keeps a histogram per slice. Each micro-batch retracts the
    replaced values and adds the new ones, so the statistics never require a full scan of all counties.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = self._table("slice_figures")
        self._histogram = self._table("histogram")

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows."""
        readings_df = filter_not_null(
            filter_age_adjusted(stage(raw_df, keep=[LOADED_AT])), SLICE_KEY
        ).select(
            *ESTIMATE_KEY,
            F.col(LOADED_AT).cast("string").alias("time"),
            F.when(F.isnull("data_value"), _NULL)
            .when(F.isnan("data_value"), _NAN)
            .otherwise(_NUMBER)
            .alias("kind"),
            F.zeroifnull(nan_as_null("data_value")).alias("value"),
        )
        by_county = readings_df.mapInPandas(
            _get_latest_per_chunk, readings_df.schema.toNullable()
        ).groupBy("locationid")
        state_schema = f"entries array<struct<{_ENTRY_SCHEMA}>>"
        deltas_df = by_county.applyInPandasWithState(
            _emit_reading_deltas,
            f"{_ENTRY_SCHEMA}, counties bigint",
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return self._start(deltas_df, trigger_interval, "update")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        value = F.when(F.col("kind") == _NUMBER, F.col("value"))
        deltas_df = batch_df.withColumns(
            {"data_value": value, "last_loaded_at": F.col("time").cast("timestamp_ntz")}
        )
        with scratch_scope():
            # Materialize even on a replay, since Spark saves state only when the batch is evaluated.
            net_deltas_df = materialize(self._summed(deltas_df))
            existing_dfs = [self._histogram.read()] if self._histogram.exists() else []
            self._histogram.replace(
                self._summed(union_by_name([*existing_dfs, net_deltas_df])).where(
                    "counties > 0"
                ),
                batch_id,
            )
        self.table.replace(self._figures(), batch_id)

    @staticmethod
    def _summed(counts_df: DataFrame) -> DataFrame:
        aggregations = [
            F.sum("counties").alias("counties"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        return counts_df.groupBy(*SLICE_KEY, "data_value").agg(*aggregations)

    def _figures(self) -> DataFrame:
        value = F.col("data_value")
        county_count = F.col("counties")
        non_null_count = F.sum(F.nvl2(value, county_count, F.lit(0)))
        by_slice = self._histogram.read().groupBy(SLICE_KEY)
        return by_slice.agg(
            F.sum(county_count).alias("counties"),
            non_null_count.alias("with_data"),
            F.try_divide(F.sum(value * county_count), non_null_count).alias("mean_pct"),
            F.max(value).alias("max_pct"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
