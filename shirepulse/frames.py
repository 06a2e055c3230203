"""Shared DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 1000
_MAX_PORTIONS_PER_TASK = 10


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that has size statistics and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier, escaping backticks."""
    return f"`{name.replace('`', '``')}`"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def join_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join an aggregate back to rows whose join keys may be skewed.

    An aggregate is already partitioned by its keys, so adaptive query execution (AQE) sees only the size of the
    partial aggregates and cannot split a skewed partition. Wrapping each aggregate row in an array and inlining
    it discards the known output partitioning. This lets AQE use a broadcast join if the runtime size allows,
    and a skew join otherwise.
    """
    return rows.join(
        aggregate_df.select(F.inline(F.array(F.struct("*")))), list(join_keys), how
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot size: the larger of the core and shuffle partition counts."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def get_shuffle_partition_count(spark: SparkSession, chunk_count: int) -> int:
    """Return the partition count for sorting or grouping rows that compress too well to be sized by bytes.

    Uses one partition per chunk of rows up to the bypass merge threshold, above which map tasks buffer all their
    rows in memory before shuffling. Uses more only to avoid oversized tasks or to reach the default parallelism.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_partitions = ceil(chunk_count / _MAX_PORTIONS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism,
        min(chunk_count, bypass_threshold),
        min_partitions,
    )


def repartition_for_parallelism(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows that are small but expensive to process, which AQE would otherwise leave in one task."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def expand_rows(
    rows: DataFrame, work: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Flat-map ``work(*row)`` on executors. Intended for file I/O: one input row per file, small output rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (
            item
            for batch in batches
            for row in batch.to_pylist()
            for item in work(*row.values())
        )
        while records := [
            dict(zip(arrow_schema.names, item, strict=True))
            for item in islice(items, _ROWS_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function to get its row count after a write, avoiding an extra job."""
    observation = Observation()
    return (
        rows.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )
