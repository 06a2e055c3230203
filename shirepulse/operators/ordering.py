"""Global row numbering without moving the DataFrame into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.storage.scratch import checkpoint


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, salting with the source partition id so that skewed sort keys are split across partitions."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given sort order. Tied rows get consecutive numbers.

    Each range partition of the sort numbers its own rows. The checkpoint keeps that numbering stable across
    task retries. Only one summary row per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        sort_with_salt(df, order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, next_row_number = [], 1
    for partition_id, first_id, row_count in sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )
