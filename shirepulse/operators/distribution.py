"""Exact ranks and percentiles of ``data_value`` within groups of any size.

A window partitioned by year and measure would sort all counties in one task, and ``percentile`` would hold all
their distinct values in one buffer. These functions instead build a histogram and compute its cumulative sum in
two stages: within narrow value buckets, and across the bounded number of buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.storage.scratch import checkpoint

# On a log scale, this splits 0-100 into about 300 buckets and the full double range into fewer than 100,000.
_BUCKETS_PER_LOG_UNIT = 64


def cumulative_distribution(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1, **extra_sums: Column
) -> DataFrame:
    """Compute each group's cumulative distribution (CDF), with one row per distinct ``data_value``.

    ``weight`` is the summed weight at that value, ``below`` and ``above`` are the weights of smaller and larger
    values, and ``total`` is the group's weight. ``extra_sums`` are additional columns to sum per value.
    Keys must not be null, values must not be NaN, and a null value must have weight 0.
    """
    return accumulate_histogram(value_histogram(rows, keys, weight, **extra_sums), keys)


def value_histogram(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1, **extra_sums: Column
) -> DataFrame:
    """Sum and checkpoint ``weight`` and ``extra_sums`` per group and value (step 1 of ``cumulative_distribution``)."""
    aggregates = (
        F.sum(column).alias(name)
        for name, column in {"weight": F.lit(weight), **extra_sums}.items()
    )
    return checkpoint(rows.groupBy(*keys, "data_value").agg(*aggregates))


def accumulate_histogram(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative weights to a histogram, scanning it twice (step 2 of ``cumulative_distribution``)."""
    value = F.col("data_value")
    bucket = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    histogram_df = histogram_df.withColumn("_band", F.coalesce(bucket, F.lit(0.0)))
    group_window = Window.partitionBy(*keys)
    bucket_offsets_df = (
        histogram_df.groupBy(*keys, "_band")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *keys,
            "_band",
            (
                F.sum("weight").over(group_window.orderBy("_band")) - F.col("weight")
            ).alias("_below_band"),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    bucket_running_sum = F.sum("weight").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    # The window already requires a shuffle by bucket, so a broadcast join would save nothing.
    return (
        histogram_df.join(bucket_offsets_df.hint("merge"), [*keys, "_band"])
        .withColumn(
            "below", F.col("_below_band") + bucket_running_sum - F.col("weight")
        )
        .withColumn("above", F.col("total") - F.col("below") - F.col("weight"))
        .drop("_band", "_below_band")
    )


def interpolated_percentile(share: float) -> Column:
    """Aggregate a group's CDF to the linearly interpolated value at zero-based position ``share * (n - 1)``."""
    position = (F.col("total") - 1) * share
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("data_value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("data_value")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def weighted_percentile(percent: int) -> Column:
    """Aggregate a group's CDF to the smallest value whose cumulative weight reaches ``percent`` of the total."""
    decimal_type = "decimal(30, 0)"
    meets_threshold = (F.col("below") + F.col("weight")).cast(
        decimal_type
    ) * 100 >= F.col("total").cast(decimal_type) * percent
    return F.min(F.when(meets_threshold, F.col("data_value")))
