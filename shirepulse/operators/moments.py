"""Single-pass means, sums of squares and cross products for the elements of a vector column."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTIAL_COLUMNS = [
    "mean_a",
    "mean_b",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
    "squares_a",
    "squares_b",
    "products",
]


def _masked_column_stats(
    values: np.ndarray, mask: np.ndarray, side: str
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-column statistics where ``mask`` is true, and the deviations from the mean (0 where it is false)."""
    mean = values.sum(axis=0, where=mask) / np.maximum(mask.sum(axis=0), 1)
    deviations = np.where(mask, values - mean, 0.0)
    statistics = {
        f"mean_{side}": mean,
        f"min_{side}": values.min(axis=0, where=mask, initial=np.inf),
        f"max_{side}": values.max(axis=0, where=mask, initial=-np.inf),
        f"squares_{side}": np.square(deviations).sum(axis=0),
    }
    return statistics, deviations


def _batch_moments(values: np.ndarray) -> pd.DataFrame:
    """Compute the moments of each column pair over the rows where neither value is NaN."""
    is_present = ~np.isnan(values)
    parts = []
    for a in range(values.shape[1]):
        pair_mask = is_present[:, [a]] & is_present[:, a:]
        stats_a, deviations_a = _masked_column_stats(
            np.broadcast_to(values[:, [a]], pair_mask.shape), pair_mask, "a"
        )
        stats_b, deviations_b = _masked_column_stats(values[:, a:], pair_mask, "b")
        pairs = {"a": a, "b": np.arange(a, values.shape[1]), "n": pair_mask.sum(axis=0)}
        parts.append(
            pd.DataFrame(
                {
                    **pairs,
                    **stats_a,
                    **stats_b,
                    "products": (deviations_a * deviations_b).sum(axis=0),
                }
            )
        )
    moments = pd.concat(parts)
    return moments[moments["n"] > 0]


def compute_pairwise_moments(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute moments per group and ``vector`` index pair ``a <= b``, over the rows where both values are present.

    Returns the count ``n``, the means, the summed ``squares`` and ``products`` of deviations from those means,
    and whether both elements vary. Each task pre-aggregates its batches to one row per pair. These partial
    aggregates are centered on their own means and then merged, which preserves precision for near-constant values.
    """
    keys = list(keys)

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, rows in batch.groupby(keys):
                values = np.asfortranarray(np.stack(rows["vector"]), dtype=float)
                yield _batch_moments(values).assign(
                    **dict(zip(keys, group_key, strict=True))
                )

    schema_fields = [f"{name} {dtype}" for name, dtype in vectors.select(keys).dtypes]
    schema_fields += [
        "a int",
        "b int",
        "n bigint",
        *(f"{name} double" for name in _PARTIAL_COLUMNS),
    ]
    partial_moments = vectors.select(*keys, "vector").mapInPandas(
        aggregate_batches, ", ".join(schema_fields)
    )

    n = F.col("n")
    window = Window.partitionBy(*keys, "a", "b")
    overall_means = {
        f"overall_{s}": F.sum(n * F.col(f"mean_{s}")).over(window)
        / F.sum(n).over(window)
        for s in "ab"
    }
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"overall_{side}") for side in "ab"
    )
    return (
        partial_moments.withColumns(overall_means)
        .groupBy(*keys, "a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.first("overall_a").alias("mean_a"),
            F.first("overall_b").alias("mean_b"),
            F.sum(F.col("squares_a") + n * delta_a * delta_a).alias("squares_a"),
            F.sum(F.col("squares_b") + n * delta_b * delta_b).alias("squares_b"),
            F.sum(F.col("products") + n * delta_a * delta_b).alias("products"),
            (
                (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
            ).alias("both_vary"),
        )
    )
