"""County profiles: one z-score vector per county, used as input for clustering and PCA."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.operators.comparisons import add_z_scores
from shirepulse.operators.estimates import assemble_vectors, collect_measure_ids
from shirepulse.operators.moments import compute_pairwise_moments
from shirepulse.storage.scratch import checkpoint


@dataclass(frozen=True)
class Profiles:
    """``rows`` has ``locationid``, ``measures_used`` and a ``vector`` with one entry for each of ``measures``."""

    rows: DataFrame
    measures: list[str]


def build_county_profiles(clean_df: DataFrame) -> Profiles:
    """Build each county's z-score vector, filling missing measures with 0 (the mean)."""
    measures = collect_measure_ids(clean_df)
    vectors_df = assemble_vectors(
        add_z_scores(clean_df).withColumn("data_value", F.col("score")),
        ["locationid"],
        measures,
    )
    profiles_df = vectors_df.select(
        "locationid",
        F.size(F.array_compact("vector")).cast("bigint").alias("measures_used"),
        F.transform("vector", lambda score: F.coalesce(score, F.lit(0.0))).alias(
            "vector"
        ),
    )
    return Profiles(checkpoint(profiles_df), measures)


def compute_mean_and_covariance(
    vectors_df: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix of ``vector`` using pairwise-complete observations."""
    mean = np.full(dimensions, np.nan)
    covariance = np.zeros((dimensions, dimensions))
    for pair in compute_pairwise_moments(
        vectors_df.withColumn("everyone", F.lit(0)), ["everyone"]
    ).collect():
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = pair.products / pair.n
        if pair.a == pair.b:
            mean[pair.a] = pair.mean_a
    return mean, covariance
