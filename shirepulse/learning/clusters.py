"""K-means clustering of counties by health profile.

MLlib's k-means may return empty clusters, and fails if there are fewer distinct profiles than clusters. This
implementation is deterministic and guarantees the number of clusters and their stability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.learning.profiles import Profiles, compute_mean_and_covariance

# Profiles within this squared distance are treated as identical. Splitting them would prevent convergence.
_ROUNDING_TOLERANCE = 1e-18


@dataclass(frozen=True)
class Clusters:
    """Cluster assignments with distance to the centroid (``members``), and ``means`` by cluster and measure."""

    members: DataFrame
    means: DataFrame


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=0
    )


def _collect_cluster_stats(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Collect each non-empty cluster's size, vector sum, farthest point and newly assigned count in one pass."""

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"])
            labels = _find_nearest_centroids(points, centroids)
            prev_labels = _find_nearest_centroids(points, prev_centroids)
            partial_stats = []
            for label in np.unique(labels):
                members = points[labels == label]
                reassigned = np.count_nonzero(prev_labels[labels == label] != label)
                sq_dists = np.square(members - centroids[label]).sum(axis=1)
                partial_stats.append(
                    (
                        label,
                        len(members),
                        reassigned,
                        members.sum(axis=0),
                        sq_dists.max(),
                        members[sq_dists.argmax()],
                    )
                )
            yield pd.DataFrame(partial_stats)

    schema = "cluster_id int, size bigint, moved bigint, total array<double>, reach double, vector array<double>"
    vector_sum = F.expr(
        f"array({', '.join(f'sum(total[{i}])' for i in range(centroids.shape[1]))})"
    )
    by_cluster = (
        profiles.select("vector")
        .mapInPandas(aggregate_batches, schema)
        .groupBy("cluster_id")
    )
    return sorted(
        by_cluster.agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            vector_sum.alias("total"),
            F.max(F.struct("reach", "vector")).alias("farthest"),
        ).collect()
    )


def run_kmeans(
    profiles: DataFrame, centroids: np.ndarray, k: int, tolerance: float = 0.02
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means from the given centroids until the fraction of counties reassigned is at most ``tolerance``.

    An empty cluster is reseeded at the county farthest from its centroid, unless all coincide with theirs.
    Returns the centroids that define the assignments, and the resulting cluster means.
    """
    prev_centroids = None
    while True:
        stats = _collect_cluster_stats(
            profiles, centroids, centroids if prev_centroids is None else prev_centroids
        )
        if prev_centroids is not None and sum(
            row.moved for row in stats
        ) <= tolerance * sum(row.size for row in stats):
            return prev_centroids, centroids
        centroids = centroids[[row.cluster_id for row in stats]]
        farthest_point = max(row.farthest for row in stats)
        if len(stats) < k and farthest_point.reach > _ROUNDING_TOLERANCE:
            prev_centroids = None
            centroids = np.vstack([centroids, farthest_point.vector])
        else:
            prev_centroids = centroids
            centroids = np.array([np.divide(row.total, row.size) for row in stats])


def _init_centroids(profiles: Profiles, k: int) -> np.ndarray:
    """Place centroids at normal quantiles along the first principal component, aiming for equal cluster sizes."""
    mean, covariance = compute_mean_and_covariance(
        profiles.rows, len(profiles.measures)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    offsets = [NormalDist().inv_cdf((i + 0.5) / k) for i in range(k)]
    return mean + np.outer(offsets, eigenvectors[:, -1] * np.sqrt(eigenvalues[-1]))


def cluster_counties(profiles: Profiles, k: int = 6) -> Clusters:
    """Group the counties into ``k`` clusters, or one per distinct profile if there are fewer than ``k``."""
    centroids = means = np.empty((0, 0))
    if profiles.measures:
        centroids, means = run_kmeans(profiles.rows, _init_centroids(profiles, k), k)

    @F.pandas_udf("cluster_id int, distance double")
    def assign_clusters(vectors: pd.Series) -> pd.DataFrame:
        points = np.stack(vectors)
        labels = _find_nearest_centroids(points, centroids)
        return pd.DataFrame(
            {
                "cluster_id": labels,
                "distance": np.linalg.norm(points - means[labels], axis=1),
            }
        )

    mean_rows = [
        (cluster_id, measureid, float(score))
        for cluster_id, mean in enumerate(means)
        for measureid, score in zip(profiles.measures, mean, strict=True)
    ]
    return Clusters(
        profiles.rows.withColumn("placed", assign_clusters("vector")).select(
            "locationid", "measures_used", "placed.*"
        ),
        create_literal_df(
            profiles.rows.sparkSession,
            mean_rows,
            "cluster_id int, measureid string, mean_score double",
        ),
    )
