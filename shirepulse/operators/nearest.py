"""Exact low-dimensional k-nearest-neighbor search without an all-pairs comparison of counties.

1. For counties with identical vectors, keep only as many as can be needed as peers, and run one query for all.
2. Build a k-d tree by splitting at quartiles until no cell has more than ``cell_points`` points.
3. Search each query point's own cell to get an upper bound on its search radius.
4. Search only those other cells that intersect that radius.

The tree is stored in DataFrames, so nothing is collected to the driver and a task holds one cell at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import repartition_for_parallelism, union_by_name
from shirepulse.operators.estimates import assemble_vectors
from shirepulse.storage.scratch import materialize

# Measures used as features for county similarity.
HEADLINE_MEASURES = ("DIABETES", "OBESITY", "DEPRESSION", "CSMOKING", "LPA")

MAX_POINTS_PER_CELL = 1024
_QUARTILES = [0.25, 0.5, 0.75]
_QUERIES_PER_BLOCK = 256

# Pads the search radius enough to cover floating-point rounding error.
_RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


def _norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def _root_cell() -> Column:
    """Return the root's empty path. A literal would be constant-folded, turning joins on it into nested loop joins."""
    return F.substring("locationid", 1, 0)


def _compute_cell_stats(points: DataFrame, dimensions: int) -> DataFrame:
    """Compute each cell's size, bounding box and split thresholds along the axis with the highest variance."""
    coordinates = [F.col("vector")[axis] for axis in range(dimensions)]

    def compute_thresholds(x: Column) -> Column:
        # A threshold must be below the maximum to split the cell. With ties, all quartiles can equal the maximum.
        quartiles = F.array_remove(F.percentile_approx(x, _QUARTILES, 200), F.max(x))
        fallback = F.when(
            F.avg(x) < F.max(x), F.greatest(F.avg(x), F.min(x))
        ).otherwise(F.min(x))
        return F.when(F.size(quartiles) > 0, quartiles).otherwise(F.array(fallback))

    candidate_splits = [
        F.struct(
            F.when(F.min(x) < F.max(x), F.var_pop(x)),
            F.lit(axis).alias("axis"),
            compute_thresholds(x).alias("cuts"),
        )
        for axis, x in enumerate(coordinates)
    ]
    return points.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
        F.array_max(F.array(candidate_splits)).alias("split"),
    )


def _build_kd_tree(
    points: DataFrame, dimensions: int, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with the path of their leaf ``cell``, and the cell statistics of each level below the root.

    ``radius`` is initialized to the diagonal of the parent cell, which has enough points even if the leaf does not.
    """
    pending = points.withColumns({"cell": _root_cell(), "radius": F.lit(float("inf"))})
    leaf_points, levels = [], []
    split = F.col("split")
    child_index = F.size(
        F.filter(split.cuts, lambda threshold: threshold < F.col("vector")[split.axis])
    )
    diagonal = _norm(
        [F.col("high")[axis] - F.col("low")[axis] for axis in range(dimensions)]
    )
    while True:
        levels.append(materialize(_compute_cell_stats(pending, dimensions)))
        oversized_cells = levels[-1].where(F.col("size") > cell_points)
        if oversized_cells.isEmpty():
            return union_by_name([*leaf_points, pending]), levels[1:]
        assigned = materialize(
            pending.join(oversized_cells, "cell", "left").select(
                *points.columns,
                F.when(split.isNull(), F.col("cell"))
                .otherwise(F.concat("cell", child_index))
                .alias("cell"),
                F.coalesce(diagonal * _RADIUS_TOLERANCE_FACTOR, "radius").alias(
                    "radius"
                ),
                split.isNotNull().alias("moved"),
            )
        )
        leaf_points.append(assigned.where("NOT moved").drop("moved"))
        pending = assigned.where("moved").drop("moved")


def _local_knn(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return up to ``k`` nearest candidates within each query's radius."""
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    k = min(k, len(candidate_vectors))
    centroid = candidate_vectors.mean(axis=0)
    # For a query q, ranking points p by |p|^2 - 2 q.p equals ranking by distance and needs only one matrix product.
    squared_norms = np.square(candidate_vectors - centroid).sum(axis=1)
    factors = -2 * (candidate_vectors - centroid).T
    blocks = np.split(
        query_vectors - centroid,
        range(_QUERIES_PER_BLOCK, len(query_vectors), _QUERIES_PER_BLOCK),
    )
    nearest_indices = np.vstack(
        [
            np.argpartition(block @ factors + squared_norms, k - 1)[:, :k]
            for block in blocks
        ]
    )
    distances = np.linalg.norm(
        candidate_vectors[nearest_indices] - query_vectors[:, None], axis=2
    )
    within_radius = distances <= queries[["radius"]].to_numpy()
    return pd.DataFrame(
        {
            "locationid": queries["locationid"].to_numpy()[within_radius.nonzero()[0]],
            "peer_id": candidates["locationid"].to_numpy()[
                nearest_indices[within_radius]
            ],
            "distance": distances[within_radius],
        }
    )


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find each query's nearest points within its cell and radius, buffering the points and streaming the queries."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_cell, candidates = None, []
        for batch in batches:
            for (cell, is_query), rows in batch.groupby(["cell", "asks"], sort=False):
                if cell != current_cell:
                    current_cell, candidates = cell, []
                if is_query:
                    yield _local_knn(rows, pd.concat(candidates), k)
                else:
                    candidates.append(rows)

    columns = ["cell", "locationid", "vector", "radius"]
    rows = points.select(*columns, F.lit(False).alias("asks")).union(
        queries.select(*columns, F.lit(True))
    )
    partitioned = repartition_for_parallelism(rows, ["cell"]).sortWithinPartitions(
        "cell", "asks", "locationid"
    )
    return partitioned.mapInPandas(
        search_partition, "locationid string, peer_id string, distance double"
    )


def _find_candidate_cells(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Traverse from the root, pairing each query with every other leaf whose bounding box intersects its radius."""
    low, x, high = map(F.col, ["low", "vector", "high"])
    box_distance = _norm(
        [
            F.greatest(low[axis] - x[axis], x[axis] - high[axis], F.lit(0.0))
            for axis in range(dimensions)
        ]
    )
    candidates = queries.select(
        "locationid",
        "vector",
        "radius",
        F.col("cell").alias("home"),
        _root_cell().alias("cell"),
    )
    for cells in levels:
        children = cells.selectExpr(
            "left(cell, length(cell) - 1) AS cell", "cell AS child", "low", "high"
        )
        # Repartition because the join fans out at every level. The left join keeps rows already at a leaf cell.
        candidates = (
            repartition_for_parallelism(candidates, ["locationid", "cell"])
            .join(children, "cell", "left")
            .where(F.isnull("child") | (box_distance <= F.col("radius")))
            .withColumn("cell", F.coalesce("child", "cell"))
            .drop("child", "low", "high")
        )
    return candidates.where("cell <> home")


def _knn_per_distinct_vector(
    vectors: DataFrame, dimensions: int, k: int, cell_points: int
) -> DataFrame:
    """Return each distinct ``vector`` with a sorted array of its ``closest`` counties, including exact matches."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("locationid")
    )
    capped_vectors = vectors.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k
    )
    points, levels = _build_kd_tree(capped_vectors, dimensions, cell_points)
    queries = points.where("copy_no = 1")

    same_cell_neighbors = materialize(_search_cells(queries, points, k))
    kth_distances = same_cell_neighbors.groupBy("locationid").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("reach")
    )
    bounded_queries = queries.join(kth_distances, "locationid").withColumn(
        "radius", F.coalesce(F.col("reach") * _RADIUS_TOLERANCE_FACTOR, "radius")
    )
    other_cell_neighbors = _search_cells(
        _find_candidate_cells(bounded_queries, levels, dimensions), points, k
    )

    distance_rank = F.row_number().over(
        Window.partitionBy("locationid").orderBy("distance", "peer_id")
    )
    return (
        same_cell_neighbors.union(other_cell_neighbors)
        .withColumn("closeness", distance_rank)
        .where(F.col("closeness") <= k)
        .groupBy("locationid")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_id"))).alias(
                "closest"
            )
        )
        .join(queries, "locationid")
        .select("vector", "closest")
    )


def find_nearest_neighbors(
    vectors: DataFrame,
    dimensions: int,
    peers: int,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``peers`` nearest other counties for each ``locationid`` by Euclidean distance on ``vector``."""
    if cell_points <= peers:
        raise ValueError("A cell must be able to hold a county and its peers.")
    vectors = materialize(vectors.select("locationid", "vector"))
    neighbors = _knn_per_distinct_vector(vectors, dimensions, peers + 1, cell_points)
    neighbors_without_self = F.slice(
        F.filter("closest", lambda peer: peer.peer_id != F.col("locationid")), 1, peers
    )
    return (
        vectors.join(neighbors, "vector", "left")
        .select(
            "locationid", F.posexplode(neighbors_without_self).alias("position", "peer")
        )
        .select(
            "locationid",
            (F.col("position") + 1).alias("rank_no"),
            "peer.peer_id",
            "peer.distance",
        )
    )


def find_similar_counties(
    estimates: DataFrame, measures: Sequence[str] = HEADLINE_MEASURES, peers: int = 10
) -> DataFrame:
    """Find the most similar counties for each county with all ``measures``, given one year of cleaned estimates."""
    vectors = assemble_vectors(
        estimates.where(F.col("measureid").isin(*measures)), ["locationid"], measures
    )
    return find_nearest_neighbors(
        vectors.where(F.forall("vector", F.isnotnull)), len(measures), peers
    )
