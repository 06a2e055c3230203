"""Connected components and breadth-first imputation over many graphs at once.

Both algorithms shrink their graphs with iterative joins, so no task holds a whole graph. Each iteration is
materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate, union_by_name
from shirepulse.storage.scratch import materialize, materialize_with_count

_MAX_LEVELS_PER_REWRITE = 32


def symmetrize_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Emit each ``id_a``-``id_b`` edge in both directions, as ``node`` and ``neighbor``."""
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbor"))
        for src, dst in (("id_a", "id_b"), ("id_b", "id_a"))
    ]
    return edges.select(*keys, F.inline(F.array(directed_edges)))


def _min_hash_within_two_hops(
    edges: DataFrame, keys: Sequence[str], iteration: int
) -> DataFrame:
    """Set each node's ``component`` to the node within two hops that has the lowest hash in this iteration."""
    adjacency = symmetrize_edges(edges, keys)
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(iteration), endpoint), F.col(endpoint).alias("id"))
        for endpoint in ("node", "neighbor")
    ]
    one_hop_min = adjacency.groupBy(*keys, "neighbor").agg(
        F.min(F.least(*hashed_endpoints)).alias("lowest")
    )
    return (
        join_aggregate(adjacency, one_hop_min, [*keys, "neighbor"])
        .groupBy(*keys, "node")
        .agg(F.min("lowest")["id"].alias("component"))
    )


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label every ``node`` in ``edges`` with its ``component``, separately for each graph identified by ``keys``.

    A component's label is one of its node ids. Each iteration contracts nodes that share the same minimum hash
    within two hops. A star or clique converges in one iteration. The hash changes every iteration, so even a long
    path loses two thirds of its nodes each time (based on Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    edges, edge_count = materialize_with_count(edges.select(*keys, "id_a", "id_b"))
    if not edge_count:
        return edges.toDF(*keys, "node", "component")
    mappings = []
    while edge_count:
        mappings.append(
            materialize(_min_hash_within_two_hops(edges, keys, len(mappings)))
        )
        for endpoint in ("id_a", "id_b"):
            endpoint_labels = mappings[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(endpoint_labels, [*keys, endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        canonical_edge = [
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
        ]
        edges, edge_count = materialize_with_count(
            edges.filter("id_a <> id_b").select(*keys, *canonical_edge).distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF(*keys, "component", "final"), [*keys, "component"], "left"
        ).select(*keys, "node", F.coalesce("final", "component").alias("component"))
    return labels


def _compute_frontier(
    adjacency: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Impute each missing node that has at least one known neighbor value, using the mean of those values."""
    aggregates = [
        F.avg("value").alias("value"),
        F.lit(depth).alias("ring"),
        F.count("*").alias("used"),
    ]
    return adjacency.filter("value IS NOT NULL").groupBy(*keys, "node").agg(*aggregates)


def _advance_frontier(
    adjacency: DataFrame, keys: Sequence[str], imputed: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Return the edges of nodes not in ``imputed``, with neighbor values taken from ``frontier``."""
    neighbor_values = frontier.select(*keys, F.col("node").alias("neighbor"), "value")
    return (
        adjacency.drop("value")
        .join(neighbor_values, [*keys, "neighbor"], "left")
        .join(imputed, [*keys, "node"], "left_anti")
    )


def impute_breadth_first(adjacency: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Impute missing values breadth-first, using the mean of the neighbors that already have a value.

    ``adjacency`` has one row per missing ``node`` and ``neighbor``, with the neighbor's ``value`` (null if it is
    also missing). Returns each reachable node with its imputed ``value``, its 1-based BFS level (``ring``) and
    the number of values averaged (``used``).

    Most missing nodes are close to a known value, but a few are many levels away. The remaining edges are
    therefore rewritten after the first level and then at growing intervals; in between, only frontiers are written.
    """
    adjacency = materialize(adjacency.select(*keys, "node", "neighbor", "value"))
    imputed, depth = [], 0
    while True:
        frontiers, current_adjacency = [], adjacency
        for _ in range(min(3 * depth + 1, _MAX_LEVELS_PER_REWRITE)):
            depth += 1
            frontier, frontier_size = materialize_with_count(
                _compute_frontier(current_adjacency, keys, depth)
            )
            frontiers.append(frontier)
            if not frontier_size:
                return union_by_name(imputed + frontiers)
            # A BFS level is adjacent only to itself and to the previous and next levels.
            current_adjacency = _advance_frontier(
                adjacency, keys, union_by_name(frontiers[-2:]), frontier
            )
        imputed.append(
            materialize(union_by_name(frontiers)) if len(frontiers) > 1 else frontier
        )
        adjacency = materialize(
            _advance_frontier(adjacency, keys, imputed[-1], frontier)
        )
