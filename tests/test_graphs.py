"""Tests for connected components and spatial imputation against pure Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

from shirepulse.frames import create_literal_df
from shirepulse.operators import boundaries, spatial
from shirepulse.operators.graph import connected_components
from tests.compare import assert_same_rows
from tests.rows import record, make_square


def build_adjacency(edges) -> dict[str, set[str]]:
    neighbors = defaultdict(set)
    for a, b, *_ in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def compute_reference_components(edges) -> set[frozenset]:
    components = []
    for edge in map(set, edges):
        connected = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            frozenset(edge).union(*connected)
        ]
    return set(components)


def compute_reference_fill(clean_rows, counties, edges) -> list[tuple]:
    neighbors, result = build_adjacency(edges), []
    for measureid in {row.measureid for row in clean_rows}:
        values = {
            row.locationid: row.data_value
            for row in clean_rows
            if row.measureid == measureid
        }
        missing = set(counties) - values.keys()
        for round_no in range(1, len(missing) + 1):
            candidates = {
                county: [
                    values[other] for other in neighbors[county] if other in values
                ]
                for county in missing
            }
            for county, neighbor_values in candidates.items():
                if neighbor_values:
                    values[county] = fmean(neighbor_values)
                    result.append(
                        (
                            measureid,
                            county,
                            values[county],
                            round_no,
                            len(neighbor_values),
                        )
                    )
            missing -= values.keys()
        result += [(measureid, county, None, None, 0) for county in missing]
    return result


def test_components_match_reference_for_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    ids = [f"{n:03d}" for n in range(300)]
    graphs = {
        "chain": list(pairwise(ids)),
        "star": [(ids[-1], leaf) for leaf in ids[:200]],
        "random": [tuple(rng.sample(ids, 2)) for _ in range(170)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_literal_df(spark, rows, "graph string, id_a string, id_b string")
    labels = connected_components(edges_df, ["graph"]).toPandas()
    assert not labels.duplicated(["graph", "node"]).any()
    actual = labels.groupby(["graph", "component"])["node"].agg(frozenset)
    for name, edges in graphs.items():
        assert set(actual[name]) == compute_reference_components(edges)


def test_imputation_matches_reference_on_grid_with_disconnected_counties(spark):
    grid = [f"{x}{y}" for x in range(5) for y in range(5)]
    edges = [(a, b) for a in grid for b in grid if int(b) - int(a) in (1, 10)] + [
        ("isle", "islet")
    ]
    counties = [*grid, "isle", "islet", "rock"]
    values = [
        ("00", "A", 10.0),
        ("41", "A", 40.0),
        ("23", "A", 0.0),
        ("00", "B", 1.0),
        ("unmapped", "C", 5.0),
    ]
    clean_df = create_literal_df(
        spark, values, "locationid string, measureid string, data_value double"
    )
    imputed_df = spatial.impute_from_neighbors(
        clean_df,
        create_literal_df(spark, zip(counties), "locationid string"),
        create_literal_df(spark, edges, "id_a string, id_b string"),
    )
    assert_same_rows(
        imputed_df, compute_reference_fill(clean_df.collect(), counties, edges)
    )
