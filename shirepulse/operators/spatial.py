"""Spatial analysis of cleaned estimates: autocorrelation, hotspot detection and imputation.

``adjacency`` is the result of ``compute_county_adjacency``. Each county's measures are packed into a single row
before joining to it, rather than joining one row per measure. The catalog bounds the size of that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate
from shirepulse.operators.comparisons import add_z_scores
from shirepulse.operators.distribution import cumulative_distribution
from shirepulse.operators.estimates import collect_measure_ids
from shirepulse.operators.graph import (
    symmetrize_edges,
    connected_components,
    impute_breadth_first,
)
from shirepulse.schema import ESTIMATE_KEY, SLICE_KEY
from shirepulse.storage.scratch import checkpoint, materialize


def _join_neighbor_pairs(adjacency: DataFrame, counties: DataFrame) -> DataFrame:
    """Return each neighbor pair per year, with the two counties' ``packed`` columns as ``a`` and ``b``."""
    a, b = (
        counties.withColumnsRenamed({"locationid": f"id_{side}", "packed": side})
        for side in "ab"
    )
    return adjacency.join(a, "id_a").join(b, ["id_b", "year"])


def _collect_measure_map(value_column: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("measureid", value_column)))


def _pack_measures_by_county(estimates: DataFrame, value_column: str) -> DataFrame:
    return estimates.groupBy("locationid", "year").agg(
        _collect_measure_map(value_column).alias("packed")
    )


def spatial_autocorrelation(estimates: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute Moran's I for each slice with equal weights, as the mean product of neighbors' z-scores."""
    scores = _pack_measures_by_county(add_z_scores(estimates), "score")
    products = F.map_zip_with("a", "b", lambda _, score_a, score_b: score_a * score_b)
    pair_stats = (
        _join_neighbor_pairs(adjacency, scores)
        .select("year", F.explode(products).alias("measureid", "product"))
        .groupBy(SLICE_KEY)
        .agg(
            F.count("product").alias("neighbor_pairs"),
            F.avg("product").alias("morans_i"),
        )
    )
    slice_stats = estimates.groupBy(SLICE_KEY).agg(
        F.count("*").alias("counties"),
        (F.min("data_value") < F.max("data_value")).alias("varies"),
    )
    return slice_stats.join(pair_stats, SLICE_KEY, "left").select(
        *SLICE_KEY,
        "counties",
        F.zeroifnull("neighbor_pairs").alias("neighbor_pairs"),
        F.when(F.col("varies"), F.col("morans_i")).alias("morans_i"),
    )


def local_morans_i(estimates: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute each estimate's z-score, its neighbors' mean z-score and their product, the local Moran's I.

    The statistic is large within a cluster of high or low values and negative for a spatial outlier.
    It is null when no neighbor has a value.
    """
    scores = add_z_scores(estimates)
    neighbor_stats = (
        symmetrize_edges(adjacency)
        .join(
            _pack_measures_by_county(scores, "score").withColumnRenamed(
                "locationid", "neighbor"
            ),
            "neighbor",
        )
        .select(
            F.col("node").alias("locationid"),
            "year",
            F.explode("packed").alias("measureid", "score"),
        )
        .groupBy(ESTIMATE_KEY)
        .agg(F.count("*").alias("neighbors"), F.avg("score").alias("neighbor_score"))
    )
    return scores.join(neighbor_stats, ESTIMATE_KEY, "left").select(
        *ESTIMATE_KEY,
        "score",
        F.zeroifnull("neighbors").alias("neighbors"),
        "neighbor_score",
        (F.col("score") * F.col("neighbor_score")).alias("local_morans_i"),
    )


def state_border_gaps(estimates: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Summarize differences between adjacent counties (``state_b`` minus ``state_a``) per slice and state pair.

    Neighboring counties tend to be similar, so a consistent gap along a state border suggests a difference in
    state policy or survey methodology.
    """
    county_states = estimates.select("locationid", "stateabbr").distinct()
    pairs = symmetrize_edges(adjacency).toDF("id_a", "id_b")
    for side in "ab":
        pairs = pairs.join(
            county_states.toDF(f"id_{side}", f"state_{side}"), f"id_{side}"
        )
    gaps = F.map_zip_with("a", "b", lambda _, value_a, value_b: value_b - value_a)
    return (
        _join_neighbor_pairs(
            pairs.filter("state_a < state_b"),
            _pack_measures_by_county(estimates, "data_value"),
        )
        .select("state_a", "state_b", "year", F.explode(gaps).alias("measureid", "gap"))
        .filter("gap IS NOT NULL")
        .groupBy("state_a", "state_b", *SLICE_KEY)
        .agg(
            F.count("*").alias("county_pairs"),
            F.avg("gap").alias("mean_gap"),
            F.count_if(F.col("gap") > 0).alias("higher_in_b"),
        )
    )


def find_hotspot_regions(
    estimates: DataFrame, adjacency: DataFrame, top_percent: int = 20
) -> DataFrame:
    """Group each slice's hotspot counties into connected regions, identified by their smallest county ID.

    A county is a hotspot if fewer than ``top_percent`` percent of the slice's counties have a larger value.
    """
    thresholds = (
        cumulative_distribution(estimates, SLICE_KEY)
        .filter(F.col("above") * 100 < F.col("total") * top_percent)
        .groupBy(SLICE_KEY)
        .agg(F.min("data_value").alias("threshold"))
    )
    hotspots = checkpoint(
        estimates.join(materialize(thresholds), SLICE_KEY)
        .filter("data_value >= threshold")
        .select(*ESTIMATE_KEY, "data_value")
    )
    hotspot_measures = hotspots.groupBy("locationid", "year").agg(
        F.collect_list("measureid").alias("packed")
    )
    edges = _join_neighbor_pairs(adjacency, hotspot_measures).withColumn(
        "measureid", F.explode(F.array_intersect("a", "b"))
    )
    components = connected_components(edges, SLICE_KEY).withColumnRenamed(
        "node", "locationid"
    )
    members = checkpoint(
        hotspots.join(components, ESTIMATE_KEY, "left").withColumn(
            "component", F.coalesce("component", "locationid")
        )
    )
    regions = members.groupBy(*SLICE_KEY, "component").agg(
        F.min("locationid").alias("region_id"),
        F.count("*").alias("region_counties"),
        F.avg("data_value").alias("region_mean_pct"),
    )
    return join_aggregate(members, regions, [*SLICE_KEY, "component"], "left").drop(
        "component"
    )


def impute_from_neighbors(
    estimates: DataFrame, counties: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Impute each measure's missing values for ``counties`` breadth-first, using a single year's estimates.

    A missing value stays null if the adjacency graph has no path to a county with an observed value.
    """
    measures = F.lit(collect_measure_ids(estimates)).cast("array<string>")
    observed = estimates.groupBy(F.col("locationid").alias("node")).agg(
        _collect_measure_map("data_value").alias("known")
    )
    missing_measures = F.coalesce(
        F.array_except(measures, F.map_keys("known")), measures
    )
    nodes = checkpoint(
        counties.toDF("node")
        .join(observed, "node", "left")
        .withColumn("lacking", missing_measures)
    )
    edges = (
        symmetrize_edges(adjacency)
        .join(nodes.filter(F.size("lacking") > 0).select("node", "lacking"), "node")
        .join(nodes.select(F.col("node").alias("neighbor"), "known"), "neighbor")
        .withColumn("measureid", F.explode("lacking"))
        .withColumn("value", F.col("known")[F.col("measureid")])
    )
    missing_keys = nodes.select(F.explode("lacking").alias("measureid"), "node")
    return missing_keys.join(
        impute_breadth_first(edges, ["measureid"]), ["measureid", "node"], "left"
    ).select(
        "measureid",
        F.col("node").alias("locationid"),
        F.col("value").alias("filled_pct"),
        F.col("ring").alias("round_no"),
        F.zeroifnull("used").alias("neighbors_used"),
    )
