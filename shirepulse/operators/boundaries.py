"""County boundary operations: map coverage, point-in-polygon lookup of county centres, and adjacency.

Degrees are treated as planar coordinates. A feature is *usable* if it has an id and a valid GeoJSON Polygon
or MultiPolygon.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate, filter_not_null
from shirepulse.functions.geometry import (
    bounding_box,
    parse_polygons,
    polygon_contains,
    ring_segments,
)
from shirepulse.operators.models import IS_COUNTY_ROW
from shirepulse.storage.scratch import checkpoint

_POINT_COLUMNS = ["longitude", "latitude"]
_SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]
_CELL_COLUMNS = ["cell_size", "cell_x", "cell_y"]

# Polygons smaller than this (about ten metres) all use the finest grid.
_MIN_CELL_SIZE = 1e-4


def _polygons() -> Column:
    return parse_polygons(F.col("geometry_json"))


def get_mapped_counties(boundaries: DataFrame) -> DataFrame:
    """Return the distinct ``locationid`` values that have a usable feature."""
    usable_features = boundaries.filter(
        F.isnotnull("feature_id") & _polygons().isNotNull()
    )
    return usable_features.select(F.col("feature_id").alias("locationid")).distinct()


def compute_boundary_coverage(staged: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the estimate count, feature counts and map coverage status for every id in either input."""
    estimate_counts = (
        filter_not_null(staged, ["locationid"])
        .groupBy("locationid")
        .agg(F.count("*").alias("staged_rows"))
    )
    feature_counts = (
        filter_not_null(boundaries, ["feature_id"])
        .select(
            F.col("feature_id").alias("locationid"),
            _polygons().isNotNull().alias("usable"),
        )
        .groupBy("locationid")
        .agg(
            F.count("*").alias("features"),
            F.count_if("usable").alias("usable_features"),
        )
    )
    status = (
        F.when(F.col("staged_rows") == 0, "no_estimates")
        .when(F.col("features") == 0, "no_feature")
        .when(F.col("usable_features") == 0, "no_geometry")
        .when(F.col("usable_features") > 1, "repeated")
        .otherwise("matched")
    )
    return (
        estimate_counts.join(feature_counts, "locationid", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def extract_border_segments(boundaries: DataFrame) -> DataFrame:
    """Return the distinct undirected segments of each ``feature_id``, including holes, with their lengths."""
    return (
        filter_not_null(boundaries, ["feature_id"])
        .select(
            "feature_id",
            F.inline(F.flatten(F.transform(F.flatten(_polygons()), ring_segments))),
        )
        .distinct()
        .withColumn(
            "length", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
        )
    )


def compute_county_adjacency(boundaries: DataFrame) -> DataFrame:
    """Return the pairs of ids that share border segments, with the segment count and total length.

    A self equi-join on the segment coordinates generates only adjacent pairs. Using a sort-merge join lets both
    sides reuse the same shuffle.
    """
    segments = extract_border_segments(boundaries)
    right_segments = segments.select(
        *_SEGMENT_COLUMNS, F.col("feature_id").alias("id_b")
    )
    return (
        segments.withColumnRenamed("feature_id", "id_a")
        .join(right_segments.hint("merge"), _SEGMENT_COLUMNS)
        .filter("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("shared_segments"),
            F.sum("length").alias("border_length"),
        )
    )


def extract_reported_centres(raw: DataFrame) -> DataFrame:
    """Return the distinct centre points for each ``locationid`` from the county rows of a raw table."""
    coordinates = [
        F.get("geolocation.coordinates", i).alias(name)
        for i, name in enumerate(_POINT_COLUMNS)
    ]
    points = raw.filter(IS_COUNTY_ROW).select("locationid", *coordinates)
    return filter_not_null(points, points.columns).distinct()


def _cell_index(coordinate: str) -> Column:
    return F.floor(F.col(coordinate) / F.col("cell_size"))


def _get_polygons_with_bounds(boundaries: DataFrame) -> DataFrame:
    """Return each id's distinct polygons with a bounding box and ``cell_size`` (extent rounded up to a power of 2)."""
    extent = F.greatest(
        F.col("east") - F.col("west"),
        F.col("north") - F.col("south"),
        F.lit(_MIN_CELL_SIZE),
    )
    return (
        filter_not_null(boundaries, ["feature_id"])
        .select(
            F.col("feature_id").alias("locationid"),
            F.explode(_polygons()).alias("rings"),
        )
        .distinct()
        .withColumns(bounding_box(F.get("rings", 0)))
        .withColumn("cell_size", F.pow(2.0, F.ceil(F.log2(extent))))
    )


def _join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, cell_sizes: Column, join_keys: Sequence[str]
) -> DataFrame:
    """Join points to the polygons that contain them and match on ``join_keys``, using a multi-resolution grid index.

    Each polygon overlaps at most four cells at its own resolution, and each point is looked up in one cell per
    resolution in use. This avoids both crowding small polygons into one coarse cell and copying large ones to many.
    """
    polygon_cells = polygons.withColumn(
        "cell_x", F.explode(F.sequence(_cell_index("west"), _cell_index("east")))
    ).withColumn(
        "cell_y", F.explode(F.sequence(_cell_index("south"), _cell_index("north")))
    )
    point_cells = points.withColumn("cell_size", F.explode(cell_sizes)).withColumns(
        {"cell_x": _cell_index("longitude"), "cell_y": _cell_index("latitude")}
    )
    x, y = map(F.col, _POINT_COLUMNS)
    in_bbox = x.between(F.col("west"), F.col("east")) & y.between(
        F.col("south"), F.col("north")
    )
    return point_cells.join(polygon_cells, [*join_keys, *_CELL_COLUMNS]).filter(
        in_bbox & polygon_contains(F.col("rings"), x, y)
    )


def locate_centres(centres: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Classify each centre as in its ``own`` county, in an ``other`` county (reporting the lowest id) or ``outside``.

    Most centres are in their own county, so that is checked first. For the rest, points and polygons are
    deduplicated before the spatial join so that duplicates on either side do not cause join fan-out.
    """
    centres = checkpoint(centres)
    polygons = checkpoint(_get_polygons_with_bounds(boundaries))
    # Safe to collect: cell sizes are limited to about a thousand powers of two, and a real map uses about a dozen.
    cell_sizes = F.lit(
        [row.cell_size for row in polygons.select("cell_size").distinct().collect()]
    ).cast("array<double>")
    own_matches = (
        _join_points_to_polygons(centres, polygons, cell_sizes, ["locationid"])
        .select(centres.columns)
        .distinct()
    )
    flagged_centres = checkpoint(
        centres.join(
            own_matches.withColumn("own", F.lit(True)), centres.columns, "left"
        )
    )
    distinct_polygons = polygons.groupBy(polygons.drop("locationid").columns).agg(
        F.min("locationid").alias("other_id")
    )
    other_matches = (
        _join_points_to_polygons(
            flagged_centres.filter("own IS NULL").select(_POINT_COLUMNS).distinct(),
            distinct_polygons,
            cell_sizes,
            [],
        )
        .groupBy(_POINT_COLUMNS)
        .agg(F.min("other_id").alias("other_id"))
    )
    in_own_county = F.col("own")
    return join_aggregate(
        flagged_centres, other_matches, _POINT_COLUMNS, "left"
    ).select(
        *centres.columns,
        F.when(in_own_county, "own")
        .when(F.isnotnull("other_id"), "other")
        .otherwise("outside")
        .alias("status"),
        F.when(in_own_county, F.col("locationid"))
        .otherwise(F.col("other_id"))
        .alias("containing_id"),
    )
