"""Dashboard queries: menus, summary cards, map, top counties and the county table.

A *slice* is the long-table rows for one year and measure. All functions take the staged rows and return the same
results as querying the long table, but join county name variants only where displayed, and as late as possible.

Deriving name variants requires a full scan of the staged rows. For frequent queries, call ``write_serving_tables``
once and pass in the persisted rows and ``counties``: each request then reads one year partition and the dimension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate, create_literal_df, filter_not_null
from shirepulse.functions.conversions import nan_as_null
from shirepulse.functions.display import format_count, county_label, format_percent
from shirepulse.operators.distribution import (
    accumulate_histogram,
    interpolated_percentile,
    cumulative_distribution,
)
from shirepulse.operators.models import (
    filter_age_adjusted,
    county_dim,
    with_name_variant_count,
    join_name_variants,
)
from shirepulse.operators.ordering import with_global_row_number
from shirepulse.schema import ESTIMATE_KEY, SLICE_KEY, NAME_VARIANT_KEY
from shirepulse.sources.catalog import Catalog
from shirepulse.storage import files
from shirepulse.storage.scratch import checkpoint

TOP_COUNTIES = 20
_MAX_BROADCAST_IDS = 100_000

# The map's colour scale spans these percentiles so that a few outliers do not dominate it.
COLOR_RANGE_PERCENTILES = {"color_low": 0.05, "color_high": 0.95}

# Maps slice columns to their names in the county table.
TABLE_COLUMNS = {
    "locationid": "fips",
    "locationname": "county",
    "stateabbr": "state_code",
    "statedesc": "state_name",
    "totalpopulation": "population",
    "data_value": "prevalence_pct",
}


def _in_slice(year: int | None, measureid: str) -> Column:
    return (F.col("year") == year) & (F.col("measureid") == measureid)


def _has_value() -> Column:
    return nan_as_null("data_value").isNotNull()


def value_order(tiebreakers: Sequence[str] = tuple(NAME_VARIANT_KEY)) -> list[Column]:
    """Return sort expressions for descending value, with NaN first and nulls last."""
    return [F.desc_nulls_last("data_value"), *map(F.asc_nulls_last, tiebreakers)]


def write_serving_tables(
    staged_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write the typed age-adjusted rows (partitioned by year) and county dimension to a new folder; return both."""
    estimates_df = filter_age_adjusted(staged_df)
    counties_df = county_dim(staged_df)
    estimates_path, counties_path = (
        files.join(folder, name) for name in ("estimates", "counties")
    )
    estimates_df.hint("rebalance", *SLICE_KEY).sortWithinPartitions(
        SLICE_KEY
    ).write.partitionBy("year").parquet(estimates_path)
    counties_df.write.parquet(counties_path)
    spark = staged_df.sparkSession
    return spark.read.schema(estimates_df.schema).parquet(
        estimates_path
    ), spark.read.schema(counties_df.schema).parquet(counties_path)


def get_measure_slice(
    staged_df: DataFrame, year: int, measureid: str, counties: DataFrame | None = None
) -> DataFrame:
    """Return the long-table rows for one year and measure, with the columns that the dashboard displays."""
    estimates_df = filter_age_adjusted(staged_df).filter(_in_slice(year, measureid))
    return join_name_variants(estimates_df, counties or staged_df).select(
        *SLICE_KEY, *TABLE_COLUMNS
    )


def _get_weighted_values(
    staged_df: DataFrame, counties: DataFrame | None = None
) -> DataFrame:
    """Return each estimate's value (NaN as null), its long-table row count and how many of those rows have data."""
    estimates_df = with_name_variant_count(
        filter_age_adjusted(staged_df), counties or staged_df
    ).select(
        *SLICE_KEY,
        nan_as_null("data_value").alias("data_value"),
        F.col("spellings").alias("long_rows"),
    )
    return estimates_df.withColumn(
        "weight", F.nvl2(F.col("data_value"), F.col("long_rows"), F.lit(0))
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("long_rows")).alias("counties"),
        F.zeroifnull(F.sum("weight")).alias("with_data"),
        F.try_divide(
            F.sum(F.col("data_value") * F.col("weight")), F.sum("weight")
        ).alias("mean_pct"),
        F.max("data_value").alias("max_pct"),
    ]


def _color_range_aggregates() -> list[Column]:
    return [
        interpolated_percentile(quantile).alias(name)
        for name, quantile in COLOR_RANGE_PERCENTILES.items()
    ]


def get_survey_years(staged_df: DataFrame) -> DataFrame:
    """Return the available years, numbered by ``menu_pos`` from latest to earliest."""
    years_df = filter_age_adjusted(staged_df).agg(
        F.sort_array(F.collect_set("year"), asc=False).alias("years")
    )
    return years_df.select(F.posexplode("years").alias("place", "year")).selectExpr(
        "year", "place + 1 AS menu_pos"
    )


def newest_year(staged_df: DataFrame) -> int | None:
    """Return the latest year, which is the dashboard's default."""
    return filter_age_adjusted(staged_df).agg(F.max("year")).first()[0]


def build_measure_menu(staged_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each catalog measure with its menu position, long-table row count, value count and latest year."""
    menu_rows = [
        (measure.measureid, position, measure.category, measure.display_label)
        for position, measure in enumerate(catalog.menu, 1)
    ]
    schema = "measureid string, menu_pos int, category string, display_label string"
    measure_stats_df = (
        _get_weighted_values(staged_df)
        .filter(F.col("measureid").isin(catalog.ids))
        .groupBy("measureid")
        .agg(
            F.sum("long_rows").alias("long_rows"),
            F.sum("weight").alias("with_data"),
            F.max(F.when(F.col("weight") > 0, F.col("year"))).alias("newest_year"),
        )
    )
    menu_df = create_literal_df(staged_df.sparkSession, menu_rows, schema)
    return menu_df.join(measure_stats_df, "measureid", "left").fillna(
        0, ["long_rows", "with_data"]
    )


def build_summary_cards(
    staged_df: DataFrame,
    catalog: Catalog,
    category: str,
    label: str,
    year: int | None = None,
    counties: DataFrame | None = None,
) -> DataFrame:
    """Return the four summary metrics for a menu selection, raw and formatted. Defaults to the latest year.

    The ``counties`` column counts the slice's rows, including duplicates and name variants. The mean is unweighted.
    """
    measureid = catalog.resolve(category, label)
    year = newest_year(staged_df) if year is None else year
    summary_df = (
        _get_weighted_values(staged_df, counties)
        .filter(_in_slice(year, measureid))
        .agg(*_summary_aggregates())
    )
    return summary_df.select(
        F.lit(year).cast("int").alias("year"),
        F.lit(measureid).alias("measureid"),
        "*",
        format_count("counties").alias("counties_text"),
        format_count("with_data").alias("with_data_text"),
        format_percent("mean_pct").alias("mean_text"),
        format_percent("max_pct").alias("max_text"),
    )


def summarise_slices(staged_df: DataFrame) -> DataFrame:
    """Compute the summary metrics and exact colour range for every slice."""
    values_df = filter_not_null(_get_weighted_values(staged_df), SLICE_KEY)
    cdf_df = cumulative_distribution(
        values_df, SLICE_KEY, F.col("weight"), long_rows=F.col("long_rows")
    )
    return cdf_df.groupBy(SLICE_KEY).agg(
        *_summary_aggregates(), *_color_range_aggregates()
    )


def compute_area_color_ranges(staged_df: DataFrame) -> DataFrame:
    """Compute the colour range and median for every slice, per state and nationally (null ``stateabbr``).

    Approximate quantiles would suffice, but published values have one decimal place, so an exact histogram is as
    small and fast as a quantile sketch. Unlike a sketch, it can be weighted by name variant count and has no rank error.
    """
    variant_counts_df = (
        staged_df.select(NAME_VARIANT_KEY)
        .distinct()
        .groupBy("locationid", "stateabbr")
        .agg(F.count("*").alias("weight"))
    )
    area_structs = [
        F.struct(F.lit(level).alias("area_level"), state.alias("stateabbr"))
        for level, state in (("state", F.col("stateabbr")), ("nation", F.lit(None)))
    ]
    histogram_df = (
        filter_not_null(filter_age_adjusted(staged_df), SLICE_KEY)
        .filter(_has_value())
        .drop("stateabbr")
        .join(variant_counts_df, "locationid", "left")
        .groupBy("stateabbr", *SLICE_KEY, "data_value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("area", F.explode(F.array(area_structs)))
    )
    color_low, color_high = _color_range_aggregates()
    area_stats_df = (
        cumulative_distribution(histogram_df, ["area", *SLICE_KEY], F.col("weight"))
        .groupBy("area", *SLICE_KEY)
        .agg(
            F.sum("weight").alias("with_data"),
            color_low,
            interpolated_percentile(0.5).alias("median_pct"),
            color_high,
        )
    )
    return area_stats_df.select("area.*", *area_stats_df.columns[1:])


def build_county_map(
    staged_df: DataFrame,
    boundaries_df: DataFrame,
    year: int,
    measureid: str,
    counties: DataFrame | None = None,
) -> DataFrame:
    """Return a slice's values with their boundaries and the colour range, which includes counties with no boundary.

    Features are deduplicated by id, keeping the minimum geometry string, so the join never fans out.
    """
    values_df = checkpoint(
        get_measure_slice(staged_df, year, measureid, counties).filter(_has_value())
    )
    histogram_df = values_df.groupBy(*SLICE_KEY, "data_value").agg(
        F.count("*").alias("weight")
    )
    color_range = (
        accumulate_histogram(histogram_df, SLICE_KEY)
        .agg(*_color_range_aggregates())
        .first()
    )
    geometries_df = (
        filter_not_null(boundaries_df, ["feature_id", "geometry_json"])
        .groupBy(F.col("feature_id").alias("locationid"))
        .agg(F.min("geometry_json").alias("geometry_json"))
    )
    return join_aggregate(values_df, geometries_df, ["locationid"]).select(
        "locationid",
        "locationname",
        "stateabbr",
        "totalpopulation",
        "data_value",
        *(
            F.lit(color_range[name]).cast("double").alias(name)
            for name in COLOR_RANGE_PERCENTILES
        ),
        "geometry_json",
    )


def _take_top_n_per_slice(
    rows: DataFrame, tiebreakers: Sequence[str], top_n: int
) -> DataFrame:
    """Keep the ``top_n`` highest rows per slice. Spark also applies this limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(SLICE_KEY).orderBy(value_order(tiebreakers))
    )
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)


def _rank_top_counties(
    estimates_df: DataFrame, staged_df: DataFrame, top_n: int, one_slice: bool = False
) -> DataFrame:
    # Each estimate yields at least one long-table row, so it is safe to take the top N before the join.
    values_df = estimates_df.filter(_has_value()).select(*ESTIMATE_KEY, "data_value")
    top_estimates_df = checkpoint(
        _take_top_n_per_slice(values_df, ["locationid"], top_n)
    )
    if (top_n if one_slice else top_estimates_df.count()) <= _MAX_BROADCAST_IDS:
        # Filter to the top counties to avoid aggregating name variants for all the others.
        staged_df = staged_df.join(
            F.broadcast(top_estimates_df.select("locationid")),
            "locationid",
            "left_semi",
        )
    ranked_df = _take_top_n_per_slice(
        join_name_variants(top_estimates_df, staged_df), NAME_VARIANT_KEY, top_n
    )
    return ranked_df.select(
        *SLICE_KEY,
        "rank_no",
        "locationid",
        county_label().alias("county_label"),
        "data_value",
    )


def get_top_counties_by_slice(
    staged_df: DataFrame, top_n: int = TOP_COUNTIES
) -> DataFrame:
    """Return the top N long-table rows per slice. Ties are broken by county id and name, including at the cutoff."""
    return _rank_top_counties(
        filter_not_null(filter_age_adjusted(staged_df), SLICE_KEY), staged_df, top_n
    )


def get_top_counties(
    staged_df: DataFrame,
    year: int,
    measureid: str,
    top_n: int = TOP_COUNTIES,
    counties: DataFrame | None = None,
) -> DataFrame:
    """Return the top N long-table rows for one slice, with their bar chart positions.

    Rows with the same label are stacked into one bar of length ``bar_total``; ``bar_pos`` orders the bars from
    shortest to longest.
    """
    estimates_df = filter_age_adjusted(staged_df).filter(_in_slice(year, measureid))
    top_df = _rank_top_counties(
        estimates_df, counties or staged_df, top_n, one_slice=True
    )
    has_label = F.col("county_label").isNotNull()
    bar_total = F.sum("data_value").over(Window.partitionBy(*SLICE_KEY, "county_label"))
    bar_window = Window.partitionBy(SLICE_KEY).orderBy(
        F.round("bar_total", 6).asc_nulls_last(), "county_label"
    )
    return (
        top_df.withColumn("bar_total", F.when(has_label, bar_total))
        .withColumn("bar_pos", F.when(has_label, F.dense_rank().over(bar_window)))
        .drop(*SLICE_KEY)
        .sortWithinPartitions("rank_no")
    )


def build_county_table(
    staged_df: DataFrame,
    year: int,
    measureid: str,
    sort_by: str = "county",
    descending: bool = False,
    counties: DataFrame | None = None,
) -> DataFrame:
    """Return a full slice with row numbers by value (``default_pos``) and by ``sort_by`` (``sorted_pos``).

    Clients paginate in either order by requesting a range of positions. Nulls sort last in both directions.
    """
    if sort_by not in TABLE_COLUMNS.values():
        raise ValueError(
            f"Sort by one of {', '.join(TABLE_COLUMNS.values())}, not {sort_by!r}."
        )
    sort_order = F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by)
    ranked_df = with_global_row_number(
        checkpoint(get_measure_slice(staged_df, year, measureid, counties)),
        value_order(),
        "default_pos",
    )
    table_df = with_global_row_number(
        ranked_df.withColumnsRenamed(TABLE_COLUMNS),
        [sort_order, "default_pos"],
        "sorted_pos",
    )
    return table_df.select("default_pos", "sorted_pos", *TABLE_COLUMNS.values())
