"""County comparisons: against other counties, against state and national values, and over time.

Unless stated otherwise, functions take clean estimates as input. Most scan the input twice, so pass a persisted
table rather than a DataFrame with an expensive lineage.

Slice-level and state-level aggregates are materialized before being joined back. This gives Spark accurate size
statistics, so it broadcasts them instead of shuffling the estimates on a low-cardinality key. If they are too large
to broadcast, Spark falls back to a shuffle join and splits skewed partitions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df, filter_not_null
from shirepulse.functions.conversions import is_percentage
from shirepulse.operators.distribution import (
    accumulate_histogram,
    interpolated_percentile,
    value_histogram,
    cumulative_distribution,
    weighted_percentile,
)
from shirepulse.operators.estimates import (
    assemble_vectors,
    get_county_attributes,
    filter_valid_rows,
)
from shirepulse.operators.moments import compute_pairwise_moments
from shirepulse.schema import AGE_ADJUSTED, CRUDE, ESTIMATE_KEY, SLICE_KEY
from shirepulse.sources.catalog import Catalog
from shirepulse.storage.scratch import materialize

STATE_SLICE_KEYS = ["stateabbr", *SLICE_KEY]

# The mart's five headline measures.
HEADLINE_COLUMNS = (
    "current_smoking_pct",
    "depression_pct",
    "diabetes_pct",
    "obesity_pct",
    "physical_inactivity_pct",
)

# Higher is better for prevention measures, except for the uninsured rate.
_HIGHER_IS_BETTER_CATEGORY = "Prevention"
_HIGHER_IS_WORSE_MEASURE = "ACCESS2"

# Floating-point tolerance, so that a value on an IQR fence is not flagged as an outlier.
_FENCE_TOLERANCE = 1e-9

# The width of a 95 percent confidence interval, in standard errors.
_CI_WIDTH_IN_STD_ERRORS = 3.92


def rank_counties(clean_df: DataFrame) -> DataFrame:
    """Return each estimate's national rank, state rank and percentile. Ranks are descending and ties share a rank."""
    rank = F.col("above") + 1
    state_histogram_df = value_histogram(clean_df, STATE_SLICE_KEYS)
    national_histogram_df = state_histogram_df.groupBy(*SLICE_KEY, "data_value").agg(
        F.sum("weight").alias("weight")
    )
    national_ranks_df = accumulate_histogram(national_histogram_df, SLICE_KEY).select(
        *SLICE_KEY,
        "data_value",
        rank.alias("national_rank"),
        (100.0 * (F.col("total") - F.col("above")) / F.col("total")).alias(
            "national_percentile"
        ),
    )
    state_ranks_df = accumulate_histogram(state_histogram_df, STATE_SLICE_KEYS).select(
        *STATE_SLICE_KEYS, "data_value", rank.alias("state_rank")
    )
    ranks_df = state_ranks_df.join(national_ranks_df, [*SLICE_KEY, "data_value"])
    return clean_df.join(ranks_df, [*STATE_SLICE_KEYS, "data_value"], "left").select(
        *ESTIMATE_KEY,
        "stateabbr",
        "data_value",
        "national_rank",
        "state_rank",
        "national_percentile",
    )


def compute_state_rollup(clean_df: DataFrame) -> DataFrame:
    """Compute unweighted and adult-weighted prevalence per state and nationally (null ``stateabbr``)."""
    weight = F.when(F.col("adults") > 0, F.col("adults")).otherwise(0)
    return (
        clean_df.groupingSets([STATE_SLICE_KEYS, SLICE_KEY], *STATE_SLICE_KEYS)
        .agg(
            F.count("*").alias("counties"),
            F.sum(weight).alias("total_adults"),
            F.avg("data_value").alias("mean_pct"),
            F.try_divide(F.sum(weight * F.col("data_value")), F.sum(weight)).alias(
                "weighted_pct"
            ),
            F.min("data_value").alias("min_pct"),
            F.max("data_value").alias("max_pct"),
        )
        .select(
            F.when(F.isnull("stateabbr"), "nation")
            .otherwise("state")
            .alias("area_level"),
            "*",
        )
    )


def _compare_intervals(
    other_low: Column,
    other_high: Column,
    above_label: str,
    below_label: str,
    overlap_label: str,
) -> Column:
    """Label the estimate's confidence interval relative to another, or ``unknown`` if either is null or inverted."""
    low = F.col("low_limit")
    high = F.col("high_limit")
    label = (
        F.when(low > other_high, above_label)
        .when(high < other_low, below_label)
        .otherwise(overlap_label)
    )
    return F.when((low <= high) & (other_low <= other_high), label).otherwise("unknown")


def _get_national_values(national_df: DataFrame) -> DataFrame:
    valid_df = national_df.filter(
        (F.col("datavaluetypeid") == AGE_ADJUSTED) & is_percentage("data_value")
    )
    return valid_df.groupBy(SLICE_KEY).agg(F.max("data_value").alias("national_value"))


def reconcile_national_values(clean_df: DataFrame, national_df: DataFrame) -> DataFrame:
    """Compare the adult-weighted county mean with the source's national value for every slice in either input.

    The two should nearly agree, so a large ``gap`` indicates missing counties or a faulty load.
    """
    rollup_df = (
        compute_state_rollup(clean_df)
        .filter("area_level = 'nation'")
        .select(*SLICE_KEY, "counties", "weighted_pct")
    )
    joined_df = rollup_df.join(
        filter_not_null(_get_national_values(national_df), SLICE_KEY), SLICE_KEY, "full"
    )
    return joined_df.fillna({"counties": 0}).withColumn(
        "gap", F.col("weighted_pct") - F.col("national_value")
    )


def compute_national_gap(clean_df: DataFrame, national_df: DataFrame) -> DataFrame:
    """Compare each estimate with the source's national value, taken from the typed rows in ``national_df``."""
    national_value = F.col("national_value")
    return clean_df.join(
        materialize(_get_national_values(national_df)), SLICE_KEY, "left"
    ).select(
        *ESTIMATE_KEY,
        "data_value",
        national_value,
        (F.col("data_value") - national_value).alias("gap"),
        _compare_intervals(
            national_value, national_value, "above", "below", "similar"
        ).alias("verdict"),
    )


def compute_year_over_year_change(clean_df: DataFrame) -> DataFrame:
    """Compute the change for each estimate that also exists in the immediately preceding year."""
    year_window = Window.partitionBy("locationid", "measureid").orderBy("year")
    previous = F.col("before")
    change = F.col("data_value") - previous.data_value
    return (
        clean_df.withColumn(
            "before",
            F.lag(F.struct("year", "data_value", "low_limit", "high_limit")).over(
                year_window
            ),
        )
        .filter(previous.year + 1 == F.col("year"))
        .select(
            *ESTIMATE_KEY,
            "data_value",
            previous.data_value.alias("previous_value"),
            change.alias("change_points"),
            F.try_divide(100 * change, previous.data_value).alias("change_pct"),
            _compare_intervals(
                previous.low_limit, previous.high_limit, "up", "down", "unclear"
            ).alias("trend"),
        )
    )


def compare_crude_and_adjusted(staged_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Pair each clean estimate with its crude value, using a single aggregation of the staged rows for both."""

    def max_value_for_type(value_type: str) -> Column:
        return F.max(
            F.when(F.col("datavaluetypeid") == value_type, F.col("data_value"))
        )

    adjusted = F.col("adjusted_pct")
    crude = F.col("crude_pct")
    return (
        filter_valid_rows(staged_df, catalog)
        .groupBy(ESTIMATE_KEY)
        .agg(
            max_value_for_type(AGE_ADJUSTED).alias("adjusted_pct"),
            max_value_for_type(CRUDE).alias("crude_pct"),
        )
        .filter(adjusted.isNotNull())
        .join(get_county_attributes(staged_df), "locationid", "left")
        .select(
            *ESTIMATE_KEY,
            adjusted,
            crude,
            (crude - adjusted).alias("age_effect"),
            (crude * F.col("adults") / 100).alias("affected_adults"),
        )
    )


def add_z_scores(clean_df: DataFrame) -> DataFrame:
    """Add ``score``: the value's z-score within its slice, or 0 if the slice has zero variance."""
    value = F.col("data_value")
    stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    slice_stats_df = clean_df.groupBy(SLICE_KEY).agg(
        F.avg(value).alias("_mean"), stddev.alias("_spread")
    )
    z_score = F.zeroifnull(F.try_divide(value - F.col("_mean"), F.col("_spread")))
    return clean_df.join(materialize(slice_stats_df), SLICE_KEY, "left").select(
        *clean_df.columns, z_score.alias("score")
    )


def compute_category_scores(clean_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each county's mean z-score per catalog category, signed so that higher is always worse."""
    sign_rows = [
        (
            m.measureid,
            m.category,
            (
                -1
                if m.category == _HIGHER_IS_BETTER_CATEGORY
                and m.measureid != _HIGHER_IS_WORSE_MEASURE
                else 1
            ),
        )
        for m in catalog
    ]
    signs_df = create_literal_df(
        clean_df.sparkSession, sign_rows, "measureid string, category string, sign int"
    )
    return (
        add_z_scores(clean_df)
        .join(F.broadcast(signs_df), "measureid")
        .groupBy("locationid", "year", "category")
        .agg(
            F.count("*").alias("measures_used"),
            F.avg(F.col("sign") * F.col("score")).alias("burden_score"),
        )
    )


def compute_measure_correlations(clean_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute correlation and regression slope per year and measure pair, over the counties that have both measures.

    Both are null if there are fewer than three such counties or either measure is constant across them.
    """
    measure_ids = sorted(catalog.ids)
    moments_df = compute_pairwise_moments(
        assemble_vectors(clean_df, ["locationid", "year"], measure_ids), ["year"]
    )
    is_defined = (F.col("n") >= 3) & F.col("both_vary")
    sum_products, sum_squares_a, sum_squares_b = map(
        F.col, ["products", "squares_a", "squares_b"]
    )
    return moments_df.filter("a < b").select(
        "year",
        F.lit(measure_ids)[F.col("a")].alias("measure_a"),
        F.lit(measure_ids)[F.col("b")].alias("measure_b"),
        F.col("n").alias("counties"),
        F.when(
            is_defined,
            F.try_divide(sum_products, F.sqrt(sum_squares_a * sum_squares_b)),
        ).alias("correlation"),
        F.when(is_defined, F.try_divide(sum_products, sum_squares_a)).alias("slope"),
    )


def build_scatter_grids(
    mart_df: DataFrame, columns: Sequence[str] = HEADLINE_COLUMNS
) -> DataFrame:
    """Build a 2D histogram of counties and population per pair of mart columns, in bins of one percentage point."""
    bins = [
        F.when(is_percentage(name), F.floor(name).cast("int")).alias(name)
        for name in columns
    ]
    pair_structs = [
        F.struct(
            F.lit(x).alias("x_column"),
            F.lit(y).alias("y_column"),
            F.col(x).alias("x_bin"),
            F.col(y).alias("y_bin"),
        )
        for x, y in combinations(columns, 2)
    ]
    points_df = mart_df.select("year", "totalpopulation", *bins).select(
        "year", "totalpopulation", F.inline(F.array(pair_structs))
    )
    return (
        filter_not_null(points_df, ["year", "x_bin", "y_bin"])
        .groupBy("year", "x_column", "y_column", "x_bin", "y_bin")
        .agg(
            F.count("*").alias("counties"),
            F.zeroifnull(F.sum("totalpopulation")).alias("population"),
        )
    )


def find_outliers(clean_df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return the estimates more than ``iqr_multiplier`` interquartile ranges outside their state's quartiles."""
    quartiles_df = (
        cumulative_distribution(clean_df, STATE_SLICE_KEYS)
        .groupBy(STATE_SLICE_KEYS)
        .agg(
            interpolated_percentile(0.25).alias("q1"),
            interpolated_percentile(0.75).alias("q3"),
        )
    )
    value = F.col("data_value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1) + _FENCE_TOLERANCE
    side = F.when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return (
        clean_df.join(materialize(quartiles_df), STATE_SLICE_KEYS)
        .select(*ESTIMATE_KEY, "stateabbr", value, q1, q3, side.alias("side"))
        .filter("side IS NOT NULL")
    )


def compute_state_disparity(clean_df: DataFrame) -> DataFrame:
    """Compute adult-weighted percentiles and the Gini coefficient across each state's counties.

    Gini sums the differences over all county pairs. Each value is added in proportion to the weight below it and
    subtracted in proportion to the weight above it, so the cumulative distribution gives the sum without a self-join.
    """
    cdf_df = cumulative_distribution(
        clean_df.filter("adults > 0"),
        STATE_SLICE_KEYS,
        F.col("adults"),
        counties=F.lit(1),
    )
    weighted_value = F.col("weight") * F.col("data_value")
    pairwise_diff_sum = F.sum(weighted_value * (F.col("below") - F.col("above")))
    return cdf_df.groupBy(STATE_SLICE_KEYS).agg(
        F.sum("counties").alias("counties"),
        *(
            weighted_percentile(percent).alias(f"p{percent}_pct")
            for percent in (10, 50, 90)
        ),
        F.zeroifnull(
            F.try_divide(pairwise_diff_sum, F.sum("weight") * F.sum(weighted_value))
        ).alias("gini"),
    )


def smooth_estimates(clean_df: DataFrame) -> DataFrame:
    """Apply empirical Bayes shrinkage towards the state mean. Estimates with wider confidence intervals shrink more.

    Sampling noise alone puts small counties at both extremes of a ranking. The between-county variance within a state
    is the observed variance minus the mean sampling variance, pooled over the slice's states. It is floored at its own
    standard error so that counties do not all collapse to the state mean. ``reliability`` is the ratio of this
    variance to the estimate's total variance. The result is null without a valid confidence interval.
    """
    value = F.col("data_value")
    std_error = F.col("standard_error")
    ci_width = F.col("high_limit") - F.col("low_limit")
    with_std_error_df = clean_df.withColumn(
        "standard_error", F.when(ci_width >= 0, ci_width / _CI_WIDTH_IN_STD_ERRORS)
    )
    state_stats_df = with_std_error_df.groupBy(STATE_SLICE_KEYS).agg(
        F.avg(value).alias("state_mean_pct"),
        (F.var_pop(value) * F.count("*")).alias("squares"),
        (F.count("*") - 1).alias("freedom"),
        F.sum(std_error * std_error).alias("noise"),
        F.count(std_error).alias("intervals"),
    )
    sum_squares, dof, sampling_variance_sum, ci_count = (
        F.sum(name).over(Window.partitionBy(SLICE_KEY))
        for name in state_stats_df.columns[-4:]
    )
    sampling_variance = F.try_divide(sampling_variance_sum, ci_count)
    variance_floor = F.zeroifnull(
        sampling_variance * F.sqrt(F.try_divide(F.lit(2), dof))
    )
    state_stats_df = state_stats_df.withColumn(
        "between",
        F.greatest(F.try_divide(sum_squares, dof) - sampling_variance, variance_floor),
    )
    reliability = F.when(std_error == 0, 1.0).otherwise(
        F.try_divide("between", F.col("between") + std_error * std_error)
    )
    state_mean = F.col("state_mean_pct")
    return with_std_error_df.join(
        materialize(state_stats_df), STATE_SLICE_KEYS, "left"
    ).select(
        *ESTIMATE_KEY,
        value,
        std_error,
        state_mean,
        reliability.alias("reliability"),
        (state_mean + reliability * (value - state_mean)).alias("smoothed_pct"),
    )


def compute_legend_classes(clean_df: DataFrame, num_classes: int = 5) -> DataFrame:
    """Bin each slice into quantile classes with roughly equal county counts, for a choropleth legend.

    Tied values all take the class of the first one, so a large number of ties can cause a class to be skipped.
    """
    cdf_df = cumulative_distribution(
        clean_df, SLICE_KEY, adults=F.greatest("adults", F.lit(0))
    )
    class_no = (F.expr(f"below * {num_classes:d} DIV total") + 1).cast("int")
    return cdf_df.groupBy(*SLICE_KEY, class_no.alias("class_no")).agg(
        F.min("data_value").alias("from_pct"),
        F.max("data_value").alias("to_pct"),
        F.sum("weight").alias("counties"),
        F.sum("adults").alias("adults"),
    )
