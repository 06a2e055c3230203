"""Queries that compare counties with each other, with state and national values, and over time."""

from pyspark.sql import DataFrame, SparkSession

from shirepulse.operators import comparisons, models
from shirepulse.queries import inputs
from shirepulse.queries.shared_sql import (
    CLEAN_CTES,
    LAYER_CTES,
    SCORED_CTES,
    cast_double,
    cast_year,
)


def county_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's national rank, state rank and national percentile for every measure."""
    return comparisons.rank_counties(
        inputs.materialize_estimates(spark, data_dir, "stateabbr")
    )


COUNTY_RANKS_SQL = f"""
    WITH {CLEAN_CTES}
    SELECT locationid, year, measureid, stateabbr, data_value,
           rank() OVER (PARTITION BY year, measureid ORDER BY data_value DESC) AS national_rank,
           rank() OVER (PARTITION BY year, measureid, stateabbr ORDER BY data_value DESC) AS state_rank,
           100 * cume_dist() OVER (PARTITION BY year, measureid ORDER BY data_value) AS national_percentile
    FROM clean"""


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prevalence to state and national level, both unweighted and weighted by adult population."""
    return comparisons.compute_state_rollup(
        inputs.read_clean_estimates(spark, data_dir)
    )


STATE_ROLLUP_SQL = f"""
    WITH {CLEAN_CTES}
    SELECT if(grouping(stateabbr) = 1, 'nation', 'state') AS area_level, stateabbr, year, measureid,
           count(*) AS counties, coalesce(sum(adults) FILTER (adults > 0), 0)::BIGINT AS total_adults,
           avg(data_value) AS mean_pct, sum(adults * data_value) FILTER (adults > 0) / total_adults AS weighted_pct,
           min(data_value) AS min_pct, max(data_value) AS max_pct
    FROM clean GROUP BY year, measureid, ROLLUP (stateabbr)"""


def national_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each estimate with the source's national value, classifying the gap by its confidence interval."""
    return comparisons.compute_national_gap(
        inputs.read_clean_estimates(spark, data_dir),
        models.stage_national(inputs.raw(spark, data_dir)),
    )


_NATIONAL_CTE = f"""nation AS (
    SELECT {cast_year("year")} AS year, measureid, max({cast_double("data_value")}) AS national_value
    FROM raw_estimates
    WHERE stateabbr = 'US' AND datavaluetypeid = 'AgeAdjPrv' AND {cast_double("data_value")} BETWEEN 0 AND 100
    GROUP BY ALL)"""

NATIONAL_GAP_SQL = f"""
    WITH {CLEAN_CTES}, {_NATIONAL_CTE}
    SELECT locationid, year, measureid, data_value, national_value, data_value - national_value AS gap,
           CASE WHEN national_value IS NULL OR low_limit IS NULL OR high_limit IS NULL OR low_limit > high_limit
                THEN 'unknown' WHEN low_limit > national_value THEN 'above'
                WHEN high_limit < national_value THEN 'below' ELSE 'similar' END AS verdict
    FROM clean LEFT JOIN nation USING (year, measureid)"""


def national_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weighted county mean against the source's national value for each year and measure."""
    national_df = models.stage_national(inputs.raw(spark, data_dir))
    return comparisons.reconcile_national_values(
        inputs.read_clean_estimates(spark, data_dir), national_df
    )


NATIONAL_RECONCILIATION_SQL = f"""
    WITH {CLEAN_CTES}, {_NATIONAL_CTE},
    rolled AS (
        SELECT year, measureid, count(*) AS n,
               sum(adults * data_value) FILTER (adults > 0) / sum(adults) FILTER (adults > 0) AS weighted_pct
        FROM clean GROUP BY ALL)
    SELECT year, measureid, coalesce(n, 0) AS counties, weighted_pct, national_value,
           weighted_pct - national_value AS gap
    FROM rolled FULL JOIN nation USING (year, measureid) WHERE year IS NOT NULL AND measureid IS NOT NULL"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimate's year-over-year change and check whether the confidence intervals overlap."""
    return comparisons.compute_year_over_year_change(
        inputs.read_clean_estimates(spark, data_dir)
    )


YEAR_OVER_YEAR_SQL = f"""
    WITH {CLEAN_CTES}
    SELECT locationid, now.year, measureid, now.data_value, was.data_value AS previous_value,
           now.data_value - was.data_value AS change_points,
           100 * change_points / nullif(was.data_value, 0) AS change_pct,
           CASE WHEN coalesce(now.low_limit > now.high_limit, true) OR coalesce(was.low_limit > was.high_limit, true)
                THEN 'unknown' WHEN now.low_limit > was.high_limit THEN 'up'
                WHEN now.high_limit < was.low_limit THEN 'down' ELSE 'unclear' END AS trend
    FROM clean now JOIN clean was USING (locationid, measureid) WHERE now.year = was.year + 1"""


def crude_vs_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crude and age-adjusted prevalence, including the age effect and the number of adults affected."""
    return comparisons.compare_crude_and_adjusted(
        inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
    )


CRUDE_VS_ADJUSTED_SQL = f"""
    WITH {CLEAN_CTES},
    crude AS (
        SELECT locationid, year, measureid, max(data_value) AS crude_pct
        FROM staged WHERE datavaluetypeid = 'CrdPrv' AND data_value BETWEEN 0 AND 100 GROUP BY ALL)
    SELECT locationid, year, measureid, data_value AS adjusted_pct, crude_pct, crude_pct - data_value AS age_effect,
           crude_pct * adults / 100 AS affected_adults
    FROM clean LEFT JOIN crude USING (locationid, year, measureid)"""


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each county's health burden per category, relative to all counties."""
    return comparisons.compute_category_scores(
        inputs.materialize_estimates(spark, data_dir), inputs.catalog(spark, data_dir)
    )


CATEGORY_SCORES_SQL = f"""
    WITH {SCORED_CTES}
    SELECT locationid, year, category, count(*) AS measures_used,
           avg(if(category = 'Prevention' AND measureid <> 'ACCESS2', -score, score)) AS burden_score
    FROM scored JOIN measure_catalog USING (measureid) GROUP BY ALL"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope across counties for every pair of measures."""
    return comparisons.compute_measure_correlations(
        inputs.read_clean_estimates(spark, data_dir), inputs.catalog(spark, data_dir)
    )


MEASURE_CORRELATIONS_SQL = f"""
    WITH {CLEAN_CTES},
    pairs AS (
        SELECT year, a.measureid AS measure_a, b.measureid AS measure_b, count(*) AS counties,
               corr(b.data_value, a.data_value) AS r, regr_slope(b.data_value, a.data_value) AS rise,
               least(count(DISTINCT a.data_value), count(DISTINCT b.data_value)) > 1 AND count(*) > 2 AS defined
        FROM clean a JOIN clean b USING (locationid, year) WHERE a.measureid < b.measureid GROUP BY ALL)
    SELECT year, measure_a, measure_b, counties, if(defined, r, NULL) AS correlation, if(defined, rise, NULL) AS slope
    FROM pairs"""


def measure_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density grids for pairwise scatter plots of the mart's headline measures."""
    return comparisons.build_scatter_grids(
        models.build_county_mart(
            inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
        )
    )


MEASURE_SCATTER_SQL = f"WITH {LAYER_CTES} " + " UNION ALL ".join(
    f"""
    SELECT year, '{x}' AS x_column, '{y}' AS y_column, floor({x})::INT AS x_bin, floor({y})::INT AS y_bin,
           count(*) AS counties, sum(coalesce(totalpopulation, 0))::BIGINT AS population
    FROM mart WHERE year IS NOT NULL AND {x} BETWEEN 0 AND 100 AND {y} BETWEEN 0 AND 100 GROUP BY ALL"""
    for x in comparisons.HEADLINE_COLUMNS
    for y in comparisons.HEADLINE_COLUMNS
    if x < y
)


def outlier_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county estimates that are outliers within their state, using the 1.5 * IQR rule."""
    return comparisons.find_outliers(
        inputs.materialize_estimates(spark, data_dir, "stateabbr")
    )


OUTLIER_ESTIMATES_SQL = f"""
    WITH {CLEAN_CTES},
    quartiles AS (
        SELECT stateabbr, year, measureid, quantile_cont(data_value, 0.25) AS q1, quantile_cont(data_value, 0.75) AS q3
        FROM clean GROUP BY ALL)
    SELECT locationid, year, measureid, stateabbr, data_value, q1, q3, if(data_value < q1, 'low', 'high') AS side
    FROM clean JOIN quartiles USING (stateabbr, year, measureid)
    WHERE greatest(q1 - data_value, data_value - q3) - 1.5 * (q3 - q1) > 1e-9"""


def state_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inequality across each state's counties for every measure, weighted by adult population."""
    return comparisons.compute_state_disparity(
        inputs.materialize_estimates(spark, data_dir, "stateabbr", "adults")
    )


STATE_DISPARITY_SQL = f"""
    WITH {CLEAN_CTES},
    weighted AS (SELECT * FROM clean WHERE adults > 0),
    compared AS (
        SELECT stateabbr, year, measureid, a.locationid, a.data_value, a.adults, sum(b.adults) AS total,
               sum(b.adults) FILTER (b.data_value <= a.data_value) AS reached,
               sum(abs(a.data_value - b.data_value) * a.adults * b.adults) / 2 AS differences
        FROM weighted a JOIN weighted b USING (stateabbr, year, measureid) GROUP BY ALL)
    SELECT stateabbr, year, measureid, count(*) AS counties,
           min(data_value) FILTER (reached * 10 >= total) AS p10_pct,
           min(data_value) FILTER (reached * 2 >= total) AS p50_pct,
           min(data_value) FILTER (reached * 10 >= total * 9) AS p90_pct,
           if(sum(differences) = 0, 0, sum(differences) / (max(total) * sum(adults * data_value))) AS gini
    FROM compared GROUP BY ALL"""


def smoothed_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink estimates towards the state mean according to their uncertainty, for fairer rankings."""
    return comparisons.smooth_estimates(
        inputs.materialize_estimates(
            spark, data_dir, "stateabbr", "low_limit", "high_limit"
        )
    )


SMOOTHED_ESTIMATES_SQL = f"""
    WITH {CLEAN_CTES},
    rated AS (SELECT *, if(low_limit <= high_limit, (high_limit - low_limit) / 3.92, NULL) AS se FROM clean),
    centred AS (SELECT *, avg(data_value) OVER (PARTITION BY stateabbr, year, measureid) AS state_mean_pct FROM rated),
    slices AS (
        SELECT year, measureid, sum((data_value - state_mean_pct) ** 2) AS squares, avg(se * se) AS sampling,
               nullif(count(*) - count(DISTINCT stateabbr), 0) AS freedom
        FROM centred GROUP BY ALL),
    pooled AS (
        SELECT *, greatest(squares / freedom - sampling, sampling * sqrt(2 / freedom), 0) AS spread
        FROM centred JOIN slices USING (year, measureid))
    SELECT locationid, year, measureid, data_value, se AS standard_error, state_mean_pct,
           if(se = 0, 1, spread / (spread + se * se)) AS reliability,
           reliability * data_value + (1 - reliability) * state_mean_pct AS smoothed_pct
    FROM pooled"""


def map_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counties into five quantile colour classes per year and measure, with each class's adult population."""
    return comparisons.compute_legend_classes(
        inputs.read_clean_estimates(spark, data_dir)
    )


MAP_LEGEND_SQL = f"""
    WITH {CLEAN_CTES},
    classed AS (
        SELECT *, (rank() OVER (PARTITION BY year, measureid ORDER BY data_value) - 1) * 5
                  // count(*) OVER (PARTITION BY year, measureid) + 1 AS class_no
        FROM clean)
    SELECT year, measureid, class_no::INT AS class_no, min(data_value) AS from_pct, max(data_value) AS to_pct,
           count(*) AS counties, sum(if(adults > 0, adults, 0))::BIGINT AS adults
    FROM classed GROUP BY ALL"""
