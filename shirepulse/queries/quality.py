"""Data quality checks and diagnostic reports for investigating failures."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.frames import union_by_name
from shirepulse.operators import diagnostics, models, quality
from shirepulse.plans import build
from shirepulse.queries import inputs
from shirepulse.queries.shared_sql import (
    BUSINESS_SELECT_LIST,
    CHECKS_CTE,
    CLEAN_CTES,
    KEY_COLUMNS,
    LAYER_CTES,
    KEY_NOT_NULL,
    cast_count,
    cast_double,
    cast_year,
)
from shirepulse.schema import (
    BUSINESS_COLUMNS,
    CATEGORIES,
    LOADED_AT,
    NATURAL_KEY,
    PERCENTAGE_COLUMNS,
    POPULATION_COLUMNS,
)

# Default as-of timestamps for the freshness check.
FRESHNESS_TIMES = (datetime(2025, 4, 2), datetime(2025, 4, 10), datetime(2025, 4, 20))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 13 checks on the staging and mart layers."""
    return quality.check_layers(
        inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
    ).to_frame(spark)


QUALITY_REPORT_SQL = f"WITH {LAYER_CTES}, {CHECKS_CTE} SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM checks"


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = FRESHNESS_TIMES
) -> DataFrame:
    """Check the raw table's freshness at each ``as_of`` time, or at the current time if ``as_of`` is empty."""
    return quality.freshness(inputs.raw(spark, data_dir), *as_of)


CHECK_FRESHNESS_SQL = f"""
    SELECT as_of, newest_loaded_at, date_sub('second', newest_loaded_at, as_of) AS age_seconds,
           CASE WHEN age_seconds IS NULL OR age_seconds > 15 * 86400 THEN 'error'
                WHEN age_seconds > 8 * 86400 THEN 'warn' ELSE 'pass' END AS status
    FROM (SELECT unnest({list(map(str, FRESHNESS_TIMES))})::TIMESTAMP AS as_of,
                 (SELECT max(_loaded_at) FROM raw_estimates) AS newest_loaded_at)"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging and mart rows with nulls in required columns, one row per violation."""
    staged = inputs.staged(spark, data_dir)
    mart = models.build_county_mart(staged, inputs.catalog(spark, data_dir))
    layers = {
        "staging": (staged, quality.STAGING_REQUIRED),
        "mart": (mart, quality.MART_REQUIRED),
    }
    return union_by_name(
        quality.find_null_violations(df, required_columns).withColumn(
            "layer", F.lit(layer)
        )
        for layer, (df, required_columns) in layers.items()
    ).select(
        "layer",
        "column_name",
        "locationid",
        "year",
        "locationname",
        "stateabbr",
        "measureid",
        "datavaluetypeid",
    )


CHECK_NOT_NULL_SQL = f"""
    WITH {LAYER_CTES},
    examined AS (
        SELECT 'staging' AS layer, *, to_json(staged) AS doc,
               unnest(['locationid', 'year', 'measureid', 'datavaluetypeid', 'category']) AS column_name
        FROM staged
        UNION ALL BY NAME
        SELECT 'mart' AS layer, *, to_json(mart) AS doc,
               unnest(['locationid', 'year', 'locationname', 'stateabbr']) AS column_name
        FROM mart)
    SELECT layer, column_name, locationid, year, locationname, stateabbr, measureid, datavaluetypeid
    FROM examined WHERE (doc ->> column_name) IS NULL"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value types and categories outside the accepted sets, with their row counts."""
    return quality.find_unaccepted_values(
        inputs.staged(spark, data_dir), quality.accepted_values()
    )


CHECK_ACCEPTED_VALUES_SQL = f"""
    WITH {LAYER_CTES}
    SELECT 'datavaluetypeid' AS column_name, datavaluetypeid AS bad_value, count(*) AS row_count
    FROM staged WHERE datavaluetypeid NOT IN ('AgeAdjPrv', 'CrdPrv') GROUP BY ALL
    UNION ALL
    SELECT 'category', category, count(*) FROM staged WHERE category NOT IN {CATEGORIES} GROUP BY ALL"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate natural keys in staging."""
    return quality.find_duplicate_keys(inputs.staged(spark, data_dir), NATURAL_KEY)


CHECK_UNIQUE_KEY_SQL = f"""
    WITH {LAYER_CTES} SELECT DISTINCT {KEY_COLUMNS}, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS row_count
    FROM staged QUALIFY row_count > 1"""


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose prevalence is outside the range 0 to 100."""
    return quality.out_of_range(inputs.staged(spark, data_dir))


CHECK_VALUE_RANGE_SQL = f"WITH {LAYER_CTES} SELECT {BUSINESS_SELECT_LIST} FROM staged WHERE data_value NOT BETWEEN 0 AND 100"


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that fail cross-column or catalog consistency rules, one row per violation."""
    violations = quality.find_consistency_violations(
        inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
    )
    return violations.select(
        "rule", *NATURAL_KEY, "category", *PERCENTAGE_COLUMNS, *POPULATION_COLUMNS
    )


CHECK_CONSISTENCY_SQL = f"""
    WITH {LAYER_CTES},
    numbers AS (
        SELECT staged.*, listed.category AS listed_category, nullif(data_value, 'NaN'::DOUBLE) AS v,
               nullif(low_confidence_limit, 'NaN'::DOUBLE) AS lo, nullif(high_confidence_limit, 'NaN'::DOUBLE) AS hi
        FROM staged LEFT JOIN measure_catalog listed USING (measureid)),
    judged AS (
        SELECT *, unnest([
            if(lo > hi, 'inverted_interval', NULL),
            if(lo <= hi AND (v < lo OR v > hi), 'value_outside_interval', NULL),
            if(v IS NOT NULL AND data_value_footnote_symbol IS NOT NULL, 'value_despite_suppression', NULL),
            if(totalpop18plus > totalpopulation, 'more_adults_than_residents', NULL),
            if(category <> listed_category, 'category_not_as_in_catalog', NULL)]) AS rule
        FROM numbers)
    SELECT rule, {KEY_COLUMNS}, category, data_value, low_confidence_limit, high_confidence_limit,
           totalpopulation, totalpop18plus
    FROM judged WHERE rule IS NOT NULL"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staging into a table that passes all checks and a quarantine table, and return the quarantined rows."""
    valid_table = inputs.new_table(spark, "kept")
    quarantine_table = inputs.new_table(spark, "quarantine")
    build.quarantine_bad_rows(
        inputs.raw(spark, data_dir),
        inputs.catalog(spark, data_dir),
        valid_table,
        quarantine_table,
    )
    return quarantine_table.read().select(
        *NATURAL_KEY, "data_value", LOADED_AT, "reason"
    )


QUARANTINE_BAD_ROWS_SQL = f"""
    WITH {LAYER_CTES},
    judged AS (
        SELECT *, CASE WHEN NOT ({KEY_NOT_NULL}) OR category IS NULL THEN 'null_required'
                       WHEN datavaluetypeid NOT IN ('AgeAdjPrv', 'CrdPrv') THEN 'bad_value_type'
                       WHEN category NOT IN (SELECT category FROM measure_catalog) THEN 'bad_category'
                       WHEN data_value NOT BETWEEN 0 AND 100 THEN 'out_of_range' END AS fault
        FROM staged)
    SELECT {KEY_COLUMNS}, data_value, _loaded_at, coalesce(fault, 'superseded') AS reason FROM judged
    QUALIFY fault IS NOT NULL
         OR row_number() OVER (PARTITION BY {KEY_COLUMNS}, fault ORDER BY _loaded_at DESC, data_value DESC NULLS LAST) > 1"""


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw strings that would be cast to null or raise an error in staging."""
    return diagnostics.find_cast_failures(inputs.raw(spark, data_dir))


CAST_FAILURES_SQL = f"""
    SELECT column_name, raw_text, count(*) AS row_count, count(*) FILTER (stateabbr <> 'US') AS kept_rows,
           column_name = 'year' AND kept_rows > 0 AS fatal
    FROM raw_estimates UNPIVOT (raw_text FOR column_name IN (
        year, data_value, low_confidence_limit, high_confidence_limit, totalpopulation, totalpop18plus))
    WHERE CASE WHEN column_name = 'year' THEN {cast_year("raw_text")}
               WHEN column_name LIKE 'totalpop%' THEN {cast_count("raw_text")}
               ELSE {cast_double("raw_text")} END IS NULL
    GROUP BY column_name, raw_text"""


def county_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counties with multiple name variants, flagging the preferred variant."""
    return diagnostics.find_name_conflicts(inputs.staged(spark, data_dir))


COUNTY_NAME_CONFLICTS_SQL = f"""
    WITH {LAYER_CTES},
    used AS (
        SELECT locationid, locationname, stateabbr, statedesc, count(*) AS staged_rows
        FROM staged WHERE locationid IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (staged_rows), count(*) OVER (PARTITION BY locationid) AS spellings, staged_rows,
           row_number() OVER (
               PARTITION BY locationid ORDER BY staged_rows DESC, locationname, stateabbr, statedesc) = 1 AS preferred
    FROM used QUALIFY spellings > 1"""


def county_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county IDs that are missing leading zeros, with their suggested corrections."""
    return diagnostics.suggest_id_repairs(inputs.staged(spark, data_dir))


COUNTY_ID_REPAIRS_SQL = f"""
    WITH {LAYER_CTES}, ids AS (SELECT locationid, count(*) AS staged_rows FROM staged GROUP BY ALL)
    SELECT short.locationid, arg_max(whole.locationid, length(whole.locationid)) AS repaired_id, short.staged_rows
    FROM ids short JOIN ids whole ON ltrim(short.locationid, '0') = ltrim(whole.locationid, '0')
    WHERE length(short.locationid) < length(whole.locationid) GROUP BY ALL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw and long tables by state, accounting for dropped and added rows."""
    return diagnostics.reconcile_layers(inputs.raw(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
    WITH {LAYER_CTES},
    fates AS (
        SELECT stateabbr,
               CASE WHEN stateabbr IS NULL OR stateabbr = 'US' THEN 'dropped'
                    WHEN datavaluetypeid IS DISTINCT FROM 'AgeAdjPrv' THEN 'other_type'
                    WHEN locationid IS NULL THEN 'no_id' ELSE 'joined' END AS fate,
               (SELECT count(*) FROM spellings s WHERE s.locationid = r.locationid) AS partners
        FROM raw_estimates r)
    SELECT stateabbr, count(*) AS raw_rows, count(*) FILTER (fate = 'dropped') AS dropped_rows,
           count(*) FILTER (fate = 'other_type') AS other_type_rows, count(*) FILTER (fate = 'no_id') AS no_id_rows,
           sum(if(fate = 'joined', partners - 1, 0))::BIGINT AS added_rows,
           sum(if(fate = 'joined', partners, 0))::BIGINT AS long_rows
    FROM fates GROUP BY ALL"""


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw business column: null, blank and distinct counts, maximum length and most frequent value."""
    return diagnostics.profile_columns(inputs.raw(spark, data_dir))


RAW_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(text) AS null_rows,
           count(*) FILTER (regexp_full_match(text, ' *')) AS blank_rows, count(DISTINCT text) AS distinct_values,
           max(length(text))::INT AS max_length, first(text ORDER BY uses DESC, text) AS top_value,
           coalesce(max(uses), 0) AS top_rows
    FROM (SELECT {name} AS text, count({name}) OVER (PARTITION BY {name}) AS uses FROM raw_estimates)"""
    for name in BUSINESS_COLUMNS
)


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count counties with present, suppressed, unparseable and missing values per state, year and measure."""
    return diagnostics.compute_measure_coverage(
        inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
    )


MEASURE_COVERAGE_SQL = f"""
    WITH {CLEAN_CTES},
    cells AS (
        SELECT locationid, year, measureid,
               CASE WHEN bool_or(NOT isnan(data_value)) THEN 'value'
                    WHEN count(data_value_footnote_symbol) > 0 THEN 'suppressed' ELSE 'unreadable' END AS class
        FROM staged SEMI JOIN measure_catalog USING (measureid)
        WHERE datavaluetypeid = 'AgeAdjPrv' AND {KEY_NOT_NULL} GROUP BY ALL),
    due AS (SELECT *, unnest((SELECT list(DISTINCT {{year: year, measureid: measureid}}) FROM cells), recursive := true)
            FROM counties)
    SELECT stateabbr, year, measureid, count(*) AS counties, count(*) FILTER (class = 'value') AS with_value,
           count(*) FILTER (class = 'suppressed') AS suppressed, count(*) FILTER (class = 'unreadable') AS unreadable,
           count(*) FILTER (class IS NULL) AS absent
    FROM due LEFT JOIN cells USING (locationid, year, measureid) GROUP BY ALL"""


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the measures in the data with the catalog to find those missing from the mart and the menu."""
    staged = models.stage(inputs.raw(spark, data_dir), keep=[LOADED_AT])
    return diagnostics.detect_catalog_drift(staged, inputs.catalog(spark, data_dir))


CATALOG_DRIFT_SQL = f"""
    WITH {LAYER_CTES},
    counted AS (
        SELECT *, count(short_question_text) OVER (PARTITION BY measureid, short_question_text) AS text_uses,
               count(category) OVER (PARTITION BY measureid, category) AS category_uses
        FROM staged WHERE measureid IS NOT NULL),
    found AS (
        SELECT measureid, count(*) AS n, count(DISTINCT locationid) FILTER (datavaluetypeid = 'AgeAdjPrv') AS ids,
               first(short_question_text ORDER BY text_uses DESC, short_question_text) AS short_question_text,
               first(category ORDER BY category_uses DESC, category) AS category,
               min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
        FROM counted GROUP BY measureid)
    SELECT measureid,
           CASE WHEN mart_column IS NULL THEN 'not_in_catalog' WHEN ids > 0 THEN 'matched'
                ELSE 'no_estimates' END AS status,
           coalesce(n, 0) AS staged_rows, coalesce(ids, 0) AS counties, short_question_text, found.category,
           first_loaded_at, last_loaded_at
    FROM found FULL JOIN measure_catalog USING (measureid)"""


def approx_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of counties and estimates loaded per state and week, with totals."""
    return diagnostics.approximate_load_counts(
        models.stage(inputs.raw(spark, data_dir), keep=[LOADED_AT])
    )
