"""The three model layers: raw text -> staging -> long measures -> wide county mart.

A county *name variant* is a distinct combination of id, name, state code and state name. The long table joins
each age-adjusted estimate to every name variant of its id, so a second variant doubles a county's rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate
from shirepulse.functions.conversions import CONVERSIONS
from shirepulse.schema import (
    AGE_ADJUSTED,
    BUSINESS_COLUMNS,
    NATIONAL_ABBR,
    PERCENTAGE_COLUMNS,
    POPULATION_COLUMNS,
    NAME_VARIANT_KEY,
)
from shirepulse.sources.catalog import Catalog

# True for county rows, false for national summaries and null for rows without a state.
IS_COUNTY_ROW = f"stateabbr <> '{NATIONAL_ABBR}'"

# A malformed year is an error only in county rows. The county predicate is repeated here because Spark may evaluate
# the year before the row filter. The filter also includes the year expression, so the error is raised even when
# the query does not select that column.
_STRICT_YEAR = f"""coalesce(
    {CONVERSIONS["year"]("year")},
    if(year IS NOT NULL AND {IS_COUNTY_ROW}, raise_error(concat('Malformed year in a county row: ', year)), NULL))"""
HAS_MALFORMED_YEAR = f"({IS_COUNTY_ROW} AND year IS NOT NULL AND {CONVERSIONS['year']('year')} IS NULL) IS TRUE"
_STAGING_FILTER = f"{IS_COUNTY_ROW} AND (year IS NULL OR {_STRICT_YEAR} IS NOT NULL)"
_LONG_TABLE_FILTER = f"datavaluetypeid = '{AGE_ADJUSTED}' AND locationid IS NOT NULL"

COUNTY_COLUMNS = [*NAME_VARIANT_KEY, *POPULATION_COLUMNS]
MEASURE_COLUMNS = [
    "category",
    "categoryid",
    "measure",
    "measureid",
    "short_question_text",
    *PERCENTAGE_COLUMNS,
    "data_value_footnote_symbol",
    "data_value_footnote",
]
MART_KEY = ["year", *NAME_VARIANT_KEY]


def _text_expressions(raw_columns: Sequence[str]) -> list[str]:
    """Build SQL expressions that cast the business columns to strings, using null for missing columns."""
    return [
        f"CAST({name if name in raw_columns else 'NULL'} AS STRING) AS {name}"
        for name in BUSINESS_COLUMNS
    ]


def _typed_expressions() -> list[str]:
    """Build SQL expressions that select the business columns and parse the numeric ones."""
    typed_exprs = {name: convert(name) for name, convert in CONVERSIONS.items()} | {
        "year": _STRICT_YEAR
    }
    return [f"{typed_exprs.get(name, name)} AS {name}" for name in BUSINESS_COLUMNS]


def select_business_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 21 business columns of any raw table as strings, followed by the ``keep`` columns."""
    return raw.selectExpr(*_text_expressions(raw.columns), *keep)


def stage(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return county rows with the 21 typed business columns, followed by the raw ``keep`` columns.

    National summaries and rows without a state are dropped. Malformed numbers become null, but a malformed
    year fails the query.
    """
    return (
        select_business_columns(raw, keep)
        .filter(_STAGING_FILTER)
        .selectExpr(*_typed_expressions(), *keep)
    )


def stage_national(raw: DataFrame) -> DataFrame:
    """Return the national summary rows that ``stage`` drops, with the same types. Malformed years become null."""
    return (
        select_business_columns(raw)
        .filter(F.col("stateabbr") == NATIONAL_ABBR)
        .selectExpr(*_typed_expressions())
    )


def staging_view_sql(raw_table: str, raw_columns: Sequence[str]) -> str:
    """Return the view SQL equivalent to applying ``stage`` to a raw table."""
    subquery = f"SELECT {', '.join(_text_expressions(raw_columns))} FROM {raw_table}"
    return f"SELECT {', '.join(_typed_expressions())} FROM ({subquery}) WHERE {_STAGING_FILTER}"


def county_dim(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per name variant with its maximum populations across all years, measures and value types."""
    return staged.groupBy(*by, *NAME_VARIANT_KEY).agg(
        *(F.max(name).alias(name) for name in POPULATION_COLUMNS)
    )


def filter_age_adjusted(staged: DataFrame) -> DataFrame:
    """Keep the staged rows that feed the long table: age-adjusted estimates with a county id."""
    return staged.filter(_LONG_TABLE_FILTER)


def join_name_variants(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Join a subset of staged rows to every name variant of their ``locationid``, replacing their county columns.

    Every row matches at least its own variant, so the left join is equivalent to an inner join. It only prevents
    Spark from broadcasting the estimates, which compress so well that they can look like the smaller side.
    """
    return df.drop(*COUNTY_COLUMNS[1:]).join(county_dim(staged), "locationid", "left")


def long_measures(staged: DataFrame) -> DataFrame:
    """Build the long table: age-adjusted estimates with their county's name, state and populations."""
    return join_name_variants(filter_age_adjusted(staged), staged).select(
        "year", *COUNTY_COLUMNS, *MEASURE_COLUMNS
    )


def count_long_rows(staged: DataFrame) -> int:
    """Count long table rows in one pass by multiplying each county's age-adjusted rows by its name variant count."""
    variant_counts = staged.groupBy(NAME_VARIANT_KEY).agg(
        F.count_if(F.expr(_LONG_TABLE_FILTER)).alias("rows")
    )
    county_counts = variant_counts.groupBy("locationid").agg(
        (F.sum("rows") * F.count("*")).alias("rows")
    )
    return county_counts.agg(F.zeroifnull(F.sum("rows"))).first()[0]


def long_measures_view_sql(staging_sql: str) -> str:
    """Return the view SQL equivalent to ``long_measures``, given the output of ``staging_view_sql``."""
    variant_columns = ", ".join(NAME_VARIANT_KEY)
    population_aggs = ", ".join(f"max({name}) AS {name}" for name in POPULATION_COLUMNS)
    return f"""
        WITH staged AS ({staging_sql})
        SELECT year, {", ".join(COUNTY_COLUMNS + MEASURE_COLUMNS)}
        FROM (
            SELECT year, locationid, {", ".join(MEASURE_COLUMNS)}
            FROM staged WHERE {_LONG_TABLE_FILTER}
        )
        LEFT JOIN (SELECT {variant_columns}, {population_aggs} FROM staged GROUP BY ALL) USING (locationid)
    """


def with_name_variant_count(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Add ``spellings``, the county's name variant count, which is each row's fan-out in the long table.

    Aggregates over the long table use this as a weight instead of duplicating rows. Only the few counties with
    multiple variants are included in the join.
    """
    counts = (
        staged.select(NAME_VARIANT_KEY)
        .distinct()
        .groupBy("locationid")
        .agg(F.count("*").alias("spellings"))
    )
    return join_aggregate(
        df, counts.filter("spellings > 1"), ["locationid"], "left"
    ).fillna({"spellings": 1})


def pivot(
    estimates: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key with each measure's maximum value. ``columns`` maps measure ids to column names.

    Filtered aggregates need one shuffle, whereas ``GroupedData.pivot`` needs two and takes three times as long.
    """
    measure_index = F.array_position(
        F.lit(list(columns)).cast("array<string>"), F.col("measureid")
    )
    aggregates = [
        F.expr(f"max(data_value) FILTER (WHERE place = {i})").alias(name)
        for i, name in enumerate(columns.values(), 1)
    ]
    return (
        estimates.withColumn("place", measure_index)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .drop("_rows")
    )


def pivot_measures(
    staged: DataFrame, catalog: Catalog, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot age-adjusted estimates into the mart's measure columns for each ``locationid`` and ``year``."""
    return pivot(
        filter_age_adjusted(staged),
        [*by, "locationid", "year"],
        {m.measureid: m.mart_column for m in catalog},
    )


def assemble_mart(
    pivoted: DataFrame,
    name_variants: DataFrame,
    catalog: Catalog,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join the output of ``pivot_measures`` to every name variant of each county."""
    joined = pivoted.join(name_variants, [*by, "locationid"], "left")
    return joined.select("year", *COUNTY_COLUMNS, *catalog.mart_columns, *by)


def build_county_mart(
    staged: DataFrame, catalog: Catalog, by: Sequence[str] = ()
) -> DataFrame:
    """Build the wide table: one row per name variant, year and optional ``by`` group, and one column per measure.

    This is equivalent to pivoting the long table. Pivoting first reduces the join input to one row per county
    and year, regardless of how many estimates or duplicates a county has.
    """
    return assemble_mart(
        pivot_measures(staged, catalog, by), county_dim(staged, by), catalog, by
    )


def sort_mart(mart: DataFrame) -> DataFrame:
    """Sort by state and county name. The remaining key columns let Spark split a common name across partitions."""
    sort_columns = ["stateabbr", "locationname", "locationid", "year", "statedesc"]
    return mart.orderBy(*map(F.asc_nulls_last, sort_columns))
