"""Queries for the dashboard's menus, KPI cards, map, chart, table and exports."""

from pyspark.sql import DataFrame, SparkSession

from shirepulse.operators import dashboard
from shirepulse.plans import export
from shirepulse.queries import inputs
from shirepulse.queries.inputs import DEFAULT_MEASURE, DEFAULT_YEAR
from shirepulse.queries.shared_sql import LAYER_CTES
from shirepulse.sources.boundaries import read_feature_collection
from shirepulse.storage.scratch import new_scratch_folder

_SLICE_CTES = f"{LAYER_CTES}, slice AS (SELECT * FROM long_rows WHERE year = {DEFAULT_YEAR} AND measureid = '{DEFAULT_MEASURE}')"
_VALUE_EXPR = "nullif(data_value, 'NaN'::DOUBLE)"
_ORDER_BY_VALUE = (
    "data_value DESC NULLS LAST, locationid, locationname, stateabbr, statedesc"
)


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available survey years, latest first."""
    return dashboard.get_survey_years(inputs.staged(spark, data_dir))


DISTINCT_YEARS_SQL = f"""
    WITH {LAYER_CTES}
    SELECT DISTINCT year, dense_rank() OVER (ORDER BY year DESC)::INT AS menu_pos
    FROM long_rows WHERE year IS NOT NULL"""


def measure_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and measure labels in menu order, with data coverage for each measure."""
    return dashboard.build_measure_menu(
        inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
    )


MEASURE_MENU_SQL = f"""
    WITH {LAYER_CTES},
    menu AS (
        SELECT *, row_number() OVER (ORDER BY category_pos, label_pos, measureid)::INT AS menu_pos
        FROM measure_catalog)
    SELECT measureid, menu_pos, menu.category, display_label, count(locationid) AS long_rows,
           count({_VALUE_EXPR}) AS with_data, max(year) FILTER (NOT isnan(data_value)) AS newest_year
    FROM menu LEFT JOIN long_rows USING (measureid) GROUP BY ALL"""


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    category: str = "Health Outcomes",
    label: str = "Diabetes",
    year: int | None = None,
) -> DataFrame:
    """Build the four KPI cards for the selected measure, defaulting to the latest year."""
    return dashboard.build_summary_cards(
        inputs.staged(spark, data_dir),
        inputs.catalog(spark, data_dir),
        category,
        label,
        year,
    )


DASHBOARD_KPIS_SQL = f"""
    WITH {LAYER_CTES}
    SELECT *, format('{{:,}}', counties) AS counties_text, format('{{:,}}', with_data) AS with_data_text,
           coalesce(printf('%.1f%%', mean_pct), 'N/A') AS mean_text,
           coalesce(printf('%.1f%%', max_pct), 'N/A') AS max_text
    FROM (SELECT (SELECT max(year) FROM long_rows) AS year, 'DIABETES' AS measureid, count(*) AS counties,
                 count({_VALUE_EXPR}) AS with_data, avg({_VALUE_EXPR}) AS mean_pct, max({_VALUE_EXPR}) AS max_pct
          FROM long_rows WHERE year = (SELECT max(year) FROM long_rows) AND measureid = 'DIABETES')"""


def dashboard_map(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    measureid: str = DEFAULT_MEASURE,
    geojson: str | None = None,
) -> DataFrame:
    """Return the map's values, boundaries and colour range. A ``geojson`` file overrides the boundaries table."""
    boundaries_df = (
        read_feature_collection(spark, geojson)
        if geojson
        else inputs.read_boundaries(spark, data_dir)
    )
    return dashboard.build_county_map(
        inputs.staged(spark, data_dir), boundaries_df, year, measureid
    )


DASHBOARD_MAP_SQL = f"""
    WITH {_SLICE_CTES},
    drawn AS (
        SELECT locationid, locationname, stateabbr, totalpopulation, data_value,
               quantile_cont(data_value, 0.05) OVER () AS color_low,
               quantile_cont(data_value, 0.95) OVER () AS color_high,
               (SELECT min(geometry_json) FROM county_boundaries WHERE feature_id = locationid) AS geometry_json
        FROM slice WHERE NOT isnan(data_value))
    SELECT * FROM drawn WHERE geometry_json IS NOT NULL"""


def dashboard_top_counties(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    measureid: str = DEFAULT_MEASURE,
) -> DataFrame:
    """Return the top 20 counties by prevalence, with labels and bar chart order."""
    return dashboard.get_top_counties(inputs.staged(spark, data_dir), year, measureid)


DASHBOARD_TOP_COUNTIES_SQL = f"""
    WITH {_SLICE_CTES},
    top AS (
        SELECT row_number() OVER (ORDER BY {_ORDER_BY_VALUE})::INT AS rank_no, locationid,
               locationname || ', ' || stateabbr AS county_label, data_value
        FROM slice WHERE NOT isnan(data_value) QUALIFY rank_no <= 20),
    bars AS (
        SELECT county_label, sum(data_value) AS bar_total,
               row_number() OVER (ORDER BY round(sum(data_value), 6), county_label)::INT AS bar_pos
        FROM top WHERE county_label IS NOT NULL GROUP BY county_label)
    SELECT * FROM top LEFT JOIN bars USING (county_label)"""


def dashboard_table(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    measureid: str = DEFAULT_MEASURE,
    sort_by: str = "county",
    descending: bool = False,
) -> DataFrame:
    """Build the full county table, with row numbers for both the default order and the ``sort_by`` order."""
    return dashboard.build_county_table(
        inputs.staged(spark, data_dir), year, measureid, sort_by, descending
    )


DASHBOARD_TABLE_SQL = f"""
    WITH {_SLICE_CTES}
    SELECT default_pos, row_number() OVER (ORDER BY locationname, default_pos) AS sorted_pos, locationid AS fips,
           locationname AS county, stateabbr AS state_code, statedesc AS state_name,
           totalpopulation AS population, data_value AS prevalence_pct
    FROM (SELECT *, row_number() OVER (ORDER BY {_ORDER_BY_VALUE}) AS default_pos FROM slice)"""


def export_slice_csv(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    measureid: str = DEFAULT_MEASURE,
    target: str | None = None,
) -> DataFrame:
    """Export the county table for one year and measure as CSV, then read it back and return the records."""
    target = target or new_scratch_folder(spark, "exports")
    export_dir = export.export_slice(
        inputs.staged(spark, data_dir), year, measureid, target
    )
    return export.read_exports(spark, [export_dir])


EXPORT_SLICE_CSV_SQL = f"""
    WITH {_SLICE_CTES}
    SELECT nullif(locationid, '') AS fips, nullif(locationname, '') AS county, nullif(stateabbr, '') AS state_code,
           nullif(statedesc, '') AS state_name, totalpopulation AS population, {_VALUE_EXPR} AS prevalence_pct
    FROM slice"""


def export_all_slices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the county table for every year and catalog measure, then read back and summarize each export."""
    staged_df = inputs.staged(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    export_dirs = export.export_all_slices(
        staged_df, catalog, target or new_scratch_folder(spark, "exports")
    )
    return export.summarize_exports(spark, export_dirs)


EXPORT_ALL_SLICES_SQL = f"""
    WITH {LAYER_CTES}
    SELECT 'county_health_' || measureid || '_' || year || '.csv' AS export_name, year, measureid,
           count(*) AS row_count, count(*) - count({_VALUE_EXPR}) AS empty_values,
           count(DISTINCT nullif(locationid, '')) AS distinct_fips, sum({_VALUE_EXPR}) AS value_sum
    FROM long_rows SEMI JOIN measure_catalog USING (measureid) WHERE year IS NOT NULL GROUP BY ALL"""


def kpis_all_slices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the KPIs and exact colour range for every year and measure."""
    kpis_df = dashboard.summarise_slices(inputs.staged(spark, data_dir))
    return inputs.stored(kpis_df, inputs.new_table(spark, "slice_figures", target))


KPIS_ALL_SLICES_SQL = f"""
    WITH {LAYER_CTES}
    SELECT year, measureid, count(*) AS counties, count({_VALUE_EXPR}) AS with_data, avg({_VALUE_EXPR}) AS mean_pct,
           max({_VALUE_EXPR}) AS max_pct, quantile_cont({_VALUE_EXPR}, 0.05) AS color_low,
           quantile_cont({_VALUE_EXPR}, 0.95) AS color_high
    FROM long_rows WHERE year IS NOT NULL AND measureid IS NOT NULL GROUP BY ALL"""


def top_counties_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 counties by prevalence for every year and measure."""
    return dashboard.get_top_counties_by_slice(inputs.staged(spark, data_dir))


TOP_COUNTIES_ALL_SLICES_SQL = f"""
    WITH {LAYER_CTES}
    SELECT year, measureid, row_number() OVER (PARTITION BY year, measureid ORDER BY {_ORDER_BY_VALUE})::INT AS rank_no,
           locationid, locationname || ', ' || stateabbr AS county_label, data_value
    FROM long_rows WHERE year IS NOT NULL AND measureid IS NOT NULL AND NOT isnan(data_value)
    QUALIFY rank_no <= 20"""


def approx_color_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate colour ranges and medians for every year and measure, per state and nationally."""
    return dashboard.compute_area_color_ranges(inputs.staged(spark, data_dir))
