"""Queries for the model layers: staging, the county dimension, long measures, the mart and clean estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.frames import null_safe_join, create_literal_df
from shirepulse.functions.times import utc_literal
from shirepulse.operators import models
from shirepulse.plans import build, merge
from shirepulse.queries import inputs
from shirepulse.queries.shared_sql import (
    BUSINESS_SELECT_LIST,
    CHECKS_CTE,
    CLEAN_CTES,
    LAYER_CTES,
    build_layer_ctes,
)
from shirepulse.schema import LOADED_AT
from shirepulse.sources.tables import table_path
from shirepulse.storage.warehouse import parquet_relation

# Rows loaded at or after this time are merged into the mart built from earlier rows.
INCREMENT_START = datetime(2025, 3, 17)


def model_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed county rows, excluding national summaries and portal columns."""
    return models.stage(inputs.raw(spark, data_dir))


MODEL_STAGING_SQL = f"WITH {LAYER_CTES} SELECT {BUSINESS_SELECT_LIST} FROM staged"


def county_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per county name variant with its maximum population counts."""
    return models.county_dim(inputs.staged(spark, data_dir))


COUNTY_DIM_SQL = f"WITH {LAYER_CTES} SELECT * FROM spellings"


def model_long_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every age-adjusted estimate with its county's name, state and population counts."""
    return models.long_measures(inputs.staged(spark, data_dir))


MODEL_LONG_MEASURES_SQL = f"WITH {LAYER_CTES} SELECT * FROM long_rows"


def model_county_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide mart, one row per county name variant and year, ordered by state and county name."""
    mart = models.build_county_mart(
        inputs.staged(spark, data_dir), inputs.catalog(spark, data_dir)
    )
    return build.publish_mart(inputs.new_warehouse(spark), mart)


MODEL_COUNTY_MART_SQL = f"WITH {LAYER_CTES} SELECT * FROM mart"


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers in a separate warehouse for each build mode, and report the status of each layer."""
    raw_relation = parquet_relation(spark, table_path(data_dir, "raw_estimates"))
    catalog = inputs.catalog(spark, data_dir)
    rows = [
        (mode.value, *layer)
        for mode in build.BuildMode
        for layer in build.build_models(
            inputs.new_warehouse(spark), catalog, mode, raw_relation
        ).layers
    ]
    schema = "build_mode string, layer string, stored_as string, status string, row_count bigint, failed_checks int"
    return create_literal_df(spark, rows, schema)


BUILD_MODELS_SQL = f"""
    WITH {LAYER_CTES}, {CHECKS_CTE},
    layers (layer, stored_as, stored_rows) AS (
        SELECT 'staging', 'view', count(*) FROM staged
        UNION ALL SELECT 'long_measures', 'view', count(*) FROM long_rows
        UNION ALL SELECT 'mart', 'table', count(*) FROM mart),
    failed AS (SELECT layer, count(*)::INT AS failures FROM checks WHERE violations > 0 GROUP BY ALL),
    builds AS (
        SELECT unnest(['strict', 'warn']) AS build_mode, *,
               layer <> 'staging' AND 'staging' IN (SELECT layer FROM failed) AS blocked
        FROM layers LEFT JOIN failed USING (layer))
    SELECT build_mode, layer, stored_as,
           CASE WHEN build_mode = 'strict' AND blocked THEN 'skipped' WHEN failures > 0 THEN 'failed'
                ELSE 'ok' END AS status,
           if(status = 'skipped', NULL, stored_rows) AS row_count,
           if(status = 'skipped', NULL, coalesce(failures, 0)) AS failed_checks
    FROM builds"""


def mart_incremental_update(
    spark: SparkSession, data_dir: str, since: datetime = INCREMENT_START
) -> DataFrame:
    """Build the mart from rows loaded before ``since``, upsert the rest, and return each row with its outcome."""
    raw = inputs.raw(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    warehouse = inputs.new_warehouse(spark)
    is_new = F.col(LOADED_AT) >= utc_literal(since)
    merge.initialize_mart(raw.filter(~is_new), warehouse, catalog)
    changes = merge.update_mart(raw.filter(is_new), warehouse, catalog).select(
        *models.MART_KEY, "outcome"
    )
    mart = warehouse.parted_table(merge.INCREMENTAL_MART).read()
    return null_safe_join(mart, changes, models.MART_KEY, "left").fillna(
        {"outcome": "unchanged"}
    )


MART_INCREMENTAL_UPDATE_SQL = f"""
    WITH {LAYER_CTES},
    earlier AS (
        WITH {build_layer_ctes(f"(FROM raw_estimates WHERE _loaded_at < '{INCREMENT_START}')")} SELECT * FROM mart)
    SELECT new.*, CASE WHEN old.locationid IS NULL THEN 'inserted'
                       WHEN new IS DISTINCT FROM old THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM mart new LEFT JOIN earlier old
      ON (new.year, new.locationid, new.locationname, new.stateabbr, new.statedesc)
         IS NOT DISTINCT FROM (old.year, old.locationid, old.locationname, old.stateabbr, old.statedesc)"""


def clean_estimates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the analysis table: one valid age-adjusted estimate per county, year and catalog measure."""
    return inputs.stored(
        inputs.read_clean_estimates(spark, data_dir),
        inputs.new_table(spark, "clean_estimates", target),
    )


CLEAN_ESTIMATES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"
