"""Queries that run each streaming job until it has processed all available input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shirepulse.queries import inputs
from shirepulse.queries.shared_sql import (
    KEY_COLUMNS,
    LANDING_CTES,
    LAYER_CTES,
    KEY_NOT_NULL,
)
from shirepulse.sources.tables import stream_table
from shirepulse.storage.scratch import new_scratch_folder
from shirepulse.streaming.estimates import CurrentEstimates, SliceFigures
from shirepulse.streaming.ingest import SnapshotIngest
from shirepulse.streaming.monitors import LoadGaps, WeeklyQuality

# Default cutoff time for measuring open gaps.
GAPS_AS_OF = datetime(2025, 4, 2)

_CURRENT_CTES = f"""{LAYER_CTES},
    current_rows AS (
        SELECT {KEY_COLUMNS}, first(data_value ORDER BY _loaded_at DESC, data_value DESC NULLS LAST) AS data_value,
               min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at, count(*) AS rows_seen
        FROM staged WHERE {KEY_NOT_NULL} GROUP BY ALL)"""


def _run_snapshot_ingest(spark: SparkSession, data_dir: str) -> SnapshotIngest:
    job = SnapshotIngest(
        spark,
        new_scratch_folder(spark, "snapshot_ingest"),
        inputs.registry(spark, data_dir),
    )
    manifests, pages = (
        stream_table(spark, data_dir, name)
        for name in ("snapshot_manifests", "snapshot_pages")
    )
    job.start(manifests, pages).awaitTermination()
    return job


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each snapshot once it is complete and validated, and return the loaded snapshots."""
    return _run_snapshot_ingest(spark, data_dir).loaded_snapshots()


STREAM_SNAPSHOT_INGEST_SQL = f"""
    WITH {LANDING_CTES},
    needed AS (
        SELECT dataset_id, stamp, arrived_at FROM committed
        UNION ALL
        SELECT dataset_id, stamp, arrived_at FROM snapshot_pages JOIN listed USING (dataset_id, stamp, file_name)),
    ready AS (SELECT dataset_id, stamp, max(arrived_at) AS ready_at FROM needed GROUP BY ALL),
    seen AS (SELECT dataset_id, stamp, count(DISTINCT record ->> 'locationid') AS n FROM sound_elements GROUP BY ALL)
    SELECT dataset_id, stamp, total_records AS loaded_rows, coalesce(n, 0) AS distinct_counties, ready_at,
           stamp = max(stamp) OVER (PARTITION BY dataset_id) AS is_current
    FROM sound JOIN dataset_registry USING (dataset_id) JOIN ready USING (dataset_id, stamp)
    LEFT JOIN seen USING (dataset_id, stamp)"""


def snapshot_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that the streaming ingest permanently rejected or that are still waiting for a file."""
    return _run_snapshot_ingest(spark, data_dir).unloaded_snapshots()


SNAPSHOT_REFUSALS_SQL = f"""
    WITH {LANDING_CTES},
    arrivals AS (
        SELECT dataset_id, stamp, min(arrived_at) AS first_arrival
        FROM (FROM snapshot_pages UNION ALL BY NAME FROM snapshot_manifests) GROUP BY ALL),
    admitted AS (FROM sound SEMI JOIN dataset_registry USING (dataset_id))
    SELECT dataset_id, stamp,
           CASE WHEN dataset_name IS NULL THEN 'unknown_dataset' WHEN body IS NULL THEN 'no_manifest'
                WHEN total_records IS NULL THEN 'bad_manifest' WHEN bad_pages > 0 THEN 'bad_page'
                WHEN verified.missing_pages > 0 THEN 'missing_page' ELSE 'wrong_total' END AS status,
           status NOT IN ('no_manifest', 'missing_page') AS is_final,
           if(is_final, NULL, verified.missing_pages) AS missing_pages,
           if(is_final, NULL, first_arrival) AS waiting_since
    FROM arrivals ANTI JOIN admitted USING (dataset_id, stamp) LEFT JOIN dataset_registry USING (dataset_id)
    LEFT JOIN snapshot_manifests USING (dataset_id, stamp) LEFT JOIN verified USING (dataset_id, stamp)"""


def stream_current_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of every estimate as rows and revisions stream in."""
    job = CurrentEstimates(spark, new_scratch_folder(spark, "current_estimates"))
    job.start(stream_table(spark, data_dir, "raw_estimates")).awaitTermination()
    return job.table.read()


STREAM_CURRENT_ESTIMATES_SQL = f"WITH {_CURRENT_CTES} SELECT * FROM current_rows"


def stream_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain summary statistics per year and measure, with revisions replacing earlier values."""
    job = SliceFigures(spark, new_scratch_folder(spark, "slice_figures"))
    job.start(stream_table(spark, data_dir, "raw_estimates")).awaitTermination()
    return job.table.read()


STREAM_SLICE_KPIS_SQL = f"""
    WITH {_CURRENT_CTES}
    SELECT year, measureid, count(*) AS counties, count(*) FILTER (NOT isnan(data_value)) AS with_data,
           avg(data_value) FILTER (NOT isnan(data_value)) AS mean_pct,
           max(data_value) FILTER (NOT isnan(data_value)) AS max_pct, max(last_loaded_at) AS last_loaded_at
    FROM current_rows WHERE datavaluetypeid = 'AgeAdjPrv' GROUP BY ALL"""


def stream_quality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-level data quality violations in incoming raw rows per load week and state."""
    job = WeeklyQuality(
        spark,
        new_scratch_folder(spark, "weekly_quality"),
        inputs.catalog(spark, data_dir).categories,
    )
    job.start(stream_table(spark, data_dir, "raw_estimates")).awaitTermination()
    return job.table.read()


STREAM_QUALITY_BY_WEEK_SQL = f"""
    WITH {LAYER_CTES},
    judged AS (
        SELECT *, NOT ({KEY_NOT_NULL}) OR category IS NULL AS incomplete,
               datavaluetypeid NOT IN ('AgeAdjPrv', 'CrdPrv') AS odd_type,
               category NOT IN (SELECT category FROM measure_catalog) AS odd_category,
               data_value NOT BETWEEN 0 AND 100 AS odd_value
        FROM staged)
    SELECT date_trunc('week', _loaded_at)::DATE AS week_start, stateabbr, count(*) AS staged_rows,
           count(*) FILTER (incomplete) AS null_required, count(*) FILTER (odd_type) AS bad_value_type,
           count(*) FILTER (odd_category) AS bad_category, count(*) FILTER (odd_value) AS out_of_range,
           count(*) FILTER (incomplete OR odd_type OR odd_category OR odd_value) AS bad_rows
    FROM judged GROUP BY ALL"""


def stream_load_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = GAPS_AS_OF
) -> DataFrame:
    """Return an alert for every gap of more than eight days in a state's loads."""
    job = LoadGaps(spark, new_scratch_folder(spark, "load_gaps"), as_of)
    job.start(stream_table(spark, data_dir, "raw_estimates")).awaitTermination()
    return job.table.read()


STREAM_LOAD_GAPS_SQL = f"""
    WITH loads AS (SELECT DISTINCT stateabbr, _loaded_at AS gap_start FROM raw_estimates WHERE stateabbr <> 'US'),
    gaps AS (SELECT *, lead(gap_start) OVER (PARTITION BY stateabbr ORDER BY gap_start) AS gap_end FROM loads)
    SELECT *, date_sub('second', gap_start, coalesce(gap_end, '{GAPS_AS_OF}')) AS gap_seconds,
           if(gap_seconds > 15 * 86400, 'error', 'warn') AS status
    FROM gaps WHERE gap_seconds > 8 * 86400"""
