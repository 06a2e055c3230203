"""Ingestion queries from the portal to the raw table and the mart: extract, publish, load and refresh."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df, union_by_name
from shirepulse.functions.json_text import parse_first_and_last_objects
from shirepulse.functions.times import format_snapshot_timestamp
from shirepulse.operators.models import select_business_columns
from shirepulse.plans import backfill, extract, load, publish, refresh
from shirepulse.queries import inputs
from shirepulse.queries.shared_sql import (
    CHECKS_CTE,
    KEY_COLUMNS,
    LANDING_CTES,
    RECORD_FIELDS,
    build_layer_ctes,
    build_staging_cte,
)
from shirepulse.schema import BUSINESS_COLUMNS, SNAPSHOT_KEY, NATURAL_KEY
from shirepulse.sources.landing import MANIFEST, FolderArea, stage_path
from shirepulse.sources.portal import DumpPortal
from shirepulse.sources.registry import Registry
from shirepulse.sources.tables import read_table
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.scratch import new_scratch_folder

# The dataset stored in the portal_records table.
PORTAL_DATASET = "county_health"
PORTAL_DATASET_ID = "demo-0001"

RUN_TIME = datetime(2025, 4, 7, 6)
# Cutoff for the first of the two loads in reload_changed_datasets.
FIRST_LOAD_TIME = datetime(2025, 2, 15)
ARCHIVE_PREFIX = "archive/v2"


def _portal_source_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[extract.SourceConfig, Registry]:
    records = read_table(spark, data_dir, "portal_records")
    portal = DumpPortal.from_records(
        records, PORTAL_DATASET_ID, new_scratch_folder(spark, "portal")
    )
    return extract.SourceConfig(portal), Registry.of(
        spark, {PORTAL_DATASET: PORTAL_DATASET_ID}
    )


def extract_snapshot(
    spark: SparkSession,
    data_dir: str,
    dataset: str = PORTAL_DATASET,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Extract the portal dataset to JSON pages with a manifest, and return a summary of each written page."""
    landing_dir = new_scratch_folder(spark, "landing")
    snapshot = extract.extract_snapshot(
        spark,
        *_portal_source_and_registry(spark, data_dir),
        dataset,
        landing_dir,
        run_time,
    )
    page_summary = parse_first_and_last_objects(F.col("body"), ["locationid"])
    pages = (
        FolderArea.of_manifest(spark, snapshot.manifest)
        .pages()
        .withColumn("page", page_summary)
    )
    return pages.select(
        F.regexp_extract("file_name", r"\d+", 0).cast("bigint").alias("page_no"),
        "file_name",
        F.col("page.length").cast("bigint").alias("records"),
        F.col("page.first.locationid").alias("first_locationid"),
        F.col("page.last.locationid").alias("last_locationid"),
        F.lit(snapshot.total_records).cast("bigint").alias("total_records"),
    )


EXTRACT_SNAPSHOT_SQL = """
    WITH served AS (
        SELECT row_id, payload ->> 'locationid' AS locationid, count(*) OVER () AS total_records,
               (row_number() OVER (ORDER BY row_id) - 1) // 1000 AS page_no
        FROM portal_records)
    SELECT page_no, printf('page_%04d.json', page_no) AS file_name, count(*) AS records,
           first(locationid ORDER BY row_id) AS first_locationid,
           last(locationid ORDER BY row_id) AS last_locationid, total_records
    FROM served GROUP BY ALL"""


def publish_snapshot(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Publish the latest snapshots to shared storage, and list the published files with sizes and checksums."""
    landing_area = inputs.unpack_landing_area(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    stage = publish.publish_snapshots(
        landing_area, registry, new_scratch_folder(spark, "shared"), dataset
    ).stage
    published_files = union_by_name(
        [stage.pages(), stage.manifests().withColumn("file_name", F.lit(MANIFEST))]
    )
    return published_files.select(
        F.concat_ws("/", F.lit(publish.STAGE_PREFIX), stage_path(), "file_name").alias(
            "object_key"
        ),
        stage_path().alias("stage_path"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        F.sha2("body", 256).alias("sha256"),
    )


PUBLISH_SNAPSHOT_SQL = f"""
    WITH {LANDING_CTES},
    published AS (
        SELECT * FROM loadable JOIN verified USING (dataset_id, stamp) WHERE missing_pages = 0),
    copied AS (
        SELECT dataset_id, stamp, 'manifest.json' AS file_name, body FROM published
        UNION ALL
        SELECT dataset_id, stamp, file_name, body
        FROM snapshot_pages JOIN listed USING (dataset_id, stamp, file_name)
        SEMI JOIN published USING (dataset_id, stamp))
    SELECT concat_ws('/', 'raw', dataset_id, stamp, file_name) AS object_key,
           dataset_id || '/' || stamp AS stage_path, strlen(body) AS size_bytes, sha256(body) AS sha256
    FROM copied"""


def _column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    return (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)


def _select_known_columns(df: DataFrame) -> DataFrame:
    """Select the snapshot key, business columns, release note and geolocation, using null for missing columns."""
    geolocation = _column_or_null(
        df, "geolocation", "struct<type: string, coordinates: array<double>>"
    )
    extra_columns = {
        "release_note": _column_or_null(df, "release_note", "string"),
        "geo_type": geolocation["type"],
        "longitude": F.get(geolocation["coordinates"], 0),
        "latitude": F.get(geolocation["coordinates"], 1),
    }
    return select_business_columns(
        df.withColumns(extra_columns), keep=[*SNAPSHOT_KEY, *extra_columns]
    )


def load_raw_inferred(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Load the latest snapshots with schema inference, and return business columns, release notes and coordinates."""
    landing_area = inputs.unpack_landing_area(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    raw = load.load_inferred(
        landing_area, registry, inputs.new_warehouse(spark), dataset
    ).rows
    return _select_known_columns(raw).select(
        *SNAPSHOT_KEY, *BUSINESS_COLUMNS, "release_note", "longitude", "latitude"
    )


LOAD_RAW_INFERRED_SQL = f"""
    WITH {LANDING_CTES},
    accepted AS (
        SELECT * FROM loadable
        ANTI JOIN (SELECT * FROM page_facts WHERE records IS NULL) USING (dataset_id, stamp))
    SELECT dataset_id, stamp, {RECORD_FIELDS}, record ->> 'release_note' AS release_note,
           try_cast((record -> '$.geolocation.coordinates[0]')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((record -> '$.geolocation.coordinates[1]')::VARCHAR AS DOUBLE) AS latitude
    FROM elements SEMI JOIN accepted USING (dataset_id, stamp)"""


def reload_changed_datasets(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = FIRST_LOAD_TIME,
    target: str | None = None,
) -> DataFrame:
    """Load each dataset as of ``first_load``, then reload the changed datasets and return the stored rows."""
    table = MultipartTable(spark, target or new_scratch_folder(spark, "raw_by_dataset"))
    reload_args = (
        inputs.unpack_landing_area(spark, data_dir),
        inputs.registry(spark, data_dir),
        table,
    )
    load.reload_changed(*reload_args, before=first_load)
    rejected = load.reload_changed(*reload_args).refused.select("dataset_id", "reason")
    is_reloaded = F.col("stamp") >= format_snapshot_timestamp(first_load)
    outcome = (
        F.when(is_reloaded, "reloaded")
        .when(F.isnotnull("reason"), "kept")
        .otherwise("unchanged")
    )
    df = (
        _select_known_columns(table.read())
        .join(rejected, "dataset_id", "left")
        .withColumn("outcome", outcome)
    )
    return df.select(
        *SNAPSHOT_KEY,
        *NATURAL_KEY,
        "data_value",
        "geo_type",
        "longitude",
        "latitude",
        "outcome",
    )


RELOAD_CHANGED_DATASETS_SQL = f"""
    WITH {LANDING_CTES},
    tried AS (
        SELECT dataset_id, stamp >= '{format_snapshot_timestamp(FIRST_LOAD_TIME)}' AS later, max(stamp) AS stamp
        FROM committed SEMI JOIN dataset_registry USING (dataset_id) GROUP BY 1, 2),
    stored AS (
        SELECT * FROM tried ANTI JOIN (SELECT * FROM page_facts WHERE records IS NULL) USING (dataset_id, stamp)
        QUALIFY stamp = max(stamp) OVER (PARTITION BY dataset_id))
    SELECT dataset_id, stamp, {", ".join(f"record ->> '{name}' AS {name}" for name in [*NATURAL_KEY, "data_value"])},
           if(json_type(record, '$.geolocation.type') = 'VARCHAR', record ->> '$.geolocation.type', NULL) AS geo_type,
           try_cast((record -> '$.geolocation.coordinates[0]')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((record -> '$.geolocation.coordinates[1]')::VARCHAR AS DOUBLE) AS latitude,
           CASE WHEN later THEN 'reloaded' WHEN dataset_id IN (SELECT dataset_id FROM tried WHERE later) THEN 'kept'
                ELSE 'unchanged' END AS outcome
    FROM elements JOIN stored USING (dataset_id, stamp)"""


def backfill_archive(
    spark: SparkSession,
    data_dir: str,
    prefix: str = ARCHIVE_PREFIX,
    target: str | None = None,
) -> DataFrame:
    """Publish, load, check and report on every valid snapshot, and write each dataset's latest passing mart."""
    landing_area = inputs.unpack_landing_area(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return backfill.backfill(
        landing_area,
        registry,
        catalog,
        target or new_scratch_folder(spark, "backfill"),
        prefix,
    ).snapshots


BACKFILL_ARCHIVE_SQL = f"""
    WITH {LANDING_CTES},
    loaded AS (SELECT dataset_id, stamp, record ->> 'year' AS year_text, {RECORD_FIELDS} FROM sound_elements),
    {build_staging_cte("loaded")},
    checked AS (
        SELECT dataset_id, stamp, count(year) < count(year_text) AS malformed,
               list_count(list_filter([
                   {", ".join(f"count({name}) < count(*)" for name in [*NATURAL_KEY, "category"])},
                   bool_or(datavaluetypeid NOT IN ('AgeAdjPrv', 'CrdPrv')),
                   bool_or(category NOT IN (SELECT category FROM measure_catalog)),
                   bool_or(data_value NOT BETWEEN 0 AND 100),
                   count(DISTINCT ({KEY_COLUMNS})) < count(*)], lambda fails: fails)) AS failures
        FROM staged GROUP BY dataset_id, stamp),
    judged AS (
        SELECT dataset_id, stamp, total_records, if(malformed, NULL, coalesce(failures, 0))::INT AS failed_checks
        FROM sound SEMI JOIN dataset_registry USING (dataset_id) LEFT JOIN checked USING (dataset_id, stamp)),
    spellings AS (SELECT DISTINCT dataset_id, stamp, locationid, locationname, stateabbr, statedesc FROM staged),
    cells AS (
        SELECT dataset_id, stamp, locationid, year, measureid, max(data_value) AS cell
        FROM staged WHERE datavaluetypeid = 'AgeAdjPrv' GROUP BY ALL),
    marts AS (
        SELECT dataset_id, stamp, count(DISTINCT (year, locationid, locationname, stateabbr, statedesc)) AS n,
               sum(cell) FILTER (mart_column IS NOT NULL) AS total
        FROM cells JOIN spellings USING (dataset_id, stamp, locationid) LEFT JOIN measure_catalog USING (measureid)
        GROUP BY ALL)
    SELECT dataset_id, stamp, concat_ws('/', '{ARCHIVE_PREFIX}', dataset_id, stamp, 'manifest.json') AS manifest_key,
           total_records AS raw_rows, failed_checks,
           CASE WHEN stamp = max(stamp) FILTER (failed_checks = 0) OVER (PARTITION BY dataset_id) THEN 'served'
                WHEN failed_checks = 0 THEN 'superseded' ELSE 'held_back' END AS status,
           if(status = 'served', coalesce(n, 0), NULL) AS mart_rows,
           if(status = 'served', coalesce(total, 0), NULL) AS value_sum
    FROM judged LEFT JOIN marts USING (dataset_id, stamp)"""


def load_raw_declared(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    loaded_at: datetime = RUN_TIME,
) -> DataFrame:
    """Load the latest snapshots into the raw table using its declared schema, skipping malformed input."""
    landing_area = inputs.unpack_landing_area(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    return load.load_declared(
        landing_area,
        registry,
        inputs.new_warehouse(spark),
        dataset,
        loaded_at=loaded_at,
    ).rows


LOAD_RAW_DECLARED_SQL = f"""
    WITH {LANDING_CTES}
    SELECT dataset_id, stamp, {RECORD_FIELDS}, TIMESTAMP '{RUN_TIME}' AS _loaded_at
    FROM elements SEMI JOIN listed USING (dataset_id, stamp, file_name) SEMI JOIN loadable USING (dataset_id, stamp)
    WHERE json_type(record) = 'OBJECT'"""


def load_rejects(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Quarantine every page and element that the error-tolerant load skips."""
    landing_area = inputs.archive(spark, data_dir)
    registry = inputs.registry(spark, data_dir)
    return load.quarantine_rejects(
        landing_area, registry, inputs.new_table(spark, "rejects"), dataset
    )


LOAD_REJECTS_SQL = f"""
    WITH {LANDING_CTES}, due AS (SELECT * FROM listed SEMI JOIN loadable USING (dataset_id, stamp))
    SELECT dataset_id, stamp, file_name, -1::BIGINT AS element_pos,
           if(body IS NULL, 'missing_page', 'bad_page') AS reason, body AS raw_text
    FROM due LEFT JOIN page_json USING (dataset_id, stamp, file_name) WHERE doc IS NULL
    UNION ALL
    SELECT dataset_id, stamp, file_name, element_pos, 'not_object', coalesce(record::VARCHAR, 'null')
    FROM due JOIN elements USING (dataset_id, stamp, file_name) WHERE json_type(record) IS DISTINCT FROM 'OBJECT'"""


def refresh_local(
    spark: SparkSession,
    data_dir: str,
    dataset: str = PORTAL_DATASET,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the development refresh, and return the new mart with a ``published`` flag."""
    result = refresh.refresh_local(
        *_portal_source_and_registry(spark, data_dir),
        dataset,
        new_scratch_folder(spark, "landing"),
        inputs.new_warehouse(spark),
        inputs.catalog(spark, data_dir),
        run_time,
    )
    return result.mart.withColumn("published", F.lit(result.published))


_PORTAL_LAYER_CTES = f"""
    loaded AS (
        SELECT {RECORD_FIELDS} FROM (SELECT payload::JSON AS record FROM portal_records)
        WHERE json_type(record) = 'OBJECT'),
    {build_layer_ctes("loaded")}, {CHECKS_CTE},
    failed AS (
        SELECT count(*) FILTER (layer = 'staging') AS in_staging, count(*) FILTER (layer = 'mart') AS in_mart
        FROM checks WHERE violations > 0)"""

REFRESH_LOCAL_SQL = f"WITH {_PORTAL_LAYER_CTES} SELECT *, (SELECT in_staging = 0 FROM failed) AS published FROM mart"


def refresh_published(
    spark: SparkSession,
    data_dir: str,
    dataset: str = PORTAL_DATASET,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the production refresh, and return each step's status and count of rows, files or failed checks."""
    result = refresh.refresh_published(
        *_portal_source_and_registry(spark, data_dir),
        dataset,
        new_scratch_folder(spark, "landing"),
        new_scratch_folder(spark, "shared"),
        inputs.new_warehouse(spark),
        inputs.catalog(spark, data_dir),
        run_time,
    )
    return create_literal_df(
        spark, result.steps, "step_name string, status string, amount bigint"
    )


REFRESH_PUBLISHED_SQL = f"""
    WITH {_PORTAL_LAYER_CTES},
    steps (step_name, gated, amount) AS (
        SELECT 'extract', false, count(*) FROM portal_records
        UNION ALL SELECT 'publish', false, (count(*) + 999) // 1000 + 1 FROM portal_records
        UNION ALL SELECT 'load', false, count(*) FROM loaded
        UNION ALL SELECT 'staging', false, count(*) FROM staged
        UNION ALL SELECT 'staging_checks', false, in_staging FROM failed
        UNION ALL SELECT 'long_measures', true, count(*) FROM long_rows
        UNION ALL SELECT 'mart', true, count(*) FROM mart
        UNION ALL SELECT 'mart_checks', true, in_mart FROM failed)
    SELECT step_name,
           CASE WHEN skipped THEN 'skipped' WHEN step_name LIKE '%checks' AND amount > 0 THEN 'failed'
                ELSE 'ok' END AS status,
           if(skipped, NULL, amount) AS amount
    FROM (SELECT *, gated AND (SELECT in_staging > 0 FROM failed) AS skipped FROM steps)"""
