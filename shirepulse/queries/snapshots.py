"""Queries that validate the landing area's snapshots and track changes between them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shirepulse.operators import audit, history, snapshots
from shirepulse.plans import merge
from shirepulse.queries import inputs
from shirepulse.queries.shared_sql import (
    KEY_COLUMNS,
    LANDING_CTES,
    LAYER_CTES,
    SNAPSHOT_VALUE_CTES,
    KEY_NOT_NULL,
)
from shirepulse.schema import NATURAL_KEY
from shirepulse.sources.landing import FolderArea
from shirepulse.storage.table import Table

# Default timestamps for point-in-time lookups in the history.
REPORT_TIMES = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))


def snapshot_latest(
    spark: SparkSession, data_dir: str, manifest: str | None = None
) -> DataFrame:
    """Return each dataset's latest committed snapshot, or the one pinned by ``manifest``, and if it is loadable."""
    pinned_area = FolderArea.of_manifest(spark, manifest) if manifest else None
    return snapshots.get_dataset_status(
        inputs.unpack_landing_area(spark, data_dir),
        inputs.registry(spark, data_dir),
        pinned_area,
    )


SNAPSHOT_LATEST_SQL = f"""
    WITH {LANDING_CTES}, ids AS (SELECT dataset_id FROM dataset_registry UNION SELECT dataset_id FROM folders)
    SELECT dataset_id,
           CASE WHEN dataset_name IS NULL THEN 'unknown_dataset' WHEN stamp IS NULL THEN 'no_snapshot'
                ELSE 'ok' END AS status,
           stamp, dataset_id || '/' || stamp AS stage_path, total_records, len(pages) AS page_count,
           (SELECT count(*) FROM folders f
            WHERE f.dataset_id = ids.dataset_id AND f.stamp > coalesce(latest.stamp, '')) AS newer_unfinished
    FROM ids LEFT JOIN latest USING (dataset_id) LEFT JOIN dataset_registry USING (dataset_id)"""


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every snapshot folder against its manifest."""
    return audit.audit_landing_area(inputs.archive(spark, data_dir))


SNAPSHOT_AUDIT_SQL = f"""
    WITH {LANDING_CTES}
    SELECT dataset_id, stamp,
           CASE WHEN body IS NULL THEN 'no_manifest' WHEN total_records IS NULL THEN 'bad_manifest'
                WHEN missing_pages > 0 THEN 'missing_page' WHEN bad_pages > 0 THEN 'bad_page'
                WHEN found_records <> total_records THEN 'wrong_total' ELSE 'sound' END AS status,
           listed_pages, missing_pages, bad_pages, unlisted_pages, total_records, found_records
    FROM folders LEFT JOIN snapshot_manifests USING (dataset_id, stamp) LEFT JOIN verified USING (dataset_id, stamp)"""


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots can be expired and the space that would free, retaining two valid ones per dataset."""
    return audit.build_retention_plan(inputs.archive(spark, data_dir))


SNAPSHOT_RETENTION_SQL = f"""
    WITH audit AS ({SNAPSHOT_AUDIT_SQL})
    SELECT dataset_id, stamp, status, count(body) AS page_files, coalesce(sum(strlen(body)), 0)::BIGINT AS page_bytes,
           (SELECT count(*) >= 2 FROM audit newer
            WHERE newer.dataset_id = audit.dataset_id AND newer.stamp > audit.stamp AND newer.status = 'sound'
           ) AS expendable
    FROM audit LEFT JOIN snapshot_pages USING (dataset_id, stamp) GROUP BY dataset_id, stamp, status"""


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect JSON fields that are added, are removed or change type between consecutive extracts."""
    return history.detect_schema_drift(inputs.archive(spark, data_dir))


SNAPSHOT_SCHEMA_DRIFT_SQL = f"""
    WITH {LANDING_CTES},
    numbered AS (
        SELECT dataset_id, stamp, row_number() OVER (PARTITION BY dataset_id ORDER BY stamp) AS n
        FROM sound WHERE total_records > 0),
    fields AS (
        SELECT dataset_id, stamp, unnest(json_keys(record)) AS json_key, unnest(json_type(record, '$.*')) AS kind
        FROM sound_elements),
    usage AS (
        SELECT dataset_id, n, json_key, count(*) AS records,
               array_to_string(list_sort(list(DISTINCT
                   CASE WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
                        WHEN kind = 'VARCHAR' THEN 'string' ELSE 'number' END)), ',') AS json_types
        FROM fields JOIN numbered USING (dataset_id, stamp) WHERE kind <> 'NULL' GROUP BY ALL),
    previous AS (SELECT dataset_id, n + 1 AS n, json_key, json_types AS old_types FROM usage)
    SELECT dataset_id, stamp, json_key, coalesce(records, 0) AS records_with_key, json_types,
           CASE WHEN n = 1 THEN 'first' WHEN old_types IS NULL THEN 'added' WHEN json_types IS NULL THEN 'removed'
                WHEN json_types <> old_types THEN 'retyped' ELSE 'same' END AS drift
    FROM (FROM usage FULL JOIN previous USING (dataset_id, n, json_key)) JOIN numbered USING (dataset_id, n)"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates added, removed or revised between each dataset's two latest valid snapshots."""
    return history.diff_latest_snapshots(inputs.archive(spark, data_dir))


SNAPSHOT_DIFF_SQL = f"""
    WITH {SNAPSHOT_VALUE_CTES},
    compared AS (
        SELECT dataset_id, max(stamp, 2)[2] AS old_stamp, max(stamp) AS new_stamp
        FROM sound GROUP BY ALL HAVING count(*) > 1),
    old_side AS (
        SELECT dataset_id, {KEY_COLUMNS}, old_stamp, new_stamp, data_value AS old_value, true AS in_old
        FROM snapshot_values JOIN compared USING (dataset_id) WHERE stamp = old_stamp),
    new_side AS (
        SELECT dataset_id, {KEY_COLUMNS}, old_stamp, new_stamp, data_value AS new_value, true AS in_new
        FROM snapshot_values JOIN compared USING (dataset_id) WHERE stamp = new_stamp)
    SELECT dataset_id, {KEY_COLUMNS},
           CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
           old_stamp, new_stamp, old_value, new_value
    FROM old_side FULL JOIN new_side USING (dataset_id, {KEY_COLUMNS}, old_stamp, new_stamp)
    WHERE in_old IS NULL OR in_new IS NULL OR old_value IS DISTINCT FROM new_value"""


def estimate_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every estimate across all valid snapshots."""
    history_df = history.estimate_history(inputs.archive(spark, data_dir))
    return inputs.stored(
        history_df, inputs.new_table(spark, "estimate_history", target)
    )


ESTIMATE_HISTORY_SQL = f"""
    WITH {SNAPSHOT_VALUE_CTES},
    numbered AS (SELECT dataset_id, stamp, row_number() OVER (PARTITION BY dataset_id ORDER BY stamp) AS n FROM sound),
    islands AS (
        SELECT *, n - row_number() OVER (PARTITION BY dataset_id, {KEY_COLUMNS}, data_value ORDER BY n) AS island
        FROM snapshot_values JOIN numbered USING (dataset_id, stamp)),
    runs AS (
        SELECT dataset_id, {KEY_COLUMNS}, data_value, island, min(stamp) AS valid_from, max(n) + 1 AS n
        FROM islands GROUP BY ALL)
    SELECT dataset_id, {KEY_COLUMNS}, row_number() OVER (PARTITION BY dataset_id, {KEY_COLUMNS} ORDER BY n)::INT AS version_no,
           data_value, valid_from, stamp AS valid_to
    FROM runs LEFT JOIN numbered USING (dataset_id, n)"""


def estimates_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: Sequence[datetime] = REPORT_TIMES,
    stored_history: str | None = None,
) -> DataFrame:
    """Return the estimates as of each timestamp, using the history at ``stored_history`` or building a new one."""
    history_df = (
        Table(spark, stored_history).read()
        if stored_history
        else estimate_history(spark, data_dir)
    )
    return history.estimates_as_of(history_df, as_of)


ESTIMATES_AS_OF_SQL = f"""
    SELECT as_of, versions.* EXCLUDE (valid_to)
    FROM ({ESTIMATE_HISTORY_SQL}) versions
    JOIN (SELECT unnest({list(map(str, REPORT_TIMES))})::TIMESTAMP AS as_of)
      ON strptime(valid_from, '%Y%m%dT%H%M%SZ') <= as_of
     AND (valid_to IS NULL OR strptime(valid_to, '%Y%m%dT%H%M%SZ') > as_of)"""


def estimate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table's current estimates, upsert the latest snapshots and report the outcome per key."""
    target_table = inputs.new_table(spark, "current_estimates")
    merge.initialize_current_estimates(inputs.raw(spark, data_dir), target_table)
    outcomes_df = merge.merge_snapshots(
        inputs.archive(spark, data_dir), inputs.registry(spark, data_dir), target_table
    )
    return (
        target_table.read()
        .join(outcomes_df, NATURAL_KEY, "left")
        .fillna({"outcome": "untouched"})
    )


ESTIMATE_UPSERT_SQL = f"""
    WITH {SNAPSHOT_VALUE_CTES}, {LAYER_CTES},
    newest AS (SELECT dataset_id, max(stamp) AS stamp FROM sound JOIN dataset_registry USING (dataset_id) GROUP BY ALL),
    stored AS (
        SELECT DISTINCT ON ({KEY_COLUMNS}) {KEY_COLUMNS}, data_value, _loaded_at AS as_of
        FROM staged WHERE {KEY_NOT_NULL} ORDER BY as_of DESC, data_value DESC NULLS LAST),
    incoming AS (
        SELECT DISTINCT ON ({KEY_COLUMNS}) {KEY_COLUMNS}, data_value, strptime(stamp, '%Y%m%dT%H%M%SZ') AS as_of
        FROM snapshot_values JOIN newest USING (dataset_id, stamp) ORDER BY as_of DESC, data_value DESC NULLS LAST)
    SELECT {KEY_COLUMNS}, if(s.as_of IS NULL OR i.as_of > s.as_of, i.data_value, s.data_value) AS data_value,
           greatest(i.as_of, s.as_of) AS as_of,
           CASE WHEN s.as_of IS NULL THEN 'inserted' WHEN i.as_of IS NULL THEN 'untouched'
                WHEN i.as_of > s.as_of THEN 'updated' ELSE 'stale' END AS outcome
    FROM stored s FULL JOIN incoming i USING ({KEY_COLUMNS})"""
