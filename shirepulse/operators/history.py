"""Change detection between consecutive valid snapshots of a dataset.

Each window partition holds at most one row per snapshot of a dataset, regardless of snapshot size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import filter_not_null
from shirepulse.functions.times import format_snapshot_timestamp, utc_literal
from shirepulse.operators.audit import get_latest_valid_snapshots, get_valid_snapshots
from shirepulse.operators.models import stage
from shirepulse.operators.pages import profile_json_keys, explode_page_records
from shirepulse.operators.snapshots import get_committed_snapshots, get_listed_pages
from shirepulse.schema import SNAPSHOT_KEY, NATURAL_KEY
from shirepulse.sources.landing import LandingArea

_DATASET_KEY = ["dataset_id", *NATURAL_KEY]


def _with_adjacent_stamps(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot key with the timestamps of the previous and next snapshots of its dataset."""
    window = Window.partitionBy("dataset_id").orderBy("stamp")
    return snapshots.select(
        *SNAPSHOT_KEY,
        F.lag("stamp").over(window).alias("previous_stamp"),
        F.lead("stamp").over(window).alias("next_stamp"),
    )


def snapshot_estimates(landing: LandingArea, snapshots: DataFrame) -> DataFrame:
    """Return the snapshot key, natural key and ``data_value`` of staged records with a complete natural key."""
    records = explode_page_records(
        get_listed_pages(landing, snapshots), [*NATURAL_KEY, "stateabbr", "data_value"]
    )
    staged = stage(records, keep=SNAPSHOT_KEY)
    return filter_not_null(staged, NATURAL_KEY).select(
        *SNAPSHOT_KEY, *NATURAL_KEY, "data_value"
    )


def detect_schema_drift(landing: LandingArea) -> DataFrame:
    """Compare the JSON keys and types of each valid, non-empty snapshot with those of the previous one."""
    snapshots = get_valid_snapshots(landing).filter("total_records > 0")
    key_profile = (
        profile_json_keys(get_listed_pages(landing, snapshots))
        .withColumn("json_types", F.array_join("json_types", ","))
        .join(_with_adjacent_stamps(snapshots), SNAPSHOT_KEY, "left")
    )
    window = Window.partitionBy("dataset_id", "json_key").orderBy("stamp")
    drift = (
        F.when(F.isnull("previous_stamp"), "first")
        .when(~F.lag("stamp").over(window).eqNullSafe(F.col("previous_stamp")), "added")
        .when(F.lag("json_types").over(window) != F.col("json_types"), "retyped")
        .otherwise("same")
    )
    is_removed_in_next = ~F.lead("stamp").over(window).eqNullSafe(F.col("next_stamp"))
    present_row = F.struct(
        "stamp", "json_key", "records_with_key", "json_types", "drift"
    )
    removed_row = F.struct(
        F.col("next_stamp").alias("stamp"),
        "json_key",
        F.lit(0).alias("records_with_key"),
        F.lit(None).alias("json_types"),
        F.lit("removed").alias("drift"),
    )
    return key_profile.withColumns(
        {"drift": drift, "gone_next": is_removed_in_next}
    ).select(
        "dataset_id",
        F.inline(
            F.array_compact(
                F.array(present_row, F.when(F.col("gone_next"), removed_row))
            )
        ),
    )


def diff_latest_snapshots(landing: LandingArea) -> DataFrame:
    """Return the estimates added, removed or revised between each dataset's two latest valid snapshots."""
    window = Window.partitionBy("dataset_id")
    latest_snapshots = (
        get_latest_valid_snapshots(landing, get_committed_snapshots(landing), 2)
        .withColumns(
            {
                "old_stamp": F.min("stamp").over(window),
                "new_stamp": F.max("stamp").over(window),
            }
        )
        .filter("old_stamp < new_stamp")
    )

    def aggregate_side(side: str) -> list[Column]:
        in_snapshot = F.col("stamp") == F.col(f"{side}_stamp")
        value = F.max(F.when(in_snapshot, F.col("data_value")))
        return [
            F.bool_or(in_snapshot).alias(f"in_{side}"),
            value.alias(f"{side}_value"),
        ]

    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised")
    )
    return (
        snapshot_estimates(landing, latest_snapshots)
        .join(
            latest_snapshots.select(*SNAPSHOT_KEY, "old_stamp", "new_stamp"),
            SNAPSHOT_KEY,
            "left",
        )
        .groupBy(*_DATASET_KEY, "old_stamp", "new_stamp")
        .agg(*aggregate_side("old"), *aggregate_side("new"))
        .select(
            *_DATASET_KEY,
            change_type.alias("change_type"),
            "old_stamp",
            "new_stamp",
            "old_value",
            "new_value",
        )
        .filter("change_type IS NOT NULL")
    )


def estimate_history(landing: LandingArea) -> DataFrame:
    """Build each estimate's SCD Type 2 history: one version per run of consecutive valid snapshots with one value.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for a current
    version. A version is also closed when the estimate is missing from a snapshot.
    """
    snapshots = get_valid_snapshots(landing)
    estimates = (
        snapshot_estimates(landing, snapshots)
        .groupBy(*_DATASET_KEY, "stamp")
        .agg(F.max("data_value").alias("data_value"))
        .join(_with_adjacent_stamps(snapshots), SNAPSHOT_KEY, "left")
    )
    window = Window.partitionBy(_DATASET_KEY).orderBy("stamp")

    def is_version_boundary(adjacent_row: Column, adjacent_stamp_col: str) -> Column:
        return ~adjacent_row.eqNullSafe(
            F.struct(F.col(adjacent_stamp_col).alias("stamp"), "data_value")
        )

    row = F.struct("stamp", "data_value")
    version_boundaries = estimates.withColumns(
        {
            "opens": is_version_boundary(F.lag(row).over(window), "previous_stamp"),
            "closes": is_version_boundary(F.lead(row).over(window), "next_stamp"),
        }
    ).filter("opens OR closes")
    valid_to = F.when(F.col("closes"), F.col("next_stamp")).otherwise(
        F.lead("next_stamp").over(window)
    )
    return (
        version_boundaries.withColumns(
            {"version_no": F.count_if("opens").over(window), "valid_to": valid_to}
        )
        .filter("opens")
        .select(
            *_DATASET_KEY,
            F.col("version_no").cast("int"),
            "data_value",
            F.col("stamp").alias("valid_from"),
            "valid_to",
        )
    )


def estimates_as_of(history: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Return the versions in a stored ``estimate_history`` that were valid at each ``as_of`` time.

    Snapshot timestamps sort chronologically as strings, so they are compared as strings, and the overall
    bounds are pushed down to the Parquet scan.
    """
    timestamps = [format_snapshot_timestamp(time) for time in times]
    as_of_structs = [
        F.struct(
            utc_literal(time).alias("as_of"),
            F.lit(format_snapshot_timestamp(time)).alias("stamp"),
        )
        for time in times
    ]

    def is_valid_during(earliest: Column | str, latest: Column | str) -> Column:
        return (F.col("valid_from") <= latest) & (
            F.isnull("valid_to") | (F.col("valid_to") > earliest)
        )

    return (
        history.filter(is_valid_during(min(timestamps), max(timestamps)))
        .select(F.inline(F.array_distinct(F.array(as_of_structs))), "*")
        .filter(is_valid_during(F.col("stamp"), F.col("stamp")))
        .drop("stamp", "valid_to")
    )
