"""Validate snapshots against their manifests.

A committed snapshot is valid (status ``sound``) if every listed page exists and contains only objects, and the
record count matches the manifest's total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.operators.pages import count_records
from shirepulse.operators.snapshots import (
    newest,
    get_listed_pages,
    parse_manifests,
    snapshot_recency_rank,
)
from shirepulse.schema import SNAPSHOT_KEY, PAGE_KEY
from shirepulse.sources.landing import LandingArea
from shirepulse.storage.scratch import checkpoint

# Extra snapshots to audit in the first pass, in case some of the latest ones are invalid.
_EXTRA_SNAPSHOTS_TO_AUDIT = 2


def audit_snapshots(manifests: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Validate each snapshot folder from its parsed manifest and per-page record counts. Either may be missing."""
    listed_pages = manifests.select(
        *SNAPSHOT_KEY,
        F.isnotnull("pages").alias("well_formed"),
        "total_records",
        F.explode_outer(F.array_distinct("pages")).alias("file_name"),
    )
    joined = listed_pages.join(
        page_counts.select(*PAGE_KEY, "records", F.lit(True).alias("exists")),
        PAGE_KEY,
        "full",
    )
    is_listed = F.col("well_formed") & F.isnotnull("file_name")
    metrics = {
        "listed_pages": F.count_if(is_listed),
        "missing_pages": F.count_if(is_listed & F.isnull("exists")),
        "bad_pages": F.count_if(is_listed & F.col("exists") & F.isnull("records")),
        "unlisted_pages": F.count_if(F.isnull("well_formed")),
        "total_records": F.max("total_records"),
        "found_records": F.zeroifnull(F.sum(F.when(is_listed, F.col("records")))),
    }
    is_well_formed = F.bool_or("well_formed")
    status = (
        F.when(is_well_formed.isNull(), "no_manifest")
        .when(~is_well_formed, "bad_manifest")
        .when(metrics["missing_pages"] > 0, "missing_page")
        .when(metrics["bad_pages"] > 0, "bad_page")
        .when(metrics["found_records"] != metrics["total_records"], "wrong_total")
        .otherwise("sound")
    )
    return joined.groupBy(SNAPSHOT_KEY).agg(
        status.alias("status"),
        *(
            F.when(is_well_formed, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def audit_landing_area(area: LandingArea) -> DataFrame:
    """Validate every snapshot folder in a landing area against its manifest."""
    return audit_snapshots(
        parse_manifests(area.manifests()), count_records(area.pages())
    )


def filter_valid_manifests(manifests: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Keep the parsed manifests whose snapshots are valid, given the per-page record counts."""
    return manifests.join(
        audit_snapshots(manifests, page_counts).filter("status = 'sound'"),
        SNAPSHOT_KEY,
        "left_semi",
    )


def get_valid_snapshots(area: LandingArea) -> DataFrame:
    """Return the valid snapshots with their manifests, checkpointed because the audit reads every page."""
    return checkpoint(
        filter_valid_manifests(
            parse_manifests(area.manifests()), count_records(area.pages())
        )
    )


def get_latest_valid_snapshots(
    area: LandingArea, candidates: DataFrame, count: int = 1
) -> DataFrame:
    """Return each dataset's latest ``count`` valid snapshots among the committed ``candidates``.

    The most recent snapshots are audited first. A dataset's older snapshots are read only if too few are valid.
    """

    def filter_valid(snapshots: DataFrame) -> DataFrame:
        return checkpoint(
            filter_valid_manifests(
                snapshots, count_records(get_listed_pages(area, snapshots))
            ).drop("age")
        )

    candidates = checkpoint(candidates.withColumn("age", snapshot_recency_rank()))
    is_recent = F.col("age") <= count + _EXTRA_SNAPSHOTS_TO_AUDIT
    recent_valid = filter_valid(candidates.filter(is_recent))
    resolved_datasets = (
        recent_valid.groupBy("dataset_id").count().filter(F.col("count") >= count)
    )
    older_candidates = candidates.filter(~is_recent).join(
        resolved_datasets, "dataset_id", "left_anti"
    )
    return newest(
        (
            recent_valid
            if older_candidates.isEmpty()
            else recent_valid.unionByName(filter_valid(older_candidates))
        ),
        count,
    )


def build_retention_plan(area: LandingArea, min_valid_snapshots: int = 2) -> DataFrame:
    """Return each snapshot folder's audit status, total page size and ``expendable`` flag.

    A folder can be deleted once its dataset has ``min_valid_snapshots`` newer valid snapshots. This always retains
    the snapshot a load would use, as well as an extract that may still be running. This function deletes nothing.
    """
    page_counts = checkpoint(
        count_records(area.pages().withColumn("bytes", F.octet_length("body")))
    )
    sizes = page_counts.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("page_files"), F.sum("bytes").alias("page_bytes")
    )
    newer_window = (
        Window.partitionBy("dataset_id")
        .orderBy(F.desc("stamp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        audit_snapshots(parse_manifests(area.manifests()), page_counts)
        .select(*SNAPSHOT_KEY, "status")
        .join(sizes, SNAPSHOT_KEY, "left")
        .fillna(0)
        .withColumn(
            "expendable",
            F.count_if(F.col("status") == "sound").over(newer_window)
            >= min_valid_snapshots,
        )
    )
