"""Manifests, and the choice among a dataset's snapshots. One with a well-formed manifest is *committed*."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from shirepulse.errors import SnapshotError
from shirepulse.frames import union_by_name
from shirepulse.functions.json_text import evaluate_once, parse_json_strict
from shirepulse.schema import SNAPSHOT_KEY
from shirepulse.sources.landing import LandingArea, stage_path
from shirepulse.sources.registry import Registry
from shirepulse.storage.scratch import checkpoint, materialize

_MANIFEST_SCHEMA = (
    StructType()
    .add("total_records", VariantType())
    .add("pages", ArrayType(VariantType()))
)


def parse_manifest_body(body: Column) -> Column:
    """Parse a JSON object into a struct of integer ``total_records`` and string array ``pages``, or null if invalid."""

    def validate_and_cast(fields: Column) -> Column:
        total = fields.total_records
        pages = fields.pages
        all_strings = F.forall(
            pages, lambda page: F.schema_of_variant(page).eqNullSafe("STRING")
        )
        manifest = F.struct(
            total.cast("bigint").alias("total_records"),
            pages.cast("array<string>").alias("pages"),
        )
        return F.when((F.schema_of_variant(total) == "BIGINT") & all_strings, manifest)

    return evaluate_once(parse_json_strict(body, _MANIFEST_SCHEMA), validate_and_cast)


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``total_records`` and ``pages``, both null unless the manifest is well-formed."""
    other_columns = [name for name in manifests.columns if name != "body"]
    return manifests.select(
        *other_columns, F.inline(F.array(parse_manifest_body(F.col("body"))))
    )


def snapshot_recency_rank() -> Column:
    """Rank each dataset's snapshots by descending timestamp, starting at 1."""
    return F.row_number().over(
        Window.partitionBy("dataset_id").orderBy(F.desc("stamp"))
    )


def newest(snapshots: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` snapshots for each dataset."""
    return (
        snapshots.withColumn("age", snapshot_recency_rank())
        .filter(F.col("age") <= count)
        .drop("age")
    )


def get_committed_snapshots(area: LandingArea) -> DataFrame:
    """Return the committed snapshots with their manifests."""
    return parse_manifests(area.manifests()).filter("pages IS NOT NULL")


def get_latest_committed_snapshots(area: LandingArea) -> DataFrame:
    """Return each dataset's latest committed snapshot with its manifest, skipping failed extracts."""
    return newest(get_committed_snapshots(area))


def listed_pages(snapshots: DataFrame) -> DataFrame:
    """Return one row per distinct page name in each snapshot's manifest."""
    return snapshots.select(
        *SNAPSHOT_KEY, F.explode(F.array_distinct("pages")).alias("file_name")
    )


def get_listed_pages(area: LandingArea, snapshots: DataFrame) -> DataFrame:
    """Read the pages listed in the snapshots' manifests, skipping any that are missing."""
    # Materialize the page names so Spark knows their size and can filter archived pages without shuffling their text.
    return area.pages(materialize(listed_pages(snapshots)))


def get_dataset_status(
    area: LandingArea, registry: Registry, pinned: LandingArea | None = None
) -> DataFrame:
    """Return the selected snapshot and load readiness of every dataset in the registry or landing area.

    ``pinned`` is a landing area restricted to one snapshot, which overrides the selection for its dataset.
    ``newer_unfinished`` counts all folders newer than the selected one, so it can include committed snapshots
    when an older one is pinned.
    """
    manifests = checkpoint(parse_manifests(area.manifests()))
    selected = newest(manifests.filter("pages IS NOT NULL"))
    if pinned is not None:
        override = checkpoint(get_latest_committed_snapshots(pinned))
        if override.isEmpty():
            raise SnapshotError("The given snapshot has no well-formed manifest.")
        selected = selected.join(override, "dataset_id", "left_anti").unionByName(
            override
        )
    selected = selected.select(
        *SNAPSHOT_KEY,
        "total_records",
        F.size("pages").cast("bigint").alias("page_count")
    )
    unfinished_counts = (
        union_by_name([area.page_files(), manifests])
        .select("dataset_id", F.col("stamp").alias("folder"))
        .distinct()
        .join(selected, "dataset_id", "left")
        .groupBy("dataset_id")
        .agg(
            F.count_if(F.expr("stamp IS NULL OR folder > stamp")).alias(
                "newer_unfinished"
            )
        )
    )
    registered = registry.datasets.select("dataset_id", F.lit(True).alias("registered"))
    status = F.when(F.isnull("registered"), "unknown_dataset").when(
        F.isnull("stamp"), "no_snapshot"
    )
    return (
        selected.join(unfinished_counts, "dataset_id", "full")
        .join(registered, "dataset_id", "full")
        .select(
            "dataset_id",
            status.otherwise("ok").alias("status"),
            "stamp",
            stage_path().alias("stage_path"),
            "total_records",
            "page_count",
            F.zeroifnull("newer_unfinished").alias("newer_unfinished"),
        )
    )
