"""Incrementally merge new data into existing tables without a full rebuild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import null_safe_join, filter_not_null
from shirepulse.functions.times import parse_snapshot_timestamp
from shirepulse.operators import models
from shirepulse.operators.audit import get_latest_valid_snapshots
from shirepulse.operators.history import snapshot_estimates
from shirepulse.operators.snapshots import get_committed_snapshots
from shirepulse.schema import LOADED_AT, NATURAL_KEY, POPULATION_COLUMNS
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.landing import LandingArea
from shirepulse.sources.registry import Registry
from shirepulse.storage.scratch import materialize
from shirepulse.storage.table import Table
from shirepulse.storage.warehouse import Relation, Warehouse

# The incremental mart is partitioned by state. It omits counties that have no age-adjusted row
# yet, so the county dimension must be stored alongside it.
INCREMENTAL_MART = Relation("marts", "county_health_by_state")
COUNTY_DIM = Relation("intermediate", "county_dim")


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record per natural key by ``as_of``, breaking ties by the largest value."""
    grouped = filter_not_null(df, NATURAL_KEY).groupBy(NATURAL_KEY)
    return grouped.agg(F.max(F.struct("as_of", "data_value")).alias("row")).select(
        *NATURAL_KEY, "row.data_value", "row.as_of"
    )


def initialize_current_estimates(raw_df: DataFrame, target: Table) -> None:
    """Initialize the current estimates table from raw rows, using the load timestamp as ``as_of``."""
    target.replace(
        _get_latest_records(
            models.stage(raw_df, keep=[LOADED_AT]).withColumnRenamed(LOADED_AT, "as_of")
        )
    )


def merge_snapshots(area: LandingArea, registry: Registry, target: Table) -> DataFrame:
    """Upsert each registered dataset's latest valid snapshot into the current estimates table.

    The snapshot timestamp is used as ``as_of``. Only new keys and strictly newer rows are written, so the merge is
    idempotent. Returns the ``outcome`` for each incoming key: ``inserted``, ``updated`` or ``stale``.
    """
    snapshots_df = get_latest_valid_snapshots(
        area, registry.only_registered(get_committed_snapshots(area))
    )
    records_df = snapshot_estimates(area, snapshots_df).withColumn(
        "as_of", parse_snapshot_timestamp("stamp")
    )
    incoming_df = materialize(_get_latest_records(records_df))
    # With few incoming keys, the semi join finds the matching rows without shuffling the target table.
    matched_df = target.read().join(incoming_df, NATURAL_KEY, "left_semi")
    existing_df = matched_df.select(*NATURAL_KEY, F.col("as_of").alias("stored_as_of"))
    outcome = (
        F.when(F.isnull("stored_as_of"), "inserted")
        .when(F.col("as_of") > F.col("stored_as_of"), "updated")
        .otherwise("stale")
    )
    classified_df = materialize(
        incoming_df.join(existing_df, NATURAL_KEY, "left").withColumn(
            "outcome", outcome
        )
    )
    target.upsert(
        classified_df.filter("outcome <> 'stale'").select(incoming_df.columns),
        NATURAL_KEY,
    )
    return classified_df.select(*NATURAL_KEY, "outcome")


def _state_code() -> Column:
    """Return the state FIPS prefix, which, unlike the abbreviation, is the same for all variants of a county."""
    return F.left("locationid", F.lit(2))


def _collect_state_codes(df: DataFrame) -> dict[str, None]:
    return {state: None for (state,) in df.select(_state_code()).distinct().collect()}


def _spellings(staged_df: DataFrame) -> DataFrame:
    return materialize(models.county_dim(filter_not_null(staged_df, ["locationid"])))


def initialize_mart(raw_df: DataFrame, warehouse: Warehouse, catalog: Catalog) -> None:
    """Run a full build of ``INCREMENTAL_MART`` and the county dimension required by ``update_mart``."""
    staged_df = models.stage(raw_df)
    county_dim_df = _spellings(staged_df)
    mart_df = models.assemble_mart(
        models.pivot_measures(staged_df, catalog), county_dim_df, catalog
    )
    states = _collect_state_codes(county_dim_df)
    for relation, df in ((COUNTY_DIM, county_dim_df), (INCREMENTAL_MART, mart_df)):
        table = warehouse.parted_table(relation)
        table.replace_parts(df, _state_code(), table.labels() | states)


def update_mart(
    new_raw_df: DataFrame, warehouse: Warehouse, catalog: Catalog
) -> DataFrame:
    """Merge newly loaded raw rows into ``INCREMENTAL_MART``, producing the same result as a full rebuild.

    Every mart metric is a max aggregate, so historical raw rows are not needed and the merge is idempotent, even
    after a failure between the two writes. Only counties in the new rows are recomputed, and only state partitions
    with changed rows are rewritten. Returns the mart rows whose ``outcome`` is ``inserted`` or ``updated``.
    """
    mart_table, dim_table = map(warehouse.parted_table, (INCREMENTAL_MART, COUNTY_DIM))
    staged_df = models.stage(new_raw_df)
    incoming_dim_df = _spellings(staged_df)
    states = _collect_state_codes(incoming_dim_df)
    dim_table.replace_parts(
        models.county_dim(dim_table.read(states).unionByName(incoming_dim_df)),
        _state_code(),
        states,
    )

    existing_df = mart_table.read(states).join(
        incoming_dim_df, "locationid", "left_semi"
    )
    new_measures_df = models.pivot_measures(staged_df, catalog)
    merged_measures_df = (
        existing_df.select(new_measures_df.columns)
        .unionByName(new_measures_df)
        .groupBy("locationid", "year")
        .agg(*(F.max(name).alias(name) for name in catalog.mart_columns))
    )
    recomputed_df = models.assemble_mart(
        merged_measures_df, dim_table.read(states), catalog
    )
    metrics = F.struct(*POPULATION_COLUMNS, *catalog.mart_columns)
    previous_df = existing_df.select(*models.MART_KEY, metrics.alias("before"))
    outcome = F.when(F.isnull("before"), "inserted").when(
        metrics != F.col("before"), "updated"
    )
    joined_df = null_safe_join(recomputed_df, previous_df, models.MART_KEY, "left")
    changes_df = materialize(
        joined_df.select(*recomputed_df.columns, outcome.alias("outcome")).filter(
            "outcome IS NOT NULL"
        )
    )

    if states := _collect_state_codes(changes_df):
        unchanged_df = null_safe_join(
            mart_table.read(states), changes_df, models.MART_KEY, "left_anti"
        )
        mart_table.replace_parts(
            unchanged_df.unionByName(changes_df.drop("outcome")), _state_code(), states
        )
    return changes_df
