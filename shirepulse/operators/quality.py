"""Data quality checks for the staging and mart layers, and a freshness check for the raw table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.frames import (
    join_aggregate,
    create_literal_df,
    get_shuffle_partition_count,
)
from shirepulse.functions.conversions import is_percentage, nan_as_null
from shirepulse.functions.times import seconds_between, utc_literal
from shirepulse.operators.models import build_county_mart
from shirepulse.schema import (
    CATEGORIES,
    LOADED_AT,
    NATURAL_KEY,
    PERCENTAGE_COLUMNS,
    VALUE_TYPES,
)
from shirepulse.sources.catalog import Catalog
from shirepulse.storage.scratch import materialize

logger = logging.getLogger(__name__)

STAGING_REQUIRED = [*NATURAL_KEY, "category"]
MART_REQUIRED = ["locationid", "year", "locationname", "stateabbr"]

_KEYS_PER_TASK = 250_000


class CheckResult(NamedTuple):
    """The result of one check."""

    layer: str
    check_name: str
    column_name: str
    violations: int


@dataclass(frozen=True)
class QualityReport:
    """Data quality check results and the number of rows checked."""

    outcomes: tuple[CheckResult, ...] = ()
    rows: int = 0

    @property
    def failures(self) -> list[CheckResult]:
        """The checks with violations."""
        return [result for result in self.outcomes if result.violations]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failures

    def __add__(self, other: Self) -> Self:
        return type(self)(self.outcomes + other.outcomes, self.rows + other.rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with a ``status`` of ``pass`` or ``fail``."""
        rows = [
            (*result, "fail" if result.violations else "pass")
            for result in self.outcomes
        ]
        schema = "layer string, check_name string, column_name string, violations bigint, status string"
        return create_literal_df(spark, rows, schema)


@dataclass(frozen=True)
class FreshnessThresholds:
    """Thresholds for the time since the raw table's last load. The defaults suit a weekly refresh."""

    warn_after: timedelta = timedelta(days=8)
    error_after: timedelta = timedelta(days=15)

    def status(self, age_seconds: Column) -> Column:
        """Classify an age as ``pass``, ``warn`` or ``error``. A null age is an error."""
        return (
            F.when(age_seconds <= self.warn_after.total_seconds(), "pass")
            .when(age_seconds <= self.error_after.total_seconds(), "warn")
            .otherwise("error")
        )


WEEKLY_THRESHOLDS = FreshnessThresholds()


def accepted_values(categories: Sequence[str] = CATEGORIES) -> dict[str, Sequence[str]]:
    """Return the accepted values for each staging column restricted to a fixed set."""
    return {"datavaluetypeid": VALUE_TYPES, "category": categories}


def row_violation_conditions(
    categories: Sequence[str] = CATEGORIES,
) -> dict[str, Column]:
    """Return the row-level staging violation conditions in priority order. A null result counts as a pass."""
    return {
        "null_required": reduce(or_, map(F.isnull, STAGING_REQUIRED)),
        "bad_value_type": ~F.col("datavaluetypeid").isin(*VALUE_TYPES),
        "bad_category": ~F.col("category").isin(*categories),
        "out_of_range": ~is_percentage("data_value"),
    }


def _explode_violations(
    rows: DataFrame, conditions: dict[str, Column], name: str
) -> DataFrame:
    violations = F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
    return rows.filter(reduce(or_, conditions.values())).withColumn(
        name, F.explode(violations)
    )


def find_null_violations(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    return _explode_violations(
        rows, {name: F.isnull(name) for name in required}, "column_name"
    )


def find_consistency_violations(staged: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each row once per cross-column consistency ``rule`` it violates. Missing values pass."""
    value, low, high = map(nan_as_null, PERCENTAGE_COLUMNS)
    category_by_measure = F.map_from_arrays(
        F.lit(catalog.ids), F.lit([measure.category for measure in catalog])
    )
    rules = {
        "inverted_interval": low > high,
        "value_outside_interval": (low <= high) & ~value.between(low, high),
        "value_despite_suppression": value.isNotNull()
        & F.isnotnull("data_value_footnote_symbol"),
        "more_adults_than_residents": F.col("totalpop18plus")
        > F.col("totalpopulation"),
        "category_not_as_in_catalog": F.col("category")
        != category_by_measure[F.col("measureid")],
    }
    return _explode_violations(staged, rules, "rule")


def find_unaccepted_values(
    rows: DataFrame, accepted: dict[str, Sequence[str]]
) -> DataFrame:
    """Return the values outside each column's accepted set, with row counts. Null is not a violation."""
    invalid_values = [
        F.when(~F.col(name).isin(*values), F.col(name)).alias(name)
        for name, values in accepted.items()
    ]
    return (
        rows.select(invalid_values)
        .dropna(how="all")
        .unpivot([], list(accepted), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts. Nulls are treated as equal."""
    return (
        rows.groupBy(*key).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def out_of_range(staged: DataFrame) -> DataFrame:
    """Return the rows whose value is below 0, above 100 or NaN."""
    return staged.filter(~is_percentage("data_value"))


def _check_results_column(violation_counts: dict[tuple[str, str], Column]) -> Column:
    entries = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            count.alias("violations"),
        )
        for (check, column), count in violation_counts.items()
    ]
    return F.array(entries).alias("outcomes")


def _counts_per_key(
    staged: DataFrame, by: Sequence[str], conditions: dict[str, Column]
) -> DataFrame:
    """Count the total ``rows`` and the rows matching each named condition, per group and natural key.

    Keys are almost all unique, so large inputs are repartitioned based on row count before aggregation to limit
    the keys each task holds in memory. If all groups are small, each stays within one partition. Otherwise, a
    two-stage aggregation salted with the source partition ID spreads skewed keys across tasks.
    """
    key = [*by, *NATURAL_KEY]
    flagged = staged.select(
        *key, *(condition.alias(name) for name, condition in conditions.items())
    )
    counts = [
        F.count("*").alias("rows"),
        *(F.count_if(name).alias(name) for name in conditions),
    ]
    total_rows, max_group_rows = (
        staged.groupBy(*by)
        .count()
        .agg(F.zeroifnull(F.sum("count")), F.max("count"))
        .first()
    )
    if (desired_partitions := total_rows // _KEYS_PER_TASK) <= 1:
        return flagged.groupBy(key).agg(*counts)
    num_partitions = get_shuffle_partition_count(
        staged.sparkSession, desired_partitions
    )
    if max_group_rows <= _KEYS_PER_TASK:
        return flagged.repartition(num_partitions, *by).groupBy(key).agg(*counts)
    salted = flagged.withColumn("_origin", F.spark_partition_id()).repartition(
        num_partitions, *key, "_origin"
    )
    partial_counts = salted.groupBy(*key, "_origin").agg(*counts)
    totals = [F.sum(name).alias(name) for name in ("rows", *conditions)]
    return partial_counts.repartition(num_partitions, *key).groupBy(key).agg(*totals)


def compute_staging_check_results(
    staged: DataFrame, categories: Sequence[str] = CATEGORIES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of ``rows`` and the ``outcomes`` of the nine staging checks, overall or per ``by`` group.

    The uniqueness check requires an aggregation, so the other checks share that pass. A row count runs first.
    """
    conditions = {("not_null", name): F.isnull(name) for name in STAGING_REQUIRED}
    for name, values in accepted_values(categories).items():
        conditions["accepted_values", name] = ~F.col(name).isin(*values)
    conditions["value_range", "data_value"] = ~is_percentage("data_value")

    non_key_conditions, violation_counts = {}, {}
    for (check, column), condition in conditions.items():
        if column in NATURAL_KEY:
            count_per_key = F.when(condition, F.col("rows"))
        else:
            non_key_conditions[f"{check}_{column}"] = condition
            count_per_key = F.col(f"{check}_{column}")
        violation_counts[check, column] = F.zeroifnull(F.sum(count_per_key))
    violation_counts["unique", "natural_key"] = F.count_if(F.col("rows") > 1)
    key_counts = _counts_per_key(staged, by, non_key_conditions)
    return key_counts.groupBy(*by).agg(
        _check_results_column(violation_counts),
        F.zeroifnull(F.sum("rows")).alias("rows"),
    )


def _build_report(layer: str, totals: DataFrame) -> QualityReport:
    ((results, row_count),) = totals.collect()
    report = QualityReport(
        tuple(CheckResult(layer, *result) for result in results), row_count
    )
    for result in report.outcomes:
        logger.log(
            logging.WARNING if result.violations else logging.INFO,
            "%s %s(%s): %d violations",
            *result,
        )
    return report


def check_staging(
    staged: DataFrame, categories: Sequence[str] = CATEGORIES
) -> QualityReport:
    """Run the nine staging checks: required columns, accepted values, value range and key uniqueness."""
    return _build_report("staging", compute_staging_check_results(staged, categories))


def check_mart(mart: DataFrame) -> QualityReport:
    """Run not-null checks on the mart's four required columns."""
    violation_counts = {
        ("not_null", name): F.count_if(F.isnull(name)) for name in MART_REQUIRED
    }
    return _build_report(
        "mart", mart.agg(_check_results_column(violation_counts), F.count("*"))
    )


def check_layers(staged: DataFrame, catalog: Catalog) -> QualityReport:
    """Run all 13 checks on the staged rows and the mart derived from them, without persisting anything."""
    return check_staging(staged, catalog.categories) + check_mart(
        build_county_mart(staged, catalog)
    )


def freshness(
    raw: DataFrame,
    *as_of: datetime,
    thresholds: FreshnessThresholds = WEEKLY_THRESHOLDS,
) -> DataFrame:
    """Return the age and freshness status of the latest load at each ``as_of`` time, defaulting to now."""
    as_of_times = F.array(*map(utc_literal, as_of or [None]))
    return (
        raw.agg(F.max(LOADED_AT).alias("newest_loaded_at"))
        .select(F.explode(as_of_times).alias("as_of"), "newest_loaded_at")
        .withColumn(
            "age_seconds", seconds_between(F.col("newest_loaded_at"), F.col("as_of"))
        )
        .withColumn("status", thresholds.status(F.col("age_seconds")))
    )


def split_valid_invalid_rows(
    staged: DataFrame, categories: Sequence[str] = CATEGORIES
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into those that pass all staging checks and those rejected with a ``reason``.

    The input must include load timestamps. Invalid rows are labelled with their first violation. The rest are
    deduplicated by natural key, keeping the latest row and breaking ties by largest value. Other duplicates
    are marked ``superseded``. Deduplication uses an aggregation rather than a window to handle heavily skewed
    keys. Only invalid and duplicate rows are materialized, with a stable ID to distinguish exact duplicates.
    """
    first_violation = F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in row_violation_conditions(categories).items()
        )
    )
    duplicate_keys = materialize(
        find_duplicate_keys(staged.filter(first_violation.isNull()), NATURAL_KEY)
    )
    rows = staged.join(duplicate_keys, NATURAL_KEY, "left").select(
        *staged.columns, "row_count", first_violation.alias("fault")
    )
    is_flagged = F.isnotnull("fault") | F.isnotnull("row_count")
    flagged = materialize(
        rows.filter(is_flagged).withColumn("row_id", F.monotonically_increasing_id())
    )
    latest_row_ids = (
        flagged.filter("fault IS NULL")
        .groupBy(NATURAL_KEY)
        .agg(
            F.max(F.struct(LOADED_AT, "data_value", "row_id"))["row_id"].alias("keeper")
        )
    )
    reason = F.coalesce(
        "fault", F.when(F.col("row_id") != F.col("keeper"), "superseded")
    )
    classified = join_aggregate(flagged, latest_row_ids, NATURAL_KEY, "left").select(
        *staged.columns, reason.alias("reason")
    )
    valid_rows = (
        rows.filter(~is_flagged)
        .select(staged.columns)
        .union(classified.filter("reason IS NULL").drop("reason"))
    )
    return valid_rows, classified.filter("reason IS NOT NULL")
