"""Scalability and data skew tests that inspect query plans and partition sizes on small datasets."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate, create_literal_df
from shirepulse.operators import comparisons, dashboard, models, quality
from shirepulse.operators.audit import get_latest_valid_snapshots
from shirepulse.operators.distribution import (
    interpolated_percentile,
    cumulative_distribution,
)
from shirepulse.operators.nearest import find_nearest_neighbors
from shirepulse.operators.ordering import with_global_row_number
from shirepulse.operators.snapshots import get_committed_snapshots
from shirepulse.queries import inputs
from shirepulse.queries.dashboard import (
    TOP_COUNTIES_ALL_SLICES_SQL,
    top_counties_all_slices,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import LARGE_DATA_CONF, archive, manifest, settings


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )


def test_measure_slice_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            dashboard.get_measure_slice(
                inputs.staged(spark, sample_dir), 2023, "DIABETES"
            )
        )
    for predicate in [
        "EqualTo(measureid,DIABETES)",
        "EqualTo(datavaluetypeid,AgeAdjPrv)",
        "Not(EqualTo(stateabbr,US))",
    ]:
        assert predicate in plan
    assert "footnote" not in plan


def test_serving_tables_match_staging_and_prune_partitions_by_year(
    spark, odd_dir, tmp_path
):
    staged_df = inputs.staged(spark, odd_dir)
    serving_df, counties_df = dashboard.write_serving_tables(staged_df, str(tmp_path))
    slice_df = dashboard.get_measure_slice(serving_df, 2023, "DIABETES", counties_df)
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ = 2023", get_executed_plan(slice_df)
    )
    assert_same_rows(slice_df, dashboard.get_measure_slice(staged_df, 2023, "DIABETES"))
    top_counties_df = dashboard.get_top_counties(
        serving_df, 2023, "DIABETES", counties=counties_df
    )
    assert_same_rows(
        top_counties_df, dashboard.get_top_counties(staged_df, 2023, "DIABETES")
    )


def test_mart_pivot_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, catalog):
    staged_df = inputs.staged(spark, sample_dir)
    assert (
        get_executed_plan(models.pivot_measures(staged_df, catalog)).count("Exchange")
        == 1
    )
    assert not re.search(
        "Python|Arrow|SortAggregate|NestedLoop|Cartesian",
        get_executed_plan(models.build_county_mart(staged_df, catalog)),
    )


def test_nearest_neighbor_search_uses_only_equi_joins(spark):
    vectors_df = spark.range(40).selectExpr(
        "string(id) AS locationid", "array(double(id)) AS vector"
    )
    assert not re.search(
        "NestedLoop|Cartesian",
        get_executed_plan(
            find_nearest_neighbors(vectors_df, 1, peers=2, cell_points=16)
        ),
    )


def test_unused_clean_estimate_columns_are_pruned(spark, sample_dir):
    plan = get_executed_plan(
        inputs.read_clean_estimates(spark, sample_dir).select(
            "locationid", "data_value"
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "confidence_limit" not in plan


def test_join_aggregate_splits_skewed_key_when_broadcast_is_disabled(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        counts_df = skewed.groupBy("key").count()
        assert largest_task_share(skewed.join(counts_df, "key")) > 1 / 3
        assert largest_task_share(join_aggregate(skewed, counts_df, ["key"])) < 0.1


def test_staging_checks_scale_partitions_with_key_count(spark, odd_dir, monkeypatch):
    staged_df = inputs.staged(spark, odd_dir)
    staged_df = staged_df.union(staged_df.where("measureid = 'DIABETES'"))
    expected = quality.check_staging(staged_df)
    monkeypatch.setattr(quality, "_KEYS_PER_TASK", staged_df.count() // 40)
    shuffles = re.findall(
        r"hashpartitioning\(.*, (\d+)\), (\w+)",
        get_executed_plan(quality.compute_staging_check_results(staged_df)),
    )
    assert {
        (int(num_partitions) >= 40, origin) for num_partitions, origin in shuffles
    } == {(True, "REPARTITION_BY_NUM")}
    assert quality.check_staging(staged_df) == expected


def test_staging_checks_of_many_small_groups_shuffle_once(
    spark, sample_dir, monkeypatch
):
    staged_df = inputs.staged(spark, sample_dir)
    expected_df = quality.compute_staging_check_results(staged_df, by=["locationname"])
    monkeypatch.setattr(quality, "_KEYS_PER_TASK", staged_df.count() // 10)
    actual_df = quality.compute_staging_check_results(staged_df, by=["locationname"])
    assert (
        get_executed_plan(actual_df).count("Exchange"),
        get_executed_plan(actual_df).count("REPARTITION_BY_NUM"),
    ) == (1, 1)
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_global_row_number_spreads_ties_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = with_global_row_number(skewed, ["key"], "position")
    assert largest_task_share(numbered_df) < 0.25
    sorted_pdf = numbered_df.toPandas().sort_values("position")
    assert sorted_pdf["key"].is_monotonic_increasing
    assert list(sorted_pdf["position"]) == list(range(1, 90_001))


def test_percentiles_are_exact_across_magnitudes_and_signs(spark):
    rng = random.Random(6)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(500)]
    values += [0.0, -0.0] * 150 + [rng.uniform(20, 20.5) for _ in range(500)]
    df = create_literal_df(
        spark, (("all", value) for value in values), "name string, data_value double"
    )
    quantiles = [0, 0.05, 0.3, 0.5, 0.77, 0.95, 1]
    actual_df = cumulative_distribution(df, ["name"]).agg(
        *map(interpolated_percentile, quantiles)
    )
    assert_same_rows(actual_df, [np.quantile(values, quantiles).tolist()])


def test_correlations_are_numerically_stable_across_batches(spark, catalog):
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1e-5, 300) + 90
    y = x + rng.normal(0, 1e-5, 300)
    rows = [
        (str(n), 2023, name, float(v))
        for name, values in [("COPD", x), ("LPA", y)]
        for n, v in enumerate(values)
    ]
    clean_df = create_literal_df(
        spark, rows, "locationid string, year int, measureid string, data_value double"
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = comparisons.compute_measure_correlations(clean_df, catalog).first()
    assert actual.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_top_counties_match_sql_above_broadcast_threshold(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(dashboard, "_MAX_BROADCAST_IDS", 0)
    assert_matches_sql(
        top_counties_all_slices(spark, odd_dir), TOP_COUNTIES_ALL_SLICES_SQL, odd_dir
    )


def test_latest_valid_snapshots_skip_any_number_of_corrupt_snapshots(spark):
    valid_days = {"unlucky": [1, 2, 3, 9], "lucky": [1, 8, 9], "hopeless": []}
    files = [
        manifest(
            dataset_id, 1, 0 if day in days else 5, [], stamp=f"2025030{day}T000000Z"
        )
        for dataset_id, days in valid_days.items()
        for day in range(1, 10)
    ]
    area = archive(spark, *files)
    actual_df = get_latest_valid_snapshots(
        area, get_committed_snapshots(area), 2
    ).selectExpr("dataset_id", "int(substr(stamp, 8, 1))")
    assert_same_rows(
        actual_df, [("unlucky", 3), ("unlucky", 9), ("lucky", 8), ("lucky", 9)]
    )
