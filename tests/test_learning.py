"""Tests for nearest-neighbor search and ML models against brute-force results and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.learning import imputation, regression
from shirepulse.learning.clusters import cluster_counties, run_kmeans
from shirepulse.learning.components import compute_principal_components
from shirepulse.learning.profiles import build_county_profiles
from shirepulse.operators.nearest import find_nearest_neighbors
from shirepulse.queries import inputs, learning
from tests.compare import assert_same_rows
from tests.rows import settings

CLEAN_SCHEMA = (
    "locationid string, year int, measureid string, stateabbr string, data_value double"
)


def load_wide_values(spark, data_dir: str) -> pd.DataFrame:
    clean_pdf = inputs.read_clean_estimates(spark, data_dir, 2023).toPandas()
    return clean_pdf.pivot(index="locationid", columns="measureid", values="data_value")


def standardize(values: pd.DataFrame) -> pd.DataFrame:
    return (
        (values - values.mean()) / values.std(ddof=0).where(values.nunique() > 1)
    ).fillna(0)


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def make_clean_df(spark, values_by_measure: dict[str, list[float]]):
    rows = [
        (str(n), 2023, measureid, f"S{n % 5}", float(value))
        for measureid, values in values_by_measure.items()
        for n, value in enumerate(values)
    ]
    return create_literal_df(spark, rows, CLEAN_SCHEMA)


def assert_exact_peers(actual_pdf: pd.DataFrame, points: pd.DataFrame, k: int) -> None:
    assert set(actual_pdf["locationid"]) == set(points.index)
    for county, neighbors in actual_pdf.sort_values("rank_no").groupby("locationid"):
        distances = np.sqrt(
            ((points.drop(county) - points.loc[county]) ** 2).sum(axis=1)
        )
        assert list(neighbors["rank_no"]) == list(range(1, min(k, len(distances)) + 1))
        assert neighbors["peer_id"].is_unique
        np.testing.assert_allclose(
            neighbors["distance"], distances[neighbors["peer_id"]], atol=1e-12
        )
        np.testing.assert_allclose(
            neighbors["distance"], distances.nsmallest(k), atol=1e-12
        )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_similar_counties_match_brute_force_search(spark, filled_dir):
    points = load_wide_values(spark, filled_dir)[
        ["DIABETES", "OBESITY", "DEPRESSION", "CSMOKING", "LPA"]
    ].dropna()
    assert_exact_peers(
        learning.similar_counties(spark, filled_dir).toPandas(), points, 10
    )


@pytest.mark.parametrize("count", [3, 600])
def test_nearest_neighbors_are_exact_across_cells_with_duplicates_ties_and_outliers(
    spark, count
):
    rng = np.random.default_rng(4)
    values = rng.normal(20, 2, (count, 3)).round(1)
    values[: count // 3] = values[0]
    values[count // 3 : count // 2, 0] = 30
    values[-2:] = [[0, 99, 0], [99, 99, 99]]
    points = pd.DataFrame(values, index=[str(n) for n in range(count)])
    vectors_df = create_literal_df(
        spark,
        zip(points.index, values.tolist(), strict=True),
        "locationid string, vector array<double>",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        assert_exact_peers(
            find_nearest_neighbors(vectors_df, 3, peers=5, cell_points=16).toPandas(),
            points,
            5,
        )


def test_clusters_are_compact_and_converged(spark, filled_dir):
    values = load_wide_values(spark, filled_dir)
    actual = (
        learning.county_clusters(spark, filled_dir)
        .toPandas()
        .set_index("locationid")
        .sort_index()
    )
    profiles = standardize(values)
    centroids = profiles.groupby(actual["cluster_id"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert actual["measures_used"].equals(values.count(axis=1))
    np.testing.assert_allclose(
        actual["distance"],
        distances[np.arange(len(actual)), actual["cluster_id"]],
        atol=1e-9,
    )
    assert (actual["distance"] <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (actual["distance"] ** 2).sum() <= 0.65 * (profiles.to_numpy() ** 2).sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    clusters = cluster_counties(
        build_county_profiles(
            make_clean_df(spark, {"A": [0.1, 0.1, 0.1, 0.7, 0.7, 0.9] * 3})
        )
    )
    assert_same_rows(
        clusters.members.groupBy("cluster_id").count().select("count"), zip([9, 6, 3])
    )
    assert_same_rows(clusters.members.select("distance"), [(0.0,)] * 18)
    assert clusters.means.count() == 3


def test_empty_clusters_are_reinitialized(spark):
    profiles = build_county_profiles(
        make_clean_df(spark, {"A": [1, 2, 30, 31, 60, 61]})
    )
    _, centroids = run_kmeans(profiles.rows, np.array([[0.0], [99.0]]), 3)
    np.testing.assert_allclose(
        np.sort(centroids.ravel()) * np.std([1, 2, 30, 31, 60, 61]) + 185 / 6,
        [1.5, 30.5, 60.5],
    )


def test_pca_matches_numpy_svd(spark, filled_dir):
    profiles = standardize(load_wide_values(spark, filled_dir))
    loadings = np.linalg.svd(profiles, full_matrices=False).Vh[:3]
    loadings *= np.sign(
        [component[np.abs(component).argmax()] for component in loadings]
    )[:, None]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = (
            learning.profile_components(spark, filled_dir)
            .toPandas()
            .set_index("locationid")
            .sort_index()
        )
    np.testing.assert_allclose(
        actual[["pc1", "pc2", "pc3"]], profiles @ loadings.T, atol=1e-8
    )


def test_pca_of_two_measures_returns_two_components_with_positive_first_loading(spark):
    components = compute_principal_components(
        build_county_profiles(
            make_clean_df(spark, {"A": [1, 2, 3, 4], "B": [4, 2, 3, 1]})
        )
    )
    weight = 0.5**0.5
    assert_same_rows(
        components.loadings,
        [
            (1, "A", weight, 0.9),
            (1, "B", -weight, 0.9),
            (2, "A", weight, 0.1),
            (2, "B", weight, 0.1),
        ],
    )
    assert_same_rows(components.scores.select("pc3"), [(0.0,)] * 4)


def test_regression_matches_out_of_fold_least_squares(spark, sample_dir):
    values = load_wide_values(spark, sample_dir)[
        ["DIABETES", *regression.DIABETES_RISK_FACTORS]
    ].dropna()
    predictions_df = learning.diabetes_regression(spark, sample_dir)
    actual = predictions_df.toPandas().set_index("locationid").sort_index()
    assert list(actual["fold_no"]) == list(
        (actual["stateabbr"].rank(method="dense") - 1) % 5
    )
    design_matrix = values.assign(DIABETES=1.0)
    target = values["DIABETES"]
    expected_errors = []
    for fold_no, holdout in actual.groupby("fold_no"):
        coefficients = np.linalg.lstsq(
            design_matrix.drop(holdout.index), target.drop(holdout.index)
        )[0]
        residuals = target[holdout.index] - (
            design_matrix.loc[holdout.index] @ coefficients
        ).clip(0, 100)
        np.testing.assert_allclose(holdout["residual"], residuals, atol=1e-8)
        expected_errors.append(
            (fold_no, len(holdout), rms(residuals), float(residuals.mean()))
        )
    assert_same_rows(
        regression.compute_validation_errors(predictions_df), expected_errors
    )


@pytest.mark.parametrize(("counties", "predicted"), [(11, 0), (12, 6), (13, 13)])
def test_regression_requires_ten_training_counties_and_handles_degenerate_features(
    spark, counties, predicted
):
    x_values = list(range(counties))
    clean_df = make_clean_df(
        spark,
        {
            "Y": [2 * n + 1 for n in x_values],
            "X": x_values,
            "COPY": x_values,
            "FLAT": [7.7] * counties,
        },
    )
    actual_df = regression.cross_validate_by_state(clean_df, "Y", ["X", "COPY", "FLAT"])
    assert_same_rows(
        actual_df.select("residual"),
        [(0.0,)] * predicted + [(None,)] * (counties - predicted),
    )


def test_imputation_covers_holdout_and_missing_cells(spark, filled_dir, catalog):
    expected = [
        (
            county,
            measureid,
            *(("missing", None) if np.isnan(value) else ("holdout", value)),
        )
        for (county, measureid), value in load_wide_values(spark, filled_dir)
        .stack(future_stack=True)
        .items()
        if np.isnan(value)
        or (sum(map(ord, county)) + catalog.ids.index(measureid) + 1) % 10 == 0
    ]
    actual_df = learning.impute_suppressed(spark, filled_dir)
    assert_same_rows(
        actual_df.where("predicted_pct BETWEEN 0 AND 100").drop("predicted_pct"),
        expected,
    )


def test_imputation_beats_mean_baseline_without_holdout_leakage(
    spark, sample_dir, catalog
):
    clean_df = inputs.materialize_estimates(spark, sample_dir, year=2023)
    imputed_df = imputation.impute(clean_df, catalog)
    joined_df = clean_df.join(imputed_df, ["locationid", "measureid"], "left")
    cells = joined_df.toPandas()
    holdout = cells[cells["kind"].notna()]
    training_means = (
        cells[cells["kind"].isna()].groupby("measureid")["data_value"].mean()
    )
    rmse = rms(holdout["predicted_pct"] - holdout["data_value"])
    assert rmse <= 0.75 * rms(
        holdout["measureid"].map(training_means) - holdout["data_value"]
    )
    assert imputation.compute_holdout_rmse(imputed_df).where(
        "measureid IS NULL"
    ).first().rmse == pytest.approx(rmse)

    altered_df = joined_df.withColumn(
        "data_value", F.expr("if(kind IS NULL, data_value, 99)")
    ).select(clean_df.columns)
    assert_same_rows(
        imputation.impute(altered_df, catalog).drop("actual_pct"),
        imputed_df.drop("actual_pct"),
    )


def test_measure_without_training_values_is_not_imputed(spark, catalog):
    # The code point of "0" is 48 and COGNITION is the mart's second measure, so that cell is held out.
    actual_df = imputation.impute(
        make_clean_df(spark, {"COGNITION": [5], "DIABETES": [1, 2], "COPD": [3]}),
        catalog,
    )
    assert_same_rows(
        actual_df,
        [
            ("0", "COGNITION", "holdout", 5.0, None),
            ("1", "COGNITION", "missing", None, None),
            ("1", "COPD", "missing", None, 3.0),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.similar_counties,
        learning.county_clusters,
        learning.profile_components,
        learning.diabetes_regression,
        learning.impute_suppressed,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
