"""Predict a measure from county risk factors using linear regression, cross-validated on held-out states."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.operators.estimates import assemble_vectors
from shirepulse.operators.ordering import with_global_row_number
from shirepulse.storage.scratch import checkpoint

DIABETES_RISK_FACTORS = ("OBESITY", "LPA", "CSMOKING", "BINGE", "ACCESS2")
MIN_TRAINING_COUNTIES = 10


def _compute_gram_matrices(
    counties_df: DataFrame, dimensions: int
) -> dict[int, np.ndarray]:
    """Compute each fold's Gram matrix of ``(1, *vector)``, the sufficient statistics for least squares."""
    terms = [F.lit(1.0), *(F.col("vector")[i] for i in range(dimensions))]
    product_sums = F.array(
        [F.sum(left * right) for left, right in combinations_with_replacement(terms, 2)]
    )
    upper_indices = np.triu_indices(len(terms))
    matrices = {}
    for fold_no, values in sorted(
        counties_df.groupBy("fold_no").agg(product_sums).collect()
    ):
        matrix = matrices[fold_no] = np.empty((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
    return matrices


def _solve_least_squares(gram: np.ndarray) -> list[float]:
    """Return the intercept and slopes that predict the last variable. Zero-variance directions get zero weight."""
    mean = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
    nonzero = eigenvalues > 1e-9
    slopes = eigenvectors[:, nonzero] @ (
        eigenvectors[:, nonzero].T @ covariance[:-1, -1] / eigenvalues[nonzero]
    )
    return [mean[-1] - slopes @ mean[:-1], *slopes]


def cross_validate_by_state(
    clean_df: DataFrame,
    target: str = "DIABETES",
    predictors: Sequence[str] = DIABETES_RISK_FACTORS,
    num_folds: int = 5,
) -> DataFrame:
    """Predict the target for each county that has the target and all predictors in one year's clean estimates.

    States are assigned to folds round-robin in code point order. Each county is predicted from the other folds only,
    so its residual is an out-of-sample error. All folds are fitted in a single pass over the counties.
    """
    measures = [*predictors, target]
    vectors_df = assemble_vectors(
        clean_df.filter(F.col("measureid").isin(measures)),
        ["locationid", "stateabbr"],
        measures,
    )
    complete_df = checkpoint(vectors_df.filter(F.forall("vector", F.isnotnull)))
    states_df = with_global_row_number(
        complete_df.select("stateabbr").distinct(), ["stateabbr"], "state_no"
    )
    state_folds_df = states_df.select(
        "stateabbr", ((F.col("state_no") - 1) % num_folds).cast("int").alias("fold_no")
    )
    counties_df = complete_df.join(state_folds_df, "stateabbr", "left")

    gram_by_fold = _compute_gram_matrices(counties_df, len(measures))
    fold_coefficients = []
    for fold_no, test_gram in gram_by_fold.items():
        train_gram = sum(
            (gram for fold, gram in gram_by_fold.items() if fold != fold_no),
            np.zeros_like(test_gram),
        )
        if train_gram[0, 0] >= MIN_TRAINING_COUNTIES:
            fold_coefficients.append((fold_no, _solve_least_squares(train_gram)))
    coefficients_df = create_literal_df(
        clean_df.sparkSession, fold_coefficients, "fold_no int, fit array<double>"
    )

    coefficients = F.col("fit")
    vector = F.col("vector")
    prediction = coefficients[0] + sum(
        coefficients[i + 1] * vector[i] for i in range(len(predictors))
    )
    return (
        counties_df.join(F.broadcast(coefficients_df), "fold_no", "left")
        .select(
            "locationid",
            "stateabbr",
            "fold_no",
            vector[len(predictors)].alias("actual_pct"),
            F.when(prediction < 0, 0.0)
            .when(prediction > 100, 100.0)
            .otherwise(prediction)
            .alias("predicted_pct"),
        )
        .withColumn("residual", F.col("actual_pct") - F.col("predicted_pct"))
    )


def compute_validation_errors(predictions_df: DataFrame) -> DataFrame:
    """Return the county count, RMSE and bias (mean residual) for each fold."""
    residual = F.col("residual")
    return predictions_df.groupBy("fold_no").agg(
        F.count("*").alias("counties"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.avg(residual).alias("bias"),
    )
