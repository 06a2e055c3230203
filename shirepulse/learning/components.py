"""Principal component analysis (PCA): reduce the measures to a few uncorrelated scores that explain most variance."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.learning.profiles import Profiles, compute_mean_and_covariance


@dataclass(frozen=True)
class Components:
    """PCA ``scores`` per county, and ``loadings`` by component and measure with explained variance ratios."""

    scores: DataFrame
    loadings: DataFrame


def _normalise_sign(eigenvector: np.ndarray) -> np.ndarray:
    """Resolve an eigenvector's sign ambiguity by making its first largest-magnitude entry positive."""
    magnitudes = np.abs(eigenvector)
    return eigenvector * np.sign(
        eigenvector[np.argmax(magnitudes > magnitudes.max() - 1e-9)]
    )


def _dot_product(weights: np.ndarray) -> Column:
    # Unroll the sum so Spark can use codegen; a higher-order function over the array would be interpreted.
    return sum(
        (F.col("vector")[i] * float(weight) for i, weight in enumerate(weights)),
        F.lit(0.0),
    )


def compute_principal_components(profiles: Profiles, k: int = 3) -> Components:
    """Score each county on the top ``k`` components, ``pc1`` onwards. Components beyond the measure count are 0.

    Spark aggregates the covariance matrix (one row and column per measure). Only its eigendecomposition runs on
    the driver.
    """
    _, covariance = compute_mean_and_covariance(profiles.rows, len(profiles.measures))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variance_ratios = eigenvalues[::-1].clip(0) / (eigenvalues.sum() or 1)
    components = [
        _normalise_sign(eigenvector) for eigenvector in eigenvectors.T[::-1][:k]
    ]
    loadings = [
        (i + 1, measureid, float(weight), float(variance_ratios[i]))
        for i, component in enumerate(components)
        for measureid, weight in zip(profiles.measures, component, strict=True)
    ]
    components += [np.empty(0)] * (k - len(components))
    scores = [
        _dot_product(component).alias(f"pc{i}")
        for i, component in enumerate(components, 1)
    ]
    schema = "component_no int, measureid string, loading double, variance_share double"
    return Components(
        profiles.rows.select("locationid", "measures_used", *scores),
        create_literal_df(profiles.rows.sparkSession, loadings, schema),
    )
