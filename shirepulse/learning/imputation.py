"""Impute suppressed and missing estimates from the same county's other measures.

The measures are modelled as jointly normal, with a few latent factors plus independent noise per measure. A missing
value is imputed with its conditional expectation given the county's observed values.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.learning.profiles import compute_mean_and_covariance
from shirepulse.operators.estimates import assemble_vectors, collect_measure_ids
from shirepulse.sources.catalog import Catalog
from shirepulse.storage.scratch import checkpoint

_FIT_STEPS = 50

# Lower bound on noise as a fraction of a measure's variance, so that no measure gets excessive weight.
_MIN_NOISE_VARIANCE = 0.02


@dataclass(frozen=True)
class FactorModel:
    """Models measures as ``mean + scale * (loadings @ factors + noise)``; ``noise`` holds the noise variances."""

    mean: np.ndarray
    scale: np.ndarray
    loadings: np.ndarray
    noise: np.ndarray

    @classmethod
    def fit(
        cls, mean: np.ndarray, covariance: np.ndarray, num_factors: int | None = None
    ) -> Self:
        """Fit the model by iterated principal axis factoring, which needs only the covariance matrix.

        ``num_factors`` defaults to the number of correlation matrix eigenvalues above 1 (Kaiser criterion).
        """
        scale = np.sqrt(covariance.diagonal())
        divisor = np.where(scale > 1e-9, scale, np.inf)
        correlation = (covariance / np.outer(divisor, divisor)).clip(-1, 1)
        num_factors = num_factors or max(
            1, np.count_nonzero(np.linalg.eigvalsh(correlation) > 1)
        )
        noise = np.full(len(mean), 0.5)
        for _ in range(_FIT_STEPS):
            eigenvalues, eigenvectors = np.linalg.eigh(correlation - np.diag(noise))
            loadings = eigenvectors[:, -num_factors:] * np.sqrt(
                eigenvalues[-num_factors:].clip(0)
            )
            noise = (1 - (loadings**2).sum(axis=1)).clip(_MIN_NOISE_VARIANCE)
        return cls(mean, scale, loadings, noise)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the expected value of every cell in a county-by-measure matrix, where NaN marks missing values."""
        observed = ~np.isnan(values) & (self.scale > 0)
        z_scores = np.divide(
            values - self.mean, self.scale, out=np.zeros_like(values), where=observed
        )
        weights = observed / self.noise
        precision = np.einsum(
            "cm,mi,mj->cij", weights, self.loadings, self.loadings, optimize=True
        )
        projected_scores = (weights * z_scores) @ self.loadings
        factor_scores = np.linalg.solve(
            precision + np.eye(precision.shape[1]), projected_scores[..., None]
        )[..., 0]
        return (self.mean + self.scale * (factor_scores @ self.loadings.T)).clip(0, 100)


def _code_point_sum(column: str) -> Column:
    characters = F.regexp_extract_all(column, F.lit("(?s)."), 0)
    return F.aggregate(
        characters,
        F.lit(0).cast("bigint"),
        lambda acc, character: acc + F.ascii(character),
    )


def impute(
    clean_df: DataFrame,
    catalog: Catalog,
    num_factors: int | None = None,
    holdout_every: int = 10,
) -> DataFrame:
    """Predict one year's missing county values (``missing``) and a held-out sample of observed ones (``holdout``).

    An observed value is held out if the code points of its county id plus the measure's position in the mart sum to
    a multiple of ``holdout_every``. Held-out values are used only for ``actual_pct``. Predictions go in a
    separate column and never overwrite a published value.
    """
    measures = collect_measure_ids(clean_df)
    mart_positions = F.lit(
        [catalog.ids.index(measureid) + 1 for measureid in measures]
    ).cast("array<int>")
    masked_vector = F.zip_with(
        "actual",
        mart_positions,
        lambda value, pos: F.when((F.col("id_sum") + pos) % holdout_every != 0, value),
    )
    counties_df = checkpoint(
        assemble_vectors(clean_df, ["locationid"], measures)
        .select(
            "locationid",
            F.col("vector").alias("actual"),
            _code_point_sum("locationid").alias("id_sum"),
        )
        .select("locationid", "actual", masked_vector.alias("vector"))
    )
    model = FactorModel.fit(
        *compute_mean_and_covariance(counties_df, len(measures)), num_factors
    )

    @F.pandas_udf("array<double>")
    def predict(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.predict(np.stack(vectors))))

    actual, predicted = (
        F.col(name)[F.col("position")] for name in ("actual", "predicted")
    )
    return (
        counties_df.withColumn("predicted", predict("vector"))
        .select("*", F.posexplode("vector").alias("position", "seen"))
        .where("seen IS NULL")
        .select(
            "locationid",
            F.lit(measures).cast("array<string>")[F.col("position")].alias("measureid"),
            F.when(actual.isNull(), "missing").otherwise("holdout").alias("kind"),
            actual.alias("actual_pct"),
            F.when(~F.isnan(predicted), predicted).alias("predicted_pct"),
        )
    )


def compute_holdout_rmse(predictions_df: DataFrame) -> DataFrame:
    """Return the holdout RMSE per measure, plus an overall row with a null ``measureid``."""
    error = F.col("predicted_pct") - F.col("actual_pct")
    holdout_df = predictions_df.where("kind = 'holdout'")
    return holdout_df.rollup("measureid").agg(
        F.count(error).alias("cells"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
