"""Similarity search, clustering, PCA, regression and imputation on one year of clean estimates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shirepulse.learning import imputation, regression
from shirepulse.learning.clusters import cluster_counties
from shirepulse.learning.components import compute_principal_components
from shirepulse.learning.profiles import build_county_profiles
from shirepulse.operators import nearest
from shirepulse.queries import inputs
from shirepulse.queries.inputs import DEFAULT_YEAR

logger = logging.getLogger(__name__)


def _store_model(model: DataFrame, name: str, target: str | None) -> None:
    table = inputs.new_table(model.sparkSession, name, target)
    table.replace(model)
    logger.info(
        "Stored %s in %s",
        name,
        table.root if target else "scratch space; name a target to keep them",
    )


def similar_counties(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the ten most similar counties for each county, based on the headline measures."""
    return nearest.find_similar_counties(
        inputs.read_clean_estimates(spark, data_dir, year)
    )


def county_clusters(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Group counties into six clusters by health profile, write the cluster means and return the assignments."""
    clusters = cluster_counties(
        build_county_profiles(inputs.materialize_estimates(spark, data_dir, year=year))
    )
    _store_model(clusters.means, "cluster_means", target)
    return clusters.members


def profile_components(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Score each county on three principal components, and write the loadings and explained variance ratios."""
    components = compute_principal_components(
        build_county_profiles(inputs.materialize_estimates(spark, data_dir, year=year))
    )
    _store_model(components.loadings, "components", target)
    return components.scores


def diabetes_regression(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compare diabetes prevalence with predictions from risk factors, and log each fold's validation RMSE."""
    predictions = regression.cross_validate_by_state(
        inputs.read_clean_estimates(spark, data_dir, year)
    )
    for fold in sorted(regression.compute_validation_errors(predictions).collect()):
        logger.info(
            "Fold %s: root mean squared error %s on %s counties",
            fold.fold_no,
            fold.rmse,
            fold.counties,
        )
    return predictions


def impute_suppressed(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Impute missing and held-out estimates, write them to a separate table and log the holdout RMSE."""
    imputed = imputation.impute(
        inputs.materialize_estimates(spark, data_dir, year=year),
        inputs.catalog(spark, data_dir),
    )
    predictions = inputs.stored(
        imputed, inputs.new_table(spark, "predicted_estimates", target)
    )
    for metrics in imputation.compute_holdout_rmse(predictions).collect():
        scope = metrics.measureid or "All measures"
        logger.info(
            "%s: root mean squared error %s on %s hidden cells",
            scope,
            metrics.rmse,
            metrics.cells,
        )
    return predictions
