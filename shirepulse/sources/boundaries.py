"""County boundaries from GeoJSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Polygon and MultiPolygon coordinates have different nesting depths, so geometry is kept as a raw JSON string.
_FEATURE_COLLECTION_SCHEMA = "features array<struct<id: string, properties: map<string, string>, geometry: string>>"


def read_feature_collection(
    spark: SparkSession, path: str, name_property: str = "NAME"
) -> DataFrame:
    """Read a FeatureCollection file, or a folder of them, as ``feature_id``, ``feature_name``, ``geometry_json``.

    Each file is read by a single task, so split a large map into many files, such as one per state.
    """
    collections = spark.read.schema(_FEATURE_COLLECTION_SCHEMA).json(
        str(path), multiLine=True, mode="FAILFAST"
    )
    return collections.select(F.inline("features")).select(
        F.col("id").alias("feature_id"),
        F.col("properties")[name_property].alias("feature_name"),
        F.col("geometry").alias("geometry_json"),
    )
