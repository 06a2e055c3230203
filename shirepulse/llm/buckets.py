"""Read and write Parquet datasets bucketed by a join key, so large values can be joined without a shuffle."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shirepulse.storage.scratch import releasing_shuffles


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new dataset. Input already partitioned by ``key`` into ``num_buckets`` yields one file per bucket."""
    spark = df.sparkSession
    table = f"buckets_{uuid.uuid4().hex}"
    with releasing_shuffles(spark):
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table, "parquet", path=path, compression="zstd"
        )
    spark.sql(f"DROP TABLE {table}")


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed dataset via a temporary external table, as Spark gets bucket metadata only from its catalog."""
    table = f"buckets_{uuid.uuid4().hex}"
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = f"USING parquet CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
    spark.sql(f"CREATE TABLE {table} ({schema}) {storage_clause}")
    df = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return df
