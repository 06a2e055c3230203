"""The standard corpus tables: ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def held_out(num_folds: int = 5) -> Column:
    """Flag documents in the held-out set, which is excluded from all training and used to measure accuracy."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    ).alias("held_out")
