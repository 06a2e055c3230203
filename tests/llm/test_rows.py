"""Test row replication, including skewed input where one duplicated row dominates the corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.llm.mixing import MixtureConfig, mix_corpus
from shirepulse.llm.rows import repeat_rows


def test_copy_numbers_are_contiguous_across_chunks(spark):
    copy_counts = [(str(copies), copies) for copies in (None, -1, 0, 1, 3, 4, 5, 8, 9)]
    repeated_df = repeat_rows(
        create_literal_df(spark, copy_counts, "row_key string, copies bigint"),
        run_rows=4,
    )
    expected = [
        (key, index + 1) for key, copies in copy_counts for index in range(copies or 0)
    ]
    assert sorted(map(tuple, repeated_df.collect())) == expected


@pytest.mark.parametrize("copies", [0, 1, 9])
def test_accepts_literal_copy_count(spark, copies):
    df = spark.range(3).select(
        F.col("id").alias("row_key"), F.lit(copies).alias("copies")
    )
    expected = [(key, index + 1) for key in range(3) for index in range(copies)]
    assert sorted(map(tuple, repeat_rows(df, run_rows=4).collect())) == expected


def test_mixing_spreads_skewed_key_across_partitions_without_losing_rows(spark):
    doc_id_col = F.when(F.col("id") < 100, F.col("id")).alias("doc_id")
    docs_df = spark.range(60_100).select(
        doc_id_col, F.lit("two words").alias("text"), F.lit("web").alias("source")
    )
    mixed_df = mix_corpus(docs_df, MixtureConfig(budget=2, max_epochs=2))
    rows_per_doc = Counter()
    rows_per_partition = Counter()
    for doc_id, partition_id, row_count in (
        mixed_df.groupBy("doc_id", F.spark_partition_id()).count().collect()
    ):
        rows_per_doc[doc_id] += row_count
        rows_per_partition[partition_id] += row_count
    assert rows_per_doc == {None: 120_000, **dict.fromkeys(range(100), 2)}
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3
