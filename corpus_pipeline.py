"""Corpus pipeline that filters, deduplicates, mixes and tokenises raw documents for training.

Each stage consumes the previous stage's output. Its result is written to Parquet in the shared
``spark.checkpoint.dir`` and read back, so losing an executor only recomputes the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from shirepulse.llm import bpe
from shirepulse.llm.exact_duplicates import drop_exact_duplicates
from shirepulse.llm.mixing import mix_corpus
from shirepulse.llm.near_duplicates import drop_near_duplicates
from shirepulse.llm.quality import filter_by_quality
from shirepulse.llm.queries import (
    QUALITY_THRESHOLD,
    DEFAULT_MIXTURE,
    train_default_quality_model,
    token_digests,
)
from shirepulse.llm.tables import read_corpus_table
from shirepulse.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(
        docs, train_default_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace differences, keeping the longest. Null and blank texts form one group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target."""
    return mix_corpus(docs, DEFAULT_MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ``ids``, token count and digests for each row. Null text yields no tokens."""
    return bpe.round_trip(docs, bpe.BytePairCodec.from_file()).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
