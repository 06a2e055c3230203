"""Predefined corpus queries, each running one operator over a whole table with the default settings.

Where an operator returns texts, spans or ids, the query reports digests and counts so that runs are easy to compare.
Each ``*_SQL`` constant is the equivalent query in DuckDB SQL.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.llm import bpe
from shirepulse.llm.archive import Archive, parse_page_id
from shirepulse.llm.exact_duplicates import find_exact_duplicate_groups
from shirepulse.llm.identifiers import IDENTIFIER_KINDS
from shirepulse.llm.language import LanguageModel, identify_languages
from shirepulse.llm.main_text import extract_main_text, learn_weights
from shirepulse.llm.mixing import MixtureConfig, plan_mix
from shirepulse.llm.near_duplicates import find_near_duplicate_groups
from shirepulse.llm.personal_data import find_personal_data
from shirepulse.llm.quality import QualityModel, score_quality
from shirepulse.llm.tables import held_out, read_corpus_table
from shirepulse.llm.warc import describe_records
from shirepulse.storage.scratch import new_scratch_folder

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3
DEFAULT_MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def archive_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to a content-addressed archive and return metadata for each record rebuilt from it."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = Archive.of_pages(
        pages, target or new_scratch_folder(spark, "archive"), datetime.now(UTC)
    )
    return describe_records(archive.records()).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


ARCHIVE_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS other
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN other IS NULL THEN 'response' ELSE 'revisit' END AS record_type, other AS refers_to
FROM measured
"""


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts and digest, plus all spans, including bootstrapped ones."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count_spans(kind, rule_spans) for kind in IDENTIFIER_KINDS),
        F.sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document, including repeats."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIXTURE)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_digests() -> list[Column]:
    """Return summary columns for ``bpe.round_trip`` output: token count and digests of the ids and decoded text."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    encoded = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        bpe.BytePairCodec.from_file(vocabulary),
    )
    return encoded.select("doc_id", *token_digests())


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return QualityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scores = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_default_quality_model(spark, data_dir),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity of at least 0.75 on five-word shingles)."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace."""
    groups = find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""
