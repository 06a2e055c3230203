"""Test bottom-k sketches against the exact shingle sets they approximate."""

import re

import pytest
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.llm.fingerprints import (
    BottomK,
    decode_fingerprint,
    sketch_documents,
    encode_fingerprint,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

FINGERPRINT_METHOD = BottomK()


def text(start: int, num_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + num_shingles + 4))


def estimates(spark, method: BottomK, *pairs) -> list[tuple]:
    texts = create_literal_df(spark, pairs, "a string, b string")
    sketches = texts.select(
        method.of_text("a").alias("a"), method.of_text("b").alias("b")
    )
    metrics = sketches.select(
        method.resemblance("a", "b"),
        method.containment("a", "b"),
        method.distinct_count("a"),
    )
    return list(map(tuple, metrics.collect()))


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (text(0, 40), text(10, 90)),
        ("a b", "a\tb "),
        ("a b", "a b c"),
        (None, " "),
        ("", "a"),
        ("a " * 99, ""),
    ]
    expected = [(0.3, 0.75, 40), (1, 1, 1), (0, 0, 1), (1, 1, 0), (0, 1, 0), (0, 0, 1)]
    assert estimates(spark, FINGERPRINT_METHOD, *pairs) == expected


def test_estimates_are_within_error_bounds_for_large_sets(spark):
    overlap_metrics, subset_metrics = estimates(
        spark,
        BottomK(size=1024),
        (text(0, 30_000), text(10_000, 30_000)),
        (text(0, 20_000), text(0, 200_000)),
    )
    assert overlap_metrics == pytest.approx((0.5, 2 / 3, 30_000), rel=0.1)
    assert subset_metrics[0] == pytest.approx(0.1, abs=0.03) and subset_metrics[
        1:
    ] == pytest.approx((1, 20_000), rel=0.1)


def test_sketch_keeps_smallest_hashes_regardless_of_chunking(spark):
    words = text(0, 1000).split()
    shingles = create_literal_df(
        spark, [(words[n : n + 5],) for n in range(1000)], "words array<string>"
    )
    expected = sorted(row[0] for row in shingles.select(F.xxhash64("words")).collect())[
        :128
    ]
    full_text = F.lit(text(0, 1000))
    merged = FINGERPRINT_METHOD.merge(
        FINGERPRINT_METHOD.of_text(F.lit(text(0, 700))),
        FINGERPRINT_METHOD.of_text(F.lit(text(600, 400))),
    )
    sketch_variants = [
        FINGERPRINT_METHOD.of_text(full_text),
        BottomK(part_shingles=7).of_text(full_text),
        merged,
        decode_fingerprint(encode_fingerprint(merged)),
    ]
    assert list(spark.range(1).select(sketch_variants).first()) == [expected] * 4


def test_merged_group_sketch_matches_full_text_sketch(spark):
    chunks = [
        *((None, text(start, 100)) for start in range(0, 1000, 50)),
        ("blank", None),
        ("one", "a"),
    ]
    full_texts = [(None, text(0, 1050)), ("blank", ""), ("one", "a")]
    chunks, full_texts = (
        create_literal_df(spark, rows, "hash string, text string").select(
            "hash", FINGERPRINT_METHOD.of_text("text").alias("sketch")
        )
        for rows in (chunks, full_texts)
    )
    merged = FINGERPRINT_METHOD.merge_groups(chunks, ["hash"])
    assert_same_rows(
        merged.select("hash", encode_fingerprint("sketch")),
        full_texts.select("hash", encode_fingerprint("sketch")),
    )


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark):
    docs = documents(
        spark, [(1, None), (2, ""), *[(None, "a b")] * 2, (3, "a b c " * 200_000)]
    ).coalesce(2)
    sketches = sketch_documents(docs)
    assert not re.search(
        "Python|Arrow|Exchange",
        sketches._jdf.queryExecution().executedPlan().toString(),
    )
    assert_same_rows(
        sketches.drop("sketch"), [(1, 0.0), (2, 0.0), *[(None, 1.0)] * 2, (3, 3.0)]
    )
