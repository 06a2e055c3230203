"""Test the cuckoo filter against a reference set, and the digest index's inserts, deletes, overflow and persistence."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shirepulse.llm import queries
from shirepulse.llm.cuckoo import CuckooFilter
from shirepulse.llm.exact_duplicates import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_matches_corpus_sql, documents, write_corpus
from tests.rows import LARGE_DATA_CONF, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a b",
    "ab ",
    "a\xa0b",
    "AB",
    "😀 x",
    " 😀x ",
    "y" * 2**21,
    "y " * 2**21,
]


def digest(value: object) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


def collect_keep_ids(groups) -> list[int]:
    return sorted(row.keep_id for row in groups.collect())


@pytest.fixture
def batch(spark):
    return lambda first_id, texts: documents(
        spark, enumerate(map(str, texts), first_id)
    )


def test_filter_matches_set_after_inserts_and_deletes():
    rng, expected_keys, cuckoo = (
        random.Random(1),
        set(),
        CuckooFilter.holding(capacity=2000),
    )
    for _ in range(20_000):
        key = digest(rng.randrange(6000))
        if key in expected_keys:
            cuckoo.delete(key)
        else:
            assert cuckoo.insert(key)
        expected_keys ^= {key}
    restored = CuckooFilter(cuckoo.to_bytes())
    assert all(key in restored for key in expected_keys)
    assert (
        sum(
            digest(n) in restored
            for n in range(30_000)
            if digest(n) not in expected_keys
        )
        < 15
    )


def test_filter_overflows_only_when_nearly_full():
    cuckoo = CuckooFilter.holding(capacity=500)
    num_slots = len(cuckoo.to_bytes()) // 2
    assert (
        0.9 * num_slots
        < next(n for n in range(2 * num_slots) if not cuckoo.insert(digest(n)))
        <= num_slots
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(spark, tmp_path, documents=enumerate(EDGE_CASE_TEXTS)),
    ):
        assert_matches_corpus_sql(
            queries.exact_duplicates(spark, data_dir),
            queries.EXACT_DUPLICATES_SQL,
            data_dir,
        )


def test_index_supports_resize_delete_and_reload(spark, batch, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        initial_index, _ = DigestIndex.empty(spark, shards=2).insert(batch(0, range(5)))
        resized_index, groups = initial_index.insert(batch(1000, range(400)))
        assert collect_keep_ids(groups) == [*range(5), *range(1005, 1400)]
        filters = [CuckooFilter(row.tags) for row in resized_index.filters.collect()]
        assert all(any(digest(n) in shard for shard in filters) for n in range(400))

        resized_index.delete(compute_digests(batch(0, [0, 0, 7, "never there"]))).save(
            str(tmp_path)
        )
        loaded_index = DigestIndex.load(spark, str(tmp_path))
        assert loaded_index.contents[0].count() == 398
        assert not any(
            digest(7) in CuckooFilter(row.tags)
            for row in loaded_index.filters.collect()
        )
        assert collect_keep_ids(
            loaded_index.insert(batch(2000, [0, " 1 ", 7, 8]))[1]
        ) == [1, 1008, 2000, 2002]
        assert collect_keep_ids(initial_index.insert(batch(3000, [0, 8]))[1]) == [
            0,
            3001,
        ]


def test_shard_count_scales_with_text_count(spark, batch, tmp_path):
    initial_index, _ = DigestIndex.empty(spark, shards=1, shard_texts=100).insert(
        batch(0, range(250))
    )
    assert (initial_index.shards, initial_index.live_texts) == (3, 250)
    initial_index.delete(compute_digests(batch(0, range(10)))).save(str(tmp_path))

    resharded_index, groups = DigestIndex.load(spark, str(tmp_path)).insert(
        batch(1000, range(500))
    )
    assert (resharded_index.shards, resharded_index.live_texts) == (8, 500)
    assert collect_keep_ids(groups) == [
        *range(10, 250),
        *range(1000, 1010),
        *range(1250, 1500),
    ]
    filters = [CuckooFilter(row.tags) for row in resharded_index.filters.collect()]
    shard_members = [{n for n in range(500) if digest(n) in shard} for shard in filters]
    assert (
        len(set().union(*shard_members)) == 500 and max(map(len, shard_members)) <= 100
    )


def test_filter_hits_are_verified_against_keys_and_contents(spark):
    index, _ = DigestIndex.empty(spark, shards=1).insert(
        documents(spark, [(1, "text")])
    )
    duplicate_docs = documents(spark, [(2, "text")])
    false_positive_index = replace(
        DigestIndex.empty(spark, shards=1), filters=index.filters
    )
    assert collect_keep_ids(false_positive_index.insert(duplicate_docs)[1]) == [2]
    # Deliberately corrupt the stored content.
    corrupted_index = replace(
        index, contents=(index.contents[0].withColumn("content", F.lit(b"other")),)
    )
    with pytest.raises(PySparkException, match="Different contents"):
        corrupted_index.insert(duplicate_docs)


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *[(1, "a")] * 2,
            (None, "a"),
            (1, "b"),
            (None, "c "),
            (2, "c"),
            (3, None),
            (4, ""),
        ],
    )
    assert_same_rows(
        find_exact_duplicate_groups(docs).drop("digest"),
        [
            *[(1, 1, 3, True)] * 2,
            (None, 1, 3, False),
            (1, 1, 1, True),
            (None, None, 2, True),
            (2, None, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a"), (1, "b"), (None, "c "), (3, None)],
    )
