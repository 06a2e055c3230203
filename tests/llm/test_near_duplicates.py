"""Test near-duplicate groups against a brute-force comparison, and MinHash signatures against their definition."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shirepulse.llm import near_duplicates, queries
from shirepulse.llm.near_duplicates import (
    SimilarityConfig,
    draw_permutations,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from shirepulse.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents
from tests.rows import LARGE_DATA_CONF, settings


def words(prefix: object, count: int, start: int = 0) -> list[str]:
    return [f"{prefix}w{n}" for n in range(start, start + count)]


def compute_reference_groups(rows) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingle_sets[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and len(a) < 2 * len(b) < 4 * len(a)
            and 7 * len(a & b) >= 3 * (len(a) + len(b))
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_near_duplicates(count: int, max_edits: int) -> list[list[str]]:
    rng, variants = random.Random(1), []
    for _ in range(count):
        variant = words("base", 120)
        for _ in range(rng.randint(1, max_edits)):
            variant[rng.randrange(0, 120, 6)] = (
                f"edit{rng.randrange(3 if max_edits > 1 else 1000)}"
            )
        variants.append(variant[: rng.randint(110, 120)])
    return variants


def test_minhash_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    initial_perm, circulant_perm = draw_permutations(400, 0)
    shingle_sets = compute_shingle_sets(
        pa.array([" ".join(words("a", 7004, start)) for start in (0, 1000)]), 5
    )
    a, b = compute_minhash_signatures(shingle_sets, initial_perm, circulant_perm)
    for shift in (0, 1, 399):
        assert (
            a[shift]
            == np.roll(circulant_perm[: len(initial_perm)], -shift)[
                initial_perm[shingle_sets[0] // (2**64 // len(initial_perm))]
            ].min()
        )
    assert (a == b).mean() == pytest.approx(0.75, abs=0.07)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), compute_reference_groups(rows)
    )


def test_groups_match_reference_for_threshold_transitive_and_borderline_cases(spark):
    texts = [
        *(words("at", 4 + size) for size in (75, 100)),
        *(words("below", 4 + size) for size in (74, 99)),
        *(words("chain", 104, start) for start in range(0, 400, 10)),
        *make_near_duplicates(150, 9),
        *(words("passage", 64) + words(n, 5 + n % 30) for n in range(80)),
    ]
    rows = list(enumerate(map(" ".join, random.Random(3).sample(texts, len(texts)))))
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            find_near_duplicate_groups(documents(spark, rows)).drop("row_key"),
            compute_reference_groups(rows),
        )


def test_finds_all_matches_when_documents_share_one_lsh_bucket(spark, monkeypatch):
    constant_mapping = np.zeros(len(draw_permutations(1, 0)[0]), np.int32)
    monkeypatch.setattr(
        near_duplicates,
        "draw_permutations",
        lambda *_: (constant_mapping, constant_mapping),
    )
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    ["pivot"],
                    *make_near_duplicates(200, 12),
                    words("at", 79),
                    words("at", 104),
                ],
            )
        )
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(bands=1, band_size=1)
    )
    assert_same_rows(groups_df.drop("row_key"), compute_reference_groups(rows))


def test_comparisons_scale_linearly_with_document_count(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    texts = [
        *make_near_duplicates(1000, 1),
        *(words("passage", 84) + words(n, 20) for n in range(1000)),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert groups_df.filter("kept").count() == 1001
    assert sum(pair_counts) < 15 * len(texts)


def test_handles_edge_case_rows(spark):
    long_doc_words = words("long", 200_000)
    rows = [
        *enumerate(
            [None, "", " \n", "Two  Words", "two\x0cwords", "two\xa0words", "É", "é"]
        ),
        *[(8, "repeated row")] * 2,
        *((None, text) for text in ("two words", "nameless")),
        *((doc_id, " ".join(long_doc_words[doc_id:])) for doc_id in (10, 20)),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        find_near_duplicate_groups(docs_df).drop("row_key"),
        [
            *compute_reference_groups(rows[:9] + rows[-2:]),
            (8, 1, 8, True),
            (None, 1, 3, False),
            (None, 1, None, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([0, 1, 2, 3, 5, 6, 7, 8, None, 10])
    )
