"""Test that each pipeline stage's output feeds the next and that all queries accept empty tables."""

import hashlib
from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from shirepulse.llm import queries
from shirepulse.llm.tables import read_corpus_table
from shirepulse.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, write_corpus

HIGH_QUALITY_DOCS = [
    (n, prose(n, 200), "en", ["web", "books", None][n % 3]) for n in range(60)
]
# Intentionally degraded text.
LOW_QUALITY_DOCS = [
    (n, prose(n, 80).upper().replace(" ", "!! "), "en", "web") for n in range(100, 130)
]
EXACT_DUPLICATES = [
    (200, HIGH_QUALITY_DOCS[0][1].replace(" ", "  ")),
    (201, HIGH_QUALITY_DOCS[1][1]),
    HIGH_QUALITY_DOCS[2],
]
NEAR_DUPLICATES = [
    (300, HIGH_QUALITY_DOCS[3][1] + " and more"),
    (None, "before " + HIGH_QUALITY_DOCS[4][1]),
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty corpus"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        *HIGH_QUALITY_DOCS,
        *LOW_QUALITY_DOCS,
        *EXACT_DUPLICATES,
        *NEAR_DUPLICATES,
        (400, None),
        (401, ""),
    ]
    labels = [
        (row[0], int(row not in LOW_QUALITY_DOCS))
        for row in [*HIGH_QUALITY_DOCS[10:], *LOW_QUALITY_DOCS[10:], *rows[-2:]]
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, labels=labels)
    stage_dfs = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))

    _, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*range(60), 2, 200, 201, 300, None, 400, 401])
    assert exact_deduped == Counter([*range(1, 60), 200, 300, None, 400])
    assert near_deduped == Counter([*range(1, 60), 200, 400])
    assert (
        mixed.keys() <= near_deduped.keys()
        and max(mixed.values()) == 2
        and abs(mixed.total() - mixed[400] - 90) <= 1
    )
    assert encoded == mixed
    text_hashes = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in stage_dfs[-2].collect()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256"),
        text_hashes,
    )


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES[1:4]],
    ids=lambda stage: stage.__name__,
)
def test_task_retries_do_not_change_results(spark, empty_corpus, stage):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    docs_df = (
        documents(spark, [*HIGH_QUALITY_DOCS, *EXACT_DUPLICATES, *NEAR_DUPLICATES])
        .select("doc_id", "text", "source")
        .coalesce(2)
    )
    flaky_df = docs_df.mapInArrow(fail_once, docs_df.schema)
    assert_same_rows(
        stage(spark, flaky_df, empty_corpus), stage(spark, docs_df, empty_corpus)
    )


def test_quality_filter_retains_high_quality_sample_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    dropped_df = labels_df.join(
        corpus_pipeline.filter_quality(spark, docs_df, sample_dir),
        "doc_id",
        "left_anti",
    )
    dropped_counts, total_counts = (
        dict(df.groupBy("quality").count().collect()) for df in (dropped_df, labels_df)
    )
    assert (
        dropped_counts.get(1, 0) <= 0.01 * total_counts[1]
        and dropped_counts[0] >= 0.9 * total_counts[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.personal_data,
        queries.main_texts,
        queries.source_mix,
        queries.token_round_trip,
        queries.quality_scores,
        queries.near_duplicates,
        queries.languages,
        queries.exact_duplicates,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
