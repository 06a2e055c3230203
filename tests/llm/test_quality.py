"""Test the k-NN quality classifier against brute-force search, and its accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.llm import queries
from shirepulse.llm.quality import (
    QualityModel,
    filter_by_quality,
    score_quality,
    compute_term_vectors,
)
from shirepulse.llm.tables import held_out, read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, write_corpus


def junk(seed: int) -> str:
    """Generate intentionally low-quality text."""
    words = prose(seed, 60).split()
    return " ".join(
        [words[0]] * 60 if seed % 4 else [f"{word.upper()}!!" for word in words]
    )


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs_df = documents(
        spark, ((n, prose(n, 60) if n % 2 else junk(n)) for n in range(300))
    )
    return QualityModel.fit(
        docs_df,
        make_labels_df(spark, ((n, n % 2) for n in range(300))),
        max_examples=100,
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_pdf = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() >= 0.85
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() >= 0.97

    flipped_df = labels_df.withColumn(
        "quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_dir = write_corpus(
        spark,
        tmp_path,
        documents=docs_df.select("doc_id", "text").collect(),
        labels=flipped_df.collect(),
    )
    assert_same_rows(queries.quality_scores(spark, flipped_dir), scores_df)


def test_blockwise_search_finds_exact_nearest_neighbours():
    rng = np.random.default_rng(1)
    train_vectors = rng.normal(size=(5000, 8))
    query_vectors = rng.normal(size=(20, 8))
    similarities, labels = QualityModel(
        np.zeros(8), np.eye(8), train_vectors, np.arange(5000), 9
    ).nearest(query_vectors)
    assert np.array_equal(
        np.sort(labels), np.sort(np.argsort(query_vectors @ train_vectors.T)[:, -9:])
    )
    assert np.allclose(
        np.sort(similarities), np.sort(query_vectors @ train_vectors.T)[:, -9:]
    )


def test_term_vectors_are_independent_of_batching():
    texts = ["a b", "", "a b a b", " ", "a", "b a", junk(4), ""]
    unbatched_vectors = np.vstack(
        [compute_term_vectors(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_term_vectors(pa.array(texts)), unbatched_vectors)


def test_training_sample_is_capped_and_score_uses_full_text(model):
    assert len(model.vectors) <= 100
    clean_prefix = prose(1, 2000)
    clean_score, degraded_score = model.score(
        pa.array(
            [clean_prefix, " ".join([clean_prefix, *map(junk, range(0, 4000, 4))])]
        )
    )
    assert clean_score > 0.7 > 0.3 > degraded_score


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        *[(3, prose(999, 50))] * 2,
        (None, junk(1000)),
        (4, "spam " * 300_000),
    ]
    docs_df = documents(spark, rows)
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert 0 <= scores[0] == scores[1] <= 1
    assert [round(score) for score in scores[2:]] == [1, 1, 0, 0]
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.collect() == [
        row
        for row, score in zip(docs_df.collect(), scores, strict=True)
        if score >= 0.3
    ]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, None), (None, 0), (9, 0)], 0.5),
        ([(1, 1)], 1.0),
        ([(1, 1), (1, 0), (2, 0)], 0.25),
    ],
)
def test_missing_and_conflicting_labels(spark, labels, score):
    docs_df = documents(spark, [(1, "same"), (1, "same"), (2, "same"), (3, None)])
    scores_df = score_quality(
        docs_df, QualityModel.fit(docs_df, make_labels_df(spark, labels))
    )
    assert_same_rows(scores_df.select("score"), [(score,)] * 4)
