"""Test the language identification model's gradients and its accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shirepulse.llm import queries
from shirepulse.llm.language import (
    LanguageModel,
    compute_gradients,
    identify_languages,
    init_weights,
    predict_window_probabilities,
)
from shirepulse.llm.tables import held_out, read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, write_corpus

# Synthetic languages. The first two have identical letter frequencies.
SYLLABLES = {
    "aa": "ta ne ri so",
    "bb": "te ni ro sa",
    "cc": "да не ми ло",
    "dd": "山 川 の は",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, prose(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa"] * 200 + [*SYLLABLES] * 10)
    ]
    return LanguageModel.fit(
        documents(
            spark, [*rows, (-1, "unlabelled", None), (-2, None, "xx"), (-3, "12", "xx")]
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, rng).items()
    }
    windows = rng.integers(0, 257, (6, 128))
    labels = rng.integers(0, 3, 6)

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        probabilities = predict_window_probabilities(
            {**weights, name: weights[name] + perturbation}, windows
        )
        return -np.log(probabilities[np.arange(6), labels]).mean()

    for name, gradient in compute_gradients(weights, windows, labels).items():
        step = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (weights[name] != 0 if name == "filters" else 1)
        )
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_corpus_table(spark, sample_dir, "documents")
    predictions = queries.languages(spark, sample_dir)
    held_out_predictions = predictions.join(docs, "doc_id").where("held_out").toPandas()
    assert (
        held_out_predictions["lang_pred"] == held_out_predictions["lang"]
    ).mean() >= 0.98

    masked_docs = docs.select(
        "doc_id", "text", F.when(held_out(), "zz").otherwise(F.col("lang"))
    )
    assert_same_rows(
        queries.languages(
            spark, write_corpus(spark, tmp_path, documents=masked_docs.collect())
        ),
        predictions,
    )


def test_identifies_rare_and_similar_languages(model):
    assert model.languages == tuple(SYLLABLES)
    for lang, syllables in SYLLABLES.items():
        assert (
            model.predict(
                pa.array([prose(-n, 8, syllables).upper() for n in range(50)])
            )[0]
            == [lang] * 50
        )


def test_convolutions_match_double_precision_exactly(model):
    windows = np.random.default_rng(1).integers(0, 257, (45, 128))
    float64_weights = {
        name: value.astype(float) for name, value in model.weights.items()
    }
    assert (
        predict_window_probabilities(model.weights, windows)
        == predict_window_probabilities(float64_weights, windows)
    ).all()


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = prose(1, 50_000, SYLLABLES["aa"]) + prose(
        2, 200_000, SYLLABLES["bb"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 😀"),
        *[(4, "山の川")] * 2,
        (None, "ми да"),
        (5, mixed_language_text, "aa"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "dd",
        "dd",
        "cc",
        "bb",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        -1
    ].score == pytest.approx(0.8, abs=0.02)


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "text")])
    assert_same_rows(
        identify_languages(docs, LanguageModel.fit(docs)), [(1, "und", 0.0)]
    )
