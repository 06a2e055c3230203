"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

Each text is represented by four groups of hashed features: words, byte bigrams, word shapes, and the distances
between repeated words and phrases. A truncated SVD of the labelled examples' features reduces the dimensionality.
The example vectors are broadcast, every document is compared with all of them by exact cosine similarity, one block
at a time, and the labels of its nearest neighbours are averaged with weights that increase with similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.llm.texts import (
    TokenizedTexts,
    chain_hashes,
    to_flat_bytes,
    coalesce_to_empty,
    map_arrow_slices,
    split_words,
)

_WORD_TERMS = 768
_PAIR_TERMS = 512
_SHAPE_TERMS = 256
_GAP_TERMS = 8
_PHRASE_WORDS = 3
_NUM_TERMS = _WORD_TERMS + _PAIR_TERMS + _SHAPE_TERMS + 2 * _GAP_TERMS + 1
# Word shape features other than length: upper case, lower case, digit, trailing punctuation, other symbol.
_SHAPE_PATTERNS = (r"\p{Lu}", r"\p{Ll}", r"\pN", r"[.,;:]$", r"[^\pL\pN.,;:]")
_EXAMPLES_PER_BLOCK = 2048
_SVD_PASSES = 3
_VOTE_SHARPNESS = 4


def _compute_term_weights(
    term_ids: np.ndarray, text_indices: np.ndarray, num_texts: int, num_terms: int
) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies: a unit vector regardless of text length."""
    counts = (
        np.bincount(
            text_indices * num_terms + term_ids, minlength=num_texts * num_terms
        )
        .reshape(num_texts, num_terms)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hash_byte_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each byte with the preceding byte in its text, and return the hash buckets and text indices."""
    data, offsets = to_flat_bytes(texts)
    previous = np.roll(data, 1)
    previous[offsets[offsets < len(data)]] = ord("\n")
    hashes = (previous.astype(np.uint16) << 8 | data) * np.uint16(40503)
    return hashes // ((1 << 16) // _PAIR_TERMS), np.repeat(
        np.arange(len(texts)), np.diff(offsets)
    )


def _classify_word_shapes(words: TokenizedTexts) -> np.ndarray:
    shapes = np.minimum(pc.utf8_length(words.distinct).to_numpy() // 2, 7)
    for pattern in _SHAPE_PATTERNS:
        shapes = 2 * shapes + pc.match_substring_regex(
            words.distinct, pattern
        ).to_numpy(zero_copy_only=False)
    return shapes[words.codes]


def _bucket_repeat_distances(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Bucket the distance to each hash's previous occurrence in its text on a log scale. First occurrences get 0."""
    keys = chain_hashes(hashes, text_indices.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    repeats = np.flatnonzero(np.diff(keys[order]) == 0)
    buckets = np.zeros(len(keys), np.int64)
    buckets[order[repeats + 1]] = np.minimum(
        1 + np.log2(order[repeats + 1] - order[repeats]), _GAP_TERMS - 1
    )
    return buckets


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row of term weights per full text. The last feature flags texts that have no words."""
    num_texts, words = len(texts), split_words(texts)
    word_hashes = words._replace(distinct=pc.utf8_lower(words.distinct)).hashes()
    phrase_hashes = word_hashes
    for offset in range(1, _PHRASE_WORDS):
        phrase_hashes = chain_hashes(phrase_hashes[:-1], word_hashes[offset:])
    valid_starts = np.flatnonzero(
        words.owners[: len(phrase_hashes)] == words.owners[_PHRASE_WORDS - 1 :]
    )
    feature_groups = [
        _compute_term_weights(
            (word_hashes % _WORD_TERMS).astype(np.int64),
            words.owners,
            num_texts,
            _WORD_TERMS,
        ),
        _compute_term_weights(*_hash_byte_pairs(texts), num_texts, _PAIR_TERMS),
        _compute_term_weights(
            _classify_word_shapes(words), words.owners, num_texts, _SHAPE_TERMS
        ),
        _compute_term_weights(
            _bucket_repeat_distances(word_hashes, words.owners),
            words.owners,
            num_texts,
            _GAP_TERMS,
        ),
        _compute_term_weights(
            _bucket_repeat_distances(
                phrase_hashes[valid_starts], words.owners[valid_starts]
            ),
            words.owners[valid_starts],
            num_texts,
            _GAP_TERMS,
        ),
    ]
    return np.column_stack(
        [*feature_groups, np.bincount(words.owners, minlength=num_texts) == 0]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_latent_projection(
    terms: np.ndarray, labels: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Fit a projection of centred term vectors onto the leading singular vectors, using subspace iteration.

    Terms are first weighted by their correlation with the label. Otherwise language and topic, which account for
    the most variance, would dominate the components.
    """
    covariance = (labels - labels.mean()) @ terms / len(labels)
    term_std = np.sqrt(np.einsum("ij,ij->j", terms, terms) / len(terms))
    relevance = (0.05 + np.abs(covariance) / (term_std * labels.std() + 1e-4))[:, None]
    basis = np.random.default_rng(seed).standard_normal(
        (_NUM_TERMS, min(dimensions, len(terms))), np.float32
    )
    for _ in range(_SVD_PASSES):
        basis = np.linalg.qr(
            relevance * (terms.T @ np.linalg.qr(terms @ (relevance * basis)).Q)
        ).Q
    return relevance * basis


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the latent ``origin`` and ``projection``, and the examples' unit ``vectors`` and ``labels``."""

    origin: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 6000,
        dimensions: int = 48,
        neighbors: int = 9,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        At most ``max_examples`` documents are sampled by a hash of the id. This bounds the model size and the
        driver memory used for fitting, at 6 KB per example. Identical texts are deduplicated, and conflicting
        labels are averaged.
        """
        valid_labels = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        sampled_labels = (
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
            .limit(max_examples)
        )
        examples = (
            docs.select("doc_id", coalesce_to_empty("text").alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        passthrough_cols = [F.xxhash64("text").alias("key"), "label"]
        table = map_arrow_slices(
            examples,
            F.col("text"),
            lambda texts: [list(compute_term_vectors(texts))],
            "terms array<float>",
            passthrough_cols,
        )
        table = table.toArrow()
        if not len(table):
            return cls(
                np.zeros(_NUM_TERMS),
                np.zeros((_NUM_TERMS, 0)),
                np.zeros((0, 0)),
                np.zeros(0),
                neighbors,
            )
        _, first_indices, group_ids = np.unique(
            table["key"].to_numpy(), return_index=True, return_inverse=True
        )
        mean_labels = (
            np.bincount(group_ids, table["label"].to_numpy()) / np.bincount(group_ids)
        ).astype(np.float32)
        terms = np.stack(table["terms"].to_numpy()[first_indices])
        origin = terms.mean(axis=0)
        terms -= origin
        projection = _fit_latent_projection(terms, mean_labels, dimensions, seed)
        return cls(
            origin,
            projection,
            _l2_normalise(terms @ projection),
            mean_labels,
            neighbors,
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space."""
        return _l2_normalise(
            (compute_term_vectors(texts) - self.origin).astype(float) @ self.projection
        )

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine similarities and labels of each vector's nearest neighbours, in no guaranteed order."""
        similarities = labels = np.zeros((len(vectors), 0))
        for start in range(0, len(self.vectors), _EXAMPLES_PER_BLOCK):
            block_similarities = (
                vectors @ self.vectors[start : start + _EXAMPLES_PER_BLOCK].T
            )
            k = min(self.neighbors, block_similarities.shape[1])
            top_k = np.argpartition(block_similarities, -k, axis=1)[:, -k:]
            similarities = np.hstack(
                [similarities, np.take_along_axis(block_similarities, top_k, axis=1)]
            )
            labels = np.hstack([labels, self.labels[start + top_k]])
        top_k = np.argsort(similarities, axis=1, kind="stable")[:, -self.neighbors :]
        return np.take_along_axis(similarities, top_k, axis=1), np.take_along_axis(
            labels, top_k, axis=1
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted mean label of each text's nearest neighbours.

        Falls back to the overall mean label if no example is similar, and to 0.5 if there are no examples.
        """
        similarities, labels = self.nearest(self.embed(texts))
        # Weight by inverse cosine distance so that a few close examples outweigh many distant ones.
        weights = (
            np.maximum(similarities, 0) / (1.02 - similarities)
        ) ** _VOTE_SHARPNESS
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        return (
            ((weights * labels).sum(axis=1) + 1e-9 * prior)
            / (weights.sum(axis=1) + 1e-9)
        ).round(9)


def _apply_quality_model(
    docs: DataFrame, model: QualityModel, passthrough_col: Column | str
) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> list:
        return [QualityModel(**broadcast_model.value).score(texts)]

    return map_arrow_slices(
        docs, coalesce_to_empty("text"), score_batch, "score double", [passthrough_col]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text. Empty texts are scored too."""
    return _apply_quality_model(docs, model, "doc_id")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving duplicates and all columns. Requires no shuffle."""
    positional_cols = [f"_{position}" for position in range(len(docs.columns))]
    scored = _apply_quality_model(docs, model, "*").toDF(*positional_cols, "score")
    return (
        scored.filter(F.col("score") >= threshold)
        .select(positional_cols)
        .toDF(*docs.columns)
    )
