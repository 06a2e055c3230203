"""Language identification with a small byte-level convolutional network (based on Kim, 2014).

The network consists of a byte embedding, convolution filters of several widths, max pooling over each window and a
softmax output layer. Each text is split into overlapping fixed-length windows that cover all of it. Its class
probabilities are the mean of the window probabilities, weighted by the number of bytes in each window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.llm.texts import to_flat_bytes, coalesce_to_empty, map_arrow_slices

UNDETERMINED = "und"

_KERNEL_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_WINDOW_BYTES = 128
_PADDING_ID = 256
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
# Windows overlap so that every filter's receptive field is fully contained in at least one window.
_STRIDE = _WINDOW_BYTES - _MAX_KERNEL_WIDTH + 1
_WINDOWS_PER_BATCH = 32
_SAMPLING_HASH_RANGE = 2**52
_TRAINING_BATCH_SIZE = 96
# An activation sums 40 products of two values of this precision, which fits in the 24-bit significand of a float32.
_WEIGHT_BITS = 9

Weights = dict[str, np.ndarray]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row of byte values per start offset, right-padded from its length to the window size."""
    padded = np.concatenate([data, np.zeros(_WINDOW_BYTES, np.uint8)])
    windows = sliding_window_view(padded, _WINDOW_BYTES)[starts].astype(np.int16)
    windows[np.arange(_WINDOW_BYTES) >= lengths[:, None]] = _PADDING_ID
    return windows


def _build_filter_mask() -> np.ndarray:
    """Build a mask that is 1 where a filter has a weight. All filters share one matrix sized for the widest kernel."""
    widths = np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_KERNEL_WIDTH * _EMBEDDING_DIM)[:, None] < widths * _EMBEDDING_DIM
    ).astype(np.float32)


def init_weights(num_classes: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights, scaled so that activations have roughly the same variance as their inputs."""
    mask = _build_filter_mask()
    return {
        "embedding": rng.standard_normal((_PADDING_ID + 1, _EMBEDDING_DIM), np.float32)
        * 0.1,
        "filters": rng.standard_normal(mask.shape, np.float32)
        * mask
        / np.sqrt(mask.sum(axis=0)),
        "thresholds": np.zeros(mask.shape[1], np.float32),
        "output": rng.standard_normal((mask.shape[1], num_classes), np.float32) * 0.1,
        "bias": np.zeros(num_classes, np.float32),
    }


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patches and the filter activations, indexed by position and window."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    patches = sliding_window_view(embedded, _MAX_KERNEL_WIDTH * _EMBEDDING_DIM, axis=1)[
        :, ::_EMBEDDING_DIM
    ]
    inputs = np.ascontiguousarray(patches.swapaxes(0, 1))
    return inputs, (inputs.reshape(-1, inputs.shape[2]) @ weights["filters"]).reshape(
        _STRIDE, len(windows), -1
    )


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ReLU features and softmax class probabilities for the max-pooled activations."""
    features = np.maximum(pooled + weights["thresholds"], 0)
    logits = features @ weights["output"] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_window_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Run the forward pass in batches small enough to fit in the CPU cache."""
    batches = (
        windows[start : start + _WINDOWS_PER_BATCH]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    )
    pooled = np.concatenate(
        [_convolve(weights, batch)[1].max(axis=0) for batch in batches], dtype=float
    )
    return _classify(weights, pooled)[1]


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy. Max pooling backpropagates to one position per window and filter."""
    inputs, activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)[None]
    features, grad_logits = _classify(
        weights, np.take_along_axis(activations, max_positions, axis=0)[0]
    )
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    grad_pooled = grad_logits @ weights["output"].T * (features > 0)

    rows = np.arange(len(windows))[:, None]
    byte_ids = sliding_window_view(windows, _MAX_KERNEL_WIDTH, axis=1)[
        rows, max_positions[0]
    ].ravel()
    grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING_DIM
    )
    return {
        "embedding": np.column_stack(
            [
                np.bincount(byte_ids, column, _PADDING_ID + 1)
                for column in grad_embedded.T
            ]
        ),
        "filters": np.einsum("wfi,wf->if", inputs[max_positions[0], rows], grad_pooled)
        * _build_filter_mask(),
        "thresholds": grad_pooled.sum(axis=0),
        "output": features.T @ grad_logits,
        "bias": grad_logits.sum(axis=0),
    }


def _quantise(values: np.ndarray) -> np.ndarray:
    """Round values so that convolutions are exact, and therefore identical across CPUs and batch positions."""
    _, exponent = np.frexp(np.abs(values).max())
    return np.ldexp(
        np.ldexp(values, _WEIGHT_BITS - exponent).round(), exponent - _WEIGHT_BITS
    )


def _train(excerpts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train with Adam on random windows. Rare languages are oversampled, and about half the windows are truncated."""
    rng = np.random.default_rng(seed)
    data, offsets = to_flat_bytes(pc.utf8_lower(excerpts))
    sizes = np.diff(offsets)
    sampling_weights = np.bincount(labels)[labels] ** -0.5
    weights = init_weights(labels.max() + 1, rng)
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step, indices in enumerate(
        rng.choice(
            len(labels),
            (steps, _TRAINING_BATCH_SIZE),
            p=sampling_weights / sampling_weights.sum(),
        ),
        1,
    ):
        lengths = np.minimum(
            sizes[indices],
            np.minimum(rng.integers(8, 2 * _WINDOW_BYTES, len(indices)), _WINDOW_BYTES),
        )
        starts = offsets[indices] + rng.integers(0, sizes[indices] - lengths + 1)
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, _extract_windows(data, starts, lengths), labels[indices]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights | {
        name: _quantise(weights[name]) for name in ("embedding", "filters")
    }


def _sample_excerpts(
    labelled_docs: DataFrame,
    per_language: int,
    max_examples: int,
    excerpt_chars: int,
    seed: int,
) -> pa.Table:
    """Sample the documents with the lowest hashes in each language, returning their ``lang`` and an ``excerpt``.

    Documents are counted per language first, so the scan can be filtered to about twice the target sample size.
    """
    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_SAMPLING_HASH_RANGE)
    )
    num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substr(
        "text", (sample_hash % num_offsets).cast("int") + 1, F.lit(excerpt_chars)
    )
    language_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_examples)
    )
    return (
        labelled_docs.join(F.broadcast(language_counts), "lang")
        .filter(
            (sample_hash / _SAMPLING_HASH_RANGE * F.col("count") < 2 * per_language)
            & F.col("text").rlike(r"\p{L}")
        )
        .select("lang", sample_hash.alias("draw"), excerpt.alias("excerpt"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= per_language)
        .orderBy("place", "lang")
        .limit(max_examples)
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: its ``languages`` in class order and the network's ``weights``, about 20 KB in total."""

    languages: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        per_language: int = 900,
        max_examples: int = 20_000,
        excerpt_chars: int = 1024,
        steps: int = 800,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on documents that have a ``lang`` label and contain at least one letter.

        Training runs on the driver, on a hash-based sample of up to ``per_language`` documents per language and
        ``max_examples`` in total. Each document contributes up to ``excerpt_chars`` characters from a random offset.
        """
        labelled_docs = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
        sample = _sample_excerpts(
            labelled_docs, per_language, max_examples, excerpt_chars, seed
        )
        if not len(sample):
            return cls((), {})
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        return cls(
            tuple(languages),
            _train(sample["excerpt"].combine_chunks(), labels, steps, seed),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities for each text, as a weighted mean over all its windows."""
        data, offsets = to_flat_bytes(pc.utf8_lower(texts))
        window_counts = np.maximum(-(-np.diff(offsets) // _STRIDE), 1)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        first_windows = np.cumsum(window_counts) - window_counts
        starts = (
            offsets[text_indices]
            + (np.arange(len(text_indices)) - first_windows[text_indices]) * _STRIDE
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, _WINDOW_BYTES)
        weighted_probs = (
            predict_window_probabilities(
                self.weights, _extract_windows(data, starts, lengths)
            )
            * np.maximum(lengths, 1)[:, None]
        )
        totals = np.add.reduceat(weighted_probs, first_windows)
        return totals / totals.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its probability. Ties resolve to the first language."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = self.probabilities(texts)
        class_names = [*self.languages, UNDETERMINED]
        predictions = np.where(has_letters, probabilities.argmax(axis=1), -1)
        return [class_names[index] for index in predictions], probabilities.max(
            axis=1
        ) * has_letters


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, including duplicates, based only on its text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model is empty.
    """
    return map_arrow_slices(
        docs,
        coalesce_to_empty("text"),
        model.predict,
        "lang_pred string, score double",
        ["doc_id"],
    )
