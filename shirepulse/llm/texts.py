"""Helpers for applying vectorised functions to a text column in size-limited Arrow slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Vectorised code uses dozens of bytes of memory per byte of text, so a task needs tens of megabytes per slice.
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 512
_CHAIN_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def coalesce_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``_SLICE_BYTES`` in the last column. A text over that size is never split."""
    values = batch.columns[-1]
    if pa.types.is_list(values.type):
        counts = pc.list_value_length(values).to_numpy()
        lengths = counts * (values.nbytes / max(counts.sum(), 1))
    else:
        lengths = pc.binary_length(values).to_numpy()
    cumulative_bytes = np.cumsum(lengths.astype(np.int64) + _ROW_BYTES)
    starts = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def map_arrow_slices(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to slices of ``input_col``, returning ``passthrough_cols`` followed by the ``schema`` columns.

    ``input_col`` must hold non-null strings or arrays. Without ``passthrough_cols``, ``func`` may return any number
    of rows.
    """
    input_df = df.select(*passthrough_cols, input_col)
    computed_schema = StructType.fromDDL(schema)
    positional_df = input_df.toDF(
        *(f"_{position}" for position in range(len(input_df.columns)))
    )
    output_schema = StructType(
        [*positional_df.schema.toNullable().fields[:-1], *computed_schema.fields]
    )
    output_names = output_schema.names
    computed_types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                computed = zip(
                    func(batch_slice.columns[-1]), computed_types, strict=True
                )
                yield pa.record_batch(
                    [
                        *batch_slice.columns[:-1],
                        *(pa.array(*column) for column in computed),
                    ],
                    output_names,
                )
        # Python workers are reused and would otherwise retain the peak memory of every operator they have run.
        pa.default_memory_pool().release_unused()

    return positional_df.mapInArrow(process_batches, output_schema).toDF(
        *input_df.columns[:-1], *computed_schema.names
    )


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy()[is_nonempty],
    )


def chain_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash with the hash of the next word."""
    return prefix_hashes * _CHAIN_FACTOR + next_hashes
