"""Byte-level BPE encoding and decoding, using guaranteed token boundaries to split the input.

If two bytes are never adjacent within any token, no merge can join them, so there is a token boundary between them
regardless of context. Splitting at these and at pre-tokenizer boundaries yields short, frequently repeated fragments.
Each distinct fragment is encoded independently, and a text's ids are the concatenation of its fragments' ids. The same
boundaries allow very long texts to be encoded in chunks.

The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shirepulse.errors import ShirepulseError
from shirepulse.llm.texts import (
    to_flat_bytes,
    from_flat_bytes,
    coalesce_to_empty,
    map_arrow_slices,
)
from shirepulse.storage import files

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# English contraction suffixes that the pre-tokenizer keeps with their apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# The pre-tokenizer always splits between a visible character and whitespace, and handles each side independently.
_WORD_END = re.compile(rb"[!-~][ \t\r\n]")
_CHUNK_BYTES = 1 << 21
_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _BLANK = range(5)
_MAX_CACHED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_BYTES = 64


def _classify_character(character: str) -> int:
    """Classify a character by probing the pre-tokenizer, since Unicode versions differ on thousands of characters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        model.get("ignore_merges"),
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(options) or (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        raise ShirepulseError("Only plain byte-level BPE vocabularies are supported.")


class BytePairCodec:
    """Encodes and decodes arrays of texts using the vocabulary and merges from a ``tokenizer.json``."""

    def __init__(self, spec: dict):
        _require_plain_byte_bpe(spec)
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
        vocab = spec["model"]["vocab"]
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        self._tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._byte_ids = {
            token[0]: token_id
            for token_id, token in id_to_bytes.items()
            if len(token) == 1
        }

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [a << 8 | b for token in self._tokens for a, b in pairwise(token)]
        ] = False
        self._cache: dict[bytes, tuple[int, ...]] = {}

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairCodec":
        """Load a ``tokenizer.json``, defaulting to the standard vocabulary in the ``TOKENIZER_DIR`` directory."""
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
        )
        if (content := files.read(path)) is None:
            raise ShirepulseError(f"There is no vocabulary at {path}.")
        return cls(json.loads(content))

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNSEEN, np.uint8)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self._tokens, b""], pa.large_binary())

    def _word_cuts(self, data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the pre-tokenizer's splits between runs of letters, digits, symbols and whitespace.

        The last whitespace character before a run is split from earlier whitespace, and joins the run if it is a space.
        """
        raw_bytes = data.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")
        char_classes = self._kinds[code_points]
        if not char_classes.all():
            for code_point in np.unique(code_points[char_classes == _UNSEEN]):
                self._kinds[code_point] = _classify_character(chr(code_point))
            char_classes = self._kinds[code_points]
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        split_before = hard_boundaries[char_offsets]
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~split_before[1:]
        )
        split_before[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        split_before[:-1] |= is_last_whitespace
        split_mask = hard_boundaries.copy()
        split_mask[char_offsets[split_before]] = True
        for contraction in _CONTRACTION.finditer(raw_bytes):
            start, stop = contraction.span()
            if split_mask[start] and not hard_boundaries[start + 1 : stop].any():
                split_mask[start + 1], split_mask[stop] = False, True
        return split_mask

    def fragment_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each fragment's start offset, plus the final end offset. An added token is a single fragment."""
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = True
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or b"(?!)"
        )
        added_spans = [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in pattern.finditer(data.data, *span)
        ]
        hard_boundaries[[offset for span in added_spans for offset in span]] = True

        split_mask = self._word_cuts(data, hard_boundaries)
        split_mask[1:-1] |= self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        for start, stop in added_spans:
            split_mask[start + 1 : stop] = False
        return np.flatnonzero(split_mask)

    def _merge(self, fragment: bytes) -> tuple[int, ...]:
        """Apply BPE merges in rank order, leftmost first. A heap keeps this fast even for megabyte-sized fragments."""
        merges, length = self._merges, len(fragment)
        # The trailing None is a sentinel for both ends of the list; each merge sets its right-hand symbol to None.
        ids = [*map(self._byte_ids.__getitem__, fragment), None]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merges.get((ids[pos], ids[right])) != merge:
                continue
            ids[pos], ids[right] = merge[1], None
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if candidate := merges.get((ids[left], ids[pos])):
                heapq.heappush(heap, (candidate, left))
            if candidate := merges.get((ids[pos], ids[right])):
                heapq.heappush(heap, (candidate, pos))
        return tuple([token_id for token_id in ids if token_id is not None])

    def _learn(self, fragment: bytes) -> tuple[int, ...]:
        ids = (
            (self._added[fragment],)
            if fragment in self._added
            else self._merge(fragment)
        )
        if len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES:
            self._cache[fragment] = ids
        return ids

    def _stretches(
        self, data: np.ndarray, chunk_bytes: int
    ) -> Iterator[tuple[int, int]]:
        """Yield independently encodable ranges, each extended from ``chunk_bytes`` to a word end no merge can cross."""
        start = 0
        while start < len(data):
            word_ends = _WORD_END.finditer(data.data, start + chunk_bytes)
            boundaries = (
                match.start() + 1
                for match in word_ends
                if self._never_joined[int.from_bytes(match[0])]
            )
            stop = next(boundaries, len(data))
            yield start, stop
            start = stop

    def _encode_stretch(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return a chunk's flattened token ids and the number of tokens before each byte offset."""
        bounds = self.fragment_bounds(data, offsets)
        fragments = from_flat_bytes(data, bounds).dictionary_encode()
        # Evict the newest entries first, since frequent fragments tend to be cached early.
        while len(self._cache) > _MAX_CACHED_FRAGMENTS:
            self._cache.popitem()
        get_cached = self._cache.get
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(fragment) or self._learn(fragment) for fragment in distinct],
            pa.list_(pa.int32()),
        )
        ids_per_fragment = encoded.take(fragments.indices)
        return (
            ids_per_fragment.values,
            ids_per_fragment.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def encode(
        self, texts: pa.Array, stretch_bytes: int = _CHUNK_BYTES
    ) -> pa.ListArray:
        """Encode each text as token ids. ``stretch_bytes`` bounds working memory and does not affect the result."""
        data, offsets = to_flat_bytes(texts)
        ids = []
        id_offsets = np.zeros(len(offsets), np.int32)
        for start, stop in self._stretches(data, stretch_bytes):
            chunk_ids, chunk_offsets = self._encode_stretch(
                data[start:stop], offsets.clip(start, stop) - start
            )
            ids.append(chunk_ids)
            id_offsets += chunk_offsets
        return pa.ListArray.from_arrays(
            id_offsets, pa.chunked_array(ids, pa.int32()).combine_chunks()
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        data, token_offsets = to_flat_bytes(
            self._spellings.take(np.where(in_vocab, flat_ids, len(self._tokens)))
        )
        end_offsets = token_offsets[np.cumsum(pc.list_value_length(ids).to_numpy())]
        return [
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in pairwise([0, *end_offsets])
        ]


def encode(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates. Null or empty text yields no tokens."""
    return map_arrow_slices(
        docs_df,
        coalesce_to_empty("text"),
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
        ["doc_id"],
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` for every row. A null array decodes to empty text."""
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return map_arrow_slices(
        encoded_df,
        ids,
        lambda id_lists: [codec.decode(id_lists)],
        "text string",
        ["doc_id"],
    )


def round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Like ``encode``, but also decode the ids into a ``decoded`` column in the same pass."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_arrow_slices(
        docs_df,
        coalesce_to_empty("text"),
        encode_and_decode,
        "ids array<int>, decoded string",
        ["doc_id"],
    )
