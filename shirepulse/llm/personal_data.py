"""Detect personal data (PII) by bootstrapping from context (based on Agichtein and Gravano, "Snowball", 2000).

Rules match well-formed email addresses, IP addresses, card numbers and phone numbers, which serve as seeds.
The one or two words before or after an identifier form a *pattern*, such as ``call me <number>``. Patterns and the
distinct values they match form a bipartite graph that is scored iteratively. A pattern's confidence is the fraction
of its values known to be of one kind, and a new value's confidence comes from the trusted patterns that match it.
This detects, for example, a phone number in an unrecognised format when it appears in a typical phone number context.

Common words such as "the" also precede identifiers. A pattern is therefore used only if a sufficient fraction of its
phrase's occurrences across the corpus are adjacent to an identifier.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate
from shirepulse.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_candidates,
    find_identifiers,
)
from shirepulse.llm.texts import (
    chain_hashes,
    to_flat_bytes,
    from_flat_bytes,
    coalesce_to_empty,
    map_arrow_slices,
    split_words,
)
from shirepulse.storage.scratch import materialize, materialize_with_count

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>>"
# Context tokens consist of lowercased ASCII letters and non-ASCII characters.
_LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_CONTEXT_CHARS = 80
_PREFILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern needs at least ``min_support`` known values of a kind, ``min_confidence`` for that kind, and an adjacent
    identifier in ``min_hit_rate`` of its phrase's occurrences. Scoring repeats until no new values are found; set
    ``rounds`` to cap the iterations and limit drift from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_hit_rate: float = 0.1
    rounds: int | None = None


def _tokenize_context(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS_ONLY).split()


def _extract_context_patterns(text: str, form: str, start: int, end: int) -> list[str]:
    before = _tokenize_context(text[max(0, start - _CONTEXT_CHARS) : start])[-2:]
    after = _tokenize_context(text[end : end + _CONTEXT_CHARS])[:2]
    placeholder = f"<{form}>".encode()
    sequences = [[*before[first:], placeholder] for first in range(len(before))]
    sequences += [[placeholder, *after[: last + 1]] for last in range(len(after))]
    return [b" ".join(sequence).decode() for sequence in sequences]


def _extract_mentions(text: str) -> list[tuple]:
    rule_matches = find_identifiers(text)
    mentions = [
        (kind, "address" if kind == "email" else "number", start, end)
        for kind, start, end in rule_matches
    ]
    mentions += [
        (None, *candidate) for candidate in find_candidates(text, rule_matches)
    ]
    return [
        (
            kind,
            start,
            end,
            text[start:end],
            _extract_context_patterns(text, form, start, end),
        )
        for kind, form, start, end in mentions
    ]


def _extract_batch_mentions(texts: pa.Array) -> list:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        [
            _extract_mentions(text.as_py()) if has_match else []
            for text, has_match in zip(texts, prefilter_mask, strict=True)
        ]
    ]


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all context unigrams followed by all bigrams, and the index of the text each came from."""
    data, offsets = to_flat_bytes(texts)
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    words = split_words(from_flat_bytes(letters, offsets).view(pa.large_string()))
    unigram_hashes = words.hashes()
    same_text = words.owners[1:] == words.owners[:-1]
    bigram_hashes = chain_hashes(unigram_hashes[:-1], unigram_hashes[1:])[same_text]
    return np.concatenate([unigram_hashes, bigram_hashes]).view(
        np.int64
    ), np.concatenate([words.owners, words.owners[1:][same_text]])


def _hash_whole_phrases(phrases: pa.Array) -> list:
    hashes, phrase_indices = _hash_ngrams(phrases)
    longest_ngram_indices = np.zeros(len(phrases), np.int64)
    np.maximum.at(longest_ngram_indices, phrase_indices, np.arange(len(phrase_indices)))
    return [hashes[longest_ngram_indices]]


def _count_phrase_occurrences(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus occurrences of each target ``phrase``. A fixed-size hash prefilter drops most other phrases."""
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[
        target_phrases.select(F.pmod("phrase", F.lit(_PREFILTER_SLOTS)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True

    def count_phrases(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = _hash_ngrams(texts)
        return np.unique(
            hashes[prefilter[hashes & _PREFILTER_SLOTS - 1]], return_counts=True
        )

    partial_counts = map_arrow_slices(
        docs,
        coalesce_to_empty("text"),
        count_phrases,
        "phrase bigint, occurrences bigint",
    )
    return partial_counts.groupBy("phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build edges from each sufficiently specific ``pattern`` to each ``value`` it matches.

    The ``values`` column holds the pattern's distinct value count.
    """
    pattern_values = mentions.select(F.explode("patterns").alias("pattern"), "value")
    edges = materialize(pattern_values.groupBy("pattern", "value").count())
    candidate_patterns = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("values"), F.sum("count").alias("hits"))
        .filter(F.col("values") > settings.min_support)
    )
    phrase_text = F.regexp_replace("pattern", r"<\w+>", "")
    candidate_patterns = materialize(
        map_arrow_slices(
            candidate_patterns,
            phrase_text,
            _hash_whole_phrases,
            "phrase bigint",
            candidate_patterns.columns,
        )
    )
    specific_patterns = candidate_patterns.join(
        _count_phrase_occurrences(docs, candidate_patterns), "phrase"
    ).filter(F.col("hits") >= settings.min_hit_rate * F.col("occurrences"))
    return materialize(
        edges.join(specific_patterns, "pattern").select("pattern", "value", "values")
    )


def _discover_values(
    graph: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Run one bootstrap round: find new values matched by trusted patterns, combining their scores by noisy-OR."""
    trusted_patterns = (
        graph.join(known_values, "value")
        .groupBy("pattern", "kind")
        .agg(
            F.count("*").alias("support"),
            F.round(F.sum("confidence") / (F.max("values") + 1), 6).alias("trust"),
        )
        .filter(
            (F.col("support") >= settings.min_support)
            & (F.col("trust") >= settings.min_confidence)
        )
    )
    return (
        join_aggregate(
            graph.join(known_values, "value", "left_anti"),
            trusted_patterns,
            ["pattern"],
        )
        .groupBy("value", "kind")
        .agg(F.round(1 - F.product(1 - F.col("trust")), 6).alias("confidence"))
        .groupBy("value")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("value", "best.kind", "best.confidence")
    )


def _expand_seed_values(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the seeds and all discovered values, one row per ``value`` with its ``kind`` and ``confidence``."""
    known_values = materialize(
        seeds.groupBy("value").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
    )
    num_rounds = 0
    while num_rounds != settings.rounds:
        new_values, num_new = materialize_with_count(
            _discover_values(graph, known_values, settings)
        )
        if not num_new:
            break
        known_values = known_values.union(new_values)
        num_rounds = num_rounds + 1
    return known_values


def _build_span(
    kind: Column, start: Column, end: Column, by_rule: bool, confidence: Column
) -> Column:
    rank = F.coalesce(
        F.nullif(F.array_position(F.lit(list(IDENTIFIER_KINDS)), kind), F.lit(0)),
        F.lit(len(IDENTIFIER_KINDS) + 1),
    )
    fields = dict(
        rank=rank,
        kind=kind,
        start=start,
        end=end,
        by_rule=F.lit(by_rule),
        confidence=confidence,
    )
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row, including duplicates. Null or empty text has no spans.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, ``by_rule`` and a ``confidence``. Spans are
    sorted by the kind's ``rank`` in ``IDENTIFIER_KINDS``, then by start. Rule-based spans are always kept, and no other
    span overlaps them. ``seeds`` can supply extra known identifiers, including new kinds, by ``kind`` and ``value``.
    """
    doc_mentions = map_arrow_slices(
        docs,
        coalesce_to_empty("text"),
        _extract_batch_mentions,
        _MENTIONS_SCHEMA,
        ["doc_id"],
    )
    doc_mentions = materialize(
        doc_mentions.withColumn("row", F.monotonically_increasing_id())
    )
    mentions = doc_mentions.select("row", F.inline("mentions"))
    seed_values = mentions.select("kind", "value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("kind", "value"))
    known_values = _expand_seed_values(
        _build_pattern_graph(docs, mentions, settings),
        seed_values.filter("kind IS NOT NULL"),
        settings,
    )

    span = _build_span(
        F.col("kind"), F.col("start"), F.col("end"), False, F.col("confidence")
    )
    unclassified_mentions = mentions.filter("kind IS NULL").drop("kind")
    inferred_spans = (
        unclassified_mentions.join(known_values, "value")
        .groupBy("row")
        .agg(F.collect_list(span).alias("added"))
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _build_span(
            mention["kind"], mention["start"], mention["end"], True, F.lit(1.0)
        ),
    )
    joined = doc_mentions.select("row", "doc_id", rule_spans.alias("by_rule")).join(
        inferred_spans, "row", "left"
    )
    return joined.select(
        "doc_id",
        F.sort_array(F.concat("by_rule", F.coalesce("added", F.array()))).alias(
            "spans"
        ),
    )
