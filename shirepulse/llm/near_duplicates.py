"""Group near-duplicate documents using circulant MinHash, verifying candidates against full shingle sets.

Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct word 5-grams.
A shorter document has a single shingle, and one with no words or null text has an empty set that matches nothing.
Two documents match if their Jaccard similarity meets the threshold. Groups are the connected components of matches.

The algorithm avoids all-pairs comparisons within an LSH bucket without capping bucket size:

1. Documents with identical shingle sets are deduplicated into one node.
2. Signatures are split into bands. Each node is compared only with the pivot (smallest set) of each of its buckets.
3. Buckets whose non-pivot nodes are all in one group yield no new matches. Nodes in the remaining buckets go through
   an exact prefix filter, which generates only cross-group candidate pairs that share enough rare shingles.
4. Candidates are verified in rounds, starting with one partner per rare shingle and increasing from there. Groups
   merge after each round and same-group pairs are never generated, so only non-matching pairs can be numerous.

As a result, a thousand near-duplicates cost about a thousand comparisons, and a thousand documents that only share
a passage cost one pass over their shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate
from shirepulse.llm.rows import lowest_id_sort_key, row_key, select_documents
from shirepulse.llm.texts import (
    chain_hashes,
    coalesce_to_empty,
    map_arrow_slices,
    split_words,
)
from shirepulse.operators.graph import connected_components
from shirepulse.storage.scratch import (
    materialize,
    materialize_with_count,
    release_finished_plans,
)

_SLOT_BITS = 22
_SHINGLES_PER_STEP = 2048
_ROUND_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters.

    With the defaults, a pair exactly at the threshold has a one in four million chance of sharing no band.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    seed: int = 0

    def reached(self, overlap: Column | int, size_sum: Column | int) -> Column | bool:
        """Return whether two sets meet the Jaccard threshold. Integer arithmetic keeps the boundary exact."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    # Pad each text with zeros so that one shorter than the shingle width still produces its own shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
    shingle_hashes = padded
    for offset in range(1, width):
        shingle_hashes = chain_hashes(shingle_hashes[:-1], padded[offset:])
    starts = np.cumsum(word_counts + width) - word_counts - width
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_distinct(shingle_hashes[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def draw_permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate the two C-MinHash slot permutations. The second is extended cyclically to cover all its shifts."""
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(1 << _SLOT_BITS).astype(np.int32) for _ in range(2)
    )
    return initial_perm, np.concatenate(
        [circulant_perm, circulant_perm[: coordinates - 1]]
    )


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], initial_perm: np.ndarray, circulant_perm: np.ndarray
) -> np.ndarray:
    """Compute one MinHash signature per shingle set (Li and Li, "C-MinHash", 2021).

    The initial permutation maps a set to random slots. Coordinate k is its minimum under the circulant permutation
    shifted by k positions, so one contiguous read of that permutation covers all coordinates of a shingle.
    """
    shifts = sliding_window_view(
        circulant_perm, len(circulant_perm) - len(initial_perm) + 1
    )
    signatures = np.full(
        (len(shingle_sets), shifts.shape[1]), len(initial_perm), np.int32
    )
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        slots = initial_perm[shingles >> np.uint64(64 - _SLOT_BITS)]
        for start in range(0, len(slots), _SHINGLES_PER_STEP):
            np.minimum(
                signature,
                shifts[slots[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=signature,
            )
    return signatures


def _compute_sketches(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and LSH bucket for every band."""
    permutations = docs.sparkSession.sparkContext.broadcast(
        draw_permutations(rule.bands * rule.band_size, rule.seed)
    )

    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, rule.shingle_words)
        signatures = compute_minhash_signatures(
            shingle_sets, *permutations.value
        ).astype(np.uint64)
        buckets = np.arange(rule.bands, dtype=np.uint64)
        for coordinate in np.split(signatures, rule.band_size, axis=1):
            buckets = chain_hashes(buckets, coordinate)
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(buckets.view(np.int64)),
        ]

    schema = "n_shingles bigint, set_digest binary, buckets array<bigint>"
    return map_arrow_slices(
        docs, coalesce_to_empty("text"), sketch_batch, schema, ["doc_id", row_key()]
    )


def _pair_with_bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each ``bucket`` it belongs to, excluding self-pairs."""
    # Use the same ordering in all buckets so that a node is paired with the same few pivots across its bands.
    sort_key = F.shiftleft("n_shingles", 32) + F.hash("set_digest")
    members = nodes.select(
        "node", sort_key.alias("order"), F.explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.min_by("node", "order").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = pivots.filter("size > 1").drop("size")
    return join_aggregate(members.drop("order"), shared_buckets, ["bucket"]).filter(
        F.col("node") != F.col("pivot")
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` in a candidate pair. This is the only step that shuffles all texts."""
    candidate_nodes = pairs.select(
        F.explode(F.array("id_a", "id_b")).alias("node")
    ).distinct()
    candidate_keys = nodes.select("node", F.col("leader.row_key")).join(
        candidate_nodes, "node"
    )
    return (
        docs.select(row_key(), "text")
        .join(candidate_keys, "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, comparing actual word shingles rather than hashes."""

    def build_shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(rule.shingle_words)), strict=False)
        ) or {tuple(words)}

    def verify_pairs(text_pairs: pa.Array) -> Iterator[bool]:
        cached_shingles = lru_cache(4)(build_shingles)
        for pair in text_pairs.to_pylist():
            a, b = map(cached_shingles, pair)
            yield rule.reached(len(a & b), len(a) + len(b))

    pairs_with_text = pairs.join(texts.toDF("id_a", "text_a"), "id_a").join(
        texts.toDF("id_b", "text_b"), "id_b"
    )
    text_pair_col = F.array("text_a", "text_b")
    results = map_arrow_slices(
        pairs_with_text,
        text_pair_col,
        lambda batch: [list(verify_pairs(batch))],
        "linked boolean",
        pairs.columns,
    )
    return results.filter("linked").drop("linked")


def _with_group(rows: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Set ``group`` to the connected component of ``id_col``. Unmatched ids form singleton components."""
    joined = rows.join(labels.toDF(id_col, "component"), id_col, "left")
    return joined.withColumn("group", F.coalesce("component", id_col)).drop("component")


def _has_multiple_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("mixed")


def _unsettled(non_pivots: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``group`` from buckets whose non-pivot nodes span multiple groups."""
    mixed_buckets = (
        non_pivots.groupBy("bucket").agg(_has_multiple_groups()).filter("mixed")
    )
    return (
        join_aggregate(non_pivots, mixed_buckets, ["bucket"])
        .select("node", "group")
        .distinct()
    )


def _select_prefix_shingles(unresolved: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Select each node's prefix: the shingles that could be the rarest one shared with a match in another group.

    Only shingles that occur in multiple groups are considered, and those in exactly the same nodes are collapsed
    into one entry. ``rest`` counts the node's cross-group shingles from this one to the most frequent, giving an
    upper bound on the overlap. ``waiting`` marks entries eligible for selection as a partner: those whose bound is
    high enough for the node to be the smaller side of a match.
    """

    def hash_shingles(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, rule.shingle_words)
        return [
            list(map(len, shingle_sets)),
            [shingles.view(np.int64) for shingles in shingle_sets],
        ]

    shingle_sets = map_arrow_slices(
        unresolved,
        F.col("text"),
        hash_shingles,
        "size bigint, hashes array<bigint>",
        ["node", "group"],
    )
    entries = shingle_sets.select(
        "node", "group", "size", F.explode("hashes").alias("hash")
    )
    cross_group_shingles = (
        entries.groupBy("hash")
        .agg(
            F.count("*").alias("frequency"),
            F.bit_xor(F.xxhash64("node")).alias("shingle"),
            _has_multiple_groups(),
        )
        .filter("mixed")
    )
    max_overlap = (
        F.count("*")
        .over(Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle"))
        .alias("rest")
    )
    return (
        join_aggregate(entries, cross_group_shingles, ["hash"])
        .select("node", "group", "size", "shingle", max_overlap)
        .filter(rule.reached(F.col("rest"), F.col("size") + F.col("rest")))
        .distinct()
        .withColumn("waiting", rule.reached(F.col("rest"), 2 * F.col("size")))
    )


def _plan_next_round(
    prefixes: DataFrame, num_partners: int, rule: SimilarityConfig
) -> DataFrame:
    """Keep entries that can still yield a new match, marking about ``num_partners`` per shingle as ``drawn``."""
    smallest = F.min(F.when(F.col("waiting"), F.struct("size", "node"))).alias(
        "smallest"
    )
    shingle_stats = (
        prefixes.groupBy("shingle")
        .agg(smallest, F.count_if("waiting").alias("queue"), _has_multiple_groups())
        .filter("mixed")
    )
    is_sampled = (
        F.pmod(F.xxhash64("node"), F.lit(2**52)) / 2**52 * F.col("queue")
        < num_partners - 1
    )
    min_size = F.col("smallest.size")
    return (
        join_aggregate(prefixes, shingle_stats, ["shingle"])
        .filter(
            (F.col("size") >= min_size)
            & rule.reached(F.col("rest"), min_size + F.col("size"))
        )
        .select(
            *prefixes.columns,
            (
                F.col("waiting")
                & (is_sampled | (F.col("node") == F.col("smallest.node")))
            ).alias("drawn"),
        )
    )


def _generate_cross_group_pairs(
    round_entries: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Pair each ``drawn`` node with larger nodes in other groups.

    Pairs are pruned by size and overlap bounds (Xiao et al., "PPJoin", 2008). Each node is checked against another
    group's aggregate bounds before being joined to that group's nodes, and is never paired within its own group.
    """
    a, b = (
        round_entries.withColumnsRenamed(
            {
                "node": f"id_{side}",
                **{name: f"{name}_{side}" for name in ("group", "size", "rest")},
            }
        )
        for side in "ab"
    )
    selected = a.filter("drawn")
    group_bounds = selected.groupBy("shingle", "group_a").agg(
        F.min("size_a").alias("least"), F.max("rest_a").alias("most")
    )
    return (
        join_aggregate(b, group_bounds, ["shingle"])
        .filter("group_a <> group_b AND least <= size_b")
        .filter(
            rule.reached(F.least("most", "rest_b"), F.col("least") + F.col("size_b"))
        )
        .join(selected, ["shingle", "group_a"])
        .filter("size_a < size_b OR size_a = size_b AND id_a < id_b")
        .filter(
            rule.reached(F.least("rest_a", "rest_b"), F.col("size_a") + F.col("size_b"))
        )
        .select("id_a", "id_b", "group_a", "group_b")
        .distinct()
    )


def _iter_merge_rounds(
    prefixes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield each round's mapping of groups to merged components, until no candidates remain."""
    num_partners = 1
    while True:
        release_finished_plans(prefixes.sparkSession)
        round_entries, num_entries = materialize_with_count(
            _plan_next_round(prefixes, num_partners, rule)
        )
        if not num_entries:
            return
        matches = _confirmed(
            _generate_cross_group_pairs(round_entries, rule), texts, rule
        )
        merges = connected_components(
            matches.select("group_a", "group_b").toDF("id_a", "id_b")
        )
        yield merges
        prefixes = (
            _with_group(round_entries, merges, "group")
            .withColumn("waiting", F.expr("waiting AND NOT drawn"))
            .drop("drawn")
        )
        num_partners *= _ROUND_GROWTH_FACTOR


def _assign_groups(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Assign each node its final ``group``."""
    non_pivots = materialize(_pair_with_bucket_pivots(nodes))
    pivot_pairs = non_pivots.select("node", "pivot").toDF("id_a", "id_b")
    texts = materialize(_get_candidate_texts(docs, nodes, pivot_pairs))
    release_finished_plans(docs.sparkSession)
    labels = connected_components(_confirmed(pivot_pairs.distinct(), texts, rule))
    nodes = _with_group(nodes, labels, "node")

    unresolved = materialize(
        _unsettled(_with_group(non_pivots, labels, "node")).join(texts, "node")
    )
    for merges in _iter_merge_rounds(
        materialize(_select_prefix_shingles(unresolved, rule)),
        unresolved.select("node", "text"),
        rule,
    ):
        nodes = _with_group(nodes, merges, "group")
    return nodes


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each input row.

    ``component_id`` is the smallest id in the row's group, and ``kept`` flags that document as the representative.
    Each document without words forms its own group. A null id is the representative only if the group has no other
    ids. Duplicate rows get identical results; if different texts in a group share that id, only one is kept.
    """
    sketches = materialize(
        _compute_sketches(docs, rule).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.min(lowest_id_sort_key()).alias("leader"),
            F.first("buckets").alias("buckets"),
        )
    )
    grouped = _assign_groups(docs, nodes, rule).select("set_digest", "group", "leader")
    representatives = grouped.groupBy("group").agg(F.min("leader").alias("leader"))
    representative = F.coalesce("leader", lowest_id_sort_key())
    return sketches.join(
        join_aggregate(grouped.drop("leader"), representatives, ["group"]),
        "set_digest",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["row_key"] == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns."""
    representative_keys = (
        find_near_duplicate_groups(docs, rule)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    return select_documents(
        docs, row_key(), representative_keys.withColumn("copies", F.lit(1))
    )
