"""Mix sources to target weights using balanced sampling (Deville and Tillé, "The cube method", 2004).

A source sampled for 1.4 epochs contributes every document once, plus a second copy with probability 0.4. The cube
method samples the extra copies so that both their word count and document count match the expected totals. The
*flight phase* runs a random walk on the inclusion probabilities, preserving both totals, until all but two are 0 or 1.
The *landing phase* rounds the last two, and shorter documents are resampled to correct the word count error.

The flight phase can process units in any grouping. Large sources are therefore partitioned into blocks, and the two
undecided units from each block are pooled for the next round. No task has to load a whole source, and the sample is
as balanced as with a single flight phase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import join_aggregate, repartition_for_parallelism, union_by_name
from shirepulse.llm.rows import repeat_rows, row_key, select_documents
from shirepulse.llm.texts import WORD_PATTERN, coalesce_to_empty
from shirepulse.operators.ordering import with_global_row_number
from shirepulse.storage.scratch import materialize

_IDENTITY_COLUMNS = ("text", "source")
_NUM_BALANCE_CONSTRAINTS = 2
_PROBABILITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for the mixture.

    ``weights`` are assigned cyclically to the sources, sorted by code point with nulls last. The word budget,
    ``budget`` times the corpus word count, is split by weight, with each source capped at ``max_epochs`` times its
    own word count. ``block_rows`` is the mean number of documents per flight phase task.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    block_rows: int = 1024

    def __post_init__(self):
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.block_rows <= 2 * _NUM_BALANCE_CONSTRAINTS
        ):
            raise ValueError(
                "Weights must be positive, the budget not negative and blocks larger than four rows."
            )


def _find_undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (probs > _PROBABILITY_TOLERANCE) & (probs < 1 - _PROBABILITY_TOLERANCE)
    )


def _project_onto_null_space(sizes: np.ndarray, unit_index: int) -> np.ndarray:
    """Project a unit's basis vector onto the null space of the sum and size-weighted sum constraints."""
    centred = sizes - sizes.mean()
    direction = -1 / len(sizes) - centred * (
        centred[unit_index] / (centred @ centred or 1)
    )
    direction[unit_index] += 1
    return direction


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving their sum, size-weighted sum and expectation.

    Each step perturbs the first undecided unit and adjusts the others to compensate. If documents are sorted
    longest first, only short ones remain for the landing phase.
    """
    probs = probs.astype(float)
    while len(undecided := _find_undecided_indices(probs)) > _NUM_BALANCE_CONSTRAINTS:
        direction = _project_onto_null_space(sizes[undecided], 0)
        if direction[0] < _PROBABILITY_TOLERANCE:
            # All other units have the same size, so only their probabilities can change.
            direction = _project_onto_null_space(sizes[undecided], -1)
        current_probs = probs[undecided]
        to_one = direction / (1 - current_probs)
        to_zero = direction / current_probs
        forward_step = 1 / max(to_one.max(), -to_zero.min())
        back_step = 1 / max(to_zero.max(), -to_one.min())
        probs[undecided] += direction * (
            forward_step
            if rng.random() * (forward_step + back_step) < back_step
            else -back_step
        )
    result = np.abs(probs.round())
    result[undecided] = probs[undecided]
    return result


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities to 0 or 1, minimising the error in word count, then in document count."""
    undecided = _find_undecided_indices(probs)

    def compute_imbalance(assignment: Sequence[int]) -> tuple[float, ...]:
        deltas = np.array(assignment) - probs[undecided]
        return (
            round(abs(deltas @ sizes[undecided]), 6),
            round(abs(deltas.sum()), 6),
            np.abs(deltas).sum(),
        )

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded


def _rebalance_sample(
    selected: np.ndarray,
    sizes: np.ndarray,
    target_words: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resample short documents to correct the word count error caused by rounding a long one."""
    while True:
        residual = target_words - selected @ sizes
        eligible = np.flatnonzero(
            (selected == (residual < 0)) & (sizes > 0) & (sizes <= abs(residual))
        )
        if not len(eligible):
            return selected
        probs = np.full(len(eligible), min(1, abs(residual) / sizes[eligible].sum()))
        selected[eligible] += np.sign(residual) * run_landing_phase(
            run_flight_phase(probs, sizes[eligible], rng), sizes[eligible]
        )


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block. If it is its source's only block, also run the landing phase and rebalance."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng(abs(block["draw"][0].as_py()))
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probs = _rebalance_sample(
            run_landing_phase(probs, sizes), sizes, probs @ sizes, rng
        )
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. ``flying`` is an upper bound on the number of undecided units per source."""
    decided_dfs = []
    while True:
        units = units.withColumns(
            {
                "draw": F.xxhash64(
                    F.lit(config.seed), F.lit(len(decided_dfs)), "row_key", "repeat"
                ),
                "blocks": F.ceil(F.col("flying") / config.block_rows),
            }
        ).withColumn("block", F.pmod("draw", "blocks"))
        keys = ["source_key", "block"]
        sampled = materialize(
            repartition_for_parallelism(units, keys)
            .groupBy(keys)
            .applyInArrow(_sample_block, units.schema.toNullable())
        )
        decided_dfs.append(sampled.filter("chance IN (0, 1)"))
        units = sampled.filter("chance NOT IN (0, 1)").withColumn(
            "flying", _NUM_BALANCE_CONSTRAINTS * F.col("blocks")
        )
        if units.isEmpty():
            return union_by_name(decided_dfs)


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to rows with a ``source_size`` and a positive ``weight``.

    Uses water-filling: the words per unit of weight increase until uncapped sources absorb the budget that capped
    sources cannot use. Each iteration is a single aggregation, so this scales to as many sources as documents.
    """
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * words_per_weight <= max_words
        total_words, capped_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(~is_uncapped, F.col("source_size")))),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            )
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight),
        )
        prev_num_uncapped = num_uncapped


def _source_key() -> Column:
    """Build a non-null key that sorts in source order, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each input row to include in the mixture.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``, ``copies`` and ``row_key``.

    Each source's sampled word count is within half a document of its target. A null source is treated as its own
    source. Empty documents are sampled normally, but a source with no words has target 0 and contributes nothing.
    Duplicate rows are counted and sampled separately. The result depends on the seed, not on row order or partitioning.
    """
    word_count = (
        F.regexp_count(coalesce_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = docs.select(
        "doc_id", row_key(_IDENTITY_COLUMNS), _source_key(), word_count
    )
    units = materialize(
        repeat_rows(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("copies"))
        )
    )
    sources = units.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("flying")
    )
    # Use decimals so that the total weight does not depend on summation order.
    weights = F.lit([float(weight) for weight in config.weights]).cast(
        "array<decimal(28, 12)>"
    )
    weighted_sources = with_global_row_number(
        sources, ["source_key"], "place"
    ).withColumn(
        "weight", weights[((F.col("place") - 1) % len(config.weights)).cast("int")]
    )
    targets = compute_source_targets(
        materialize(weighted_sources), config.budget, config.max_epochs
    ).drop("place", "weight")

    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    sampled = _draw_balanced_sample(
        join_aggregate(units, targets, ["source_key"]).withColumn("chance", epochs % 1),
        config,
    )
    copies = (F.floor(epochs) + F.col("chance").cast("bigint")).alias("copies")
    return sampled.select("doc_id", "size", "source_size", "target", copies, "row_key")


def mix_corpus(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, with each document repeated as specified by ``plan_mix`` and all columns preserved."""
    copy_counts = materialize(
        plan_mix(docs, config).groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
    return select_documents(docs, row_key(_IDENTITY_COLUMNS), copy_counts)
