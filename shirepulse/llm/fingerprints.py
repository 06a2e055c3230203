"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), using only built-in Spark functions.

A sketch is the sorted array of a set's ``size`` smallest shingle hashes. Sketches are mergeable, so texts,
documents and whole sources can be sketched incrementally. A sketch with fewer than ``size`` hashes contains its
entire set, and estimates from such sketches are exact.

Words are split on ASCII whitespace and are not normalised. A text shorter than a shingle counts as one shingle;
a null text or one without words produces an empty sketch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shirepulse.frames import null_safe_join
from shirepulse.llm.texts import WORD_PATTERN, coalesce_to_empty

_HEX_DIGITS = 16


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it at each reference in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketch configuration. Only sketches with the same configuration can be combined.

    The estimation error is at most about ``1 / sqrt(size)``. Long texts are processed in chunks of
    ``part_shingles`` shingles, which bounds memory without changing the result.
    """

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def _bottom(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def merge(self, a: Column | str, b: Column | str) -> Column:
        """Merge two sketches into a sketch of the union of their sets."""
        return self._bottom(F.concat(a, b))

    def of_text(self, text: Column | str) -> Column:
        """Compute the sketch of an entire text."""

        def sketch_words(words: Column) -> Column:
            num_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))

            def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
                starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + self.part_shingles - 1, num_shingles),
                )
                hashes = F.transform(
                    starts,
                    lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
                )
                return self.merge(sketch, hashes)

            chunk_starts = F.sequence(F.lit(1), num_shingles, F.lit(self.part_shingles))
            return F.when(
                F.size(words) > 0,
                F.aggregate(chunk_starts, _empty_sketch(), merge_chunk),
            ).otherwise(_empty_sketch())

        return _evaluate_once(
            F.regexp_extract_all(coalesce_to_empty(text), F.lit(WORD_PATTERN), 0),
            sketch_words,
        )

    def _reach(self, sketch: Column | str) -> Column:
        """Return the threshold up to which the sketch contains every hash in its set."""
        return F.coalesce(F.get(sketch, self.size - 1), F.lit(2**63 - 1))

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles from the density of the smallest hashes."""
        hash_space_fraction = self._reach(sketch) / 2.0**64 + 0.5
        return F.when(
            F.size(sketch) < self.size, F.size(sketch).cast("double")
        ).otherwise((self.size - 1) / hash_space_fraction)

    def _seen_by_both(self, a: Column | str, b: Column | str) -> Column:
        """Count the hashes in ``a`` that are at or below the thresholds of both sketches."""
        return _evaluate_once(
            F.least(self._reach(a), self._reach(b)),
            lambda threshold: F.size(F.filter(a, lambda h: h <= threshold)),
        )

    def resemblance(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the Jaccard similarity. Two empty sets have a similarity of 1."""
        intersection_size = F.size(F.array_intersect(a, b))
        total_size = self._seen_by_both(a, b) + self._seen_by_both(b, a)
        return _evaluate_once(
            intersection_size,
            lambda overlap: F.coalesce(
                F.try_divide(overlap, total_size - overlap), F.lit(1.0)
            ),
        )

    def containment(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the fraction of ``a``'s shingles that are also in ``b``; 1 if ``a`` is empty.

        The result is null if ``b``'s set is so much larger that every hash in ``a`` exceeds its threshold.
        """
        fraction = F.try_divide(
            F.size(F.array_intersect(a, b)), self._seen_by_both(a, b)
        )
        return F.when(F.size(a) == 0, 1.0).otherwise(fraction)

    def merge_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group by ``keys`` and merge each group's ``sketch`` values. Null keys are grouped like any other value.

        Each task emits only its smallest distinct hashes, so heavily skewed groups are safe.
        """
        key_aliases = [f"_{position}" for position in range(len(keys))]
        df = df.select(*keys, "sketch").toDF(*key_aliases, "sketch")
        merged = (
            df.select(*key_aliases, F.explode("sketch").alias("hash"))
            .distinct()
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy(key_aliases).orderBy("hash")),
            )
            .filter(F.col("place") <= self.size)
            .groupBy(key_aliases)
            .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        )
        groups = null_safe_join(
            df.select(key_aliases).distinct(), merged, key_aliases, "left"
        )
        return groups.select(*key_aliases, F.coalesce("sketch", _empty_sketch())).toDF(
            *keys, "sketch"
        )


def encode_fingerprint(sketch: Column | str) -> Column:
    """Encode a sketch as a fingerprint string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def decode_fingerprint(fingerprint: Column | str) -> Column:
    """Decode a fingerprint string back into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        hex_hashes, lambda digits: F.conv(digits, 16, -10).cast("bigint")
    )


def sketch_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and estimated ``distinct_shingles`` for each row, including duplicates."""
    sketches = docs.select("doc_id", sketcher.of_text("text").alias("sketch"))
    return sketches.withColumn("distinct_shingles", sketcher.distinct_count("sketch"))
