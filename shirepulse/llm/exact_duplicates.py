"""Exact deduplication against an incremental index that supports inserts and deletes.

Two texts are duplicates if they match after removing ASCII whitespace. The normalised text is the *content*, and its
SHA-256 hash is the *digest*. The index is sharded by digest. Each shard has a cuckoo filter, its stored keys and
a bucket of contents. A digest that misses the filter is new and needs no lookup. A filter hit is looked up in the
buckets, which are never shuffled, and verified by comparing the content byte for byte.

The index scales in two ways, both by rebuilding from the stored keys: a filter that overflows is rebuilt with a larger
capacity, and the index is resharded when its shards would become too large for a single task.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shirepulse.frames import (
    join_aggregate,
    create_literal_df,
    get_parallelism,
    union_by_name,
)
from shirepulse.llm.buckets import read_buckets, write_buckets
from shirepulse.llm.cuckoo import CuckooFilter
from shirepulse.llm.rows import lowest_id_sort_key, row_key, select_documents
from shirepulse.llm.texts import WHITE_SPACE, coalesce_to_empty, map_arrow_slices
from shirepulse.storage import files
from shirepulse.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_folder,
)

_CANDIDATES_SCHEMA = "digest binary, content binary, copies bigint, chars bigint, doc_id bigint, row_key string"
_KEYS_SCHEMA = "digest binary, keep_id bigint, keep_key string"
_CONTENTS_SCHEMA = "digest binary, content binary"
_FILTERS_SCHEMA = "shard int, tags binary"
_LAYOUT_SCHEMA = "shards int, shard_texts bigint, live_texts bigint"


def _normalise_text(text: str) -> bytes:
    return text.encode().translate(None, WHITE_SPACE)


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``row_key`` and ``digest`` of each row."""

    def hash_texts(texts: pa.Array) -> list:
        return [
            [
                hashlib.sha256(_normalise_text(text)).digest()
                for text in texts.to_pylist()
            ]
        ]

    return map_arrow_slices(
        docs,
        coalesce_to_empty("text"),
        hash_texts,
        "digest binary",
        ["doc_id", row_key()],
    )


def _preaggregate_candidates(docs: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to the best row and ``copies`` count per content, limiting skew before the shuffle."""
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATES_SCHEMA))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[bytes, list[tuple]] = {}
            for row in zip(*batch.columns, strict=True):
                doc_id, key, text = (value.as_py() for value in row)
                groups.setdefault(_normalise_text(text), []).append(
                    (len(text), doc_id, key)
                )
            candidates = []
            for content, rows in groups.items():
                best = min(
                    rows, key=lambda row: (-row[0], row[1] is None, row[1] or 0, row[2])
                )
                values = (hashlib.sha256(content).digest(), content, len(rows), *best)
                candidates.append(dict(zip(schema.names, values, strict=True)))
            yield pa.RecordBatch.from_pylist(candidates, schema)

    return docs.select("doc_id", row_key(), coalesce_to_empty("text")).mapInArrow(
        aggregate_batches, _CANDIDATES_SCHEMA
    )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return (
        CuckooFilter(stored["tags"][0].as_py())
        if len(stored)
        else CuckooFilter.holding()
    )


def _probe_filter(arriving: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the incoming digests that hit the shard's stored filter or a filter of earlier incoming digests."""
    stored_filter = _load_filter(stored)
    incoming_filter = CuckooFilter.holding(capacity=len(arriving))
    misses, hits = [], set()
    for digest in arriving["digest"].to_pylist():
        if digest in incoming_filter or digest in stored_filter:
            hits.add(digest)
            continue
        misses.append(digest)
        if not incoming_filter.insert(digest):
            incoming_filter = CuckooFilter.holding(misses, 2 * len(arriving))
    return pa.table({"digest": pa.array(sorted(hits), pa.binary())})


def _build_filter_row(shard: tuple[pa.Scalar], tags: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int32()),
            "tags": pa.array([tags], pa.binary()),
        }
    )


def _update_filter(
    shard: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply inserts and deletes to a shard's filter. The returned ``tags`` is null if the filter overflowed."""
    shard_filter = _load_filter(stored)
    for digest in changes.filter(~pc.field("live"))["digest"].to_pylist():
        shard_filter.delete(digest)
    all_inserted = all(
        map(shard_filter.insert, changes.filter(pc.field("live"))["digest"].to_pylist())
    )
    return _build_filter_row(shard, shard_filter.to_bytes() if all_inserted else None)


def _rebuild_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    return _build_filter_row(
        shard, CuckooFilter.holding(keys["digest"].to_pylist()).to_bytes()
    )


@dataclass(frozen=True)
class DigestIndex:
    """An immutable snapshot of the index. Updates return a new snapshot, so any step can be retried.

    ``keys`` maps each live digest to its canonical document. ``contents`` has one bucketed segment per insert;
    deleted texts remain in these segments until ``save`` compacts them. Each task holds one shard's digests,
    which average at most ``shard_texts`` regardless of the index size.
    """

    shards: int
    shard_texts: int
    live_texts: int
    filters: DataFrame
    keys: DataFrame
    contents: tuple[DataFrame, ...] = ()

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        shards: int | None = None,
        shard_texts: int = 1_000_000,
    ) -> "DigestIndex":
        """Create an empty index, with one shard per shuffle partition by default."""
        filters, keys = (
            create_literal_df(spark, [], schema)
            for schema in (_FILTERS_SCHEMA, _KEYS_SCHEMA)
        )
        return cls(shards or get_parallelism(spark), shard_texts, 0, filters, keys)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        folder = files.qualify_path(spark, folder)
        shards, shard_texts, live_texts = (
            spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(files.join(folder, "layout"))
            .first()
        )
        return cls(
            shards,
            shard_texts,
            live_texts,
            spark.read.schema(_FILTERS_SCHEMA).parquet(files.join(folder, "filters")),
            read_buckets(
                spark, files.join(folder, "keys"), _KEYS_SCHEMA, "digest", shards
            ),
            (
                read_buckets(
                    spark,
                    files.join(folder, "contents"),
                    _CONTENTS_SCHEMA,
                    "digest",
                    shards,
                ),
            ),
        )

    def save(self, folder: str) -> None:
        """Write the live entries to a new folder. The layout is written last and serves as the commit marker."""
        spark = self.keys.sparkSession
        folder = files.qualify_path(spark, folder)
        self.filters.write.parquet(files.join(folder, "filters"))
        keys = self.keys.repartition(self.shards, "digest")
        contents = union_by_name(
            [create_literal_df(spark, [], _CONTENTS_SCHEMA), *self.contents]
        ).repartition(self.shards, "digest")
        live_contents = contents.dropDuplicates(["digest"]).join(
            keys, "digest", "left_semi"
        )
        write_buckets(keys, files.join(folder, "keys"), "digest", self.shards)
        write_buckets(
            live_contents, files.join(folder, "contents"), "digest", self.shards
        )
        layout = create_literal_df(
            spark, [(self.shards, self.shard_texts, self.live_texts)], _LAYOUT_SCHEMA
        )
        layout.write.parquet(files.join(folder, "layout"))

    def insert(self, docs: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert documents and return the updated index with one row per distinct ``digest`` in ``docs``.

        Each row has the canonical document's ``keep_id`` and ``keep_key``, and the ``group_size`` within ``docs``.
        An already indexed text keeps its canonical document. For a new text, the row with the most characters is
        chosen, with ties broken by the smallest id.
        """
        return self._with_room_for(docs.count())._inserted(docs)

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return the index without the given ``digest`` values. Digests that are not live are ignored."""
        matched_keys = self.keys.join(
            digests.select("digest").distinct(), "digest", "left_semi"
        )
        deleted_keys, count = materialize_with_count(matched_keys)
        updated = replace(
            self,
            live_texts=self.live_texts - count,
            keys=self.keys.join(deleted_keys, "digest", "left_anti"),
        )
        return updated._refiltered(deleted_keys, live=False)

    def _with_room_for(self, arriving: int) -> "DigestIndex":
        """Reshard if needed to fit ``arriving`` more texts. The shard count at least doubles to amortise rewrites."""
        required_shards = math.ceil((self.live_texts + arriving) / self.shard_texts)
        if required_shards <= self.shards:
            return self
        spark = self.keys.sparkSession
        shards = max(required_shards, 2 * self.shards)
        if not self.live_texts:
            return self.empty(spark, shards, self.shard_texts)
        folder = new_scratch_folder(spark, "index")
        resharded = replace(self, shards=shards)
        replace(
            resharded, filters=resharded._filters_from(resharded._sharded_keys())
        ).save(folder)
        return self.load(spark, folder)

    def _inserted(self, docs: DataFrame) -> tuple["DigestIndex", DataFrame]:
        spark = docs.sparkSession
        folder = new_scratch_folder(docs.sparkSession, "contents")
        write_buckets(
            _preaggregate_candidates(docs).repartition(self.shards, "digest"),
            folder,
            "digest",
            self.shards,
        )
        candidates = read_buckets(
            spark, folder, _CANDIDATES_SCHEMA, "digest", self.shards
        )
        hits = materialize(
            self._with_filters(candidates.select("digest")).applyInArrow(
                _probe_filter, "digest binary"
            )
        )

        misses = candidates.join(hits, "digest", "left_anti").select(
            "digest", "doc_id", "row_key", "copies", F.lit(True)
        )
        groups = materialize(self._verified(candidates, hits).union(misses))
        new_keys = groups.where("new").select(self.keys.columns)
        contents = (*self.contents, candidates.select("digest", "content"))
        live_texts = self.live_texts + new_keys.count()
        updated = replace(
            self,
            live_texts=live_texts,
            keys=self.keys.union(new_keys),
            contents=contents,
        )
        return updated._refiltered(new_keys, live=True), groups.drop("new")

    def _verified(self, candidates: DataFrame, hits: DataFrame) -> DataFrame:
        """Verify the filter hits and resolve the canonical document for each.

        A false positive matches no other candidate and no live key, so it is treated as new.
        """

        def filter_to_hits(df: DataFrame) -> DataFrame:
            # There are few hits, so use a shuffle hash join to avoid sorting all contents.
            return df.join(hits.hint("shuffle_hash"), "digest", "left_semi")

        groups = (
            filter_to_hits(candidates)
            .groupBy("digest")
            .agg(
                F.min(lowest_id_sort_key((-F.col("chars")).alias("shortness"))).alias(
                    "best"
                ),
                F.sum("copies").alias("group_size"),
                F.min("content").alias("content"),
                (F.min("content") == F.max("content")).alias("equal"),
            )
        )
        for segment in self.contents:
            groups = groups.join(
                filter_to_hits(segment).toDF("digest", "stored"), "digest", "left"
            )
            groups = groups.withColumn(
                "equal", F.expr("equal AND content = coalesce(stored, content)")
            ).drop("stored")
        collision_error = F.raise_error(
            F.concat(F.lit("Different contents have the digest "), F.hex("digest"))
        )
        return groups.join(filter_to_hits(self.keys), "digest", "left").select(
            "digest",
            F.when(F.isnull("keep_key"), F.col("best.doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("keep_key", "best.row_key").alias("keep_key"),
            F.when(F.col("equal"), F.col("group_size"))
            .otherwise(collision_error)
            .alias("group_size"),
            F.isnull("keep_key").alias("new"),
        )

    def _shard(self) -> Column:
        return F.pmod(F.hash("digest"), F.lit(self.shards))

    def _sharded_keys(self) -> DataFrame:
        return self.keys.select("digest", self._shard().alias("shard"))

    def _filters_from(self, sharded_keys: DataFrame) -> DataFrame:
        """Build a filter with a load factor of at most 50% for each shard in ``sharded_keys``."""
        return (
            sharded_keys.repartition(self.shards, "shard")
            .groupBy("shard")
            .applyInArrow(_rebuild_filter, _FILTERS_SCHEMA)
        )

    def _with_filters(self, df: DataFrame) -> PandasCogroupedOps:
        """Cogroup each shard's rows with its filter."""
        sharded = df.withColumn("shard", self._shard()).repartition(
            self.shards, "shard"
        )
        filters = self.filters.toDF("filter_shard", "tags").repartition(
            self.shards, "filter_shard"
        )
        return sharded.groupBy("shard").cogroup(filters.groupBy("filter_shard"))

    def _refiltered(self, changed_keys: DataFrame, live: bool) -> "DigestIndex":
        """Sync the filters with ``keys``. Only filters that overflow are rebuilt from their keys, at a larger size."""
        changes = changed_keys.select("digest", F.lit(live).alias("live"))
        filters = materialize(
            self._with_filters(changes).applyInArrow(_update_filter, _FILTERS_SCHEMA)
        )
        keys_to_rebuild = self._sharded_keys().join(
            filters.where("tags IS NULL"), "shard", "left_semi"
        )
        rebuilt_filters = materialize(self._filters_from(keys_to_rebuild))
        return replace(
            self, filters=filters.where("tags IS NOT NULL").union(rebuilt_filters)
        )


def find_exact_duplicate_groups(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Null, empty and blank texts form one group. Null ids sort last when breaking ties. Identical rows each count
    towards ``group_size`` and all get the same result.
    """
    _, groups = (index or DigestIndex.empty(docs.sparkSession)).insert(docs)
    is_canonical = (F.col("row_key") == F.col("keep_key")).alias("kept")
    return join_aggregate(compute_digests(docs), groups, ["digest"]).select(
        "doc_id", "keep_id", "group_size", is_canonical, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return each canonical document in ``docs`` once, with all its columns."""
    _, groups = (index or DigestIndex.empty(docs.sparkSession)).insert(docs)
    return select_documents(
        docs,
        row_key(),
        groups.select(F.col("keep_key").alias("row_key"), F.lit(1).alias("copies")),
    )
