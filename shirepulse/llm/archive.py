"""A content-addressed web archive: payloads are deduplicated by SHA-256 and stored separately from the raw headers.

Records are reconstructed by joining headers to payloads and verifying each payload's digest. Payloads
are bucketed by digest, so they are shuffled once on write and not on read.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.frames import (
    join_aggregate,
    create_literal_df,
    get_parallelism,
    union_by_name,
)
from shirepulse.llm.buckets import read_buckets, write_buckets
from shirepulse.llm.texts import coalesce_to_empty
from shirepulse.llm.warc import BLANK_LINE, split_records
from shirepulse.storage import files
from shirepulse.storage.scratch import materialize

_HEADS_SCHEMA = "head binary, digest binary, shared boolean"
_PAYLOADS_SCHEMA = "digest binary, payload binary"
# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-256 digest, or null for an empty payload."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256))).alias("digest")


def _record_id(page_id_col: str) -> Column:
    return F.concat(
        F.lit("<urn:page:"),
        F.coalesce(F.col(page_id_col).cast("string"), F.lit("unknown")),
        F.lit(">"),
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``Archive.of_pages``. Return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block with its trailing blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(BLANK_LINE))


def _build_page_headers(is_revisit: Column, captured_at: datetime) -> Column:
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("bytes")},
    )
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for unsafe_char in " \t\r\n":
        uri = F.replace(uri, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("bytes")),
    }
    return (
        F.concat(_format_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("head")
    )


@dataclass(frozen=True)
class Archive:
    """A stored archive. ``heads`` has one row per record and ``payloads`` has one row per distinct payload."""

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records_df: DataFrame, path: str) -> "Archive":
        """Write WARC records of any type to a new directory. Duplicate records are preserved."""
        parts_df = split_records(records_df)
        return cls._store(
            materialize(parts_df.select("head", _payload_digest("payload"))),
            parts_df,
            path,
        )

    @classmethod
    def of_pages(
        cls,
        pages_df: DataFrame,
        path: str,
        captured_at: datetime,
        revisit_bytes: int = 1000,
    ) -> "Archive":
        """Write one record per page to a new directory, with UTF-8 ``html`` as the payload and a UTC capture time.

        Among pages sharing a payload of at least ``revisit_bytes``, the one with the largest ``page_id`` becomes a
        response record and the rest become revisit records. Null html becomes an empty payload, a null url becomes
        ``about:blank``, and null ids sort lowest. Duplicate rows produce duplicate records.
        """
        pages_df = pages_df.select(
            "page_id", "url", coalesce_to_empty("html").cast("binary").alias("payload")
        )
        metadata_cols = [
            _payload_digest("payload"),
            F.sha1("payload").alias("sha1"),
            F.length("payload").alias("bytes"),
        ]
        metadata_df = materialize(pages_df.select("page_id", "url", *metadata_cols))
        originals_df = (
            metadata_df.filter(F.col("bytes") >= revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
            .filter("pages > 1")
        )
        is_revisit = F.col("original_id").isNotNull() & ~F.col("page_id").eqNullSafe(
            F.col("original_id")
        )
        headers_df = join_aggregate(
            metadata_df, originals_df, ["digest"], "left"
        ).select(
            _build_page_headers(is_revisit, captured_at),
            F.when(~is_revisit, F.col("digest")).alias("digest"),
        )
        return cls._store(materialize(headers_df), pages_df, path)

    @classmethod
    def _store(
        cls, headers_df: DataFrame, payloads_df: DataFrame, path: str
    ) -> "Archive":
        """Write the archive and load it back. The layout is written last and serves as the commit marker."""
        spark = headers_df.sparkSession
        path = files.qualify_path(spark, path)
        num_buckets = get_parallelism(spark)
        hashed_df = payloads_df.filter(F.length("payload") > 0).select(
            _payload_digest("payload"), "payload"
        )
        write_buckets(
            hashed_df.dropDuplicates(["digest"]),
            files.join(path, "payloads"),
            "digest",
            num_buckets,
        )
        shared_df = (
            headers_df.groupBy("digest")
            .agg((F.count("*") > 1).alias("shared"))
            .filter("shared")
        )
        join_aggregate(headers_df, shared_df, ["digest"], "left").fillna(
            False
        ).write.parquet(files.join(path, "heads"))
        create_literal_df(spark, [(num_buckets,)], "buckets int").write.parquet(
            files.join(path, "layout")
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Archive":
        """Load an existing archive from ``path``."""
        path = files.qualify_path(spark, path)
        num_buckets = (
            spark.read.schema("buckets int")
            .parquet(files.join(path, "layout"))
            .first()["buckets"]
        )
        return cls(
            spark.read.schema(_HEADS_SCHEMA).parquet(files.join(path, "heads")),
            read_buckets(
                spark,
                files.join(path, "payloads"),
                _PAYLOADS_SCHEMA,
                "digest",
                num_buckets,
            ),
        )

    def records(self) -> DataFrame:
        """Every ``record``, byte for byte. A missing or altered payload is an error.

        A head that has its payload to itself travels to that payload's bucket. Payloads that many heads may share
        leave their buckets instead, for a join that Spark can split.
        """
        shared_headers_df = self.heads.filter("shared")
        shared_payloads_df = self.payloads.join(
            shared_headers_df.select("digest").distinct(), "digest", "left_semi"
        )
        parts_df = union_by_name(
            [
                self.heads.filter("digest IS NULL"),
                self.heads.filter("digest IS NOT NULL AND NOT shared").join(
                    self.payloads, "digest", "left"
                ),
                join_aggregate(
                    shared_headers_df, shared_payloads_df, ["digest"], "left"
                ),
            ]
        )
        record = F.concat(
            "head", F.coalesce("payload", F.lit(b"")), F.lit(BLANK_LINE.encode())
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("Missing or altered payload "), F.hex("digest"))
        )
        digest_matches = _payload_digest("payload").eqNullSafe(F.col("digest"))
        return parts_df.select(
            F.when(digest_matches, record).otherwise(integrity_error).alias("record")
        )
