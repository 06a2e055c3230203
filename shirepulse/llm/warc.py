"""Parse, read and write WARC 1.1 records stored in a binary ``record`` column.

A record consists of a *head* (the WARC header and any HTTP header), a *payload* and a trailing blank line.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.errors import ShirepulseError
from shirepulse.frames import join_aggregate, repartition_for_parallelism
from shirepulse.storage import files
from shirepulse.storage.scratch import materialize

BLANK_LINE = "\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def _extract_header_field(header: Column | str, name: str) -> Column:
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), F.lit("")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each non-null record into its WARC ``header`` text and its raw ``head`` and ``payload`` bytes."""
    # Latin-1 maps each byte to one character, so string positions equal byte positions in the record.
    decoded = (
        records.filter("record IS NOT NULL")
        .select("record", F.decode("record", "ISO-8859-1").alias("text"))
        .withColumn("header", F.left("text", F.instr("text", BLANK_LINE) + 3))
    )
    header_end = F.length("header")
    block_end = F.length("record") - len(BLANK_LINE)
    http_end = F.least(
        F.position(F.lit(BLANK_LINE), "text", header_end + 1) + 3, block_end
    )
    head_end = F.when(
        _extract_header_field("header", "Content-Type").startswith("application/http"),
        http_end,
    ).otherwise(header_end)
    return decoded.withColumn("head_end", head_end).select(
        "header",
        F.substring("record", 1, F.col("head_end")).alias("head"),
        F.substring(
            "record", F.col("head_end") + 1, block_end - F.col("head_end")
        ).alias("payload"),
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's ``record_id``, ``record_type``, ``target_uri``, ``refers_to`` and payload metadata.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the payload. A revisit inherits them from the
    record it refers to, or gets nulls if no record matches both that id and the revisit's declared digest. The digest
    may match either the computed one or the one in the original's header, which crawlers usually write in Base32.
    """
    header_fields = {
        "record_id": "Record-ID",
        "record_type": "Type",
        "target_uri": "Target-URI",
        "refers_to": "Refers-To",
    }
    metadata = materialize(
        split_records(records).select(
            *(
                _extract_header_field("header", f"WARC-{field}").alias(name)
                for name, field in header_fields.items()
            ),
            F.lower(
                F.substring_index(
                    _extract_header_field("header", "WARC-Payload-Digest"), ":", -1
                )
            ).alias("stated"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = metadata.filter(~is_revisit)
    payload_lookup = (
        originals.withColumn(
            "stated", F.explode(F.array_distinct(F.array("stated", "payload_digest")))
        )
        .groupBy(F.col("record_id").alias("refers_to"), "stated")
        .agg(F.min_by("payload_bytes", "payload_digest"), F.min("payload_digest"))
        .toDF("refers_to", "stated", *payload_cols)
    )
    resolved_revisits = join_aggregate(
        metadata.filter(is_revisit).drop(*payload_cols),
        payload_lookup,
        ["refers_to", "stated"],
        "left",
    )
    return originals.unionByName(resolved_revisits).drop("stated")


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write one ``.warc.gz`` file per partition to an empty folder, and return each ``path`` and ``records`` count.

    Each record is a separate gzip member. A file becomes visible only when complete, and a retried task overwrites it.
    """
    folder = files.qualify_path(records.sparkSession, folder)
    if files.list_file_names(folder):
        raise ShirepulseError(f"{folder} already holds files.")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = files.join(
            folder, f"archive-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        record_count = 0
        with files.output(path) as stream:
            for batch in batches:
                record_count += len(batch)
                for record in batch["record"]:
                    stream.write(
                        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                    )
        yield pa.record_batch({"path": [path], "records": [record_count]})

    non_null_records = records.select("record").filter("record IS NOT NULL")
    return materialize(
        non_null_records.mapInArrow(write_partition, "path string, records bigint")
    )


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    terminator = BLANK_LINE.encode()
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(terminator)
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block_size = int(length_match[1]) + len(terminator) if length_match else 0
        block = stream.read(block_size)
        if len(block) < block_size or not block.endswith(terminator):
            raise ValueError(
                f"{path} has a malformed or cut-off record at {header[:80]!r}"
            )
        yield header + block


def _iter_record_batches(path: str) -> Iterator[pa.RecordBatch]:
    filesystem, location = files.locate(path)
    with filesystem.open_input_stream(location, compression=None) as raw_stream:
        records = _iter_records(
            (
                gzip.open(raw_stream)
                if path.endswith(".gz")
                else io.BufferedReader(raw_stream)
            ),
            path,
        )
        while True:
            batch, batch_bytes = [], 0
            while batch_bytes < _BATCH_BYTES and (record := next(records, None)):
                batch.append(record)
                batch_bytes += len(record)
            if not batch:
                return
            yield pa.record_batch({"record": pa.array(batch, pa.binary())})


def read_warc_files(paths: DataFrame) -> DataFrame:
    """Stream every ``record`` from the plain or gzipped file at each ``path``. A corrupt file raises an error."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].drop_null().to_pylist():
                yield from _iter_record_batches(path)

    return repartition_for_parallelism(paths.select("path"), ["path"]).mapInArrow(
        read_partition, "record binary"
    )
