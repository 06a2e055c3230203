"""Test that records round-trip byte for byte through the archive and WARC files, and that payloads are deduplicated."""

import base64
import gzip
import hashlib
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shirepulse.errors import ShirepulseError
from shirepulse.frames import create_literal_df
from shirepulse.llm import queries
from shirepulse.llm.archive import Archive
from shirepulse.llm.warc import describe_records, read_warc_files, write_warc_files
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_matches_corpus_sql, pages, write_corpus
from tests.rows import LARGE_DATA_CONF, settings

CAPTURE_TIME = datetime(2025, 4, 7, 6)
EDGE_CASE_PAGES = [
    *((page_id, "http://a.example/", "é" * 500) for page_id in (-1, 7, 3)),
    *((page_id, None, "x" * 999) for page_id in (10, 11)),
    (12, "", None),
    (13, "http://b.example/a b\r\n\r\nWARC-Type: revisit", ""),
    (14, "http://c.example/ü", "WARC/1.1\r\n\r\n\0" + "long " * 400_000 + "\r\n\r\n"),
    *[(15, "http://d.example/", "twice" * 300)] * 2,
]


def make_external_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:%d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


EXTERNAL_WARC_RECORDS = [
    make_external_warc_record(b"WARC-Type: warcinfo\r\n", b""),
    make_external_warc_record(
        b"X-Odd:   spacing \r\nContent-Type: image/png\r\n",
        bytes(range(256)) + b"\r\n\r\n\xff",
    ),
    make_external_warc_record(
        b"Content-Type: application/http\r\n", b"HTTP/1.0 200 OK\r\nA: \xe9\r\n\r\nsame"
    ),
    *[
        make_external_warc_record(
            b"Content-Type: application/http\r\n", b"HTTP/1.0 404 Gone\r\n\r\nsame"
        )
    ]
    * 2,
    make_external_warc_record(
        b"Content-Type: application/http\r\n", b"HTTP/1.0 200 cut off\r\n"
    ),
]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_corpus(spark, tmp_path, pages=EDGE_CASE_PAGES)):
        assert_matches_corpus_sql(
            queries.archive_pages(spark, data_dir), queries.ARCHIVE_PAGES_SQL, data_dir
        )


def test_pages_are_archived_as_standard_warc_records(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>é"), (2, None, "<p>é"), (None, "u", "<p>é")]
    archive = Archive.of_pages(
        pages(spark, rows), str(tmp_path / "it's here"), CAPTURE_TIME, revisit_bytes=5
    )
    digest = hashlib.sha1("<p>é".encode()).hexdigest()
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 5\r\n\r\n"
    assert min(row.record for row in archive.records().collect()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Date: 2025-04-07T06:00:00Z\r\n"
        f"WARC-Target-URI: about:blank\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http_headers) + 5}\r\n\r\n"
        f"{http_headers}<p>é\r\n\r\n"
    )
    assert_same_rows(
        describe_records(archive.records()).drop("target_uri"),
        [
            ("<urn:page:1>", "revisit", "<urn:page:2>", 5, digest),
            ("<urn:page:2>", "response", None, 5, digest),
            ("<urn:page:unknown>", "revisit", "<urn:page:2>", 5, digest),
        ],
    )
    assert archive.payloads.count() == 1


def test_external_records_round_trip_through_archive_and_warc_files(spark, tmp_path):
    records = create_literal_df(
        spark, zip([*EXTERNAL_WARC_RECORDS, None]), "record binary"
    )
    with settings(spark, LARGE_DATA_CONF):
        Archive.of_records(records, str(tmp_path / "archive"))
        archive = Archive.load(spark.newSession(), str(tmp_path / "archive"))
        written_files = write_warc_files(archive.records(), str(tmp_path / "files"))
    assert archive.payloads.count() == 2
    assert_same_rows(read_warc_files(written_files), zip(EXTERNAL_WARC_RECORDS))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "files").iterdir()
    )
    assert len(decompressed) == sum(map(len, EXTERNAL_WARC_RECORDS))
    with pytest.raises(ShirepulseError, match="already holds"):
        write_warc_files(records, str(tmp_path / "files"))


def test_resolves_revisits_by_base32_or_hex_digest(spark):
    def make_record(
        record_type: bytes, id_header: bytes, digest: bytes, block: bytes = b""
    ) -> tuple[bytes]:
        headers = (
            b"WARC-Type: %b\r\nWARC-%b: <urn:a>\r\nWARC-Payload-Digest: sha1:%b\r\n"
            % (record_type, id_header, digest)
        )
        return (make_external_warc_record(headers, block),)

    sha1 = hashlib.sha1(b"body")
    base32_digest = base64.b32encode(sha1.digest())
    hex_digest = sha1.hexdigest()
    revisits = [
        make_record(b"revisit", b"Refers-To", digest)
        for digest in (base32_digest, hex_digest.encode(), b"OTHER")
    ]
    original = make_record(b"resource", b"Record-ID", base32_digest, b"body")
    records = create_literal_df(spark, [original, original, *revisits], "record binary")
    assert_same_rows(
        describe_records(records)
        .filter("record_type = 'revisit'")
        .select("payload_bytes", "payload_digest"),
        [(4, hex_digest), (4, hex_digest), (None, None)],
    )


def test_reads_uncompressed_file_and_rejects_truncated_file(spark, tmp_path):
    path = tmp_path / "plain.warc"
    paths = create_literal_df(spark, [(str(path),)], "path string")
    path.write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    assert_same_rows(read_warc_files(paths), zip(EXTERNAL_WARC_RECORDS))
    path.write_bytes(b"".join(EXTERNAL_WARC_RECORDS)[:-9])
    with pytest.raises(PySparkException, match="cut-off"):
        read_warc_files(paths).collect()


def test_corrupted_payload_raises(spark, tmp_path):
    Archive.of_pages(pages(spark, [(1, "u", "true")]), str(tmp_path), CAPTURE_TIME)
    (part_file,) = (tmp_path / "payloads").glob("*.parquet")
    # Deliberately corrupt the payload.
    corrupted_payloads = pq.read_table(part_file).set_column(
        1, "payload", pa.array([b"fake"])
    )
    archive = Archive(
        Archive.load(spark, str(tmp_path)).heads,
        spark.createDataFrame(corrupted_payloads),
    )
    with pytest.raises(PySparkException, match="altered payload"):
        archive.records().collect()


def test_reads_payloads_with_bucketed_scans(spark, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        records = Archive.of_pages(
            pages(spark, [(1, "u", "x")]), str(tmp_path), CAPTURE_TIME
        ).records()
        assert (
            records._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Bucketed: true")
            == 2
        )
