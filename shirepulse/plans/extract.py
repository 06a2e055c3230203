"""Extract a dataset from a paginated source and land it as a snapshot.

Executors fetch and write the pages, so no page passes through the driver. The driver only probes for the end of
the dataset with a few single-record requests, and writes the manifest once all pages have landed.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.errors import SnapshotError
from shirepulse.frames import get_parallelism
from shirepulse.functions.times import format_snapshot_timestamp
from shirepulse.sources.landing import MANIFEST, page_name
from shirepulse.sources.portal import Connection, Portal
from shirepulse.sources.registry import Registry
from shirepulse.storage import files

logger = logging.getLogger(__name__)

# Matches an escaped backslash, a surrogate pair, or one escaped character that is neither ASCII nor a surrogate.
_ESCAPE_PATTERN = re.compile(
    r"\\\\|\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f])....", re.IGNORECASE
)


@dataclass(frozen=True)
class SourceConfig:
    """Portal and pagination settings. ``connections`` caps concurrent requests and defaults to one per core."""

    portal: Portal
    token: str | None = field(default=None, repr=False)
    page_size: int = 1000
    timeout: float = 60
    connections: int | None = None

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError("A page holds at least one record.")

    def connect(self) -> closing[Connection]:
        """Open a connection as a context manager that closes it on exit, even if a request fails."""
        return closing(self.portal.connect(self.token, self.timeout))


@dataclass(frozen=True)
class Snapshot:
    """A landed snapshot."""

    dataset_id: str
    stamp: str
    manifest: str
    total_records: int


def _record_count(page: str) -> int:
    records = json.loads(page)
    if not isinstance(records, list):
        raise SnapshotError(
            f"The source answered with something other than records: {records!r}"
        )
    return len(records)


def _unescape_non_ascii(page: str) -> str:
    """Decode non-ASCII Unicode escapes, preserving everything else, including number formatting."""
    if "\\u" not in page:
        return page
    return _ESCAPE_PATTERN.sub(
        lambda match: match[0] if match[0] == "\\\\" else json.loads(f'"{match[0]}"'),
        page,
    )


def _find_last_page(source: SourceConfig, dataset_id: str, start_page: int) -> int:
    """Find the first partial or empty page at or after ``start_page``, using exponential then binary search."""
    with source.connect() as connection:

        def is_full(page_no: int) -> bool:
            last_offset = (page_no + 1) * source.page_size - 1
            return _record_count(connection.get(dataset_id, 1, last_offset)) > 0

        last_full_page, step = start_page - 1, 1
        while is_full(last_full_page + step):
            last_full_page, step = last_full_page + step, step * 2
        while step := step // 2:
            if is_full(last_full_page + step):
                last_full_page += step
        return last_full_page + 1


def _land_pages(
    spark: SparkSession,
    source: SourceConfig,
    dataset_id: str,
    folder: str,
    pages: range,
) -> DataFrame:
    """Fetch and write a range of pages on the executors, returning each ``page_no`` and its ``records`` count."""

    def fetch_and_write_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with source.connect() as connection:
            for batch in batches:
                counts = []
                for page_no in batch["id"].to_pylist():
                    page = connection.get(
                        dataset_id, source.page_size, page_no * source.page_size
                    )
                    counts.append(_record_count(page))
                    if counts[-1]:
                        files.write(
                            files.join(folder, page_name(page_no)),
                            _unescape_non_ascii(page).encode(),
                        )
                yield pa.record_batch(
                    {"page_no": batch["id"], "records": pa.array(counts, pa.int64())}
                )

    num_partitions = min(len(pages), source.connections or get_parallelism(spark))
    return spark.range(pages.start, pages.stop, 1, num_partitions).mapInArrow(
        fetch_and_write_pages, "page_no bigint, records bigint"
    )


def _land_dataset(
    spark: SparkSession, source: SourceConfig, dataset_id: str, folder: str
) -> int:
    """Land pages through the first partial one and return the record count. Continue if the dataset grows mid-run."""
    start_page = 0
    while True:
        last_page = _find_last_page(source, dataset_id, start_page)
        is_last = F.col("page_no") == last_page
        size_mismatch_count, last_page_size = (
            _land_pages(
                spark, source, dataset_id, folder, range(start_page, last_page + 1)
            )
            .agg(
                F.count_if(~is_last & (F.col("records") != source.page_size)),
                F.max(F.when(is_last, F.col("records"))),
            )
            .first()
        )
        if size_mismatch_count or last_page_size > source.page_size:
            raise SnapshotError(
                f"{dataset_id} changed during the extract, or the source ignores the page size."
            )
        if last_page_size < source.page_size:
            return last_page * source.page_size + last_page_size
        start_page = last_page + 1


def extract_snapshot(
    spark: SparkSession,
    source: SourceConfig,
    registry: Registry,
    dataset: str,
    landing_root: str,
    run_time: datetime | None = None,
) -> Snapshot:
    """Extract the named dataset to ``<landing_root>/<dataset_id>/<formatted run_time>/``.

    A failed run writes no manifest, so readers ignore its pages. Rerunning with the same ``run_time`` refetches
    all pages, unless the snapshot is already committed, in which case it is returned unchanged.
    """
    dataset_id = registry.resolve(dataset)
    timestamp = format_snapshot_timestamp(run_time)
    folder = files.join(files.qualify_path(spark, landing_root), dataset_id, timestamp)
    manifest_path = files.join(folder, MANIFEST)
    if files.read(manifest_path) is None:
        total = _land_dataset(spark, source, dataset_id, folder)
        pages = [
            page_name(offset // source.page_size)
            for offset in range(0, total, source.page_size)
        ]
        if sum(
            name.startswith("page_") for name in files.list_file_names(folder)
        ) != len(pages):
            raise SnapshotError(
                f"{folder} has pages of a longer, stopped extract. Use a later run time."
            )
        manifest = {
            "dataset_id": dataset_id,
            "extract_timestamp": timestamp,
            "total_records": total,
            "pages": pages,
        }
        files.write(manifest_path, json.dumps(manifest, indent=2).encode())
        logger.info("Landed %d records in %s", total, folder)
    return Snapshot(
        dataset_id,
        timestamp,
        manifest_path,
        json.loads(files.read(manifest_path))["total_records"],
    )
