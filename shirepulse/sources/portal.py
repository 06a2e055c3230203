"""Paginated sources that return a JSON array of records for a given limit and offset, in a stable order.

A ``Portal`` is a lightweight config object that is serialized to executors; each task opens its own connection.
"""

import json
import urllib.parse
import urllib.request
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import Protocol, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shirepulse.errors import UnknownDatasetError
from shirepulse.frames import (
    expand_rows,
    create_literal_df,
    get_shuffle_partition_count,
)
from shirepulse.storage import files

_DUMP_INDEX = "_files.json"


class Connection(Protocol):
    """An open connection to a portal."""

    def get(self, dataset_id: str, limit: int, offset: int) -> str:
        """Return a JSON array of up to ``limit`` records, starting at ``offset``."""

    def close(self) -> None:
        """Release the connection."""


class Portal(Protocol):
    """A connection factory for a paginated source."""

    def connect(self, token: str | None, timeout: float) -> Connection:
        """Open a connection whose requests send ``token`` and time out after ``timeout`` seconds."""


@dataclass(frozen=True)
class HttpPortal:
    """An open-data portal that serves ``<base_url>/resource/<dataset_id>.json``."""

    base_url: str

    def connect(self, token: str | None, timeout: float) -> Connection:
        return _HttpConnection(self.base_url.rstrip("/"), token, timeout)


class _HttpConnection:
    def __init__(self, base_url: str, token: str | None, timeout: float) -> None:
        self._base_url = base_url
        self._token = token
        self._timeout = timeout
        self._opener = urllib.request.build_opener()

    def get(self, dataset_id: str, limit: int, offset: int) -> str:
        # Order by row id so that pages fetched in parallel do not overlap or leave gaps.
        query = urllib.parse.urlencode(
            {"$order": ":id", "$limit": limit, "$offset": offset}
        )
        resource = urllib.parse.quote(dataset_id, safe="")
        request = urllib.request.Request(
            f"{self._base_url}/resource/{resource}.json?{query}"
        )
        if self._token:
            request.add_unredirected_header("X-App-Token", self._token)
        with self._opener.open(request, timeout=self._timeout) as response:
            return response.read().decode()

    def close(self) -> None:
        self._opener.close()


def _read_footer(folder: str, name: str) -> list[tuple[str, int, int]]:
    """Return a dump file's name, first ``row_id`` and row count, or an empty list if it has no rows."""
    filesystem, path = files.locate(files.join(folder, name))
    footer = pq.read_metadata(path, filesystem=filesystem)
    return (
        [(name, footer.row_group(0).column(0).statistics.min, footer.num_rows)]
        if footer.num_rows
        else []
    )


@dataclass(frozen=True)
class DumpPortal:
    """A portal backed by bulk dataset dumps under ``root``, for clusters that cannot reach the live portal."""

    root: str

    @classmethod
    def from_records(
        cls,
        records_df: DataFrame,
        dataset_id: str,
        root: str,
        records_per_file: int = 50_000,
    ) -> Self:
        """Create a dump from unique ``row_id`` values and JSON ``payload`` strings, served in ascending id order.

        The dump is sorted Parquet with an index of file names and row counts, so a request opens only the
        files that contain its records.
        """
        spark = records_df.sparkSession
        portal = cls(files.qualify_path(spark, root))
        folder = files.join(portal.root, dataset_id)
        num_partitions = get_shuffle_partition_count(
            spark, ceil(records_df.count() / records_per_file)
        )
        sorted_df = (
            records_df.select("row_id", "payload")
            .repartitionByRange(num_partitions, "row_id")
            .sortWithinPartitions("row_id")
        )
        sorted_df.write.option("maxRecordsPerFile", records_per_file).parquet(folder)
        parquet_files = (
            (folder, name)
            for name in files.list_file_names(folder)
            if name.endswith(".parquet")
        )
        files_df = create_literal_df(spark, parquet_files, "folder string, name string")
        file_stats = expand_rows(
            files_df, _read_footer, "name string, first_id bigint, length bigint"
        ).collect()
        index = {
            row.name: row.length
            for row in sorted(file_stats, key=lambda row: row.first_id)
        }
        files.write(files.join(folder, _DUMP_INDEX), json.dumps(index).encode())
        return portal

    def connect(self, token: str | None, timeout: float) -> Connection:
        return _DumpConnection(self.root)


class _Dump:
    def __init__(self, folder: str) -> None:
        index = files.read(files.join(folder, _DUMP_INDEX))
        if index is None:
            raise UnknownDatasetError(f"{folder} holds no dump.")
        row_counts = json.loads(index)
        self._parts = [files.join(folder, name) for name in row_counts]
        self._starts = [0, *accumulate(row_counts.values())]
        self._open_part, self._payloads = None, None

    def records(self, start: int, end: int) -> list[str]:
        payloads: list[str] = []
        while (position := start + len(payloads)) < min(end, self._starts[-1]):
            part_index = bisect_right(self._starts, position) - 1
            payloads += (
                self._load(part_index)
                .slice(position - self._starts[part_index], end - position)
                .to_pylist()
            )
        return payloads

    def _load(self, part_index: int) -> pa.ChunkedArray:
        if part_index != self._open_part:
            filesystem, path = files.locate(self._parts[part_index])
            with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
                self._open_part = part_index
                self._payloads = parquet_file.read(["payload"], use_threads=False)[
                    "payload"
                ]
        return self._payloads


class _DumpConnection:
    def __init__(self, root: str) -> None:
        self._root = root
        self._dumps: dict[str, _Dump] = {}

    def get(self, dataset_id: str, limit: int, offset: int) -> str:
        if dataset_id not in self._dumps:
            self._dumps[dataset_id] = _Dump(files.join(self._root, dataset_id))
        return f"[{', '.join(self._dumps[dataset_id].records(offset, offset + limit))}]"

    def close(self) -> None:
        self._dumps.clear()
