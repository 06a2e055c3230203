"""The landing area, where every extract writes a snapshot::

    <root>/<dataset_id>/<stamp>/page_0000.json ...   one JSON array of records per file
    <root>/<dataset_id>/<stamp>/manifest.json        written last; lists the pages

``FolderArea`` reads this directory tree. ``ArchivedArea`` reads the same files packed into two tables, one row
per file, which suits long histories of small files. Read-only jobs work with either.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Protocol, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shirepulse.errors import SnapshotError
from shirepulse.frames import (
    expand_rows,
    create_literal_df,
    session_settings,
    repartition_for_parallelism,
)
from shirepulse.functions.plain_pages import PARSED, PageParser
from shirepulse.schema import SNAPSHOT_KEY, PAGE_KEY
from shirepulse.storage import files

MANIFEST = "manifest.json"
_PAGE_NAME = re.compile(r"page_[^/\x00]*\.json")
_FOLDER_SCHEMA = "dataset_id string, stamp string"
_FILE_SCHEMA = f"{_FOLDER_SCHEMA}, file_name string"
# Approximate batch size for transferring file contents between the JVM and Python.
_BATCH_BYTES = 2 * 1024 * 1024
# Each archive row holds a whole file, so Spark's default batches of thousands of rows would exhaust executor memory.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
}


def page_name(page_no: int) -> str:
    """Return the file name for a zero-based page number."""
    return f"page_{page_no:04d}.json"


def stage_path() -> Column:
    """Return a snapshot's path relative to the landing area root, ``<dataset_id>/<stamp>``."""
    return F.concat("dataset_id", F.lit("/"), "stamp")


class LandingArea(Protocol):
    """Interface for reading a landing area's files as DataFrames."""

    def narrow(self, dataset_id: str, stamp: str | None = None) -> Self:
        """Return the area filtered to one dataset, or to one of its snapshots."""

    def manifests(self) -> DataFrame:
        """Return the ``dataset_id``, ``stamp`` and ``body`` of every manifest."""

    def page_files(self, folders: DataFrame | None = None) -> DataFrame:
        """List each page's ``dataset_id``, ``stamp`` and ``file_name``, optionally limited to distinct ``folders``."""

    def pages(
        self, page_keys: DataFrame | None = None, parser: PageParser | None = None
    ) -> DataFrame:
        """Return the existing page files with their ``body``, optionally limited to distinct ``page_keys``.

        Given a ``parser``, a file-backed area returns the pages that it can parse as ``parsed`` instead of as text.
        """


def _read_in_batches(
    root: str, file_keys: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield the keys and contents of the requested files in batches, skipping missing files."""
    indices, bodies, batch_bytes = [], [], 0
    for index, file_key in enumerate(file_keys.to_pylist()):
        if (body := files.read(files.join(root, *file_key.values()))) is not None:
            indices.append(index)
            bodies.append(body)
            batch_bytes += len(body)
        if batch_bytes >= _BATCH_BYTES:
            yield file_keys.take(indices), bodies
            indices, bodies, batch_bytes = [], [], 0
    if indices:
        yield file_keys.take(indices), bodies


def _content_columns(bodies: list[bytes], parser: PageParser | None) -> list[pa.Array]:
    if parser is None:
        return [pa.array(bodies, pa.binary())]
    parsed = [parser.parse(body) for body in bodies]
    return [
        pa.array(
            [
                body if page is None else None
                for body, page in zip(bodies, parsed, strict=True)
            ],
            pa.binary(),
        ),
        pa.concat_arrays(
            [pa.nulls(1, parser.data_type) if page is None else page for page in parsed]
        ),
    ]


@dataclass(frozen=True)
class FolderArea:
    """A landing area stored as a tree of snapshot folders.

    Files are listed and read in executor tasks. Spark's built-in file sources would index all of them in driver
    memory, and would skip empty files, which must be reported as corrupt rather than missing.
    """

    spark: SparkSession
    root: str
    dataset_id: str | None = None
    stamp: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Self:
        """Return the landing area rooted at a path or URI."""
        return cls(spark, files.qualify_path(spark, root))

    @classmethod
    def of_manifest(cls, spark: SparkSession, manifest: str) -> Self:
        """Return an area limited to the snapshot with the given manifest path."""
        *parts, name = files.qualify_path(spark, manifest).rsplit("/", 3)
        if name != MANIFEST or len(parts) != 3:
            raise SnapshotError(
                f"{manifest} does not end in <dataset_id>/<stamp>/{MANIFEST}."
            )
        return cls(spark, *parts)

    def narrow(self, dataset_id: str, stamp: str | None = None) -> Self:
        return replace(self, dataset_id=dataset_id, stamp=stamp)

    def uri(self, file_name: Column) -> Column:
        """Build the URI of a file in each row's snapshot folder."""
        return F.concat_ws("/", F.lit(self.root.rstrip("/")), stage_path(), file_name)

    def manifests(self) -> DataFrame:
        return self._read(
            self._folders().withColumn("file_name", F.lit(MANIFEST))
        ).drop("file_name")

    def page_files(self, folders: DataFrame | None = None) -> DataFrame:
        root = self.root

        def list_pages(dataset_id: str, stamp: str) -> list[tuple[str, str, str]]:
            names = files.list_file_names(files.join(root, dataset_id, stamp))
            return [
                (dataset_id, stamp, name)
                for name in names
                if _PAGE_NAME.fullmatch(name)
            ]

        folders = (
            self._folders()
            if folders is None
            else repartition_for_parallelism(folders.select(SNAPSHOT_KEY), SNAPSHOT_KEY)
        )
        return expand_rows(folders, list_pages, _FILE_SCHEMA)

    def pages(
        self, page_keys: DataFrame | None = None, parser: PageParser | None = None
    ) -> DataFrame:
        page_keys = self.page_files() if page_keys is None else page_keys
        valid_page_keys = page_keys.where(
            F.col("file_name").rlike(rf"\A{_PAGE_NAME.pattern}\z")
        )
        return self._read(
            repartition_for_parallelism(valid_page_keys.select(PAGE_KEY), PAGE_KEY),
            parser,
        )

    def _folders(self) -> DataFrame:
        root = self.root
        if self.stamp:
            return create_literal_df(
                self.spark, [(self.dataset_id, self.stamp)], _FOLDER_SCHEMA
            )

        def list_stamps(dataset_id: str) -> list[tuple[str, str]]:
            return [
                (dataset_id, stamp)
                for stamp in files.list_folder_names(files.join(root, dataset_id))
            ]

        dataset_ids = (
            [self.dataset_id] if self.dataset_id else files.list_folder_names(root)
        )
        datasets = create_literal_df(self.spark, zip(dataset_ids), "dataset_id string")
        return repartition_for_parallelism(
            expand_rows(datasets, list_stamps, _FOLDER_SCHEMA), SNAPSHOT_KEY
        )

    def _read(
        self, file_keys: DataFrame, parser: PageParser | None = None
    ) -> DataFrame:
        root = self.root
        content_fields = {"body": pa.binary()} | (
            {PARSED: parser.data_type} if parser else {}
        )
        schema = pa.schema(dict.fromkeys(PAGE_KEY, pa.string()) | content_fields)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, bodies in _read_in_batches(root, batch):
                    yield pa.record_batch(
                        [*keys.columns, *_content_columns(bodies, parser)], schema
                    )

        contents_df = file_keys.mapInArrow(read_files, from_arrow_schema(schema))
        return contents_df.withColumn("body", F.col("body").cast("string"))


@dataclass(frozen=True)
class ArchivedArea:
    """A landing area packed into a table of manifests and a table of pages."""

    manifest_rows: DataFrame
    page_rows: DataFrame

    def narrow(self, dataset_id: str, stamp: str | None = None) -> Self:
        predicate = F.col("dataset_id") == dataset_id
        if stamp:
            predicate &= F.col("stamp") == stamp
        return type(self)(
            self.manifest_rows.where(predicate), self.page_rows.where(predicate)
        )

    def manifests(self) -> DataFrame:
        return self.manifest_rows.select(*SNAPSHOT_KEY, "body")

    def page_files(self, folders: DataFrame | None = None) -> DataFrame:
        page_keys = self.page_rows.select(PAGE_KEY)
        return (
            page_keys
            if folders is None
            else page_keys.join(folders, SNAPSHOT_KEY, "left_semi")
        )

    def pages(
        self, page_keys: DataFrame | None = None, parser: PageParser | None = None
    ) -> DataFrame:
        pages = self.page_rows.select(*PAGE_KEY, "body")
        # Pages compress so well that they look small enough to broadcast; a semi join never broadcasts its left side.
        return (
            pages if page_keys is None else pages.join(page_keys, PAGE_KEY, "left_semi")
        )

    def unpack(self, root: str) -> FolderArea:
        """Restore all archived files under ``root``, byte for byte."""
        area = FolderArea.at(self.page_rows.sparkSession, root)
        root = area.root

        def write_file(
            dataset_id: str, stamp: str, file_name: str, body: bytes
        ) -> list[tuple[str]]:
            files.write(files.join(root, dataset_id, stamp, file_name), body)
            return [(file_name,)]

        with session_settings(area.spark, _SMALL_BATCH_SETTINGS):
            for df in (
                self.page_rows,
                self.manifest_rows.withColumn("file_name", F.lit(MANIFEST)),
            ):
                expand_rows(
                    df.select(*PAGE_KEY, F.col("body").cast("binary")),
                    write_file,
                    "name string",
                ).count()
        return area
