"""Intermediate results in the cluster's shared ``spark.checkpoint.dir``, where they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shirepulse.errors import ShirepulseError
from shirepulse.frames import observe_row_count
from shirepulse.storage import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders_in_scope: ContextVar[list[str]] = ContextVar("folders_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ShirepulseError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="shirepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder URI on shared storage."""
    folder = files.join(
        files.qualify_path(spark, _get_scratch_root(spark)),
        f"{prefix}-{uuid.uuid4().hex}",
    )
    _folders_in_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the folders that ``new_scratch_folder`` allocated within the block."""
    scratch_folders: list[str] = []
    token = _folders_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for filesystem, path in map(files.locate, scratch_folders):
            with suppress(FileNotFoundError):
                filesystem.delete_dir(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def release_finished_plans(spark: SparkSession) -> None:
    """Trigger a JVM GC on the driver. Useful in long pipelines, as Spark frees unused broadcasts only after a GC."""
    spark._jvm.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, enabling column pruning and accurate size statistics."""
    folder = new_scratch_folder(df.sparkSession, "rows")
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    df, get_row_count = observe_row_count(df)
    return materialize(df), get_row_count()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving its partitioning and order. Cheaper than ``materialize`` for small DataFrames."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()
