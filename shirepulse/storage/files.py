"""File utilities for local and shared storage, usable on both the driver and executors."""

import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shirepulse.errors import ShirepulseError
from shirepulse.frames import expand_rows, repartition_for_parallelism

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?=/)(?://([^/]*))?)?(.*)", re.DOTALL)
_COPY_BUFFER_BYTES = 4 * 1024 * 1024

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI as Spark does, so that executors use the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``. Names may come from data, so they are validated to prevent path traversal."""
    for name in names:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not a file or folder name")
    return "/".join([folder.rstrip("/"), *names])


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its file system and path. Only bare paths and ``file:`` URIs are treated as local."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    # If the URI has no authority, as in hdfs:/data, the Hadoop client uses the cluster default.
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or 'default'}/"
    if root not in _filesystem_cache:
        try:
            _filesystem_cache[root] = fs.FileSystem.from_uri(root)
        except (OSError, ValueError) as error:
            raise ShirepulseError(
                f"Tasks cannot reach single files at {uri}: {error}"
            ) from error
    filesystem, prefix = _filesystem_cache[root]
    return filesystem, f"{prefix.rstrip('/')}/{path.removeprefix('/')}"


def _list_entries(folder: str, kind: fs.FileType) -> list[str]:
    filesystem, path = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries if entry.type == kind)


def list_file_names(folder: str) -> list[str]:
    """Return the sorted names of the files directly in ``folder``, or an empty list if it does not exist."""
    return _list_entries(folder, fs.FileType.File)


def list_folder_names(folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``, or an empty list if it does not exist."""
    return _list_entries(folder, fs.FileType.Directory)


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet. This is atomic on a file system, but a copy on object stores."""
    source_path, target_path = map(
        spark._jvm.org.apache.hadoop.fs.Path, (source, target)
    )
    filesystem = source_path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise ShirepulseError(f"{source} cannot be moved to {target}.")


def read(uri: str) -> bytes | None:
    """Return the contents of a file, or ``None`` if it does not exist."""
    filesystem, path = locate(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


@contextmanager
def output(uri: str) -> Iterator[BinaryIO]:
    """Open a stream to a file that is visible only once complete, so retried or speculative tasks are safe."""
    filesystem, path = locate(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    # Remote stores may reject a move onto an existing file, so overwrite it directly in that case.
    can_move = (
        filesystem.type_name == "local" or not filesystem.get_file_info(path).is_file
    )
    write_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft" if can_move else path
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if can_move:
        filesystem.move(write_path, path)


def write(uri: str, content: bytes) -> None:
    """Write a file, creating its parent folder if needed."""
    with output(uri) as stream:
        stream.write(content)


def _copy_file(source: str, target: str) -> list[tuple[str]]:
    filesystem, path = locate(source)
    with filesystem.open_input_stream(path, compression=None) as reader, output(
        target
    ) as writer:
        shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)
    return [(target,)]


def copy_files(paths_df: DataFrame) -> int:
    """Copy each row's ``source`` file to its ``target`` on the executors and return the number of files copied."""
    return expand_rows(
        repartition_for_parallelism(paths_df.select("source", "target"), ["target"]),
        _copy_file,
        "target string",
    ).count()
