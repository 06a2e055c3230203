"""A Parquet table of named parts (logical partitions), any subset of which can be overwritten atomically.

To avoid the overhead of small files, the parts of a write are hashed into a few bucket folders. Each row is tagged
with its version and part, and is visible only while the latest commit references that pair. Superseded rows remain
in their files and are filtered out on read; overwriting all parts with the table's own rows compacts the table.
"""

import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shirepulse.errors import ShirepulseError
from shirepulse.frames import create_literal_df, quote_name, union_by_name
from shirepulse.storage import files
from shirepulse.storage.commits import CommitLog

_PART_COLUMN = "_part"
_FOLDERS_PER_WRITE = 16


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class MultipartTable:
    """A multipart table stored under ``root``. Each part has a label, such as its source snapshot."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._log = CommitLog(self.root)

    def _state(self) -> dict:
        return self._log.latest() or {"parts": {}, "schemas": []}

    def labels(self) -> dict[str, str | None]:
        """Return the label of every part by name, including empty parts."""
        return {name: part["label"] for name, part in self._state()["parts"].items()}

    def folders(self) -> dict[str, str]:
        """Return each part's data folder, which may be shared with other parts. Empty parts may be omitted."""
        parts = self._state()["parts"]
        return {
            name: files.join(self.root, *part["folder"])
            for name, part in parts.items()
            if part["folder"]
        }

    def replace_parts(
        self, df: DataFrame, part: Column, labels: Mapping[str, str | None]
    ) -> None:
        """Overwrite each part in ``labels`` with the rows whose ``part`` matches its name, emptying it if none do."""
        state = self._state()
        version = self._log.unused_version()
        bucket_col = _unique_column_name(df, "_group")
        tags = {
            _PART_COLUMN: F.concat(F.lit(f"{version}/"), part),
            bucket_col: F.crc32(part) % _FOLDERS_PER_WRITE,
        }
        # Rebalance so that a small bucket is written as one file and a large one is split across tasks.
        bucketed_df = (
            df.withColumns(tags)
            .hint("rebalance", bucket_col)
            .sortWithinPartitions(bucket_col, _PART_COLUMN)
        )
        bucketed_df.write.partitionBy(bucket_col).parquet(
            files.join(self.root, version)
        )
        written_folders = set(files.list_folder_names(files.join(self.root, version)))
        if (schema := df.schema.toNullable().jsonValue()) not in state["schemas"]:
            state["schemas"].append(schema)
        for name, label in labels.items():
            folder = f"{bucket_col}={zlib.crc32(name.encode()) % _FOLDERS_PER_WRITE}"
            location = [version, folder] if folder in written_folders else None
            state["parts"][name] = {
                "label": label,
                "folder": location,
                "schema": state["schemas"].index(schema),
            }
        self._log.add(state)

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named parts (default: all). Columns merge by name, cast to variant if any write used that type."""
        state = self._state()
        if not state["schemas"]:
            raise ShirepulseError(f"No table has been written to {self.root}.")
        parts = {name: part for name, part in state["parts"].items() if part["folder"]}
        selected_names = sorted(
            parts.keys() if names is None else parts.keys() & set(names)
        )
        dfs = []
        for schema_id, schema in enumerate(state["schemas"]):
            locations = {
                name: parts[name]["folder"]
                for name in selected_names
                if parts[name]["schema"] == schema_id
            }
            dfs.append(self._rows(locations, schema))
        variant_cols = {
            name for df in dfs for name, dtype in df.dtypes if dtype == "variant"
        }
        return union_by_name(
            df.withColumns(
                {
                    name: F.col(quote_name(name)).cast("variant")
                    for name in variant_cols & set(df.columns)
                }
            )
            for df in dfs
        )

    def _rows(self, locations: Mapping[str, list[str]], schema: dict) -> DataFrame:
        """Read parts that share a schema, given the version and folder of each."""
        paths = sorted(
            {files.join(self.root, *location) for location in locations.values()}
        )
        df = self.spark.read.schema(
            StructType.fromJson(schema).add(_PART_COLUMN, StringType())
        ).parquet(*paths)
        # Untagged rows come from legacy tables, where each part has its own folder.
        active_tags = [
            None,
            *(f"{version}/{name}" for name, (version, _) in locations.items()),
        ]
        active_tags_df = F.broadcast(
            create_literal_df(self.spark, zip(active_tags), "tag string")
        )
        return df.join(
            active_tags_df,
            df[_PART_COLUMN].eqNullSafe(active_tags_df["tag"]),
            "left_semi",
        ).drop(_PART_COLUMN)
