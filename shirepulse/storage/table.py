"""A Parquet table with atomic writes whose cost is roughly proportional to the number of incoming rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shirepulse.errors import ShirepulseError
from shirepulse.frames import observe_row_count, null_safe_join, union_by_name
from shirepulse.storage import files
from shirepulse.storage.commits import CommitLog

# Above this many folders, the most recent are compacted into one to keep reads cheap.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class _TableState:
    """Table metadata stored in a commit. ``versions`` maps each active folder to its row count, oldest first."""

    versions: dict[str, int]
    schema: dict
    key: list[str] | None
    batch_id: int | None


class Table:
    """A versioned table stored under ``root``.

    Streaming writers pass their ``batch_id``, which is committed with the rows. Batches that are already
    committed are skipped, making replays idempotent. A write without a ``batch_id`` preserves the previous one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._log = CommitLog(self.root)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.latest() is not None

    def folders(self) -> list[str]:
        """Return the table's active folders, oldest first."""
        return [files.join(self.root, version) for version in self._state().versions]

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded and aborted writes, which can be expired once they have no readers."""
        active = self._state().versions
        stale = [
            name
            for name in files.list_folder_names(self.root)
            if "v" < name < max(active) and name not in active
        ]
        return [files.join(self.root, name) for name in stale]

    def written_rows(self) -> int:
        """Return the physical row count of the active folders, including rows superseded by upserts."""
        return sum(self._state().versions.values())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._rows(self._state())

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, None, batch_id, on_top=False)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, None, batch_id, on_top=True)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique on ``key``. Only the incoming rows are written (merge-on-read)."""
        self._write(rows, list(key), batch_id, on_top=True)

    def _state(self) -> _TableState:
        if (commit := self._log.latest()) is None:
            raise ShirepulseError(f"No table has been written to {self.root}.")
        return _TableState(**commit)

    def _rows(self, state: _TableState) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(state.schema))
        base, *deltas = (files.join(self.root, version) for version in state.versions)
        if not (state.key and deltas):
            return reader.parquet(base, *deltas)
        updates_df = union_by_name(
            reader.parquet(path).withColumn("_age", F.lit(-i))
            for i, path in enumerate(deltas)
        )
        is_latest = (
            F.row_number().over(Window.partitionBy(state.key).orderBy("_age")) == 1
        )
        latest_df = (
            updates_df.withColumn("_newest", is_latest)
            .filter("_newest")
            .drop("_age", "_newest")
        )
        return null_safe_join(
            reader.parquet(base), updates_df, state.key, "left_anti"
        ).unionByName(latest_df)

    def _write(
        self, rows: DataFrame, key: list[str] | None, batch_id: int | None, on_top: bool
    ) -> None:
        empty_state = _TableState({}, rows.schema.jsonValue(), key, None)
        current_state = self._state() if self.exists() else empty_state
        if (
            None not in (batch_id, current_state.batch_id)
            and batch_id <= current_state.batch_id
        ):
            return
        base_state = current_state if on_top else empty_state
        if len(base_state.versions) > 1 and base_state.key != key:
            raise ShirepulseError(
                f"{self.root} takes either appends or upserts on one key, not both."
            )
        if base_state.versions:
            rows = rows.select(
                [
                    F.col(field.name).cast(field.dataType)
                    for field in StructType.fromJson(base_state.schema)
                ]
            )
        new_state = self._commit(
            rows,
            replace(
                base_state,
                key=key,
                batch_id=current_state.batch_id if batch_id is None else batch_id,
            ),
        )
        if len(new_state.versions) > MAX_FOLDERS:
            self._fold(new_state)

    def _commit(self, rows: DataFrame, base_state: _TableState) -> _TableState:
        version = self._log.unused_version()
        rows, get_row_count = observe_row_count(rows)
        rows.write.parquet(files.join(self.root, version))
        new_state = replace(
            base_state, versions={**base_state.versions, version: get_row_count()}
        )
        self._log.add(asdict(new_state))
        return new_state

    def _fold(self, state: _TableState) -> None:
        """Compact the most recent folders. A large one is rewritten only once newer folders total half its rows."""
        retained = list(state.versions.items())
        to_compact = []
        while retained and (
            len(to_compact) < 2
            or retained[-1][1] <= 2 * sum(num_rows for _, num_rows in to_compact)
        ):
            to_compact.insert(0, retained.pop())
        self._commit(
            self._rows(replace(state, versions=dict(to_compact))),
            replace(state, versions=dict(retained)),
        )
