"""Warehouse tables and their registration as tables and views in the session catalog."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shirepulse.errors import ShirepulseError
from shirepulse.frames import quote_name
from shirepulse.storage import files
from shirepulse.storage.commits import CommitLog
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.table import Table


class Relation(NamedTuple):
    """A table or view identifier, without the warehouse's namespace prefix."""

    namespace: str
    name: str


RAW = Relation("raw", "estimates")
REJECTS = Relation("raw", "rejects")
STAGING = Relation("staging", "estimates")
LONG_MEASURES = Relation("intermediate", "long_measures")
MART = Relation("marts", "county_health")


def parquet_relation(spark: SparkSession, path: str) -> str:
    """Return the SQL identifier for querying a Parquet path directly, without a catalog entry."""
    return f"parquet.{quote_name(files.qualify_path(spark, path))}"


class Warehouse:
    """Tables stored under ``<root>/<namespace>/<name>`` and exposed in SQL as ``<prefix>_<namespace>.<name>``.

    Warehouses that share a catalog, such as development and production, need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "health") -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", prefix):
            raise ValueError(
                f"A namespace prefix is a lower-case SQL name, not {prefix!r}."
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    def sql_name(self, relation: Relation) -> str:
        """Return the qualified name for use in SQL and ``spark.table``."""
        return f"{self.prefix}_{relation.namespace}.{relation.name}"

    def table(self, relation: Relation) -> Table:
        """Return the relation's path-based table, which does not require a catalog."""
        return Table(self.spark, files.join(self.root, *relation))

    def parted_table(self, relation: Relation) -> MultipartTable:
        """Return the multipart table for a relation whose parts are overwritten independently."""
        return MultipartTable(self.spark, files.join(self.root, *relation))

    def approve_raw(self, raw_name: str) -> None:
        """Record ``raw_name`` as the latest SQL relation approved as the source of the long view."""
        CommitLog(files.join(self.root, *LONG_MEASURES)).add({"raw": raw_name})

    def approved_raw(self) -> DataFrame:
        """Read the raw rows backing the long view. Their folder must be retained even if a later load supersedes it."""
        if (
            approval := CommitLog(files.join(self.root, *LONG_MEASURES)).latest()
        ) is None:
            raise ShirepulseError(f"No build has passed in {self.root}.")
        return self.spark.sql(f"SELECT * FROM {approval['raw']}")

    def publish_view(self, relation: Relation, query: str) -> DataFrame:
        """Create or replace a permanent view and return it as a DataFrame."""
        self._create_namespace(relation)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(relation)} AS {query}")
        return self.spark.table(self.sql_name(relation))

    def publish_table(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as a DataFrame. Readers see the old rows until the write completes."""
        self.table(relation).replace(df)
        return self.attach(relation)

    def attach(self, relation: Relation) -> DataFrame:
        """Register a stored table in the catalog. Sessions without a persistent catalog must call this first."""
        table = self.table(relation)
        name = self.sql_name(relation)
        catalog = self.spark.catalog
        (folder,) = table.folders()
        schema = table.read().schema
        self._create_namespace(relation)
        is_registered = catalog.tableExists(name)
        if is_registered and catalog.getTable(name).tableType != "EXTERNAL":
            raise ShirepulseError(
                f"{name} exists and does not belong to this warehouse."
            )
        if is_registered and self.spark.table(name).schema == schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=folder)
        else:
            # Dropping an external table removes only its catalog entry, not its data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            catalog.createTable(name, path=folder, source="parquet", schema=schema)
        catalog.refreshTable(name)
        return self.spark.table(name)

    def _create_namespace(self, relation: Relation) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}_{relation.namespace} LOCATION {{folder}}",
            folder=files.join(self.root, relation.namespace),
        )
