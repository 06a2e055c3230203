"""Command-line interface. Exits with 0 on success, 1 if a data quality check fails and 2 if the job is rejected."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shirepulse import queries
from shirepulse.errors import ShirepulseError
from shirepulse.functions.times import to_naive_utc
from shirepulse.operators import models, quality
from shirepulse.operators.dashboard import build_summary_cards, get_top_counties
from shirepulse.operators.history import estimates_as_of
from shirepulse.plans.backfill import backfill
from shirepulse.plans.build import BuildMode, build_models
from shirepulse.plans.export import export_all_slices, export_slice
from shirepulse.plans.extract import SourceConfig, extract_snapshot
from shirepulse.plans.load import (
    load_declared,
    load_inferred,
    quarantine_rejects,
    reload_changed,
)
from shirepulse.plans.publish import STAGE_PREFIX, publish_snapshots, get_stage_area
from shirepulse.plans.refresh import refresh_local, refresh_published
from shirepulse.session import build_session
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.landing import FolderArea
from shirepulse.sources.portal import DumpPortal, HttpPortal
from shirepulse.sources.registry import Registry
from shirepulse.sources.tables import read_table, stream_table
from shirepulse.storage import files
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.scratch import new_scratch_folder, scratch_scope
from shirepulse.storage.table import Table
from shirepulse.storage.warehouse import RAW, REJECTS, Relation, Warehouse
from shirepulse.streaming.estimates import CurrentEstimates, SliceFigures
from shirepulse.streaming.ingest import SnapshotIngest
from shirepulse.streaming.monitors import LoadGaps, WeeklyQuality

TOKEN_VARIABLE = "SHIREPULSE_PORTAL_TOKEN"

_RAW_STREAM_CLASSES = {
    "current_estimates": CurrentEstimates,
    "slice_figures": SliceFigures,
    "weekly_quality": WeeklyQuality,
    "load_gaps": LoadGaps,
}


class _Commands:
    """Subcommand handlers. Each prints its report and returns whether the data passed validation."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark, self.args = spark, args

    def extract(self) -> bool:
        """Extract a dataset from the portal into a new snapshot."""
        snapshot = extract_snapshot(
            self.spark,
            self._source(),
            self._registry(),
            self.args.dataset,
            self._landing().root,
            self.args.run_time,
        )
        print(f"Landed {snapshot.total_records:,} records: {snapshot.manifest}")
        return True

    def publish(self) -> bool:
        """Copy the latest snapshots, or the one specified by --manifest, to shared storage."""
        args = self.args
        selection = args.dataset, args.manifest
        result = publish_snapshots(
            self._landing(),
            self._registry(),
            args.shared,
            *selection,
            args.stage_prefix,
        )
        _print_rows(result.published)
        return _has_no_rejected_rows(result.refused)

    def load(self) -> bool:
        """Overwrite the raw table from the landing area, inferring its schema."""
        selection = self.args.dataset, self.args.manifest
        result = load_inferred(
            self._landing(),
            self._registry(),
            self._warehouse(),
            *selection,
            table=self._raw_table(),
        )
        print(f"Loaded {result.row_count:,} rows")
        return _has_no_rejected_rows(result.refused)

    def load_published(self) -> bool:
        """Reload the raw table from shared storage using the declared schema, and quarantine rejects."""
        stage = get_stage_area(self.spark, self.args.shared, self.args.stage_prefix)
        registry = self._registry()
        warehouse = self._warehouse()
        selection = self.args.dataset, self.args.stage_path
        result = load_declared(
            stage, registry, warehouse, *selection, table=self._raw_table()
        )
        rejects = quarantine_rejects(
            stage, registry, warehouse.table(REJECTS), *selection
        )
        print(
            f"Loaded {result.row_count:,} rows; {rejects.count():,} rejects are on record"
        )
        return _has_no_rejected_rows(result.refused)

    def reload(self) -> bool:
        """Incrementally update a raw table with one part per dataset, loading only datasets with a newer snapshot."""
        table = MultipartTable(self.spark, self.args.target)
        result = reload_changed(
            self._landing(), self._registry(), table, self.args.datasets
        )
        _print_rows(result.datasets)
        return _has_no_rejected_rows(result.refused)

    def backfill(self) -> bool:
        """Publish, load and check every valid snapshot, and store each dataset's last good mart."""
        result = backfill(
            self._landing(),
            self._registry(),
            self._catalog(),
            self.args.target,
            self.args.stage_prefix,
        )
        _print_rows(result.snapshots)
        _print_rows(result.checks.filter("violations > 0"))
        return _has_no_rejected_rows(
            result.unserved.selectExpr("dataset_id", "'nothing_to_serve'")
        )

    def as_of(self) -> bool:
        """Query a history table for the estimates as of a point in time."""
        self._deliver(
            estimates_as_of(
                Table(self.spark, self.args.history).read(),
                [to_naive_utc(self.args.as_of)],
            )
        )
        return True

    def build(self) -> bool:
        """Build, check and publish the staging, long and mart layers from the raw table."""
        result = build_models(self._warehouse(), self._catalog(), self.args.mode)
        for layer in result.layers:
            print(*layer, sep="\t")
        return result.checks.passed

    def refresh(self) -> bool:
        """Extract, load, model and validate. With --shared, stage through shared storage as in production."""
        job_kwargs = {
            "source": self._source(),
            "registry": self._registry(),
            "dataset": self.args.dataset,
            "landing_root": self._landing().root,
            "warehouse": self._warehouse(),
            "catalog": self._catalog(),
            "run_time": self.args.run_time,
        }
        if not self.args.shared:
            return refresh_local(**job_kwargs).checks.passed
        result = refresh_published(**job_kwargs, shared_root=self.args.shared)
        for step in result.steps:
            print(*step, sep="\t")
        return result.checks.passed

    def freshness(self) -> bool:
        """Check the raw table's freshness. A warning is not a failure."""
        result = quality.freshness(
            self._warehouse().table(RAW).read(), to_naive_utc(self.args.as_of)
        ).first()
        print(f"{result.status}: newest load at {result.newest_loaded_at}")
        return result.status != "error"

    def dashboard(self) -> bool:
        """Show the summary cards and top counties for the selected category, measure and year."""
        args = self.args
        staged = models.stage(self._warehouse().approved_raw())
        cards = build_summary_cards(
            staged, self._catalog(), args.category, args.label, args.year
        ).first()
        print(
            f"{args.label} in {cards.year}: {cards.counties_text} counties, {cards.with_data_text} with data"
        )
        print(f"Average {cards.mean_text}, highest {cards.max_text}")
        _print_rows(
            get_top_counties(staged, cards.year, cards.measureid).drop(
                "bar_total", "bar_pos"
            )
        )
        return True

    def export(self) -> bool:
        """Export one or all county tables as CSV."""
        args = self.args
        staged = models.stage(self._warehouse().approved_raw())
        if args.year is None and args.measure is None:
            print(*export_all_slices(staged, self._catalog(), args.target), sep="\n")
        elif args.year is None or args.measure is None:
            raise ValueError("Give both --year and --measure, or neither.")
        else:
            print(export_slice(staged, args.year, args.measure, args.target))
        return True

    def stream(self) -> bool:
        """Run a streaming job on a folder of the standard tables, updating its output under <root>/streams/."""
        spark, args = self.spark, self.args
        root = files.join(args.root, "streams", args.job)
        if args.job in _RAW_STREAM_CLASSES:
            job = _RAW_STREAM_CLASSES[args.job](spark, root)
            tables = ["raw_estimates"]
        else:
            job = SnapshotIngest(
                spark, root, Registry(read_table(spark, args.data, "dataset_registry"))
            )
            tables = ["snapshot_manifests", "snapshot_pages"]
        job.start(
            *(stream_table(spark, args.data, name) for name in tables), args.every
        ).awaitTermination()
        print(f"{job.root} is up to date")
        return True

    def query(self) -> bool:
        """Run a predefined query on a folder of the standard tables, and preview or store its result."""
        args = self.args
        query = queries.by_name()[self.args.name]
        if args.target and "target" not in inspect.signature(query).parameters:
            raise ValueError(
                f"{args.name} takes no --target; --output stores its result."
            )
        self._deliver(
            query(
                self.spark,
                args.data,
                **({"target": args.target} if args.target else {}),
            )
        )
        return True

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            table = Table(self.spark, self.args.output)
            table.replace(result)
            print(f"Stored {table.written_rows():,} rows in", *table.folders())
        else:
            result.show()

    def _source(self) -> SourceConfig:
        args = self.args
        if args.portal.startswith(("http://", "https://")):
            portal = HttpPortal(args.portal)
        else:
            records = self.spark.read.parquet(args.portal)
            dataset_id = self._registry().resolve(args.dataset)
            portal = DumpPortal.from_records(
                records, dataset_id, new_scratch_folder(self.spark, "portal")
            )
        return SourceConfig(
            portal,
            os.environ.get(TOKEN_VARIABLE),
            args.page_size,
            connections=args.connections,
        )

    def _registry(self) -> Registry:
        if "/" in self.args.registry or "=" not in self.args.registry:
            return Registry(self.spark.read.parquet(self.args.registry))
        return Registry.of(
            self.spark,
            dict(entry.split("=", 1) for entry in self.args.registry.split(",")),
        )

    def _catalog(self) -> Catalog:
        path = self.args.catalog
        return (
            Catalog.from_table(self.spark.read.parquet(path))
            if path
            else Catalog.standard()
        )

    def _landing(self) -> FolderArea:
        return FolderArea.at(self.spark, files.join(self.args.root, "landing"))

    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, files.join(self.args.root, "warehouse"), self.args.prefix
        )

    def _raw_table(self) -> Relation:
        if not self.args.table.isidentifier():
            raise ValueError(f"{self.args.table!r} is not a table name.")
        return Relation(RAW.namespace, self.args.table)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _has_no_rejected_rows(rejected_df: DataFrame) -> bool:
    _print_rows(rejected_df.selectExpr("'refused'", "*"))
    return rejected_df.isEmpty()


_OPTIONS = {
    "root": {"help": "shared folder that holds landing/ and warehouse/"},
    "registry": {
        "help": "NAME=ID[,NAME=ID...], or a Parquet table of dataset_name and dataset_id"
    },
    "dataset": {"help": "a registered dataset's name; where optional, all by default"},
    "datasets": {"nargs": "+", "help": "names of registered datasets; by default all"},
    "portal": {
        "help": f"the portal's URL, with a token in ${TOKEN_VARIABLE}, or a Parquet table of its records"
    },
    "page-size": {
        "type": int,
        "default": 1000,
        "help": "records per request and page file",
    },
    "connections": {
        "type": int,
        "help": "most requests at a time; by default one per core",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "names the snapshot; repeat it to resume a run",
    },
    "manifest": {"help": "path of the manifest.json to use instead of the latest"},
    "shared": {"help": "shared storage that holds the published snapshots"},
    "stage-path": {"help": "<dataset_id>/<stamp> to use instead of the latest"},
    "stage-prefix": {
        "default": STAGE_PREFIX,
        "help": "folder below the shared storage, such as archive/v2",
    },
    "table": {
        "default": RAW.name,
        "help": "the raw table to replace; a table per dataset keeps the others",
    },
    "history": {"help": "the --target of the query estimate_history"},
    "prefix": {"default": "health", "help": "prefix of the catalog namespaces"},
    "catalog": {"help": "Parquet table of measures to use instead of the standard 40"},
    "mode": {
        "choices": [mode.value for mode in BuildMode],
        "default": BuildMode.STRICT.value,
    },
    "as-of": {"type": datetime.fromisoformat, "help": "by default now"},
    "category": {"help": "a category of the menu"},
    "label": {"help": "a measure's label in the menu"},
    "year": {"type": int, "help": "a survey year"},
    "measure": {"help": "a measure id"},
    "target": {"help": "folder for what the job stores; a rerun replaces it"},
    "data": {"help": "folder of the standard tables"},
    "job": {"choices": [*_RAW_STREAM_CLASSES, "snapshot_ingest"]},
    "every": {
        "help": "keep running and look for input this often, such as '5 minutes'; by default catch up and stop"
    },
    "output": {"help": "table for the whole result as Parquet; a rerun replaces it"},
}

# Command -> (required options, optional options).
_COMMANDS = {
    "extract": ("root registry dataset portal", "page-size connections run-time"),
    "publish": ("root registry shared", "dataset manifest stage-prefix"),
    "load": ("root registry", "dataset manifest table prefix"),
    "load-published": (
        "root registry shared",
        "dataset stage-path stage-prefix table prefix",
    ),
    "reload": ("root registry target", "datasets"),
    "backfill": ("root registry target", "stage-prefix catalog"),
    "as-of": ("history", "as-of output"),
    "build": ("root", "mode catalog prefix"),
    "refresh": (
        "root registry dataset portal",
        "shared page-size connections run-time catalog prefix",
    ),
    "freshness": ("root", "as-of prefix"),
    "dashboard": ("root category label", "year catalog prefix"),
    "export": ("root target", "year measure catalog prefix"),
    "stream": ("root data job", "every"),
    "query": ("data", "output target"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shirepulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (required, optional) in _COMMANDS.items():
        handler = getattr(_Commands, name.replace("-", "_"))
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
    subparsers.choices["query"].add_argument(
        "name", choices=queries.by_name(), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shirepulse").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return (
                0
                if args.run(
                    _Commands(SparkSession.getActiveSession() or build_session(), args)
                )
                else 1
            )
    except (ShirepulseError, ValueError) as error:
        print(error, file=sys.stderr)
        return 2
