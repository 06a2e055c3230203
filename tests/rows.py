"""Builders for small test inputs. All counties and values are synthetic."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shirepulse.operators.models import stage
from shirepulse.schema import BUSINESS_COLUMNS, LOADED_AT
from shirepulse.sources.catalog import Catalog
from shirepulse.sources.landing import ArchivedArea, page_name
from shirepulse.sources.tables import table_path

MONDAY = datetime(2025, 1, 6, 9)

_TIMESTAMP_TYPE = pa.timestamp("us")
_POINT_TYPE = pa.struct({"type": pa.string(), "coordinates": pa.list_(pa.float64())})


def _make_schema(texts: Sequence[str], **typed_fields: pa.DataType) -> pa.Schema:
    return pa.schema({**dict.fromkeys(texts, pa.string()), **typed_fields})


ARROW_SCHEMAS = {
    "raw_estimates": _make_schema(
        BUSINESS_COLUMNS,
        geolocation=_POINT_TYPE,
        computed_region=pa.string(),
        _loaded_at=_TIMESTAMP_TYPE,
    ),
    "portal_records": _make_schema(["payload"], row_id=pa.int64()),
    "snapshot_pages": _make_schema(
        ["dataset_id", "stamp", "file_name", "body"], arrived_at=_TIMESTAMP_TYPE
    ),
    "snapshot_manifests": _make_schema(
        ["dataset_id", "stamp", "body"], arrived_at=_TIMESTAMP_TYPE
    ),
    "dataset_registry": _make_schema(["dataset_id", "dataset_name"]),
    "county_boundaries": _make_schema(["feature_id", "feature_name", "geometry_json"]),
    "measure_catalog": _make_schema(
        ["measureid", "category", "display_label", "mart_column"],
        **dict.fromkeys(["category_pos", "label_pos", "mart_pos"], pa.int32()),
    ),
}


def record(
    locationid: str | None = "01001", data_value: object = "10.0", **changes: object
) -> dict:
    """Build a valid portal record, then override its fields with ``changes``."""
    return {
        "year": "2023",
        "stateabbr": "QA",
        "statedesc": "Quland",
        "locationname": f"Shire {locationid}",
        "locationid": locationid,
        "category": "Health Outcomes",
        "measureid": "DIABETES",
        "datavaluetypeid": "AgeAdjPrv",
        "data_value": data_value,
        "totalpopulation": "1000",
        "totalpop18plus": "800",
        **changes,
    }


def limits(low: object, high: object) -> dict:
    """Return the confidence interval fields for a record."""
    return {"low_confidence_limit": str(low), "high_confidence_limit": str(high)}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    defaults = {LOADED_AT: MONDAY, "arrived_at": MONDAY}
    return pa.Table.from_pylist(
        [{**defaults, **row} for row in rows], ARROW_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "raw_estimates", rows)


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage(make_raw_df(spark, rows))


def stamp(week: int) -> str:
    return f"202502{7 * week - 4:02d}T020000Z"


def page(
    dataset_id: str, week: int, page_no: int, content: list | str, **overrides: object
) -> dict:
    """Build a page file row. A list is serialized to JSON; a string is used as the body unchanged."""
    body = (
        content if isinstance(content, str) else json.dumps(content, ensure_ascii=False)
    )
    return {
        "dataset_id": dataset_id,
        "stamp": stamp(week),
        "file_name": page_name(page_no),
        "body": body,
        **overrides,
    }


def manifest(
    dataset_id: str,
    week: int,
    total_records: object,
    pages: Iterable[object],
    **overrides: object,
) -> dict:
    """Build a manifest file row. Integers in ``pages`` are converted to page file names."""
    page_names = [
        page_name(entry) if isinstance(entry, int) else entry for entry in pages
    ]
    body = json.dumps(
        {"dataset_id": dataset_id, "total_records": total_records, "pages": page_names},
        indent=2,
    )
    return {"dataset_id": dataset_id, "stamp": stamp(week), "body": body, **overrides}


def make_snapshot_files(dataset_id: str, week: int, *records: dict) -> list[dict]:
    """Build the page and manifest files for a valid snapshot."""
    return [
        page(dataset_id, week, 0, list(records)),
        manifest(dataset_id, week, len(records), [0]),
    ]


def archive(spark: SparkSession, *files: dict) -> ArchivedArea:
    """Build an archived landing area from the given page and manifest files."""
    return ArchivedArea(
        make_df(
            spark,
            "snapshot_manifests",
            (file for file in files if "file_name" not in file),
        ),
        make_df(
            spark, "snapshot_pages", (file for file in files if "file_name" in file)
        ),
    )


def make_square(x: float, y: float, size: float = 1) -> list[list[float]]:
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def make_feature(feature_id: str | None, *rings: list) -> dict:
    return {
        "feature_id": feature_id,
        "geometry_json": json.dumps({"type": "Polygon", "coordinates": rings}),
    }


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Unless provided, the catalog is the standard one and the rest are empty."""
    measures = [
        {**measure._asdict(), "mart_pos": n}
        for n, measure in enumerate(Catalog.standard(), 1)
    ]
    for table_name, rows in {
        **dict.fromkeys(ARROW_SCHEMAS, ()),
        "measure_catalog": measures,
        **tables,
    }.items():
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_path(str(folder), table_name),
            row_group_size=200,
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
