"""Tests that parsing pages on read produces the same rows as parsing their raw text afterwards."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirepulse.frames import union_by_name
from shirepulse.operators import discovery, pages
from shirepulse.queries import ingest
from shirepulse.sources.landing import FolderArea
from tests.rows import archive, page, record, make_snapshot_files
from tests.test_json_text import generate_mutations

# Synthetic test data, some of it intentionally malformed.
SEED_PAGES = [
    '[{"year": "2023", "data_value": 12.50, "geolocation": {"type": "Point", "coordinates": [-90.125, 4e1]}}, {}]',
    r'[{"year": 1, "year": -0, "Year": "é \" \u0022 #", "a\"b": 1.0e3, "measure": null, "keys": null, "note": "[1]"}]',
    '[{"locationid": "{x", "note": 7}, {"geolocation": null, "point": "", "values": " "}]',
]
EDGE_CASE_VALUES = [
    "true",
    "NaN",
    "[1.50]",
    '{"c": 1, "c": 2}',
    r'"\ud800"',
    r'"\ud83d\ude00"',
    r'"\u0000"',
    "1e999",
]
EDGE_CASE_COORDINATES = [
    "[1, 2]",
    "[-0.0, 1e-7]",
    "[1.5]",
    "[1.5, 2.5, 3.5]",
    '["1.5", "2.5"]',
    "[1.5, null]",
    "[1e999, 0.5]",
]


@pytest.fixture(scope="module")
def area(spark, tmp_path_factory) -> FolderArea:
    bodies = [
        *generate_mutations(SEED_PAGES, 600),
        "[]",
        "",
        "{}",
        "[null]",
        "[[]]",
        '[{"year": "1"}, 5]',
        "\ufeff[{}]",
    ]
    bodies += [
        f'[{{"{key}": {value}}}]'
        for key in ("year", "note", "geolocation")
        for value in EDGE_CASE_VALUES
    ]
    bodies += [
        f'[{{"geolocation": {{"coordinates": {coords}, "type": "Point"}}}}]'
        for coords in EDGE_CASE_COORDINATES
    ]
    bodies += [
        f'[{{"geolocation": {{"type": {geo_type}, "coordinates": [1.5, 2.5]}}}}]'
        for geo_type in ("5", "-5", "null")
    ]
    files = [page(str(n), 1, 0, body) for n, body in enumerate(bodies)]
    return archive(spark, *files).unpack(str(tmp_path_factory.mktemp("pages")))


@pytest.fixture(scope="module")
def partly_plain_dir(tables) -> str:
    plain_record = record(
        data_value=12.5,
        geolocation={"type": "Point", "coordinates": [-90.5, 40.25]},
        zone="7",
    )
    return tables(
        files=[
            *make_snapshot_files("plain", 1, plain_record),
            *make_snapshot_files("nested", 1, record(measure=["a"])),
        ]
    )


@pytest.fixture
def read_as_text(monkeypatch) -> Callable[[], set[str]]:
    """Return a callable that reports which datasets had raw page text sent to the JVM."""
    captured_dfs = []
    original_pages = FolderArea.pages

    def spy_pages(*args) -> DataFrame:
        captured_dfs.append(original_pages(*args))
        return captured_dfs[-1]

    def get_dataset_ids() -> set[str]:
        unparsed_df = union_by_name(
            df.filter("body IS NOT NULL").select("dataset_id") for df in captured_dfs
        )
        return {row.dataset_id for row in unparsed_df.collect()}

    monkeypatch.setattr(FolderArea, "pages", spy_pages)
    return get_dataset_ids


def assert_equivalent(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.schema == expected.schema
    actual, expected = (
        sorted(df.select(F.to_json(F.struct("*"))).collect())
        for df in (actual, expected)
    )
    assert actual == expected


def test_inferred_columns_match_across_parsing_paths(area):
    def infer_columns_with(*parser) -> DataFrame:
        return discovery.infer_columns(
            discovery.parse_records(area.pages(None, *parser))
        )

    assert_equivalent(
        infer_columns_with(discovery.ALL_FIELDS_PARSER), infer_columns_with()
    )


def test_reload_parses_plain_pages_on_read(spark, partly_plain_dir, read_as_text):
    assert ingest.reload_changed_datasets(spark, partly_plain_dir).count() == 2
    assert read_as_text() == {"nested"}


def test_record_counts_and_business_fields_match_across_parsing_paths(area):
    assert_equivalent(
        pages.count_records(area.pages(None, pages.RECORD_COUNT_PARSER)),
        pages.count_records(area.pages()),
    )
    assert_equivalent(
        pages.explode_page_records(area.pages(None, pages.BUSINESS_FIELDS_PARSER)),
        pages.explode_page_records(area.pages()),
    )


def test_backfill_parses_plain_pages_on_read(spark, partly_plain_dir, read_as_text):
    assert [
        row.raw_rows
        for row in ingest.backfill_archive(spark, partly_plain_dir).collect()
    ] == [1, 1]
    assert read_as_text() == {"nested"}
