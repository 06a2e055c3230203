"""Extract records, rejects and JSON key profiles from pages. A page is a row with the file's text in ``body``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.functions.json_text import (
    parse_array_elements,
    parse_array_objects,
    count_objects,
    parse_marked_objects,
    marked_type,
    unmark_string,
)
from shirepulse.functions.plain_pages import (
    PARSED,
    PageParser,
    wrap_in_list_array,
    get_parsed_or_fallback,
    build_string_struct,
)
from shirepulse.schema import BUSINESS_COLUMNS, SNAPSHOT_KEY, PAGE_KEY
from shirepulse.sources.landing import LandingArea

_BUSINESS_STRUCT = build_string_struct(BUSINESS_COLUMNS)

# Parsers that pre-parse pages for ``count_records`` and for ``explode_page_records`` with its default keys.
RECORD_COUNT_PARSER = PageParser(
    lambda records: pa.array([len(records)], pa.int32()), pa.int32()
)
BUSINESS_FIELDS_PARSER = PageParser(
    lambda records: wrap_in_list_array(pa.array(records, _BUSINESS_STRUCT)),
    pa.list_(_BUSINESS_STRUCT),
)


def count_records(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``records`` count, which is null unless the body is a JSON array of only objects."""
    return pages.withColumn(
        "records", get_parsed_or_fallback(pages, count_objects(F.col("body")))
    ).drop("body", PARSED)


def explode_page_records(
    pages: DataFrame, keys: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Explode ``body`` into one row per JSON object, skipping malformed pages and non-object elements.

    Each of ``keys`` is matched exactly and becomes a string column: strings unchanged, other values as JSON text.
    """
    passthrough_columns = [
        name for name in pages.columns if name not in ("body", PARSED)
    ]
    return pages.select(
        *passthrough_columns,
        F.inline(
            get_parsed_or_fallback(pages, parse_array_objects(F.col("body"), keys))
        )
    )


def rejects(landing: LandingArea, listed_pages: DataFrame) -> DataFrame:
    """Return what ``explode_page_records`` skips: missing pages, malformed pages and non-object elements."""

    def build_reject(position: Column | int, reason: str, raw_text: Column) -> Column:
        return F.struct(
            F.lit(position).cast("bigint").alias("element_pos"),
            F.lit(reason).alias("reason"),
            raw_text.alias("raw_text"),
        )

    def reject_non_object(element: Column, position: Column) -> Column:
        return F.when(
            ~element.is_object, build_reject(position, "not_object", element.text)
        )

    body = F.col("body")
    parse_errors = F.coalesce(
        F.array_compact(F.transform(parse_array_elements(body), reject_non_object)),
        F.array(build_reject(-1, "bad_page", F.make_valid_utf8(body))),
    )
    malformed = landing.pages(listed_pages).select(
        *PAGE_KEY, F.inline(F.when(count_objects(body).isNull(), parse_errors))
    )
    missing_page_error = F.array(
        build_reject(-1, "missing_page", F.lit(None).cast("string"))
    )
    missing = listed_pages.join(landing.page_files(), PAGE_KEY, "left_anti").select(
        *PAGE_KEY, F.inline(missing_page_error)
    )
    return malformed.unionByName(missing)


def profile_json_keys(pages: DataFrame) -> DataFrame:
    """Return the non-null record count and sorted ``json_types`` per snapshot and top-level ``json_key``.

    A row with a null key means the snapshot has a page that is not a JSON array of only objects. Records have few
    distinct schemas, so they are pre-aggregated by schema before the keys are exploded.
    """
    records = F.coalesce(parse_marked_objects(F.col("body")), F.array(F.lit(None)))
    types = F.transform(F.map_values("record"), marked_type)
    schema_counts = (
        pages.select(*SNAPSHOT_KEY, F.explode(records).alias("record"))
        .groupBy(
            *SNAPSHOT_KEY, F.map_keys("record").alias("keys"), types.alias("types")
        )
        .count()
    )
    # If an object has duplicate keys, use the last value, as the loads do.
    has_later_duplicate = F.array_contains(
        F.slice("keys", F.col("position") + 2, F.size("keys")), F.col("key")
    )
    return (
        schema_counts.select(
            "*",
            F.posexplode(F.coalesce("keys", F.array(F.lit(None)))).alias(
                "position", "key"
            ),
        )
        .withColumn("json_type", F.get("types", "position"))
        .filter(F.isnull("key") | (F.isnotnull("json_type") & ~has_later_duplicate))
        .groupBy(*SNAPSHOT_KEY, unmark_string(F.col("key")).alias("json_key"))
        .agg(
            F.sum("count").alias("records_with_key"),
            F.sort_array(F.collect_set("json_type")).alias("json_types"),
        )
    )
