"""Schema inference for JSON records: parse the pages once, discover the keys and create a column for each."""

from collections.abc import Sequence
from math import isfinite

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shirepulse.functions.json_text import (
    is_nested,
    evaluate_once,
    mark_key,
    parse_marked_objects,
    marked_text,
    marked_variant,
    unmark_string,
    variant_as,
)
from shirepulse.functions.plain_pages import (
    PageParser,
    wrap_in_list_array,
    get_parsed_or_fallback,
    build_string_struct,
)
from shirepulse.schema import BUSINESS_COLUMNS, SNAPSHOT_KEY, LOADED_AT

_CENTRE_KEY = "geolocation"
_CENTRE_SCHEMA_PATTERN = r"^OBJECT<(coordinates: ARRAY<(BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE)>)?(, )?(type: STRING)?>$"

_KNOWN_KEYS = frozenset([*BUSINESS_COLUMNS, _CENTRE_KEY])
_BUSINESS_STRUCT = build_string_struct(BUSINESS_COLUMNS)
_POINT_STRUCT = pa.struct({"type": pa.string(), "coordinates": pa.list_(pa.float64())})
_STRING_LIST_TYPE = pa.list_(pa.string())
_RECORD_FIELDS = [
    *_BUSINESS_STRUCT,
    pa.field("point", _POINT_STRUCT),
    pa.field("keys", _STRING_LIST_TYPE),
    pa.field("values", _STRING_LIST_TYPE),
]


def _parse_plain_point(centroid: object) -> tuple[str, list[float]] | None:
    if centroid is None:
        return None
    if (
        isinstance(centroid, dict)
        and len(centroid) == 2
        and centroid.get("type") == "Point"
    ):
        x, y = centroid.get("coordinates")
        if type(x) is type(y) is bytes:
            # Adding zero normalizes -0.0 to 0.0, matching variant parsing.
            coordinates = [float(x) + 0.0, float(y) + 0.0]
            if isfinite(sum(coordinates)):
                return centroid["type"], coordinates
    raise ValueError("A plain centre is a GeoJSON point of two decimals.")


def _parse_plain_value(value: object) -> str | None:
    if value is None:
        return None
    return mark_key(value if isinstance(value, str) else bytes.decode(value))


def _parse_plain_records(records: list[dict]) -> pa.Array:
    business_arrays = pa.array(records, _BUSINESS_STRUCT).flatten()
    points = pa.array(
        [_parse_plain_point(record.get(_CENTRE_KEY)) for record in records],
        _POINT_STRUCT,
    )
    keys, values = [], []
    for record in records:
        extra_keys = [key for key in record if key not in _KNOWN_KEYS]
        keys.append([mark_key(key) for key in extra_keys])
        values.append([_parse_plain_value(record[key]) for key in extra_keys])
    # A column cannot distinguish null from a missing key, so list the page's known keys on its first record.
    for key in sorted(_KNOWN_KEYS):
        if any(key in record for record in records):
            keys[0].append(mark_key(key))
            values[0].append(None)
    columns = [
        *business_arrays,
        points,
        pa.array(keys, _STRING_LIST_TYPE),
        pa.array(values, _STRING_LIST_TYPE),
    ]
    return wrap_in_list_array(
        pa.StructArray.from_arrays(columns, fields=_RECORD_FIELDS)
    )


# Pre-parses pages for ``parse_records``.
ALL_FIELDS_PARSER = PageParser(
    _parse_plain_records, pa.list_(pa.struct(_RECORD_FIELDS))
)


def parse_records(pages_df: DataFrame) -> DataFrame:
    """Return each record's snapshot key and marked ``keys`` and ``values``, reversed so the last duplicate key is used.

    A page that is not an array of objects yields a single row with both set to null. For pages pre-parsed by
    ``ALL_FIELDS_PARSER``, business values are in their own columns instead, and the centroid is in ``point``.
    """

    def build_record_struct(record: Column) -> Column:
        return F.struct(
            *(F.lit(None).cast("string").alias(name) for name in BUSINESS_COLUMNS),
            F.lit(None)
            .cast("struct<type: string, coordinates: array<double>>")
            .alias("point"),
            F.reverse(F.map_keys(record)).alias("keys"),
            F.reverse(F.map_values(record)).alias("values"),
        )

    records = F.transform(
        F.coalesce(parse_marked_objects(F.col("body")), F.array(F.lit(None))),
        build_record_struct,
    )
    return pages_df.select(
        *SNAPSHOT_KEY, F.inline(get_parsed_or_fallback(pages_df, records))
    )


def _value(key: str, values_column: str = "values") -> Column:
    return F.get(values_column, F.array_position("keys", mark_key(key)).cast("int") - 1)


def _get_text_field(key: str) -> Column:
    return (
        F.coalesce(key, _value(key, "texts"))
        if key in BUSINESS_COLUMNS
        else _value(key, "texts")
    )


def _get_variant_field(key: str) -> Column:
    return evaluate_once(_value(key), marked_variant)


def _discover_keys(records: DataFrame) -> dict[str, bool]:
    """Map each key, in sorted order, to whether it needs a variant column to store its values losslessly."""
    records = records.withColumn("centre", _value(_CENTRE_KEY))
    matches_point_schema = F.schema_of_variant(marked_variant(F.col("centre"))).rlike(
        _CENTRE_SCHEMA_PATTERN
    )
    # There are few distinct record schemas, so deduplicate them before exploding the keys.
    schemas_df = records.select(
        "keys",
        F.transform("values", is_nested).alias("nested"),
        matches_point_schema.alias("fits"),
    )
    fields_df = schemas_df.distinct().select(
        F.inline(F.arrays_zip("keys", "nested")), "fits"
    )
    key = unmark_string(F.col("keys"))
    needs_variant = F.when(key == _CENTRE_KEY, ~F.col("fits")).otherwise(
        F.col("nested") & ~key.isin(BUSINESS_COLUMNS)
    )
    return dict(
        sorted(fields_df.groupBy(key).agg(F.count_if(needs_variant) > 0).collect())
    )


def _resolve_column_names(keys: Sequence[str]) -> list[str]:
    """Append underscores to resolve name collisions, as column names are case-insensitive and JSON keys are not.

    Lowercase keys take priority, and business column names are reserved for keys that match exactly.
    """
    used_names = {"", "_part", *SNAPSHOT_KEY, *BUSINESS_COLUMNS, LOADED_AT}
    names = list(keys)
    for i in sorted(range(len(keys)), key=lambda i: keys[i] != keys[i].lower()):
        while names[i] not in BUSINESS_COLUMNS and names[i].lower() in used_names:
            names[i] += "_"
        used_names.add(names[i].lower())
    return names


def _parse_centroid(geojson: Column) -> Column:
    coordinates = F.try_variant_get(geojson, "$.coordinates", "array<variant>")
    point = F.struct(
        variant_as(F.try_variant_get(geojson, "$.type", "variant"), "string").alias(
            "type"
        ),
        F.transform(
            coordinates, lambda coordinate: variant_as(coordinate, "double")
        ).alias("coordinates"),
    )
    return F.when(geojson.isNotNull(), point)


def infer_columns(records: DataFrame) -> DataFrame:
    """Return the snapshot key and a column for every key in the ``parse_records`` output, including all-null keys.

    Scalars remain strings, and extra keys with nested values become variants. ``geolocation`` becomes a struct of
    ``type`` and ``coordinates``; if any value does not match that schema, the variant is kept as an extra column.
    The records are scanned twice, so persist them first.
    """
    keys = _discover_keys(records)
    # Convert all values in one transform. Per-key codegen would exceed the JVM's method size limit for compilation.
    records = records.withColumns(
        {
            "texts": F.transform("values", marked_text),
            "centre": _get_variant_field(_CENTRE_KEY),
        }
    )
    columns = [
        (key, _get_variant_field(key) if needs_variant else _get_text_field(key))
        for key, needs_variant in keys.items()
    ]
    if _CENTRE_KEY in keys:
        columns[list(keys).index(_CENTRE_KEY)] = _CENTRE_KEY, F.coalesce(
            "point", _parse_centroid(F.col("centre"))
        )
        columns += [
            (_CENTRE_KEY, F.coalesce("centre", F.parse_json(F.to_json("point"))))
        ] * keys[_CENTRE_KEY]
    names = _resolve_column_names([key for key, _ in columns])
    return records.select(
        *SNAPSHOT_KEY,
        *(column.alias(name) for name, (_, column) in zip(names, columns, strict=True)),
    )
