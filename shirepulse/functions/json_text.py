"""Strict parsing of JSON string columns, entirely in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_ARRAY_TYPE = ArrayType(StringType())

# Matches a field value that Spark may reformat: a number with a fraction or an exponent, or negative zero.
_DECIMAL_VALUE = r":\s*+(?:-?\d++[.eE]|-0)"

# Captures everything up to the next number outside a string, then the number itself.
_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'

# Captures everything up to the next well-formed numeric field value, then the number itself.
_UP_TO_NEXT_FIELD_NUMBER = r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d))*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_ESCAPED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"
_VARIANT_TYPE_PATTERNS = {"string": "^STRING", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one valid JSON document of that type.

    ``from_json`` alone ignores trailing content, reads a single object as a one-element array, and continues
    after some errors. The text is therefore wrapped as ``{"sealed": {"<digest>": <text>, "<digest>": null}}``.
    The text cannot contain its own digest, so finding exactly these two keys confirms that it holds exactly
    one value. The outer object provides a place for Spark's corrupt record column.
    """
    wrapper_schema = (
        StructType()
        .add("sealed", MapType(StringType(), data_type))
        .add("fault", StringType())
    )

    def parse(body: Column, digest: Column) -> Column:
        def unwrap_if_valid(parsed: Column) -> Column:
            is_valid = parsed.fault.isNull() & (
                F.map_keys(parsed.sealed) == F.array(digest, digest)
            )
            return F.when(is_valid, F.get(F.map_values(parsed.sealed), 0))

        wrapped = F.concat(
            F.lit('{"sealed": {"'),
            digest,
            F.lit('": '),
            body,
            F.lit(', "'),
            digest,
            F.lit('": null}}'),
        )
        return evaluate_once(
            F.from_json(wrapped, wrapper_schema, _JSON_OPTIONS), unwrap_if_valid
        )

    return evaluate_once(
        F.try_validate_utf8(text),
        lambda body: evaluate_once(F.sha1(body), lambda digest: parse(body, digest)),
    )


def _mark_strings(text: Column) -> Column:
    """Insert a space after every quote, so the first character of a value read as text identifies its JSON type.

    Every string then starts with a space. After a closing quote, the space is insignificant whitespace.
    """
    normalised = F.when(
        text.contains(r"\u0022"), F.regexp_replace(text, _ESCAPED_QUOTE, r'$1\\"')
    ).otherwise(text)
    return F.replace(normalised, F.lit('"'), F.lit('" '))


def _mark_numbers(marked: Column) -> Column:
    """Convert numeric field values to ``#``-prefixed strings if Spark might reformat any of them."""
    quoted = F.regexp_replace(marked, _UP_TO_NEXT_FIELD_NUMBER, '$1"#$2"')
    return F.when(marked.rlike(_DECIMAL_VALUE), quoted).otherwise(marked)


def mark_key(key: str) -> str:
    """Encode a key to match the map keys returned by ``parse_marked_objects``."""
    return " " + key.replace('"', '" ')


def unmark_string(marked: Column) -> Column:
    """Strip the type markers from a key or string returned by ``parse_marked_objects``."""
    return F.replace(F.substr(marked, F.lit(2)), F.lit('" '), F.lit('"'))


def is_nested(value: Column) -> Column:
    """Check whether a value starts like a JSON object or array. The check is exact for marked values."""
    return value.startswith("{") | value.startswith("[")


def marked_type(marked: Column) -> Column:
    """Return the JSON type of a value from ``parse_marked_objects``, or null for JSON null."""
    return (
        F.when(marked.startswith(" "), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.isNotNull(), "number")
    )


def marked_text(marked: Column) -> Column:
    """Decode a value from ``parse_marked_objects``: strings and numbers verbatim, anything else as JSON text."""
    as_json = F.replace(
        F.regexp_replace(marked, '"#([^"]*)"', "$1"), F.lit('" '), F.lit('"')
    )
    return F.when(
        marked.startswith(" ") | marked.startswith("#"), unmark_string(marked)
    ).otherwise(as_json)


def marked_variant(marked: Column) -> Column:
    """Decode like ``marked_text``, but parse objects and arrays. Values a variant cannot represent stay strings."""
    text = marked_text(marked)
    return F.coalesce(
        F.try_parse_json(F.when(is_nested(marked), text)), text.cast("variant")
    )


def parse_marked_objects(text: Column) -> Column:
    """Parse a JSON array of objects into string-to-string maps, with markers that preserve the JSON types."""
    return parse_json_strict(
        evaluate_once(_mark_strings(text), _mark_numbers),
        ArrayType(MapType(StringType(), StringType())),
    )


def count_objects(text: Column) -> Column:
    """Return the length of a JSON array containing only objects, or null for any other input."""
    return evaluate_once(
        parse_json_strict(text, ArrayType(StructType())),
        lambda items: F.when(
            F.forall(items, lambda item: item.isNotNull()), F.size(items)
        ),
    )


def parse_array_elements(text: Column) -> Column:
    """Return each element's JSON ``text`` and ``is_object`` flag, or null unless the input is one valid array."""

    def build_element_struct(unmarked: Column, marked: Column) -> Column:
        as_json = F.when(
            marked_type(marked) == "string", F.to_json(unmarked.cast("variant"))
        ).otherwise(unmarked)
        return F.struct(
            F.coalesce(as_json, F.lit("null")).alias("text"),
            marked_type(marked).eqNullSafe("object").alias("is_object"),
        )

    return F.zip_with(
        parse_json_strict(text, _STRING_ARRAY_TYPE),
        parse_json_strict(_mark_strings(text), _STRING_ARRAY_TYPE),
        build_element_struct,
    )


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_positional_records(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON array into structs in one pass, falling back to per-element parsing if that fails."""
    record_schema = _build_string_schema(keys)
    return F.coalesce(
        parse_json_strict(text, ArrayType(record_schema)),
        F.transform(
            parse_array_elements(text),
            lambda item: parse_json_strict(
                F.when(item.is_object, item.text), record_schema
            ),
        ),
    )


def parse_array_objects(text: Column, keys: Sequence[str]) -> Column:
    """Parse a JSON array into structs of strings, skipping non-objects. Returns null unless it is one valid array.

    Unquoted numbers keep their original formatting. Spark would reformat decimals (``12.50`` as ``12.5``), so the
    rare array that contains any is parsed a second time with its numbers quoted.
    """
    # Use positional names: Spark resolves fields case-insensitively, and keys may differ only by case.
    positional_names = [f"field_{i}" for i in range(len(keys))]

    def parse_objects(source: Column) -> Column:
        return F.array_compact(_parse_positional_records(source, keys)).cast(
            ArrayType(_build_string_schema(positional_names))
        )

    def merge_fields(unquoted: Column, quoted: Column) -> Column:
        return F.struct(
            *(
                F.when(is_nested(unquoted[name]), unquoted[name])
                .otherwise(quoted[name])
                .alias(name)
                for name in positional_names
            )
        )

    def restore_number_format(records: Column) -> Column:
        quoted = parse_objects(F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"'))
        return F.when(
            text.rlike(_DECIMAL_VALUE), F.zip_with(records, quoted, merge_fields)
        ).otherwise(records)

    return evaluate_once(parse_objects(text), restore_number_format).cast(
        ArrayType(_build_string_schema(keys))
    )


def parse_first_and_last_objects(text: Column, keys: Sequence[str]) -> Column:
    """Return a JSON array's ``length`` and its ``first`` and ``last`` elements as structs (null for non-objects)."""
    return evaluate_once(
        _parse_positional_records(text, keys),
        lambda items: F.struct(
            F.array_size(items).alias("length"),
            F.get(items, 0).alias("first"),
            F.try_element_at(items, F.lit(-1)).alias("last"),
        ),
    )


def variant_as(value: Column, target_type: str) -> Column:
    """Cast a variant to ``string`` or ``double``, returning null if it holds a different JSON type."""
    return F.when(
        F.schema_of_variant(value).rlike(_VARIANT_TYPE_PATTERNS[target_type]),
        value.try_cast(target_type),
    )
