"""Fast path that parses pages in the task that reads their files, to avoid sending the raw text to the JVM.

It applies only to *plain* pages: arrays of objects whose values already match the target schema. All other
pages keep their raw text and are parsed by ``json_text``.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARSED = "parsed"


class PageParser(NamedTuple):
    """Parser from JSON pages to Arrow arrays.

    ``convert`` maps a page's records to a one-element ``data_type`` array, or raises ``TypeError`` or ``ValueError``.
    """

    convert: Callable[[list[dict]], pa.Array]
    data_type: pa.DataType

    def parse(self, body: bytes) -> pa.Array | None:
        """Parse a page into an Arrow array, or return None if it is not a plain page."""
        try:
            # Preserve number formatting: integers as str, all others as bytes. NaN and infinities are rejected.
            records = json.loads(
                body.decode(), parse_int=str, parse_float=str.encode, parse_constant=int
            )
            is_object_array = isinstance(records, list) and set(map(type, records)) <= {
                dict
            }
            return self.convert(records) if is_object_array else None
        except (TypeError, ValueError, RecursionError):
            return None


def build_string_struct(keys: Sequence[str]) -> pa.StructType:
    """Build an Arrow struct type with one string field per key."""
    return pa.struct(dict.fromkeys(keys, pa.string()))


def wrap_in_list_array(items: pa.Array) -> pa.Array:
    """Wrap all items in a one-element Arrow list array."""
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def get_parsed_or_fallback(pages: DataFrame, fallback: Column) -> Column:
    """Return each page's pre-parsed value if available, otherwise ``fallback``, which derives it from the raw text."""
    return F.coalesce(PARSED, fallback) if PARSED in pages.columns else fallback
