"""Helpers for naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(moment: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC already."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_literal(moment: datetime | None = None) -> Column:
    """Return a datetime (default: now) as a UTC ``timestamp_ntz`` literal."""
    return F.lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def format_snapshot_timestamp(moment: datetime | None = None) -> str:
    """Format a snapshot's start time as its folder name, such as ``20250106T014225Z``."""
    return f"{to_naive_utc(moment):%Y%m%dT%H%M%SZ}"


def parse_snapshot_timestamp(col_name: str) -> Column:
    """Parse a column of snapshot timestamp strings as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.col(col_name), F.lit("yyyyMMdd'T'HHmmss'Z'"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def week_start(col_name: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return F.trunc(F.col(col_name).cast("date"), "week")
