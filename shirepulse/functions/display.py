"""Display formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def county_label() -> Column:
    """Format a county as ``Name, ST``, or return null if either part is null."""
    return F.concat("locationname", F.lit(", "), "stateabbr")


def format_count(col_name: str) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(col_name, 0)


def format_percent(col_name: str) -> Column:
    """Format a value with one decimal place and a percent sign, or as ``N/A`` if null.

    ``format_number`` rounds the double's exact binary value, so 12.35 shows as ``12.3%``.
    """
    return F.coalesce(
        F.concat(F.expr(f"format_number({col_name}, '0.0')"), F.lit("%")), F.lit("N/A")
    )
