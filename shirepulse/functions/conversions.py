"""Casts from raw strings to numeric types.

The casts are SQL strings because they are also used in permanent view definitions. All ignore surrounding
ASCII whitespace and behave the same with and without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shirepulse.schema import PERCENTAGE_COLUMNS, POPULATION_COLUMNS


def integer_sql(text: str) -> str:
    """Return SQL that casts an integer string to INT. Other input becomes null."""
    return f"try_cast({text} AS INT)"


def double_sql(text: str) -> str:
    """Return SQL that casts decimal notation, scientific notation or ``NaN`` to DOUBLE. Other input becomes null."""
    return f"try_cast({text} AS DOUBLE)"


def rounded_integer_sql(text: str) -> str:
    """Return SQL that rounds a numeric string to INT, half away from zero. Invalid input and overflow become null."""
    return f"coalesce({integer_sql(text)}, try_cast(round({double_sql(text)}) AS INT))"


CONVERSIONS = {
    "year": integer_sql,
    **dict.fromkeys(PERCENTAGE_COLUMNS, double_sql),
    **dict.fromkeys(POPULATION_COLUMNS, rounded_integer_sql),
}


def nan_as_null(name: str) -> Column:
    """Replace NaN with null in the named column."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def is_percentage(name: str) -> Column:
    """Check whether the value is between 0 and 100 inclusive. Returns false for NaN and null for null."""
    return F.col(name).between(0, 100)
