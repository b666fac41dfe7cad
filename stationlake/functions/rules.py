"""Helpers for rule-based row classification and numeric comparison."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from stationlake.functions.clock import ColumnOrName

# Compare means at this many decimal places so summation order cannot affect the result.
DECIMALS = 9
# A series whose range (max - min) is below this threshold is treated as constant.
MIN_SPREAD = 1e-6


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule that matches a row, treating null conditions as false."""
    branches = [when(condition, name) for name, condition in rules.items()]
    return coalesce(*branches, lit(otherwise).cast("string"))


def sql_double_literal(value: float | None) -> str:
    """Format a number or ``None`` as a SQL double literal."""
    return "double(NULL)" if value is None else f"double('{value}')"


def comparable(value: ColumnOrName) -> Column:
    """Round a computed value to remove floating-point noise before comparison."""
    return F.round(value, DECIMALS)


def exceeds(mean: Column, limit: Column) -> Column:
    """Check whether a mean is strictly above a limit. Returns null if either is null."""
    # Rounding is slow; the first condition short-circuits it for nearly all rows.
    return (mean > limit - 10.0**-DECIMALS) & (comparable(mean) > limit)
