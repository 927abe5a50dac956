"""Arithmetic and predicates for numeric columns that may be null, NaN or infinite.

Spark orders NaN above every number, so it must be converted to null before comparing or ranking.
Multi-column predicates are each written as a single SQL expression, which is much faster to build
than a chain of column operators.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl, try_divide, when


def _finite_sql(name: str) -> str:
    return f"abs(double(`{name}`)) < double('inf')"


def double_sql(value: float) -> str:
    """Return a SQL expression for the double, without loss of precision."""
    return f"double('{float(value)!r}')"


def finite(name: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return expr(f"if({_finite_sql(name)}, `{name}`, null)")


def without_nan(name: str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return expr(f"nanvl(`{name}`, null)")


def all_finite(names: Iterable[str]) -> Column:
    """Return whether all columns are finite. The result is never null."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL AND {_finite_sql(name)}" for name in names)
    )


def is_finite(name: str) -> Column:
    """Return whether the column is finite. The result is never null."""
    return all_finite([name])


def any_infinite(names: Iterable[str]) -> Column:
    """Return whether any column is positive or negative infinity. The result is never null."""
    return expr(
        " OR ".join(f"abs(double(`{name}`)) <=> double('inf')" for name in names)
    )


def any_missing(names: Iterable[str]) -> Column:
    """Return whether any numeric column is null or NaN. The result is never null."""
    return expr(
        " OR ".join(f"`{name}` IS NULL OR isnan(double(`{name}`))" for name in names)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning signed infinity for nonzero/0 and null for 0/0."""
    quotient = when(denominator == 0, numerator * math.inf).otherwise(
        try_divide(numerator, denominator)
    )
    return nanvl(quotient, lit(None))


def percent_change(start: Column, end: Column) -> Column:
    """Return the percentage change from ``start`` to ``end``."""
    return safe_divide(100 * (end - start), start)


def exceeds_flag(value: Column, threshold: Column) -> Column:
    """Return 1 if ``value > threshold`` and 0 otherwise, including when either is null."""
    return when(value > threshold, 1).otherwise(0)
