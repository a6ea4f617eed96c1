"""Predicates and numeric expressions for amounts and ids that safely handle null, NaN, infinity and zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, ln, when


def is_finite(column: str) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"abs({column}) < double('inf')")


def is_positive(column: str) -> Column:
    """Check whether a double is finite and greater than zero, as required for a valid price or market cap."""
    return expr(f"{column} > 0 AND {column} < double('inf')")


def log_or_null(column: str) -> Column:
    """Return the natural logarithm of a double, or null if it is not positive and finite."""
    return when(is_positive(column), ln(column))


def has_text(column: str) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return expr(f"{column} IS NOT NULL AND {column} <> ''")


def percent_change(value: str, base: str) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if either is null or the base is zero."""
    return expr(f"try_divide({value} - {base}, {base}) * 100")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_literal(numbers: Iterable[float | int]) -> str:
    """Build a SQL array literal of doubles or bigints. This is much faster than one ``F.lit`` call per element."""
    return f"array({', '.join(f'{n!r}D' if isinstance(n, float) else f'{n}L' for n in numbers)})"


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values in a group. Unlike a variance check, it is exact."""
    return expr(f"min({column}) < max({column})")


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns; null if either is constant."""
    pearson = expr(
        f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    )
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(pearson, -1.0, 1.0)
    )
