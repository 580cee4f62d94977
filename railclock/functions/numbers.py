"""Ratios with exact rounding and other numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers, rounding half away from zero to two decimal places.

    Uses integer arithmetic because floating point can round ties incorrectly and decimal division
    causes double rounding. The denominator must not be negative; if it is 0, the result is null.
    """
    dividend = f"CAST({numerator} AS decimal(33, 0))"
    divisor = f"nullif({denominator}, 0)"
    return expr(
        f"({dividend} * 200 + if({dividend} < 0, -1, 1) * {divisor}) div (2 * {divisor}) * 0.01"
    )


def rounded_percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded by :func:`rounded_ratio`."""
    return rounded_ratio(f"100 * ({part})", total)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the inclusive range from ``low`` to ``high``."""
    return least(greatest(value, lit(low)), lit(high))
