"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def rate_pct(numerator, denominator) -> Column:
    """100 * numerator / denominator rounded half-up to two places, as a double.

    Integer arithmetic keeps the rounding exact: the result is
    floor((20000 * n + d) / (2 * d)) / 100, which equals rounding the true
    percentage half-up.  A zero or null denominator gives null.
    """
    n = as_col(numerator).cast("long")
    d = as_col(denominator).cast("long")
    return ratio_half_up(n * 100, d)


def ratio_half_up(numerator, denominator) -> Column:
    """numerator / denominator rounded half-up to two places for non-negative integers.

    Negative numerators are handled by rounding the magnitude and restoring the sign
    of the quotient, which is what "half-up" means for a percentage change.
    """
    n = as_col(numerator).cast("long")
    d = as_col(denominator).cast("long")
    a = F.abs(n) * 200 + F.abs(d)
    b = F.abs(d) * 2
    hundredths = (a - F.pmod(a, b)) / b
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d != 0, sign * hundredths / 100.0)


def round2(col) -> Column:
    """Round a double half-up to two places (Spark rounds the decimal form half-up)."""
    return F.round(as_col(col), 2)


def whole_number(col, data_type: str = "int") -> Column:
    """The whole number that a text states ("4" and "4.0" are 4), null for anything else or a number too large."""
    text = F.btrim(as_col(col))
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), F.substring_index(text, ".", 1).try_cast(data_type))


def decimal_number(col) -> Column:
    """The number that a text states in plain decimal digits, null for anything else or a number too large."""
    text = F.btrim(as_col(col))
    number = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
