"""Numeric defaults and rounding that match the rule texts exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_default(c, default) -> Column:
    """The value, or ``default`` when it is NULL (NaN is kept)."""
    return F.coalesce(_col(c), F.lit(default))


def not_nan(c) -> Column:
    """False for NaN, true otherwise (NULL propagates)."""
    return ~F.isnan(_col(c))


def two_decimals_text(c) -> Column:
    """Fixed two-decimal text, rounding the exact binary value half to even.

    ``format_number`` rounds the exact binary value, unlike ``round`` on a
    double, so e.g. 2.675 becomes 2.67 as in most languages' formatting."""
    return F.translate(F.format_number(_col(c), 2), ",", "")


def cents(c) -> Column:
    """Round a double to cents as its two-decimal text reads."""
    return two_decimals_text(c).cast("double")


def whole_percent_text(score) -> Column:
    """100 x score rounded to a whole number, ties to even, as text."""
    return F.bround(_col(score) * F.lit(100.0), 0).try_cast("long").cast("string")
