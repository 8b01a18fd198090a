"""Numeric expressions: casts, null-if and ratios that never fail on zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_double(c: Column | str) -> Column:
    """An 8-byte floating-point copy of a number (Spark's FLOAT is 4 bytes)."""
    return _col(c).cast("double")


def null_if(c: Column | str, value) -> Column:
    """Null where ``c`` equals ``value``, else ``c``."""
    return F.nullif(_col(c), F.lit(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null for a zero or null divisor."""
    return F.try_divide(cast_double(numerator), cast_double(denominator))


def round_half_up_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Rounding works on the exact fraction with integer arithmetic,
    ``floor((2 * 10^places * n + d) / (2 * d)) / 10^places``, so 23/40 gives
    0.58, not the 0.57 that rounding the nearest double can give.  Both
    arguments are non-negative counts.  Null when the denominator is 0.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    scale = 10 ** places
    units = n * (2 * scale) + d
    halves = F.when(d > 0, d * 2)
    # units - units % halves is an exact multiple of halves, so the division
    # below is an exact whole number and only the final scaling is inexact.
    whole = (units - units % halves) / halves
    return whole / F.lit(float(scale))
