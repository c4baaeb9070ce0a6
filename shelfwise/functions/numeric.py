"""Exact aggregation and rounding.

Floating-point sums depend on the order rows arrive in, which changes with the
partitioning; a total near a score threshold could then flip between runs.
Sums therefore run in decimal (exact and order independent) and are cast back
to double once.  Rounding is half away from zero, written in doubles as
``sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d`` so every engine agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantities carry at most three decimals and spend two; nine keep both exact and leave room for absurd values.
EXACT = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column; NULL when every value is NULL."""
    return F.sum(_col(c).cast(EXACT)).cast("double")


def safe_divide(a: Column, b: Column) -> Column:
    """a / b as double, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values from an exact sum; NULL when there are none."""
    return safe_divide(exact_sum(c), F.count(_col(c)))


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals; -0.0 becomes 0.0.

    A quotient such as 28.9 / 20 is not exact in binary and can fall just short of
    the half, so what lies beyond nine decimals is rounded off first.
    """
    return F.round(F.round(_col(c), 9), places) + F.lit(0.0)
