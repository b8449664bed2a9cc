"""Exact arithmetic for averages that are rounded or compared bit for bit.

Floating-point sums depend on the order rows are added, which differs between
runs and partitionings. Summing integers or decimals and dividing once gives
the same double every time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal type for summing distances exactly (six fractional digits).
DISTANCE_DECIMAL = "decimal(18,6)"


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of two non-negative bigints."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def minutes_2dp_half_away(total_seconds: Column, n: Column) -> Column:
    """``total_seconds / (60 n)`` rounded to 2 decimals, halves away from zero.

    Computed in integers: 100 x minutes = 5 S / (3 n), so the rounded value is
    sign(S) x floor((10 |S| + 3 n) / (6 n)) / 100.
    """
    s = total_seconds.cast("bigint")
    n = n.cast("bigint")
    q = floor_div(F.abs(s) * 10 + n * 3, n * 6)
    return F.when(n > 0, F.signum(s) * q / 100)


def mean_minutes(total_seconds: Column, n: Column) -> Column:
    """Unrounded mean minutes from an exact sum of seconds over ``n`` observations."""
    return F.when(n > 0, total_seconds.cast("bigint") / (n.cast("bigint") * 60))


def whole_mean_half_even(total: Column, n: Column) -> Column:
    """Mean of an exact decimal sum, rounded to a whole number with halves to even."""
    return F.when(n > 0, F.bround(total.cast("double") / n, 0))
