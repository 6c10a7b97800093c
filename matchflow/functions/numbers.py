"""Numeric helpers shared by the aggregates: safe ratios, exact rounded
percentages and reproducible pseudo-random buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_true(flag: Column) -> Column:
    """Rows whose flag is true (null and false count as not true)."""
    return F.count(F.when(flag, F.lit(1)))


def sum_true(flag: Column) -> Column:
    """Rows whose flag is true; null when every flag is null."""
    return F.sum(flag.cast("long"))


def percent_half_up(part: Column, whole: Column, decimals: int = 0) -> Column:
    """100 * part / whole rounded half up, computed exactly in integers.

    A whole percent is (200 * part + whole) div (2 * whole); one decimal place
    uses 2000 instead of 200 and divides by ten. Null when ``whole`` is 0.
    """
    scale = 10 ** decimals
    num = F.lit(200 * scale) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    return F.when(whole > 0, F.floor(num / den).cast("double") / F.lit(float(scale)))


def bucket(seed: int, purpose: str, *keys: Column) -> Column:
    """Deterministic bucket 0..99 from a seed, a purpose and key columns.

    Depends on nothing but its inputs, so results agree across reruns and any
    partitioning; distinct purposes give independent draws.
    """
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys), F.lit(100))
