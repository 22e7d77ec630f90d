"""Support thresholds and deterministic chunk assignment.

All threshold arithmetic is done in integers, so scaling a support of 25 to
a chunk of 7 out of 25 baskets gives 7, never 8 from a float rounding up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)


def relative_min_support(n_baskets: int, floor: int, per: int) -> int:
    """``max(floor, ceil(n_baskets / per))``: an absolute threshold that grows with the data."""
    return max(floor, ceil_div(n_baskets, per))


def check_min_support(min_support: int) -> int:
    if int(min_support) != min_support or min_support < 1:
        raise ValueError(f"minimum support must be a positive integer count, got {min_support!r}")
    return int(min_support)


def scaled_threshold(n_chunk: int, n_total: int, min_support: int) -> int:
    """``ceil(n_chunk * s / N)`` in exact integer arithmetic."""
    return ceil_div(n_chunk * min_support, n_total)


def ceil_div_column(numerator: Column, denominator: int) -> Column:
    """Exact integer ``ceil(numerator / denominator)`` for a non-negative integer column."""
    return F.call_function("div", numerator.cast("long") + F.lit(denominator - 1).cast("long"),
                           F.lit(denominator).cast("long"))


def md5_chunk(key: Column, n_chunks: int) -> Column:
    """Chunk of a basket: the first 8 hex digits of md5(key), as an integer, modulo ``n_chunks``.

    The assignment depends only on the basket key, never on physical
    partitioning, so candidates are the same on every cluster.
    """
    prefix = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("long"), F.lit(n_chunks)).cast("int")


def fpgrowth_fraction(min_support: int, n_baskets: int) -> float:
    """Fraction for FP-Growth that yields exactly the absolute count ``min_support``.

    FP-Growth turns a fraction f back into ``ceil(f * N)``; passing ``s / N``
    can round up to ``s + 1``. Half a basket below ``s`` keeps ``ceil`` at ``s``.
    """
    return (min_support - 0.5) / n_baskets
