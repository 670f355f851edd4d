"""Rounding a double to two decimals by its exact binary value.

``round``/``bround`` in Spark round the shortest decimal text of a double
half-up, so 2.675 (stored as 2.67499999...) gives 2.68. The consumers that
print rounded means use the other convention: the exact binary value is
rounded to the nearest hundredth, exact ties to even, and the result is the
double nearest to that hundredth (2.675 -> 2.67, 2.665 -> 2.67, 0.125 -> 0.12).

``p = v * 100`` is rounded once by the multiplication; its exact error ``e``
is recovered with Dekker's split of ``v`` (``100`` needs no split), which is
exact in double arithmetic. ``p`` can only sit on the wrong side of a
rounding boundary when it lands exactly on a half, and then ``e`` says which
way the exact product lies. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1: splits a double's 53-bit significand into two 26-bit halves.
_SPLITTER = 134217729.0


def round_half_even_2(v: Column) -> Column:
    """Round ``v`` to two decimals by its exact value; null stays null."""
    p = v * F.lit(100.0)
    c = v * F.lit(_SPLITTER)
    high = c - (c - v)
    low = v - high
    err = (high * F.lit(100.0) - p) + low * F.lit(100.0)
    on_half = F.abs(p - F.rint(p)) == F.lit(0.5)
    k = (
        F.when(on_half & (err > 0), p + F.lit(0.5))
        .when(on_half & (err < 0), p - F.lit(0.5))
        .otherwise(F.rint(p))
    )
    return k / F.lit(100.0)
