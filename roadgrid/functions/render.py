"""Number-to-text forms used in result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_number_text(v: Column) -> Column:
    """A double as the JVM writes it ('2.0', '0.5', '1.0E7', '1.5E-4'); null gives ''."""
    return F.coalesce(v.cast("string"), F.lit(""))


def two_place_text(v: Column) -> Column:
    """Shortest text of a double already rounded to two decimals: '2.67', '20.0', '10000000.0'.

    The value is the double nearest to a hundredth, so its two-decimal
    decimal form is exact; one trailing zero is dropped to leave the
    shortest form with at least one digit after the point. A zero keeps its
    sign ('-0.0'), as does the JVM's own text of a zero.
    """
    two_places = v.cast("decimal(38,2)").cast("string")
    shortest = F.regexp_replace(two_places, "0$", "")
    return F.when(v == 0, v.cast("string")).otherwise(shortest)
