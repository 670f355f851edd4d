"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_sample(rows: DataFrame, label_col: str, id_col: str, bounds: dict | int) -> tuple[DataFrame, dict]:
    """Keep about `bounds` rows of each label (a number, or one per label), chosen by a hash of the id.

    Returns the sample and the number of rows of every label. Rows without a
    label are left out. The choice is the same in every run.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30))
    kept = F.lit(False)
    for label, count in counts.items():
        bound = bounds if isinstance(bounds, int) else bounds.get(label, 0)
        kept = F.when(F.col(label_col) == F.lit(label), place < int((1 << 30) * min(1.0, bound / count))).otherwise(kept)
    return rows.where(kept), counts
