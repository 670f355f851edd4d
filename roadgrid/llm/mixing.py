"""Mixing sources to target weights by hash thresholds."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.sources.saved import saved

#: A document's place is a 60-bit hash. The histograms go over its first 12 bits, then 16 more at a time.
SHIFTS = (60, 48, 32, 16, 0)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Share `share` times all words among the sources of `sizes` (source, source_size) by weight.

    Sources take the weights in turn, by code point with null last. No target
    exceeds `limit` times its source's size; what is above is shared among
    the others by weight. So every target is the smaller of its limit and its
    weight times one common level, which one pass over the sources finds. There
    is one row a source, in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    most = F.col("source_size") * limit
    before = Window.orderBy(most / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(most / F.col("weight"), "turn").rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.lit(list(map(float, weights))), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("target", F.least(most, F.col("weight") * F.max("level").over(everywhere)))
        .select("source", "source_size", "target")
    )


def hash_thresholds(places: DataFrame, wanted: DataFrame) -> DataFrame:
    """Find for each source of `wanted` (source, words) the place up to which its documents hold so many words.

    `places` has source, place and size. Returns (source, threshold, part,
    whole): documents below the threshold count in full, those at it (one, but
    for equal hashes) hold `whole` words, of which `part` are still wanted.
    Words are summed by source and hash bucket; only the bucket in which the
    budget ends is looked at more closely. No document is sorted.
    """
    found = wanted.select("source", F.lit(0).cast("long").alias("threshold"), F.col("words").alias("part"))
    for above, shift in pairwise(SHIFTS):
        bucket = F.shiftright("place", shift)
        sums = (
            places.withColumnRenamed("source", "of")
            .join(found, F.col("of").eqNullSafe(F.col("source")) & (F.shiftright("place", above) == F.col("threshold")))
            .groupBy("source", "part", bucket.alias("bucket")).agg(F.sum("size").alias("whole"))
        )
        until = F.sum("whole").over(Window.partitionBy("source").orderBy("bucket"))
        found = saved(
            sums.withColumn("before", until - F.col("whole"))
            .where((F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("whole")))
            .select("source", F.col("bucket").alias("threshold"), (F.col("part") - F.col("before")).alias("part"), "whole")
        )
    return found


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Choose how many words of every document a mix of the sources takes.

    Adds `size` (words of the text, 0 for null), `source_size`, `target` (its
    source's words in the mix, see `source_targets`) and `taken`, replacing
    columns of these names; all rows stay. A source's target is met exactly, to
    the nearest word: whole copies of all its documents, then one more copy of
    those whose hashed id is below a threshold; of the document at the
    threshold only a part is taken. Rows with equal or null ids share one place
    and, at the threshold, give equal parts. Null is a source of its own.
    Reruns take the same documents.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 4)
    places = saved(docs.select(F.col(source_col).alias("source"), place.alias("place"), word_count(F.col(text_col)).alias("size")))
    targets = saved(source_targets(places.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit))
    budgets = (
        targets.where("source_size > 0")
        .withColumn("words", F.round("target").cast("long"))
        .withColumns({"copies": F.expr("words div source_size"), "words": F.expr("words % source_size")})
    )
    thresholds = hash_thresholds(places, budgets).withColumnRenamed("source", "at")
    plan = (
        targets.join(budgets.select(F.col("source").alias("of"), "copies"), F.col("source").eqNullSafe(F.col("of")), "left")
        .join(thresholds, F.col("source").eqNullSafe(F.col("at")), "left")
        .select(F.struct("source", "source_size", "target", "copies", "threshold", "part", "whole").alias("__mix"))
    )
    once_more = F.expr(
        "case when __place < __mix.threshold then size when __place > __mix.threshold then 0"
        " else size * __mix.part div __mix.whole end"
    )
    return (
        docs.withColumns({"__place": place, "size": word_count(F.col(text_col)), "__source": F.col(source_col)})
        .join(saved(plan), F.col("__source").eqNullSafe(F.col("__mix.source")), "left")
        .withColumns({
            "source_size": F.col("__mix.source_size"), "target": F.col("__mix.target"),
            "taken": F.coalesce(F.col("size") * F.col("__mix.copies") + once_more, F.lit(0)).cast("long"),
        })
        .drop("__mix", "__place", "__source")
    )
