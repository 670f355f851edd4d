"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.operators.components import connected_components
from roadgrid.sources.saved import saved, task_count

BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    Words are what ASCII white space separates, A-Z lower-cased. A bit is set
    if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    words = text.lower().split()
    if not words:
        return 0
    starts = max(1, len(words) - shingle + 1)
    counts = np.zeros((8, 256), dtype=np.int64)
    for at in range(0, starts, BLOCK):
        part = words[at:min(at + BLOCK, starts) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], dtype="<u8")
        by_place = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(by_place.ravel(), minlength=2048).reshape(8, 256)
    is_set = (counts @ BITS_OF_BYTE).ravel() * 2 > starts
    return int(np.packbits(is_set, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column (null: as empty) as a long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints `fp` at most `max_bits` (1 or 2) bits apart.

    Every fingerprint goes to itself and its 64 one-bit variants; two
    fingerprints two bits apart meet at a variant halfway. What meets at a
    variant is at most 65 fingerprints, kept as one 64-bit mask of flipped
    bits, and is linked as a star, not as all pairs.
    """
    flip = F.expr("if(bit < 64, shiftleft(1L, bit), 0L)")
    balls = (
        prints.repartition(task_count(prints.sparkSession), "fp")
        .select("fp", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit"))
        .select(F.col("fp").bitwiseXOR(flip).alias("variant"), flip.alias("flip"), (F.col("bit") == 64).alias("own"))
        .groupBy("variant").agg(F.bit_or("flip").alias("flips"), F.max("own").alias("own"))
        .where(F.bit_count("flips") + F.col("own").cast("int") > 1)
    )
    members = F.expr(
        "concat(transform(filter(sequence(0, 63), i -> getbit(flips, i) = 1), i -> variant ^ shiftleft(1L, i)),"
        " if(own, array(variant), array()))"
    )
    hub = F.array_min("members") if max_bits == 2 else F.when(F.col("own"), F.col("variant"))
    return (
        balls.withColumn("members", members)
        .select(hub.alias("a"), F.explode("members").alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most `max_bits` (0 to 2) bits.

    Returns one row per input row: `id_col`, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id in the document's group. A null or empty
    text, or one of white space only, has fingerprint zero and is linked like
    any other; rows with a null id belong to a group but never name it, so a
    group of nothing else has a null `component_id`. Repeated rows all return.

    Copies are reduced to distinct fingerprints before any comparison.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    groups = prints.groupBy("fp").agg(F.min("id").alias("first"))
    if max_bits:
        groups = saved(groups)
        linked = groups.join(
            connected_components(ball_links(groups.select("fp"), max_bits)), F.col("fp") == F.col("node"), "left"
        ).select("fp", "first", "component")
        linked = saved(linked)
        alone, joined = linked.where("component is null"), linked.where("component is not null")
        smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
        groups = alone.select("fp", "first").union(joined.join(smallest, "component").select("fp", "smallest"))
    return prints.join(saved(groups), "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"),
    )
