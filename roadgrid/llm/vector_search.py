"""Exact nearest vectors by inner product, with bounds that drop candidates early."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.sources.saved import saved

#: Dimensions whose products are added before candidates are dropped.
STEP = 16


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of every query as (query position, row position, score); ties go to smaller ids.

    Rows lie by dimension. Products are added STEP dimensions at a time. What
    the other dimensions can still add is at most the product of the two
    vectors' remaining lengths; rows that cannot reach the k-th best known
    score any more are dropped, and the others are packed together.
    """
    dimensions = rows.shape[1]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(dimensions, 1)
    kind = np.float64 if largest < 2**53 else np.int64
    columns, queries = np.ascontiguousarray(rows.T.astype(kind)), queries.astype(kind)
    edges = [*range(0, dimensions, STEP), dimensions]
    mass = lambda v, axis: [np.sqrt((v.take(range(a, dimensions), axis).astype(float) ** 2).sum(axis)) for a in edges]
    row_mass, query_mass = mass(columns, 0), mass(queries, 1)
    found = []
    for i, query in enumerate(queries):
        alive = np.flatnonzero(row_ids != query_ids[i])
        scores = np.zeros(len(alive), dtype=kind)
        for step, (a, b) in enumerate(zip(edges, edges[1:])):
            scores = scores + (query[a:b] @ columns[a:b, alive] if step else (query[a:b] @ columns[a:b])[alive])
            if b == dimensions or len(alive) <= k:
                continue
            leaders = alive[np.argpartition(-scores, k - 1)[:k]]
            known = (query @ columns[:, leaders]).min()
            reach = scores + query_mass[step + 1][i] * row_mass[step + 1][alive] * (1 + 1e-9) + 1e-3
            near = reach >= known
            alive, scores = alive[near], scores[near]
        if len(alive) > k:
            near = scores >= np.partition(scores, -k)[-k]
            alive, scores = alive[near], scores[near]
        order = np.lexsort((row_ids[alive], -scores))[:k]
        found.append((np.full(len(order), i), alive[order], scores[order].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
    vector_col: str = "embedding", query_block: int = 4096, row_block: int = 8192,
) -> DataFrame:
    """The `k` rows with the highest inner product for every row that `is_query` selects.

    Components are compared as the integers floor(scale * x). Returns query_id,
    rank (from 1), `id_col` and score; ties go to the smaller id. A query meets
    all rows of its length but those with its own id, repeated ones as often as
    they occur; repeated queries are answered once. Rows with a null id, or
    whose vector is null or holds null or non-finite components, take no part.

    Queries and rows are dealt into blocks by hash, and every pair of blocks is
    one task's work, so memory does not depend on the size of the table.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
            F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        ).withColumns({"length": F.size("v"), "hash": F.xxhash64("v")})
    )
    queries = rows.where("is_query").select("length", "id", "hash", "v").distinct()
    n_query_blocks = -(-queries.count() // query_block) or 1
    n_row_blocks = -(-rows.count() // row_block) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = queries.select(
        "length", dealt(n_query_blocks).alias("q"), every(n_row_blocks).alias("r"), F.lit(True).alias("asks"), "id", "hash", "v"
    ).unionByName(rows.select(
        "length", every(n_query_blocks).alias("q"), dealt(n_row_blocks).alias("r"), F.lit(False).alias("asks"), "id", "hash", "v"
    ))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        ids, length = block["id"].to_numpy(), int(block["length"].iloc[0])
        stack = lambda which: np.array(block["v"].to_numpy()[which].tolist(), dtype=np.int64).reshape(which.sum(), length)
        query, row, score = best_matches(stack(asks), ids[asks], stack(~asks), ids[~asks], k)
        return pd.DataFrame({
            "query_id": ids[asks][query], "vector": block["hash"].to_numpy()[asks][query],
            "id": ids[~asks][row], "score": score,
        })

    best = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "id")
    return (
        pairs.groupBy("length", "q", "r").applyInPandas(search, "query_id long, vector long, id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
