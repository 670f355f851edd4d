"""Repeated passages and nearest vectors, compared with plain Python over whole small tables and odd rows."""

import hashlib
import math
from collections import Counter

from pyspark.sql import functions as F

from roadgrid.llm import jobs
from roadgrid.llm.repeated_text import remove_repeats
from roadgrid.llm.vector_search import top_matches


def brute_cuts(docs, length):
    """Expected (id, bytes, removed, cuts, kept) of rows (id, text) with distinct ids."""
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                covered[at:at + length] = b"\1" * length
            seen.add(string)
        cuts = sum(c and not before for before, c in zip(b"\0" + covered, covered))
        out.append((doc_id, len(data), sum(covered), cuts, bytes(b for b, c in zip(data, covered) if not c)))
    return out


def test_repeated_passages_of_tables(spark, tables):
    for folder in tables:
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        expected = [(i, n, removed, cuts, hashlib.sha256(kept).hexdigest()) for i, n, removed, cuts, kept in brute_cuts(docs, 100)]
        assert Counter(map(tuple, jobs.repeated_passages(spark, folder).collect())) == Counter(expected)


def test_repeated_passages_of_periodic_and_overlapping_text(spark):
    # texts made up to repeat themselves and each other in parts
    base = "".join(chr(97 + i * i % 23) for i in range(400))
    docs = [(5, "ab" * 300), (1, base), (2, base[100:300] + "é" * 90), (3, "x" + base[120:260] + "y" + base), (4, None),
            (6, ""), (7, "é" * 90), (8, base[:50]), (9, "ba" * 40), (10, base[150:250] + base[151:251])]
    for length in (16, 40, 100):
        got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), length).collect()
        assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == brute_cuts(docs, length)


def test_repeated_rows_do_not_remove_each_other(spark, no_documents):
    text = "".join(chr(97 + i * i % 19) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert remove_repeats(no_documents).count() == 0


def brute_matches(rows, is_query, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return Counter(out)


def test_nearest_embeddings(spark, tables):
    for folder in tables:
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert Counter(map(tuple, jobs.nearest_embeddings(spark, folder).collect())) == brute_matches(rows, lambda i: i % 50 == 0, 5)


def test_nearest_vectors_with_ties_odd_values_and_many_blocks(spark):
    rows = [(i, [float(i % 3), 1.0, -0.5]) for i in range(40)]
    rows += [(100, None), (101, [None, 1.0, 1.0]), (102, [float("nan"), 1.0, 1.0]), (103, [float("inf"), 0.0, 0.0]),
             (None, [1.0, 1.0, 1.0]), (104, [1.0]), (110, [2.0]), (120, []), (105, [1e7, 1e7, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for blocks in ({}, {"query_block": 2, "row_block": 7}):
        got = top_matches(vectors, F.col("vec_id") % 10 == 0, 4, **blocks)
        assert Counter(map(tuple, got.collect())) == brute_matches(rows, lambda i: i % 10 == 0, 4)
    assert top_matches(vectors.limit(0), F.lit(True)).count() == 0
