"""Collocations compared with plain counts over whole small tables and made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadgrid.llm import collocations
from roadgrid.llm.collocations import count_pairs, find_collocations


def brute_collocations(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n, found = totals[lang], {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        best = []
        for p, a in found.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return Counter(out)


def test_collocations_of_tables(spark, tables, data_root):
    for folder, least in [(f, 5) for f in tables] + [(f"{data_root}/sf0.01", 100)]:
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        expected = brute_collocations([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least, 5, 2000)
        assert len(expected) > 50
        assert Counter(map(tuple, find_collocations(docs, least).collect())) == expected


def test_pairs_in_full_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(5)
    a, b = (np.r_[rng.integers(0, 40, 5000), rng.integers(0, 1 << 20, 5000), [-7, 3, -7, 1 << 19]] for _ in range(2))
    for dense in (1, 1000, 1 << 16):
        monkeypatch.setattr(collocations, "DENSE_TILE", dense)
        found = [pair for part in count_pairs(a, b) for pair in zip(*map(np.ndarray.tolist, part))]
        assert sorted(found) == sorted((*pair, n) for pair, n in Counter(zip(a.tolist(), b.tolist())).items())


@pytest.mark.parametrize("ranked", [1 << 20, 5, 0])
def test_collocations_with_few_numbers(spark, monkeypatch, ranked):
    # made-up texts: few words, ties, odd characters, no punctuation at all in the longest one
    rng = np.random.default_rng(3)
    texts = [" ".join(f"{'Wé'[i % 2]}{int(12 * x * x)}" + ",.\t;\r"[i % 5] * int(x > 0.9) for i, x in enumerate(rng.random(200))) for _ in range(20)]
    rows = [(("a", "b", None)[i % 3], t) for i, t in enumerate(texts)] + [("a", None), ("b", ""), ("c", " . "), ("a", "x y " * 5000), ("a", texts[0])]
    monkeypatch.setattr(collocations, "RANKED", ranked)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, unit int")
    for longest, top in ((5, 30), (2, 5)):
        assert Counter(map(tuple, find_collocations(docs, 4, longest, top).collect())) == brute_collocations(rows, 4, longest, top)
    assert find_collocations(docs.limit(0)).count() == 0
