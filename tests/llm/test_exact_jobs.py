"""Jobs with one right result, compared with plain Python over whole small tables."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from roadgrid.llm import jobs
from roadgrid.llm.overlap import find_benchmark_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def same(got, expected):
    assert Counter(map(tuple, got)) == Counter(expected)


def brute_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, tables):
    for folder in tables:
        docs = [(r.doc_id, brute_fingerprint(r.text)) for r in rows(spark, folder, "documents")]
        prints = list({fp for _, fp in docs})
        group = {fp: fp for fp in prints}

        def top(fp):
            while group[fp] != fp:
                fp = group[fp]
            return fp

        for i, a in enumerate(prints):
            for b in prints[i + 1:]:
                if (a ^ b).bit_count() <= 2:
                    group[top(a)] = top(b)
        first = defaultdict(list)
        for doc_id, fp in docs:
            first[top(fp)].append(doc_id)
        same(jobs.document_near_duplicates(spark, folder).collect(),
             [(i, f"{fp:016x}", min((x for x in first[top(fp)] if x is not None), default=None)) for i, fp in docs])


BASE = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def test_secret_places(spark, tables):
    for folder in tables:
        expected = []
        for r in rows(spark, folder, "documents"):
            spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, group, least) in enumerate(BASE)
                     for m in p.finditer(r.text or "") if len(m[group]) >= least]
            n = Counter(k for _, k, _ in spans)
            expected.append((r.doc_id, n[0], n[1], n[2], sha(s for *_, s in sorted(spans))))
        same([r[:5] for r in jobs.document_secrets(spark, folder).collect()], expected)


def test_benchmark_text(spark, tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for folder in tables:
        windows = defaultdict(set)
        for r in rows(spark, folder, "benchmark"):
            words = word.findall((r.text or "").translate(LOWER))
            for i in range(max(1, len(words) - 12) if words else 0):
                windows[tuple(words[i:i + 13])].add(r.item_id)
        lengths = {len(w) for w in windows}
        expected = []
        for r in rows(spark, folder, "documents"):
            words = word.findall((r.text or "").translate(LOWER))
            hit, items = set(), set()
            for n in lengths:
                for i in range(len(words) - n + 1):
                    if found := windows.get(tuple(words[i:i + n])):
                        hit.update(range(i, i + n))
                        items |= found
            ids = sorted(str(i) for i in items if i is not None)
            expected.append((r.doc_id, len(words), len(hit), len(ids), sha(ids), 20 * len(hit) >= len(words) and bool(hit)))
        same(jobs.benchmark_contamination(spark, folder).collect(), expected)


def test_benchmark_text_in_several_passes(spark, tables):
    for folder in tables:
        docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
        once, often = (
            find_benchmark_text(docs, items, max_automaton_chars=n).select("doc_id", F.to_json("overlap")).collect()
            for n in (5_000_000, 20_000)
        )
        same(often, map(tuple, once))


def test_page_verdicts(spark, tables):
    for folder in tables:
        expected = []
        for r in rows(spark, folder, "pages"):
            host, path = "", ""
            if r.url and "://" in r.url:
                rest = r.url.split("://", 1)[1]
                host = re.match("[^/?#]*", rest)[0]
                path, host = re.match("[^?#]*", rest[len(host):])[0], host.translate(LOWER)
            fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
                    if (host == h or host.endswith("." + h)) and path.startswith(p)]
            _, rule, verdict = max(fits, default=(0, None, "allow"))
            expected.append((r.page_id, host, path, rule, verdict))
        same(jobs.page_verdicts(spark, folder).collect(), expected)


def test_source_mix_meets_every_target(spark, tables):
    for folder in tables:
        size, by_source = {}, defaultdict(int)
        for r in rows(spark, folder, "documents"):
            by_source[r.source] += len(WORD.findall(r.text or ""))
        names = sorted(by_source, key=lambda s: (s is None, s))
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
        left, free, target = 1.5 * sum(by_source.values()), set(names), {}
        while True:
            level = left / sum(weight[s] for s in free)
            over = {s for s in free if weight[s] * level > 2 * by_source[s]}
            if not over:
                break
            target |= {s: 2.0 * by_source[s] for s in over}
            left -= sum(2.0 * by_source[s] for s in over)
            free -= over
            if not free:
                break
        target |= {s: weight[s] * level for s in free}
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        from roadgrid.llm.mixing import mix_sources

        taken, seen = defaultdict(int), []
        for r in mix_sources(docs).collect():
            assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r.size
            assert r.source_size == by_source[r.source] and r.target == pytest.approx(target[r.source])
            taken[r.source] += r.taken
            seen.append((r.doc_id, r.taken))
        for s in names:
            assert abs(taken[s] - target[s]) <= 2
        same([(r.doc_id, r.taken) for r in jobs.source_mix(spark, folder).collect()], seen)
