"""Benchmark questions and answers that turn up in documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.sources.saved import saved

#: Every ASCII character but letters and digits separates words; A-Z are lower-cased.
NORMAL = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256)
)
WORD = re.compile(rb"[^ ]+")


def words_of(text: str | bytes | None) -> list[bytes]:
    """Words of a text, normalised."""
    text = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return text.translate(NORMAL).split()


def benchmark_windows(items: Iterable[tuple], window: int, max_chars: int) -> Iterator[dict[str, tuple[int, frozenset[str]]]]:
    """Map every run of `window` item words (all words of a shorter item) to its length and the items holding it.

    Yields at least one map; a new one begins when the runs of the last have `max_chars` characters.
    """
    holders, chars, first = defaultdict(set), 0, True
    named = lambda: {
        f" {key.decode('latin-1')} ": (n, frozenset(str(i) for i in ids if i is not None)) for (key, n), ids in holders.items()
    }
    for item_id, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            if chars >= max_chars:
                yield named()
                holders, chars, first = defaultdict(set), 0, False
            key = b" ".join(words[at:at + window])
            if (key, min(window, len(words))) not in holders:
                chars += len(key) + 2
            holders[key, min(window, len(words))].add(item_id)
    if holders or first:
        yield named()


def scan(text: bytes, automaton: ahocorasick.Automaton | None, known: Iterable[tuple[int, int]], known_items: Iterable[str]) -> tuple:
    """Words, hit words, items found, and the hit passages, on top of what other scans of the text found.

    Passages are [start, end) in code points of the original text and [first, last) in words.
    """
    normal = text.translate(NORMAL)
    words = normal.split()
    hit, items = np.zeros(len(words) + 1, dtype=np.int64), set(known_items)
    for first, last in known:
        hit[first] += 1
        hit[last] -= 1
    if automaton and words:
        joined = b" " + b" ".join(words) + b" "
        spaces = None
        for end, (n, ids) in automaton.iter(joined.decode("latin-1")):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
            last = int(np.searchsorted(spaces, end))
            hit[last - n] += 1
            hit[last] -= 1
            items |= ids
    covered = np.cumsum(hit[:-1]) > 0
    passages = []
    if covered.any():
        edges = np.flatnonzero(np.diff(np.r_[0, covered.astype(np.int8), 0])).reshape(-1, 2)
        places = [m.span() for m in WORD.finditer(normal)]
        points = np.r_[0, np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)]
        passages = [
            {"start": int(points[places[a][0]]), "end": int(points[places[b - 1][1]]), "first": int(a), "last": int(b)}
            for a, b in edges
        ]
    return len(words), int(covered.sum()), sorted(items), passages


def overlap_with(windows: Broadcast) -> Callable[..., Column]:
    """A column function that scans texts for `windows`, given the words and items that earlier scans found."""

    @F.pandas_udf("n_words long, n_hit long, items array<string>, passages array<struct<start:int,end:int,first:int,last:int>>")
    def overlap(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for key, value in windows.value.items():
            automaton.add_word(key, value)
        automaton.make_automaton()
        usable = automaton if len(automaton) else None
        for batch in batches:
            rows = [scan(text, usable, zip(firsts, lasts), items) for text, firsts, lasts, items in zip(*batch)]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "passages"])

    return overlap


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_automaton_chars: int = 5_000_000,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Add `overlap` to every document: what it shares with the benchmark's items.

    `overlap` has n_words, n_hit (words inside a passage of `window` or more
    item words, or inside a whole shorter item), items (their ids as strings,
    sorted) and passages ([start, end) in characters of the original text,
    [first, last) in its words). Null and empty texts have no words; items
    without words match nothing; items without an id count as hits but are not
    listed.

    All windows go into one Aho-Corasick automaton, which every task builds
    from a broadcast and runs once over each normalised text. An automaton
    takes about 40 bytes of memory for each character of its windows, so it
    holds at most `max_automaton_chars` of them. A larger benchmark is searched
    in several passes, each adding to what the last one found; the documents
    are written in between, so no task holds two automata.
    """
    items = benchmark.select(item_col, item_text_col).toLocalIterator()
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = [F.array().cast("array<int>"), F.array().cast("array<int>"), F.array().cast("array<string>")]
    for n, windows in enumerate(benchmark_windows(items, window, max_automaton_chars)):
        docs = saved(docs) if n else docs
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        docs = docs.withColumn("overlap", overlap_with(shared)(text, *found))
        found = [F.col("overlap.passages.first"), F.col("overlap.passages.last"), F.col("overlap.items")]
    return docs


def is_contaminated(overlap: str = "overlap") -> Column:
    """Whether at least a twentieth of a document's words, and at least one, are benchmark text."""
    return (F.col(f"{overlap}.n_hit") > 0) & (F.col(f"{overlap}.n_hit") * 20 >= F.col(f"{overlap}.n_words"))
