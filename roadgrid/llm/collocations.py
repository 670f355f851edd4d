"""Phrases whose words occur together more often than the frequency of their parts suggests."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.rolling import Substrings, mixed
from roadgrid.sources.saved import saved

#: So many of the most frequent phrases of each length have numbers that all tasks know.
RANKED = 1 << 20
#: Numbers are below 2**20; a tile of pairs has 2**10 numbers a side and is counted densely if enough pairs fall into it.
NUMBER_BITS, TILE_BITS = 20, 10
DENSE_TILE = 1 << 2 * TILE_BITS - 4
#: Characters of text that are split at once, blocks whose words are counted at once, and words of a stored row.
TEXT_BLOCK, BLOCKS, ROW = 1 << 20, 16, 512
TEXTS_AT_ONCE = 1000
#: Pairs that a task counts at once.
PAIRS = 1 << 20
NONE = -1
POSITIVE = np.uint64((1 << 63) - 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_CUT = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IS_GAP = IS_CUT | np.isin(np.arange(256), list(b" \t"))


def joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the phrase that begins with phrase `a` and ends with phrase `b`, by their hashes. Never negative."""
    return (mixed(a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)) & POSITIVE).view(np.int64)


@dataclass
class Ranks:
    """Hashes of frequent phrases, the most frequent first: a phrase's place is its number."""

    hashes: np.ndarray
    complete: bool

    def __post_init__(self):
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of phrases. Others are NONE if all frequent phrases have numbers, else their hash inverted."""
        others = np.full(len(hashes), NONE) if self.complete else np.minimum(~hashes, NONE - 1)
        if not len(self.hashes):
            return others
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], others)

    def hashes_of(self, numbers: np.ndarray) -> np.ndarray:
        return np.where(numbers < 0, ~numbers, self.hashes[np.maximum(numbers, 0)]) if len(self.hashes) else ~numbers


def words_of(texts: pd.Series, groups: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of `texts` (bytes) in blocks: lower-cased data, start and end of each word, hash of word and group, piece."""
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + len(texts.iloc[last]) < TEXT_BLOCK):
            held += len(texts.iloc[last]) + 1
            last += 1
        data = LOWER[np.frombuffer(b"\n".join([*texts.iloc[first:last], b""]), dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(np.r_[True, IS_GAP[data], True])).reshape(-1, 2)
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts.iloc[first:last]]), edges[:, 0], side="right")
        group = groups.iloc[first:last].to_numpy()[text]
        yield data, edges, joined_hash(group, Substrings(data).hashes(edges[:, 0], edges[:, 1])), np.cumsum(IS_CUT[data])[edges[:, 0]]
        first = last


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each group: (unit, lang, word, n). Tasks add up what they read first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []

        def added() -> pd.DataFrame:
            found = pd.concat(held).sort_values("unit")
            first = runs(found["unit"].to_numpy())
            n = np.add.reduceat(found["n"].to_numpy(), first) if len(first) else []
            return found.iloc[first].assign(n=n)

        for batch in batches:
            names = dict(zip(batch["of"], batch["lang"]))
            for group in names:
                own = batch[batch["of"] == group]
                for data, edges, units, _ in words_of(own["text"], own["of"]):
                    unit, at, n = np.unique(units, return_index=True, return_counts=True)
                    text = data.tobytes()
                    held.append(pd.DataFrame({"unit": unit, "lang": names[group], "word": [text[a:b] for a, b in edges[at]], "n": n}))
                    if len(held) == BLOCKS:
                        yield added()
                        held.clear()
        if held:
            yield added()

    found = docs.mapInPandas(count, "unit long, lang string, word binary, n long")
    return found.groupBy("unit", "lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def count_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of phrase numbers and how often they occur.

    Pairs of numbers are dealt to square tiles. Full tiles, those of the most
    frequent phrases, are counted by address; the rest is sorted.
    """
    ranked = (a >= 0) & (b >= 0)
    side = 1 << NUMBER_BITS - TILE_BITS
    tile = np.where(ranked, (a >> TILE_BITS) * side + (b >> TILE_BITS), side * side)
    full = np.bincount(tile, minlength=side * side + 1) >= DENSE_TILE
    full[-1] = False
    inside = (1 << TILE_BITS) - 1
    for t in np.flatnonzero(full):
        own = tile == t
        n = np.bincount((a[own] & inside) << TILE_BITS | b[own] & inside)
        cell = np.flatnonzero(n)
        yield (t // side << TILE_BITS) + (cell >> TILE_BITS), (t % side << TILE_BITS) + (cell & inside), n[cell]
    sparse = ranked & ~full[tile]
    pair, n = np.unique(a[sparse] << NUMBER_BITS | b[sparse], return_counts=True)
    yield pair >> NUMBER_BITS, pair & (1 << NUMBER_BITS) - 1, n
    if not ranked.all():
        pair, n = np.unique(np.stack([a, b])[:, ~ranked], axis=1, return_counts=True)
        yield pair[0], pair[1], n


def longer_phrases(rows: DataFrame, known: list, least: int) -> DataFrame:
    """Phrases one word longer than the last of `known` that occur `least` times: (unit, a, b, n).

    `a` is the phrase without its last word and `b` without its first; both
    are frequent. `known` holds the frequent phrases of every length so far.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, held, size = [Ranks(*of.value) for of in known], [], 0

        def counted() -> Iterator[pd.DataFrame]:
            now = np.concatenate(held)
            for shorter, longer in zip(ranks, ranks[1:]):
                both = np.flatnonzero((now[:-1] != NONE) & (now[1:] != NONE))
                found = np.full(len(now), NONE)
                found[both] = longer.numbers(joined_hash(shorter.hashes_of(now[both]), shorter.hashes_of(now[both + 1])))
                now = found
            both = np.flatnonzero((now[:-1] != NONE) & (now[1:] != NONE))
            for a, b, n in count_pairs(now[both], now[both + 1]):
                yield pd.DataFrame({"a": a, "b": b, "n": n})

        for batch in batches:
            for words in batch["words"]:
                held.append(words)
                size += len(words)
                if size >= PAIRS:
                    yield from counted()
                    held, size = [], 0
        if held:
            yield from counted()

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = Ranks(*known[-1].value)
        for batch in batches:
            a, b = (last.hashes_of(batch[c].to_numpy()) for c in ("a", "b"))
            yield pd.DataFrame({"unit": joined_hash(a, b), "a": a, "b": b, "n": batch["n"]})

    # Numbers, not hashes, are shuffled: they take a third of the room.
    found = rows.mapInPandas(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return saved(found.where(F.col("n") >= least).mapInPandas(name, "unit long, a long, b long, n long"), TEXTS_AT_ONCE)


def find_collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, group_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The phrases of 2 to `longest` words that hold together best, for each value of `group_col` (null: und).

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends; words are what spaces and tabs separate. Phrases that occur `least`
    times within pieces count. A phrase with a occurrences, cut in two parts
    that occur l and r times among all n words, scores floor(1000 a n / (l r));
    its lowest-scoring cut counts, the first one of several. Phrases that always
    occur inside the same longer one are left out.

    Returns each group's `top` phrases by score, then occurrences, then
    phrase: lang, rank, phrase, a, l, r, n, score. Null texts are empty, rows
    count as often as they occur, and other columns are ignored.

    Phrases grow word by word, as a frequent phrase begins and ends with
    frequent ones. The RANKED most frequent phrases of each length have numbers
    that tasks count fast; any others are counted by their hashes.
    """
    if longest < 2:
        raise ValueError("a phrase has at least two words")
    spark = docs.sparkSession
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("und"))
    texts = docs.select(group.alias("lang"), F.xxhash64(group).alias("of"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def ranks(phrases: DataFrame):
        """The most frequent phrases, for all tasks, and whether those are all."""
        hashes = phrases.orderBy(F.desc("n"), "unit").limit(RANKED + 1).select("unit").toArrow()["unit"].to_numpy()
        return spark.sparkContext.broadcast((hashes[:RANKED].astype(np.int64), len(hashes) <= RANKED))

    words = saved(word_counts(texts), TEXTS_AT_ONCE)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = words.where(F.col("n") >= least).select(
        "unit", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
        F.expr("cast(array() as array<long>)").alias("heads"), F.expr("cast(array() as array<long>)").alias("tails"),
    )
    known = [ranks(phrases)]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = Ranks(*known[0].value)
        for batch in batches:
            for _, _, units, piece in words_of(batch["text"], batch["of"]):
                numbers = np.insert(frequent.numbers(units), runs(piece), NONE)
                numbers = numbers[(numbers != NONE) | np.r_[True, numbers[:-1] != NONE][:len(numbers)]]
                gaps = np.flatnonzero(numbers == NONE)
                yield pd.DataFrame({"words": np.split(numbers, gaps[runs(gaps // ROW)][1:])})

    rows, found = saved(texts.select("of", "text").mapInPandas(number, "words array<long>"), TEXTS_AT_ONCE), []
    for _ in range(2, longest + 1):
        longer = longer_phrases(rows, known, least)
        around = longer.select(F.explode(F.array("a", "b")).alias("unit"), "n").groupBy("unit").agg(F.max("n").alias("around"))
        found.append(phrases.join(around, "unit", "left"))
        known.append(ranks(longer))
        begin = phrases.select(F.col("unit").alias("a"), "lang", "phrase", F.concat("heads", F.array("n")).alias("heads"))
        end = phrases.select(F.col("unit").alias("b"), "last", F.concat(F.array("n"), "tails").alias("tails"))
        phrases = saved(longer.join(begin, "a").join(end, "b").select(
            "unit", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", "heads", "tails"))
    found.append(phrases.withColumn("around", F.lit(None).cast("long")))

    candidates = reduce(DataFrame.union, found[1:])
    exact = lambda x: f"cast({x} as decimal(19, 0))"
    cuts = F.expr(
        "array_min(transform(sequence(1, size(heads)), k -> struct("
        f"(1000 * {exact('n')} * {exact('total')}) div ({exact('heads[k - 1]')} * {exact('tails[k - 1]')}) as score,"
        " k, heads[k - 1] as l, tails[k - 1] as r)))"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        candidates.where("around is null or around < n").join(totals, "lang").withColumn("cut", cuts)
        .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
