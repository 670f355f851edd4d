"""Log-probabilities of texts under an interpolated bigram model of the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.rolling import Substrings
from roadgrid.sources.saved import rows_at_once, saved, task_count

#: So many of the most frequent words at most are known to all tasks.
MOST_COMMON = 1 << 20
PLACE_BITS = 21
#: Words of at least this share of all tokens (at most 1024) have their pairs counted in one table.
FREQUENT = 2.0**-10
#: The token that ends every text. It also stands before the first word.
END = -1
SMOOTHING = 0.1
BLOCK = 1 << 18
TEXTS_AT_ONCE = 1000
#: Tokens that a task handles at once.
CHUNK = 1 << 18
BUCKETS = 64
#: Steps of a sixteenth of a power of two, for how much likelier a pair makes its word.
LIFTS = 1024
#: Sums of rounded parts do not depend on their order.
FIXED_POINT = 2.0**32
MIX = np.int64(0x1E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def tokens(texts: pd.Series) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Tokens of `texts` (bytes) in blocks: first text, texts, each token's text in the block and its word's hash.

    Words are what ASCII white space separates, A-Z lower-cased; END follows
    the last word of every text.
    """
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + len(texts.iloc[last]) < BLOCK):
            held += len(texts.iloc[last]) + 1
            last += 1
        data = LOWER[np.frombuffer(b" ".join([*texts.iloc[first:last], b""]), dtype=np.uint8)]
        ends_of_text = np.cumsum([len(t) + 1 for t in texts.iloc[first:last]])
        edges = np.flatnonzero(np.diff(np.r_[True, IS_SPACE[data], True])).reshape(-1, 2)
        words = Substrings(data).hashes(edges[:, 0], edges[:, 1]).view(np.int64)
        words[words == END] = 0
        text = np.searchsorted(ends_of_text, edges[:, 0], side="right")
        last_words = np.searchsorted(text, np.arange(last - first), side="right")
        yield first, last - first, np.insert(text, last_words, np.arange(last - first)), np.insert(words, last_words, END)
        first = last


def token_counts(docs: DataFrame) -> DataFrame:
    """How often every token occurs in either half of the training texts: (word, n0, n1).

    Tasks add up what they read before the shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            halves = batch["half"].to_numpy()
            found = tokens(batch["text"])
            while blocks := list(islice(found, 16)):
                words = np.concatenate([words for *_, words in blocks])
                half = np.concatenate([halves[first + text] for first, _, text, _ in blocks])
                for h in (0, 1):
                    word, n = np.unique(words[half == h], return_counts=True)
                    yield pd.DataFrame({"word": word, "n0": n * (h == 0), "n1": n * (h == 1)})

    found = docs.where("half < 2").select("text", "half").mapInPandas(count, "word long, n0 long, n1 long")
    return found.groupBy("word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


@dataclass
class Vocabulary:
    """Common words (sorted hashes) and their counts by half; totals over all training tokens.

    The words that make up the largest shares are also numbered from 1 in `frequent` (0: not one of them).
    """

    words: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    totals: np.ndarray
    n_distinct: int

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Places of `words` in the vocabulary, -1 for words that are not common."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)


def common_words(counts: DataFrame) -> Vocabulary:
    """The most frequent words, at most MOST_COMMON of them and the end token."""
    n = F.col("n0") + F.col("n1")
    sizes = counts.groupBy(n.alias("n")).agg(F.count("*").alias("words"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    sizes = sizes.astype(np.int64).sort_values("n", ascending=False)
    kept = sizes["n"][sizes["words"].cumsum() <= MOST_COMMON]
    least = int(kept.min()) if len(kept) else 1 << 62
    found = counts.where((n >= least) | (F.col("word") == END)).sort("word").toArrow()
    words, halves = found["word"].to_numpy(), np.stack([found["n0"].to_numpy(), found["n1"].to_numpy()])
    if not len(words):
        words, halves = np.array([END]), np.zeros((2, 1), dtype=np.int64)
    totals = sizes[["n0", "n1"]].sum().to_numpy()
    own = halves.sum(axis=0) >= max(totals.sum() * FREQUENT, 1)
    return Vocabulary(words, halves, np.cumsum(own) * own, totals, int(sizes["words"].sum()))


def word_share(n: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Probability of words seen `n` times by additive smoothing; all unknown words count as one more."""
    return (n + SMOOTHING) / (total + SMOOTHING * (distinct + 1))


def magnitude(n: np.ndarray) -> np.ndarray:
    """Buckets of context counts: 0, 1, 2-3, 4-7, ..."""
    return np.frexp(n)[1]


def lift(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """How many times likelier a word is after the word before it than anywhere, from their counts."""
    return pair / np.maximum(before, 1) / word_share(word, total, distinct)


def evidence(pair: np.ndarray, before: np.ndarray, word: np.ndarray, totals: np.ndarray, distinct: int) -> np.ndarray:
    """Occurrences of word pairs in each half by context bucket and by the lift that the other half gives them.

    All counts have one row for each half.
    """
    found = np.zeros(BUCKETS * LIFTS)
    for known, held_out in ((0, 1), (1, 0)):
        by = lift(pair[known], before[known], word[known], totals[known], distinct)
        step = np.where(by > 0, np.clip(np.log2(np.maximum(by, 1e-300)) * 16 + LIFTS / 2, 1, LIFTS - 1), 0).astype(np.int64)
        found += np.bincount(magnitude(before[known]) * LIFTS + step, pair[held_out], BUCKETS * LIFTS)
    return found


def learn_weights(found: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the pair estimate for every context bucket, by expectation-maximisation on held-out occurrences.

    An unseen context has none. The weight of the bucket below counts as one
    more occurrence, so a bucket without evidence takes it over.
    """
    found, weights = found.reshape(BUCKETS, LIFTS), np.zeros(BUCKETS)
    by = np.r_[0, 2 ** ((np.arange(1, LIFTS) + 0.5 - LIFTS / 2) / 16)]
    for k in range(1, BUCKETS):
        weight = 0.5
        for _ in range(rounds):
            expected = found[k] @ (weight * by / (weight * by + 1 - weight))
            weight = (expected + weights[k - 1]) / (found[k].sum() + 1)
        weights[k] = weight
    return weights


def gain(pair: np.ndarray, before: np.ndarray, word: np.ndarray, weights: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """What a seen pair adds to the log10-probability of its word, next to an unseen pair with the same context."""
    weight = weights[magnitude(before)]
    return np.log10(1 + weight / (1 - weight) * lift(pair, before, word, total, distinct))


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Sorted keys and their values, compressed with the bytes of the same place side by side."""
    planes = np.stack([np.diff(keys, prepend=0), values]).view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)
    return len(keys).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(blocks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of all `blocks`, sorted by key."""
    parts = [np.zeros((2, 0), dtype=np.int64)]
    for block in blocks:
        size = 16 * int.from_bytes(block[:8], "little")
        data = pa.decompress(bytes(block[8:]), size, "zstd", asbytes=True)
        planes = np.frombuffer(data, dtype=np.uint8).reshape(2, 8, -1).transpose(0, 2, 1)
        part = np.ascontiguousarray(planes).reshape(2, -1).view(np.int64)
        parts.append(np.stack([np.cumsum(part[0]), part[1]]))
    keys, values = np.concatenate(parts, axis=1)
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def deal(keys: np.ndarray, values: np.ndarray, to: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Packed blocks of `keys` and `values` for each of the `parts` that `to` names."""
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(to[order].astype(np.int32), kind="stable")]
    edges = np.searchsorted(to[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(edges)):
        own = order[edges[part]:edges[part + 1]]
        yield int(part), pack(keys[own], values[own])


def starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def pairs_of(texts: pd.Series, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place of the word before and place of the word, for every token of `texts` (packed places)."""
    words = np.frombuffer(b"".join(texts), dtype=np.int32).astype(np.int64)
    return np.repeat(np.arange(len(texts)), texts.str.len() // 4), np.r_[end, words[:-1]][:len(words)], words


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of packed texts in groups of about CHUNK tokens."""
    for batch in batches:
        for _, part in batch.groupby(batch["words"].str.len().cumsum() // (4 * CHUNK)):
            yield part


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every text under a bigram model of the texts that `training` selects.

    Returns for each row `id_col`, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (single words with
    additive smoothing) and score. Null texts count as empty: one end token.
    Repeated rows each return. Without any training text nothing is known.

    A word's probability is w * count(before, word) / count(before) + (1 - w) *
    its smoothed share of all tokens. The weight w depends on the magnitude of
    count(before); each half of the training texts is held out in turn to learn it.

    All pairs of words are counted. Pairs of the most frequent words are
    counted in a table of bounded size that all tasks share, as one of them
    could fill a task. Pairs of other common words are dealt out in packed
    blocks, with the rows they occur in. Pairs with an uncommon word are joined.
    """
    with rows_at_once(docs.sparkSession, TEXTS_AT_ONCE):
        return learn_and_score(docs, training, id_col, text_col)


def learn_and_score(docs: DataFrame, training: Column, id_col: str, text_col: str) -> DataFrame:
    """The steps of :func:`score_texts`."""
    spark = docs.sparkSession
    half = F.when(training, F.pmod(F.xxhash64(id_col), F.lit(2))).otherwise(2).cast("int")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), half.alias("half"))
    counts = saved(token_counts(source))
    vocabulary = common_words(counts)
    totals, distinct = vocabulary.totals, vocabulary.n_distinct
    total = int(totals.sum())
    end = int(vocabulary.look_up(np.array([END]))[0])
    shared = spark.sparkContext.broadcast(vars(vocabulary))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(**shared.value)
        for batch in batches:
            for first, size, text, words in tokens(batch["text"]):
                at, before = vocabulary.look_up(words), np.r_[END, words[:-1]]
                common = (np.r_[end, at[:-1]] >= 0) * np.int8(1) + (at >= 0) * np.int8(2)
                rare = common < 3
                edges, cuts = np.searchsorted(text, np.arange(1, size)), np.searchsorted(text[rare], np.arange(1, size))
                yield batch[["id", "half"]].iloc[first:first + size].assign(
                    words=[x.tobytes() for x in np.split(at.astype(np.int32), edges)],
                    before=np.split(before[rare], cuts), word=np.split(words[rare], cuts), common=np.split(common[rare], cuts),
                )

    id_type = source.schema["id"].dataType.simpleString()
    texts = saved(source.mapInPandas(look_up, f"id {id_type}, half int, words binary, before array<long>, word array<long>, common array<tinyint>")
                  .withColumn("row", F.monotonically_increasing_id()))

    size = int(vocabulary.frequent.max()) + 1

    def count_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, found = shared.value["frequent"], np.zeros(2 * size * size, dtype=np.int64)
        for part in chunks(batches):
            text, before, word = pairs_of(part["words"], end)
            a, b = (np.where(x < 0, 0, frequent[x]) for x in (before, word))
            both = (a > 0) & (b > 0)
            found += np.bincount(((part["half"].to_numpy()[text] * size + a) * size + b)[both], minlength=len(found))
        pair = np.flatnonzero(found)
        yield pd.DataFrame({"pair": pair, "n": found[pair]})

    found = (texts.where("half < 2").select("words", "half").mapInPandas(count_frequent, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    frequent_pairs = np.zeros(2 * size * size, dtype=np.int64)
    frequent_pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    frequent_pairs = frequent_pairs.reshape(2, size, size)
    own = np.r_[0, np.flatnonzero(vocabulary.frequent)]
    a, b = (x.ravel() for x in np.meshgrid(own, own, indexing="ij"))
    learned = evidence(frequent_pairs.reshape(2, -1), vocabulary.counts[:, a], vocabulary.counts[:, b], totals, distinct)

    parts = max(task_count(spark), total // CHUNK)

    def deal_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = shared.value["frequent"] > 0
        for part in chunks(batches):
            text, before, word = pairs_of(part["words"], end)
            dealt = (before >= 0) & (word >= 0) & ~(frequent[before] & frequent[word])
            text, pair = text[dealt], before[dealt] << PLACE_BITS | word[dealt]
            to = ((pair * MIX) >> 33 & 0x7FFFFFFF) % parts
            keys = pair << 2 | part["half"].to_numpy()[text]
            yield pd.DataFrame(deal(keys, part["row"].to_numpy()[text], to, parts), columns=["part", "block"])

    def count_pairs(keys: np.ndarray) -> tuple:
        """The run of equal pairs that each of the sorted `keys` belongs to, and each run's counts."""
        pair, half = keys >> 2, keys & 3
        first = starts(pair)
        run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(pair)]))
        n = np.stack([np.bincount(run[half == h], minlength=len(first)) for h in (0, 1)])
        counts = shared.value["counts"]
        return run, n, counts[:, pair[first] >> PLACE_BITS], counts[:, pair[first] & (1 << PLACE_BITS) - 1]

    def merge_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """All pairs of a part in one block, and what they say about the weights."""
        keys, row = unpack(block for batch in batches for block in batch["block"])
        if len(keys):
            found = evidence(*count_pairs(keys)[1:], totals, distinct)
            at = np.flatnonzero(found)
            yield pd.DataFrame({"block": [pack(keys, row)], "at": [at], "n": [found[at]]})

    merged = saved(texts.select("words", "half", "row").mapInPandas(deal_pairs, "part int, block binary")
                   .repartitionById(parts, F.col("part")).mapInPandas(merge_pairs, "block binary, at array<long>, n array<double>"))

    counted = lambda name: counts.select(F.col("word").alias(name), F.col("n0").alias(f"{name}0"), F.col("n1").alias(f"{name}1"))
    rare = texts.select("row", "half", F.inline(F.arrays_zip("before", "word", "common")))

    @F.pandas_udf("n0 long, n1 long")
    def common_counts(words: pd.Series) -> pd.DataFrame:
        vocabulary = Vocabulary(**shared.value)
        return pd.DataFrame(vocabulary.counts[:, vocabulary.look_up(words.to_numpy())].T, columns=["n0", "n1"])

    def count_rare(rows: DataFrame) -> DataFrame:
        half = lambda h: F.count_if(F.col("half") == h).alias(f"pair{h}")
        return rows.groupBy("before", "word").agg(half(0), half(1), F.collect_list("row").alias("rows"))

    def with_common(code: int, common: str, uncommon: str) -> DataFrame:
        """Pairs of which one word is common. They are shuffled once, by the other one, which no task has many of."""
        pairs = count_rare(rare.where(F.col("common") == code).repartition(uncommon)).join(counted(uncommon), uncommon, "left")
        return pairs.withColumn("of", common_counts(common)).withColumns({f"{common}{h}": F.col(f"of.n{h}") for h in (0, 1)}).drop("of")

    both_rare = count_rare(rare.where("common = 0")).join(counted("before"), "before", "left").join(counted("word"), "word", "left")
    rare_pairs = saved(
        both_rare.unionByName(with_common(1, "before", "word")).unionByName(with_common(2, "word", "before"))
        .na.fill(0, ["before0", "before1", "word0", "word1"])
    )

    def weigh_rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS * LIFTS)
        for batch in batches:
            found += evidence(*(batch[[f"{x}0", f"{x}1"]].to_numpy().T for x in ("pair", "before", "word")), totals, distinct)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"at": at, "n": found[at]})

    found = (rare_pairs.drop("before", "word", "rows").mapInPandas(weigh_rare, "at long, n double")
             .unionByName(merged.select(F.inline(F.arrays_zip("at", "n")))).groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    learned[found["at"].to_numpy()] += found["n"].to_numpy()
    weights = learn_weights(learned)
    frequent_gain = gain(frequent_pairs.sum(axis=0).ravel(), *vocabulary.counts.sum(axis=0)[np.stack([a, b])], weights, total, distinct)
    shared_gain = spark.sparkContext.broadcast(frequent_gain)

    def add_gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (block for batch in batches for block in batch["block"]):
            keys, row = unpack([block])
            run, *counts = count_pairs(keys)
            order = np.argsort(row, kind="stable")
            row, by = row[order], gain(*(n.sum(axis=0) for n in counts), weights, total, distinct)[run[order]]
            first = starts(row)
            sums = np.rint(np.add.reduceat(by, first) * FIXED_POINT).astype(np.int64)
            yield pd.DataFrame(deal(row[first], sums, ((row[first] >> 4) + (row[first] >> 33)) % parts, parts), columns=["part", "block"])

    def sum_gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, sums = unpack(block for batch in batches for block in batch["block"])
        if len(row):
            first = starts(row)
            yield pd.DataFrame({"row": row[first], "pair_gain": np.add.reduceat(sums, first) / FIXED_POINT})

    gains = (merged.select("block").mapInPandas(add_gains, "part int, block binary")
             .repartitionById(parts, F.col("part")).mapInPandas(sum_gains, "row long, pair_gain double"))

    @F.pandas_udf("base double, known long, score double")
    def score_rare(words: pd.Series, pair: pd.Series, before: pd.Series, word: pd.Series) -> pd.DataFrame:
        common = Vocabulary(**shared.value).look_up(words.to_numpy()) >= 0
        base = np.where(common, 0, np.log10(word_share(word.to_numpy(), total, distinct)))
        score = base + np.where(common, 0, np.log10(1 - weights[magnitude(word.to_numpy())]))
        score += gain(pair.to_numpy(), before.to_numpy(), word.to_numpy(), weights, total, distinct)
        return pd.DataFrame({"base": base, "known": (~common & (word > 0)).astype(np.int64), "score": score})

    both = lambda name: F.col(f"{name}0") + F.col(f"{name}1")
    scored_pairs = rare_pairs.select("rows", score_rare("word", both("pair"), both("before"), both("word")).alias("of"))
    rare_scores = scored_pairs.select(F.explode("rows").alias("row"), "of").groupBy("row").agg(
        F.sum("of.base").alias("more_base"), F.sum("of.known").alias("more_known"), F.sum("of.score").alias("more_score"))

    def score_common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, n = shared.value["frequent"], shared.value["counts"].sum(axis=0)
        base = np.log10(word_share(n, total, distinct))
        alone = base + np.log10(1 - weights[magnitude(n)])
        for part in chunks(batches):
            text, before, word = pairs_of(part["words"], end)
            add = lambda of, rows=len(part), text=text, word=word: np.bincount(text, np.where(word < 0, 0, of[word]), rows)
            both = (before >= 0) & (word >= 0) & (frequent[before] > 0) & (frequent[word] > 0)
            pair = frequent[before[both]] * size + frequent[word[both]]
            yield pd.DataFrame({
                "id": part["id"], "row": part["row"], "n_tokens": np.bincount(text, minlength=len(part)),
                "n_known": add(n > 0).astype(np.int64), "base_score": add(base),
                "score": add(alone) + np.bincount(text[both], shared_gain.value[pair], len(part)),
            })

    scored = texts.select("id", "row", "words").mapInPandas(
        score_common, f"id {id_type}, row long, n_tokens long, n_known long, base_score double, score double")
    plus = lambda name, *more: sum((F.coalesce(m, F.lit(0)) for m in more), F.col(name)).alias(name)
    result = saved(scored.join(rare_scores, "row", "left").join(gains, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score", "pair_gain"),
    ))
    for values in (shared, shared_gain):
        values.unpersist()
    return result
