"""Removing passages that occur earlier in the corpus, byte by byte.

The texts are parsed into phrases at triggers: positions whose hash is the
smallest nearby, so equal text is cut alike wherever it stands. Each phrase
holds all strings of the wanted length that share its trigger. Copies of whole
phrases are found by comparing phrases; only where different phrases share a
trigger, at the edges of copies, are their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.rolling import Substrings
from roadgrid.sources.saved import saved, task_count

BLOCK = 1 << 18
POSITION = np.uint64((1 << 20) - 1)
#: Bytes of text whose phrases one task compares.
TASK_BYTES = 64 << 20
#: What is known of a phrase: nothing earlier seen yet, wholly repeated, its strings must be compared, or (with no text
#: behind it) that its trigger has several phrases.
OPEN, REPEATED, MIXED, MARKER = 0, 1, 2, 3
PLACE = "id long, version int, start int, n int"


def phrases(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Parse texts into phrases: (text, start, number of strings, trigger hash, phrase hash), in blocks.

    A phrase with n strings has length + n - 1 bytes. Triggers are chosen among
    the 2**k substrings of equal length that a string holds, the leftmost of the
    smallest hashes; the choice depends on nothing outside the string.
    """
    choices = 1 << int(np.log2(length * 0.65))
    step = BLOCK - length + 1
    parts = [(i, at, text[at:at + BLOCK]) for i, text in enumerate(texts) for at in range(0, len(text) - length + 1, step)]
    while parts:
        size, n = 0, 0
        while n < len(parts) and (n == 0 or size + len(parts[n][2]) <= BLOCK):
            size += len(parts[n][2])
            n += 1
        block, parts = parts[:n], parts[n:]
        sizes = np.array([len(p[2]) for p in block])
        substrings = Substrings(np.frombuffer(b"".join(p[2] for p in block), dtype=np.uint8))
        hashes = substrings.windows(length - choices + 1)
        least = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < choices:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        trigger = (least & POSITION).astype(np.int64)
        trigger[np.arange(len(trigger)) + length > np.repeat(np.cumsum(sizes), sizes)[:len(trigger)]] = -1
        start = np.flatnonzero(np.diff(trigger, prepend=-2))
        strings = np.diff(start, append=len(trigger))
        start, strings = start[trigger[start] >= 0], strings[trigger[start] >= 0]
        part = np.searchsorted(np.cumsum(sizes), start, side="right")
        offset = np.array([p[1] for p in block]) - np.cumsum(sizes) + sizes
        yield (
            np.array([p[0] for p in block])[part], start + offset[part], strings,
            hashes[trigger[start]].view(np.int64), substrings.hashes(start, start + strings + length - 1).view(np.int64),
        )


def later(groups: list[np.ndarray], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by group, id and start; tell which of them, in this order, have a row of their group before them.

    Rows of one group with the same id and start are the same place, and not before each other.
    """
    order = np.lexsort((starts, ids, *groups[::-1]))
    new = np.zeros(len(order), dtype=bool)
    for group in groups:
        new |= np.diff(group[order], prepend=0) != 0
    new[:1] = True
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    ids, starts = ids[order], starts[order]
    return order, (ids != ids[first]) | (starts != starts[first])


def several(triggers: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Which rows have a trigger that comes with more than one phrase hash. Rows are ordered by trigger."""
    new = np.diff(triggers, prepend=0) != 0
    new[:1] = True
    group = np.cumsum(new) - 1
    differs = np.zeros(group[-1] + 1 if len(group) else 0, dtype=bool)
    differs[group[kinds != kinds[np.flatnonzero(new)][group]]] = True
    return differs[group]


def parse(length: int) -> Callable:
    """Phrases of a batch of documents, copies within the batch resolved."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(phrases(batch["text"].tolist(), length))
            if not found:
                continue
            text, start, n, trigger, phrase = (np.concatenate(x) for x in zip(*found))
            ids, phrase = batch["id"].to_numpy()[text], (phrase >> 32).astype(np.int32)
            order, repeated = later([trigger, phrase], ids, start)
            mixed = several(trigger[order], phrase[order])
            state = np.empty(len(order), dtype=np.int32)
            state[order] = np.where(repeated, REPEATED, np.where(mixed, MIXED, OPEN))
            yield pd.DataFrame({
                "key": np.where(state == OPEN, trigger, trigger ^ ids), "phrase": np.where(state == OPEN, phrase, 0), "id": ids,
                "version": batch["version"].to_numpy()[text], "start": start, "n": n, "state": state,
            })
            markers = np.unique(trigger[order[mixed]])
            yield pd.DataFrame({"key": markers, **dict.fromkeys(("phrase", "id", "version", "start", "n"), 0), "state": MARKER})

    return run


def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the phrases of each trigger; rows with nothing repeated are left out."""
    waiting = []
    for batch in batches:
        is_open = batch["state"].isin([OPEN, MARKER])
        yield batch.loc[~is_open, ["id", "version", "start", "n", "state"]]
        waiting.append(batch[is_open])
    if waiting:
        rows = pd.concat(waiting)
        trigger, phrase, marks = (rows[c].to_numpy() for c in ("key", "phrase", "state"))
        order, repeated = later([trigger, marks, phrase], rows["id"].to_numpy(), rows["start"].to_numpy())
        rows, trigger, phrase, marks = rows.iloc[order], trigger[order], phrase[order], marks[order]
        mixed = several(trigger, phrase) | several(trigger, marks)
        state = np.where(repeated, REPEATED, np.where(mixed, MIXED, OPEN))
        yield rows.assign(state=state).loc[(state != OPEN) & (marks != MARKER), ["id", "version", "start", "n", "state"]]


def strings_of(length: int) -> Callable:
    """Hashes of all strings in the listed phrases, once for each batch; what repeats within the batch is resolved."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for i, (text, phrase_starts, counts) in enumerate(zip(batch["text"], batch["starts"], batch["counts"])):
                first = np.repeat(phrase_starts, counts)
                at = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
                rows.append(np.full(len(at), i))
                starts.append(at)
                hashes.append(Substrings(np.frombuffer(text, dtype=np.uint8)).hashes(at, at + length).view(np.int64))
            if not sum(map(len, rows)):
                continue
            row, start, string = np.concatenate(rows), np.concatenate(starts), np.concatenate(hashes)
            ids = batch["id"].to_numpy()[row]
            order, is_later = later([string], ids, start)
            repeated = np.empty(len(order), dtype=bool)
            repeated[order] = is_later
            follows = repeated[1:] & repeated[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + 1)
            run_start = np.flatnonzero(np.r_[True, ~follows])
            yield pd.DataFrame({
                "key": string[run_start], "id": ids[run_start], "version": batch["version"].to_numpy()[row[run_start]],
                "start": start[run_start], "n": np.diff(run_start, append=len(row)),
                "state": np.where(repeated[run_start], REPEATED, OPEN),
            })

    return run


def resolve_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings that occur at an earlier place."""
    waiting = []
    for batch in batches:
        yield batch.loc[batch["state"] == REPEATED, ["id", "version", "start", "n"]]
        waiting.append(batch[batch["state"] == OPEN])
    if waiting:
        rows = pd.concat(waiting)
        order, repeated = later([rows["key"].to_numpy()], rows["id"].to_numpy(), rows["start"].to_numpy())
        yield rows.iloc[order[repeated]][["id", "version", "start", "n"]]


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from every text what is covered by strings of `length` bytes that also start earlier.

    Earlier is in a document with a smaller id, or in the same document at an
    earlier byte. Returns `id_col`, n_bytes, n_removed, n_spans (cuts) and
    `kept`, the remaining bytes. Strings are judged on the texts as they come,
    and do not reach from one document into the next. Null counts as empty.
    Rows with a null id stay whole and do not count as earlier text; rows that
    repeat an id and text are the same place, so neither removes the other.

    Strings are compared by 64-bit hashes, whole phrases by 96 bits. What
    repeats within a batch of documents is settled there, so a passage that
    many documents share reaches a shuffle once for each batch. The texts are
    shuffled once; both joins read the same shuffle.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumns({"version": F.hash("text"), "text": F.col("text").cast("binary")})
    known = texts.where(F.col("id").isNotNull())
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(task_count(spark), -(-total // TASK_BYTES))

    parsed = saved(
        known.mapInPandas(parse(length), f"key long, phrase int, {PLACE}, state int")
        .repartition(tasks, "key").mapInPandas(resolve, f"{PLACE}, state int")
    )
    listed = parsed.where(F.col("state") == MIXED).groupBy("id", "version").agg(
        F.collect_list(F.struct("start", "n")).alias("phrases")
    )
    single = (
        known.join(listed, ["id", "version"])
        .select("id", "version", "text", F.col("phrases.start").alias("starts"), F.col("phrases.n").alias("counts"))
        .mapInPandas(strings_of(length), f"key long, {PLACE}, state int")
        .repartition(tasks, "key").mapInPandas(resolve_strings, PLACE)
    )
    repeats = (
        parsed.where(F.col("state") == REPEATED).drop("state").unionByName(single)
        .groupBy("id", "version").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    )

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(text: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, start, n in zip(text, starts, counts):
            if start is None:
                rows.append((data, 0, 0))
                continue
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + n + length - 1, -1)
            covered = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~covered].tobytes()
            rows.append((kept, int(covered.sum()), int((np.diff(covered, prepend=False) & covered).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    nowhere = F.lit(None).cast("array<struct<start:int,n:int>>").alias("repeats")
    return (
        known.join(repeats, ["id", "version"], "left")
        .unionByName(texts.where(F.col("id").isNull()).select("*", nowhere))
        .select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "repeats.start", "repeats.n").alias("cut"))
        .select(F.col("id").alias(id_col), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
    )
