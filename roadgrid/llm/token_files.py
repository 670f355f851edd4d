"""Corpora as compressed files of token ids.

A file is a row of records, each followed by a line feed. A record holds the
ids of whole documents, in ascending order of document id, and can be read
without the others. All numbers are little-endian:

    4 bytes  the letters TOKR
    8 bytes  length of the rest, and its CRC-32
    36 bytes HEADER: part, ids before this record in its part, documents, blocks, vocabulary size, place in the part
    9 bytes  for each document: 1 if it has an id, else 0, and its id
    8 bytes  for each document: how many token ids it has
    blocks   BLOCK_HEADER (ids, lanes, words, CRC-32 of the ids as uint32), 8 bytes for each lane's state, words

The parts of a corpus, in order, hold its documents in order. Blocks hold at
most BLOCK ids; `range_coder` tells how they are coded.
"""

from __future__ import annotations

import json
import os
import string
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrid.llm.range_coder import decode, encode

MAGIC = b"TOKR"
FRAME = "<4sII"
HEADER = "<IQQIIQ"
BLOCK_HEADER = "<IIII"
DOCUMENT = np.dtype([("known", "u1"), ("id", "<i8")])
#: Ids of a block at most.
BLOCK = 1 << 21
RECORDS_PER_FILE = 16
#: Words that an encoder remembers the ids of, at most, before it takes in further texts.
REMEMBERED = 1 << 20
#: Characters of texts that are encoded together.
AT_ONCE = 1 << 23


def cuts_by_bytes() -> np.ndarray:
    """For every two neighbouring bytes (256 * first + second) of UTF-8 text, where a piece ends: 1 between them, 2 before the first.

    A token never runs across the end of a piece, and a piece has the tokens that it would have alone: none is cut
    within white space. Bytes that may belong to white space or letters beyond ASCII are left together.
    """
    value = np.arange(256)
    letter, digit, mark, space = (
        np.isin(value, list(some.encode()))
        for some in (string.ascii_letters, string.digits, string.punctuation.replace("'", ""), string.whitespace)
    )
    kind = letter + 2 * digit + 3 * mark
    between = (kind > 0)[:, None] & ((kind > 0) | space) & (kind[:, None] != kind) | letter[:, None] & (~letter & (value < 128))
    # a space belongs to what follows it, unless that is white space too
    black = (kind > 0) | (value == ord("'")) | (value > 0xC2) & ~np.isin(value, [0xE1, 0xE2, 0xE3])
    before = (value == ord(" "))[:, None] & black
    return (between + 2 * before).astype(np.uint8).ravel()


def cut(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pieces of all texts, and how many there are before each text and in all."""
    joined = pa.array(texts, pa.large_string())
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(joined.buffers()[2], np.uint8, ends[-1])
    found = CUTS[data[:-1].astype(np.uint16) << 8 | data[1:]]
    found[ends[(ends > 0) & (ends < len(data))] - 1] = 0  # the next byte is another text's
    is_end = np.zeros(len(data) + 1, dtype=bool)
    is_end[1:-1] = found & 1
    is_end[:-2] |= found > 1
    is_end[ends] = True
    at = np.flatnonzero(is_end)
    pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), joined.buffers()[2]])
    return pieces.dictionary_encode(), np.searchsorted(at, ends)


CUTS = cuts_by_bytes()


def keeps_words_apart(tokenizer: str) -> bool:
    """Whether a tokenizer (JSON) encodes every piece that `cut` makes of a text as it would alone."""
    found = json.loads(tokenizer)
    before = found["pre_tokenizer"] or {}
    return (found["normalizer"] is None and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space"))


class TextEncoder:
    """Token ids of texts. Where the tokenizer allows it, each distinct word is encoded once and remembered."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the other cores have tasks of their own
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # the names of special tokens are ordinary text in a document
        self.tokenizer.no_truncation()
        self.by_word = keeps_words_apart(tokenizer)
        self.size = self.tokenizer.get_vocab_size()
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Where the ids of distinct words are; new ones are encoded."""
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.words) + np.arange(len(new))
            added = words.take(pa.array(new))
            found = self.tokenizer.encode(added.to_pylist(), is_pretokenized=True, add_special_tokens=False)
            lengths = np.bincount(found.word_ids, minlength=len(new))
            self.words, self.ids, self.ends = (
                pa.concat_arrays([self.words, added]), np.concatenate([self.ids, np.array(found.ids, dtype=np.int32)]),
                np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)]),
            )
        return places

    def encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of texts that fit in memory several times."""
        if len(self.words) > REMEMBERED:
            self.forget()
        pieces, before = cut(texts)
        places = self.places_of(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self.ends[places]
        lengths = self.ends[places + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[before]
        return (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of every text."""
        if not self.by_word:
            for text in texts:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)
            return
        group, held = [], 0
        for text in texts:
            group.append(text)
            held += len(text)
            if held > AT_ONCE:
                yield from self.encode_together(group)
                group, held = [], 0
        yield from self.encode_together(group)


def encoder_in(shared: dict) -> TextEncoder:
    """Encoder for the tokenizer in a broadcast dict. The next tasks of a Python worker find it there, with the words it knows."""
    if "encoder" not in shared:
        shared["encoder"] = TextEncoder(shared["tokenizer"])
    return shared["encoder"]


def record(part: int, before: int, place: int, size: int, docs: list, texts: list[np.ndarray]) -> bytes:
    """A record of documents (their ids, None for unknown ones) with their token ids."""
    ids = np.concatenate(texts)
    keys = np.array([(d is not None, d or 0) for d in docs], dtype=DOCUMENT)
    out = [struct.pack(HEADER, part, before, len(docs), -(-len(ids) // BLOCK), size, place), keys.tobytes(),
           np.array([len(t) for t in texts], dtype="<u8").tobytes()]
    for at in range(0, len(ids), BLOCK):
        block = ids[at:at + BLOCK]
        words, states = encode(block, size)
        out += [struct.pack(BLOCK_HEADER, len(block), len(states), len(words), zlib.crc32(block.astype("<u4").tobytes())),
                states.astype("<i8").tobytes(), words.tobytes()]
    body = b"".join(out)
    return struct.pack(FRAME, MAGIC, len(body), zlib.crc32(body)) + body


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode all texts with the tokenizer in file `tokenizer` and write their ids to `path` (a new folder).

    `end_id` follows the ids of every text. Null texts count as empty. Rows
    come in ascending order of their id, null first, rows with equal ids in a
    fixed order. An empty table gives no record.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = encoder_in(shared.value), TaskContext.get().partitionId()
        keys, texts, held, before, place = [], [], 0, 0, 0

        def flush() -> pd.DataFrame:
            return pd.DataFrame({"record": [record(part, before, place, max(encoder.size, end_id + 1), keys, texts)]})

        for batch in batches:
            ids = (None if pd.isna(i) else int(i) for i in batch["id"])
            for key, found in zip(ids, encoder.encode(batch["text"])):
                keys.append(key)
                texts.append(np.append(found, end_id).astype(np.int32))
                held += len(texts[-1])
                if held >= BLOCK:
                    yield flush()
                    keys, texts, held, before, place = [], [], 0, before + held, place + 1
        if keys:
            yield flush()

    text = F.coalesce(F.col(text_col), F.lit(""))
    (
        docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
        .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
        .mapInPandas(records, "record binary").select(F.col("record").cast("string"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def records_in(data: bytes) -> Iterator[tuple[tuple, memoryview]]:
    """Header and the bytes after it of every record in a file, each checked."""
    at = 0
    while at < len(data):
        magic, length, crc = struct.unpack_from(FRAME, data, at)
        start = at + struct.calcsize(FRAME)
        body = memoryview(data)[start:start + length]
        if magic != MAGIC or len(body) != length or zlib.crc32(body) != crc:
            raise ValueError(f"damaged record at byte {at} of a token file")
        yield struct.unpack_from(HEADER, body), body[struct.calcsize(HEADER):]
        at = start + length + 1


def documents_in(body: memoryview, n_docs: int, n_blocks: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of a record, how many ids each has, and all ids."""
    keys = np.frombuffer(body, DOCUMENT, n_docs)
    lengths = np.frombuffer(body, "<u8", n_docs, keys.nbytes).astype(np.int64)
    at, found = keys.nbytes + 8 * n_docs, []
    for _ in range(n_blocks):
        n, lanes, n_words, crc = struct.unpack_from(BLOCK_HEADER, body, at)
        at += struct.calcsize(BLOCK_HEADER)
        states = np.frombuffer(body, "<i8", lanes, at)
        ids = decode(np.frombuffer(body, "<u4", n_words, at + 8 * lanes), states, n, size).astype("<u4")
        if zlib.crc32(ids.tobytes()) != crc:
            raise ValueError("a block of token ids does not match its checksum")
        found.append(ids)
        at += 8 * lanes + 4 * n_words
    return keys, lengths, np.concatenate(found)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids (uint32, as binary).

    Damaged records stop the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                for (part, before, n_docs, *_), body in records_in(data):
                    lengths = np.frombuffer(body, "<u8", n_docs, DOCUMENT.itemsize * n_docs)
                    yield pd.DataFrame({"part": [part], "n": [before + int(lengths.sum())]})

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                for (part, before, n_docs, n_blocks, size, _), body in records_in(data):
                    keys, lengths, ids = documents_in(body, n_docs, n_blocks, size)
                    ends = np.cumsum(lengths)
                    data_of = ids.tobytes()
                    yield pd.DataFrame({
                        "part": part, "doc_id": pd.array(keys["id"], dtype="Int64"), "start": before + ends - lengths, "n_tokens": lengths,
                        "ids": [data_of[4 * a:4 * b] for a, b in zip(ends - lengths, ends)],
                    }).assign(doc_id=lambda d: d["doc_id"].mask(keys["known"] == 0))

    parts = files.mapInPandas(sizes, "part int, n long").groupBy("part").agg(F.max("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        files.mapInPandas(documents, "part int, doc_id long, start long, n_tokens long, ids binary")
        .join(F.broadcast(parts.select("part", before.alias("before"))), "part")  # a row for each task that wrote
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    )


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
