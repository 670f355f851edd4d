"""Token files and their range coder, by exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadgrid.llm import token_files
from roadgrid.llm.range_coder import decode, encode
from roadgrid.llm.token_files import TextEncoder, default_tokenizer, encoder_in, read_token_files, records_in, write_token_files


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 5000, list(range(3000)), [1, 2, 3, 2] * 4000, np.random.default_rng(1).integers(0, 50_000, 20_000),
    np.random.default_rng(2).zipf(1.3, 300_000) % 50_000,
], ids=str)
def test_ids_come_back_from_the_coder(ids):
    ids = np.asarray(ids, dtype=np.int64)
    words, lengths = encode(ids, 50_000)
    assert (decode(words, lengths, len(ids), 50_000) == ids).all()
    assert words.nbytes < 2.3 * len(ids) + 40


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_are_encoded_as_by_the_tokenizer_alone(name):
    with open(default_tokenizer(name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    plain = Tokenizer.from_file(default_tokenizer(name))
    plain.encode_special_tokens = True
    made_up = random.Random(1)
    texts = ["".join(made_up.choices("ab é  \n\t\r'sll!?.\x1c\x85\x0b12　​ ᠎", k=made_up.randrange(40))) for _ in range(5000)]
    texts.append("a<|endoftext|> b")
    assert [list(ids) for ids in encoder.encode(texts)] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_tasks_of_a_worker_encode_a_word_once():
    with open(default_tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = {"tokenizer": file.read()}
    first = [list(ids) for ids in encoder_in(shared).encode(["some words, some more", " words"])]
    encoder_in(shared).tokenizer = None  # known words don't need it
    assert [list(ids) for ids in encoder_in(shared).encode([" words", "some words, some more"])] == first[::-1]


def test_texts_in_small_groups_with_words_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "AT_ONCE", 50)
    monkeypatch.setattr(token_files, "REMEMBERED", 20)
    plain = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    texts = [f"number {i},  {i % 7} times \n" + " " * (i % 3) for i in range(200)] + ["", " "]
    found = TextEncoder(plain.to_str()).encode(texts)
    assert [list(ids) for ids in found] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_documents_come_back_from_files(spark, scratch):
    # made-up documents: null and repeated ids, no text, a text longer than a block, a column named like the operator's own
    rows = [(3, "some words"), (None, "no id"), (1, None), (1, "again"), (2, ""), (-5, "a b " * 1_200_000), (9, "  \n")]
    rows += [(i, f"number {i}") for i in range(10, 400)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, part string")
    path, name = os.path.join(scratch, "token-files"), default_tokenizer("byte_bpe_50k.json")
    write_token_files(docs, path, name, end_id=2)
    tokenizer, start, expected = Tokenizer.from_file(name), 0, {}
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    for key, text in rows:
        expected.setdefault(key, []).append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
    for r in found:
        assert r.start == start and r.n_tokens * 4 == len(r.ids)
        expected[r.doc_id].remove(bytes(r.ids))
        start += r.n_tokens
    empty = os.path.join(scratch, "no-token-files")
    write_token_files(docs.limit(0), empty, name, end_id=2)
    assert read_token_files(spark, empty).count() == 0


def test_damaged_records_are_refused():
    body = b"x" * 60
    data = b"TOKR" + len(body).to_bytes(4, "little") + zlib.crc32(body).to_bytes(4, "little") + body + b"\n"
    assert len(list(records_in(data))) == 1
    for damaged in (data[:-5], data.replace(b"xx", b"xy", 1), b"?" + data[1:]):
        with pytest.raises(ValueError, match="damaged record"):
            list(records_in(damaged))
