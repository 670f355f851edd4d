"""Hashed character n-grams of whole texts, in numpy blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 18
MIX = np.uint32(0x9E3779B1)


def blocks_of(texts: Iterable[str | None], overlap: int, size: int = BLOCK) -> Iterator[tuple[list[int], list[str]]]:
    """Lower-cased texts with a space at either end, by position in `texts`, in blocks of about `size` characters.

    Longer texts are cut into parts; each part repeats the first `overlap` characters of the next.
    """
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for at in range(0, len(text), size):
            part = text[at:at + size + overlap]
            if held and held + len(part) > size:
                yield owners, parts
                owners, parts, held = [], [], 0
            owners.append(i)
            parts.append(part)
            held += len(part)
    if owners:
        yield owners, parts


def hashed_ngrams(
    texts: Iterable[str | None], orders: tuple[int, ...], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Character n-grams of `texts`, lower-cased and with a space at either end, hashed to `bits` bits.

    Yields for each block: the position in `texts` of each part, the part's
    start, and for each order one bucket per character (the n-gram that starts
    there). Where no n-gram fits, the bucket is 2**bits. Every n-gram of a text
    longer than a block is found once: those across a cut belong to the part before it.
    """
    gap = "\0" * (max(orders) - 1 or 1)
    for owners, parts in blocks_of(texts, max(orders) - 1):
        starts = np.cumsum([0, *[len(p) + len(gap) for p in parts[:-1]]])
        codes = np.frombuffer("".join(p + gap for p in parts).encode("utf-32-le", "replace"), dtype=np.uint32)
        own = np.ones(len(codes), dtype=bool)
        for start, part in zip(starts, parts):
            if len(part) > BLOCK:
                own[start + BLOCK:start + len(part)] = False
        found, hashes = [], np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, max(orders) + 1):
            hashes = (hashes[:len(codes) - n + 1] + codes[n - 1:] + np.uint32(n)) * MIX
            hashes ^= hashes >> np.uint32(15)
            if n in orders:
                ids = np.full(len(codes), 1 << bits, dtype=np.int32)
                inside = own[:len(hashes)] & (codes[:len(hashes)] != 0) & (codes[n - 1:] != 0)
                ids[:len(hashes)][inside] = ((hashes * MIX) >> np.uint32(32 - bits))[inside]
                found.append(ids)
        yield np.asarray(owners), starts, found
