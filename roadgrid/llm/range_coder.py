"""Compress token ids: adaptive predictions of the next id drive an arithmetic coder.

The ids of a block are dealt to up to LANES lanes of consecutive ids that are
coded side by side, one id of every lane a step, so each step is a few numpy
calls. All lanes share what they learn. A block starts from nothing and can be
read on its own.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
#: Ids of a lane at least, as every lane costs a few bytes.
SHORTEST_LANE = 256
#: A lane's state stays from LEAST up to 2**STATE_BITS; 32 bits go to the words, or come from there, at once.
LEAST = 1 << 31
STATE_BITS = 63
WORD = (1 << 32) - 1
PAIR_SLOTS = 1 << 20
#: Symbols before those of the ids: the id is the one that came last time after the same two ids, or after the same one.
AFTER_TWO, AFTER_ONE, GUESSES = 0, 1, 2
#: What an id that came counts, where one that did not counts 1.
SEEN = 16


class Model:
    """Predicts the next id in every lane: as after the same two ids, as after the same one, or by the counts of all ids.

    Where both guesses agree, they are right more often: the symbols are counted apart.
    """

    def __init__(self, lanes: int, n_ids: int):
        self.n = n_ids + GUESSES
        self.bits = max(16, self.n.bit_length() + 4)  # symbols get shares of 2**bits
        self.after_two, self.after_one = np.zeros(PAIR_SLOTS, dtype=np.int64), np.zeros(n_ids, dtype=np.int64)
        self.last = self.before = np.zeros(lanes, dtype=np.int64)
        self.counts = np.ones(2 * self.n, dtype=np.int64)
        self.new: list[np.ndarray] = []
        self.steps, self.next_sum = 0, 1
        self.give_shares()

    def give_shares(self) -> None:
        """Share 2**bits among the symbols by their counts, each getting some."""
        counts = self.counts.reshape(2, self.n)
        room = (1 << self.bits) - self.n
        ends = np.cumsum(counts, axis=1)
        ends = (ends * (room / ends[:, -1:])).astype(np.int64) + np.arange(1, self.n + 1)
        ends[:, -1] = 1 << self.bits
        self.shares = np.diff(ends, axis=1, prepend=0).ravel()
        self.starts = ends.ravel() - self.shares
        self.symbol_at: np.ndarray | None = None  # only readers need it

    def guess(self) -> None:
        """Look up what came last time after the last two ids of every lane, and after the last one."""
        self.pair = (self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 11 & PAIR_SLOTS - 1
        self.two, self.one = self.after_two[self.pair], self.after_one[self.last]
        self.agree = self.two == self.one

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        """Symbols that stand for each lane's id."""
        found = np.where(ids == self.one, AFTER_ONE, ids + GUESSES)
        found[ids == self.two] = AFTER_TWO
        return found + self.agree * self.n

    def find(self, places: np.ndarray) -> np.ndarray:
        """The symbols whose shares hold `places`."""
        if self.symbol_at is None:
            self.symbol_at = np.repeat(np.arange(2 * self.n, dtype=np.int32), self.shares)
        return self.symbol_at[places + (self.agree.astype(np.int64) << self.bits)].astype(np.int64)

    def ids(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that each lane's symbol stands for."""
        ids = symbols - self.agree * self.n - GUESSES
        return np.where(ids >= 0, ids, np.where(ids == AFTER_TWO - GUESSES, self.two, self.one))

    def learn(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        """Take in the ids that came. Symbols are counted anew whenever there are twice as many."""
        self.after_two[self.pair] = ids
        self.after_one[self.last] = ids
        self.before, self.last = self.last, ids
        self.new.append(symbols)
        self.steps += 1
        if self.steps == self.next_sum:
            self.counts += SEEN * np.bincount(np.concatenate(self.new), minlength=2 * self.n)
            self.new, self.next_sum = [], 2 * self.steps
            self.give_shares()


def lanes_of(n: int) -> tuple[int, int]:
    """Lanes of a block of `n` ids, and ids of a lane; the last lanes may be short."""
    lanes = max(1, min(LANES, n // SHORTEST_LANE))
    return lanes, -(-n // lanes)


def encode(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Code `ids`, all below `n_ids`: the words (uint32) that all lanes read in turn, and the state each lane starts from."""
    lanes, steps = lanes_of(len(ids))
    padded = np.zeros(lanes * steps, dtype=np.int64)
    padded[:len(ids)] = ids
    model, coded = Model(lanes, n_ids), []
    for now in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        model.guess()
        symbols = model.symbols(now)
        coded.append((model.starts[symbols], model.shares[symbols]))
        model.learn(now, symbols)
    states, words = np.full(lanes, LEAST), [np.zeros(0, dtype="<u4")]
    for start, share in reversed(coded):  # the last id coded is the first one read
        full = np.flatnonzero(states >> STATE_BITS - model.bits >= share)
        over = states[full]
        words.append((over & WORD).astype("<u4"))
        states[full] = over >> 32
        states += states // share * ((1 << model.bits) - share) + start
    return np.concatenate(words[::-1]), states


def decode(words: np.ndarray, states: np.ndarray, n: int, n_ids: int) -> np.ndarray:
    """The `n` ids that `encode` turned into `words` and `states`."""
    lanes, steps = lanes_of(n)
    at, model, found = 0, Model(lanes, n_ids), np.zeros((steps, lanes), dtype=np.int64)
    for step in range(steps):
        model.guess()
        places = states & (1 << model.bits) - 1
        symbols = model.find(places)
        states = (states >> model.bits) * model.shares[symbols] + places - model.starts[symbols]
        low = np.flatnonzero(states < LEAST)
        states[low] = states[low] << 32 | words[at:at + len(low)]
        at += len(low)
        found[step] = now = model.ids(symbols)
        model.learn(now, symbols)
    return found.T.ravel()[:n]
