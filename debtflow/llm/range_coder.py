"""Adaptive range coder for token ids that mixes order-0, order-1 and order-2 predictions.

A block of ids is cut into equally long lanes that are coded side by side, one
id of every lane per step, so numpy works on whole vectors. All lanes share
one model, which starts empty in every block and learns after each step:

* order 2 and order 1 predict the id that last followed the two ids or the one id before;
* how sure both predictions have become selects learnt odds for "order 2 is right",
  "order 1 is right" and "neither";
* if neither is right, order-0 frequencies code the id, or an escape and 16 plain bits.

A coded block is a header (ids, lanes, checksum), the number of 16-bit words
of each lane, and those words. All arithmetic is on integers, so a block reads
the same on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = "<4sIII"
MAGIC = b"TOK1"
MOST_LANES = 2048
STEPS_PER_LANE = 256
TOTAL = 1 << 16
ESCAPE = 1 << 16
SURE = 15
PAIR_SLOTS = 1 << 18
U16, U32 = np.uint64(16), np.uint64(32)
SHORT, LOW_BITS, LAST = np.uint64(1 << 32), np.uint64((1 << 32) - 1), np.uint64(TOTAL - 1)


class Predictor:
    """The model that coder and decoder keep in step.

    An entry of ``followers`` is an id times 16 plus how sure it is (0 to 15).
    """

    def __init__(self):
        self.followers = [np.zeros(PAIR_SLOTS, np.int32), np.zeros(TOTAL, np.int32)]
        self.outcomes = np.ones((2 * (SURE + 1) ** 2, 3), np.int64)
        self.odds = np.zeros((len(self.outcomes), 4), np.int64)
        self.odds[:, 3] = TOTAL
        self.counts = np.zeros(TOTAL, np.int64)
        self.steps = 0

    def predict(self, two_before: np.ndarray, before: np.ndarray) -> None:
        """Set ``guesses`` by order 2 and order 1, and the ``context`` that selects the odds."""
        pair = (two_before * 0x9E3779B1 + before * 0x85EBCA77) >> 13
        self.slots = [pair & (PAIR_SLOTS - 1), before]
        self.entries = [table[slot] for table, slot in zip(self.followers, self.slots, strict=True)]
        self.guesses = [entry >> 4 for entry in self.entries]
        self.sure = [entry & SURE for entry in self.entries]
        self.context = (self.sure[0] * 16 + self.sure[1]) * 2 + (self.guesses[0] == self.guesses[1])
        if self.steps % 64 == 0 or self.steps & (self.steps - 1) == 0:
            seen = np.flatnonzero(self.counts)
            size = np.zeros(TOTAL + 1, np.int64)
            size[seen] = 1 + self.counts[seen] * (TOTAL - 256 - len(seen)) // max(self.counts.sum(), 1)
            size[ESCAPE] = TOTAL - size.sum()
            self.size, self.base, self.symbols = size, np.cumsum(size) - size, None
        if self.steps % 4 == 0:
            share = 1 + self.outcomes[:, :2] * (TOTAL - 3) // self.outcomes.sum(axis=1, keepdims=True)
            np.cumsum(share, axis=1, out=self.odds[:, 1:3])
        self.steps += 1

    def interval(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Base and size of each lane's outcome (0: order 2 is right, 1: order 1, 2: neither)."""
        at = self.context * 4 + outcome
        base = self.odds.reshape(-1)[at]
        return base, self.odds.reshape(-1)[at + 1] - base

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """Order-0 id, or the escape, that owns each frequency position."""
        if self.symbols is None:
            self.symbols = np.repeat(np.arange(TOTAL + 1), self.size)
        return self.symbols[at]

    def learn(self, ids: np.ndarray, outcome: np.ndarray, missed: np.ndarray) -> None:
        """Take in the ids of one step, their outcomes and the lanes where neither guess was right."""
        for table, slot, entry, guess, sure in zip(
            self.followers, self.slots, self.entries, self.guesses, self.sure, strict=True
        ):
            doubted = np.where(sure > 1, entry - sure + (sure >> 1), ids << 4)
            table[slot] = np.where(guess == ids, entry + (sure < SURE), doubted)
        self.outcomes += np.bincount(self.context * 3 + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        np.add.at(self.counts, ids[missed], 1)


class Writer:
    """Range coder of all lanes; a carry is stored in the word it came from and resolved at the end."""

    def __init__(self, lanes: int, steps: int):
        self.low, self.width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 48) - 1, np.uint64)
        self.words = np.zeros((lanes, 3 * steps + 4), np.int32)
        self.start = np.arange(lanes) * self.words.shape[1]
        self.next = self.start.copy()

    def put(self, lane: np.ndarray | slice, base: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's interval to ``size`` parts of 65,536 from ``base`` on."""
        part = self.width[lane] >> U16
        low, width = self.low[lane] + part * base.view(np.uint64), part * size.view(np.uint64)
        short, at = width < SHORT, self.next[lane]
        self.words.reshape(-1)[at] = low >> U32
        self.next[lane] = at + short
        self.low[lane] = np.where(short, (low & LOW_BITS) << U16, low)
        self.width[lane] = np.where(short, width << U16, width)

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Words of each lane and all words, lane after lane."""
        flat = self.words.reshape(-1)
        flat[self.next] = self.low >> U32
        flat[self.next + 1] = (self.low >> U16) & np.uint64(0xFFFF)
        flat[self.next + 2] = self.low & np.uint64(0xFFFF)
        used = self.next + 3 - self.start
        words = np.ascontiguousarray(self.words[:, : used.max()].T)
        words[np.arange(len(words))[:, None] >= used] = 0
        for k in range(len(words) - 1, 0, -1):
            words[k - 1] += words[k] >> 16
        kept = np.arange(len(words)) < used[:, None]
        return used, words.T[kept].astype("<u2")


class Reader:
    """Follows the intervals that a :class:`Writer` narrowed."""

    def __init__(self, used: np.ndarray, words: np.ndarray):
        self.words = np.concatenate([words.astype(np.uint64), np.zeros(4, np.uint64)])
        start = np.cumsum(used) - used
        self.value = (self.words[start] << U32) | (self.words[start + 1] << U16) | self.words[start + 2]
        self.width, self.next = np.full(len(used), (1 << 48) - 1, np.uint64), start + 3

    def position(self, lane: np.ndarray | slice) -> np.ndarray:
        """Which of the 65,536 parts of its interval each lane's code lies in."""
        return np.minimum(self.value[lane] // (self.width[lane] >> U16), LAST).view(np.int64)

    def take(self, lane: np.ndarray | slice, base: np.ndarray, size: np.ndarray) -> None:
        """Narrow the intervals as the writer did."""
        part = self.width[lane] >> U16
        value, width = self.value[lane] - part * base.view(np.uint64), part * size.view(np.uint64)
        short, at = width < SHORT, self.next[lane]
        self.value[lane] = np.where(short, (value << U16) | self.words[at], value)
        self.next[lane] = at + short
        self.width[lane] = np.where(short, width << U16, width)


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids below 65,536 as one self-contained block."""
    n = len(ids)
    if n and int(ids.max()) >= TOTAL:
        raise ValueError("ids must be below 65536")
    lanes = max(1, min(MOST_LANES, n // STEPS_PER_LANE))
    steps = -(-n // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:n] = ids
    model, out = Predictor(), Writer(lanes, steps)
    before = two_before = np.zeros(lanes, np.int64)
    for now in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        model.predict(two_before, before)
        outcome = np.where(now == model.guesses[0], 0, np.where(now == model.guesses[1], 1, 2))
        out.put(slice(None), *model.interval(outcome))
        missed = np.flatnonzero(outcome == 2)
        symbol = np.where(model.size[now[missed]] > 0, now[missed], ESCAPE)
        out.put(missed, model.base[symbol], model.size[symbol])
        unseen = missed[symbol == ESCAPE]
        out.put(unseen, now[unseen], np.ones(len(unseen), np.int64))
        model.learn(now, outcome, missed)
        two_before, before = before, now
    used, words = out.finish()
    body = used.astype("<u4").tobytes() + words.tobytes()
    return struct.pack(HEADER, MAGIC, n, lanes, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Ids of a block; raises ``ValueError`` if it is damaged."""
    magic, n, lanes, checksum = struct.unpack_from(HEADER, block)
    body = memoryview(block)[struct.calcsize(HEADER) :]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged block of token ids")
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    model, code = Predictor(), Reader(used, np.frombuffer(body, "<u2", offset=4 * lanes))
    steps = -(-n // lanes)
    ids = np.zeros((steps, lanes), np.int64)
    before = two_before = np.zeros(lanes, np.int64)
    for now in ids:
        model.predict(two_before, before)
        at, bounds = code.position(slice(None)), model.context * 4
        outcome = (at >= model.odds.reshape(-1)[bounds + 1]).astype(np.int64)
        outcome += at >= model.odds.reshape(-1)[bounds + 2]
        code.take(slice(None), *model.interval(outcome))
        now[:] = np.where(outcome == 0, model.guesses[0], model.guesses[1])
        missed = np.flatnonzero(outcome == 2)
        symbol = model.symbol(code.position(missed))
        code.take(missed, model.base[symbol], model.size[symbol])
        unseen = missed[symbol == ESCAPE]
        plain = code.position(unseen)
        code.take(unseen, plain, np.ones(len(unseen), np.int64))
        now[missed] = symbol
        now[unseen] = plain
        model.learn(now, outcome, missed)
        two_before, before = before, now
    return ids.T.reshape(-1)[:n].astype("<u4")
