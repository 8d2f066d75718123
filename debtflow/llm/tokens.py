"""Runs of characters in Arrow string columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SPACES = b" \t\n\v\f\r"


class Runs(NamedTuple):
    """Runs of a batch: byte range, hash, and the first run of each text (with a closing end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of about ``most_bytes`` of text, one text at least; bounds working memory."""
    sizes = np.diff(raw_text(column)[1])
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most_bytes:
            yield column.slice(start, i - start)
            start, held = i, 0
        held += size
    yield column.slice(start)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        both = np.ones((2, max(n, 1)), np.uint64)
        both[0, 1:], both[1, 1:] = BASE, INVERSE
        return tuple(np.cumprod(both, axis=1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


class Splitter:
    """Cuts texts into maximal runs of bytes of one class; class 0 separates.

    ``classes`` gives each byte's class, ``fold`` the byte that is hashed for it.
    """

    def __init__(self, classes: np.ndarray, fold: np.ndarray | None = None):
        self.classes = classes.astype(np.uint8)
        self.fold = (np.arange(256) if fold is None else fold).astype(np.uint64) + np.uint64(1)
        self._powers = powers(0)

    def __getstate__(self):
        return {"classes": self.classes, "fold": self.fold, "_powers": powers(0)}

    def runs(self, data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = ()) -> Runs | tuple:
        """Runs of all texts; with ``prefixes``, also the hash of each run's first so many bytes."""
        n = len(data)
        if n > len(self._powers[0]):
            self._powers = powers(n + n // 4)
        power, inverse = self._powers
        kind = self.classes[data]
        edge = np.ones(n + 1, bool)
        edge[1:n] = kind[1:] != kind[:-1]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        if n == 0:
            edges = edges[:0]
        start, end = edges[:-1], edges[1:]
        word = kind[start] > 0
        start, end = start[word], end[word]
        with np.errstate(over="ignore"):
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.fold[data] * power[:n], out=sums[1:])
            hashed = [mix((sums[end] - sums[start]) * inverse[start])]
            for k in prefixes:
                upto = np.minimum(start + k, end)
                hashed.append(mix((sums[upto] - sums[start]) * inverse[start] + np.uint64(k)))
        runs = Runs(start, end, hashed[0], np.searchsorted(start, offsets))
        return (runs, hashed[1:]) if prefixes else runs


def byte_classes(**members: bytes) -> np.ndarray:
    """Class of each byte: 1 unless a keyword such as ``c0=b" "`` puts it in another class."""
    classes = np.ones(256, np.uint8)
    for name, some in members.items():
        classes[list(some)] = int(name[1:])
    return classes


def words() -> Splitter:
    """Words separated by white space, hashed as they are."""
    return Splitter(byte_classes(c0=SPACES))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a run-wise array over each text; 0 for a text without runs."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
