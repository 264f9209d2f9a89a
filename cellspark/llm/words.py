"""Words of many texts at once, as 64-bit numbers.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D. Words and word
sequences are told apart by polynomial hashes over odd random byte values, computed for a whole
slice of texts with array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cellspark.llm.rounds import mix

SPACES = np.array([0x20, *range(0x09, 0x0E)])
BASE = 0xD6E8FEB86659FD93
BYTES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[SPACES] = 0
#: The same values with A-Z read as a-z.
LOWER_BYTES = BYTES.copy()
LOWER_BYTES[65:91] = BYTES[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `n` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for k, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            x = np.full(2 * n, base, np.uint64)
            x[0] = 1
            _powers[k] = np.multiply.accumulate(x)
    return _powers["up"], _powers["down"]


class Words(NamedTuple):
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Place of each document's first word, and the number of all words.
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = BYTES) -> Words:
    """Words of the documents that lie one after the other in `data`."""
    x = values[data]
    inside = x != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    start[edges] = inside[edges]
    start = np.flatnonzero(start)
    if not len(start):
        return Words(np.zeros(0, np.uint64), start, start, np.zeros(len(offsets), np.int64))
    up, down = powers(len(data))
    x *= up[: len(data)]
    h = np.add.reduceat(x, start) * down[start]
    end = inside
    end[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    end[last] = values[data[last]] != 0
    return Words(mix(h), start, np.flatnonzero(end) + 1, np.searchsorted(start, offsets))


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every `length` consecutive words; sequences that pass a document's end are included."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mix((total[length:] - total[:-length]) * down[: len(total) - length])


def inside_one(first: np.ndarray, length: int) -> np.ndarray:
    """Which sequences of `length` words lie in one document."""
    n = int(first[-1])
    ok = np.ones(max(0, n - length + 1), bool)
    tail = np.maximum(first[1:] - length + 1, first[:-1])
    for k in range(length - 1):
        at = tail + k
        at = at[(at < first[1:]) & (at < len(ok))]
        ok[at] = False
    return ok
