"""Words of a text and their hashes, as arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; letters A-Z count as a-z and nothing else is
folded. ``bytes.lower().split()`` follows exactly that rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every byte value gets a random 64-bit weight, so that sums of weights times powers are hashes.
_WEIGHT = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_WEIGHT[65:91] = _WEIGHT[97:123]
_WEIGHT[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 3
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, at least ``size`` of them."""
    if len(_powers.get(base, ())) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate(([0], np.searchsorted(starts, ends))))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    terms = _WEIGHT[data] * _power_table(_BASE, len(data))
    back = _power_table(pow(_BASE, -1, 1 << 64), len(data))
    return mix(np.add.reduceat(terms, starts) * back[starts]), counts


def column_bytes(column: pa.Array) -> list[bytes]:
    """The texts of a string column in UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about CHUNK_BYTES together, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
