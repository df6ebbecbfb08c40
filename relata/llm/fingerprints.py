"""Document fingerprints from prefix polynomial hashes.

A text's prefix arrays hold, for every position, the hash of all code points
before it, modulo two primes. The difference of two entries, shifted back to
a common exponent, is the hash of the span between them, so any two spans are
compared in constant time and the longest common extension of two positions
is found by binary search.

A fingerprint keeps one byte for each of 64 ranges of hash values: the
smallest hash among the text's spans of 16 code points that falls in the
range. Two texts agree on a byte about as often as their spans overlap. Spans
that begin before the text count too, so short texts can be told apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.llm.words import mix

PRIMES = (2147483647, 2147483629)
BASES = (1_000_003, 1_181_783_497)
SPAN = 16
RANGES = 64
COMPARED = T.StructType([T.StructField("fingerprints", T.ArrayType(T.StringType())),
                         T.StructField("common_prefixes", T.ArrayType(T.LongType()))])
_tables: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo ``prime``, at least ``size`` of them."""
    table = _tables.get((base, prime), np.ones(1, dtype=np.uint64))
    while len(table) < size:
        table = np.concatenate((table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)))
    _tables[base, prime] = table
    return table[:size]


class PrefixHashes:
    """Prefix arrays of one text; positions count code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self.sums, self.back = [], []
        for base, prime in zip(BASES, PRIMES):
            terms = points * _powers(base, prime, self.size) % np.uint64(prime)
            self.sums.append(np.concatenate(([0], np.cumsum(terms) % np.uint64(prime))).astype(np.uint64))
            self.back.append(_powers(pow(base, -1, prime), prime, self.size + 1))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of one span, equal for equal spans wherever they stand."""
        return tuple((int(sums[end]) - int(sums[start])) * int(back[start]) % prime
                     for sums, back, prime in zip(self.sums, self.back, PRIMES))

    def windows(self, size: int) -> np.ndarray:
        """Hashes, under the first prime, of the ``size`` code points before every position, or as many as there are."""
        ends = np.arange(1, self.size + 1)
        starts, sums, prime = np.maximum(ends - size, 0), self.sums[0], np.uint64(PRIMES[0])
        gap = sums[1:] - sums[starts]  # wraps around below zero, which sets the top bit
        gap += (gap >> np.uint64(63)) * prime
        return gap * self.back[0][starts] % prime


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest span that starts at ``i`` in ``a`` and at ``j`` in ``b``."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def sketch(text: PrefixHashes) -> bytes:
    """The 64 bytes of a text's fingerprint; the empty text has zeros."""
    if not text.size:
        return bytes(RANGES)
    hashes = np.sort(mix(text.windows(SPAN)))
    ranges = np.arange(RANGES, dtype=np.uint64) << np.uint64(58)
    # A range without a span borrows from the next one that has any.
    return (hashes[np.searchsorted(hashes, ranges) % len(hashes)] >> np.uint64(40)).astype(np.uint8).tobytes()


@F.arrow_udf(COMPARED)
def _compared(*columns: pa.Array) -> pa.Array:
    held, fingerprints, prefixes = {}, [], []
    for row in zip(*columns):
        texts = [t.as_py() or "" for t in row]
        # Each text with its prefix arrays and fingerprint; those of the row before serve again.
        held = {t: held.get(t) or (hashes := PrefixHashes(t), sketch(hashes).hex()) for t in texts}
        fingerprints.append([held[t][1] for t in texts])
        prefixes.append([common_extension(held[texts[0]][0], 0, held[t][0], 0) for t in texts[1:]])
    return pa.StructArray.from_arrays(
        [pa.array(fingerprints, pa.list_(pa.string())), pa.array(prefixes, pa.list_(pa.int64()))],
        ["fingerprints", "common_prefixes"])


def compared(text: Column, *others: Column) -> Column:
    """A struct of ``fingerprints``, one for each text, and ``common_prefixes``.

    A fingerprint has 128 hexadecimal digits; equal texts have equal ones.
    The common prefixes are the numbers of code points that ``text`` shares
    with each of the others from the start. Null counts as empty.
    """
    return _compared(text, *others)


def fingerprint(text: Column) -> Column:
    """The fingerprint of one text."""
    return compared(text)["fingerprints"][0]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bytes of two fingerprints, from 0 to 1; null if either is null."""
    same = [(F.substring(a, i, 2) == F.substring(b, i, 2)).cast("int") for i in range(1, 2 * RANGES, 2)]
    return sum(same[1:], same[0]) / F.lit(float(RANGES))
