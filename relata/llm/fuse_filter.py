"""Static binary fuse filters: approximate sets of 64-bit keys in about nine bits a key.

Each key has three slots in neighbouring segments of a byte array. The bytes
are set so that the three slots of a stored key XOR to its 8-bit tag. A key
that is not stored passes by chance once in 256 times; a stored one always
passes.
"""

from __future__ import annotations

import math

import numpy as np

from relata.llm.words import mix


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, and its tag."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    return np.stack([first, (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside),
                     (first + np.uint64(2 * segment)) ^ (h & inside)]).astype(np.int64), \
        mix(h).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot of each that no later key uses), or None if some keys can't be set apart."""
    left, n = np.zeros(size, dtype=np.int32), slots.shape[1]
    owner = np.zeros(size, dtype=np.int64)
    number = np.arange(n)
    for row in slots:
        np.add.at(left, row, 1)
        np.bitwise_xor.at(owner, row, number)
    rounds, done = [], 0
    alone = np.flatnonzero(left == 1)
    while len(alone):
        keys, at = np.unique(owner[alone], return_index=True)
        rounds.append((keys, alone[at]))
        done += len(keys)
        for row in slots[:, keys]:
            np.subtract.at(left, row, 1)
            np.bitwise_xor.at(owner, row, keys)
        touched = np.unique(slots[:, keys])
        alone = touched[left[touched] == 1]
    return rounds if done == n else None


def build(keys: np.ndarray) -> dict:
    """A filter that holds ``keys``: its seed, segment length, number of segments and slots."""
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    segments = max(1, math.ceil(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) / segment) - 2)
    size, seed, rounds = (segments + 2) * segment, 0, None
    while rounds is None:
        seed += 1
        slots, tags = _slots(keys, seed, segment, segments)
        rounds = _peel(slots, size)
    table = np.zeros(size, dtype=np.uint8)
    for part, own in reversed(rounds):
        # The slot being set still holds 0, so all three can be combined.
        table[own] = np.bitwise_xor.reduce(table[slots[:, part]], axis=0) ^ tags[part]
    return {"seed": seed, "segment": segment, "segments": segments, "slots": table.tobytes()}


def contains(filter: dict, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among the stored ones."""
    slots, tags = _slots(np.asarray(keys, dtype=np.uint64), int(filter["seed"]), int(filter["segment"]),
                         int(filter["segments"]))
    return np.bitwise_xor.reduce(np.frombuffer(filter["slots"], dtype=np.uint8)[slots], axis=0) == tags
