"""A lexicon as a minimal acyclic transducer: words in, lists of integers out.

Words that begin alike share their first states and words that end alike
share their last ones. Every transition carries the number of words that sort
before those it leads to, so the sum along a word's path is its rank, which
selects its output. The automaton is a few flat arrays, and a batch of words
walks it together, one byte a step.
"""

from __future__ import annotations

import numpy as np


class _Builder:
    """Minimal automaton of byte strings that arrive in sorted order."""

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.states: list[tuple] = []  # (is a word's end, ((byte, state), ...))
        self.path: list[list] = [[False, []]]  # states of the last word that may still change
        self.last = b""

    def _close(self, depth: int) -> None:
        """Fix the states below ``depth``; equal ones become one."""
        while len(self.path) > depth + 1:
            end, edges = self.path.pop()
            key = (end, tuple(edges))
            if key not in self.known:
                self.known[key] = len(self.states)
                self.states.append(key)
            self.path[-1][1][-1] = (self.last[len(self.path) - 1], self.known[key])

    def add(self, word: bytes) -> None:
        same = 0
        while same < min(len(word), len(self.last)) and word[same] == self.last[same]:
            same += 1
        self._close(same)
        for byte in word[same:]:
            self.path[-1][1].append((byte, -1))
            self.path.append([False, []])
        self.path[-1][0] = True
        self.last = word

    def finish(self) -> list[tuple]:
        self._close(0)
        self.states.append((self.path[0][0], tuple(self.path[0][1])))
        return self.states


def compile_lexicon(outputs: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """Arrays of the transducer that maps each key of ``outputs`` to its list."""
    builder, words = _Builder(), sorted(outputs)
    for word in words:
        builder.add(word)
    keys, targets, skipped, counts = [], [], [], []
    for state, (end, edges) in enumerate(builder.finish()):
        below = int(end)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            skipped.append(below)
            below += counts[target]
        counts.append(below)
    lengths = [len(outputs[w]) for w in words]
    return {"keys": np.array(keys, dtype=np.int64), "targets": np.array(targets, dtype=np.int32),
            "skipped": np.array(skipped, dtype=np.int32),
            "ends": np.array([end for end, _ in builder.states], dtype=bool),
            "starts": np.concatenate(([0], np.cumsum(lengths))).astype(np.int64),
            "values": np.array([i for w in words for i in outputs[w]], dtype=np.int32)}


def ranks(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The rank of each word among the lexicon's, or -1 for words that it does not hold."""
    found = np.full(len(words), -1, dtype=np.int64)
    if not words or not len(lexicon["keys"]):
        return found
    data = np.frombuffer(b"".join(words) + b"\0", dtype=np.uint8)
    lengths = np.array([len(w) for w in words])
    at = np.cumsum(lengths) - lengths
    alive = np.arange(len(words))
    state = np.full(len(words), len(lexicon["ends"]) - 1, dtype=np.int64)
    rank = np.zeros(len(words), dtype=np.int64)
    keys, step = lexicon["keys"], 0
    while len(alive):
        ended = lengths[alive] == step
        done = alive[ended]
        found[done] = np.where(lexicon["ends"][state[ended]], rank[ended], -1)
        alive, state, rank = alive[~ended], state[~ended], rank[~ended]
        wanted = state << 8 | data[at[alive] + step]
        edge = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        on = keys[edge] == wanted
        alive, edge = alive[on], edge[on]
        state, rank = lexicon["targets"][edge].astype(np.int64), rank[on] + lexicon["skipped"][edge]
        step += 1
    return found
