"""Stretches of text that repeat the same words over and over, and texts with such stretches cut short.

A run is a stretch of words in which every word equals the one ``period``
words later, at least three periods long and longer than any neighbouring
word allows. Runs of one period meet a grid of positions half as far apart as
the shortest such run, so only grid positions are looked at: about
``n log n`` of them for a text of n words, over all periods together. At each,
the longest common extension tells how far the text agrees with itself one
period further on.

Extensions are answered from a sample of the text's suffixes. The sampled
positions form a difference cover: any two positions reach, after the same
few words, two sampled ones. Those few words are compared; the rest is a range
minimum over the common prefixes of the sorted sampled suffixes.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.words import chunks, column_bytes

SHORTEST = 24  # words in a run
REPEATS = 3  # periods in a run
BLOCK = 1 << 20  # grid positions looked at together

CYCLE = 21
COVER = np.array([0, 1, 4, 14, 16])  # every difference modulo CYCLE is that of two of these
_PLACE = np.full(CYCLE, -1)
_PLACE[COVER] = np.arange(len(COVER))
_FIRST = np.zeros(CYCLE, dtype=np.int64)  # by difference, the cover's member that starts it
for _a in COVER:
    _FIRST[(COVER - _a) % CYCLE] = _a


class CommonExtensions:
    """How many words two places of one text have in common, for many pairs of places at once.

    ``words`` holds the word numbers of one or more texts, each ended by a
    number found nowhere else; ``text_of`` names the text of each place.
    """

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        self.words = words
        at = np.flatnonzero(_PLACE[np.arange(len(words)) % CYCLE] >= 0)
        levels = self._ranks(at, text_of)
        order = np.argsort(levels[-1])
        self.place = np.empty(len(at), dtype=np.int64)
        self.place[order] = np.arange(len(at))
        self._minima(self._shared(at, order, levels, text_of))

    def _ranks(self, at: np.ndarray, text_of: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by text and their first CYCLE * 2^i words, until all differ."""
        rank = np.unique(text_of[at], return_inverse=True)[1]
        padded, bits = np.append(self.words, np.zeros(CYCLE, dtype=np.int64)), int(self.words.max()).bit_length()
        step = 0
        while step < CYCLE:
            free = 62 - int(rank.max()).bit_length()
            for _ in range(max(1, free // bits)):
                if step < CYCLE:
                    rank = rank << bits | padded[at + step]
                    step += 1
            rank = np.unique(rank, return_inverse=True)[1]
        levels, reach = [rank], len(COVER)
        while rank.max() < len(rank) - 1:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            levels.append(rank)
            reach *= 2
        return levels

    def _shared(self, at: np.ndarray, order: np.ndarray, levels: list[np.ndarray], text_of: np.ndarray) -> np.ndarray:
        """Words that each sorted suffix shares with the next one; none if they are of different texts."""
        i, j = order[:-1].copy(), order[1:].copy()
        alike = np.flatnonzero(text_of[at[i]] == text_of[at[j]])
        i, j = i[alike], j[alike]
        length = np.zeros(len(i), dtype=np.int64)
        for level in range(len(levels) - 2, -1, -1):
            same = levels[level][i] == levels[level][j]
            i, j = i + same * (len(COVER) << level), j + same * (len(COVER) << level)
            length += same * (CYCLE << level)
        going, a, b = np.arange(len(i)), at[i], at[j]
        while len(going):
            going = going[self.words[a[going]] == self.words[b[going]]]
            length[going] += 1
            a[going] += 1
            b[going] += 1
        shared = np.zeros(len(order), dtype=np.int32)
        shared[alike] = length
        return shared

    def _minima(self, shared: np.ndarray) -> None:
        self.minima = [shared]
        while (reach := 1 << len(self.minima)) <= len(shared):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:len(shared) - reach + 1], last[reach // 2:][:len(shared) - reach + 1]))

    def _sampled(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common extension of sampled places."""
        a, b = (self.place[p // CYCLE * len(COVER) + _PLACE[p % CYCLE]] for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(i), dtype=np.int64)
        for size in np.unique(level):
            now = np.flatnonzero(level == size)
            table = self.minima[size]
            out[now] = np.minimum(table[low[now]], table[high[now] - (1 << size)])
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from places ``i`` and ``j`` on; i < j, both in one text."""
        length = np.zeros(len(i), dtype=np.int64)
        sampled_after, open_pairs = (_FIRST[(j - i) % CYCLE] - i) % CYCLE, np.arange(len(i))
        for step in range(CYCLE):
            reached = sampled_after[open_pairs] == step
            now, open_pairs = open_pairs[reached], open_pairs[~reached]
            length[now] = step + self._sampled(i[now] + step, j[now] + step)
            same = self.words[i[open_pairs] + step] == self.words[j[open_pairs] + step]
            length[open_pairs[~same]] = step
            open_pairs = open_pairs[same]
            if not len(open_pairs):
                break
        return length


def _grid(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per period 1, 2, ...: the shortest stretch that agrees one period on, the grid's spacing, its positions.

    ``sizes`` are the texts' words in falling order, so the texts long enough for a period come first.
    """
    period = np.arange(1, sizes[0] // REPEATS + 1)
    stretch = np.maximum(SHORTEST - period, (REPEATS - 1) * period)
    spacing = (stretch + 1) // 2
    long_enough = np.searchsorted(-sizes, -(stretch + period), side="right")
    reach = np.concatenate(([0], np.cumsum(sizes + 1)))[long_enough]
    return stretch, spacing, -(-reach // spacing)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period.

    ``words`` holds the word numbers of texts of falling ``sizes``, each ended by a number found nowhere else.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if not len(sizes) or sizes[0] < SHORTEST:
        return none
    text_of = np.repeat(np.arange(len(sizes)), sizes + 1)
    text_start = (np.cumsum(sizes + 1) - sizes - 1)[text_of]
    extension = lru_cache(maxsize=1)(lambda: CommonExtensions(words, text_of))
    stretch, spacing, positions = _grid(sizes)
    ends, found = np.cumsum(positions), [none]
    for first in range(0, int(ends[-1]), BLOCK):
        index = np.arange(first, min(first + BLOCK, int(ends[-1])))
        which = np.searchsorted(ends, index, side="right")
        at, period = (index - ends[which] + positions[which]) * spacing[which], which + 1
        later = np.minimum(at + period, len(words) - 1)
        keep = np.flatnonzero((words[at] == words[later]) & (text_of[at] == text_of[later]) & (at < later))
        if not len(keep):
            continue
        at, period, least, gap = at[keep], period[keep], stretch[which[keep]], spacing[which[keep]]
        length = extension()(at, at + period)
        keep = np.flatnonzero(length > least - gap)
        at, period, least, gap, length = (column[keep] for column in (at, period, least, gap, length))
        # A stretch is followed from the first grid position in it.
        low, begins = np.maximum(at - gap, text_start[at]), at - gap < text_start[at]
        keep = np.flatnonzero(begins | (extension()(low, low + period) < at - low))
        at, period, least, low, length = (column[keep] for column in (at, period, least, low, length))
        start, high = low.copy(), at.copy()
        while (wide := np.flatnonzero(start < high)).size:
            middle = (start[wide] + high[wide]) // 2
            agrees = extension()(middle, middle + period[wide]) >= at[wide] - middle
            high[wide[agrees]] = middle[agrees]
            start[wide[~agrees]] = middle[~agrees] + 1
        keep = at + length - start >= least
        found.append(np.stack([start, at + length + period, period], axis=1)[keep])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also repeats with every multiple of its period; the smallest one is its own.
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_and_rest(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Per text: its runs (start, length, period), and its words without the repeats, joined by one space."""
    split = [text.split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    numbers: dict[bytes, int] = {}
    sequence, sizes = [], np.array([len(split[i]) for i in order], dtype=np.int64)
    for i in order:
        sequence += [numbers.setdefault(word, len(numbers)) for word in split[i]]
        sequence.append(-1)
    words = np.array(sequence, dtype=np.int64)
    ends = np.cumsum(sizes + 1)
    words[ends - 1] = len(numbers) + np.arange(len(order))
    runs = find_runs(words, sizes)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    found, rest = [None] * len(texts), [b""] * len(texts)
    for place, i in enumerate(order):
        start = int(ends[place] - sizes[place] - 1)
        own = runs[bounds[place]:bounds[place + 1]]
        found[i] = np.stack([own[:, 0] - start, own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        rest[i] = b" ".join(compress(split[i], kept[start:ends[place]].tolist()) if len(own) else split[i])
    return found, rest


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _periodic(column: pa.Array) -> pa.Array:
    texts, found, rest = column_bytes(column), [], []
    for first, last in chunks(texts):
        runs, collapsed = runs_and_rest(texts[first:last])
        found += runs
        rest += collapsed
    rows = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
    runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(_RUN)))
    return pa.StructArray.from_arrays([runs, pa.array(rest, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """The runs of a text and the text without their repeats, as a struct of ``runs`` and ``collapsed``.

    Words are parted by ASCII white space and compared exactly. ``runs`` holds
    (start, length, period) in words, by start, then period. ``collapsed`` keeps
    the first period of each run, and joins the words by one space. A null or
    empty text has no runs and an empty ``collapsed``.
    """
    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return F.arrow_udf(_periodic, kind)(text.cast("string"))


def run_summaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many runs its text has, the one repeated most often, and digests of runs and collapsed text.

    Returns (id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256), one row per row of ``docs``. The run shown has the
    greatest length in periods, the first of equals; without runs its columns
    are null. ``runs_sha256`` is over a line ``start,length,period`` per run.
    """
    found = docs.select(F.col(id_col).alias("id"), periodic_runs(F.col(text_col)).alias("found"))
    runs, none = F.col("found.runs"), F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    # Runs come by start, then period, and a later one has to be strictly better.
    best = F.aggregate(runs, none, lambda top, run: F.when(
        top.isNull() | (run["length"] * top["period"] > top["length"] * run["period"]), run).otherwise(top))
    lines = F.transform(runs, lambda run: F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, "\n").otherwise(""))
    return found.select("id", F.size(runs).cast("bigint").alias("n_runs"), best.alias("best"),
                        F.sha2(text, 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256")).select(
        "id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
