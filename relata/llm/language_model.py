"""A word-pair language model in a log-frequency Bloom filter.

The exact counts of single words go into a sorted table. The counts of word
pairs, far more numerous, are quantised to powers of two and stored in a
Bloom filter: a pair seen 2^j times or more is entered for every level up to
j, so its count is read by asking for level after level until one is missing.
A pair's probability is smoothed towards that of the word alone:

    P(w | v) = (c(v, w) + strength * P(w)) / (c(v) + strength)

Workers memory-map the table and the filter. When the corpus has more tokens
than one slice may hold, words are dealt to slices by hash and documents are
scored slice by slice: log P is a sum of terms that each need one word's
counts only, so the slices' sums add up to the exact score.

Every text ends with an end token, which also stands before the first word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.shared_arrays import arrays_of, publish
from relata.llm.words import chunks, column_bytes, mix, word_hashes
from relata.session import checkpointed

END = np.uint64(0x5851F42D4C957F2D)
SLICE_TOKENS = 150_000_000
BLOCK_TOKENS = 200_000
BITS_PER_ENTRY = 12
PROBES = 8
STRENGTH = 1000.0
ADDED = 0.1
_HELD = 4_000_000
_LOWER = np.uint64((1 << 32) - 1)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end token included, and where each text starts."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    return np.insert(hashes, ends, END), ends - counts + np.arange(len(texts))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it; before a text's first word stands an end token."""
    before = np.concatenate(([END], tokens[:-1]))
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _share(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Deal hashes to ``parts`` numbers by their upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, slot = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(slot, np.concatenate(counts), len(found)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of tokens."""
    keys, counts = [], []

    def flush() -> pa.RecordBatch:
        found, n = _summed(keys, counts)
        keys.clear()
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    for batch in batches:
        texts = column_bytes(batch.column(0))
        for a, b in chunks(texts):
            found, n = np.unique(_tokens(texts[a:b])[0], return_counts=True)
            keys.append(found)
            counts.append(n)
            if sum(map(len, keys)) > _HELD:
                yield flush()
    if keys:
        yield flush()


def _count_pairs(batches: Iterator[pa.RecordBatch], slices: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Partial counts of pairs, one row for each block of each slice: lists of pairs and of counts.

    The upper half of a pair's hash chooses the block, the lower half names the pair there.
    """
    held = []

    def flush() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        home = (found >> np.uint64(32)).astype(np.int64)
        block, at = np.unique(home, return_index=True)
        offsets = pa.array(np.append(at, len(home)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array((block // blocks).astype(np.int32)), pa.array((block % blocks).astype(np.int32)),
             pa.ListArray.from_arrays(offsets, pa.array(found.astype(np.uint32).view(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], ["slice", "block", "pairs", "counts"])

    for batch in batches:
        texts = column_bytes(batch.column(0))
        for a, b in chunks(texts):
            tokens = _tokens(texts[a:b])[0]
            pairs = _pairs(tokens)
            home = (_share(tokens, slices) * blocks + _share(pairs, blocks)).astype(np.uint64)
            held.append(home << np.uint64(32) | pairs & _LOWER)
            if sum(map(len, held)) > _HELD:
                yield flush()
    if held:
        yield flush()


def _positions(pairs: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    """The bit of one probe within blocks of ``bits`` bits."""
    return mix(pairs + np.uint64((level * PROBES + probe + 1) * 0xD1342543DE82EF95 % (1 << 64))) % bits


def _fill_block(parts: pa.Table) -> pa.Table:
    """The part of the filter that holds one block's pairs."""
    lists = [parts.column(name).combine_chunks().flatten().to_numpy() for name in ("pairs", "counts")]
    pairs, counts = _summed([lists[0].view(np.uint32).astype(np.uint64)], [lists[1]])
    levels = np.log2(counts).astype(np.int64)
    bits = np.uint64(64 * math.ceil((levels + 1).sum() * BITS_PER_ENTRY / 64))
    table = np.zeros(int(bits), dtype=np.uint8)
    for level in range(int(levels.max()) + 1):
        for probe in range(PROBES):
            table[_positions(pairs[levels >= level], level, probe, bits).astype(np.int64)] = 1
    return pa.table({"slice": parts["slice"][:1], "block": parts["block"][:1],
                     "bits": pa.array([np.packbits(table, bitorder="little").tobytes()], pa.binary())})


def _pair_counts(model: dict[str, np.ndarray], pairs: np.ndarray, blocks: int) -> np.ndarray:
    """Quantised counts of pairs, read from the filter level by level; 0 for pairs never seen."""
    counts = np.zeros(len(pairs))
    block, pairs = _share(pairs, blocks), pairs & _LOWER
    bits, start = model["bits"][block], model["starts"][block]
    left, level = np.flatnonzero(bits), 0
    while len(left):
        for probe in range(PROBES):
            at = _positions(pairs[left], level, probe, bits[left])
            byte = model["filter"][start[left] + (at >> np.uint64(3)).astype(np.int64)]
            left = left[(byte >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        counts[left] = 2 ** level
        level += 1
    return counts


def _score(batches: Iterator[pa.RecordBatch], name: str, part: int, slices: int, blocks: int, total: int,
           distinct: int, strength: float) -> Iterator[pa.RecordBatch]:
    """Sums over the tokens of one slice for each text."""
    model = arrays_of(name)
    for batch in batches:
        texts, out = column_bytes(batch.column(2)), []
        for a, b in chunks(texts):
            tokens, starts = _tokens(texts[a:b])
            found, slot = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(model["tokens"], found), max(0, len(model["tokens"]) - 1))
            count = np.where(model["tokens"][at] == found, model["counts"][at], 0) if total else np.zeros(len(found))
            single = (count + ADDED) / (total + ADDED * (distinct + 1))
            own = _share(tokens, slices) == part
            joint = np.zeros(len(tokens))
            # A word follows another no more often than it occurs, whatever the filter says.
            joint[own] = np.minimum(_pair_counts(model, _pairs(tokens)[own], blocks), count[slot[own]])
            # A token is the condition of the next one, and the end token that of the first.
            score = np.log10(joint + strength * single[slot]) - np.log10(count + strength)[slot]
            out.append([np.add.reduceat(np.where(own, x, 0), starts)
                        for x in (np.ones(len(tokens)), (count > 0)[slot], np.log10(single)[slot], score)])
        n, known, base, score = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0)] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)),
             pa.array(base, pa.float64()), pa.array(score, pa.float64())],
            ["id", "text_key", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, training: DataFrame, strength: float = STRENGTH, slice_tokens: int = SLICE_TOKENS,
                block_tokens: int = BLOCK_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    The model is learned from all texts of ``training``. ``n_known`` counts
    tokens that occur there, ``base_score`` is the log10 probability under
    single words alone, ``score`` under the model. Null and empty texts have
    the end token only. Without training texts every token has probability 1.
    Rows may repeat; an empty table gives an empty result.

    A slice holds the words of about ``slice_tokens`` training tokens, and
    its filter takes at most ``BITS_PER_ENTRY`` bits for each pair and level.
    """
    spark = docs.sparkSession
    lessons = training.select(F.col(text_col).cast("string"))
    words = checkpointed(lessons.mapInArrow(_count_words, "token long, n long")
                         .groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    slices = max(1, math.ceil(total / slice_tokens))
    blocks = max(1, math.ceil(total / slices / block_tokens))
    filters = checkpointed(
        lessons.mapInArrow(partial(_count_pairs, slices=slices, blocks=blocks),
                           "slice int, block int, pairs array<int>, counts array<int>")
        .groupBy("slice", "block").applyInArrow(_fill_block, "slice int, block int, bits binary"))

    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    kind, parts = source.schema["id"].dataType.simpleString(), None
    home = F.shiftrightunsigned(F.shiftrightunsigned("token", 32) * slices, 32)
    for part in range(slices):
        table = words.filter(home == part).toArrow()
        tokens = table["token"].to_numpy().view(np.uint64)
        order, counts = np.argsort(tokens), table["n"].to_numpy()
        counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        made = filters.filter(F.col("slice") == part).toArrow()
        sizes, starts = np.zeros(blocks, dtype=np.uint64), np.zeros(blocks, dtype=np.int64)
        held = made["bits"].to_pylist()
        lengths = np.array([len(b) for b in held], dtype=np.int64)
        block = made["block"].to_numpy()
        sizes[block], starts[block] = 8 * lengths, np.cumsum(lengths) - lengths
        name = publish(spark, {"tokens": tokens[order], "counts": counts[order], "bits": sizes,
                               "starts": starts, "filter": np.frombuffer(b"".join(held), dtype=np.uint8)})
        scored = source.mapInArrow(
            partial(_score, name=name, part=part, slices=slices, blocks=blocks, total=total, distinct=distinct,
                    strength=strength),
            f"id {kind}, text_key long, n_tokens long, n_known long, base_score double, score double")
        if slices == 1:
            parts = scored
        else:
            # Equal rows have equal sums; one of each is enough to add the slices up.
            scored = checkpointed(scored.dropDuplicates(["id", "text_key"]))
            parts = scored if parts is None else parts.unionByName(scored)
    if slices > 1:
        sums = parts.groupBy("id", "text_key").agg(*[F.sum(c).alias(c) for c in parts.columns[2:]])
        keys = source.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
        parts = sums.join(keys, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    return parts.select("id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
                        "score")
