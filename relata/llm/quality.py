"""Quality scores from a factorisation machine over a text's words and form.

A text becomes a sparse vector: its words, hashed to buckets and weighted by
frequency, and a few dense values for its form and length. The machine adds a
weight for every entry and, for every pair of entries, the product of their
values with the dot product of two short vectors. The sum over all pairs
equals half of (squared sum - sum of squares) in each dimension, so a score
takes time linear in the number of entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.shared_arrays import arrays_of, publish
from relata.llm.words import chunks, column_bytes, word_hashes

BUCKETS = 1 << 15
RANK = 8
TRAINING_ROWS = 6_000
_LETTERS = [range(65, 91), range(97, 123), range(48, 58), (9, 10, 11, 12, 13, 32), range(128, 256),
            (33, 63), (35, 36, 37, 38, 42), (44, 46, 58, 59), (60, 62, 123, 124, 125, 91, 92, 93, 95), (39, 40, 41, 45)]
_CLASSES = np.zeros((256, len(_LETTERS)))
for _i, _bytes in enumerate(_LETTERS):
    _CLASSES[list(_bytes), _i] = 1
FORM = 2 * len(_LETTERS) + 6


def _form(text: bytes, words: np.ndarray, distinct: int) -> np.ndarray:
    """Shares of character classes, length, repetition of words and lines, and a constant."""
    share = (np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _CLASSES) / max(1, len(text))
    lines = text.split(b"\n")
    n = len(words)
    return np.concatenate((share, np.sqrt(share), [
        np.log1p(n) / 10, len(text) / max(1, n) / 20, distinct / max(1, n), len(set(lines)) / len(lines),
        np.log1p(len(lines)) / 5, 1.0]))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of all texts after one another: bucket, value, and where each text's entries start."""
    where, values, starts, total = [], [], [], 0
    for a, b in chunks(texts):
        hashes, counts = word_hashes(texts[a:b])
        ends = np.cumsum(counts)
        for text, own in zip(texts[a:b], np.split((hashes % np.uint64(BUCKETS)).astype(np.int64), ends[:-1])):
            words, times = np.unique(own, return_counts=True)
            weight = np.sqrt(times)
            where += [words, np.arange(BUCKETS, BUCKETS + FORM)]
            values += [weight / max(1e-9, np.sqrt(times.sum())), _form(text, own, len(words))]
            starts.append(total)
            total += len(words) + FORM
    return np.concatenate(where), np.concatenate(values).astype(np.float32), np.array(starts)


def raw_scores(model: dict[str, np.ndarray], where: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The machine's value for each text, before the logistic function."""
    parts = model["vectors"][where] * values[:, None]
    sums, squares = np.add.reduceat(parts, starts), np.add.reduceat(parts * parts, starts)
    return np.add.reduceat(model["weights"][where] * values, starts) + 0.5 * (sums * sums - squares).sum(axis=1)


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4,
        batch: int = 64) -> dict[str, np.ndarray]:
    """Weights and vectors learned by adaptive gradient steps on the logistic loss; the same on every run."""
    rng = np.random.default_rng(7)
    size = BUCKETS + FORM
    model = {"weights": np.zeros(size, np.float32), "vectors": rng.normal(0, 0.01, (size, RANK)).astype(np.float32)}
    if not len(texts):
        return model
    past = {k: np.full(v.shape, 1e-2, np.float32) for k, v in model.items()}
    where, values, starts = features(texts)
    ends = np.append(starts[1:], len(where))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            pick = np.concatenate([np.arange(starts[r], ends[r]) for r in rows])
            w, x, sizes = where[pick], values[pick][:, None], ends[rows] - starts[rows]
            at = np.cumsum(sizes) - sizes
            error = 1 / (1 + np.exp(-raw_scores(model, w, values[pick], at))) - labels[rows]
            error = np.repeat(error / len(rows), sizes)[:, None]
            own = model["vectors"][w]
            sums = np.repeat(np.add.reduceat(own * x, at), sizes, axis=0)
            used, slot = np.unique(w, return_inverse=True)
            for key, step in (("weights", (error * x)[:, 0]), ("vectors", error * x * (sums - own * x))):
                slope = np.zeros((len(used), *step.shape[1:]), np.float32)
                np.add.at(slope, slot, step)
                slope += decay * model[key][used]
                past[key][used] += slope * slope
                model[key][used] -= rate * slope / np.sqrt(past[key][used])
    return model


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "quality") -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, those with the smallest hash of their id."""
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    found = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
             .orderBy("_id", "_text").toArrow())
    return column_bytes(found["_text"].combine_chunks()), found["_label"].to_numpy().astype(np.float32)


class QualityModel:
    """A trained machine on all workers. ``score`` gives the chance of label 1 for a text column.

    Null texts count as empty and get the score of an empty text. Without
    labelled rows every score is one half.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, labels: DataFrame, **options):
        self.name = publish(spark, fit(*training_sample(docs, labels, **options)))

    def score(self, text: Column) -> Column:
        name = self.name

        @F.arrow_udf("double")
        def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = arrays_of(name)
            for column in columns:
                texts = column_bytes(column)
                raw = [raw_scores(model, *features(texts[a:b])) for a, b in chunks(texts)]
                yield pa.array(1 / (1 + np.exp(-np.concatenate(raw or [np.zeros(0)]).astype(np.float64))), pa.float64())

        return scores(text)


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``."""
    model = QualityModel(docs.sparkSession, docs, labels, text_col=text_col, **options)
    return docs.filter(model.score(F.col(text_col)) >= threshold)
