"""Hard negatives: for an anchor and each of its best positives, the most similar rows of another label.

Similarity is the inner product of components scaled to whole numbers. The best
rows for an anchor are found with the threshold algorithm. Each dimension has a
list of a shard's rows in order of that component. The lists are read from the
end that the sign of the anchor's component favours, all to the same depth. Every
row met is scored in full. No row that is still unseen can score more than the
anchor's product with the components at the present depth, so reading stops
once that is less than the worst score that is to be returned.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.vectors import matrix
from relata.operators.ordered import top_k_per_group
from relata.operators.shards import search_shards, sharded
from relata.session import checkpointed

FIRST_DEPTH = 16
SCALE = 256
LARGEST = (1 << 63) - 1  # larger scores are returned as this, and less than its negative likewise


class SortedLists:
    """Rows of one shard with their order in every dimension."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"], np.int64)
        self.top = float(np.abs(self.vectors.astype(np.float64)).max())
        if self.top < 2 ** 52:
            self.vectors = self.vectors.astype(np.float64)  # whole numbers still, and quicker to multiply
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], k: int) -> list[list[tuple]]:
        """Per window (low, high) of scores: its ``k`` best allowed rows as (score, id), ties by smaller id."""
        vectors = self.vectors
        if self.top * float(abs(anchor).max()) * len(anchor) < 2 ** 52:
            anchor = anchor.astype(np.float64)
        else:  # doubles would round these sums, Python's integers don't
            anchor, vectors = anchor.astype(object), vectors.astype(np.int64).astype(object)
        used = np.flatnonzero(anchor)
        up = anchor[used] > 0
        rows, depth, reach = len(self.ids), 0, FIRST_DEPTH
        seen = np.zeros(rows, dtype=bool)
        scores, ids = np.zeros(0, dtype=anchor.dtype), np.zeros(0, dtype=np.int64)
        found, waiting = [[] for _ in windows], {i for i, (low, high) in enumerate(windows) if low <= high}
        while waiting and depth < rows:
            reach = min(reach, rows)
            met = np.zeros(rows, dtype=bool)
            met[self.order[rows - reach:rows - depth, used[up]]] = True
            met[self.order[depth:reach, used[~up]]] = True
            if not len(used):  # every row scores zero
                met[:], reach = True, rows
            fresh = np.flatnonzero(met & ~seen & allowed)
            seen |= met
            scores = np.concatenate([scores, vectors[fresh] @ anchor])
            ids = np.concatenate([ids, self.ids[fresh]])
            edge = self.order[np.where(up, rows - reach, reach - 1), used]
            threshold = (vectors[edge, used] * anchor[used]).sum()
            for at in list(waiting):
                low, high = windows[at]
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                top = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                worst = scores[top[-1]] if len(top) == k else low
                if threshold < worst or reach == rows:
                    found[at] = [(min(max(int(scores[i]), -LARGEST - 1), LARGEST), int(ids[i])) for i in top]
                    waiting.discard(at)
            depth, reach = reach, 2 * reach
        return found


def _positives(lists: SortedLists, anchors: pa.RecordBatch, k: int) -> pa.RecordBatch:
    rows = []
    for anchor, vector in zip(anchors.column("id").to_pylist(), matrix(anchors.column("vector"), np.int64)):
        best, = lists.best(vector, lists.ids != anchor, [(-np.inf, np.inf)], k)
        rows += [(anchor, other, score) for score, other in best]
    return _batch(rows, ["anchor_id", "positive_id", "positive_score"])


def _negatives(lists: SortedLists, anchors: pa.RecordBatch, k: int, share: int) -> pa.RecordBatch:
    rows = []
    for anchor, label, vector, targets in zip(*(anchors.column(c).to_pylist() for c in ("id", "label")),
                                              matrix(anchors.column("vector"), np.int64), anchors.column("targets").to_pylist()):
        windows = [(-(-share * target // 100), target) for target in targets]
        for target, best in zip(targets, lists.best(vector, lists.labels != label, windows, k)):
            rows += [(anchor, target, other, score) for score, other in best]
    return _batch(rows, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, share: int = 80,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows that meet ``is_anchor``.

    ``is_anchor`` is a condition on ``id``. An anchor's positives are its most similar
    other rows of the same label. A positive's negatives are the rows of other
    labels that are most similar to the anchor, scoring at most as much as the
    positive and at least ``share`` percent of it. Ties go to the smaller id. A
    positive without negatives does not appear.

    Rows without an id, label or vector take no part, nor do empty vectors and those
    with null or non-finite elements. Vectors of different lengths are not
    compared. Of rows that share an id, the one with the smallest label, then vector, counts.
    An empty table gives an empty result.
    """
    raw = F.col(vector_col).cast("array<double>")
    usable = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(raw) > 0)
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), raw.alias("raw"))).alias("row"))
            .select("id", "row.label", F.transform("row.raw", lambda x: F.floor(x * SCALE).cast("long")).alias("vector"))
            .withColumn("size", F.size("vector")))
    rows = checkpointed(rows)
    anchors = rows.filter(is_anchor)

    best = search_shards(*sharded(rows, anchors, ["size", "label"]), SortedLists, partial(_positives, k=positives),
                         "anchor_id long, positive_id long, positive_score long")
    best = checkpointed(top_k_per_group(best, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
                        .drop("position"))
    targets = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("targets"))
    found = search_shards(*sharded(rows, anchors.join(targets, "id"), ["size"]), SortedLists,
                          partial(_negatives, k=negatives, share=share),
                          "anchor_id long, positive_score long, negative_id long, negative_score long")
    ranked = top_k_per_group(found, ["anchor_id", "positive_score"], [F.desc("negative_score"), F.col("negative_id")],
                             negatives, "rank")
    return best.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
