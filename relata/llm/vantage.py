"""Nearest neighbours by inner product with vantage-point trees, one for each shard of the vectors.

A tree splits its vectors by their distance from one of them, the vantage
point, into a near and a far half, and so on. By the triangle inequality a
half whose distances from the vantage point differ from the query's by more
than the distance of the worst neighbour found so far holds nothing better. A
factor above one skips halves earlier: faster, but a neighbour may be missed.
Factor one makes the search exact.

Inner products are no distances. Each vector therefore gets one more
component, which brings all vectors of a tree to the same length; the order by
distance from a query is then the order by inner product with it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.vectors import comparable, matrix
from relata.operators.ordered import top_k_per_group
from relata.operators.shards import search_shards, sharded

LEAF = 256
FACTOR = 4.0
_NO_ID = np.iinfo(np.int64).max


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, added up from the first component on, so equal vectors give equal sums."""
    return np.cumsum(a * b, axis=1)[:, -1]


class VantageTree:
    """Vectors of one shard, split by distance from vantage points down to leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors ** 2).sum(axis=1)
        self.length = squares.max()
        self.lifted = np.column_stack([vectors, np.sqrt(self.length - squares)])
        self.leaves = []
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray) -> tuple | int:
        """A node (vantage point, [(least distance, greatest distance, child) of the near and the far half]) or a leaf."""
        if len(rows) <= LEAF:
            self.leaves.append(rows)
            return len(self.leaves) - 1
        points = self.lifted[rows]
        vantage = points[((points - points[0]) ** 2).sum(axis=1).argmax()]
        distance = np.sqrt(((points - vantage) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        halves = [order[:len(rows) // 2], order[len(rows) // 2:]]
        return vantage, [(distance[half[0]], distance[half[-1]], self._split(rows[half])) for half in halves]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Per query the ids and inner products of its ``k`` nearest vectors of other ids; id _NO_ID where there are fewer."""
        self.asked, self.queries, self.k, self.factor = ids, queries, k, factor
        self.squares = (queries ** 2).sum(axis=1) + self.length
        self.tolerance = 1e-12 * (1 + self.squares)
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), _NO_ID)
        self.home = np.full(len(ids), -1)
        self._descend(self.root, np.arange(len(ids)))
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.best

    def _distance(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[rows] - 2 * (self.queries[rows] @ point[:-1]), 0))

    def _descend(self, node: tuple | int, rows: np.ndarray) -> None:
        """Scan for each query the leaf that it would itself be in, for a first bound."""
        if isinstance(node, int):
            self.home[rows] = node
            self._scan(node, rows)
            return
        vantage, ((_, edge, near), (_, _, far)) = node
        inside = self._distance(rows, vantage) <= edge
        for child, part in ((near, rows[inside]), (far, rows[~inside])):
            if len(part):
                self._descend(child, part)

    def _visit(self, node: tuple | int, rows: np.ndarray) -> None:
        """Scan all leaves that the triangle inequality, sharpened by the factor, does not rule out."""
        if isinstance(node, int):
            rows = rows[self.home[rows] != node]
            if len(rows):
                self._scan(node, rows)
            return
        distance = self._distance(rows, node[0])
        for least, greatest, child in node[1]:
            worst = np.sqrt(np.maximum(self.squares[rows] - 2 * self.best[rows, -1], 0))
            apart = np.maximum(np.maximum(least - distance, distance - greatest), 0)
            open_rows = rows[self.factor * apart <= worst + 1e-6 * (1 + worst)]
            if len(open_rows):
                self._visit(child, open_rows)

    def _scan(self, leaf: int, rows: np.ndarray) -> None:
        """Compare queries with every vector of a leaf, and keep the best by exact product, then smaller id."""
        members, k = self.leaves[leaf], self.k
        product = self.queries[rows] @ self.vectors[members].T
        floor = self.best[rows, -1]
        if len(members) > k + 1:  # one of them may be the query itself
            floor = np.maximum(floor, np.partition(product, -k - 1, axis=1)[:, -k - 1])
        row, column = np.nonzero(product >= (floor - self.tolerance[rows])[:, None])
        row, column = rows[row], members[column]
        other = self.ids[column] != self.asked[row]
        row, column = row[other], column[other]
        if not len(row):
            return
        touched = np.unique(row)
        query = np.concatenate([np.repeat(touched, k), row])
        score = np.concatenate([self.best[touched].ravel(), products(self.queries[row], self.vectors[column])])
        ids = np.concatenate([self.found[touched].ravel(), self.ids[column]])
        order = np.lexsort((ids, -score, query))
        first = order[np.searchsorted(query[order], touched)[:, None] + np.arange(k)]
        self.best[touched], self.found[touched] = score[first], ids[first]


def _build(rows: pa.Table) -> VantageTree:
    return VantageTree(rows["id"].to_numpy(), matrix(rows["vector"]))


def _search(tree: VantageTree, queries: pa.RecordBatch, k: int, factor: float) -> pa.RecordBatch:
    asked = queries.column("id").to_numpy()
    found, score = tree.search(asked, matrix(queries.column("vector")), k, factor)
    held = found != _NO_ID
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, held.sum(axis=1))), pa.array(found[held]),
                                       pa.array(score[held])], ["query_id", "id", "score"])


def nearest(vectors: DataFrame, is_query: str, k: int = 20, factor: float = FACTOR, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the largest inner product for each row that ``is_query``.

    ``is_query`` is a condition on ``id``. A row is never its own neighbour; ties
    go to the smaller id. Fewer than ``k`` rows come out where there are fewer
    other vectors. Rows without an id take no part, nor do vectors that are
    null, empty, zero, or have null or non-finite elements. Vectors of different
    lengths are not compared. Of rows that share an id, the one with the
    smallest vector counts. An empty table gives an empty result.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = (usable.filter(F.col("id").isNotNull() & comparable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")))
    # Of equal vectors, only the smallest ids can be among the nearest: k, and one more for a query among them.
    candidates = top_k_per_group(rows, ["vector"], [F.col("id")], k + 1).drop("position")
    placed, asked, shards = sharded(candidates, rows.filter(is_query), ["size"])
    found = search_shards(placed, asked, shards, _build, partial(_search, k=k, factor=factor),
                          "query_id long, id long, score double")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("id")], k, "rank").select(
        "query_id", "rank", "id", "score")
