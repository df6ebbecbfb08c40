"""The most similar vectors of every vector, found through cells of similar vectors.

Centres are fitted to a bounded sample, and every vector belongs to the cell of
its nearest centre. A vector is compared with those of the nearest cells only.
How many cells that takes is measured: for some vectors of the sample the true
neighbours are searched among all, and as many cells are visited as hold
TARGET of these. Vectors without structure need most cells, clustered ones
few. Large cells are cut into shards, so no task holds a whole one.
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
from relata.session import checkpointed

SAMPLE = 20_000  # vectors the centres are fitted to
CELL_ROWS = 4_096  # vectors in a cell, as long as there are fewer than MOST_CELLS
MOST_CELLS = 1_024
MEASURED = 200  # vectors whose true neighbours are searched
TARGET = 0.97
QUERIES_AT_ONCE = 256
Centres = dict[int, np.ndarray]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest element first keeps squares finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 5) -> np.ndarray:
    """Unit vectors around which the given unit vectors gather."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.sqrt((sums ** 2).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def nearest_cells(centres: Centres, count: int):
    """A function of a vector column: the numbers of its ``count`` nearest cells, nearest first."""
    def column(vectors: pa.Array) -> pa.Array:
        lengths, found = vectors.value_lengths().to_numpy(zero_copy_only=False), np.empty(len(vectors), dtype=object)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            around = centres.get(int(size))
            if around is None:
                order = np.zeros((len(rows), 1), dtype=np.int32)
            else:
                order = np.argsort(-(unit(matrix(vectors.take(pa.array(rows)))) @ around.T), axis=1, kind="stable")[:, :count]
            found[rows] = list(order)
        return pa.array(found, pa.list_(pa.int32()))
    return F.arrow_udf(column, "array<int>")


def _build(rows: pa.Table) -> tuple:
    return rows["id"].to_numpy(), rows["cell"].to_numpy(), unit(matrix(rows["vector"]))


def _search(index: tuple, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` rows of a shard most similar to each query."""
    ids, cells, vectors = index
    asked, wanted = queries.column("id").to_numpy(), unit(matrix(queries.column("vector")))
    query, found, cosine = [], [], []
    for start in range(0, len(asked), QUERIES_AT_ONCE):
        product = wanted[start:start + QUERIES_AT_ONCE] @ vectors.T
        best = np.argpartition(-product, min(k, len(ids)) - 1, axis=1)[:, :k]
        query.append(np.repeat(asked[start:start + QUERIES_AT_ONCE], best.shape[1]))
        found.append(best.ravel())
        cosine.append(np.take_along_axis(product, best, axis=1).ravel())
    rows = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(query)), pa.array(ids[rows]), pa.array(cells[rows]),
                                       pa.array(np.concatenate(cosine))], ["query_id", "id", "cell", "cosine"])


def _found(rows: DataFrame, queries: DataFrame, key: list[str], k: int) -> DataFrame:
    hits = search_shards(*sharded(rows, queries, key), _build, partial(_search, k=k), "query_id long, id long, cell int, cosine double")
    return top_k_per_group(hits, ["query_id"], [F.desc("cosine"), F.col("id")], k)


def cells_to_visit(rows: DataFrame, sample: DataFrame, centres: Centres, k: int) -> int:
    """How many of its nearest cells a vector has to visit, so that they hold TARGET of the true neighbours."""
    most = max(map(len, centres.values()), default=1)
    if most == 1:
        return 1
    asked = sample.limit(MEASURED).withColumn("cells", nearest_cells(centres, most)("vector"))
    true = _found(rows, asked.drop("cells"), ["size"], k).select(F.col("query_id").alias("id"), "cell")
    place = F.array_position("cells", F.col("cell"))
    return int(true.join(asked.select("id", "cells"), "id").agg(F.percentile(place, TARGET)).first()[0] + 0.999)


def most_similar(vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, position, neighbour_id, cosine): for each vector the ``k`` others at the smallest angle, nearly always.

    Vectors that are NULL, empty, zero or hold NULL or non-finite elements are
    left out, and different lengths are not compared. Equal vectors are searched for once.
    """
    usable = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
              .filter(F.col("id").isNotNull() & comparable(F.col("vector"))))
    # Of equal vectors, one is searched for, and only the smallest ids can be found.
    first = checkpointed(top_k_per_group(usable, ["vector"], [F.col("id")], k + 1).withColumn("size", F.size("vector")))
    asked = first.filter("position = 1").drop("position")
    sample = checkpointed(asked.orderBy(F.xxhash64("id")).limit(SAMPLE))
    sampled, total = sample.select("size", "vector").toArrow(), asked.count()
    centres, sizes = {}, np.asarray(sampled["size"])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        cells = min(MOST_CELLS, round(total * len(rows) / len(sizes) / CELL_ROWS), len(rows))
        if cells > 1:
            centres[int(size)] = fit_centres(unit(matrix(sampled["vector"].take(pa.array(rows)))), cells)
    rows = first.drop("position").withColumn("cell", nearest_cells(centres, 1)("vector")[0])
    if centres:
        rows = checkpointed(rows)
    visits = cells_to_visit(rows, sample, centres, k)
    probes = asked.withColumn("cell", F.explode(nearest_cells(centres, visits)("vector")))
    found = _found(rows, probes, ["size", "cell"], k + 1).select("query_id", F.col("id").alias("neighbour_id"), "cosine")
    same = usable.join(asked.select("vector", F.col("id").alias("query_id")), "vector").select("id", "query_id")
    return top_k_per_group(same.join(found, "query_id").filter("id != neighbour_id"), ["id"],
                           [F.desc("cosine"), F.col("neighbour_id")], k).select("id", "position", "neighbour_id", "cosine")
