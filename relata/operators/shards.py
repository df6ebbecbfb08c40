"""Searching all rows of a table for each of a growing set of queries.

The table is cut into shards of bounded size by a hash of the row id. Each
shard meets the queries in one task, which first reads the shard's rows, builds
an index over them, and then answers the queries as they stream past. A task
holds one shard and one batch of queries at a time, whatever the size of the
table, the number of queries or the share of rows under one key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 32_768
FEWEST_ROWS = 1_024


def sharded(rows: DataFrame, queries: DataFrame, key: Sequence[str],
            shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, DataFrame, int]:
    """(rows, queries, number of shards): both with ``shard``; queries once for every shard of their ``key``.

    ``rows`` has a column ``id``; queries meet only rows with an equal
    ``key``, which is not NULL. Small tables are cut into a shard per core,
    as long as a shard has FEWEST_ROWS rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    per_key = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    total, = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()
    size = min(shard_rows, max(FEWEST_ROWS, -(-total // cores)))
    counts = per_key.select(*key, F.ceil(F.col("_rows") / size).cast("int").alias("_shards"))
    name = F.concat_ws(":", *(F.col(k).cast("string") for k in key), F.col("_shard").cast("string"))
    placed = rows.join(counts, [*key]).withColumn("_shard", F.pmod(F.xxhash64("id"), F.col("_shards")))
    asked = queries.join(counts, [*key]).withColumn("_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)))
    return (placed.withColumn("shard", name).drop("_shard", "_shards"),
            asked.withColumn("shard", name).drop("_shard", "_shards"), max(1, -(-total // size)))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool, pa.RecordBatch]]:
    """(shard, are they queries, rows) for slices that hold one shard and one kind of rows each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shard, asks = batch.column("shard"), batch.column("_asks")
        turns = pc.or_(pc.not_equal(shard[1:], shard[:-1]), pc.not_equal(asks[1:], asks[:-1]))
        cuts = [0, *(np.flatnonzero(turns.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield shard[start].as_py(), asks[start].as_py(), batch.slice(start, end - start)


def _answers(batches: Iterator[pa.RecordBatch], build: Callable, search: Callable) -> Iterator[pa.RecordBatch]:
    current, held, index = None, [], None
    for shard, asks, rows in _stretches(batches):
        if shard != current:
            current, held, index = shard, [], None
        if not asks:
            held.append(rows)
        elif held or index is not None:
            if index is None:
                index, held = build(pa.Table.from_batches(held)), []
            yield search(index, rows)


def search_shards(rows: DataFrame, queries: DataFrame, shards: int, build: Callable[[pa.Table], object],
                  search: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """The batches that ``search`` returns for an index built from a shard's rows and a batch of its queries.

    ``rows`` and ``queries`` have a column ``shard``, as ``sharded`` adds it;
    columns that only one of them has are NULL in the other.
    """
    both = rows.withColumn("_asks", F.lit(False)).unionByName(
        queries.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    return (both.repartition(shards, "shard").sortWithinPartitions("shard", "_asks")
            .mapInArrow(partial(_answers, build=build, search=search), schema))
