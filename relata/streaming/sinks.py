"""Idempotent micro-batch sinks for Structured Streaming.

``write_batches`` returns a ``foreachBatch`` function that writes each
micro-batch to ``<path>/batch_id=<n>``, replacing that folder if it exists.
Spark may run a micro-batch again after a failure, always with the same
batch id and the same input, so a replay overwrites its own output instead
of adding to it. Together with the query's checkpoint this gives
exactly-once results.

``latest_rows`` reads such a folder back: per key, the row of the highest
batch id. For aggregations written in update mode that is the current value
of every group.

``compact`` folds the batch folders that are finished into one table, of
which ``read_batches`` then takes those rows. Nothing reads the folded
folders again, so the storage's retention rules may delete them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batches(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own batch folder."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return sink


def read_batches(spark: SparkSession, path: str, schema=None, compacted: str | None = None) -> DataFrame:
    """All batches below ``path``; with ``compacted``, its rows and the batches after the last one in it."""
    if compacted:
        folded = read_batches(spark, compacted, schema)
        last = folded.agg(F.max(BATCH_COLUMN)).first()[0]
        later = read_batches(spark, path, schema)
        return folded.unionByName(later if last is None else later.filter(F.col(BATCH_COLUMN) > last))
    reader = spark.read
    if schema is not None:
        from pyspark.sql import types as T
        schema = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        reader = reader.schema(schema)
    return reader.parquet(path)


def compact(batches: DataFrame, keep: Callable[[DataFrame], DataFrame], path: str) -> str:
    """Write what ``keep`` leaves of all batches but the newest to the new table ``path``.

    ``keep`` picks whole rows, ``batch_id`` included. The newest batch stays
    out, since a restarted query may write it again.
    """
    newest = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    finished = batches.filter(F.col(BATCH_COLUMN) < F.lit(newest))
    keep(finished).select(*batches.columns).write.parquet(path)
    return path


def latest_rows(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the values from the row with the highest batch id."""
    values = [c for c in batches.columns if c not in key and c != BATCH_COLUMN]
    picked = batches.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
