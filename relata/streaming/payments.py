"""Flag double charges in a payment stream.

A payment is a double charge when another payment with a smaller payment_id
has the same patron, loan, kind, amount, currency, time and method (its
*signature*), NULLs counting as equal.

Each micro-batch adds to two tables, in batch folders of its own:

* ``firsts``: the smallest payment_id so far of each signature that is new or
  got a smaller one,
* ``repeats``: payments above the smallest id of their signature, found in
  this batch or because a smaller id arrived late, with that smallest id.

So a batch compares only its own signatures with the stored ones and writes
only what changed; nothing written before is written again. Equal signatures
share their time, and a batch reads only the firsts within the range of times
that it brings. Where payments arrive roughly in time order, that skips the
files of all other times.

A micro-batch that runs again after a failure looks at earlier batches only
and replaces its own folders, so a restart neither loses nor repeats a flag.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.functions.time import ntz
from relata.streaming import sinks
from relata.streaming.start import start

SIGNATURE = ["patron_id", "loan_id", "kind", "amount", "currency", "paid_at", "method"]


def _with_signature(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Join the columns that ``found`` has for a signature to the rows that have it."""
    other = found.withColumnsRenamed({c: f"_{c}" for c in SIGNATURE})
    same = reduce(and_, (rows[c].eqNullSafe(other[f"_{c}"]) for c in SIGNATURE))
    return rows.join(other, same).drop(*[f"_{c}" for c in SIGNATURE])


def _stored_firsts(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The firsts of earlier batches whose time lies within the times of ``rows``."""
    if batch_id == 0:
        return rows.limit(0)
    low, high, untimed = rows.agg(F.min("paid_at"), F.max("paid_at"), F.count_if(F.col("paid_at").isNull())).first()
    wanted = F.col("paid_at").between(ntz(str(low)), ntz(str(high))) if low else F.lit(False)
    if untimed:
        wanted = wanted | F.col("paid_at").isNull()
    stored = sinks.read_batches(spark, path, rows.schema)
    return stored.filter(wanted & (F.col(sinks.BATCH_COLUMN) < batch_id)).drop(sinks.BATCH_COLUMN)


def flag_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Add one micro-batch of payments to the tables below ``target``."""
    rows = batch.select("payment_id", *SIGNATURE).persist()
    before = _stored_firsts(spark, rows, f"{target}/firsts", batch_id)
    is_new = F.col("_new")
    known = (rows.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)))
             .groupBy(*SIGNATURE)
             .agg(F.min(F.when(is_new, F.col("payment_id"))).alias("_now"),
                  F.min(F.when(~is_new, F.col("payment_id"))).alias("_before"))
             .filter("_now IS NOT NULL").persist())
    try:
        firsts = known.filter("_before IS NULL OR _now < _before").withColumnRenamed("_now", "payment_id")
        sinks.write_batches(f"{target}/firsts")(firsts.select("payment_id", *SIGNATURE).sort("paid_at"), batch_id)
        smallest = known.select(*SIGNATURE, F.least("_now", "_before").alias("first_id"))
        arrived = _with_signature(rows, smallest).filter("payment_id > first_id")
        overtaken = known.filter("_now < _before").select(
            F.col("_before").alias("payment_id"), *SIGNATURE, F.col("_now").alias("first_id"))
        sinks.write_batches(f"{target}/repeats")(arrived.unionByName(overtaken), batch_id)
    finally:
        known.unpersist()
        rows.unpersist()


def flag_double_charges(stream: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the stream's double charges, and what it takes to find more, below ``target``."""
    spark = stream.sparkSession
    return start(stream.writeStream.foreachBatch(lambda b, i: flag_batch(spark, b, i, target)), spark, checkpoint, trigger)


def read_double_charges(spark: SparkSession, target: str) -> DataFrame:
    """Each double charge once, with its smallest original."""
    repeats = sinks.read_batches(spark, f"{target}/repeats")
    smallest = repeats.groupBy(*SIGNATURE).agg(F.min("first_id").alias("original_payment_id"))
    found = _with_signature(repeats.select("payment_id", *SIGNATURE), smallest)
    return found.select("payment_id", "original_payment_id").distinct()
