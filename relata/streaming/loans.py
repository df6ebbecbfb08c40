"""Streaming jobs over the loan feed.

Loans arrive in the order they were recorded (``recorded_at``). A loan may
be delivered more than once, always as an identical row. Every job here
first drops repeats by loan_id. There is no watermark: a loan counts however
late it arrives, and a repeat never does. For that the state keeps the id of
every loan seen, so it grows with the number of loans.

All jobs take a streaming DataFrame (from a file folder, a message queue or
any other source), a target path and a checkpoint folder. Progress and
state live in the checkpoint, so a stopped job restarted with the same
checkpoint resumes where it stopped, without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.functions.time import ntz
from relata.streaming import sinks
from relata.streaming.start import start


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """The loan stream with repeated loan_id rows dropped."""
    return stream.dropDuplicates(["loan_id"])


def hour_of(col: str) -> Column:
    """The wall-clock hour in which a ``timestamp_ntz`` falls, whatever the session's time zone."""
    return F.to_date(col).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(col))


def ingest_loans(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append each distinct loan once to the Parquet table at ``target``.

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so readers see every loan exactly once even across
    failures and restarts.
    """
    writer = distinct_arrivals(stream).writeStream.format("parquet").option("path", target) \
        .outputMode("append")
    return start(writer, stream.sparkSession, checkpoint, trigger, state_partitions)


def hourly_branch_loans(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Maintain distinct loans per (branch_id, hour of lending).

    Counts live in Spark's state store; each micro-batch writes the groups it
    changed (update mode) to its own batch folder, so late loans update the
    hour they belong to.
    """
    counts = (distinct_arrivals(stream)
              .groupBy("branch_id", hour_of("loaned_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("loans")))
    writer = counts.writeStream.outputMode("update").foreachBatch(sinks.write_batches(target))
    return start(writer, stream.sparkSession, checkpoint, trigger, state_partitions)


def read_hourly_branch_loans(spark: SparkSession, target: str) -> DataFrame:
    batches = sinks.read_batches(spark, target)
    return sinks.latest_rows(batches, ["branch_id", "hour_start"]).select(
        "branch_id", F.col("hour_start").cast("timestamp_ntz"), "loans")


def open_loans_per_branch(stream: DataFrame, target: str, checkpoint: str, as_of: str,
                          trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Maintain, per branch, loans with no return and those of them due before ``as_of``."""
    open_ = F.col("returned_at").isNull()
    counts = (distinct_arrivals(stream).groupBy("branch_id")
              .agg(F.count_if(open_).alias("open_loans"),
                   F.count_if(open_ & (F.col("due_at") < ntz(as_of))).alias("overdue_loans")))
    writer = counts.writeStream.outputMode("update").foreachBatch(sinks.write_batches(target))
    return start(writer, stream.sparkSession, checkpoint, trigger, state_partitions)


def read_open_loans_per_branch(spark: SparkSession, target: str) -> DataFrame:
    return sinks.latest_rows(sinks.read_batches(spark, target), ["branch_id"])
