"""A per-branch, per-day circulation summary refreshed from arriving loan rows.

Each refresh (one micro-batch of arriving rows) appends the rows to a loan
store partitioned by month of loan, then recomputes the summary rows of the
days the new rows touch -- and only those days -- from every stored row of
those days, reading only the touched months. The recomputed day rows are
written to the refresh's own batch folder; the current summary takes, per
(branch, day), the row of the latest refresh. A late row therefore corrects
its own day without rewriting any other, counting distinct loan_id makes
repeats harmless, and both writes of a refresh are keyed by its batch id,
so replaying a refresh after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.streaming import sinks
from relata.streaming.start import start


def summarize_days(loans: DataFrame) -> DataFrame:
    """(branch_id, day, loans, patrons, returned, open) over distinct loans."""
    distinct = loans.dropDuplicates(["loan_id"])
    return (distinct.groupBy("branch_id", "day")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.countDistinct("patron_id").alias("patrons"),
                 F.count_if(F.col("returned_at").isNotNull()).alias("returned"),
                 F.count_if(F.col("returned_at").isNull()).alias("open")))


def refresh(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, summary: str) -> None:
    """Add ``batch`` to the store and recompute the summary of the days it touches."""
    rows = batch.select("loan_id", "patron_id", "branch_id", "returned_at",
                        F.to_date("loaned_at").alias("day"),
                        F.trunc(F.to_date("loaned_at"), "month").alias("month"),
                        F.lit(batch_id).cast("bigint").alias("batch_id")).persist()
    try:
        (rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(store))
        touched = rows.select("month", "day").distinct().collect()
    finally:
        rows.unpersist()
    if not touched:
        return
    months = sorted({r["month"] for r in touched})
    days = sorted({r["day"] for r in touched})
    stored = (spark.read.parquet(store)
              .filter(F.col("month").cast("date").isin(months) & F.col("day").isin(days)))
    sinks.write_batches(summary)(summarize_days(stored), batch_id)


def maintain_daily_circulation(stream: DataFrame, store: str, summary: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Run ``refresh`` for every micro-batch of the loan stream."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(lambda b, i: refresh(spark, b, i, store, summary))
    return start(writer, spark, checkpoint, trigger)


def read_daily_circulation(spark: SparkSession, summary: str) -> DataFrame:
    current = sinks.latest_rows(sinks.read_batches(spark, summary), ["branch_id", "day"])
    return current.select("branch_id", F.col("day").cast("date"), "loans", "patrons", "returned", "open")
