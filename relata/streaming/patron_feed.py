"""Apply the patron change feed to the patron table as changes arrive.

Each micro-batch is cleaned (a repeated change_id once, unknown operations
set aside in a quarantine folder), reduced to the latest change per patron
by (changed_at, change_id), and written to its own batch folder. The current
table is the snapshot merged with the latest change per patron over all
batch folders (``current_patrons``), so the order in which changes arrive
does not matter: an older change delivered late never replaces a newer one.
When the folder grows, ``compact`` folds the finished batches into one table
of the latest change per patron. It keeps the changes and not their outcome,
so that an older change delivered afterwards still loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relata.operators import feeds
from relata.streaming import sinks
from relata.streaming.start import start

CHANGEABLE = ["first_name", "last_name", "email", "home_branch_id", "status"]


def _batch_changes(batch: DataFrame) -> DataFrame:
    valid, _ = feeds.clean_feed(batch)
    return feeds.latest_change(valid, "patron_id", CHANGEABLE)


def apply_patron_feed(stream: DataFrame, changes: str, quarantine: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's latest change per patron, and its unknown operations."""
    to_changes = sinks.write_batches(changes, lambda b, _: _batch_changes(b))
    to_quarantine = sinks.write_batches(quarantine, lambda b, _: feeds.clean_feed(b)[1])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            to_changes(batch, batch_id)
            to_quarantine(batch, batch_id)
        finally:
            batch.unpersist()

    return start(stream.writeStream.foreachBatch(sink), stream.sparkSession, checkpoint, trigger)


def _latest(batches: DataFrame) -> DataFrame:
    return (batches.groupBy("patron_id")
            .agg(F.max(F.struct("_at", "_seq", "_op", *CHANGEABLE, sinks.BATCH_COLUMN)).alias("_l"))
            .select("patron_id", "_l.*"))


def current_patrons(spark: SparkSession, snapshot: DataFrame, changes: str, compacted: str | None = None) -> DataFrame:
    """The snapshot after every change written so far, latest change per patron deciding."""
    latest = _latest(sinks.read_batches(spark, changes, compacted=compacted)).drop(sinks.BATCH_COLUMN)
    return feeds.apply_latest(snapshot, latest, "patron_id", CHANGEABLE)


def compact(spark: SparkSession, changes: str, path: str, compacted: str | None = None) -> str:
    """Fold the finished batches, and an earlier ``compacted`` table, into the new table ``path``."""
    return sinks.compact(sinks.read_batches(spark, changes, compacted=compacted), _latest, path)
