"""Applying a change feed (insert / update / delete rows) to a table snapshot.

A feed row carries an entity key, an operation code, the time of the change,
a commit sequence number that breaks ties, and the full new values for
inserts and updates. Rows delivered twice share their sequence number and
are dropped once; unknown operation codes are set aside.

The last change per entity is one grouped ``max`` over a struct ordered by
(time, sequence), which Spark aggregates partially on each partition -- an
entity with very many changes costs one row per partition in the shuffle,
and a late-delivered older change can never win over a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_OPS = ("I", "U", "D")


def clean_feed(feed: DataFrame, seq: str = "change_id", op: str = "op",
               ops: Sequence[str] = KNOWN_OPS, materialize=None) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): feed rows once per sequence number, split by known operation.

    ``materialize`` (for example ``relata.session.checkpointed``) is applied
    to the deduplicated feed when several later steps read it.
    """
    once = feed.dropDuplicates([seq])
    if materialize is not None:
        once = materialize(once)
    known = F.coalesce(F.col(op).isin(*ops), F.lit(False))
    return once.filter(known), once.filter(~known)


def latest_change(feed: DataFrame, entity: str, values: Sequence[str], at: str = "changed_at",
                  seq: str = "change_id", op: str = "op") -> DataFrame:
    """Per entity: the last change as columns ``_at``, ``_seq``, ``_op`` and the values."""
    last = F.max(F.struct(F.col(at).alias("_at"), F.col(seq).alias("_seq"), F.col(op).alias("_op"),
                          *[F.col(v) for v in values])).alias("_last")
    return feed.groupBy(entity).agg(last).select(entity, "_last.*")


def apply_latest(snapshot: DataFrame, latest: DataFrame, entity: str,
                 values: Sequence[str]) -> DataFrame:
    """Snapshot rows after the last change of each entity: 'D' removes it, 'I'/'U' set ``values``.

    Entities without a change keep their snapshot values; changes to an
    entity missing from the snapshot insert it.
    """
    snap = snapshot.select(entity, *[F.col(v).alias(f"_s_{v}") for v in values])
    joined = snap.join(latest, entity, "full_outer")
    changed = F.col("_op").isNotNull()
    return (joined.filter(~changed | (F.col("_op") != "D"))
            .select(entity, *[F.when(changed, F.col(v)).otherwise(F.col(f"_s_{v}")).alias(v)
                              for v in values]))


def differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """TRUE when any pair differs, NULL counting as equal to NULL."""
    out = F.lit(False)
    for x, y in zip(a, b):
        out = out | ~x.eqNullSafe(y)
    return out
