"""The patron change feed: merge, history, point-in-time snapshot and diff.

The feed (``patron_changes``) lists inserts, updates and deletes of patrons
after the snapshot in ``patrons``. It may deliver a change twice, out of
commit order, or with an unknown operation code; every job here cleans it
the same way (``relata.operators.feeds.clean_feed``) and orders changes by
(changed_at, change_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.time import ntz
from relata.operators import feeds, ordered
from relata.plans.library import lib
from relata.session import checkpointed, work_path
from relata.sources import tables

SNAPSHOT_TIME = "2026-07-01 00:00:00"
CHANGEABLE = ["first_name", "last_name", "email", "home_branch_id", "status"]
FIXED = ["card_number", "birth_date", "national_id", "address", "joined_at"]
PATRON_COLUMNS = ["patron_id", "card_number", "first_name", "last_name", "birth_date", "national_id",
                  "email", "address", "home_branch_id", "joined_at", "status"]


def _feed(spark, data_dir):
    return feeds.clean_feed(lib(spark, data_dir, "patron_changes"))


def merged_patrons(patrons: DataFrame, feed: DataFrame) -> DataFrame:
    """The full patrons table after applying a cleaned feed.

    Changeable columns come from the last change. The other columns come
    from the snapshot when the patron is in it and was never deleted;
    otherwise they are NULL and joined_at is the time of the first insert or
    update after the last delete.
    """
    order = F.struct("changed_at", "change_id")
    per = feed.groupBy("patron_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *CHANGEABLE)).alias("_last"),
        F.max(F.when(F.col("op") == "D", order)).alias("_last_d"))
    rejoined = (feed.filter(F.col("op").isin("I", "U")).select("patron_id", "changed_at", "change_id")
                .join(per.select("patron_id", "_last_d"), "patron_id")
                .filter(F.col("_last_d").isNull() | (order > F.col("_last_d")))
                .groupBy("patron_id").agg(F.min("changed_at").alias("_rejoined_at")))
    changes = per.join(rejoined, "patron_id", "left")
    snap = patrons.select("patron_id", *[F.col(c).alias(f"_s_{c}") for c in FIXED + CHANGEABLE],
                          F.lit(True).alias("_in_snap"))
    joined = snap.join(changes, "patron_id", "full_outer")
    changed = F.col("_last").isNotNull()
    keep_fixed = F.col("_in_snap").isNotNull() & F.col("_last_d").isNull()
    out = []
    for c in PATRON_COLUMNS[1:]:
        if c in CHANGEABLE:
            out.append(F.when(changed, F.col(f"_last.{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        elif c == "joined_at":
            out.append(F.when(~changed | keep_fixed, F.col("_s_joined_at"))
                       .otherwise(F.col("_rejoined_at")).alias(c))
        else:
            out.append(F.when(~changed | keep_fixed, F.col(f"_s_{c}")).alias(c))
    return (joined.filter(~changed | (F.col("_last.op") != "D"))
            .select("patron_id", *out))


def merge_patron_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the patron snapshot and write the current patrons table.

    Feed rows with an unknown operation are written to a quarantine table
    beside it. The output is deterministic, so a rerun writes the same table.
    """
    valid, quarantined = feeds.clean_feed(lib(spark, data_dir, "patron_changes"), materialize=checkpointed)
    base = work_path(spark, "patrons-merged")
    tables.save(quarantined, f"{base}/quarantine")
    tables.save(merged_patrons(lib(spark, data_dir, "patrons"), valid), f"{base}/patrons")
    return spark.read.parquet(f"{base}/patrons")


_CLEAN_FEED_SQL = """
WITH feed AS (SELECT DISTINCT * FROM patron_changes WHERE op IN ('I', 'U', 'D')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY changed_at DESC, change_id DESC) AS rk FROM feed),
last AS (SELECT * FROM ranked WHERE rk = 1)
"""

MERGE_PATRON_CHANGES_SQL = _CLEAN_FEED_SQL + """,
last_d AS (SELECT patron_id, max({'t': changed_at, 'c': change_id}) AS d FROM feed WHERE op = 'D' GROUP BY 1),
rej AS (SELECT f.patron_id, MIN(f.changed_at) AS at FROM feed f LEFT JOIN last_d USING (patron_id)
        WHERE f.op IN ('I', 'U') AND (last_d.d IS NULL OR {'t': f.changed_at, 'c': f.change_id} > last_d.d) GROUP BY 1)
SELECT COALESCE(p.patron_id, l.patron_id) AS patron_id,
       CASE WHEN l.patron_id IS NULL OR (p.patron_id IS NOT NULL AND d.d IS NULL) THEN p.card_number END AS card_number,
       CASE WHEN l.patron_id IS NULL THEN p.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.patron_id IS NULL THEN p.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.patron_id IS NULL OR (p.patron_id IS NOT NULL AND d.d IS NULL) THEN p.birth_date END AS birth_date,
       CASE WHEN l.patron_id IS NULL OR (p.patron_id IS NOT NULL AND d.d IS NULL) THEN p.national_id END AS national_id,
       CASE WHEN l.patron_id IS NULL THEN p.email ELSE l.email END AS email,
       CASE WHEN l.patron_id IS NULL OR (p.patron_id IS NOT NULL AND d.d IS NULL) THEN p.address END AS address,
       CASE WHEN l.patron_id IS NULL THEN p.home_branch_id ELSE l.home_branch_id END AS home_branch_id,
       CASE WHEN l.patron_id IS NULL OR (p.patron_id IS NOT NULL AND d.d IS NULL) THEN p.joined_at ELSE rej.at END AS joined_at,
       CASE WHEN l.patron_id IS NULL THEN p.status ELSE l.status END AS status
FROM patrons p FULL OUTER JOIN last l ON l.patron_id = p.patron_id
LEFT JOIN last_d d ON d.patron_id = COALESCE(p.patron_id, l.patron_id)
LEFT JOIN rej ON rej.patron_id = COALESCE(p.patron_id, l.patron_id)
WHERE l.patron_id IS NULL OR l.op <> 'D'
"""


def patron_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-10-01 00:00:00") -> DataFrame:
    """The changeable patron columns as they stood at ``as_of``."""
    valid, _ = _feed(spark, data_dir)
    latest = feeds.latest_change(valid.filter(F.col("changed_at") <= ntz(as_of)), "patron_id", CHANGEABLE)
    return feeds.apply_latest(lib(spark, data_dir, "patrons"), latest, "patron_id", CHANGEABLE)


_APPLY_SQL = """
SELECT COALESCE(p.patron_id, l.patron_id) AS patron_id,
       CASE WHEN l.patron_id IS NULL THEN p.first_name ELSE l.first_name END AS first_name,
       CASE WHEN l.patron_id IS NULL THEN p.last_name ELSE l.last_name END AS last_name,
       CASE WHEN l.patron_id IS NULL THEN p.email ELSE l.email END AS email,
       CASE WHEN l.patron_id IS NULL THEN p.home_branch_id ELSE l.home_branch_id END AS home_branch_id,
       CASE WHEN l.patron_id IS NULL THEN p.status ELSE l.status END AS status
FROM patrons p FULL OUTER JOIN last l ON l.patron_id = p.patron_id
WHERE l.patron_id IS NULL OR l.op <> 'D'
"""

PATRON_SNAPSHOT_AS_OF_SQL = _CLEAN_FEED_SQL.replace(
    "WHERE op IN ('I', 'U', 'D')", "WHERE op IN ('I', 'U', 'D') AND changed_at <= TIMESTAMP '2026-10-01 00:00:00'") \
    + _APPLY_SQL


def current_changeable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changeable patron columns after the whole feed."""
    valid, _ = _feed(spark, data_dir)
    latest = feeds.latest_change(valid, "patron_id", CHANGEABLE)
    return feeds.apply_latest(lib(spark, data_dir, "patrons"), latest, "patron_id", CHANGEABLE)


def snapshot_diff_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patrons whose state differs between the snapshot and the table after the feed."""
    old = lib(spark, data_dir, "patrons").select("patron_id", *[F.col(c).alias(f"_o_{c}") for c in CHANGEABLE],
                                                 F.lit(True).alias("_old"))
    new = current_changeable(spark, data_dir).withColumn("_new", F.lit(True))
    joined = old.join(new, "patron_id", "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(F.col("_new").isNull(), F.lit("deleted"))
              .when(feeds.differs([F.col(f"_o_{c}") for c in CHANGEABLE], [F.col(c) for c in CHANGEABLE]),
                    F.lit("updated")))
    return joined.select("patron_id", change.alias("change")).filter(F.col("change").isNotNull())


SNAPSHOT_DIFF_PATRONS_SQL = _CLEAN_FEED_SQL + ", new AS (" + _APPLY_SQL + """)
SELECT COALESCE(o.patron_id, n.patron_id) AS patron_id,
       CASE WHEN o.patron_id IS NULL THEN 'inserted' WHEN n.patron_id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM patrons o FULL OUTER JOIN new n ON n.patron_id = o.patron_id
WHERE o.patron_id IS NULL OR n.patron_id IS NULL
   OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
   OR o.email IS DISTINCT FROM n.email OR o.home_branch_id IS DISTINCT FROM n.home_branch_id
   OR o.status IS DISTINCT FROM n.status
"""


def patron_history_frame(patrons: DataFrame, feed: DataFrame, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Versions of each patron's changeable columns with their validity intervals."""
    snap = patrons.select("patron_id", ntz(snapshot_time).alias("_at"), F.lit(None).cast("bigint").alias("_seq"),
                          F.lit("S").alias("_op"), *CHANGEABLE)
    events = snap.unionByName(feed.select("patron_id", F.col("changed_at").alias("_at"),
                                          F.col("change_id").alias("_seq"), F.col("op").alias("_op"), *CHANGEABLE))
    # The snapshot version sorts before any change made at the snapshot time.
    events = events.withColumn("_k", F.coalesce(F.col("_seq"), F.lit(-(2 ** 63))))
    events = ordered.range_buckets(events, ["patron_id"], ["_at", "_k"])
    with_end = ordered.next_value(events, ["patron_id"], ["_at", "_k"], "_at", "valid_to")
    versions = with_end.filter(F.col("_op") != "D")
    numbered = ordered.position_in_group(versions, ["patron_id"], ["_at", "_k"], "version")
    return numbered.select("patron_id", "version", F.col("_at").alias("valid_from"), "valid_to", *CHANGEABLE,
                           F.col("valid_to").isNull().alias("is_current"))


def patron_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned history of each patron's changeable columns and return it."""
    valid, _ = _feed(spark, data_dir)
    path = tables.save(patron_history_frame(lib(spark, data_dir, "patrons"), valid),
                       work_path(spark, "patron-history"))
    return spark.read.parquet(path)


PATRON_HISTORY_SQL = """
WITH feed AS (SELECT DISTINCT * FROM patron_changes WHERE op IN ('I', 'U', 'D')),
ev AS (SELECT patron_id, TIMESTAMP '2026-07-01 00:00:00' AS ts, -9223372036854775808 AS k, 'S' AS op,
              first_name, last_name, email, home_branch_id, status FROM patrons
       UNION ALL SELECT patron_id, changed_at, change_id, op, first_name, last_name, email, home_branch_id, status FROM feed),
nx AS (SELECT *, lead(ts) OVER (PARTITION BY patron_id ORDER BY ts, k) AS valid_to FROM ev)
SELECT patron_id, CAST(row_number() OVER (PARTITION BY patron_id ORDER BY ts, k) AS INTEGER) AS version,
       ts AS valid_from, valid_to, first_name, last_name, email, home_branch_id, status, valid_to IS NULL AS is_current
FROM nx WHERE op <> 'D'
"""
