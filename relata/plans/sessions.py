"""User sessions: events that follow each other without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.ordered import previous_value, running_sum
from relata.sources.tables import load


def sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """(user_id, started_at, ended_at, events): a session ends with a break of ``gap`` or more.

    Events of one user at one time are one step in time. The steps are cut into
    ranges, so that a user with very many of them is spread over many tasks.
    """
    known = events.select("user_id", "ts", "event_id").filter("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    steps = previous_value(known.select("user_id", "ts").distinct(), ["user_id"], ["ts"], "ts", "before")
    first = F.col("before").isNull() | (F.col("ts") >= F.col("before") + F.expr(f"INTERVAL {gap}"))
    numbered = running_sum(steps.select("user_id", "ts", first.cast("long").alias("first")), ["user_id"], ["ts"], "first", "session")
    return (known.join(numbered, ["user_id", "ts"]).groupBy("user_id", "session")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count_distinct("event_id").alias("events"))
            .drop("session"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and session: its first and last event and its number of events."""
    return sessions(load(spark, data_dir, "events"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM e),
s AS (SELECT *, SUM(CASE WHEN before IS NULL OR ts >= before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM g)
SELECT user_id, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(DISTINCT event_id) AS events FROM s GROUP BY user_id, n
"""
