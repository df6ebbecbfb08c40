"""Waiting reservations matched with the copies that can serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.ordered import position_in_group
from relata.plans.library import lib
from relata.session import checkpointed


def _matched(holds: DataFrame, copies: DataFrame, queue: list[str]) -> DataFrame:
    """All ``holds``, each with the copy that has the same place in its queue, if there is one."""
    waiting = position_in_group(holds, queue, ["placed_at", "reservation_id"], "_place")
    offered = position_in_group(copies.withColumn("pickup_branch_id", F.col("from_branch_id")), queue, ["copy_id"], "_place")
    return (waiting.join(offered.select(*queue, "_place", "copy_id", "from_branch_id"), [*queue, "_place"], "left")
            .select("reservation_id", "title_id", "pickup_branch_id", "placed_at", "copy_id", "from_branch_id"))


def assign_copies(holds: DataFrame, copies: DataFrame) -> DataFrame:
    """``holds`` with a copy each, as far as copies of the title go, and whether it has to travel.

    Both queue up, holds by placed_at and copies by copy_id. Holds first meet the copies of
    their pickup branch. Those left without one then meet the title's remaining
    copies from all branches. Queues are cut into ranges, so a title that everybody
    waits for is spread over many tasks.
    """
    own = checkpointed(_matched(holds, copies, ["title_id", "pickup_branch_id"]))
    served = own.filter(F.col("copy_id").isNotNull())
    without = own.filter(F.col("copy_id").isNull()).drop("copy_id", "from_branch_id")
    left = copies.join(served.select("copy_id"), "copy_id", "left_anti")
    return served.unionByName(_matched(without, left, ["title_id"])).select(
        "reservation_id", "title_id", "pickup_branch_id", "copy_id", "from_branch_id",
        (F.col("from_branch_id") != F.col("pickup_branch_id")).alias("transfer"))


def assign_copies_to_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per waiting reservation: the copy it gets, the branch that has it, and whether it must travel."""
    holds = (lib(spark, data_dir, "reservations").filter(F.col("status") == "waiting")
             .select("reservation_id", "title_id", "pickup_branch_id", "placed_at"))
    out = lib(spark, data_dir, "loans").filter(F.col("returned_at").isNull()).select("copy_id").distinct()
    copies = (lib(spark, data_dir, "copies").filter(F.col("state").isin("ok", "damaged"))
              .join(holds.select("title_id").distinct(), "title_id", "left_semi").join(out, "copy_id", "left_anti")
              .select("copy_id", "title_id", F.col("branch_id").alias("from_branch_id")))
    return assign_copies(holds, copies)


ASSIGN_COPIES_TO_HOLDS_SQL = """
WITH h AS (SELECT reservation_id, title_id, pickup_branch_id, placed_at,
                  row_number() OVER (PARTITION BY title_id, pickup_branch_id ORDER BY placed_at, reservation_id) AS n
           FROM reservations WHERE status = 'waiting'),
c AS (SELECT copy_id, title_id, branch_id, row_number() OVER (PARTITION BY title_id, branch_id ORDER BY copy_id) AS n
      FROM copies WHERE state IN ('ok', 'damaged') AND copy_id NOT IN (SELECT copy_id FROM loans WHERE returned_at IS NULL)),
a AS (SELECT h.*, c.copy_id, c.branch_id FROM h LEFT JOIN c ON c.title_id = h.title_id AND c.branch_id = h.pickup_branch_id AND c.n = h.n),
h2 AS (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY placed_at, reservation_id) AS n2 FROM a WHERE copy_id IS NULL),
c2 AS (SELECT copy_id, title_id, branch_id, row_number() OVER (PARTITION BY title_id ORDER BY copy_id) AS n2
       FROM c WHERE copy_id NOT IN (SELECT copy_id FROM a WHERE copy_id IS NOT NULL))
SELECT reservation_id, title_id, pickup_branch_id, copy_id, branch_id AS from_branch_id, branch_id <> pickup_branch_id AS transfer
FROM a WHERE copy_id IS NOT NULL
UNION ALL SELECT h2.reservation_id, h2.title_id, h2.pickup_branch_id, c2.copy_id, c2.branch_id, c2.branch_id <> h2.pickup_branch_id
FROM h2 LEFT JOIN c2 ON c2.title_id = h2.title_id AND c2.n2 = h2.n2
"""
