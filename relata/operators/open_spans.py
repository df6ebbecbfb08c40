"""Rows of a group that begin while earlier rows of it are still open.

How many are open is a running sum: a row adds one where it starts and takes
one away where it ends. Which of them is the last needs a search, since any
number of closed rows may lie in between. The rows of a group are numbered in
order and their ends are kept in a tree: a node has the ends of up to 64
consecutive rows, or the latest ends of up to 64 nodes below it. A search
looks at one node per level on its way up and again on its way down, so a group
of a billion rows takes ten look-ups, and no task ever holds a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.operators.ordered import position_in_group, running_sum
from relata.session import checkpointed

NODE_BITS = 6


def _last_after(ends: Column, at: Column) -> Column:
    """The largest index of an end later than ``at``, NULL if there is none."""
    return F.array_max(F.transform(ends, lambda end, i: F.when(end > at, i)))


def _nodes(children: DataFrame, bits: int) -> DataFrame:
    """(group, node, ends) from (group, place, end): the ends of up to 2^bits consecutive places."""
    slot = F.struct(F.col("place").bitwiseAND((1 << bits) - 1).alias("slot"), "end")
    return (children.groupBy("group", F.shiftright("place", bits).alias("node"))
            .agg(F.sort_array(F.collect_list(slot))["end"].alias("ends")))


def open_at_start(rows: DataFrame, group: str, start: str, end: str, key: str, node_bits: int = NODE_BITS) -> DataFrame:
    """(group, key, still_open, last_open) of every row that starts while earlier ones of its group are open.

    Rows are ordered by ``start``, then by ``key``, which is unique. An earlier row
    is open if its ``end``, a timestamp, is NULL or later than this row's start.
    ``last_open`` is the key of the last such row. Rows without a group or a
    start are left out.
    """
    rows = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(start).alias("start"),
                       F.col(end).alias("end")).filter("group IS NOT NULL AND start IS NOT NULL")
    # A row that ends before it starts is never open for a later one.
    lasting = F.col("end").isNull() | (F.col("end") > F.col("start"))
    starts = rows.select("group", "key", F.col("start").alias("at"), F.lit(1).alias("kind"), lasting.cast("int").alias("change"))
    ends = rows.filter("end > start").select("group", "key", F.col("end").alias("at"), F.lit(0).alias("kind"),
                                             F.lit(-1).alias("change"))
    counted = running_sum(starts.unionByName(ends), ["group"], ["at", "kind", "key"], "change", "open")
    late = checkpointed(counted.filter("kind = 1 AND open > change")
                        .select("group", "key", (F.col("open") - F.col("change")).alias("still_open")))

    involved = rows.join(late.select("group").distinct(), "group", "left_semi")
    placed = checkpointed(position_in_group(involved, ["group"], ["start", "key"], "place")
                          .withColumn("place", F.col("place") - 1))
    forever = F.lit("9999-12-31").cast(rows.schema["end"].dataType)
    levels = [_nodes(placed.select("group", "place", F.coalesce("end", forever).alias("end")), node_bits)]
    while placed.filter(F.col("place") >= 1 << node_bits * len(levels)).take(1):
        below = levels[-1].select("group", F.col("node").alias("place"), F.array_max("ends").alias("end"))
        levels.append(_nodes(below, node_bits))

    # Up: at each level, the last open one among the neighbours before; the lowest level is the nearest.
    asked = placed.select("group", "key", "start", "place").join(late, ["group", "key"])
    paths = asked.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("level"), F.shiftright("place", node_bits * i).alias("child")) for i in range(len(levels))])).alias("at"))
    tree = reduce(DataFrame.unionByName, [level.withColumn("level", F.lit(i)) for i, level in enumerate(levels)])
    before = F.slice("ends", F.lit(1), F.col("child").bitwiseAND((1 << node_bits) - 1))
    found = (paths.select("group", "key", "start", "still_open", "at.*").withColumn("node", F.shiftright("child", node_bits))
             .join(tree, ["group", "level", "node"]).withColumn("slot", _last_after(before, F.col("start")))
             .filter("slot IS NOT NULL").groupBy("group", "key", "start", "still_open")
             .agg(F.min(F.struct("level", (F.shiftleft("node", node_bits) + F.col("slot")).alias("child"))).alias("at"))
             .select("group", "key", "start", "still_open", "at.*"))
    # Down: the last open one within the node that was found.
    for i in range(len(levels) - 1, 0, -1):
        inside = levels[i - 1].select("group", F.col("node").alias("child"), "ends")
        lower = F.shiftleft("child", node_bits) + _last_after(F.col("ends"), F.col("start"))
        found = found.join(inside, ["group", "child"], "left").select(
            "group", "key", "start", "still_open", F.when(F.col("level") == i, i - 1).otherwise(F.col("level")).alias("level"),
            F.when(F.col("level") == i, lower).otherwise(F.col("child")).alias("child"))
    last = placed.select("group", F.col("place").alias("child"), F.col("key").alias("last_open"))
    return found.join(last, ["group", "child"]).select(F.col("group").alias(group), F.col("key").alias(key), "still_open", "last_open")
