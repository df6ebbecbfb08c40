"""Trees stored as parent references (``id``, ``parent_id``).

``ancestors`` returns the closure: one row per (node, ancestor) with the
distance between them, the node itself at distance 0. Each step joins the
known closure behind a jump twice as long as the last one, so a tree of any
depth takes a number of joins that grows with the logarithm of the depth.
Facts are aggregated per node before they meet the closure, so the closure
joins one row per node, not one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import checkpointed


class CycleError(ValueError):
    """A node is its own ancestor."""


def ancestors(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(node, ancestor, distance) for every node and each of its ancestors, itself included.

    A parent that is not a node itself counts as an ancestor without parent.
    Raises CycleError when the references form a cycle.
    """
    edges = checkpointed(nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("to"))
                         .filter("node IS NOT NULL").distinct())
    jumps = edges.filter("to IS NOT NULL")
    every = edges.select("node").unionByName(jumps.select(F.col("to").alias("node"))).distinct()
    known = every.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("distance"))
    length, most = 1, every.count()
    while not jumps.isEmpty():
        if length > most:
            raise CycleError(f"{parent_col} leads from a node back to itself")
        behind = known.withColumnRenamed("node", "to")
        further = jumps.join(behind, "to").select("node", "ancestor", (F.col("distance") + length).alias("distance"))
        known = checkpointed(known.unionByName(further).distinct())
        onward = jumps.select(F.col("node").alias("to"), F.col("to").alias("end"))
        jumps = checkpointed(jumps.join(onward, "to").select("node", F.col("end").alias("to")).distinct())
        length *= 2
    return known.join(edges.select("node").distinct(), "node", "left_semi")


def depths_and_roots(nodes: DataFrame, id_col: str, parent_col: str,
                     closure: DataFrame | None = None) -> DataFrame:
    """Per node: ``depth`` (0 for a node without parent) and ``root`` (its top ancestor).

    A node whose chain ends at a missing parent has no root; its depth and
    root are NULL.
    """
    closure = closure if closure is not None else ancestors(nodes, id_col, parent_col)
    tops = nodes.filter(F.col(parent_col).isNull()).select(F.col(id_col).alias("_top"))
    rooted = closure.join(tops, closure["ancestor"] == tops["_top"])
    found = rooted.groupBy("node").agg(F.max("distance").alias("depth"),
                                       F.max_by("ancestor", "distance").alias("root"))
    every = nodes.select(F.col(id_col).alias("node")).filter(F.col("node").isNotNull()).distinct()
    return every.join(found, "node", "left")


def roll_up(closure: DataFrame, facts: DataFrame, node_col: str, measures: list[str]) -> DataFrame:
    """Sum per-node ``measures`` over each node's subtree.

    ``facts`` holds one row per node (aggregate first); the result has one
    row per ancestor with the summed measures.
    """
    joined = closure.join(facts, closure["node"] == facts[node_col])
    return joined.groupBy("ancestor").agg(*[F.sum(m).alias(m) for m in measures])
