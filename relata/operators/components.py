"""Connected components of an undirected graph given as an edge list.

Each round rewires the edges in two steps. First every vertex links its
larger neighbours to the smallest vertex it knows; then it links its smaller
neighbours and itself to the smallest of them. Links never grow in number,
and every component shrinks towards a star around its smallest vertex in a
number of rounds that grows with the logarithm of its longest chain. A round
that changes nothing ends the job, so there is no limit on the size of a
component. Each round is checkpointed to the session's shared checkpoint
folder, which keeps the plan short and lets a lost executor recompute from
the last round instead of the first.

Build edges as stars (every member of a group linked to the group's
smallest id) rather than all pairs: a group of n rows then costs n edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import checkpointed


def star_edges(df: DataFrame, vertex: str, key_cols: list[str]) -> DataFrame:
    """Edges (src, dst) linking each vertex to the smallest vertex sharing its key."""
    present = F.col(vertex).isNotNull()
    for c in key_cols:
        present = present & F.col(c).isNotNull()
    keyed = df.select(vertex, *key_cols).filter(present)
    hubs = keyed.groupBy(*key_cols).agg(F.min(vertex).alias("_hub"))
    return (keyed.join(hubs, key_cols)
                 .select(F.col("_hub").alias("src"), F.col(vertex).alias("dst"))
                 .filter(F.col("src") != F.col("dst")))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest among the vertex and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    ends = both.select(F.col("high").alias("v"), F.col("low").alias("w"))
    lowest = ends.groupBy("v").agg(F.min("w").alias("m")).select("v", F.least("v", "m").alias("m"))
    return ends.filter("w > v").join(lowest, "v").select(F.col("w").alias("high"), F.col("m").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(lowest, "high").filter("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("m").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """A digest of an edge set that does not depend on its order."""
    part = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count("*"), F.bit_xor(part),
                           F.sum(F.shiftright(part, 20)), F.sum(part.bitwiseAND((1 << 40) - 1))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex in ``edges``; component = smallest vertex id.

    ``edges`` has columns src and dst of one orderable type. Edges with a null
    end are left out. A vertex whose only edge leads to itself is a component
    of its own.
    """
    known = checkpointed(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL").distinct())
    links = checkpointed(known.filter("src != dst").select(F.greatest("src", "dst").alias("high"),
                                                           F.least("src", "dst").alias("low")).distinct())
    before = _state(links)
    while before[0]:
        links = checkpointed(_link_smaller(_link_larger(links)))
        after = _state(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("high").alias("vertex"), F.col("low").alias("component"))
    return (members.unionByName(known.select(F.least("src", "dst").alias("vertex")).distinct()
                                .join(members, "vertex", "left_anti")
                                .select("vertex", F.col("vertex").alias("component"))))
