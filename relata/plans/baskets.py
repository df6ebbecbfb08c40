"""Parts that are ordered together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.session import checkpointed, dealt
from relata.sources.tables import load

MOST_PARTS = 1000


def _pairs(held: DataFrame, within: list[str]) -> DataFrame:
    """(within, part_a, part_b) of all parts that share the columns ``within``."""
    return (held.withColumnRenamed("part", "part_a").join(held.withColumnRenamed("part", "part_b"), within)
            .filter("part_a < part_b"))


def _in_large_orders(large: DataFrame, others: DataFrame) -> DataFrame:
    """(part_a, part_b, orders) over large orders, for pairs among ``others`` and pairs that two large orders hold.

    Any other pair is in one order only, so the pairs within a single large order are never formed.
    """
    marks = checkpointed(large.groupBy("part").agg(F.array_sort(F.collect_set("basket")).alias("baskets")))
    later = F.transform("baskets", lambda first, i: F.transform(
        F.slice("baskets", i + 2, F.size("baskets")), lambda second: F.struct(first.alias("first"), second.alias("second"))))
    twice = marks.select("part", F.explode(F.flatten(later)).alias("both")).select("part", "both.*")
    asked = _pairs(twice, ["first", "second"]).select("part_a", "part_b").unionByName(others.select("part_a", "part_b")).distinct()
    a, b = (marks.select(F.col("part").alias(f"part_{x}"), F.col("baskets").alias(f"baskets_{x}")) for x in "ab")
    return (asked.join(a, "part_a").join(b, "part_b")
            .select("part_a", "part_b", F.size(F.array_intersect("baskets_a", "baskets_b")).cast("long").alias("orders")))


def together(lines: DataFrame, basket: str, part: str, most_parts: int = MOST_PARTS) -> DataFrame:
    """(part_a, part_b, orders, lift) of pairs that at least two baskets hold and whose lift exceeds 1.

    ``lift`` is how many times more often the two meet than if baskets held them independently. Rows
    without a basket or a part don't count. Baskets with more than ``most_parts`` parts, of which there are few,
    are counted from the parts' side, so that one huge order doesn't yield a pair for any two of its parts.
    """
    held = checkpointed(lines.select(F.col(basket).alias("basket"), F.col(part).alias("part")).dropna().distinct())
    sizes = held.groupBy("basket").count()
    large = checkpointed(sizes.filter(F.col("count") > most_parts).select("basket"))
    made = sizes.filter(F.col("count") <= most_parts).agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] or 0
    usual = dealt(held.join(large, "basket", "left_anti"), made, "basket")
    pairs = _pairs(usual, ["basket"]).groupBy("part_a", "part_b").agg(F.count("*").alias("orders"))
    if not large.isEmpty():
        pairs = checkpointed(pairs)
        pairs = (pairs.unionByName(_in_large_orders(held.join(large, "basket", "left_semi"), pairs))
                 .groupBy("part_a", "part_b").agg(F.sum("orders").alias("orders")))
    single = held.groupBy("part").agg(F.count("*").alias("n"))
    a, b = (single.select(F.col("part").alias(f"part_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    baskets = held.select(F.countDistinct("basket").alias("baskets"))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("orders", "baskets", "n_a", "n_b")}
    return (pairs.filter("orders >= 2").join(a, "part_a").join(b, "part_b").join(F.broadcast(baskets))
            .filter(whole["orders"] * whole["baskets"] > whole["n_a"] * whole["n_b"])
            .select("part_a", "part_b", "orders",
                    (F.col("orders").cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def parts_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parts for cross-selling: the orders that hold both, and by how much that exceeds chance."""
    return together(load(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey")


PARTS_ORDERED_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL),
n AS (SELECT p, COUNT(*) AS n FROM h GROUP BY 1),
t AS (SELECT a.p AS part_a, b.p AS part_b, COUNT(*) AS orders FROM h a JOIN h b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT part_a, part_b, orders, orders::DOUBLE * (SELECT COUNT(DISTINCT o) FROM h) / (x.n * y.n) AS lift
FROM t JOIN n x ON x.p = part_a JOIN n y ON y.p = part_b
WHERE orders >= 2 AND orders * (SELECT COUNT(DISTINCT o) FROM h) > x.n * y.n
"""
