"""Mixing sources to target weights with hash thresholds, in DataFrame operations only.

Every document gets a uniform hash. A source that should give part of its
words takes the documents below a threshold. Thresholds are found without
sorting documents: words are summed by source and leading hash digit, the
digit in which the budget runs out is refined by the next digit, and so on to
the last. A larger budget only raises the threshold, so the documents of a
smaller mix are part of every larger one, but for one document that fills the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 10
DIGITS = 4
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ticket(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A hash of 40 bits; rows equal in id and text share it and are taken or left together."""
    return F.shiftrightunsigned(F.xxhash64(docs[id_col], docs[text_col]), 64 - DIGITS * DIGIT_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Target words per source: shares of all words by weight, none above ``max_repeats`` times its size.

    ``sizes`` has one row per source (source, source_size). Sources in code
    point order, null last, take the weights in turn. A source whose share
    exceeds its limit stops there, and the rest of the words is shared among
    the others by weight. With sources in the order of limit over weight, the
    limited ones come first, so one running sum finds where the limits end.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    zero = F.lit(0.0)
    ranked = (sizes.withColumn("_weight", weight)
              .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
              .withColumn("_level",
                          (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), zero))
                          / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), zero)))
              .withColumn("_free", F.col("_ratio") > F.col("_level")))
    level = F.min(F.when(F.col("_free"), F.struct("_ratio", "_level"))).over(everything)["_level"]
    return ranked.select("source", "source_size",
                         F.when(F.col("_free"), level * F.col("_weight")).otherwise(F.col("_limit")).alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and the tickets that give one more: all below a bound, and one besides."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = (targets.withColumn("copies", copies.cast("long"))
             .withColumn("_left", F.col("target") - F.col("copies") * F.col("source_size"))
             .withColumn("_prefix", F.lit(0).cast("long")))
    for digit in range(1, DIGITS + 1):
        shift = (DIGITS - digit) * DIGIT_BITS
        bound = found.select(F.col("source").alias("_s"), "_prefix", "_left")
        inside = rows.join(bound, F.col("source").eqNullSafe(F.col("_s"))
                           & (F.shiftright("ticket", shift + DIGIT_BITS) == F.col("_prefix")))
        sums = (inside.groupBy("_s", F.shiftright("ticket", shift).alias("_bucket"))
                .agg(F.sum("size").alias("_words"), F.first("_left").alias("_left")))
        running = F.sum("_words").over(Window.partitionBy("_s").orderBy("_bucket"))
        crossed = (sums.withColumn("_sum", running).filter(F.col("_sum") > F.col("_left"))
                   .groupBy("_s").agg(F.min(F.struct("_bucket", "_sum", "_words")).alias("_x")))
        # A source without a crossing takes every document of the prefix: its next digit is past the last.
        found = (found.join(crossed, F.col("source").eqNullSafe(F.col("_s")), "left")
                 .withColumn("_next", F.coalesce("_x._bucket", (F.col("_prefix") + 1) * (1 << DIGIT_BITS)))
                 .withColumn("_left", F.coalesce(F.col("_left") - F.col("_x._sum") + F.col("_x._words"), F.lit(0.0)))
                 .select("source", "source_size", "target", "copies", "_left", F.col("_next").alias("_prefix")))
        found = checkpointed(found)
    # What is left is less than the next ticket's words. The document that fits it best is taken besides.
    spare = rows.join(found.select(F.col("source").alias("_s"), "_left", "_prefix"),
                      F.col("source").eqNullSafe(F.col("_s")) & (F.col("ticket") >= F.col("_prefix")))
    best = spare.groupBy("_s").agg(F.min(F.struct(F.abs(F.col("size") - F.col("_left")).alias("gap"), "ticket"))
                                   .alias("_best"))
    return (found.join(best, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select("source", "source_size", "target", "copies", F.col("_prefix").alias("below"),
                    F.when(F.col("_best.gap") < F.col("_left"), F.col("_best.ticket")).alias("besides")))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns row (a struct of the row's columns), size (words of the text),
    source_size and target (words of its source), and times (0 or more).
    Null and empty texts have no words, a null source is a source of its own,
    and an empty table gives an empty result. Rows equal in id and text are
    taken or left together. A source misses its target by less than one
    document. Reruns give the same mix.
    """
    source = docs.select(F.struct("*").alias("row"), docs[source_col].alias("source"),
                         word_count(docs[text_col]).alias("size"), _ticket(docs, id_col, text_col).alias("ticket"))
    rows = checkpointed(source.select("source", "size", "ticket"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = checkpointed(_thresholds(rows, checkpointed(source_targets(sizes, weights, max_repeats))))
    if plan.count() <= BROADCAST_SOURCES:  # a few MB at most; documents then stay where they are
        plan = F.broadcast(plan)
    more = (F.col("ticket") < F.col("below")) | F.coalesce(F.col("ticket") == F.col("besides"), F.lit(False))
    return (source.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select("row", "size", "source_size", "target", (F.col("copies") + more.cast("long")).alias("times")))


def mixed(docs: DataFrame, max_repeats: float = 3, **options) -> DataFrame:
    """The rows of the mix under the columns of ``docs``; a document taken several times comes as several rows.

    No row comes more than ``max_repeats`` times, rounded up; texts without words would fit any target.
    """
    times = F.least("times", F.ceil(F.lit(max_repeats))).cast("int")
    taken = mix_plan(docs, max_repeats=max_repeats, **options).filter("times > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
