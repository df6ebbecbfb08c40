"""Per-group ordered computations that stay balanced when one group is huge.

A window partitioned by a group key sends the whole group to one task. When
one key holds a large share of the rows (a single institutional account, a
best-selling title) that task becomes the job. The functions here split each
group into *buckets* of consecutive rows and compute:

1. the result inside each (group, bucket) with an ordinary window, and
2. a small per-(group, bucket) summary (row count, sum, first or last row),
   combined across the buckets of a group with a window over the summaries
   only,

then join the summary back. The buckets are the partitions of a range
partitioning on (group, order): Spark samples the keys and cuts them into
ranges of about equal size, so a group of any size -- even one whose rows
share a timestamp -- is spread over many buckets, and a bucket never holds
more than about ``1 / partitions`` of the rows. Range bounds come from a
sample, so the bucketed rows are checkpointed once and both steps read the
same buckets.

Most groups lie within one bucket and need step 1 only. A bucket's edge cuts
at most one group, so the summaries number fewer than the buckets, and that
bound lets them be broadcast: the rows themselves are not shuffled again.

A frame that ``range_buckets`` returned, or some of its rows, can be passed
to several of these functions in turn: they use its buckets and keep them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relata.session import checkpointed


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _match(rows: DataFrame, few: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join a table of at most a few rows per bucket; NULL is a group like any other."""
    other = F.broadcast(few.withColumnsRenamed({k: f"_key_{k}" for k in keys}))
    match = reduce(and_, (rows[k].eqNullSafe(other[f"_key_{k}"]) for k in keys))
    return rows.join(other, match, how).drop(*[f"_key_{k}" for k in keys])


def _cut_groups(b: DataFrame, group: Sequence[str]) -> DataFrame:
    """The rows of groups that lie in several buckets: such a group is the first or last of each of them."""
    key = F.struct(*_cols(group))
    ends = b.groupBy("_b").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    cut = (ends.select("_b", F.explode(F.array("_lo", "_hi")).alias("_g")).distinct()
           .groupBy("_g").count().filter("count > 1").select("_g.*"))
    return _match(b, cut, group, "left_semi")


def _with_bucket(rows: DataFrame, buckets: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``value`` of the row's group and bucket, NULL where ``buckets`` has none."""
    return _match(rows, buckets.filter(F.col(value).isNotNull()), [*group, "_b"], "left")


def _bucketed(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    return df if "_b" in df.columns else range_buckets(df, group, order, partitions)


def _without(out: DataFrame, df: DataFrame, *helpers: str) -> DataFrame:
    """``out`` without helper columns, and without buckets that ``df`` did not come with."""
    return out.drop(*helpers, *([] if "_b" in df.columns else ["_b"]))


def range_buckets(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``_b``: the index of its range of (group, order), non-decreasing in order.

    There are as many ranges as shuffle partitions, and at least one for each core.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *_cols(group), *_cols(order))
    return checkpointed(ranged.withColumn("_b", F.spark_partition_id()))


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``group`` (``order`` a total order)."""
    b = _bucketed(df, group, order, partitions)
    inner = Window.partitionBy(*group, "_b").orderBy(*_cols(order))
    ranked = b.withColumn("_r", F.row_number().over(inner))
    sizes = _cut_groups(b, group).groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_b", F.sum("_c").over(before).alias("_off"))
    joined = _with_bucket(ranked, offsets, group, "_off")
    position = F.coalesce("_off", F.lit(0)) + F.col("_r")
    return _without(joined.withColumn(name, position.cast("int")), df, "_r", "_off")


def running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over this row and all earlier rows of its group."""
    b = _bucketed(df, group, order, partitions)
    inner = Window.partitionBy(*group, "_b").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    partial = b.withColumn("_s", F.sum(value).over(inner))
    totals = _cut_groups(b, group).groupBy(*group, "_b").agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_b", F.sum("_t").over(before).alias("_off"))
    joined = _with_bucket(partial, offsets, group, "_off")
    total = F.when(F.col("_off").isNull(), F.col("_s")).otherwise(F.col("_off") + F.col("_s"))
    return _without(joined.withColumn(name, total), df, "_s", "_off")


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row of the group in ``order`` (NULL for the first).

    Within a bucket this is ``lag``; the first row of a bucket takes the
    value of the last row of the nearest earlier bucket of its group.
    """
    b = _bucketed(df, group, order, partitions)
    inner = Window.partitionBy(*group, "_b").orderBy(*_cols(order))
    lagged = b.withColumn("_p", F.lag(value).over(inner)).withColumn(
        "_first", F.row_number().over(inner) == 1)
    last = _cut_groups(b, group).groupBy(*group, "_b").agg(
        F.max(F.struct(*_cols(order), F.col(value).alias("_v"))).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_b")
    carried = last.select(*group, "_b", F.lag(F.col("_last._v")).over(across).alias("_carry"))
    joined = _with_bucket(lagged, carried, group, "_carry")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_p"))
    return _without(joined.withColumn(name, prev), df, "_p", "_first", "_carry")


def next_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the group in ``order`` (NULL for the last)."""
    b = _bucketed(df, group, order, partitions)
    inner = Window.partitionBy(*group, "_b").orderBy(*_cols(order))
    led = b.withColumn("_n", F.lead(value).over(inner)).withColumn(
        "_last", F.lead(F.lit(1)).over(inner).isNull())
    first = _cut_groups(b, group).groupBy(*group, "_b").agg(
        F.min(F.struct(*_cols(order), F.col(value).alias("_v"))).alias("_first"))
    across = Window.partitionBy(*group).orderBy("_b")
    carried = first.select(*group, "_b", F.lead(F.col("_first._v")).over(across).alias("_carry"))
    joined = _with_bucket(led, carried, group, "_carry")
    nxt = F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_n"))
    return _without(joined.withColumn(name, nxt), df, "_n", "_last", "_carry")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``name``.

    ``order`` must be a total order within the group. Spark plans a
    ``row_number() <= k`` filter as a partial limit on every partition
    before the shuffle (``WindowGroupLimit``), so each group reaches its
    final task as at most ``k`` rows per input partition, however large the
    group is.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def dense_rank_top(df: DataFrame, group: Sequence[str], value: str, n: int,
                   name: str = "rank") -> DataFrame:
    """Rows whose ``value`` is among the ``n`` largest distinct values of their group.

    ``name`` is the dense rank of the value (largest = 1). Ranks are computed
    over the distinct (group, value) pairs, so a group with many rows but few
    distinct values stays small.
    """
    values = df.select(*group, value).distinct()
    ranked = values.withColumn(name, F.dense_rank().over(
        Window.partitionBy(*group).orderBy(F.col(value).desc()))).filter(F.col(name) <= n)
    return df.join(ranked, [*group, value]).withColumn(name, F.col(name).cast("int"))


def as_of(rows: DataFrame, history: DataFrame, group: Sequence[str], at: str, valid_from: str, version: str,
          values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` that hold for their group at the time ``at``; NULL where none does yet.

    ``history`` has ``group``, the time from which a row holds and a
    ``version`` that orders rows of equal time, the largest winning. Both
    tables are laid out together in time order. Within a bucket the last
    history row before each row counts, and buckets without one take it from
    the nearest earlier bucket.
    """
    told = history.select(*group, F.col(valid_from).alias("_at"), F.lit(False).alias("_row"),
                          F.col(version).cast("bigint").alias("_version"), F.struct(*values).alias("_held"))
    both = rows.withColumns({"_at": F.col(at), "_row": F.lit(True)}).unionByName(told, allowMissingColumns=True)
    order = ["_at", "_row", "_version"]
    b = range_buckets(both, group, order)
    inner = Window.partitionBy(*group, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = b.withColumn("_within", F.last("_held", ignorenulls=True).over(inner)).filter("_row")
    last = _cut_groups(b, group).groupBy(*group, "_b").agg(
        F.max(F.when(~F.col("_row"), F.struct("_at", "_version", "_held"))).alias("_last"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*group, "_b", F.last("_last", ignorenulls=True).over(before)["_held"].alias("_carried"))
    held = F.coalesce("_within", "_carried")
    return _with_bucket(within, carried, group, "_carried").select(*rows.columns, *(held[v].alias(v) for v in values))
