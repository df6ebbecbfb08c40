"""Column profiles and key discovery over whole tables.

``profile`` reads a table once and returns, per column, the row count, the
exact NULL count and an HLL sketch estimate of distinct non-NULL values.
Key discovery uses the estimate only to rule columns out (a column whose
estimate is far below the row count cannot be unique) and then confirms each
remaining column exactly with a partially aggregated count per value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions.sketches import DEFAULT_LG_K, distinct_estimate
from relata.sources.tables import run_concurrently

_NESTED = (T.StructType, T.ArrayType, T.MapType)


def profile(df: DataFrame, table: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row per top-level column: table_name, column_name, rows, nulls, distinct_estimate."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(distinct_estimate(F.col(c), lg_k).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `_n{i}`, `_d{i}`" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(cols)}, {stacked}) AS (column_name, nulls, _d)", "_rows AS rows") \
        .select("table_name", "column_name", "rows", "nulls",
                F.col("_d").cast("double").alias("distinct_estimate"))


def flat_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, _NESTED)]


def _stacked_profile(df: DataFrame, table: str, cols: Sequence[str], lg_k: int) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 distinct_estimate(F.col(c), lg_k).alias(f"_d{i}")]
    stacked = ", ".join(f"'{c}', `_n{i}`, `_d{i}`" for i, c in enumerate(cols))
    return df.agg(*aggs).selectExpr(
        f"'{table}' AS table_name", f"stack({len(cols)}, {stacked}) AS (column_name, nulls, est)",
        "_rows AS rows")


def unique_columns(frames: Mapping[str, tuple[DataFrame, Sequence[str]]],
                   lg_k: int = DEFAULT_LG_K) -> dict[tuple[str, str], int]:
    """Columns with no NULL and no value held by two rows, mapped to their distinct count.

    ``frames`` maps a table name to (frame, columns to test). One Spark job
    counts rows, NULLs and estimated distinct values of every column of
    every table. Only the columns with no NULL and an estimate of at least
    half the row count are then confirmed exactly. Each confirmation groups one
    column by its own values (partially aggregated before the shuffle, so
    text compares exactly and nothing is cast); they run as concurrent jobs.
    """
    parts = [_stacked_profile(df, t, cols, lg_k) for t, (df, cols) in frames.items() if cols]
    if not parts:
        return {}
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    plausible = [(r["table_name"], r["column_name"], r["rows"]) for r in stats.collect()
                 if r["rows"] > 0 and r["nulls"] == 0 and r["est"] >= 0.5 * r["rows"]]
    if not plausible:
        return {}

    def exact(t: str, c: str):
        def task():
            r = (frames[t][0].select(c).groupBy(c).agg(F.count(F.lit(1)).alias("_k"))
                 .agg(F.max("_k").alias("_max"), F.count(F.lit(1)).alias("_distinct")).first())
            return r["_max"], r["_distinct"]
        return task

    checked = run_concurrently({(t, c): exact(t, c) for t, c, _ in plausible})
    return {(t, c): checked[(t, c)][1] for t, c, n in plausible
            if checked[(t, c)][0] == 1 and checked[(t, c)][1] == n}


def reference_coverage(children: Mapping[tuple[str, str], DataFrame],
                       parents: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """For every (child column, parent column) pair of different columns: child_values and matched.

    ``children`` maps (table, column) to a one-column frame of values,
    ``parents`` likewise for unique columns. All distinct child values and
    all parent values are brought together in a single join on the value, so
    the number of shuffles does not grow with the number of column pairs.
    """
    def tagged(frames, side):
        parts = [df.select(F.col(df.columns[0]).cast("bigint").alias("value"),
                           F.lit(t).alias(f"{side}_table"), F.lit(c).alias(f"{side}_column"))
                 for (t, c), df in frames.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    child_values = tagged(children, "child").filter(F.col("value").isNotNull()).distinct()
    parent_values = tagged(parents, "parent")
    totals = child_values.groupBy("child_table", "child_column").agg(F.count(F.lit(1)).alias("child_values"))
    matched = (child_values.join(parent_values, "value")
               .filter((F.col("child_table") != F.col("parent_table"))
                       | (F.col("child_column") != F.col("parent_column")))
               .groupBy("child_table", "child_column", "parent_table", "parent_column")
               .agg(F.count(F.lit(1)).alias("matched")))
    return matched.join(totals, ["child_table", "child_column"])
