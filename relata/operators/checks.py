"""Checks that apply a data model to tables.

Every check returns a DataFrame and never raises on bad rows. NULL follows
SQL: a rule fails only when it evaluates to FALSE, a key with a NULL part is
not a duplicate, and a reference with a NULL part is not an orphan.

The checks aggregate before they shuffle where they can: reference checks
count each child value once per partition before the anti join, and key
checks count rows per key with a partial (map-side) aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def duplicate_keys(df: DataFrame, cols: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys held by more than one row, with their row counts; keys with a NULL part are skipped."""
    return (df.select(*cols)
              .filter(_all_not_null(cols))
              .groupBy(*cols)
              .agg(F.count(F.lit(1)).alias(count_name))
              .filter(F.col(count_name) > 1))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: column_name, null_count and row_count, from a single pass."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, null_count)",
                           "row_count")


def orphan_rows(child: DataFrame, parent: DataFrame,
                on: Sequence[tuple[str, str]]) -> DataFrame:
    """Child rows whose reference is fully non-NULL and matches no parent row."""
    child_cols = [c for c, _ in on]
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, (_, p) in enumerate(on)])
    cond = [child[c] == keys[f"_p{i}"] for i, (c, _) in enumerate(on)]
    return child.filter(_all_not_null(child_cols)).join(keys, cond, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """Number of child rows whose non-NULL ``column`` is absent from ``parent_column``.

    Child values are counted per value first, so only distinct values and
    their counts cross the shuffle into the anti join.
    """
    values = (child.select(F.col(column).alias("_v"))
                   .filter(F.col("_v").isNotNull())
                   .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(F.col(parent_column).alias("_k"))
    missing = values.join(keys, values["_v"] == keys["_k"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def key_violation_count(df: DataFrame, cols: Sequence[str], allow_null: bool = False) -> DataFrame:
    """Rows whose key is NULL (unless allowed) or held by another row."""
    counted = df.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    any_null = ~_all_not_null(cols)
    bad = (F.col("_n") > 1) & ~any_null
    if not allow_null:
        bad = bad | any_null
    return counted.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0))
                       .cast("bigint").alias("violations"))


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: rule_name, checked (rows seen) and violations (rule FALSE)."""
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("checked")]
    aggs += [F.count_if(~rules[n]).alias(f"_r{i}") for i, n in enumerate(names)]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{n}', `_r{i}`" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {stacked}) as (rule_name, violations)",
                           "checked").select("rule_name", "checked", "violations")


def relationship_cardinality(parent: DataFrame, child: DataFrame,
                             parent_key: str, child_key: str) -> DataFrame:
    """Minimum and maximum children per parent key, and the number of childless parents.

    Parents are the distinct non-NULL values of ``parent_key``; children are
    child rows with an equal ``child_key``. Both sides are aggregated by key
    before the join, so the join sees one row per key on each side.
    """
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    children = (child.select(F.col(child_key).alias("_k")).filter(F.col("_k").isNotNull())
                     .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    per_parent = (parents.join(children, "_k", "left")
                         .select(F.coalesce(F.col("_n"), F.lit(0)).alias("_n")))
    return per_parent.agg(
        F.count(F.lit(1)).alias("parents"),
        F.min("_n").cast("bigint").alias("min_children"),
        F.max("_n").cast("bigint").alias("max_children"),
        F.count_if(F.col("_n") == 0).alias("childless"))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Comma-separated names of the rules that are FALSE for a row, '' when none."""
    return F.concat_ws(",", *[F.when(~rule, F.lit(name)) for name, rule in rules.items()])


def split_valid(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """All input rows plus ``accepted`` and ``failed_rules``.

    Use ``accepted_rows`` / ``rejected_rows`` on the result for the two sides.
    """
    return (df.withColumn("failed_rules", failed_rules(rules))
              .withColumn("accepted", F.col("failed_rules") == F.lit("")))


def accepted_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("accepted")).drop("accepted", "failed_rules")


def rejected_rows(split: DataFrame) -> DataFrame:
    return split.filter(~F.col("accepted")).drop("accepted")


def constraint_report(tables: Mapping[str, DataFrame], model,
                      rules: Sequence[tuple[str, str, DataFrame, Column]] = ()) -> DataFrame:
    """Violations per constraint of a data model, one row per constraint.

    Rows: ``pk`` for each table with a primary key (rows whose key is NULL or
    held by another row), ``unique`` for each unique column (rows whose
    non-NULL value another row holds), ``fk`` for each reference between the
    given tables (child rows with a non-NULL value missing from the parent)
    and ``rule`` for each ``(table, name, frame, predicate)`` in ``rules``
    (rows where the predicate is FALSE). Zero counts are reported too.
    """
    parts: list[DataFrame] = []

    def row(table: str, name: str, kind: str, counted: DataFrame) -> None:
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.lit(name).alias("constraint_name"),
                                    F.lit(kind).alias("kind"), "violations"))

    for name, spec in model.tables.items():
        if name not in tables:
            continue
        if spec.primary_key:
            row(name, "pk", "pk", key_violation_count(tables[name], spec.primary_key))
        for col in spec.unique:
            row(name, col, "unique", key_violation_count(tables[name], [col], allow_null=True))
    for ref in model.references:
        if ref.child in tables and ref.parent in tables:
            row(ref.child, ref.column, "fk",
                orphan_count(tables[ref.child], tables[ref.parent], ref.column, ref.parent_column))
    for table, name, frame, predicate in rules:
        row(table, name, "rule",
            frame.agg(F.count_if(~predicate).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
