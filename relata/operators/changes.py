"""Table changes: insert, update, upsert and cascading delete.

Parquet tables cannot be changed in place, so every function here returns the
new contents of a table as a lazy DataFrame and leaves its inputs unchanged;
callers write the result to a new path with ``sources.tables.save``.

NULL follows SQL: an update or delete touches only rows where its predicate
is TRUE, and a NULL reference deletes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.sources.schemas import DataModel


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def insert_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows plus the batch rows whose key is new.

    A batch row is added when its key is not NULL, absent from the target and
    held by exactly one batch row; every row of a key repeated in the batch is
    skipped, since picking one would be arbitrary. Inserting the same batch
    again adds nothing, so the operation is idempotent.

    The batch is grouped by key once (count and one sample row per key, both
    partially aggregated before the shuffle) and then anti-joined to the
    target's keys.
    """
    cols = batch.columns
    once = (batch.filter(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.any_value(F.struct(*[F.col(c) for c in cols])).alias("_row"))
                 .filter(F.col("_n") == 1)
                 .select("_row.*"))
    target_keys = target.select(F.col(key).alias("_k"))
    added = once.join(target_keys, once[key] == target_keys["_k"], "left_anti")
    return target.unionByName(added.select(*target.columns))


def update_rows(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``assignments`` to rows where ``where`` is TRUE, all at once.

    Every assignment reads the old row (as SQL UPDATE does), and the column
    keeps its type. Rows where ``where`` is FALSE or NULL are unchanged.
    """
    hit = _true(where)
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = set(assignments) - set(types)
    if unknown:
        raise ValueError(f"unknown columns in assignments: {sorted(unknown)}")
    out = []
    for name in df.columns:
        if name in assignments:
            new = assignments[name].cast(types[name])
            out.append(F.when(hit, new).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def upsert_latest(target: DataFrame, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key from target and batch together, the latest ``order_col`` winning.

    Identical repeats count once. When two different rows share the latest
    ``order_col`` the larger row (compared column by column) wins, so the
    result does not depend on the order rows arrive in. Applying a batch twice
    gives the same table.

    One grouped ``max`` over a struct: it is partially aggregated on each
    partition, so a key repeated many times costs one row per partition in
    the shuffle.
    """
    cols = target.columns
    rest = [c for c in cols if c not in (key, order_col)]
    both = target.unionByName(batch.select(*cols))
    winner = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in rest])).alias("_w")
    picked = both.filter(F.col(key).isNotNull()).groupBy(key).agg(winner)
    return picked.select(*[F.col(key) if c == key else
                           (F.col("_w._o").alias(c) if c == order_col else F.col(f"_w.{c}"))
                           for c in cols])


def cascade_order(model: DataModel, tables: Sequence[str], root: str) -> list[str]:
    """Tables reachable from ``root`` through references, parents before children.

    Only references between the given tables are followed. A cycle among the
    reachable tables (including a table referring to itself) is rejected.
    """
    present = set(tables)
    edges = {t: sorted({r.child for r in model.references
                        if r.parent == t and r.child in present}) for t in present}
    reach, stack = set(), [root]
    while stack:
        t = stack.pop()
        if t in reach:
            continue
        reach.add(t)
        stack.extend(edges[t])
    indegree = {t: 0 for t in reach}
    for t in reach:
        for c in edges[t]:
            if c in reach:
                indegree[c] += 1
    order, ready = [], sorted(t for t in reach if indegree[t] == 0)
    while ready:
        t = ready.pop(0)
        order.append(t)
        for c in edges[t]:
            indegree[c] -= 1
            if indegree[c] == 0:
                ready.append(c)
    if len(order) != len(reach):
        raise ValueError(f"references among {sorted(reach)} form a cycle")
    return order


def delete_cascade(tables: Mapping[str, DataFrame], model: DataModel, root: str,
                   where: Column, materialize=None) -> dict[str, DataFrame]:
    """Delete rows of ``root`` where ``where`` is TRUE, and every row that refers to a deleted row.

    Returns the remaining rows of every table reachable from ``root``. Rows
    already orphaned, or with NULL references, stay. Tables are visited
    parents first; each child is anti-joined once per reference to the
    distinct keys deleted from its parent.

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to each
    set of deleted keys that more than one child reads, so that it is
    computed once.
    """
    order = cascade_order(model, list(tables), root)
    refs = [r for r in model.references if r.child in order and r.parent in order]
    hit = _true(where)
    deleted = {root: tables[root].filter(hit)}
    remaining = {root: tables[root].filter(~hit)}
    deleted_keys: dict[tuple[str, str], DataFrame] = {}

    def keys_of(parent: str, column: str) -> DataFrame:
        if (parent, column) not in deleted_keys:
            keys = deleted[parent].select(F.col(column).alias("_k")).filter(
                F.col("_k").isNotNull()).distinct()
            readers = sum(1 for r in refs if r.parent == parent and r.parent_column == column)
            if materialize is not None and readers > 1:
                keys = materialize(keys)
            deleted_keys[(parent, column)] = keys
        return deleted_keys[(parent, column)]

    for table in order[1:]:
        df = tables[table]
        keep = df
        hits = []
        for r in (r for r in refs if r.child == table):
            keys = keys_of(r.parent, r.parent_column)
            keep = keep.join(keys, keep[r.column] == keys["_k"], "left_anti")
            hits.append(df.join(keys, df[r.column] == keys["_k"], "left_semi"))
        remaining[table] = keep
        if any(r.parent == table for r in refs):
            gone = hits[0]
            for h in hits[1:]:
                gone = gone.unionByName(h)
            deleted[table] = gone
    return remaining
