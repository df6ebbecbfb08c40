"""Declared-schema changes and the rewrite of existing snapshots to match.

A schema change is a list of steps -- add a column with a default, rename a
column, or retype a column. ``evolve_schema`` checks the steps against a
declared schema and returns the new one; ``rewrite`` applies the same steps
to a DataFrame in a single projection. Retyping only allows casts that keep
every value (widening integers, decimals with room, dates to timestamps) or
to string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.sources.tables import _readable_as


@dataclass(frozen=True)
class AddColumn:
    name: str
    data_type: T.DataType
    default: object = None


@dataclass(frozen=True)
class RenameColumn:
    old: str
    new: str


@dataclass(frozen=True)
class RetypeColumn:
    name: str
    data_type: T.DataType


def describe(step) -> tuple[str, str, str]:
    """(operation, column_name, data_type) for reports."""
    if isinstance(step, AddColumn):
        return "add", step.name, step.data_type.simpleString()
    if isinstance(step, RenameColumn):
        return "rename", f"{step.old}->{step.new}", ""
    return "retype", step.name, step.data_type.simpleString()


def evolve_schema(schema: T.StructType, steps) -> T.StructType:
    fields = list(schema.fields)
    for step in steps:
        names = [f.name for f in fields]
        if isinstance(step, AddColumn):
            if step.name in names:
                raise ValueError(f"column {step.name} already exists")
            fields.append(T.StructField(step.name, step.data_type, True))
        elif isinstance(step, RenameColumn):
            if step.old not in names or step.new in names:
                raise ValueError(f"cannot rename {step.old} to {step.new}")
            i = names.index(step.old)
            fields[i] = T.StructField(step.new, fields[i].dataType, fields[i].nullable)
        elif isinstance(step, RetypeColumn):
            if step.name not in names:
                raise ValueError(f"no column {step.name}")
            i = names.index(step.name)
            old = fields[i].dataType
            if not (_readable_as(old, step.data_type) or isinstance(step.data_type, T.StringType)):
                raise ValueError(f"{step.name}: {old.simpleString()} cannot become "
                                 f"{step.data_type.simpleString()} without changing values")
            fields[i] = T.StructField(step.name, step.data_type, fields[i].nullable)
        else:
            raise TypeError(f"unknown schema step {step!r}")
    return T.StructType(fields)


def rewrite(df: DataFrame, steps) -> DataFrame:
    """Apply the schema steps to ``df`` in one ``select``."""
    cols = {c: F.col(c) for c in df.columns}
    order = list(df.columns)
    for step in steps:
        if isinstance(step, AddColumn):
            cols[step.name] = F.lit(step.default).cast(step.data_type)
            order.append(step.name)
        elif isinstance(step, RenameColumn):
            cols[step.new] = cols.pop(step.old)
            order[order.index(step.old)] = step.new
        elif isinstance(step, RetypeColumn):
            cols[step.name] = cols[step.name].cast(step.data_type)
    return df.select(*[cols[c].alias(c) for c in order])
