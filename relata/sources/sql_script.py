"""A database as an SQL script: its tables with their keys and references, and the rows that satisfy them.

The script is a folder of text files. Read in the order of their names
(``cat <folder>/*/part-*``) they run in an empty database. Parents are filled
before their children, so every reference finds its row when it is checked.
Spark writes the statements of a table in parallel, one file per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.operators.hierarchy import depths_and_roots
from relata.session import checkpointed
from relata.sources.schemas import DataModel, Reference
from relata.sources.tables import run_concurrently

STATEMENT_ROWS = 500
_NAMES = {T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.StringType: "VARCHAR", T.BooleanType: "BOOLEAN",
          T.DateType: "DATE", T.TimestampNTZType: "TIMESTAMP"}


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def sql_type(kind: T.DataType) -> str:
    """The SQL name of a column type."""
    if isinstance(kind, T.DecimalType):
        return f"DECIMAL({kind.precision}, {kind.scale})"
    if isinstance(kind, T.ArrayType):
        return f"{sql_type(kind.elementType)} ARRAY"
    if isinstance(kind, T.StructType):
        return f"ROW({', '.join(f'{_quoted(f.name)} {sql_type(f.dataType)}' for f in kind)})"
    if type(kind) not in _NAMES:
        raise TypeError(f"no SQL type for {kind.simpleString()}")
    return _NAMES[type(kind)]


def literal(value: Column, kind: T.DataType) -> Column:
    """``value`` written as an SQL literal."""
    if isinstance(kind, T.StringType):
        text = F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(kind, (T.DateType, T.TimestampNTZType)):
        text = F.concat(F.lit(f"{sql_type(kind)} '"), value.cast("string"), F.lit("'"))
    elif isinstance(kind, T.ArrayType):
        text = F.concat(F.lit("ARRAY["), F.array_join(F.transform(value, lambda x: literal(x, kind.elementType)), ", "), F.lit("]"))
    elif isinstance(kind, T.StructType):
        fields = F.concat_ws(", ", *(literal(value[f.name], f.dataType) for f in kind))
        text = F.when(value.isNotNull(), F.concat(F.lit("ROW("), fields, F.lit(")")))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def parents_first(model: DataModel) -> list[str]:
    """The model's tables, each after those it refers to."""
    parents = {name: [r.parent for r in model.references if r.child == name != r.parent] for name in model.tables}
    return list(TopologicalSorter(parents).static_order())


def _referring(rows: DataFrame, reference: Reference, parent: DataFrame) -> DataFrame:
    """The rows whose reference is NULL or finds its row."""
    known = parent.select(F.col(reference.parent_column).alias("_known")).distinct()
    return (rows.join(known, F.col(reference.column) == F.col("_known"), "left")
            .filter(F.col(reference.column).isNull() | F.col("_known").isNotNull()).drop("_known"))


def consistent_rows(tables: Mapping[str, DataFrame], model: DataModel) -> dict[str, DataFrame]:
    """The largest set of distinct rows in which every reference that isn't NULL finds its row, by table.

    A row that refers to a rejected one is rejected too, however long the chain is.
    """
    found: dict[str, DataFrame] = {}
    for name in parents_first(model):
        references = [r for r in model.references if r.child == name]
        upwards = [r for r in references if r.parent == name]
        rows = reduce(lambda rest, r: _referring(rest, r, found[r.parent]),
                      [r for r in references if r.parent != name], tables[name].distinct())
        rows = checkpointed(rows)
        while upwards:  # one more generation below a missing row goes each time
            rest = checkpointed(reduce(lambda kept, r: _referring(kept, r, rows), upwards, rows))
            if rest.count() == rows.count():
                break
            rows = rest
        found[name] = rows
    return found


def table_statement(name: str, model: DataModel) -> str:
    """CREATE TABLE with the primary key and the foreign keys of one table."""
    spec = model.tables[name]
    lines = [f"{_quoted(f.name)} {sql_type(f.dataType)}" for f in spec.schema]
    if spec.primary_key:
        lines.append(f"PRIMARY KEY ({', '.join(map(_quoted, spec.primary_key))})")
    lines += [f"FOREIGN KEY ({_quoted(r.column)}) REFERENCES {_quoted(r.parent)} ({_quoted(r.parent_column)})"
              for r in model.references if r.child == name]
    return f"CREATE TABLE {_quoted(name)} (\n  " + ",\n  ".join(lines) + "\n);"


def _inserts(batches: Iterator[pa.RecordBatch], table: str, most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_pylist()
        made = [f"INSERT INTO {table} VALUES\n" + ",\n".join(rows[i:i + most]) + ";" for i in range(0, len(rows), most)]
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], ["value"])


def write_script(tables: Mapping[str, DataFrame], model: DataModel, path: str) -> None:
    """Write the statements that create the model's tables and fill them with ``tables``, whose references must hold.

    Rows of a table that refers to itself come one to a statement, parents first. Raises CycleError where such
    references lead back to their row, since no order of statements can fill the table then.
    """
    order = parents_first(model)
    spark = tables[order[0]].sparkSession
    created = spark.createDataFrame([("\n\n".join(table_statement(name, model) for name in order),)], "value string")
    created.coalesce(1).write.text(f"{path}/00-tables")

    def fill(place: int, name: str) -> None:
        rows, most = tables[name], STATEMENT_ROWS
        values = F.concat(F.lit("("), F.concat_ws(", ", *(literal(F.col(f.name), f.dataType) for f in model.tables[name].schema)),
                          F.lit(")")).alias("value")
        upwards = [r for r in model.references if r.child == r.parent == name]
        for r in upwards:
            depths = depths_and_roots(rows, r.parent_column, r.column).select(F.col("node").alias("_node"), "depth")
            rows, most = rows.join(depths, F.col(r.parent_column) == F.col("_node")).orderBy("depth"), 1
        rows.select(values).mapInArrow(partial(_inserts, table=_quoted(name), most=most), "value string").write.text(
            f"{path}/{place:02}-{name}")

    run_concurrently({name: partial(fill, place, name) for place, name in enumerate(order, 1)})
