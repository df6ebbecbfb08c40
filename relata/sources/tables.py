"""Reading tables under a declared schema and writing table snapshots.

Tables are Parquet folders or files named ``<dir>/<table>.parquet``. Reads
stay lazy so that Catalyst can prune columns and push filters into the scan;
casts are applied in one ``select`` so the plan keeps a single projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds one of an unreadable type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table as stored."""
    return spark.read.parquet(table_path(data_dir, table))


def load_all(spark: SparkSession, data_dir: str, tables) -> dict[str, DataFrame]:
    return {t: load(spark, data_dir, t) for t in tables}


# Type changes a declared schema may apply without changing any value.
_WIDENING = {
    (T.ByteType, T.ShortType), (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType), (T.IntegerType, T.DoubleType), (T.DateType, T.TimestampNTZType),
}


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if (type(actual), type(declared)) in _WIDENING:
        return True
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (declared.precision - declared.scale >= actual.precision - actual.scale
                and declared.scale >= actual.scale)
    if isinstance(actual, T.StructType) and isinstance(declared, T.StructType):
        names = {f.name: f.dataType for f in actual.fields}
        return all(f.name in names and _readable_as(names[f.name], f.dataType)
                   for f in declared.fields)
    if isinstance(actual, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(actual.elementType, declared.elementType)
    return False


def enforce_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in declared order, widening types where lossless.

    Raises SchemaMismatch naming the table and column when a declared column
    is missing or stored with a type that cannot be read as declared.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}.{field.name}: declared column is missing")
        stored = actual[field.name]
        if not _readable_as(stored, field.dataType):
            raise SchemaMismatch(
                f"{table}.{field.name}: stored as {stored.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        col = F.col(field.name)
        cols.append(col if stored == field.dataType
                    else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def cast_to_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Cast every declared column to its declared type.

    Doubles cast to decimals round half away from zero; timestamps cast to
    dates drop the time of day. A declared column that is missing raises
    SchemaMismatch.
    """
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{table}.{field.name}: declared column is missing")
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, data_dir: str, table: str,
                  declared: T.StructType) -> DataFrame:
    return enforce_schema(load(spark, data_dir, table), declared, table)


def read_typed(spark: SparkSession, data_dir: str, table: str,
               declared: T.StructType) -> DataFrame:
    return cast_to_schema(load(spark, data_dir, table), declared, table)


def save(df: DataFrame, path: str, partition_by: list[str] | None = None,
         mode: str = "errorifexists") -> str:
    """Write a snapshot to ``path``; by default an existing path is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def run_concurrently(tasks: Mapping[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several threads and return their results by name.

    Spark schedules jobs submitted from different threads side by side, so
    writes of unrelated tables share the executors instead of waiting for
    each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def save_snapshots(spark: SparkSession, tables: dict[str, DataFrame], base_path: str) -> DataFrame:
    """Write each table to ``base_path/<name>``, read it back and compare row counts.

    Returns one row per table: table_name and rows. Raises when the rows read
    back differ in number from the rows read. Tables are written concurrently.
    """
    def snapshot(name: str, df: DataFrame):
        def task():
            path = f"{base_path.rstrip('/')}/{name}"
            read = df.count()
            save(df, path)
            back = spark.read.parquet(path).count()
            if back != read:
                raise RuntimeError(f"{name}: read {read} rows, read back {back}")
            return back
        return task

    counts = run_concurrently({name: snapshot(name, df) for name, df in tables.items()})
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame([(name, counts[name]) for name in tables], schema)
