"""The library database as an SQL script for any other database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.plans.library import lib
from relata.session import work_path
from relata.sources.schemas import FEE_SCHEDULE, LIBRARY_MODEL, DataModel, Reference, TableModel
from relata.sources.sql_script import consistent_rows, write_script
from relata.sources.tables import read_declared

EXPORTED = DataModel(
    tables={name: spec for name, spec in LIBRARY_MODEL.tables.items() if name != "patron_changes"}
    | {"fee_schedule": TableModel("fee_schedule", FEE_SCHEDULE, ("fee_id",))},
    references=(*LIBRARY_MODEL.references, Reference("fee_schedule", "branch_id", "branches", "branch_id")))


def export_library(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the script below ``path``; per table, how many distinct rows it holds and how many lack a row they refer to."""
    tables = {name: read_declared(spark, data_dir, "fee_schedule", FEE_SCHEDULE) if name == "fee_schedule"
              else lib(spark, data_dir, name) for name in EXPORTED.tables}
    accepted = consistent_rows(tables, EXPORTED)
    write_script(accepted, EXPORTED, path)
    counts = [(name, held := accepted[name].count(), tables[name].distinct().count() - held) for name in tables]
    return spark.createDataFrame(counts, "table_name string, accepted long, rejected long")


def export_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine tables as an SQL script to a new folder; accepted and rejected rows per table."""
    return export_library(spark, data_dir, work_path(spark, "sql-script"))
