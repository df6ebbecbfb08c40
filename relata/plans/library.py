"""Shared reading helpers for the lending-library tables.

``loans`` may hold exact repeats of a row (same loan_id, every column equal);
queries that count loans read them through ``distinct_loans``. Repeats are
dropped with a grouped aggregate, which Spark first applies within each
partition: however many repeats one loan has, at most one row per input
partition reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.sources import tables
from relata.sources.schemas import LIBRARY_DECLARED


def lib(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A library table under its declared schema."""
    return tables.read_declared(spark, data_dir, name, LIBRARY_DECLARED[name])


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per loan_id. Repeats of a loan are identical, so whole rows are compared, which needs no sort."""
    return loans.distinct()


def loans_with_copies(loans: DataFrame, copies: DataFrame, copy_cols: list[str]) -> DataFrame:
    """Distinct loans inner-joined to copies on copy_id.

    Repeats are dropped before the join, so the join sees each loan once;
    Spark broadcasts copies when its measured size allows and otherwise
    sort-merge joins, splitting a copy_id with very many loans (adaptive
    skew handling). ``copy_cols`` are the copies columns to keep, renamed
    ``copy_<name>`` when they clash with a loans column.
    """
    deduped = distinct_loans(loans)
    keep = [F.col("copy_id")] + [
        F.col(c).alias(f"copy_{c}" if c in loans.columns else c) for c in copy_cols]
    return deduped.join(copies.select(*keep), "copy_id")


DISTINCT_LOANS_SQL = "SELECT DISTINCT * FROM loans"
