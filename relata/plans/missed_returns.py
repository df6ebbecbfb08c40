"""Copies lent again although their last loan was never closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.open_spans import open_at_start
from relata.plans.library import distinct_loans, lib


def overlapping_copy_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan of a copy that was still out: how many earlier loans of it were open, and the last of them."""
    loans = distinct_loans(lib(spark, data_dir, "loans").select("loan_id", "copy_id", "loaned_at", "returned_at"))
    return open_at_start(loans, "copy_id", "loaned_at", "returned_at", "loan_id").select(
        "loan_id", "copy_id", F.col("still_open").alias("still_out"), F.col("last_open").alias("open_loan_id"))


OVERLAPPING_COPY_LOANS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, copy_id, loaned_at, returned_at FROM loans)
SELECT b.loan_id, b.copy_id, COUNT(*) AS still_out, (MAX({'at': a.loaned_at, 'id': a.loan_id})).id AS open_loan_id
FROM l a JOIN l b ON a.copy_id = b.copy_id AND (a.loaned_at < b.loaned_at OR a.loaned_at = b.loaned_at AND a.loan_id < b.loan_id)
WHERE a.returned_at IS NULL OR a.returned_at > b.loaned_at GROUP BY 1, 2
"""
