"""Loans for research, without personal data.

Patrons appear under pseudonyms: keyed hashes (HMAC-SHA-256) of their ids, which
nobody can recompute without the key. Birth decade and home branch appear only
where at least FEWEST_PATRONS patrons share them. The key comes from the
environment variable PSEUDONYM_KEY. Without it each run draws a new one, so
that pseudonyms of different exports can't be linked.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.time import month_start
from relata.plans.library import distinct_loans, lib
from relata.session import work_path
from relata.sources import tables

KEY_VARIABLE = "PSEUDONYM_KEY"
FEWEST_PATRONS = 5


def pseudonym(key: bytes):
    """A function of an id column: its pseudonyms. The key travels inside the function, so no query plan shows it."""
    def column(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, str(i).encode(), hashlib.sha256).hexdigest())
    return F.pandas_udf(column, "string")


def patron_traits(borrowers: DataFrame, patrons: DataFrame, key: bytes) -> DataFrame:
    """(patron_id, patron, birth_decade, home_branch_id) per borrower; traits that too few share are NULL."""
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    known = borrowers.join(patrons.select("patron_id", decade.alias("d"), F.col("home_branch_id").alias("b")), "patron_id", "left")
    common = (known.groupBy("d", "b").agg(F.count("*").alias("n")).filter(F.col("n") >= FEWEST_PATRONS)
              .select(F.col("d").alias("birth_decade"), F.col("b").alias("home_branch_id")))
    shared = known["d"].eqNullSafe(common["birth_decade"]) & known["b"].eqNullSafe(common["home_branch_id"])
    return known.join(common, shared, "left").select(
        "patron_id", pseudonym(key)("patron_id").alias("patron"), "birth_decade", "home_branch_id")


def pseudonymised_loans(loans: DataFrame, copies: DataFrame, patrons: DataFrame, key: bytes) -> DataFrame:
    """One row per loan, with neither loan nor patron ids."""
    once = distinct_loans(loans.select("loan_id", "copy_id", "patron_id", "branch_id", "loaned_at", "channel", "renewals"))
    borrowers = loans.select("patron_id").filter(F.col("patron_id").isNotNull()).distinct()
    return (once.join(patron_traits(borrowers, patrons, key), "patron_id", "left")
            .join(copies.select("copy_id", "title_id"), "copy_id", "left")
            .select("patron", "birth_decade", "home_branch_id", month_start(F.col("loaned_at")).alias("loan_month"),
                    "branch_id", "title_id", "channel", "renewals"))


def pseudonymised_loans_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export, in an order that tells nothing about when or by whom a loan was made, and return it."""
    key = os.environ.get(KEY_VARIABLE, "").encode() or secrets.token_bytes(32)
    export = pseudonymised_loans(*(lib(spark, data_dir, t) for t in ("loans", "copies", "patrons")), key)
    mixed = export.repartition("loan_month", "title_id").sortWithinPartitions("loan_month", "title_id", "patron")
    return spark.read.parquet(tables.save(mixed, work_path(spark, "research-loans")))
