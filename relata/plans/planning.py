"""Figures to plan ahead with: expected loans per branch, and authors' shares of a year's loans."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import normalize_name
from relata.functions.time import in_years, month_start, ntz
from relata.plans.library import distinct_loans, lib


def monthly_loans(loans: DataFrame, before: str) -> DataFrame:
    """(branch_id, month, loans): distinct loans per lending branch and month before a time."""
    known = loans.filter(F.col("loaned_at") < ntz(before)).select("loan_id", "branch_id", month_start(F.col("loaned_at")).alias("month"))
    return distinct_loans(known).groupBy("branch_id", "month").agg(F.count("*").alias("loans"))


def season(monthly: DataFrame, start: datetime.date) -> DataFrame:
    """(month_of_year, factor): loans of a calendar month relative to the mean month, over the last five whole years."""
    whole = monthly.filter((F.year("month") < start.year) & (F.year("month") >= start.year - 5))
    share = whole.groupBy(F.month("month").alias("month_of_year"), F.year("month").alias("year")).agg(F.sum("loans").alias("loans"))
    year = whole.groupBy(F.year("month").alias("year")).agg(F.sum("loans").alias("in_year"))
    return share.join(year, "year").groupBy("month_of_year").agg(F.avg(F.col("loans") * 12 / F.col("in_year")).alias("factor"))


def forecast(monthly: DataFrame, start: datetime.date, months: int) -> DataFrame:
    """(branch_id, month, forecast) for ``months`` months from ``start`` on.

    A branch's mean month of the last year goes on growing as all branches together
    did from the year before, and follows the common season. Single
    branches lend too little to show a growth or season of their own.
    """
    year, before = (F.add_months(F.lit(start), -n) for n in (12, 24))
    levels = monthly.groupBy("branch_id").agg((F.sum(F.when(F.col("month") >= year, F.col("loans")).otherwise(0)) / 12).alias("level"))
    last, previous = (F.sum(F.when(when, F.col("loans"))) for when in
                      (F.col("month") >= year, (F.col("month") >= before) & (F.col("month") < year)))
    growth = monthly.agg(F.coalesce(F.greatest(F.lit(0.5), F.least(F.lit(2.0), last / previous)), F.lit(1.0)).alias("growth")).scalar()
    ahead = F.posexplode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_", "ahead")
    coming = levels.select("branch_id", "level", ahead).withColumn("month", F.add_months(F.lit(start), F.col("ahead")))
    # The mean month of the last year lies six and a half months before the first month to come.
    grown = F.col("level") * F.pow(growth, (F.col("ahead") + 6.5) / 12)
    return (coming.join(season(monthly, start), F.month("month") == F.col("month_of_year"), "left")
            .select("branch_id", "month", (grown * F.coalesce("factor", F.lit(1.0))).alias("forecast")))


def forecast_branch_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loans of each branch in each month of the second half of 2026."""
    return forecast(monthly_loans(lib(spark, data_dir, "loans"), "2026-07-01 00:00:00"), datetime.date(2026, 7, 1), 6)


def author_lending_shares(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Per author: titles lent in a year, their loans, and the author's part of these as credit and as share of all.

    A loan is split evenly among its title's authors. Names that differ only in case or spacing are one author.
    """
    loans = distinct_loans(lib(spark, data_dir, "loans").filter(in_years(F.col("loaned_at"), year, year)).select("loan_id", "copy_id"))
    lent = (loans.groupBy("copy_id").agg(F.count("*").alias("loans")).join(lib(spark, data_dir, "copies").select("copy_id", "title_id"), "copy_id")
            .groupBy("title_id").agg(F.sum("loans").alias("loans")))
    named = (lib(spark, data_dir, "titles").select("title_id", F.explode("authors").alias("author"))
             .select("title_id", normalize_name(F.col("author")).alias("author")).filter("author != ''")
             .groupBy("title_id").agg(F.collect_set("author").alias("authors")))
    parts = lent.join(named, "title_id").select("loans", (F.col("loans") / F.size("authors")).alias("part"), F.explode("authors").alias("author"))
    credits = parts.groupBy("author").agg(F.count("*").alias("titles"), F.sum("loans").alias("loans"), F.sum("part").alias("credit"))
    total = lent.join(named, "title_id").agg(F.sum("loans")).scalar()
    return credits.withColumn("share", F.col("credit") / total)


AUTHOR_LENDING_SHARES_SQL = r"""
WITH l AS (SELECT DISTINCT l.loan_id, t.title_id, t.authors FROM loans l JOIN copies c ON c.copy_id = l.copy_id
           JOIN titles t ON t.title_id = c.title_id WHERE loaned_at >= TIMESTAMP '2026-01-01' AND loaned_at < TIMESTAMP '2027-01-01'),
n AS (SELECT DISTINCT loan_id, title_id, lower(trim(regexp_replace(nfc_normalize(author), '\s+', ' ', 'g'))) AS author
      FROM (SELECT loan_id, title_id, unnest(authors) AS author FROM l)),
p AS (SELECT *, 1.0::DOUBLE / COUNT(*) OVER (PARTITION BY loan_id) AS part FROM n WHERE author <> '')
SELECT author, COUNT(DISTINCT title_id) AS titles, COUNT(*) AS loans, SUM(part) AS credit,
       SUM(part) / (SELECT SUM(part) FROM p) AS share FROM p GROUP BY author
"""
