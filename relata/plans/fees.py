"""Late fees: what patrons owe by the branches' rates, and what they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from relata.plans.library import distinct_loans, lib
from relata.sources.schemas import FEE_SCHEDULE
from relata.sources.tables import read_declared

MONEY = "decimal(20,2)"


def valid_rates(schedule: DataFrame) -> DataFrame:
    """(branch_id, valid_from, valid_to, fee_per_day, currency): rates as corrected, each until the branch's next one.

    Of rates with the same first day, the one entered last (the largest fee_id) counts.
    """
    last = F.max(F.struct("fee_id", "fee_per_day", F.upper(F.trim("currency")).alias("currency"))).alias("rate")
    begins = Window.partitionBy("branch_id").orderBy("valid_from")
    return (schedule.groupBy("branch_id", "valid_from").agg(last)
            .select("branch_id", "valid_from", F.lead("valid_from").over(begins).alias("valid_to"), "rate.fee_per_day", "rate.currency"))


def fees_owed(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """(patron_id, currency, late_loans, owed) for loans returned at least a whole day late.

    The rate is the lending branch's on the day the loan was due. A branch has
    only a few rates, so each loan meets these and keeps the one that holds.
    """
    days = F.floor(micros_between(F.col("due_at"), F.col("returned_at")) / (SECONDS_PER_DAY * MICROS_PER_SECOND))
    late = (distinct_loans(loans.filter((F.col("returned_at") > F.col("due_at")) & F.col("patron_id").isNotNull())
                           .select("loan_id", "patron_id", "branch_id", "due_at", "returned_at"))
            .select("patron_id", "branch_id", F.to_date("due_at").alias("due_on"), days.alias("days")).filter("days >= 1"))
    # Loans of one patron, branch and due date differ in nothing but their days.
    late = late.groupBy("patron_id", "branch_id", "due_on").agg(F.count("*").alias("n"), F.sum("days").alias("days"))
    rates = valid_rates(schedule).withColumnRenamed("branch_id", "_branch")
    holds = (F.col("branch_id") == F.col("_branch")) & (F.col("due_on") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("due_on") < F.col("valid_to")))
    return (late.join(rates, holds).groupBy("patron_id", "currency")
            .agg(F.sum("n").alias("late_loans"), F.sum(F.col("days") * F.col("fee_per_day")).cast(MONEY).alias("owed")))


def fines_owed_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patron and currency: late loans, the fees they cost, late fees paid, and the balance."""
    owed = fees_owed(lib(spark, data_dir, "loans"), read_declared(spark, data_dir, "fee_schedule", FEE_SCHEDULE))
    paid = (lib(spark, data_dir, "payments").filter((F.col("kind") == "late_fee") & F.col("patron_id").isNotNull())
            .groupBy("patron_id", F.upper(F.trim("currency")).alias("currency")).agg(F.sum("amount").cast(MONEY).alias("paid")))
    zero = F.lit(0).cast(MONEY)
    both = owed.join(paid, ["patron_id", "currency"], "full_outer").select(
        "patron_id", "currency", F.coalesce("late_loans", F.lit(0)).alias("late_loans"),
        F.coalesce("owed", zero).alias("owed"), F.coalesce("paid", zero).alias("paid"))
    return both.withColumn("balance", (F.col("owed") - F.col("paid")).cast(MONEY))


FINES_OWED_VS_PAID_SQL = """
WITH l AS (SELECT DISTINCT loan_id, patron_id, branch_id, CAST(due_at AS DATE) AS due_on,
                  date_diff('microsecond', due_at, returned_at) // 86400000000 AS days
           FROM loans WHERE patron_id IS NOT NULL AND returned_at >= due_at + INTERVAL 1 DAY),
f AS (SELECT l.*, s.fee_per_day, upper(trim(s.currency)) AS currency,
             row_number() OVER (PARTITION BY loan_id ORDER BY s.valid_from DESC, s.fee_id DESC) AS n
      FROM l JOIN fee_schedule s ON s.branch_id = l.branch_id AND s.valid_from <= l.due_on),
o AS (SELECT patron_id, currency, COUNT(*) AS late_loans, SUM(days * fee_per_day) AS owed FROM f WHERE n = 1 GROUP BY 1, 2),
p AS (SELECT patron_id, upper(trim(currency)) AS currency, SUM(amount) AS paid FROM payments
      WHERE kind = 'late_fee' AND patron_id IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(o.patron_id, p.patron_id) AS patron_id, COALESCE(o.currency, p.currency) AS currency,
       COALESCE(late_loans, 0) AS late_loans, CAST(COALESCE(owed, 0) AS DECIMAL(20,2)) AS owed,
       CAST(COALESCE(paid, 0) AS DECIMAL(20,2)) AS paid, CAST(COALESCE(owed, 0) - COALESCE(paid, 0) AS DECIMAL(20,2)) AS balance
FROM o FULL OUTER JOIN p ON o.patron_id = p.patron_id AND o.currency = p.currency
"""
