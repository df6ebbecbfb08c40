"""Circulation reports over loans: counts by branch, time, channel and patron.

Every report reads distinct loans (repeated rows once). Grouped counts are
partially aggregated before their shuffle; per-patron orderings use the
range-bucketed operators of ``relata.operators.ordered`` so that the
institutional account's loans spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relata.functions.text import normalize_code
from relata.functions.time import (SECONDS_PER_DAY, SECONDS_PER_HOUR, MICROS_PER_SECOND,
                                   in_years, micros_between, month_start, ntz, year_start)
from relata.operators import ordered
from relata.plans.library import distinct_loans, lib, loans_with_copies

EXPORT_TIME = "2027-01-01 00:00:00"


def _loans(spark, data_dir, *cols, where=None):
    """Distinct loans with ``cols``; ``where`` is applied before repeats are dropped.

    Repeats are identical rows, so filtering first gives the same loans
    while letting the filter reach the Parquet scan.
    """
    loans = lib(spark, data_dir, "loans")
    if where is not None:
        loans = loans.filter(where)
    return distinct_loans(loans.select("loan_id", *cols))


def circulation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans for all eight groupings of (lending branch, title language, loan year).

    ``grouping`` is 4 when branch is rolled up, plus 2 for language, plus 1
    for year; rolled-up columns are NULL.
    """
    loans = lib(spark, data_dir, "loans").select("loan_id", "copy_id", "branch_id", "loaned_at")
    joined = loans_with_copies(loans, lib(spark, data_dir, "copies"), ["title_id"])
    titles = lib(spark, data_dir, "titles").select("title_id", "language")
    facts = (joined.join(titles, "title_id")
             .select("branch_id", normalize_code(F.col("language")).alias("language"),
                     F.year("loaned_at").alias("loan_year")))
    # The eight groupings expand the counts of the finest one, not the loans.
    counts = facts.groupBy("branch_id", "language", "loan_year").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.cube("branch_id", "language", "loan_year")
            .agg(F.grouping_id().cast("int").alias("grouping"), F.sum("_n").alias("loans"))
            .select("grouping", "branch_id", "language", F.col("loan_year").cast("int"), "loans"))


CIRCULATION_CUBE_SQL = """
SELECT CAST(GROUPING(branch_id, language, loan_year) AS INTEGER) AS grouping, branch_id, language,
       CAST(loan_year AS INTEGER) AS loan_year, COUNT(*) AS loans
FROM (SELECT l.branch_id, lower(trim(t.language)) AS language, year(l.loaned_at) AS loan_year
      FROM (SELECT DISTINCT * FROM loans) l JOIN copies c ON l.copy_id = c.copy_id
      JOIN titles t ON c.title_id = t.title_id)
GROUP BY CUBE (branch_id, language, loan_year)
"""


def monthly_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per month with one column per lending channel and a total."""
    loans = _loans(spark, data_dir, "loaned_at", "channel")
    return (loans.groupBy(month_start(F.col("loaned_at")).alias("month"))
            .agg(*[F.count_if(F.col("channel") == c).alias(c) for c in ("desk", "kiosk", "online")],
                 F.count(F.lit(1)).alias("total")))


MONTHLY_CHANNEL_PIVOT_SQL = """
SELECT CAST(date_trunc('month', loaned_at) AS DATE) AS month,
       COUNT(*) FILTER (WHERE channel = 'desk') AS desk,
       COUNT(*) FILTER (WHERE channel = 'kiosk') AS kiosk,
       COUNT(*) FILTER (WHERE channel = 'online') AS online, COUNT(*) AS total
FROM (SELECT DISTINCT * FROM loans) GROUP BY 1
"""


def yoy_branch_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per branch and year, the previous year's loans and the relative change."""
    per_year = (_loans(spark, data_dir, "branch_id", "loaned_at")
                .groupBy("branch_id", F.year("loaned_at").cast("int").alias("loan_year"))
                .agg(F.count(F.lit(1)).alias("loans")))
    prev = per_year.select("branch_id", (F.col("loan_year") + 1).alias("loan_year"),
                           F.col("loans").alias("_prev"))
    first = Window.partitionBy("branch_id")
    joined = (per_year.join(prev, ["branch_id", "loan_year"], "left")
              .withColumn("_first", F.min("loan_year").over(first)))
    prev_loans = F.when(F.col("loan_year") == F.col("_first"), F.lit(None).cast("bigint")) \
        .otherwise(F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint"))
    growth = F.when(prev_loans.isNull() | (prev_loans == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("loans") - prev_loans) / prev_loans)
    return joined.select("branch_id", "loan_year", "loans", prev_loans.alias("prev_loans"),
                         growth.alias("growth"))


YOY_BRANCH_GROWTH_SQL = """
WITH y AS (SELECT branch_id, CAST(year(loaned_at) AS INTEGER) AS loan_year, COUNT(*) AS loans
           FROM (SELECT DISTINCT * FROM loans) GROUP BY 1, 2),
     f AS (SELECT branch_id, MIN(loan_year) AS first_year FROM y GROUP BY 1),
     j AS (SELECT y.branch_id, y.loan_year, y.loans,
                  CASE WHEN y.loan_year = f.first_year THEN NULL ELSE COALESCE(p.loans, 0) END AS prev_loans
           FROM y JOIN f USING (branch_id)
           LEFT JOIN y p ON p.branch_id = y.branch_id AND p.loan_year = y.loan_year - 1)
SELECT branch_id, loan_year, loans, prev_loans,
       CASE WHEN prev_loans IS NULL OR prev_loans = 0 THEN NULL
            ELSE (loans - prev_loans) / prev_loans END AS growth
FROM j
"""


def patron_loan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each loan of a known patron, whole seconds since that patron's previous loan."""
    loans = _loans(spark, data_dir, "patron_id", "loaned_at", where=F.col("patron_id").isNotNull())
    with_prev = ordered.previous_value(loans, ["patron_id"], ["loaned_at", "loan_id"], "loaned_at", "_prev")
    gap = F.floor(micros_between(F.col("_prev"), F.col("loaned_at")) / F.lit(MICROS_PER_SECOND))
    return with_prev.select("loan_id", "patron_id", "loaned_at",
                            gap.cast("bigint").alias("gap_seconds"))


PATRON_LOAN_GAPS_SQL = """
SELECT loan_id, patron_id, loaned_at,
       date_diff('microsecond', lag(loaned_at) OVER (PARTITION BY patron_id ORDER BY loaned_at, loan_id), loaned_at) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT * FROM loans) WHERE patron_id IS NOT NULL
"""


def top_borrowers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home branch, the patrons with the three highest 2026 loan counts (dense rank)."""
    loans = _loans(spark, data_dir, "patron_id", "loaned_at",
                   where=F.col("patron_id").isNotNull() & in_years(F.col("loaned_at"), 2026, 2026))
    counts = loans.groupBy("patron_id").agg(F.count(F.lit(1)).alias("loans"))
    patrons = lib(spark, data_dir, "patrons").select("patron_id", "home_branch_id") \
        .filter(F.col("home_branch_id").isNotNull())
    joined = counts.join(patrons, "patron_id")
    top = ordered.dense_rank_top(joined, ["home_branch_id"], "loans", 3)
    return top.select("home_branch_id", "patron_id", "loans", "rank")


TOP_BORROWERS_PER_BRANCH_SQL = """
WITH c AS (SELECT patron_id, COUNT(*) AS loans FROM (SELECT DISTINCT * FROM loans)
           WHERE patron_id IS NOT NULL AND loaned_at >= TIMESTAMP '2026-01-01' AND loaned_at < TIMESTAMP '2027-01-01'
           GROUP BY 1),
     r AS (SELECT p.home_branch_id, c.patron_id, c.loans,
                  CAST(dense_rank() OVER (PARTITION BY p.home_branch_id ORDER BY c.loans DESC) AS INTEGER) AS rank
           FROM c JOIN patrons p ON p.patron_id = c.patron_id WHERE p.home_branch_id IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of loan: loans, loans exported more than a day after their last event, worst lag."""
    loans = _loans(spark, data_dir, "loaned_at", "returned_at", "recorded_at")
    lag_us = micros_between(F.coalesce(F.col("returned_at"), F.col("loaned_at")), F.col("recorded_at"))
    late = lag_us > F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    return (loans.groupBy(month_start(F.col("loaned_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(late).alias("late"),
                 (F.max(F.when(late, lag_us)) / F.lit(3600.0 * MICROS_PER_SECOND)).alias("max_lag_hours")))


LATE_ROWS_REPORT_SQL = """
WITH l AS (SELECT loaned_at, date_diff('microsecond', COALESCE(returned_at, loaned_at), recorded_at) AS lag_us
           FROM (SELECT DISTINCT * FROM loans))
SELECT CAST(date_trunc('month', loaned_at) AS DATE) AS month, COUNT(*) AS loans,
       COUNT(*) FILTER (WHERE lag_us > 86400000000) AS late,
       MAX(lag_us) FILTER (WHERE lag_us > 86400000000) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1
"""


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per branch by ISO weekday (1 Monday to 7 Sunday) and hour of day."""
    loans = _loans(spark, data_dir, "branch_id", "loaned_at")
    return (loans.groupBy("branch_id", (F.weekday("loaned_at") + 1).cast("int").alias("weekday"),
                          F.hour("loaned_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("loans")))


BUSIEST_HOURS_SQL = """
SELECT branch_id, CAST(isodow(loaned_at) AS INTEGER) AS weekday, CAST(hour(loaned_at) AS INTEGER) AS hour,
       COUNT(*) AS loans
FROM (SELECT DISTINCT * FROM loans) GROUP BY 1, 2, 3
"""


def branch_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per branch and month, per-branch subtotals (level 1) and a grand total (level 2)."""
    loans = _loans(spark, data_dir, "branch_id", "loaned_at")
    counts = (loans.groupBy("branch_id", month_start(F.col("loaned_at")).alias("month"))
              .agg(F.count(F.lit(1)).alias("_n")))
    rolled = counts.rollup("branch_id", "month").agg(F.grouping_id().alias("_g"), F.sum("_n").alias("loans"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "branch_id", "month", "loans")


BRANCH_MONTHLY_ROLLUP_SQL = """
SELECT CAST(CASE GROUPING(branch_id, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       branch_id, month, COUNT(*) AS loans
FROM (SELECT branch_id, CAST(date_trunc('month', loaned_at) AS DATE) AS month FROM (SELECT DISTINCT * FROM loans))
GROUP BY ROLLUP (branch_id, month)
"""


def overdue_loans(spark: SparkSession, data_dir: str, as_of: str = EXPORT_TIME) -> DataFrame:
    """Open loans past their due time at ``as_of``, with whole days overdue."""
    loans = _loans(spark, data_dir, "patron_id", "copy_id", "branch_id", "due_at", "returned_at",
                   where=F.col("returned_at").isNull() & (F.col("due_at") < ntz(as_of)))
    days = F.floor(micros_between(F.col("due_at"), ntz(as_of))
                   / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return loans.select("loan_id", "patron_id", "copy_id", "branch_id", "due_at",
                        days.cast("int").alias("days_overdue"))


OVERDUE_LOANS_SQL = """
SELECT loan_id, patron_id, copy_id, branch_id, due_at,
       CAST(date_diff('microsecond', due_at, TIMESTAMP '2027-01-01 00:00:00') // 86400000000 AS INTEGER) AS days_overdue
FROM (SELECT DISTINCT * FROM loans)
WHERE returned_at IS NULL AND due_at < TIMESTAMP '2027-01-01 00:00:00'
"""


def branch_pairs_shared_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of branches, patrons who borrowed at both during 2026.

    Each patron's set of branches is collected (at most one entry per
    branch), patrons are counted per distinct set, and only the distinct sets
    are expanded into branch pairs -- so the pair expansion grows with the
    number of different branch combinations, not with the number of patrons.
    """
    loans = (lib(spark, data_dir, "loans").select("patron_id", "branch_id", "loaned_at")
             .filter(F.col("patron_id").isNotNull() & in_years(F.col("loaned_at"), 2026, 2026)))
    sets = (loans.groupBy("patron_id").agg(F.array_sort(F.collect_set("branch_id")).alias("_set"))
            .filter(F.size("_set") >= 2)
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.flatten(F.transform(
        "_set", lambda a, i: F.transform(F.slice("_set", i + 2, F.size("_set")),
                                         lambda b: F.struct(a.alias("branch_a"), b.alias("branch_b")))))
    return (sets.select(F.explode(pairs).alias("_p"), "_n")
            .groupBy(F.col("_p.branch_a").alias("branch_a"), F.col("_p.branch_b").alias("branch_b"))
            .agg(F.sum("_n").cast("bigint").alias("patrons")))


BRANCH_PAIRS_SHARED_PATRONS_SQL = """
WITH u AS (SELECT DISTINCT patron_id, branch_id FROM loans
           WHERE patron_id IS NOT NULL AND loaned_at >= TIMESTAMP '2026-01-01' AND loaned_at < TIMESTAMP '2027-01-01')
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, COUNT(*) AS patrons
FROM u a JOIN u b ON a.patron_id = b.patron_id AND a.branch_id < b.branch_id
GROUP BY 1, 2
"""


def join_cohort_retention(spark: SparkSession, data_dir: str, last_year: int = 2026) -> DataFrame:
    """Per joining-year cohort and each later year up to ``last_year``: share of the cohort who borrowed."""
    patrons = lib(spark, data_dir, "patrons").select(
        "patron_id", F.year("joined_at").cast("int").alias("cohort"))
    sizes = patrons.groupBy("cohort").agg(F.count(F.lit(1)).alias("patrons"))
    grid = sizes.select("cohort", "patrons", F.explode(
        F.sequence(F.col("cohort"), F.greatest(F.col("cohort"), F.lit(last_year)))).alias("loan_year")) \
        .filter(F.col("loan_year") <= last_year)
    years = (lib(spark, data_dir, "loans").select("patron_id", F.year("loaned_at").cast("int").alias("loan_year"))
             .filter(F.col("patron_id").isNotNull()).distinct())
    active = (years.join(patrons, "patron_id")
              .filter((F.col("loan_year") >= F.col("cohort")) & (F.col("loan_year") <= last_year))
              .groupBy("cohort", "loan_year").agg(F.count(F.lit(1)).alias("active")))
    joined = grid.join(active, ["cohort", "loan_year"], "left")
    act = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    return joined.select("cohort", F.col("loan_year").cast("int"), "patrons", act.alias("active"),
                         (act / F.col("patrons")).alias("share"))


JOIN_COHORT_RETENTION_SQL = """
WITH p AS (SELECT patron_id, CAST(year(joined_at) AS INTEGER) AS cohort FROM patrons),
     s AS (SELECT cohort, COUNT(*) AS patrons FROM p GROUP BY 1),
     g AS (SELECT cohort, patrons, CAST(unnest(range(cohort, 2027)) AS INTEGER) AS loan_year FROM s),
     y AS (SELECT DISTINCT patron_id, CAST(year(loaned_at) AS INTEGER) AS loan_year FROM loans WHERE patron_id IS NOT NULL),
     a AS (SELECT p.cohort, y.loan_year, COUNT(*) AS active FROM y JOIN p USING (patron_id) GROUP BY 1, 2)
SELECT g.cohort, g.loan_year, g.patrons, COALESCE(a.active, 0) AS active,
       COALESCE(a.active, 0) / g.patrons AS share
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.loan_year = g.loan_year
"""


def reservation_fulfillment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup branch: fulfilled reservations with a known loan, mean and longest hours to lending."""
    res = (lib(spark, data_dir, "reservations")
           .filter(F.col("status") == "fulfilled")
           .select("pickup_branch_id", "placed_at", F.col("fulfilled_loan_id").alias("loan_id")))
    loans = _loans(spark, data_dir, "loaned_at")
    wait_us = micros_between(F.col("placed_at"), F.col("loaned_at"))
    per_hour = F.lit(float(SECONDS_PER_HOUR * MICROS_PER_SECOND))
    # Exact integer sums, divided once, so the mean does not depend on summation order.
    return (res.join(loans, "loan_id").groupBy("pickup_branch_id")
            .agg(F.count(F.lit(1)).alias("fulfilled"),
                 (F.sum(wait_us.cast("decimal(28,0)")).cast("double") / F.count(F.lit(1)) / per_hour).alias("avg_wait_hours"),
                 (F.max(wait_us) / per_hour).alias("max_wait_hours")))


RESERVATION_FULFILLMENT_TIME_SQL = """
WITH w AS (SELECT r.pickup_branch_id, date_diff('microsecond', r.placed_at, l.loaned_at) AS us
           FROM reservations r JOIN (SELECT DISTINCT loan_id, loaned_at FROM loans) l ON r.fulfilled_loan_id = l.loan_id
           WHERE r.status = 'fulfilled')
SELECT pickup_branch_id, COUNT(*) AS fulfilled, CAST(SUM(us) AS DOUBLE) / COUNT(*) / 3600000000.0 AS avg_wait_hours,
       MAX(us) / 3600000000.0 AS max_wait_hours
FROM w GROUP BY 1
"""


def inactive_patrons(spark: SparkSession, data_dir: str, since: int = 2026) -> DataFrame:
    """Active patrons with no loan since the start of ``since``, with their latest loan time."""
    latest = (lib(spark, data_dir, "loans").select("patron_id", "loaned_at")
              .filter(F.col("patron_id").isNotNull())
              .groupBy("patron_id").agg(F.max("loaned_at").alias("last_loan_at")))
    active = (lib(spark, data_dir, "patrons").select("patron_id", "status")
              .filter(normalize_code(F.col("status")) == "active").select("patron_id"))
    joined = active.join(latest, "patron_id", "left")
    return joined.filter(F.col("last_loan_at").isNull() | (F.col("last_loan_at") < year_start(since)))


INACTIVE_PATRONS_SQL = """
SELECT p.patron_id, MAX(l.loaned_at) AS last_loan_at
FROM patrons p LEFT JOIN loans l ON l.patron_id = p.patron_id
WHERE lower(trim(p.status)) = 'active'
GROUP BY p.patron_id
HAVING MAX(l.loaned_at) IS NULL OR MAX(l.loaned_at) < TIMESTAMP '2026-01-01'
"""


def patron_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patron: loans, open loans, latest loan, reservations and total paid.

    Each fact table is aggregated by patron_id before it is joined, so every
    join matches at most one row per patron on each side.
    """
    loans = (_loans(spark, data_dir, "patron_id", "loaned_at", "returned_at",
                    where=F.col("patron_id").isNotNull())
             .groupBy("patron_id").agg(F.count(F.lit(1)).alias("_loans"),
                                       F.count_if(F.col("returned_at").isNull()).alias("_open"),
                                       F.max("loaned_at").alias("last_loan_at")))
    res = (lib(spark, data_dir, "reservations").select("patron_id").filter(F.col("patron_id").isNotNull())
           .groupBy("patron_id").agg(F.count(F.lit(1)).alias("_res")))
    pay = (lib(spark, data_dir, "payments").select("patron_id", "amount")
           .filter(F.col("patron_id").isNotNull())
           .groupBy("patron_id").agg(F.sum("amount").alias("_paid")))
    patrons = lib(spark, data_dir, "patrons").select("patron_id")
    joined = patrons.join(loans, "patron_id", "left").join(res, "patron_id", "left") \
        .join(pay, "patron_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("patron_id", F.coalesce("_loans", zero).alias("loans"),
                         F.coalesce("_open", zero).alias("open_loans"), "last_loan_at",
                         F.coalesce("_res", zero).alias("reservations"),
                         F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(20,2)").alias("paid"))


PATRON_ACTIVITY_SUMMARY_SQL = """
WITH l AS (SELECT patron_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE returned_at IS NULL) AS o, MAX(loaned_at) AS last
           FROM (SELECT DISTINCT * FROM loans) WHERE patron_id IS NOT NULL GROUP BY 1),
     r AS (SELECT patron_id, COUNT(*) AS n FROM reservations WHERE patron_id IS NOT NULL GROUP BY 1),
     y AS (SELECT patron_id, SUM(amount) AS s FROM payments WHERE patron_id IS NOT NULL GROUP BY 1)
SELECT p.patron_id, COALESCE(l.n, 0) AS loans, COALESCE(l.o, 0) AS open_loans, l.last AS last_loan_at,
       COALESCE(r.n, 0) AS reservations, CAST(COALESCE(y.s, 0) AS DECIMAL(20,2)) AS paid
FROM patrons p LEFT JOIN l USING (patron_id) LEFT JOIN r USING (patron_id) LEFT JOIN y USING (patron_id)
"""


def payments_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patron's payments in time order with the running total, all currencies as numbers."""
    pay = (lib(spark, data_dir, "payments").select("payment_id", "patron_id", "paid_at", "amount")
           .filter(F.col("patron_id").isNotNull()))
    out = ordered.running_sum(pay, ["patron_id"], ["paid_at", "payment_id"], "amount", "running_total")
    return out.select("payment_id", "patron_id", "paid_at", "amount",
                      F.col("running_total").cast("decimal(20,2)").alias("running_total"))


PAYMENTS_RUNNING_TOTAL_SQL = """
SELECT payment_id, patron_id, paid_at, amount,
       CAST(SUM(amount) OVER (PARTITION BY patron_id ORDER BY paid_at, payment_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM payments WHERE patron_id IS NOT NULL
"""


def patron_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patron and currency (trimmed, upper-cased): payments and their total."""
    pay = (lib(spark, data_dir, "payments").select("patron_id", "currency", "amount")
           .filter(F.col("patron_id").isNotNull()))
    return (pay.groupBy("patron_id", F.upper(F.trim("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(20,2)").alias("total")))


PATRON_BALANCE_SQL = """
SELECT patron_id, upper(trim(currency)) AS currency, COUNT(*) AS payments,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total
FROM payments WHERE patron_id IS NOT NULL GROUP BY 1, 2
"""


def reservation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each waiting reservation's position in the queue for its title at its pickup branch."""
    waiting = (lib(spark, data_dir, "reservations")
               .filter(F.col("status") == "waiting")
               .select("reservation_id", "title_id", "pickup_branch_id", "patron_id", "placed_at"))
    out = ordered.position_in_group(waiting, ["title_id", "pickup_branch_id"], ["placed_at", "reservation_id"])
    return out.select("reservation_id", "title_id", "pickup_branch_id", "patron_id", "position")


RESERVATION_QUEUE_SQL = """
SELECT reservation_id, title_id, pickup_branch_id, patron_id,
       CAST(row_number() OVER (PARTITION BY title_id, pickup_branch_id ORDER BY placed_at, reservation_id) AS INTEGER) AS position
FROM reservations WHERE status = 'waiting'
"""


def approx_loan_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per branch: returned loans, and estimated median and 90th-percentile duration in days.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    branch with very many loans costs a bounded summary per partition; its
    rank error is at most ``1 / accuracy`` of the branch's loans.
    """
    loans = _loans(spark, data_dir, "branch_id", "loaned_at", "returned_at",
                   where=F.col("returned_at") >= F.col("loaned_at"))
    days = micros_between(F.col("loaned_at"), F.col("returned_at")) / F.lit(
        float(SECONDS_PER_DAY * MICROS_PER_SECOND))
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (loans.groupBy("branch_id").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
            .select("branch_id", "loans", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")))
