"""Catalogue, holdings and genre reports: titles, copies and the two trees.

Loans meet copies through ``loans_with_copies``, which drops repeated loan
rows before the join. Tree reports aggregate facts per node
first and only then join the small ancestor closure of the branch or genre
tree, so the closure never meets raw loan rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.sketches import distinct_estimate
from relata.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between, ntz
from relata.operators import hierarchy, ordered
from relata.plans.library import lib, loans_with_copies


def _loan_titles(spark, data_dir, *loan_cols):
    loans = lib(spark, data_dir, "loans").select("loan_id", "copy_id", *loan_cols)
    return loans_with_copies(loans, lib(spark, data_dir, "copies"), ["title_id"])


def duplicate_isbn_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBNs (hyphens and surrounding spaces removed) held by two or more titles."""
    isbn = F.trim(F.regexp_replace("isbn", "-", ""))
    titles = (lib(spark, data_dir, "titles").select(isbn.alias("isbn"), "title_id")
              .filter(F.col("isbn").isNotNull() & (F.col("isbn") != "")))
    return (titles.groupBy("isbn")
            .agg(F.count(F.lit(1)).alias("titles"), F.array_sort(F.collect_list("title_id")).alias("title_ids"))
            .filter(F.col("titles") >= 2))


DUPLICATE_ISBN_TITLES_SQL = """
SELECT isbn, COUNT(*) AS titles, list_sort(list(title_id)) AS title_ids
FROM (SELECT trim(replace(isbn, '-', '')) AS isbn, title_id FROM titles)
WHERE isbn IS NOT NULL AND isbn <> '' GROUP BY isbn HAVING COUNT(*) >= 2
"""


def genre_subtree_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: its depth, loans of titles of exactly that genre, and loans in its whole subtree."""
    genres = lib(spark, data_dir, "genres").select("genre_id", "parent_genre_id")
    titles = lib(spark, data_dir, "titles").select("title_id", "genre_id")
    direct = (_loan_titles(spark, data_dir).join(titles, "title_id")
              .filter(F.col("genre_id").isNotNull())
              .groupBy("genre_id").agg(F.count(F.lit(1)).alias("direct_loans")))
    closure = hierarchy.ancestors(genres, "genre_id", "parent_genre_id")
    subtree = hierarchy.roll_up(closure, direct, "genre_id", ["direct_loans"]) \
        .withColumnRenamed("direct_loans", "subtree_loans")
    depth = hierarchy.depths_and_roots(genres, "genre_id", "parent_genre_id", closure)
    zero = F.lit(0).cast("bigint")
    return (depth.join(direct, depth["node"] == direct["genre_id"], "left").drop("genre_id")
            .join(subtree, F.col("node") == F.col("ancestor"), "left")
            .select(F.col("node").cast("int").alias("genre_id"), F.col("depth").cast("int"),
                    F.coalesce("direct_loans", zero).alias("direct_loans"),
                    F.coalesce(F.col("subtree_loans").cast("bigint"), zero).alias("subtree_loans")))


GENRE_SUBTREE_CIRCULATION_SQL = """
WITH RECURSIVE tree(node, anc, dist) AS (
    SELECT genre_id, genre_id, 0 FROM genres
    UNION ALL SELECT t.node, g.parent_genre_id, t.dist + 1 FROM tree t JOIN genres g ON g.genre_id = t.anc
    WHERE g.parent_genre_id IS NOT NULL),
d AS (SELECT t.genre_id, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM loans) l JOIN copies c ON l.copy_id = c.copy_id
      JOIN titles t ON t.title_id = c.title_id WHERE t.genre_id IS NOT NULL GROUP BY 1),
depth AS (SELECT tr.node, MAX(tr.dist) AS depth FROM tree tr JOIN genres g ON g.genre_id = tr.anc
          WHERE g.parent_genre_id IS NULL GROUP BY 1),
sub AS (SELECT tr.anc, SUM(d.n) AS n FROM tree tr JOIN d ON d.genre_id = tr.node GROUP BY 1)
SELECT g.genre_id, CAST(depth.depth AS INTEGER) AS depth, COALESCE(d.n, 0) AS direct_loans,
       CAST(COALESCE(sub.n, 0) AS BIGINT) AS subtree_loans
FROM genres g LEFT JOIN depth ON depth.node = g.genre_id LEFT JOIN d ON d.genre_id = g.genre_id
LEFT JOIN sub ON sub.anc = g.genre_id
"""


def branch_hierarchy_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: its depth, copies it holds, and copies held by it and all branches below it."""
    branches = lib(spark, data_dir, "branches").select("branch_id", "parent_branch_id")
    own = (lib(spark, data_dir, "copies").select("branch_id")
           .groupBy("branch_id").agg(F.count(F.lit(1)).alias("own_copies")))
    closure = hierarchy.ancestors(branches, "branch_id", "parent_branch_id")
    total = hierarchy.roll_up(closure, own, "branch_id", ["own_copies"]) \
        .withColumnRenamed("own_copies", "total_copies")
    depth = hierarchy.depths_and_roots(branches, "branch_id", "parent_branch_id", closure)
    zero = F.lit(0).cast("bigint")
    return (depth.join(own, depth["node"] == own["branch_id"], "left").drop("branch_id")
            .join(total, F.col("node") == F.col("ancestor"), "left")
            .select(F.col("node").cast("int").alias("branch_id"), F.col("depth").cast("int"),
                    F.coalesce("own_copies", zero).alias("own_copies"),
                    F.coalesce(F.col("total_copies").cast("bigint"), zero).alias("total_copies")))


BRANCH_HIERARCHY_HOLDINGS_SQL = """
WITH RECURSIVE tree(node, anc, dist) AS (
    SELECT branch_id, branch_id, 0 FROM branches
    UNION ALL SELECT t.node, b.parent_branch_id, t.dist + 1 FROM tree t JOIN branches b ON b.branch_id = t.anc
    WHERE b.parent_branch_id IS NOT NULL),
own AS (SELECT branch_id, COUNT(*) AS n FROM copies GROUP BY 1),
depth AS (SELECT tr.node, MAX(tr.dist) AS depth FROM tree tr JOIN branches b ON b.branch_id = tr.anc
          WHERE b.parent_branch_id IS NULL GROUP BY 1),
tot AS (SELECT tr.anc, SUM(own.n) AS n FROM tree tr JOIN own ON own.branch_id = tr.node GROUP BY 1)
SELECT b.branch_id, CAST(depth.depth AS INTEGER) AS depth, COALESCE(own.n, 0) AS own_copies,
       CAST(COALESCE(tot.n, 0) AS BIGINT) AS total_copies
FROM branches b LEFT JOIN depth ON depth.node = b.branch_id LEFT JOIN own ON own.branch_id = b.branch_id
LEFT JOIN tot ON tot.anc = b.branch_id
"""


def title_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and branch: lendable copies, those out on an open loan, and those available."""
    copies = (lib(spark, data_dir, "copies").filter(F.col("state").isin("ok", "damaged"))
              .select("copy_id", "title_id", "branch_id"))
    out = (lib(spark, data_dir, "loans").filter(F.col("returned_at").isNull())
           .select("copy_id").distinct().withColumn("_out", F.lit(True)))
    joined = copies.join(out, "copy_id", "left")
    return (joined.groupBy("title_id", "branch_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col("_out").isNotNull()).alias("out"))
            .withColumn("available", F.col("copies") - F.col("out")))


TITLE_AVAILABILITY_SQL = """
WITH o AS (SELECT DISTINCT copy_id FROM loans WHERE returned_at IS NULL)
SELECT c.title_id, c.branch_id, COUNT(*) AS copies, COUNT(o.copy_id) AS out, COUNT(*) - COUNT(o.copy_id) AS available
FROM copies c LEFT JOIN o ON o.copy_id = c.copy_id WHERE c.state IN ('ok', 'damaged') GROUP BY 1, 2
"""


def never_loaned_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies that no loan row refers to."""
    lent = lib(spark, data_dir, "loans").select("copy_id").distinct()
    copies = lib(spark, data_dir, "copies").select("copy_id", "title_id", "branch_id", "state")
    return copies.join(lent, "copy_id", "left_anti")


NEVER_LOANED_COPIES_SQL = """
SELECT copy_id, title_id, branch_id, state FROM copies c
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.copy_id = c.copy_id)
"""


def loan_duration_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre (NULL its own group): returned loans, mean and longest duration in days."""
    loans = (lib(spark, data_dir, "loans").select("loan_id", "copy_id", "loaned_at", "returned_at")
             .filter(F.col("returned_at") >= F.col("loaned_at")))
    joined = loans_with_copies(loans, lib(spark, data_dir, "copies"), ["title_id"])
    titles = lib(spark, data_dir, "titles").select("title_id", "genre_id")
    us = micros_between(F.col("loaned_at"), F.col("returned_at"))
    per_day = F.lit(float(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return (joined.join(titles, "title_id").groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("loans"),
                 (F.sum(us.cast("decimal(28,0)")).cast("double") / F.count(F.lit(1)) / per_day).alias("avg_days"),
                 (F.max(us) / per_day).alias("max_days")))


LOAN_DURATION_BY_GENRE_SQL = """
SELECT t.genre_id, COUNT(*) AS loans,
       CAST(SUM(date_diff('microsecond', l.loaned_at, l.returned_at)) AS DOUBLE) / COUNT(*) / 86400000000.0 AS avg_days,
       MAX(date_diff('microsecond', l.loaned_at, l.returned_at)) / 86400000000.0 AS max_days
FROM (SELECT DISTINCT * FROM loans WHERE returned_at >= loaned_at) l
JOIN copies c ON l.copy_id = c.copy_id JOIN titles t ON t.title_id = c.title_id
GROUP BY 1
"""


def _title_top_genre(spark, data_dir) -> DataFrame:
    """(title_id, top_genre) for titles whose genre reaches a root of the genre tree."""
    genres = lib(spark, data_dir, "genres").select("genre_id", "parent_genre_id")
    roots = hierarchy.depths_and_roots(genres, "genre_id", "parent_genre_id") \
        .filter(F.col("root").isNotNull()).select(F.col("node").alias("genre_id"),
                                                  F.col("root").cast("int").alias("top_genre"))
    titles = lib(spark, data_dir, "titles").select("title_id", "genre_id")
    return titles.join(roots, "genre_id").select("title_id", "top_genre")


def renewal_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level genre: loans, loans renewed at least once, their share and mean renewals."""
    joined = _loan_titles(spark, data_dir, "renewals").join(_title_top_genre(spark, data_dir), "title_id")
    return (joined.groupBy(F.col("top_genre").alias("genre_id"))
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("renewals") >= 1).alias("renewed"),
                 F.avg("renewals").alias("avg_renewals"))
            .select("genre_id", "loans", "renewed", (F.col("renewed") / F.col("loans")).alias("renewal_rate"),
                    "avg_renewals"))


_GENRE_ROOTS_SQL = """
WITH RECURSIVE tree(node, anc, dist) AS (
    SELECT genre_id, genre_id, 0 FROM genres
    UNION ALL SELECT t.node, g.parent_genre_id, t.dist + 1 FROM tree t JOIN genres g ON g.genre_id = t.anc
    WHERE g.parent_genre_id IS NOT NULL),
roots AS (SELECT tr.node AS genre_id, tr.anc AS top_genre FROM tree tr JOIN genres g ON g.genre_id = tr.anc
          WHERE g.parent_genre_id IS NULL),
lt AS (SELECT l.*, r.top_genre FROM (SELECT DISTINCT * FROM loans) l JOIN copies c ON l.copy_id = c.copy_id
       JOIN titles t ON t.title_id = c.title_id JOIN roots r ON r.genre_id = t.genre_id)
"""

RENEWAL_RATE_BY_GENRE_SQL = _GENRE_ROOTS_SQL + """
SELECT top_genre AS genre_id, COUNT(*) AS loans, COUNT(*) FILTER (WHERE renewals >= 1) AS renewed,
       (COUNT(*) FILTER (WHERE renewals >= 1)) / COUNT(*) AS renewal_rate, AVG(renewals) AS avg_renewals
FROM lt GROUP BY 1
"""


def patrons_all_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patrons who borrowed at least one title from every top-level genre."""
    joined = _loan_titles(spark, data_dir, "patron_id").filter(F.col("patron_id").isNotNull()) \
        .join(_title_top_genre(spark, data_dir), "title_id")
    covered = (joined.select("patron_id", "top_genre").distinct()
               .groupBy("patron_id").agg(F.count(F.lit(1)).alias("genres_covered")))
    tops = lib(spark, data_dir, "genres").filter(F.col("parent_genre_id").isNull()) \
        .agg(F.count(F.lit(1))).scalar()
    return covered.filter(F.col("genres_covered") == tops)


PATRONS_ALL_TOP_GENRES_SQL = _GENRE_ROOTS_SQL + """
SELECT patron_id, COUNT(DISTINCT top_genre) AS genres_covered FROM lt WHERE patron_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT top_genre) = (SELECT COUNT(*) FROM genres WHERE parent_genre_id IS NULL)
"""


def lost_copy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: lost copies, their total price, and lost-item fees paid for their loans."""
    lost = lib(spark, data_dir, "copies").filter(F.col("state") == "lost") \
        .select("copy_id", "branch_id", "price")
    held = lost.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("lost_copies"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("lost_value"))
    lost_loans = (lib(spark, data_dir, "loans").select("loan_id", "copy_id")
                  .join(lost.select("copy_id", "branch_id"), "copy_id")
                  .select("loan_id", "branch_id").distinct())
    fees = (lib(spark, data_dir, "payments").filter(F.col("kind") == "lost_item")
            .select("loan_id", "amount").join(lost_loans, "loan_id")
            .groupBy("branch_id").agg(F.sum("amount").alias("_fees")))
    return held.join(fees, "branch_id", "left").select(
        "branch_id", "lost_copies", "lost_value",
        F.coalesce(F.col("_fees"), F.lit(0)).cast("decimal(20,2)").alias("fees_received"))


LOST_COPY_VALUE_SQL = """
WITH lost AS (SELECT * FROM copies WHERE state = 'lost'),
     ll AS (SELECT DISTINCT l.loan_id, c.branch_id FROM loans l JOIN lost c ON c.copy_id = l.copy_id),
     f AS (SELECT ll.branch_id, SUM(p.amount) AS s FROM payments p JOIN ll ON ll.loan_id = p.loan_id
           WHERE p.kind = 'lost_item' GROUP BY 1),
     h AS (SELECT branch_id, COUNT(*) AS n, SUM(price) AS v FROM lost GROUP BY 1)
SELECT h.branch_id, h.n AS lost_copies, CAST(COALESCE(h.v, 0) AS DECIMAL(20,2)) AS lost_value,
       CAST(COALESCE(f.s, 0) AS DECIMAL(20,2)) AS fees_received
FROM h LEFT JOIN f USING (branch_id)
"""


def top_titles_per_branch(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per lending branch, the five titles lent most often, ties by title id."""
    counts = (_loan_titles(spark, data_dir, "branch_id")
              .groupBy("branch_id", "title_id").agg(F.count(F.lit(1)).alias("loans")))
    top = ordered.top_k_per_group(counts, ["branch_id"], [F.col("loans").desc(), F.col("title_id").asc()], k)
    return top.select("branch_id", "position", "title_id", "loans")


TOP_TITLES_PER_BRANCH_SQL = """
WITH c AS (SELECT l.branch_id, c.title_id, COUNT(*) AS loans
           FROM (SELECT DISTINCT * FROM loans) l JOIN copies c ON l.copy_id = c.copy_id GROUP BY 1, 2),
     r AS (SELECT branch_id, CAST(row_number() OVER (PARTITION BY branch_id ORDER BY loans DESC, title_id) AS INTEGER) AS position,
                  title_id, loans FROM c)
SELECT * FROM r WHERE position <= 5
"""


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct borrowers per title (an HLL sketch per title).

    Sketches merge across partitions, so a title with very many loans costs
    one fixed-size sketch per partition in the shuffle.
    """
    loans = lib(spark, data_dir, "loans").select("copy_id", "patron_id")
    copies = lib(spark, data_dir, "copies").select("copy_id", "title_id")
    return (loans.join(copies, "copy_id").groupBy("title_id")
            .agg(distinct_estimate(F.col("patron_id")).cast("double").alias("borrowers")))


def heavy_hitter_titles(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Titles with at least ``share`` of all loans, with their loan counts.

    Counts are exact (a partially aggregated count per title), which meets
    any error bound; the total is a scalar subquery evaluated once.
    """
    counts = (_loan_titles(spark, data_dir).groupBy("title_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(share)) \
        .select("title_id", F.col("_n").cast("double").alias("est_loans"))


def reservation_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and pickup branch with waiting holds: holds against lendable and available copies.

    Lendable copies are those in state 'ok' or 'damaged' held by the pickup
    branch; a copy is available when no loan of it is open. waiting_per_copy
    is NULL when the branch holds no lendable copy of the title -- the
    strongest case for buying one.
    """
    waiting = (lib(spark, data_dir, "reservations").filter(F.col("status") == "waiting")
               .groupBy("title_id", F.col("pickup_branch_id").alias("branch_id"))
               .agg(F.count(F.lit(1)).alias("waiting")))
    stock = title_availability(spark, data_dir)
    joined = waiting.join(stock, ["title_id", "branch_id"], "left")
    lendable = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    return joined.select(
        "title_id", F.col("branch_id").alias("pickup_branch_id"), "waiting",
        lendable.alias("lendable_copies"),
        F.coalesce(F.col("available"), F.lit(0)).cast("bigint").alias("available_copies"),
        F.when(lendable > 0, F.col("waiting") / lendable).alias("waiting_per_copy"))


RESERVATION_PRESSURE_SQL = """
WITH w AS (SELECT title_id, pickup_branch_id AS branch_id, COUNT(*) AS waiting FROM reservations
           WHERE status = 'waiting' GROUP BY 1, 2),
     o AS (SELECT DISTINCT copy_id FROM loans WHERE returned_at IS NULL),
     s AS (SELECT c.title_id, c.branch_id, COUNT(*) AS copies, COUNT(*) - COUNT(o.copy_id) AS available
           FROM copies c LEFT JOIN o ON o.copy_id = c.copy_id WHERE c.state IN ('ok', 'damaged') GROUP BY 1, 2)
SELECT w.title_id, w.branch_id AS pickup_branch_id, w.waiting, COALESCE(s.copies, 0) AS lendable_copies,
       COALESCE(s.available, 0) AS available_copies,
       CASE WHEN COALESCE(s.copies, 0) > 0 THEN w.waiting / s.copies END AS waiting_per_copy
FROM w LEFT JOIN s ON s.title_id = w.title_id AND s.branch_id = w.branch_id
"""

EXPORT_TIME = "2027-01-01 00:00:00"


def copy_utilisation(spark: SparkSession, data_dir: str, as_of: str = EXPORT_TIME) -> DataFrame:
    """Per copy with a known acquisition date: days on loan, days held, and their ratio, up to ``as_of``.

    A loan counts from loaned_at to returned_at, to the copy's next loan or to
    ``as_of``, whichever comes first, and never from before the acquisition,
    so the ratio lies between 0 and 1.
    """
    copies = (lib(spark, data_dir, "copies").filter(F.col("acquired_on").isNotNull())
              .select("copy_id", "branch_id", F.col("acquired_on").cast("timestamp_ntz").alias("_from")))
    loans = (lib(spark, data_dir, "loans").select("loan_id", "copy_id", "loaned_at", "returned_at")
             .filter(F.col("loaned_at") < ntz(as_of)).distinct())
    following = F.lead("loaned_at").over(Window.partitionBy("copy_id").orderBy("loaned_at", "loan_id"))
    end = F.least(F.col("returned_at"), following, ntz(as_of))
    us = F.greatest(micros_between(F.greatest("loaned_at", "_from"), F.col("_end")), F.lit(0))
    per_copy = (loans.withColumn("_end", end).join(copies.select("copy_id", "_from"), "copy_id")
                .groupBy("copy_id").agg(F.count(F.lit(1)).alias("loans"), F.sum(us).alias("_us")))
    per_day = F.lit(float(SECONDS_PER_DAY * MICROS_PER_SECOND))
    held_us = micros_between(F.col("_from"), ntz(as_of))
    on_loan, held = F.coalesce(F.col("_us"), F.lit(0)) / per_day, held_us / per_day
    return copies.join(per_copy, "copy_id", "left").select(
        "copy_id", "branch_id", F.coalesce(F.col("loans"), F.lit(0)).cast("bigint").alias("loans"),
        on_loan.alias("days_on_loan"), held.alias("days_held"), F.when(held_us > 0, on_loan / held).alias("utilisation"))


COPY_UTILISATION_SQL = """
WITH d AS (SELECT DISTINCT loan_id, copy_id, loaned_at, returned_at FROM loans
           WHERE loaned_at < TIMESTAMP '2027-01-01 00:00:00'),
     n AS (SELECT *, LEAD(loaned_at) OVER (PARTITION BY copy_id ORDER BY loaned_at, loan_id) AS following FROM d),
     l AS (SELECT copy_id, COUNT(*) AS loans,
                  SUM(GREATEST(date_diff('microsecond', GREATEST(loaned_at, CAST(acquired_on AS TIMESTAMP)),
                      LEAST(returned_at, following, TIMESTAMP '2027-01-01 00:00:00')), 0)) AS us
           FROM n JOIN copies USING (copy_id) WHERE acquired_on IS NOT NULL GROUP BY 1),
     c AS (SELECT copy_id, branch_id, date_diff('microsecond', CAST(acquired_on AS TIMESTAMP), TIMESTAMP '2027-01-01 00:00:00') AS held
           FROM copies WHERE acquired_on IS NOT NULL)
SELECT c.copy_id, c.branch_id, COALESCE(l.loans, 0) AS loans, COALESCE(l.us, 0) / 86400000000.0 AS days_on_loan,
       c.held / 86400000000.0 AS days_held,
       CASE WHEN c.held > 0 THEN (COALESCE(l.us, 0) / 86400000000.0) / (c.held / 86400000000.0) END AS utilisation
FROM c LEFT JOIN l USING (copy_id)
"""
