"""A reporting mart: loans as facts, with patron versions, titles, copies, genres, branches and dates as dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between, ntz
from relata.operators import checks, feeds, hierarchy
from relata.operators.ordered import as_of
from relata.plans.library import distinct_loans, lib
from relata.plans.patron_feed import patron_history_frame
from relata.session import work_path
from relata.sources import tables


class MissingDimensionRow(ValueError):
    """A fact row refers to a dimension row that was not written."""


def whole_days(start: Column, end: Column) -> Column:
    """Full days from ``start`` to ``end``, 0 if ``end`` comes first; NULL if either is."""
    micros = F.greatest(micros_between(start, end), F.lit(0))
    return F.when(end.isNotNull(), F.floor(micros / (SECONDS_PER_DAY * MICROS_PER_SECOND))).cast("int")


def _known(facts: DataFrame, dimension: DataFrame, key: str, *columns: str) -> DataFrame:
    """``facts`` with ``key`` set to NULL where the dimension lacks it, and with the dimension's ``columns``."""
    held = dimension.select(F.col(key).alias("_key"), *columns)
    return facts.join(held, F.col(key) == F.col("_key"), "left").withColumn(key, F.col("_key")).drop("_key")


def patron_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patron and version, with the times between which it holds."""
    changes, _ = feeds.clean_feed(lib(spark, data_dir, "patron_changes"))
    return patron_history_frame(lib(spark, data_dir, "patrons"), changes)


def genre_dimension(genres: DataFrame) -> DataFrame:
    """Genres with their depth and the top genre above them."""
    tree = hierarchy.depths_and_roots(genres, "genre_id", "parent_genre_id")
    return genres.join(tree.select(F.col("node").alias("genre_id"), "depth", F.col("root").alias("top_genre_id")), "genre_id")


def date_dimension(dates: DataFrame) -> DataFrame:
    """Every day from the first to the last of ``loan_date``, with its calendar parts."""
    days = dates.agg(F.min("loan_date").alias("first"), F.max("loan_date").alias("last")).filter(F.col("first").isNotNull())
    return days.select(F.explode(F.sequence("first", "last")).alias("loan_date")).select(
        "loan_date", F.year("loan_date").alias("year"), F.quarter("loan_date").alias("quarter"),
        F.month("loan_date").alias("month"), F.dayofmonth("loan_date").alias("day"),
        (F.weekday("loan_date") + 1).alias("iso_weekday"))


def loan_facts(loans: DataFrame, copies: DataFrame, titles: DataFrame, genres: DataFrame, branches: DataFrame,
               patrons: DataFrame) -> DataFrame:
    """One row per loan. Ids that their own table lacks are NULL, with all that follows from them.

    The patron version is the last one that began by the time of the loan, or the first.
    """
    once = distinct_loans(loans.select("loan_id", "copy_id", "patron_id", "branch_id", "loaned_at", "due_at",
                                       "returned_at", "renewals"))
    facts = _known(once, copies, "copy_id", "title_id")
    facts = _known(facts, titles, "title_id", "genre_id")
    facts = _known(facts, genres, "genre_id", "top_genre_id")
    facts = _known(facts, branches, "branch_id")
    began = F.when(F.col("version") == 1, ntz("0001-01-01 00:00:00")).otherwise(F.col("valid_from"))
    versions = patrons.select("patron_id", "version", began.alias("began"), F.col("patron_id").alias("known_patron_id"),
                              F.col("version").alias("patron_version"))
    facts = as_of(facts, versions, ["patron_id"], "loaned_at", "began", "version", ["known_patron_id", "patron_version"])
    returned_later = F.col("returned_at") >= F.col("loaned_at")
    return facts.select(
        "loan_id", F.to_date("loaned_at").alias("loan_date"), "branch_id", "copy_id", "title_id", "genre_id", "top_genre_id",
        F.col("known_patron_id").alias("patron_id"), "patron_version", "renewals",
        F.when(returned_later, whole_days(F.col("loaned_at"), F.col("returned_at"))).alias("days_out"),
        whole_days(F.col("due_at"), F.col("returned_at")).alias("days_late"))


DIMENSION_KEYS = {"patrons": ["patron_id", "patron_version"], "titles": ["title_id"], "copies": ["copy_id"],
                  "genres": ["genre_id"], "branches": ["branch_id"], "dates": ["loan_date"]}


def unmatched_facts(facts: DataFrame, dimensions: dict[str, DataFrame]) -> dict[str, int]:
    """Per dimension: distinct keys in the facts, all parts not NULL, that have no row there."""
    return {name: checks.orphan_rows(facts.select(*keys).distinct(), dimensions[name], [(k, k) for k in keys]).count()
            for name, keys in DIMENSION_KEYS.items()}


def build_circulation_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions and the loan facts, check that they fit, and return the facts."""
    base = work_path(spark, "circulation-mart")

    def saved(df: DataFrame, name: str):
        return lambda: spark.read.parquet(tables.save(df, f"{base}/{name}"))

    source = {name: lib(spark, data_dir, name) for name in ("titles", "copies", "branches", "genres", "loans")}
    dimensions = tables.run_concurrently({
        "patrons": lambda: saved(patron_dimension(spark, data_dir).withColumn("patron_version", F.col("version")), "patrons")(),
        "genres": lambda: saved(genre_dimension(source["genres"]), "genres")(),
        **{name: saved(source[name], name) for name in ("titles", "copies", "branches")}})
    facts = saved(loan_facts(source["loans"], dimensions["copies"], dimensions["titles"], dimensions["genres"],
                             dimensions["branches"], dimensions["patrons"]), "loans")()
    dimensions["dates"] = saved(date_dimension(facts), "dates")()
    missing = {name: n for name, n in unmatched_facts(facts, dimensions).items() if n}
    if missing:
        raise MissingDimensionRow(f"keys without a dimension row: {missing}")
    return facts


BUILD_CIRCULATION_MART_SQL = """
WITH RECURSIVE tree(genre_id, node, up) AS (
    SELECT genre_id, genre_id, parent_genre_id FROM genres
    UNION ALL SELECT t.genre_id, g.genre_id, g.parent_genre_id FROM tree t JOIN genres g ON g.genre_id = t.up),
top AS (SELECT genre_id, node AS top_genre_id FROM tree WHERE up IS NULL),
ev AS (SELECT patron_id, TIMESTAMP '2026-07-01 00:00:00' AS ts, -9223372036854775808 AS k, 'S' AS op FROM patrons
       UNION ALL SELECT patron_id, changed_at, change_id, op FROM (SELECT DISTINCT * FROM patron_changes WHERE op IN ('I', 'U', 'D'))),
v AS (SELECT patron_id, ts, row_number() OVER (PARTITION BY patron_id ORDER BY ts, k) AS version FROM ev WHERE op <> 'D'),
pv AS (SELECT l.loan_id, l.patron_id, COALESCE(MAX(version) FILTER (WHERE ts <= loaned_at), 1) AS version
       FROM (SELECT DISTINCT loan_id, patron_id, loaned_at FROM loans) l JOIN v ON v.patron_id = l.patron_id GROUP BY 1, 2)
SELECT l.loan_id, CAST(l.loaned_at AS DATE) AS loan_date, b.branch_id, c.copy_id, t.title_id, g.genre_id, top.top_genre_id,
       pv.patron_id, CAST(pv.version AS INTEGER) AS patron_version, l.renewals,
       CASE WHEN returned_at >= loaned_at
            THEN CAST(date_diff('microsecond', loaned_at, returned_at) // 86400000000 AS INTEGER) END AS days_out,
       CASE WHEN returned_at <= due_at THEN 0
            ELSE CAST(date_diff('microsecond', due_at, returned_at) // 86400000000 AS INTEGER) END AS days_late
FROM (SELECT DISTINCT * FROM loans) l LEFT JOIN copies c ON c.copy_id = l.copy_id LEFT JOIN titles t ON t.title_id = c.title_id
LEFT JOIN genres g ON g.genre_id = t.genre_id LEFT JOIN top ON top.genre_id = g.genre_id
LEFT JOIN branches b ON b.branch_id = l.branch_id LEFT JOIN pv ON pv.loan_id = l.loan_id
"""
