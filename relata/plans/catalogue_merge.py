"""Merging catalogue records of one book, with the copies and reservations that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.plans.library import lib
from relata.session import work_path
from relata.sources import tables

TITLE_COLUMNS = ["isbn", "title", "authors", "genre_id", "publisher", "pub_year", "language", "list_price"]


def merged_titles(titles: DataFrame) -> DataFrame:
    """One row per book: the smallest title_id, each column's first value that is not NULL, and the ``merged`` ids.

    Records are of one book if their ISBNs agree without hyphens and surrounding
    spaces; without an ISBN a record stands alone.
    """
    isbn = F.trim(F.regexp_replace("isbn", "-", ""))
    isbn = F.when(isbn != "", isbn)
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("title_id", c)))[c].alias(c) for c in TITLE_COLUMNS]
    return (titles.groupBy(isbn.alias("_isbn"), F.when(isbn.isNull(), F.col("title_id")).alias("_single"))
            .agg(F.min("title_id").alias("title_id"), *first, F.count("*").alias("records")).drop("_single"))


def removed_titles(titles: DataFrame, merged: DataFrame) -> DataFrame:
    """(removed_id, title_id): records that no longer exist, and the ones that stand for them."""
    isbn = F.trim(F.regexp_replace("isbn", "-", ""))
    kept = merged.filter("records > 1").select("_isbn", "title_id")
    return (titles.select(F.col("title_id").alias("removed_id"), isbn.alias("_isbn")).join(kept, "_isbn")
            .filter("removed_id != title_id").select("removed_id", "title_id"))


def moved(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` that refer to kept titles where they referred to removed ones; nothing else changes."""
    new = removed.select(F.col("removed_id").alias("_removed"), F.col("title_id").alias("_kept"))
    return (rows.join(new, F.col("title_id") == F.col("_removed"), "left")
            .withColumn("title_id", F.coalesce("_kept", "title_id")).select(*rows.columns))


def merge_titles(titles: DataFrame, copies: DataFrame, reservations: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write the merged titles, the removed ids, and copies and reservations with their new title ids below ``path``.

    Returns the written tables by name. Their columns are those of the inputs, so the job can run on them again.
    """
    spark = titles.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(tables.save(df, f"{path}/{name}"))

    books = saved(merged_titles(titles), "books")
    removed = saved(removed_titles(titles, books), "removed_titles")
    done = tables.run_concurrently({"titles": lambda: saved(books.select(*titles.columns), "titles"),
                                    "copies": lambda: saved(moved(copies, removed), "copies"),
                                    "reservations": lambda: saved(moved(reservations, removed), "reservations")})
    return {**done, "books": books, "removed_titles": removed}


def merge_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per remaining title: its columns, the records it stands for, and the copies and reservations it has now."""
    done = merge_titles(*(lib(spark, data_dir, t) for t in ("titles", "copies", "reservations")), work_path(spark, "merged-titles"))
    result = done["books"].select("title_id", *TITLE_COLUMNS, "records")
    for name in ("copies", "reservations"):
        result = result.join(done[name].groupBy("title_id").agg(F.count("*").alias(name)), "title_id", "left")
    return result.fillna(0, ["copies", "reservations"])


MERGE_DUPLICATE_TITLES_SQL = """
WITH t AS (SELECT *, CASE WHEN trim(replace(isbn, '-', '')) <> '' THEN trim(replace(isbn, '-', ''))
                          ELSE 'title ' || title_id END AS book FROM titles),
k AS (SELECT title_id, MIN(title_id) OVER (PARTITION BY book) AS kept FROM t),
c AS (SELECT COALESCE(kept, c.title_id) AS title_id, COUNT(*) AS n FROM copies c LEFT JOIN k ON k.title_id = c.title_id GROUP BY 1),
r AS (SELECT COALESCE(kept, r.title_id) AS title_id, COUNT(*) AS n FROM reservations r LEFT JOIN k ON k.title_id = r.title_id GROUP BY 1),
m AS (SELECT MIN(title_id) AS title_id, arg_min(isbn, title_id) FILTER (isbn IS NOT NULL) AS isbn,
             arg_min(title, title_id) FILTER (title IS NOT NULL) AS title, arg_min(authors, title_id) FILTER (authors IS NOT NULL) AS authors,
             arg_min(genre_id, title_id) FILTER (genre_id IS NOT NULL) AS genre_id,
             arg_min(publisher, title_id) FILTER (publisher IS NOT NULL) AS publisher,
             arg_min(pub_year, title_id) FILTER (pub_year IS NOT NULL) AS pub_year,
             arg_min(language, title_id) FILTER (language IS NOT NULL) AS language,
             arg_min(list_price, title_id) FILTER (list_price IS NOT NULL) AS list_price, COUNT(*) AS records
      FROM t GROUP BY book)
SELECT m.*, COALESCE(c.n, 0) AS copies, COALESCE(r.n, 0) AS reservations
FROM m LEFT JOIN c ON c.title_id = m.title_id LEFT JOIN r ON r.title_id = m.title_id
"""
