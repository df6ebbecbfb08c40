"""Patron identity and data quality: duplicate registrations, bad identifiers, deletion.

Matching normalizes names in Spark expressions plus one Arrow-batched NFC
step. Clusters of the same person are found with star edges (each record
linked to the smallest id sharing its key) and connected components, so a
key shared by many records costs one edge per record, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions.identifiers import card_number_valid, isbn13_valid, national_id_valid
from relata.functions.text import normalize_code, normalize_email, normalize_name
from relata.operators import changes, components
from relata.plans.library import lib
from relata.session import checkpointed, work_path
from relata.sources import tables
from relata.sources.schemas import LIBRARY_MODEL

NAME_KEY = ["_first", "_last", "birth_date"]


def _name_keys(patrons: DataFrame) -> DataFrame:
    return patrons.select("patron_id", normalize_name(F.col("first_name")).alias("_first"),
                          normalize_name(F.col("last_name")).alias("_last"), "birth_date")


def duplicate_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of patrons with equal normalized names and an equal, known birth date."""
    keyed = _name_keys(lib(spark, data_dir, "patrons")).filter(
        F.col("birth_date").isNotNull() & F.col("_first").isNotNull() & F.col("_last").isNotNull())
    a = keyed.select(F.col("patron_id").alias("patron_id_a"), *NAME_KEY)
    b = keyed.select(F.col("patron_id").alias("patron_id_b"), *NAME_KEY)
    return (a.join(b, NAME_KEY).filter(F.col("patron_id_a") < F.col("patron_id_b"))
            .select("patron_id_a", "patron_id_b"))


_NAME_NORM = "lower(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g')))"

DUPLICATE_PATRONS_SQL = f"""
WITH k AS (SELECT patron_id, {_NAME_NORM.format(c='first_name')} AS f, {_NAME_NORM.format(c='last_name')} AS l,
                  birth_date FROM patrons WHERE birth_date IS NOT NULL)
SELECT a.patron_id AS patron_id_a, b.patron_id AS patron_id_b
FROM k a JOIN k b ON a.f = b.f AND a.l = b.l AND a.birth_date = b.birth_date AND a.patron_id < b.patron_id
"""


def duplicate_patron_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of records of the same person, matching transitively on email or on names and birth date.

    One row per patron in a cluster of two or more, with the cluster's
    smallest patron_id and its size.
    """
    patrons = lib(spark, data_dir, "patrons")
    by_email = components.star_edges(
        patrons.select("patron_id", normalize_email(F.col("email")).alias("_email")),
        "patron_id", ["_email"])
    by_name = components.star_edges(_name_keys(patrons), "patron_id", NAME_KEY)
    labels = components.connected_components(by_email.unionByName(by_name))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("vertex").alias("patron_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


DUPLICATE_PATRON_CLUSTERS_SQL = f"""
WITH RECURSIVE k AS (
    SELECT patron_id, lower(trim(email)) AS e, {_NAME_NORM.format(c='first_name')} AS f,
           {_NAME_NORM.format(c='last_name')} AS l, birth_date FROM patrons),
e AS (SELECT a.patron_id AS a, b.patron_id AS b FROM k a JOIN k b ON a.e = b.e AND a.patron_id <> b.patron_id
      UNION
      SELECT a.patron_id, b.patron_id FROM k a JOIN k b
      ON a.f = b.f AND a.l = b.l AND a.birth_date = b.birth_date AND a.patron_id <> b.patron_id),
r(v, u) AS (SELECT a, a FROM e UNION SELECT r.v, e.b FROM r JOIN e ON e.a = r.u)
SELECT v AS patron_id, MIN(u) AS cluster_id, COUNT(DISTINCT u) AS cluster_size FROM r GROUP BY v
"""


def invalid_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers, ISBNs and national ids that fail their format or check digit."""
    patrons = lib(spark, data_dir, "patrons").select("patron_id", "card_number", "national_id")
    titles = lib(spark, data_dir, "titles").select("title_id", "isbn")

    def bad(df, table, id_col, col, valid):
        return (df.filter(F.col(col).isNotNull() & ~valid(F.col(col)))
                .select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                        F.lit(col).alias("column_name"), F.col(col).alias("value")))

    return (bad(patrons, "patrons", "patron_id", "card_number", card_number_valid)
            .unionByName(bad(patrons, "patrons", "patron_id", "national_id", national_id_valid))
            .unionByName(bad(titles, "titles", "title_id", "isbn", isbn13_valid)))


_DIGITS = "list_transform(string_split({s}, ''), lambda x: TRY_CAST(x AS INTEGER))"
_LUHN_SUM = ("list_sum(list_transform(list_reverse(" + _DIGITS + "), lambda d, i: "
             "CASE WHEN i % 2 = 0 THEN (CASE WHEN d * 2 > 9 THEN d * 2 - 9 ELSE d * 2 END) ELSE d END))")
_ISBN_SUM = "list_sum(list_transform(" + _DIGITS + ", lambda d, i: CASE WHEN i % 2 = 1 THEN d ELSE 3 * d END))"

INVALID_IDENTIFIERS_SQL = f"""
WITH c AS (SELECT patron_id, card_number, substr(card_number, 2, 10) || substr(card_number, 13, 1) AS d
           FROM patrons WHERE card_number IS NOT NULL),
n AS (SELECT patron_id, national_id, replace(national_id, '/', '') AS b FROM patrons WHERE national_id IS NOT NULL),
t AS (SELECT title_id, isbn, replace(isbn, '-', '') AS b FROM titles WHERE isbn IS NOT NULL)
SELECT 'patrons' AS table_name, patron_id AS row_id, 'card_number' AS column_name, card_number AS value FROM c
WHERE NOT (regexp_full_match(card_number, 'L[0-9]{{10}}-[0-9]') AND {_LUHN_SUM.format(s='d')} % 10 = 0)
UNION ALL
SELECT 'patrons', patron_id, 'national_id', national_id FROM n
WHERE NOT (regexp_full_match(b, '[0-9]{{10}}') AND (TRY_CAST(b AS BIGINT) % 11 = 0
           OR (TRY_CAST(substr(b, 1, 9) AS BIGINT) % 11 = 10 AND substr(b, 10, 1) = '0')))
UNION ALL
SELECT 'titles', title_id, 'isbn', isbn FROM t
WHERE NOT (regexp_full_match(b, '[0-9]{{13}}') AND {_ISBN_SUM.format(s='b')} % 10 = 0)
"""


def cascade_delete_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed patrons, their loans, reservations and payments, and rows tied to deleted loans.

    The four remaining tables are written to new paths; returns rows before
    and after per table, counted from the written snapshots.
    """
    names = ["patrons", "loans", "reservations", "payments"]
    t = {n: lib(spark, data_dir, n) for n in names}
    left = changes.delete_cascade(t, LIBRARY_MODEL, "patrons",
                                  normalize_code(F.col("status")) == "closed",
                                  materialize=checkpointed)
    base = work_path(spark, "patron-cascade")
    def task(n):
        return lambda: (t[n].count(), spark.read.parquet(tables.save(left[n], f"{base}/{n}")).count())
    done = tables.run_concurrently({n: task(n) for n in names})
    rows = [(n, *done[n]) for n in names]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("rows_before", T.LongType(), False),
                           T.StructField("rows_after", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


CASCADE_DELETE_PATRONS_SQL = """
WITH dp AS (SELECT patron_id FROM patrons WHERE lower(trim(status)) = 'closed'),
     dl AS (SELECT DISTINCT loan_id FROM loans WHERE patron_id IN (SELECT patron_id FROM dp))
SELECT 'patrons' AS table_name, (SELECT COUNT(*) FROM patrons) AS rows_before,
       (SELECT COUNT(*) FROM patrons WHERE patron_id NOT IN (SELECT patron_id FROM dp) OR patron_id IS NULL) AS rows_after
UNION ALL SELECT 'loans', (SELECT COUNT(*) FROM loans),
       (SELECT COUNT(*) FROM loans WHERE patron_id IS NULL OR patron_id NOT IN (SELECT patron_id FROM dp))
UNION ALL SELECT 'reservations', (SELECT COUNT(*) FROM reservations),
       (SELECT COUNT(*) FROM reservations WHERE (patron_id IS NULL OR patron_id NOT IN (SELECT patron_id FROM dp))
          AND (fulfilled_loan_id IS NULL OR fulfilled_loan_id NOT IN (SELECT loan_id FROM dl)))
UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM payments),
       (SELECT COUNT(*) FROM payments WHERE (patron_id IS NULL OR patron_id NOT IN (SELECT patron_id FROM dp))
          AND (loan_id IS NULL OR loan_id NOT IN (SELECT loan_id FROM dl)))
"""
