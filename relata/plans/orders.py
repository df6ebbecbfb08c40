"""Queries and table changes over the seven-table order database.

Each query takes ``(spark, data_dir)`` and returns a lazy DataFrame. Queries
that change a table write the new contents below the session's shared work
folder (``relata.session.work_path``) and return what they read back, so the
result shows the written data rather than the plan that produced it.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests compare each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from relata.functions.time import in_years, year_start
from relata.operators import changes, checks
from relata.session import checkpointed, work_path
from relata.sources import tables
from relata.sources.schemas import ORDER_DECLARED, ORDER_MODEL, ORDER_STORED, ORDER_TABLES

def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_declared(spark, data_dir, name, ORDER_STORED[name])


def _money(col: str) -> F.Column:
    return F.col(col).cast("decimal(18,2)")


# --------------------------------------------------------------------------- loading

def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders cast to the declared schema: price as decimal(18,2), order date as a date."""
    return tables.read_typed(spark, data_dir, "orders", ORDER_DECLARED["orders"])


TYPED_LOAD_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus,
       CAST(o_totalprice AS DECIMAL(18,2)) AS o_totalprice,
       CAST(o_orderdate AS DATE) AS o_orderdate, o_orderpriority
FROM orders
"""


def load_order_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all seven tables to their declared types and save each as a typed snapshot."""
    typed = {t: tables.read_typed(spark, data_dir, t, ORDER_DECLARED[t]) for t in ORDER_TABLES}
    return tables.save_snapshots(spark, typed, work_path(spark, "order-snapshot"))


LOAD_ORDER_DATABASE_SQL = """
SELECT 'region' AS table_name, COUNT(*) AS rows FROM region
UNION ALL SELECT 'nation', COUNT(*) FROM nation
UNION ALL SELECT 'customer', COUNT(*) FROM customer
UNION ALL SELECT 'supplier', COUNT(*) FROM supplier
UNION ALL SELECT 'part', COUNT(*) FROM part
UNION ALL SELECT 'orders', COUNT(*) FROM orders
UNION ALL SELECT 'lineitem', COUNT(*) FROM lineitem
"""


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by status to a new path, read it back, count rows per status.

    A folder name can't tell an empty status from a missing one, so the
    partition column is a copy and the files keep the status itself.
    """
    orders = _t(spark, data_dir, "orders").withColumn("status_folder", F.col("o_orderstatus"))
    path = tables.save(orders, work_path(spark, "orders-by-status"), partition_by=["status_folder"])
    back = spark.read.schema(ORDER_STORED["orders"]).parquet(path)
    return back.groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("n"))


SAVE_TABLE_SQL = "SELECT o_orderstatus, COUNT(*) AS n FROM orders GROUP BY o_orderstatus"


# --------------------------------------------------------------------------- checks

def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(l_orderkey, l_linenumber) pairs held by more than one lineitem row."""
    return checks.duplicate_keys(_t(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, COUNT(*) AS n FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING COUNT(*) > 1
"""

NULL_COUNT_COLUMNS = ["o_custkey", "o_orderdate", "l_partkey", "l_suppkey", "l_quantity"]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per required column over orders left-joined to their lines."""
    orders = _t(spark, data_dir, "orders")
    lines = _t(spark, data_dir, "lineitem")
    joined = orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "left")
    return checks.null_counts(joined, NULL_COUNT_COLUMNS)


NULL_COUNTS_SQL = """
WITH j AS (SELECT * FROM orders LEFT JOIN lineitem ON o_orderkey = l_orderkey)
SELECT 'o_custkey' AS column_name, COUNT(*) - COUNT(o_custkey) AS null_count, COUNT(*) AS row_count FROM j
UNION ALL SELECT 'o_orderdate', COUNT(*) - COUNT(o_orderdate), COUNT(*) FROM j
UNION ALL SELECT 'l_partkey', COUNT(*) - COUNT(l_partkey), COUNT(*) FROM j
UNION ALL SELECT 'l_suppkey', COUNT(*) - COUNT(l_suppkey), COUNT(*) FROM j
UNION ALL SELECT 'l_quantity', COUNT(*) - COUNT(l_quantity), COUNT(*) FROM j
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer is not a customer with a non-negative balance."""
    parents = _t(spark, data_dir, "customer").filter(F.col("c_acctbal") >= 0)
    return checks.orphan_rows(_t(spark, data_dir, "orders"), parents, [("o_custkey", "c_custkey")])


ORPHAN_ROWS_SQL = """
SELECT * FROM orders o
WHERE o_custkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_acctbal >= 0 AND c.c_custkey = o.o_custkey)
"""


def _ship_rule():
    return {"ship_after_order": F.col("l_shipdate") >= F.col("o_orderdate")}


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines shipped before their order date, over lineitem joined to orders."""
    orders = _t(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    lines = _t(spark, data_dir, "lineitem").select("l_orderkey", "l_shipdate")
    joined = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
    return checks.rule_violations(joined, _ship_rule())


RULE_VIOLATIONS_SQL = """
SELECT 'ship_after_order' AS rule_name, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE NOT (l_shipdate >= o_orderdate)) AS violations
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum lines per order, and orders without lines."""
    return checks.relationship_cardinality(_t(spark, data_dir, "orders"),
                                           _t(spark, data_dir, "lineitem"),
                                           "o_orderkey", "l_orderkey")


RELATIONSHIP_CARDINALITY_SQL = """
WITH p AS (SELECT DISTINCT o_orderkey AS k FROM orders WHERE o_orderkey IS NOT NULL),
     c AS (SELECT l_orderkey AS k, COUNT(*) AS n FROM lineitem WHERE l_orderkey IS NOT NULL GROUP BY 1),
     j AS (SELECT COALESCE(c.n, 0) AS n FROM p LEFT JOIN c ON p.k = c.k)
SELECT COUNT(*) AS parents, MIN(n) AS min_children, MAX(n) AS max_children,
       COUNT(*) FILTER (WHERE n = 0) AS childless FROM j
"""

ACCTBAL_RULE = "acctbal_nonnegative"


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers by the rule c_acctbal >= 0, writing accepted and rejected tables.

    Returns both written tables read back as one, with ``accepted`` and
    ``failed_rules`` on every row.
    """
    split = checks.split_valid(_t(spark, data_dir, "customer"),
                               {ACCTBAL_RULE: F.col("c_acctbal") >= 0})
    base = work_path(spark, "customer-split")
    tables.save(checks.accepted_rows(split), f"{base}/accepted")
    tables.save(checks.rejected_rows(split), f"{base}/rejected")
    accepted = (spark.read.parquet(f"{base}/accepted")
                .withColumn("accepted", F.lit(True)).withColumn("failed_rules", F.lit("")))
    rejected = (spark.read.parquet(f"{base}/rejected")
                .withColumn("accepted", F.lit(False)))
    cols = ORDER_STORED["customer"].fieldNames() + ["accepted", "failed_rules"]
    return accepted.select(*cols).unionByName(rejected.select(*cols))


SPLIT_VALID_SQL = """
SELECT *, COALESCE(NOT (c_acctbal < 0), TRUE) AS accepted,
       CASE WHEN c_acctbal < 0 THEN 'acctbal_nonnegative' ELSE '' END AS failed_rules
FROM customer
"""


def validate_order_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per constraint: primary keys, references and the shipping rule (14 rows)."""
    t = {name: _t(spark, data_dir, name) for name in ORDER_TABLES}
    orders = t["orders"].select("o_orderkey", "o_orderdate")
    lines = t["lineitem"].select("l_orderkey", "l_shipdate")
    joined = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
    rules = [("lineitem", "ship_after_order", joined, _ship_rule()["ship_after_order"])]
    return checks.constraint_report(t, ORDER_MODEL, rules)


VALIDATE_ORDER_DATABASE_SQL = """
SELECT 'region' AS table_name, 'pk' AS constraint_name, 'pk' AS kind,
       (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT r_regionkey k, COUNT(*) n FROM region GROUP BY 1)) AS violations
UNION ALL SELECT 'nation', 'pk', 'pk', (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT n_nationkey k, COUNT(*) n FROM nation GROUP BY 1))
UNION ALL SELECT 'customer', 'pk', 'pk', (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT c_custkey k, COUNT(*) n FROM customer GROUP BY 1))
UNION ALL SELECT 'supplier', 'pk', 'pk', (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT s_suppkey k, COUNT(*) n FROM supplier GROUP BY 1))
UNION ALL SELECT 'part', 'pk', 'pk', (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT p_partkey k, COUNT(*) n FROM part GROUP BY 1))
UNION ALL SELECT 'orders', 'pk', 'pk', (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM (SELECT o_orderkey k, COUNT(*) n FROM orders GROUP BY 1))
UNION ALL SELECT 'nation', 'n_regionkey', 'fk', (SELECT COUNT(*) FROM nation WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM region WHERE r_regionkey IS NOT NULL))
UNION ALL SELECT 'customer', 'c_nationkey', 'fk', (SELECT COUNT(*) FROM customer WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nation WHERE n_nationkey IS NOT NULL))
UNION ALL SELECT 'supplier', 's_nationkey', 'fk', (SELECT COUNT(*) FROM supplier WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM nation WHERE n_nationkey IS NOT NULL))
UNION ALL SELECT 'orders', 'o_custkey', 'fk', (SELECT COUNT(*) FROM orders WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL))
UNION ALL SELECT 'lineitem', 'l_orderkey', 'fk', (SELECT COUNT(*) FROM lineitem WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL))
UNION ALL SELECT 'lineitem', 'l_partkey', 'fk', (SELECT COUNT(*) FROM lineitem WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM part WHERE p_partkey IS NOT NULL))
UNION ALL SELECT 'lineitem', 'l_suppkey', 'fk', (SELECT COUNT(*) FROM lineitem WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM supplier WHERE s_suppkey IS NOT NULL))
UNION ALL SELECT 'lineitem', 'ship_after_order', 'rule', (SELECT COUNT(*) FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE NOT (l_shipdate >= o_orderdate))
"""


# --------------------------------------------------------------------------- queries

def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open or pending orders of an urgent-class priority priced 100,000 to 200,000."""
    return (_t(spark, data_dir, "orders")
            .filter(F.col("o_orderstatus").isin("O", "P")
                    & F.col("o_orderpriority").startswith("1-")
                    & F.col("o_totalprice").between(100000, 200000)))


FILTER_ORDERS_SQL = """
SELECT * FROM orders
WHERE o_orderstatus IN ('O', 'P') AND starts_with(o_orderpriority, '1-')
  AND o_totalprice BETWEEN 100000 AND 200000
"""


def _revenue_by_nation(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                       region: DataFrame) -> DataFrame:
    # nation and region are the fixed-size dimension tables; Spark broadcasts
    # them from their measured size, so the only shuffles are orders-customer
    # and the final aggregate.
    joined = (orders.select("o_custkey", "o_totalprice")
              .join(customer.select("c_custkey", "c_nationkey"),
                    F.col("o_custkey") == F.col("c_custkey"))
              .join(nation.select("n_nationkey", "n_name", "n_regionkey"),
                    F.col("c_nationkey") == F.col("n_nationkey"))
              .join(region.select("r_regionkey", "r_name"),
                    F.col("n_regionkey") == F.col("r_regionkey")))
    return (joined.groupBy("r_name", "n_name")
                  .agg(F.countDistinct("o_custkey").alias("customers"),
                       F.count(F.lit(1)).alias("orders"),
                       F.sum(_money("o_totalprice")).cast("decimal(38,2)").alias("revenue")))


def revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and nation: distinct ordering customers, orders and summed order prices."""
    t = {n: _t(spark, data_dir, n) for n in ("orders", "customer", "nation", "region")}
    return _revenue_by_nation(t["orders"], t["customer"], t["nation"], t["region"])


REVENUE_BY_NATION_SQL = """
SELECT r_name, n_name, COUNT(DISTINCT o_custkey) AS customers, COUNT(*) AS orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name, n_name
"""


def validated_revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As revenue_by_nation, counting only customers whose balance is not negative."""
    t = {n: _t(spark, data_dir, n) for n in ("orders", "customer", "nation", "region")}
    valid = t["customer"].filter(~F.coalesce(F.col("c_acctbal") < 0, F.lit(False)))
    return _revenue_by_nation(t["orders"], valid, t["nation"], t["region"])


VALIDATED_REVENUE_BY_NATION_SQL = """
SELECT r_name, n_name, COUNT(DISTINCT o_custkey) AS customers, COUNT(*) AS orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM orders JOIN (SELECT * FROM customer WHERE c_acctbal >= 0 OR c_acctbal IS NULL) c ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name, n_name
"""


def urgent_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's number of 1-URGENT orders, zero when there are none.

    Orders are counted per customer key before the join, so the outer join
    matches one row per key.
    """
    urgent = (_t(spark, data_dir, "orders")
              .filter((F.col("o_orderpriority") == "1-URGENT") & F.col("o_custkey").isNotNull())
              .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("_n")))
    customers = _t(spark, data_dir, "customer").select("c_custkey")
    return (customers.join(urgent, customers["c_custkey"] == urgent["o_custkey"], "left")
                     .select("c_custkey", F.coalesce(F.col("_n"), F.lit(0)).alias("urgent_orders")))


URGENT_ORDERS_PER_CUSTOMER_SQL = """
SELECT c_custkey, COUNT(o_custkey) AS urgent_orders
FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND o_orderpriority = '1-URGENT'
GROUP BY c_custkey
"""


def customers_with_large_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one order priced above 490,000 (EXISTS as a semi join)."""
    large = _t(spark, data_dir, "orders").filter(F.col("o_totalprice") > 490000).select("o_custkey")
    customers = _t(spark, data_dir, "customer")
    return customers.join(large, customers["c_custkey"] == large["o_custkey"], "left_semi")


CUSTOMERS_WITH_LARGE_ORDER_SQL = """
SELECT * FROM customer c
WHERE EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_totalprice > 490000)
"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no lineitem row (NOT EXISTS as an anti join)."""
    lines = _t(spark, data_dir, "lineitem").select("l_orderkey")
    orders = _t(spark, data_dir, "orders")
    return orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM orders o WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys with at least 15 orders."""
    return (_t(spark, data_dir, "orders").filter(F.col("o_custkey").isNotNull())
            .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("order_count"))
            .filter(F.col("order_count") >= 15))


FREQUENT_CUSTOMERS_SQL = """
SELECT o_custkey, COUNT(*) AS order_count FROM orders WHERE o_custkey IS NOT NULL
GROUP BY o_custkey HAVING COUNT(*) >= 15
"""


def dearest_part_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts priced at their brand's maximum, ties kept.

    The brand maximum is an aggregate joined back on brand, which keeps a
    brand with many parts spread over many tasks (a window per brand would
    put each brand in one task).
    """
    parts = (_t(spark, data_dir, "part").select("p_partkey", "p_brand", "p_retailprice")
             .filter(F.col("p_brand").isNotNull() & F.col("p_retailprice").isNotNull()))
    top = parts.groupBy("p_brand").agg(F.max("p_retailprice").alias("_max"))
    return (parts.join(top, "p_brand")
                 .filter(F.col("p_retailprice") == F.col("_max"))
                 .select("p_partkey", "p_brand", "p_retailprice"))


DEAREST_PART_PER_BRAND_SQL = """
SELECT p_partkey, p_brand, p_retailprice FROM part p
WHERE p_brand IS NOT NULL AND p_retailprice IS NOT NULL
  AND p_retailprice = (SELECT MAX(p_retailprice) FROM part q WHERE q.p_brand = p.p_brand)
"""


def customer_year_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ordering in 1995 and in 1996: union, both, and 1995 only.

    One grouped pass marks each customer's years; the three sets are then
    read off the marks, instead of three separate set operations that would
    each shuffle both sides.
    """
    orders = (_t(spark, data_dir, "orders")
              .filter(F.col("o_custkey").isNotNull() & in_years(F.col("o_orderdate"), 1995, 1996)))
    marks = orders.groupBy("o_custkey").agg(
        F.max(F.col("o_orderdate") < year_start(1996)).alias("a"),
        F.max(F.col("o_orderdate") >= year_start(1996)).alias("b"))
    sets = F.filter(F.array(F.lit("union"),
                            F.when(F.col("a") & F.col("b"), F.lit("both")),
                            F.when(F.col("a") & ~F.col("b"), F.lit("only_1995"))),
                    lambda s: s.isNotNull())
    return marks.select(F.explode(sets).alias("set_name"), "o_custkey")


CUSTOMER_YEAR_SETS_SQL = """
WITH a AS (SELECT DISTINCT o_custkey FROM orders WHERE o_custkey IS NOT NULL AND year(o_orderdate) = 1995),
     b AS (SELECT DISTINCT o_custkey FROM orders WHERE o_custkey IS NOT NULL AND year(o_orderdate) = 1996)
SELECT 'union' AS set_name, o_custkey FROM (SELECT * FROM a UNION SELECT * FROM b)
UNION ALL SELECT 'both', o_custkey FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT 'only_1995', o_custkey FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""


def top_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most expensive orders, ties by order key, NULL prices last."""
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc_nulls_last()]
    top = _t(spark, data_dir, "orders").select("o_orderkey", "o_totalprice").orderBy(*order).limit(k)
    # The window sees only the k rows left after the top-k.
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("position").cast("int"), "o_orderkey", "o_totalprice")


TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS position,
       o_orderkey, o_totalprice
FROM orders ORDER BY o_totalprice DESC NULLS LAST, o_orderkey LIMIT 10
"""

SEGMENT_VIEW_NAME = "order_segments"
SEGMENT_COUNTS_SQL = f"""
SELECT c_mktsegment, COUNT(*) AS order_count FROM {SEGMENT_VIEW_NAME} GROUP BY c_mktsegment
"""


def segment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per market segment, through SQL over a named view of orders joined to customers."""
    orders = _t(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customers = _t(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    orders.join(customers, orders["o_custkey"] == customers["c_custkey"]) \
          .createOrReplaceTempView(SEGMENT_VIEW_NAME)
    return spark.sql(SEGMENT_COUNTS_SQL)


SEGMENT_VIEW_SQL = """
SELECT c_mktsegment, COUNT(*) AS order_count FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY c_mktsegment
"""


def customer_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by market segment and order year, with subtotals and a grand total."""
    orders = _t(spark, data_dir, "orders").select("o_custkey", "o_totalprice", "o_orderdate")
    customers = _t(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    joined = (orders.join(customers, orders["o_custkey"] == customers["c_custkey"])
              .select("c_mktsegment", F.year("o_orderdate").alias("order_year"), "o_totalprice"))
    totals = joined.groupBy("c_mktsegment", "order_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_money("o_totalprice")).cast("decimal(38,2)").alias("_revenue"))
    rolled = totals.rollup("c_mktsegment", "order_year").agg(
        F.grouping_id().alias("_g"), F.sum("_n").alias("orders"),
        F.sum("_revenue").cast("decimal(38,2)").alias("revenue"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "c_mktsegment",
                         F.col("order_year").cast("int"), "orders", "revenue")


CUSTOMER_ORDER_ROLLUP_SQL = """
SELECT CAST(CASE grouping(c_mktsegment, order_year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       c_mktsegment, CAST(order_year AS INTEGER) AS order_year, COUNT(*) AS orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM (SELECT c_mktsegment, year(o_orderdate) AS order_year, o_totalprice
      FROM orders JOIN customer ON o_custkey = c_custkey)
GROUP BY ROLLUP (c_mktsegment, order_year)
"""


# --------------------------------------------------------------------------- changes

def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders up to 1998 plus the new-keyed rows of the 1998-1999 orders, written to a new path."""
    orders = _t(spark, data_dir, "orders")
    target = orders.filter(F.col("o_orderdate") < year_start(1999))
    batch = orders.filter(in_years(F.col("o_orderdate"), 1998, 1999))
    path = tables.save(changes.insert_rows(target, batch, "o_orderkey"),
                       work_path(spark, "orders-inserted"))
    return spark.read.parquet(path)


INSERT_ROWS_SQL = """
WITH target AS (SELECT * FROM orders WHERE o_orderdate < TIMESTAMP '1999-01-01'),
     batch AS (SELECT * FROM orders WHERE o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '2000-01-01'),
     once AS (SELECT o_orderkey FROM batch WHERE o_orderkey IS NOT NULL GROUP BY 1 HAVING COUNT(*) = 1)
SELECT * FROM target
UNION ALL
SELECT * FROM batch b WHERE o_orderkey IN (SELECT o_orderkey FROM once)
  AND NOT EXISTS (SELECT 1 FROM target t WHERE t.o_orderkey = b.o_orderkey)
"""


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with status P set to F, written to a new path."""
    orders = _t(spark, data_dir, "orders")
    updated = changes.update_rows(orders, F.col("o_orderstatus") == "P",
                                  {"o_orderstatus": F.lit("F")})
    path = tables.save(updated, work_path(spark, "orders-updated"))
    return spark.read.parquet(path)


UPDATE_ROWS_SQL = """
SELECT o_orderkey, o_custkey, CASE WHEN o_orderstatus = 'P' THEN 'F' ELSE o_orderstatus END AS o_orderstatus,
       o_totalprice, o_orderdate, o_orderpriority FROM orders
"""


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers with a negative balance, their orders and those orders' lines.

    The remaining tables are written to new paths; returns rows before and
    after per table, counted from the written snapshots.
    """
    names = ["customer", "orders", "lineitem"]
    t = {n: _t(spark, data_dir, n) for n in names}
    left = changes.delete_cascade(t, ORDER_MODEL, "customer", F.col("c_acctbal") < 0,
                                  materialize=checkpointed)
    base = work_path(spark, "order-cascade")
    def task(n):
        return lambda: (t[n].count(), spark.read.parquet(tables.save(left[n], f"{base}/{n}")).count())
    done = tables.run_concurrently({n: task(n) for n in names})
    rows = [(n, *done[n]) for n in names]
    return _counts_frame(spark, rows)


def _counts_frame(spark: SparkSession, rows) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("rows_before", T.LongType(), False),
                           T.StructField("rows_after", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


DELETE_CASCADE_SQL = """
WITH dc AS (SELECT c_custkey FROM customer WHERE c_acctbal < 0),
     do_ AS (SELECT o_orderkey FROM orders WHERE o_custkey IN (SELECT c_custkey FROM dc))
SELECT 'customer' AS table_name, (SELECT COUNT(*) FROM customer) AS rows_before,
       (SELECT COUNT(*) FROM customer WHERE NOT COALESCE(c_acctbal < 0, FALSE)) AS rows_after
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM orders),
       (SELECT COUNT(*) FROM orders WHERE o_custkey IS NULL OR o_custkey NOT IN (SELECT c_custkey FROM dc))
UNION ALL SELECT 'lineitem', (SELECT COUNT(*) FROM lineitem),
       (SELECT COUNT(*) FROM lineitem WHERE l_orderkey IS NULL OR l_orderkey NOT IN (SELECT o_orderkey FROM do_ WHERE o_orderkey IS NOT NULL))
"""
