"""Loading, validating, profiling and maintaining the library tables.

Jobs here apply the declared library model (``relata.sources.schemas``):
they enforce schemas on load, report constraint violations, discover keys
and references in the data as given, quarantine bad loans, and write
deduplicated, merged or re-partitioned snapshots to new paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.functions.time import ntz
from relata.operators import changes, checks, evolution, profile
from relata.plans.library import distinct_loans, lib
from relata.session import checkpointed, work_path
from relata.sources import tables
from relata.sources.schemas import LIBRARY_DECLARED, LIBRARY_MODEL, LIBRARY_TABLES

LOAN_COLUMNS = LIBRARY_DECLARED["loans"].fieldNames()
VALIDATED_TABLES = [t for t in LIBRARY_TABLES if t != "patron_changes"]


def _all(spark, data_dir, names=LIBRARY_TABLES):
    return {n: lib(spark, data_dir, n) for n in names}


def load_library_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine tables under their declared schemas and save each as a typed snapshot.

    A missing column or a column stored with a type that cannot be read as
    declared fails the job, naming the table and column.
    """
    return tables.save_snapshots(spark, _all(spark, data_dir), work_path(spark, "library-snapshot"))


LOAD_LIBRARY_SNAPSHOT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in LIBRARY_TABLES)


def validate_library_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per constraint of the library model: keys, unique columns, references, return dates."""
    t = _all(spark, data_dir, VALIDATED_TABLES)
    rule = ("loans", "returned_after_loaned", t["loans"], ~(F.col("returned_at") < F.col("loaned_at")))
    return checks.constraint_report(t, LIBRARY_MODEL, [rule])


def _constraint_sql(model, names, rules) -> str:
    parts = []
    for n in names:
        spec = model.tables[n]
        for key in spec.primary_key:
            parts.append(f"SELECT '{n}' AS table_name, 'pk' AS constraint_name, 'pk' AS kind, "
                         f"(SELECT CAST(COALESCE(SUM(c) FILTER (WHERE k IS NULL OR c > 1), 0) AS BIGINT) FROM "
                         f"(SELECT {key} AS k, COUNT(*) AS c FROM {n} GROUP BY 1)) AS violations")
        for u in spec.unique:
            parts.append(f"SELECT '{n}', '{u}', 'unique', (SELECT CAST(COALESCE(SUM(c) FILTER (WHERE k IS NOT NULL AND c > 1), 0) AS BIGINT) "
                         f"FROM (SELECT {u} AS k, COUNT(*) AS c FROM {n} GROUP BY 1))")
    for r in model.references:
        if r.child in names and r.parent in names:
            parts.append(f"SELECT '{r.child}', '{r.column}', 'fk', (SELECT COUNT(*) FROM {r.child} x "
                         f"WHERE x.{r.column} IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = x.{r.column}))")
    for table, name, cond in rules:
        parts.append(f"SELECT '{table}', '{name}', 'rule', (SELECT COUNT(*) FROM {table} WHERE NOT ({cond}))")
    return "\nUNION ALL ".join(parts)


VALIDATE_LIBRARY_MODEL_SQL = _constraint_sql(
    LIBRARY_MODEL, VALIDATED_TABLES, [("loans", "returned_after_loaned", "NOT (returned_at < loaned_at)")])

QUARANTINE_REASONS = ["no_patron", "unknown_copy", "unknown_branch", "returned_before_loaned"]


def quarantine_split(loans: DataFrame, copies: DataFrame, branches: DataFrame) -> DataFrame:
    """Distinct loans with ``accepted`` and the comma-joined ``reasons`` that failed.

    Repeats are dropped first (partially aggregated before the shuffle); the
    copy and branch lookups are left joins to their distinct keys.
    """
    deduped = distinct_loans(loans)
    known_copies = copies.select("copy_id").distinct().withColumn("_copy", F.lit(True))
    known_branches = branches.select("branch_id").distinct().withColumn("_branch", F.lit(True))
    flagged = deduped.join(known_copies, "copy_id", "left").join(known_branches, "branch_id", "left")
    rules = {
        "no_patron": F.col("patron_id").isNotNull(),
        "unknown_copy": F.col("_copy").isNotNull(),
        "unknown_branch": F.col("_branch").isNotNull(),
        "returned_before_loaned": ~F.coalesce(F.col("returned_at") < F.col("loaned_at"), F.lit(False)),
    }
    split = checks.split_valid(flagged, rules).withColumnRenamed("failed_rules", "reasons")
    return split.select(*LOAN_COLUMNS, "accepted", "reasons")


def quarantine_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loans, write accepted and quarantined loans, and return loan_id, accepted, reasons."""
    split = quarantine_split(lib(spark, data_dir, "loans"), lib(spark, data_dir, "copies"),
                             lib(spark, data_dir, "branches"))
    base = work_path(spark, "loans-quarantine")
    # Both outputs read one checkpointed split, so the loans are deduplicated once.
    back = checkpointed(split)
    tables.save(back.filter(F.col("accepted")).select(*LOAN_COLUMNS), f"{base}/accepted")
    tables.save(back.filter(~F.col("accepted")).select(*LOAN_COLUMNS, "reasons"), f"{base}/quarantined")
    accepted = spark.read.parquet(f"{base}/accepted").select(
        "loan_id", F.lit(True).alias("accepted"), F.lit("").alias("reasons"))
    quarantined = spark.read.parquet(f"{base}/quarantined").select(
        "loan_id", F.lit(False).alias("accepted"), "reasons")
    return accepted.unionByName(quarantined)


QUARANTINE_LOANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT l.loan_id,
        concat_ws(',',
          CASE WHEN l.patron_id IS NULL THEN 'no_patron' END,
          CASE WHEN NOT EXISTS (SELECT 1 FROM copies c WHERE c.copy_id = l.copy_id) THEN 'unknown_copy' END,
          CASE WHEN NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = l.branch_id) THEN 'unknown_branch' END,
          CASE WHEN l.returned_at < l.loaned_at THEN 'returned_before_loaned' END) AS reasons
      FROM l)
SELECT loan_id, reasons = '' AS accepted, reasons FROM r
"""


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per library table, the single flat columns with no NULL and no repeated value."""
    frames = _all(spark, data_dir)
    found = profile.unique_columns({n: (df, profile.flat_columns(df)) for n, df in frames.items()})
    rows = [(t, c, n) for (t, c), n in sorted(found.items())]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("column_name", T.StringType(), False),
                           T.StructField("distinct_values", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


def _flat(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields
            if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]


CANDIDATE_KEY_DISCOVERY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_values FROM {t} "
    f"HAVING COUNT({c}) = COUNT(*) AND COUNT(DISTINCT {c}) = COUNT(*) AND COUNT(*) > 0"
    for t in LIBRARY_TABLES for c in _flat(LIBRARY_DECLARED[t]))


def _id_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields
            if f.name.endswith("_id") and isinstance(f.dataType, (T.IntegerType, T.LongType))]


def foreign_key_discovery(spark: SparkSession, data_dir: str, min_coverage: float = 0.99) -> DataFrame:
    """Pairs of id columns where almost every value of one appears in a unique column of another.

    Parents are integer ``*_id`` columns with no NULL and no repeated value;
    every child column's distinct values meet every parent's values in one
    join on the value.
    """
    frames = _all(spark, data_dir)
    ids = {n: _id_columns(df.schema) for n, df in frames.items()}
    children = {(n, c): frames[n].select(c) for n, cols in ids.items() for c in cols}
    unique = profile.unique_columns({n: (frames[n], cols) for n, cols in ids.items()})
    parents = {(n, c): frames[n].select(c) for (n, c) in unique}
    pairs = profile.reference_coverage(children, parents)
    return (pairs.withColumn("coverage", F.col("matched") / F.col("child_values"))
            .filter((F.col("coverage") >= min_coverage) & (F.col("child_values") >= 1))
            .select("child_table", "child_column", "parent_table", "parent_column", "child_values", "coverage"))


def _fk_discovery_sql() -> str:
    cols = [(t, c) for t in LIBRARY_TABLES for c in _id_columns(LIBRARY_DECLARED[t])]
    parents = "\nUNION ALL ".join(
        f"SELECT '{t}' AS t, '{c}' AS c FROM {t} HAVING COUNT({c}) = COUNT(*) AND COUNT(DISTINCT {c}) = COUNT(*)"
        for t, c in cols)
    values = "\nUNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS t, '{c}' AS c, CAST({c} AS BIGINT) AS v FROM {t} WHERE {c} IS NOT NULL"
        for t, c in cols)
    return f"""
WITH parents AS ({parents}),
vals AS ({values}),
pv AS (SELECT v.t, v.c, v.v FROM vals v JOIN parents p ON p.t = v.t AND p.c = v.c),
tot AS (SELECT t, c, COUNT(*) AS n FROM vals GROUP BY 1, 2),
m AS (SELECT ch.t AS ct, ch.c AS cc, pv.t AS pt, pv.c AS pc, COUNT(*) AS k
      FROM vals ch JOIN pv ON pv.v = ch.v WHERE NOT (ch.t = pv.t AND ch.c = pv.c) GROUP BY 1, 2, 3, 4)
SELECT m.ct AS child_table, m.cc AS child_column, m.pt AS parent_table, m.pc AS parent_column,
       tot.n AS child_values, m.k / tot.n AS coverage
FROM m JOIN tot ON tot.t = m.ct AND tot.c = m.cc WHERE m.k / tot.n >= 0.99
"""


FOREIGN_KEY_DISCOVERY_SQL = _fk_discovery_sql()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact NULLs and estimated distinct values for every top-level column of the nine tables."""
    out = None
    for name, df in _all(spark, data_dir).items():
        p = profile.profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def export_loans_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct loans partitioned by loan year and month, verify the export, count rows per partition.

    Rows are range-partitioned on (year, month, loan_id) before the write,
    so each task writes one contiguous slice -- a few files per partition,
    balanced in size, however uneven the months are. The export is read back
    and compared with the distinct loans by row count and an
    order-independent checksum of every column.
    """
    loans = distinct_loans(lib(spark, data_dir, "loans"))
    keyed = loans.withColumn("loan_year", F.year("loaned_at")).withColumn("loan_month", F.month("loaned_at"))
    path = work_path(spark, "loans-by-month")
    (keyed.repartitionByRange("loan_year", "loan_month", "loan_id")
          .write.partitionBy("loan_year", "loan_month").parquet(path))
    schema = T.StructType(LIBRARY_DECLARED["loans"].fields
                          + [T.StructField("loan_year", T.IntegerType()), T.StructField("loan_month", T.IntegerType())])
    back = spark.read.schema(schema).parquet(path)
    expected, got = checksum(keyed), checksum(back.select(*keyed.columns))
    if expected != got:
        raise RuntimeError(f"export differs from the distinct loans: {expected} != {got}")
    return back.groupBy("loan_year", "loan_month").agg(F.count(F.lit(1)).alias("rows"))


def checksum(df: DataFrame) -> tuple:
    """(rows, sum of 64-bit row hashes) -- equal for equal multisets of rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return row["n"], row["h"]


EXPORT_LOANS_PARTITIONED_SQL = """
SELECT CAST(year(loaned_at) AS INTEGER) AS loan_year, CAST(month(loaned_at) AS INTEGER) AS loan_month, COUNT(*) AS rows
FROM (SELECT DISTINCT * FROM loans) GROUP BY 1, 2
"""

MERGE_CUTOFF = "2026-07-01 00:00:00"


def merge_loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loans recorded from the cutoff on into those recorded before it, latest row winning."""
    loans = lib(spark, data_dir, "loans")
    target = loans.filter(F.col("recorded_at") < ntz(MERGE_CUTOFF))
    batch = loans.filter(F.col("recorded_at") >= ntz(MERGE_CUTOFF))
    merged = changes.upsert_latest(target, batch, "loan_id", "recorded_at")
    path = tables.save(merged, work_path(spark, "loans-merged"))
    return spark.read.parquet(path)


MERGE_LOAN_UPDATES_SQL = "SELECT DISTINCT * FROM loans"

ADHOC_EXAMPLE_SQL = """
SELECT b.code, l.channel, COUNT(DISTINCT l.loan_id) AS loans, COUNT(DISTINCT l.patron_id) AS patrons
FROM loans l JOIN branches b ON b.branch_id = l.branch_id
GROUP BY b.code, l.channel
"""


def register_views(spark: SparkSession, data_dir: str, names=LIBRARY_TABLES) -> list[str]:
    """Register each library table, under its declared schema, as a temporary view of its name."""
    for n in names:
        lib(spark, data_dir, n).createOrReplaceTempView(n)
    return list(names)


def run_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Answer a user's SQL query over the registered library tables."""
    register_views(spark, data_dir)
    return spark.sql(sql)


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example user query: loans and borrowers per branch code and channel."""
    return run_sql(spark, data_dir, ADHOC_EXAMPLE_SQL)


ADHOC_SQL_SQL = ADHOC_EXAMPLE_SQL

SCHEMA_CHANGES = {
    "patrons": [evolution.RenameColumn("card_number", "library_card"),
                evolution.AddColumn("newsletter_opt_in", T.BooleanType(), False)],
    "titles": [evolution.RetypeColumn("pub_year", T.LongType()),
               evolution.AddColumn("edition", T.IntegerType(), None)],
    "loans": [evolution.RetypeColumn("renewals", T.LongType()),
              evolution.RenameColumn("channel", "lending_channel")],
}


def schema_evolution(spark: SparkSession, data_dir: str, steps=None) -> DataFrame:
    """Snapshot tables, evolve their declared schemas and rewrite the snapshots to match.

    Returns one row per table and resulting column: table_name, column_name,
    data_type, the step that produced it ('' when unchanged), and the rows of
    the rewritten snapshot, which must equal the rows of the original.
    """
    steps = steps or SCHEMA_CHANGES
    base = work_path(spark, "schema-evolution")

    def evolve(name: str, table_steps):
        def task():
            v1 = tables.save(lib(spark, data_dir, name), f"{base}/{name}/v1")
            declared = evolution.evolve_schema(LIBRARY_DECLARED[name], table_steps)
            old = spark.read.parquet(v1)
            v2 = tables.save(evolution.rewrite(old, table_steps), f"{base}/{name}/v2")
            new = tables.enforce_schema(spark.read.parquet(v2), declared, name)
            before, after = old.count(), new.count()
            if before != after:
                raise RuntimeError(f"{name}: {before} rows before the rewrite, {after} after")
            touched = {}
            for step in table_steps:
                op, col, _ = evolution.describe(step)
                touched[col.split("->")[-1]] = op
            return [(name, f.name, f.dataType.simpleString(), touched.get(f.name, ""), after)
                    for f in declared.fields]
        return task

    done = tables.run_concurrently({name: evolve(name, s) for name, s in steps.items()})
    rows = [row for name in steps for row in done[name]]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("column_name", T.StringType(), False),
                           T.StructField("data_type", T.StringType(), False),
                           T.StructField("change", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)
