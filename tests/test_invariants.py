"""Invariants of the jobs that write: nothing lost, nothing doubled, nothing orphaned."""

from pyspark.sql import functions as F

from relata.operators import changes, checks
from relata.plans import orders, patrons, stewardship
from relata.plans.library import distinct_loans, lib
from relata.sources.schemas import LIBRARY_DECLARED, LIBRARY_MODEL, ORDER_MODEL
from relata.session import checkpoint_dir
from tests.conftest import duck


def test_quarantine_parts_add_up(spark, root):
    d = f"{root}/odd"
    out = stewardship.quarantine_loans(spark, d)
    distinct = duck(d).sql("SELECT COUNT(DISTINCT loan_id) FROM loans").fetchall()[0][0]
    assert out.count() == distinct == out.select("loan_id").distinct().count()
    reasons = {r["reasons"] for r in out.filter(~F.col("accepted")).collect()}
    assert "" not in reasons and all(set(x.split(",")) <= set(stewardship.QUARANTINE_REASONS) for x in reasons)


def test_cascade_leaves_no_new_orphans(spark, root):
    d = f"{root}/odd"
    names = ["patrons", "loans", "reservations", "payments"]
    t = {n: lib(spark, d, n) for n in names}
    left = changes.delete_cascade(t, LIBRARY_MODEL, "patrons", F.lower(F.trim("status")) == "closed")

    def orphans(frames):
        report = checks.constraint_report(frames, LIBRARY_MODEL).filter(F.col("kind") == "fk")
        return {(r["table_name"], r["constraint_name"]): r["violations"] for r in report.collect()}

    before, after = orphans(t), orphans(left)
    assert all(after[k] <= before[k] for k in before)
    assert left["patrons"].filter(F.lower(F.trim("status")) == "closed").count() == 0


def test_order_cascade_counts(spark, root):
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in
            orders.delete_cascade(spark, f"{root}/sf0.01").collect()}
    assert rows == {"customer": (1500, 1378), "orders": (15000, 13751), "lineitem": (60000, 54954)}


def test_insert_twice_equals_once(spark, root):
    o = spark.read.parquet(f"{root}/odd/orders.parquet")
    target = o.filter(F.year("o_orderdate") <= 1998)
    batch = o.filter(F.year("o_orderdate").isin(1998, 1999))
    once = changes.insert_rows(target, batch, "o_orderkey")
    twice = changes.insert_rows(once, batch, "o_orderkey")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_twice_equals_distinct_loans(spark, root):
    loans = lib(spark, f"{root}/odd", "loans")
    cutoff = F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")
    target, batch = loans.filter(F.col("recorded_at") < cutoff), loans.filter(F.col("recorded_at") >= cutoff)
    once = changes.upsert_latest(target, batch, "loan_id", "recorded_at")
    twice = changes.upsert_latest(once, batch, "loan_id", "recorded_at")
    expected = distinct_loans(loans)
    rows = [sorted(tuple(r) for r in df.collect()) for df in (once, twice, expected)]
    assert rows[0] == rows[1] == rows[2]


def test_snapshots_read_back_equal(spark, root):
    d = f"{root}/odd"
    rows = {r["table_name"]: r["rows"] for r in orders.load_order_database(spark, d).collect()}
    assert set(rows) == set(ORDER_MODEL.tables)
    assert rows["lineitem"] == duck(d).sql("SELECT COUNT(*) FROM lineitem").fetchall()[0][0]
    back = {r["table_name"]: r["rows"] for r in stewardship.load_library_snapshot(spark, d).collect()}
    assert back == {t: duck(d).sql(f"SELECT COUNT(*) FROM {t}").fetchall()[0][0] for t in LIBRARY_DECLARED}


def test_export_round_trip(spark, root):
    d = f"{root}/odd"
    rows = stewardship.export_loans_partitioned(spark, d).collect()
    assert sum(r["rows"] for r in rows) == duck(d).sql("SELECT COUNT(DISTINCT loan_id) FROM loans").fetchall()[0][0]


def test_clusters_contain_pairs(spark, root):
    d = f"{root}/odd"
    cluster = {r["patron_id"]: r["cluster_id"] for r in patrons.duplicate_patron_clusters(spark, d).collect()}
    for r in patrons.duplicate_patrons(spark, d).collect():
        assert cluster[r["patron_id_a"]] == cluster[r["patron_id_b"]]


def test_work_folder_is_the_session_checkpoint_folder(spark):
    assert checkpoint_dir(spark) == spark.sparkContext._jsc.sc().getCheckpointDir().get()
