"""Streaming jobs over made-up arrival files, stopped and restarted part way."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.sources.schemas import LIBRARY_DECLARED
from relata.streaming import daily, loans, patron_feed, payments

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def _loan(i, branch, hours, recorded_hours, returned=None, patron=7, due_days=28):
    loaned = T0 + dt.timedelta(hours=hours)
    return (i, 100 + i, patron, branch, loaned, loaned + dt.timedelta(days=due_days),
            returned, 0, "desk", T0 + dt.timedelta(hours=recorded_hours))


# Made-up loans in arrival order; loan 3 is delivered twice across a batch
# boundary, loan 6 is a late row for an early hour.
LOANS = [
    [_loan(1, 1, 0, 1), _loan(2, 1, 0.5, 1), _loan(3, 2, 2, 3)],
    [_loan(3, 2, 2, 3), _loan(4, 2, 5, 6, returned=T0 + dt.timedelta(hours=30))],
    [_loan(5, 1, 7, 8, patron=None), _loan(6, 1, 0.2, 9, due_days=5000)],
]


def _land(spark, rows, schema, landing, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    stamp = time.time() - 1000 + index
    for name in os.listdir(landing):
        full = os.path.join(landing, name)
        if name.endswith(".parquet") and os.path.getmtime(full) > stamp + 100:
            os.utime(full, (stamp, stamp))


def _run_halves(spark, batches, schema, start):
    landing = tempfile.mkdtemp(prefix="landing-")
    cut = len(batches) // 2 or 1
    for first, part in ((0, batches[:cut]), (cut, batches[cut:])):
        for i, rows in enumerate(part):
            _land(spark, rows, schema, landing, first + i)
        q = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing))
        q.awaitTermination()
        assert q.exception() is None
    return landing


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="stream-run-")


def test_ingest_drops_repeats_across_restart(spark, run_dir):
    schema = LIBRARY_DECLARED["loans"]
    _run_halves(spark, LOANS, schema, lambda s: loans.ingest_loans(s, f"{run_dir}/t", f"{run_dir}/c"))
    ids = sorted(r["loan_id"] for r in spark.read.schema(schema).parquet(f"{run_dir}/t").collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_hourly_counts_include_late_rows(spark, run_dir):
    _run_halves(spark, LOANS, LIBRARY_DECLARED["loans"],
                lambda s: loans.hourly_branch_loans(s, f"{run_dir}/t", f"{run_dir}/c"))
    got = {(r["branch_id"], r["hour_start"]): r["loans"] for r in
           loans.read_hourly_branch_loans(spark, f"{run_dir}/t").collect()}
    assert got == {(1, T0): 3, (2, T0 + dt.timedelta(hours=2)): 1, (2, T0 + dt.timedelta(hours=5)): 1,
                   (1, T0 + dt.timedelta(hours=7)): 1}


def test_open_loans(spark, run_dir):
    _run_halves(spark, LOANS, LIBRARY_DECLARED["loans"],
                lambda s: loans.open_loans_per_branch(s, f"{run_dir}/t", f"{run_dir}/c", "2026-04-01 00:00:00"))
    got = {r["branch_id"]: (r["open_loans"], r["overdue_loans"]) for r in
           loans.read_open_loans_per_branch(spark, f"{run_dir}/t").collect()}
    assert got == {1: (4, 3), 2: (1, 1)}


def test_daily_summary_equals_full_recompute(spark, run_dir):
    _run_halves(spark, LOANS, LIBRARY_DECLARED["loans"],
                lambda s: daily.maintain_daily_circulation(s, f"{run_dir}/s", f"{run_dir}/d", f"{run_dir}/c"))
    got = sorted(tuple(r) for r in daily.read_daily_circulation(spark, f"{run_dir}/d").collect())
    every = spark.createDataFrame([r for b in LOANS for r in b], LIBRARY_DECLARED["loans"]) \
        .withColumn("day", F.to_date("loaned_at"))
    exp = sorted(tuple(r) for r in daily.summarize_days(every).select(
        "branch_id", "day", "loans", "patrons", "returned", "open").collect())
    assert got == exp


def test_double_charges(spark, run_dir):
    schema = LIBRARY_DECLARED["payments"]
    at = dt.datetime(2026, 5, 1, 12)
    fee = Decimal("2.50")
    # Made-up payments: 2 repeats 1, 5 repeats 1 in a later batch, 4 differs only by a NULL method;
    # 9 arrives before the smaller 8 it repeats, and 7 before both.
    batches = [[(1, 7, 10, "late_fee", fee, "EUR", at, None), (2, 7, 10, "late_fee", fee, "EUR", at, None),
                (3, 8, None, "membership", fee, "EUR", at, "card"), (9, 9, 11, "refund", fee, "EUR", at, "card")],
               [(4, 7, 10, "late_fee", fee, "EUR", at, "cash"), (5, 7, 10, "late_fee", fee, "EUR", at, None),
                (6, 8, None, "membership", fee, "EUR", at, "card"), (8, 9, 11, "refund", fee, "EUR", at, "card")],
               [(7, 9, 11, "refund", fee, "EUR", at, "card")]]
    _run_halves(spark, batches, schema, lambda s: payments.flag_double_charges(s, f"{run_dir}/t", f"{run_dir}/c"))
    got = sorted(tuple(r) for r in payments.read_double_charges(spark, f"{run_dir}/t").collect())
    assert got == [(2, 1), (5, 1), (6, 3), (8, 7), (9, 7)]


def test_patron_feed_late_older_change_never_wins(spark, run_dir):
    schema = LIBRARY_DECLARED["patron_changes"]
    snap = spark.createDataFrame([(1, "Ann", "Lee", None, 1, "active"), (2, "Bo", "Ng", None, 2, "active")],
                                 "patron_id bigint, first_name string, last_name string, email string, "
                                 "home_branch_id int, status string")
    t = dt.datetime(2026, 8, 1)
    # Made-up changes: the newer update of patron 1 arrives before an older one.
    batches = [[(11, 1, "U", t + dt.timedelta(days=2), "Anna", "Lee", None, 1, "active"),
                (12, 2, "D", t, None, None, None, None, None)],
               [(10, 1, "U", t, "Annie", "Lee", None, 1, "active"),
                (13, 3, "I", t, "Cy", "Ox", None, 3, "active"),
                (13, 3, "I", t, "Cy", "Ox", None, 3, "active"),
                (14, 3, "X", t, "bad", "op", None, 3, "active")]]
    _run_halves(spark, batches, schema,
                lambda s: patron_feed.apply_patron_feed(s, f"{run_dir}/ch", f"{run_dir}/q", f"{run_dir}/c"))
    got = sorted(tuple(r) for r in patron_feed.current_patrons(spark, snap, f"{run_dir}/ch").collect())
    assert got == [(1, "Anna", "Lee", None, 1, "active"), (3, "Cy", "Ox", None, 3, "active")]
    assert [r["change_id"] for r in spark.read.parquet(f"{run_dir}/q").collect()] == [14]


def _change(i, patron, day, name, op="U"):
    return i, patron, op, dt.datetime(2026, 8, day), name, "Lee", None, 1, "active"


def test_patron_feed_reads_the_same_after_compaction(spark, run_dir):
    schema = LIBRARY_DECLARED["patron_changes"]
    snap = spark.createDataFrame([(1, "Ann", "Lee", None, 1, "active"), (2, "Bo", "Ng", None, 2, "active")],
                                 "patron_id bigint, first_name string, last_name string, email string, "
                                 "home_branch_id int, status string")
    # Made-up changes: after the compaction of the first batches, an older change of patron 1 and a newer one of 2 arrive.
    batches = [[_change(1, 1, 9, "Anna"), _change(2, 2, 1, "Bob")], [_change(3, 3, 2, "Cy", "I")], [_change(4, 2, 3, "Bert")],
               [_change(5, 1, 4, "Annie"), _change(6, 2, 5, "Rob")]]
    landing = tempfile.mkdtemp(prefix="landing-")
    folded = None
    for i, rows in enumerate(batches):
        _land(spark, rows, schema, landing, i)
        q = patron_feed.apply_patron_feed(spark.readStream.schema(schema).parquet(landing), f"{run_dir}/ch",
                                          f"{run_dir}/q", f"{run_dir}/c")
        q.awaitTermination()
        if i in (1, 2):
            folded = patron_feed.compact(spark, f"{run_dir}/ch", f"{run_dir}/folded-{i}", folded)
    kept = sorted((r["patron_id"], r["batch_id"]) for r in spark.read.parquet(folded).collect())
    assert kept == [(1, 0), (2, 0), (3, 1)]  # the newest batch of that time stays out
    whole = sorted(tuple(r) for r in patron_feed.current_patrons(spark, snap, f"{run_dir}/ch").collect())
    after = sorted(tuple(r) for r in patron_feed.current_patrons(spark, snap, f"{run_dir}/ch", folded).collect())
    assert after == whole
    assert [(r[0], r[1]) for r in whole] == [(1, "Anna"), (2, "Rob"), (3, "Cy")]


def test_a_payment_batch_run_again_changes_nothing(spark, run_dir):
    schema = LIBRARY_DECLARED["payments"]
    at = dt.datetime(2026, 5, 1, 12)
    # Made-up payments of one signature, and one batch without any.
    batches = [[(i, 7, 10, "late_fee", Decimal("2.50"), "EUR", at, None) for i in ids] for ids in ((5, 6), (), (3, 9), (4, 4))]
    for n, rows in enumerate(batches):
        for _ in range(2):
            payments.flag_batch(spark, spark.createDataFrame(rows, schema), n, f"{run_dir}/t")
    got = sorted(tuple(r) for r in payments.read_double_charges(spark, f"{run_dir}/t").collect())
    assert got == [(4, 3), (5, 3), (6, 3), (9, 3)]


def test_state_store_settings_hold_for_the_stream_only(spark, run_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    _run_halves(spark, LOANS[:1], LIBRARY_DECLARED["loans"], lambda s: loans.ingest_loans(s, f"{run_dir}/t", f"{run_dir}/c"))
    assert spark.conf.get(key) == before
    with open(f"{run_dir}/c/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_double_charges_with_ids_arriving_in_descending_order(spark, run_dir):
    schema = LIBRARY_DECLARED["payments"]
    # Made-up payments of one signature without a time; each id but the last few is below all before it.
    batches = [[(i, 7, 10, "late_fee", Decimal("2.50"), "EUR", None, None) for i in ids]
               for ids in ((50, 40), (30,), (20, 10), (60, 70, 15))]
    _run_halves(spark, batches, schema, lambda s: payments.flag_double_charges(s, f"{run_dir}/t", f"{run_dir}/c"))
    got = {r["payment_id"]: r["original_payment_id"] for r in payments.read_double_charges(spark, f"{run_dir}/t").collect()}
    assert got == {i: 10 for i in (15, 20, 30, 40, 50, 60, 70)}
