"""Bucketed per-group operators equal plain windows, also when one group holds most rows."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relata.operators import ordered


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Made-up events: group 0 is hot and holds about 60% of the rows,
        # and a third of its rows share one time.
        g = 0 if rng.random() < 0.6 else rng.randint(1, 40)
        t = 100 if g == 0 and rng.random() < 0.33 else rng.randint(0, 200)
        rows.append((g, t, i, rng.randint(-50, 50)))
    return spark.createDataFrame(rows, "g int, t int, id int, v int")




def _plain(events, fn, name):
    w = Window.partitionBy("g").orderBy("t", "id")
    return {(r["id"]): r[name] for r in events.withColumn(name, fn(w)).collect()}


def test_hot_group_spreads_over_buckets(events):
    sizes = [r["n"] for r in ordered.range_buckets(events, ["g"], ["t", "id"], 8)
             .filter(F.col("g") == 0).groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) >= 4 and max(sizes) < 0.5 * sum(sizes)


def test_position(events):
    got = {r["id"]: r["pos"] for r in ordered.position_in_group(events, ["g"], ["t", "id"], "pos").collect()}
    assert got == _plain(events, lambda w: F.row_number().over(w), "pos")


def test_running_sum(events):
    got = {r["id"]: r["s"] for r in ordered.running_sum(events, ["g"], ["t", "id"], "v", "s").collect()}
    assert got == _plain(events, lambda w: F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), "s")


def test_previous_and_next(events):
    prev = {r["id"]: r["p"] for r in ordered.previous_value(events, ["g"], ["t", "id"], "v", "p").collect()}
    assert prev == _plain(events, lambda w: F.lag("v").over(w), "p")
    nxt = {r["id"]: r["n"] for r in ordered.next_value(events, ["g"], ["t", "id"], "v", "n").collect()}
    assert nxt == _plain(events, lambda w: F.lead("v").over(w), "n")


def test_buckets_serve_several_steps_and_null_groups(events):
    rows = events.withColumn("g", F.when(F.col("g") != 0, F.col("g")))  # the hot group has no name
    buckets = ordered.range_buckets(rows, ["g"], ["t", "id"], 8)
    nxt = ordered.next_value(buckets, ["g"], ["t", "id"], "v", "n")
    got = ordered.position_in_group(nxt.filter("id % 3 > 0"), ["g"], ["t", "id"], "pos").collect()
    w = Window.partitionBy("g").orderBy("t", "id")
    expected = (rows.withColumn("n", F.lead("v").over(w)).filter("id % 3 > 0")
                .withColumn("pos", F.row_number().over(w)).collect())
    assert {r["id"]: (r["n"], r["pos"]) for r in got} == {r["id"]: (r["n"], r["pos"]) for r in expected}


def test_only_groups_cut_by_a_bucket_edge_are_summarized(events):
    buckets = ordered.range_buckets(events, ["g"], ["t", "id"], 8)
    spans = {r["g"] for r in buckets.groupBy("g").agg(F.countDistinct("_b").alias("n")).filter("n > 1").collect()}
    assert 0 in spans
    assert {r["g"] for r in ordered._cut_groups(buckets, ["g"]).select("g").distinct().collect()} == spans


def test_top_k(events):
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r["g"], r["k"]): r["id"] for r in
           ordered.top_k_per_group(events, ["g"], order, 3, "k").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    exp = {(r["g"], r["k"]): r["id"] for r in
           events.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= 3).collect()}
    assert got == exp


def test_dense_rank_top(events):
    got = {r["id"]: r["rank"] for r in ordered.dense_rank_top(events, ["g"], "v", 2).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    exp = {r["id"]: r["rank"] for r in
           events.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= 2).collect()}
    assert got == exp


def test_as_of_takes_the_last_value_known(spark):
    """One group holds most rows; another has no history, and NULL is a group like any other."""
    rng = random.Random(2)
    names = ["a"] * 8 + ["b", "c", None]
    history = [(rng.choice(names[:-2] + [None]), rng.randrange(300), version, f"v{version}") for version in range(60)]
    facts = [(i, rng.choice(names), rng.randrange(300)) for i in range(500)]
    got = ordered.as_of(spark.createDataFrame(facts, "id int, name string, at int"),
                        spark.createDataFrame(history, "name string, since int, version int, value string"),
                        ["name"], "at", "since", "version", ["value"])
    expected = {i: max(((since, version, value) for n, since, version, value in history if n == name and since <= at),
                       default=(None,))[-1] for i, name, at in facts}
    assert got.columns == ["id", "name", "at", "value"] and {r.id: r.value for r in got.collect()} == expected
