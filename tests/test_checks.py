"""Model checks on small hand-made tables, including NULLs and empty input."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.operators import checks, changes
from relata.sources.schemas import DataModel, Reference, TableModel

PARENT = "id bigint, name string"
CHILD = "id bigint, parent_id bigint, amount decimal(18,2)"


@pytest.fixture
def parent(spark):
    return spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], PARENT)


@pytest.fixture
def child(spark):
    return spark.createDataFrame([(10, 1, Decimal("5.00")), (11, 1, Decimal("-1.00")),
                                  (12, 9, Decimal("2.00")), (13, None, None)], CHILD)


def test_duplicate_keys_skip_null(parent):
    assert [tuple(r) for r in checks.duplicate_keys(parent, ["name"]).collect()] == [("a", 2)]


def test_null_counts(parent):
    rows = checks.null_counts(parent, ["name", "id"]).collect()
    assert {r["column_name"]: (r["null_count"], r["row_count"]) for r in rows} == {"name": (2, 4), "id": (0, 4)}


def test_orphans(parent, child):
    assert [r["id"] for r in checks.orphan_rows(child, parent, [("parent_id", "id")]).collect()] == [12]


def test_rule_violations_null_passes(child):
    row = checks.rule_violations(child, {"amount_nonnegative": F.col("amount") >= 0}).first()
    assert (row["rule_name"], row["checked"], row["violations"]) == ("amount_nonnegative", 4, 1)


def test_cardinality(parent, child):
    row = checks.relationship_cardinality(parent, child, "id", "parent_id").first()
    assert (row["parents"], row["min_children"], row["max_children"], row["childless"]) == (4, 0, 2, 3)


def test_split_valid(child):
    split = checks.split_valid(child, {"amount_nonnegative": F.col("amount") >= 0})
    assert sorted(r["id"] for r in checks.accepted_rows(split).collect()) == [10, 12, 13]
    rejected = checks.rejected_rows(split).collect()
    assert [(r["id"], r["failed_rules"]) for r in rejected] == [(11, "amount_nonnegative")]


def test_insert_rows_skips_known_and_repeated_keys(spark, parent):
    batch = spark.createDataFrame([(1, "x"), (5, "y"), (6, "p"), (6, "q")], PARENT)
    out = changes.insert_rows(parent, batch, "id")
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4, 5]
    again = changes.insert_rows(out, batch, "id")
    assert sorted((tuple(r) for r in again.collect()), key=repr) == sorted((tuple(r) for r in out.collect()), key=repr)


def test_update_is_simultaneous(child):
    out = changes.update_rows(child, F.col("amount") < 0,
                              {"id": F.col("parent_id"), "parent_id": F.col("id")})
    rows = {tuple(r) for r in out.collect()}
    assert (1, 11, Decimal("-1.00")) in rows
    assert (10, 1, Decimal("5.00")) in rows and (13, None, None) in rows


def test_delete_cascade(spark, parent, child):
    model = DataModel({"parent": TableModel("parent", None, ("id",)), "child": TableModel("child", None)},
                      (Reference("child", "parent_id", "parent", "id"),))
    left = changes.delete_cascade({"parent": parent, "child": child}, model, "parent", F.col("name") == "a")
    assert sorted(r["id"] for r in left["parent"].collect()) == [3, 4]
    assert sorted(r["id"] for r in left["child"].collect()) == [12, 13]


def test_cascade_rejects_cycle(parent):
    model = DataModel({"parent": TableModel("parent", None, ("id",))},
                      (Reference("parent", "id", "parent", "id"),))
    with pytest.raises(ValueError):
        changes.cascade_order(model, ["parent"], "parent")


def test_upsert_latest_wins_and_is_idempotent(spark):
    schema = "k bigint, v string, at bigint"
    target = spark.createDataFrame([(1, "old", 1), (2, "keep", 5)], schema)
    batch = spark.createDataFrame([(1, "new", 3), (2, "stale", 4), (3, "ins", 1), (3, "ins", 1)], schema)
    once = changes.upsert_latest(target, batch, "k", "at")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "new", 3), (2, "keep", 5), (3, "ins", 1)]
    twice = changes.upsert_latest(once, batch, "k", "at")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_every_check_accepts_empty_input(spark):
    empty_p = spark.createDataFrame([], PARENT)
    empty_c = spark.createDataFrame([], CHILD)
    rule = {"amount_nonnegative": F.col("amount") >= 0}
    assert checks.duplicate_keys(empty_p, ["name"]).count() == 0
    assert [tuple(r) for r in checks.null_counts(empty_p, ["name"]).collect()] == [("name", 0, 0)]
    assert checks.orphan_rows(empty_c, empty_p, [("parent_id", "id")]).count() == 0
    assert tuple(checks.rule_violations(empty_c, rule).first()) == ("amount_nonnegative", 0, 0)
    assert tuple(checks.relationship_cardinality(empty_p, empty_c, "id", "parent_id").first()) == (0, None, None, 0)
    assert checks.split_valid(empty_c, rule).count() == 0
    assert changes.insert_rows(empty_p, empty_p, "id").count() == 0
    assert changes.update_rows(empty_c, F.lit(True), {"amount": F.lit(0)}).count() == 0
    assert changes.upsert_latest(empty_c, empty_c, "id", "amount").count() == 0
