"""Declared schemas on load, snapshots, schema evolution and plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import types as T

from relata.operators import evolution
from relata.plans import catalogue, circulation, orders, patron_feed, patrons, stewardship
from relata.sources import tables
from relata.sources.schemas import LIBRARY_DECLARED, LIBRARY_TABLES


def test_enforce_schema_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "a bigint, b string")
    declared = T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])
    with pytest.raises(tables.SchemaMismatch, match="t.c"):
        tables.enforce_schema(df, declared, "t")
    bad = T.StructType([T.StructField("b", T.IntegerType())])
    with pytest.raises(tables.SchemaMismatch, match="t.b"):
        tables.enforce_schema(df, bad, "t")
    wider = T.StructType([T.StructField("a", T.LongType())])
    assert tables.enforce_schema(spark.createDataFrame([(1,)], "a int"), wider, "t").dtypes == [("a", "bigint")]


def test_library_tables_read_as_declared(spark, root):
    for name in LIBRARY_TABLES:
        df = tables.read_declared(spark, f"{root}/sf0.001", name, LIBRARY_DECLARED[name])
        assert df.schema == LIBRARY_DECLARED[name]


def test_save_refuses_existing_path(spark, tmp_path):
    df = spark.range(3)
    path = str(tmp_path / "t")
    tables.save(df, path)
    with pytest.raises(Exception):
        tables.save(df, path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_save_table_round_trip_keeps_rows(spark, root):
    got = {r["o_orderstatus"]: r["n"] for r in orders.save_table(spark, f"{root}/odd").collect()}
    exp = {r["o_orderstatus"]: r["count"] for r in
           spark.read.parquet(f"{root}/odd/orders.parquet").groupBy("o_orderstatus").count().collect()}
    assert got == exp


def test_schema_evolution_steps(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    steps = [evolution.RenameColumn("b", "c"), evolution.RetypeColumn("a", T.LongType()),
             evolution.AddColumn("d", T.BooleanType(), False)]
    new = evolution.evolve_schema(schema, steps)
    assert [(f.name, f.dataType.simpleString()) for f in new.fields] == [("a", "bigint"), ("c", "string"),
                                                                          ("d", "boolean")]
    df = evolution.rewrite(spark.createDataFrame([(1, "x")], schema), steps)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in new.fields]
    assert tuple(df.first()) == (1, "x", False)
    with pytest.raises(ValueError):
        evolution.evolve_schema(schema, [evolution.RetypeColumn("b", T.IntegerType())])


def test_schema_evolution_job(spark, root):
    rows = stewardship.schema_evolution(spark, f"{root}/sf0.001").collect()
    by = {(r["table_name"], r["column_name"]): r for r in rows}
    assert by[("patrons", "library_card")]["change"] == "rename"
    assert by[("titles", "pub_year")]["data_type"] == "bigint"
    assert ("loans", "channel") not in by


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLAN_QUERIES = [orders.revenue_by_nation, orders.customer_year_sets, circulation.patron_loan_gaps,
                circulation.branch_pairs_shared_patrons, circulation.payments_running_total,
                catalogue.top_titles_per_branch, catalogue.genre_subtree_circulation,
                patron_feed.patron_history, patrons.duplicate_patrons, stewardship.validate_library_model]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=lambda q: q.__name__)
def test_plans_have_no_cartesian_product_or_row_udf(spark, root, query):
    plan = _plan(query(spark, f"{root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, root):
    plan = _plan(orders.filter_orders(spark, f"{root}/sf0.001"))
    for pushed in ("In(o_orderstatus, [O,P])", "StringStartsWith(o_orderpriority,1-)",
                   "GreaterThanOrEqual(o_totalprice,100000.0)", "LessThanOrEqual(o_totalprice,200000.0)"):
        assert pushed in plan
    plan = _plan(circulation.top_borrowers_per_branch(spark, f"{root}/sf0.001"))
    assert "ReadSchema: struct<loan_id:bigint,patron_id:bigint,loaned_at:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(loaned_at,2026-01-01T00:00)" in plan
