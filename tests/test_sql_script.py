"""The exported script runs in an empty database and holds exactly the rows whose references hold."""

import glob

import duckdb
import pytest

from relata.operators.hierarchy import CycleError
from relata.plans.sql_export import EXPORTED, export_library
from relata.session import work_path
from relata.sources.schemas import DataModel, Reference, TableModel
from relata.sources.sql_script import consistent_rows, write_script
from tests.conftest import assert_rows_match, duck


def run_script(path):
    files = sorted(glob.glob(f"{path.removeprefix('file:')}/*/part-*"))
    con = duckdb.connect()
    con.execute("".join(open(f, encoding="utf-8", newline="").read() for f in files))
    return con


def accepted_sql(con):
    """Reject rows in plain SQL until every reference finds its row."""
    for name in EXPORTED.tables:
        con.execute(f"CREATE TEMP TABLE kept_{name} AS SELECT DISTINCT * FROM {name}")
    gone = 1
    while gone:
        gone = sum(con.execute(f"""DELETE FROM kept_{r.child} WHERE {r.column} IS NOT NULL
            AND {r.column} NOT IN (SELECT {r.parent_column} FROM kept_{r.parent})""").fetchone()[0] for r in EXPORTED.references)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_library_script(spark, root, data):
    path = work_path(spark, "script-test")
    counts = {r.table_name: (r.accepted, r.rejected) for r in export_library(spark, f"{root}/{data}", path).collect()}
    made, source = run_script(path), duck(f"{root}/{data}").cursor()
    accepted_sql(source)
    assert len(counts) == 9 and sum(rejected for _, rejected in counts.values())
    for name, (accepted, rejected) in counts.items():
        expected = source.sql(f"SELECT * FROM kept_{name}").fetchall()
        assert_rows_match(made.sql(f"SELECT * FROM {name}").fetchall(), expected)
        assert accepted == len(expected)
        assert [(accepted + rejected,)] == source.sql(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()
    references = made.sql("SELECT * FROM duckdb_constraints() WHERE constraint_type = 'FOREIGN KEY'").fetchall()
    assert len(references) == len(EXPORTED.references)


def test_values_and_chains(spark):
    schema = "id int, parent int, words array<string>, place struct<a: string, b: date>, note string"
    # Made-up texts with what a script could trip over.
    rows = [(1, None, ["O'Hara", None, ""], ("x;--", None), "two\nlines\r\n'quoted' \\n"), (2, 1, [], None, ""),
            (3, 2, None, (None, None), None), (4, 9, None, None, "no parent"), (5, 4, None, None, "child"), (6, 5, None, None, "\U0001f4da č")]
    table = spark.createDataFrame(rows, schema)
    model = DataModel({"t": TableModel("t", table.schema, ("id",))}, (Reference("t", "parent", "t", "id"),))
    kept, path = consistent_rows({"t": table}, model), work_path(spark, "script-test")
    write_script(kept, model, path)
    got = run_script(path).sql("SELECT * FROM t ORDER BY id").fetchall()
    assert got == [(i, p, w, s and dict(zip("ab", s)), n) for i, p, w, s, n in rows[:3]]

    loop = spark.createDataFrame([(1, 2, None, None, None), (2, 1, None, None, None)], schema)
    assert consistent_rows({"t": loop}, model)["t"].count() == 2
    with pytest.raises(CycleError):
        write_script({"t": loop}, model, work_path(spark, "script-test"))
