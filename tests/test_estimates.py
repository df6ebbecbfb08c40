"""Sketch-based queries stay within their error bounds of the exact answers."""

import pytest

from relata.plans import catalogue, circulation, stewardship
from tests.conftest import duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_borrowers_within_five_percent(spark, root, data):
    d = f"{root}/{data}"
    got = {r[0]: r[1] for r in catalogue.approx_distinct_borrowers(spark, d).collect()}
    exp = dict(duck(d).sql("SELECT c.title_id, COUNT(DISTINCT l.patron_id) FROM loans l "
                           "JOIN copies c USING (copy_id) GROUP BY 1").fetchall())
    assert set(got) == set(exp)
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exp.items())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, root, data):
    d = f"{root}/{data}"
    got = {r[0]: r[1] for r in catalogue.heavy_hitter_titles(spark, d).collect()}
    exact = dict(duck(d).sql("SELECT c.title_id, COUNT(*) FROM (SELECT DISTINCT * FROM loans) l "
                             "JOIN copies c USING (copy_id) GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert all(t in got for t, c in exact.items() if c >= 0.001 * n)
    assert all(exact[t] >= 0.0005 * n and abs(exact[t] - e) <= 0.0005 * n for t, e in got.items())


def test_duration_quantiles_rank_bounds(spark, root):
    d = f"{root}/sf0.01"
    rows = circulation.approx_loan_duration_quantiles(spark, d).collect()
    durations = {}
    for b, us in duck(d).sql("SELECT branch_id, date_diff('microsecond', loaned_at, returned_at) FROM "
                             "(SELECT DISTINCT * FROM loans) WHERE returned_at >= loaned_at").fetchall():
        durations.setdefault(b, []).append(us / 86400e6)
    assert {r["branch_id"] for r in rows} == set(durations)
    for r in rows:
        values = sorted(durations[r["branch_id"]])
        n = len(values)
        assert r["loans"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            ranks = [i for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_column_profile(spark, root):
    d = f"{root}/odd"
    rows = stewardship.column_profile(spark, d).collect()
    assert len(rows) == 73
    for r in rows:
        t, c = r["table_name"], r["column_name"]
        n, nulls, distinct = duck(d).sql(f'SELECT COUNT(*), COUNT(*) - COUNT("{c}"), COUNT(DISTINCT "{c}") '
                                         f'FROM {t}').fetchall()[0]
        assert (r["rows"], r["nulls"]) == (n, nulls)
        assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct
