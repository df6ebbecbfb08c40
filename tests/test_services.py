"""Recommendations, search, research export, title merging, similar vectors and forecasts: what SQL alone can't state."""

import datetime
import glob
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from relata.operators.neighbours import most_similar
from relata.plans import catalogue_merge, mart, planning, research_export, search
from relata.plans.library import lib
from relata.session import work_path
from tests.conftest import duck

CUT = "TIMESTAMP '2026-07-01'"
BORROWED = f"""SELECT DISTINCT patron_id, title_id FROM loans JOIN copies USING (copy_id)
               WHERE patron_id IS NOT NULL AND loaned_at {{}} {CUT}"""


def words_of(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if unicodedata.category(c)[0] != "M")
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in bare).split()


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_search_index(spark, root, data):
    titles = lib(spark, f"{root}/{data}", "titles").collect()
    held = [(t.title_id, Counter(words_of(t.title)), Counter(w for a in t.authors or [] for w in words_of(a))) for t in titles]
    records = Counter(w for _, a, b in held for w in {**a, **b})
    expected = {(w, i, a[w], b[w], records[w]) for i, a, b in held for w in {**a, **b}}
    assert {tuple(r) for r in search.catalogue_search_index(spark, f"{root}/{data}").collect()} == expected


def test_looking_up_a_word_reads_little(spark, root):
    rows = [(1, "Čas", ["Novák, Ján"]), (2, "ČAS cas", None), (3, "Čas a more", [None, "Cas"]), (4, "more", [])]
    rows += [(i, f"{chr(97 + i % 26)}{i:05d} kniha", None) for i in range(100, 60_000)]
    path = search.save_index(search.word_index(spark.createDataFrame(rows, "title_id long, title string, authors array<string>")),
                             work_path(spark, "index"))
    found = search.look_up(spark, path, "čas")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (2, 2, 0), (3, 1, 1)]
    assert [r.title_id for r in search.look_up(spark, path, "MORE, cas!").collect()] == [3]
    assert search.look_up(spark, path, " ?").count() == 0
    plan = search.look_up(spark, path, "kniha").select("title_id")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(initial" in plan or "PartitionFilters: [(initial" in plan
    assert "PushedFilters: [" in plan and "word" in plan.split("PushedFilters: [")[1].split("]")[0]
    groups = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path.removeprefix('file:')}/initial=k/*.parquet")]
    ranges = [m.row_group(i).column(0).statistics for m in groups for i in range(m.num_row_groups)]
    assert sum(s.min <= "k00114" <= s.max for s in ranges) <= 1 < len(glob.glob(f"{path.removeprefix('file:')}/initial=*"))


def test_mart_reports_missing_dimension_rows(spark, root):
    facts = mart.build_circulation_mart(spark, f"{root}/sf0.001")
    keys = {name: facts.select(*columns).distinct() for name, columns in mart.DIMENSION_KEYS.items()}
    assert not any(mart.unmatched_facts(facts, keys).values())
    fewer = {**keys, "copies": keys["copies"].filter("copy_id % 2 = 0")}
    assert mart.unmatched_facts(facts, fewer)["copies"] > 0


def test_research_export(spark, root, monkeypatch):
    d = f"{root}/odd"
    key = "made up for this test"
    monkeypatch.setenv(research_export.KEY_VARIABLE, key)
    first, second = ([tuple(r) for r in research_export.pseudonymised_loans_export(spark, d).collect()] for _ in range(2))
    assert Counter(first) == Counter(second) and key not in str(first)
    monkeypatch.delenv(research_export.KEY_VARIABLE)
    other = [tuple(r) for r in research_export.pseudonymised_loans_export(spark, d).collect()]
    assert not {r[0] for r in first if r[0]} & {r[0] for r in other if r[0]}
    plain = duck(d).sql("""
        WITH l AS (SELECT DISTINCT * FROM loans),
        b AS (SELECT patron_id, CAST(year(birth_date) // 10 * 10 AS INTEGER) AS d, home_branch_id AS h
              FROM (SELECT DISTINCT patron_id FROM l WHERE patron_id IS NOT NULL) LEFT JOIN patrons USING (patron_id)),
        c AS (SELECT *, COUNT(*) OVER (PARTITION BY d, h) >= 5 AS common FROM b)
        SELECT l.patron_id, CASE WHEN common THEN d END, CASE WHEN common THEN h END, CAST(date_trunc('month', loaned_at) AS DATE),
               l.branch_id, title_id, channel, renewals
        FROM l LEFT JOIN c ON c.patron_id = l.patron_id LEFT JOIN copies ON copies.copy_id = l.copy_id""").fetchall()
    assert Counter(r[1:] for r in first) == Counter(r[1:] for r in plain)
    assert sorted(Counter(r[0] for r in first if r[0]).values()) == sorted(Counter(r[0] for r in plain if r[0]).values())
    assert sum(r[0] is None for r in first) == sum(r[0] is None for r in plain)


def test_merging_titles_again_changes_nothing(spark, root):
    tables = [lib(spark, f"{root}/odd", t) for t in ("titles", "copies", "reservations")]
    once = catalogue_merge.merge_titles(*tables, work_path(spark, "merged"))
    again = catalogue_merge.merge_titles(*(once[t] for t in ("titles", "copies", "reservations")), work_path(spark, "merged"))
    assert again["removed_titles"].count() == 0 < once["removed_titles"].count()
    for name, before in zip(("titles", "copies", "reservations"), tables):
        assert once[name].exceptAll(again[name]).count() == again[name].exceptAll(once[name]).count() == 0
        assert name == "titles" or once[name].count() == before.count()
    kept = {r.title_id for r in once["titles"].collect()}
    assert not kept & {r.removed_id for r in once["removed_titles"].collect()}


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr("relata.operators.neighbours.CELL_ROWS", 200)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + rng.normal(size=8) / 4).tolist()) for i in range(2400)]
    vectors += [(i, vectors[0][1]) for i in range(3000, 3030)]
    odd = [(4000, None), (4001, []), (4002, [0.0] * 8), (4003, [float("nan")] * 8), (4004, [1.0, None]), (4005, [1.0, 2.0]), (4006, [2.0, 1.0])]
    got = defaultdict(list)
    for r in sorted(most_similar(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")).collect(), key=lambda r: r.position):
        got[r.id].append((r.neighbour_id, r.cosine))
    assert got.pop(4005) == [(4006, pytest.approx(0.8))] and got.pop(4006) == [(4005, pytest.approx(0.8))]
    assert set(got) == {i for i, _ in vectors} and all(len({n for n, _ in found}) == 10 for found in got.values())
    assert [n for n, _ in got[3029]] == [0, *range(3000, 3009)]
    x = np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    tenth = np.sort(cosine, axis=1)[:, -10]
    right = [c >= tenth[at] - 1e-4 for at, (i, _) in enumerate(vectors) for _, c in got[i]]
    assert np.mean(right) >= 0.9
    assert most_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_forecasts_beat_last_year(spark, root, data):
    got = {(r.branch_id, r.month): r.forecast for r in planning.forecast_branch_loans(spark, f"{root}/{data}").collect()}
    actual = {(b, m): n for b, m, n in duck(f"{root}/{data}").sql("""SELECT branch_id, CAST(date_trunc('month', loaned_at) AS DATE),
        COUNT(DISTINCT loan_id) FROM loans GROUP BY 1, 2""").fetchall()}
    branches = {b for b, m in actual if m < datetime.date(2026, 7, 1)}
    assert set(got) == {(b, datetime.date(2026, m, 1)) for b in branches for m in range(7, 13)}
    assert all(math.isfinite(f) and f >= 0 for f in got.values())
    def error(expected):
        return sum(abs(expected(b, m) - actual.get((b, m), 0)) for b, m in got)
    assert error(lambda b, m: got[b, m]) <= error(lambda b, m: actual.get((b, m.replace(year=2025)), 0))
