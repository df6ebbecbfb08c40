"""Nearest neighbours and hard negatives against a comparison of every pair."""

import math

import numpy as np
import pytest

from relata.llm.negatives import hard_negatives
from relata.llm.vantage import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def rows_of(spark, path):
    return [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(path).select("vec_id", "embedding", "label").collect()]


def usable(vector, zero):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and (zero or any(vector))


def expected_neighbours(rows, step, k):
    rows = [(i, v) for i, v, _ in rows if i is not None and usable(v, zero=False)]
    found = {}
    for query, a in rows:
        if query % step == 0:
            scored = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != query and len(a) == len(b)]
            found[query] = [i for _, i in sorted(scored)[:k]]
    return found


def expected_negatives(rows, step):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and usable(v, zero=True)]
    found = []
    for anchor, a, own in whole:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, b, label in whole if i != anchor and len(a) == len(b))
        for minus, positive, _ in [row for row in scored if row[2] == own][:5]:
            hard = [row for row in scored if row[2] != own and 80 * -minus <= 100 * -row[0] <= 100 * -minus][:5]
            found += [(anchor, positive, rank + 1, i, -minus, -score) for rank, (score, i, _) in enumerate(hard)]
    return sorted(found)


def grouped(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.id)
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.fixture(scope="module")
def made_up(spark):
    """Few distinct vectors of small whole numbers, so that ties and copies abound, and odd rows among them."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist(), int(rng.integers(3))) for i in range(600)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0], 0) for i in range(600, 800)]
    rows += [(800, None, 1), (810, [], 1), (820, [0.0] * 4, 1), (830, [1.0, None, 0.0, 0.0], 1), (840, [float("nan")] * 4, 1),
             (850, [float("inf"), 0.0, 0.0, 0.0], 1), (860, [1.0, 1.0], 1), (870, [2.0, 1.0], 2), (880, [1.0, 1.0, 1.0, 1.0], None),
             (None, [1.0, 1.0, 1.0, 1.0], 1), (900, [300.0, -70000.5, 1.0, 2.0], 2)]
    rows += rows[:40]
    return rows[:-40], spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_exact_search_finds_all_neighbours(spark, root, data):
    path = f"{root}/{data}/embeddings.parquet"
    assert grouped(nearest(spark.read.parquet(path), "id % 20 = 0", factor=1.0)) == expected_neighbours(rows_of(spark, path), 20, 20)


def test_neighbours_with_ties_and_odd_rows(made_up):
    rows, table = made_up
    assert grouped(nearest(table, "id % 10 = 0", k=7, factor=1.0)) == expected_neighbours(rows, 10, 7)
    assert nearest(table.limit(0), "id % 10 = 0").count() == 0


def test_recall_of_relaxed_search(spark, root):
    path = f"{root}/sf0.1/embeddings.parquet"
    found = grouped(nearest(spark.read.parquet(path), "id % 20 = 0"))
    expected = expected_neighbours(rows_of(spark, path), 20, 20)
    assert set(found) == set(expected)
    assert sum(len(set(found[q]) & set(expected[q])) for q in found) >= 0.9 * sum(map(len, expected.values()))


def test_negatives(spark, root, made_up):
    def found(df, anchors):
        return sorted(map(tuple, hard_negatives(df, anchors).collect()))
    rows, table = made_up
    assert found(table, "id % 10 = 0") == expected_negatives(rows, 10)
    assert found(table.limit(0), "id % 10 = 0") == []
    for data in ("odd", "sf0.1"):
        path = f"{root}/{data}/embeddings.parquet"
        assert found(spark.read.parquet(path), "id % 100 = 0") == expected_negatives(rows_of(spark, path), 100)
