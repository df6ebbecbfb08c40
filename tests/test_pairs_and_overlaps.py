"""Open rows and parts bought together, against brute force on small tables with crowded groups."""

import datetime
import itertools
import random

import pytest

from relata import session
from relata.operators.open_spans import open_at_start
from relata.plans.baskets import together
from tests.conftest import assert_rows_match


@pytest.mark.parametrize("node_bits", [1, 6])
def test_open_at_start(spark, node_bits):
    draw, first = random.Random(3), datetime.datetime(2026, 1, 1)

    def hour(n):
        return None if n is None else first + datetime.timedelta(hours=n)

    rows = []
    for key in range(400):
        start = draw.randrange(60)
        end = None if draw.random() < 0.01 else start + draw.randrange(-2, 5)
        rows.append((draw.choice([1, 1, 1, 2, 3]), key, start, end))
    rows += [(4, 400, 1, 2), (4, 401, 2, 2), (4, 402, 2, None), (4, 403, 2, 3)]  # a return at the same hour is in time
    odd = [(None, 500, first, None), (4, 501, None, None)]
    table = spark.createDataFrame([(g, k, hour(s), hour(e)) for g, k, s, e in rows] + odd,
                                  "box long, id long, since timestamp_ntz, until timestamp_ntz")
    expected = []
    for group, key, start, _ in rows:
        open_ = [(s, k) for g, k, s, e in rows if g == group and (s, k) < (start, key) and (e is None or e > start)]
        if open_:
            expected.append((group, key, len(open_), max(open_)[1]))
    assert_rows_match(open_at_start(table, "box", "since", "until", "id", node_bits).collect(), expected)
    assert open_at_start(table.limit(0), "box", "since", "until", "id", node_bits).isEmpty()


@pytest.mark.parametrize("most_parts", [0, 4, 1000])
def test_parts_in_large_orders(spark, most_parts):
    draw = random.Random(5)
    orders = {o: set(draw.sample(range(12), draw.randrange(1, 9))) for o in range(40)} | {40: set(range(200))}
    rows = [(o, p) for o, parts in orders.items() for p in parts] * 2 + [(None, 1), (1, None)]
    expected = []
    for a, b in itertools.combinations(range(200), 2):
        both, n_a, n_b = (sum(want <= parts for parts in orders.values()) for want in ({a, b}, {a}, {b}))
        if both >= 2 and both * len(orders) > n_a * n_b:
            expected.append((a, b, both, both * len(orders) / (n_a * n_b)))
    table = spark.createDataFrame(rows, "o long, p long")
    assert_rows_match(together(table, "o", "p", most_parts).collect(), expected)


def test_more_pairs_are_formed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    table = spark.createDataFrame([(o, p) for o in range(5) for p in range(20)], "o long, p long")
    plan = together(table, "o", "p")._jdf.queryExecution().executedPlan().toString()
    assert ", 96), REPARTITION_BY_NUM" in plan  # 5 orders with 190 pairs each
