"""Every order-database query against its SQL statement, on regular and irregular data."""

import pytest

from relata.plans import orders
from tests.conftest import assert_matches_sql

QUERIES = sorted(n[:-4].lower() for n in dir(orders)
                 if n.endswith("_SQL") and hasattr(orders, n[:-4].lower()))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, root, data, name):
    data_dir = f"{root}/{data}"
    assert_matches_sql(getattr(orders, name)(spark, data_dir), data_dir, getattr(orders, name.upper() + "_SQL"))


def test_revenue_by_nation_known_totals(spark, root):
    rows = orders.revenue_by_nation(spark, f"{root}/sf0.001").collect()
    assert len(rows) == 25
    assert sum(r["orders"] for r in rows) == 1500
    assert str(sum(r["revenue"] for r in rows)) == "374446791.61"


def test_typed_load_schema(spark, root):
    df = orders.typed_load(spark, f"{root}/sf0.001")
    types = dict(df.dtypes)
    assert types["o_totalprice"] == "decimal(18,2)" and types["o_orderdate"] == "date"
