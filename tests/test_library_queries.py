"""Every library query with a SQL statement, against that statement, on regular and irregular data."""

import pytest

from relata.plans import (baskets, catalogue, catalogue_merge, circulation, fees, holds, mart, missed_returns, patron_feed, patrons,
                          planning, sessions, stewardship)
from tests.conftest import assert_matches_sql

MODULES = [circulation, catalogue, patrons, patron_feed, stewardship, catalogue_merge, fees, holds, mart, planning, sessions,
           missed_returns, baskets]
CASES = sorted((m.__name__.rsplit(".", 1)[1], n[:-4].lower()) for m in MODULES for n in dir(m)
               if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, n[:-4].lower()))
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_query_matches_sql(spark, root, data, module, name):
    data_dir = f"{root}/{data}"
    mod = BY_NAME[module]
    assert_matches_sql(getattr(mod, name)(spark, data_dir), data_dir, getattr(mod, name.upper() + "_SQL"))
