"""Mergeable sketches for distinct counts.

``distinct_estimate`` uses Spark's DataSketches HLL aggregate. The sketch is
one binary buffer per group, merged across partitions, so a group of any size
costs a bounded amount of memory and shuffle. Values of every type
(including structs and arrays) are first reduced to a 64-bit hash; NULLs are
not counted. With ``lg_k = 14`` the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def distinct_estimate(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in the group (a bigint)."""
    key = F.when(col.isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k))
