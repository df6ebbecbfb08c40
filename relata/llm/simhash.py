"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

A fingerprint of 64 bits is cut into 32 segments of 2 bits, and the number of
set bits in each segment places it in a 32-dimensional grid. Changing one bit
moves a fingerprint by one step along one axis, so the Manhattan distance of
two places never exceeds the number of differing bits. Fingerprints within
``2r`` bits therefore share a grid cell within ``r`` steps of both. Those
alone in all their cells have no partner; the others are compared bit by bit.
Two random fingerprints fall into one cell once in 2^45 times, so billions of
documents still leave few to compare but the near copies.

That exact comparison does not form pairs. Two fingerprints differ in at most
``2r`` bits exactly when some 64-bit value lies within ``r`` bits of both.
Fingerprints around the same value are linked to the smallest of them, which
keeps every connection, and at most 65 of them can surround one value when
``r`` is 1, however many near copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from operator import getitem

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.llm.exact_dedup import one_row_each
from relata.llm.words import column_bytes
from relata.operators.components import connected_components
from relata.session import checkpointed

SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: bit i is 1 if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(getitem, repeat(joined), spans), repeat(SEED)),
                         dtype="<u8", count=n)
    ones = sum(np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, n, _BLOCK))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t, shingle) for t in column_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])


def simhash(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row. Texts without words, nulls included, have fingerprint 0."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(partial(_fingerprints, shingle=shingle), f"id {kind}, fingerprint long")


def _print_of(shingle: int):
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in column_bytes(texts)], pa.int64())
    return prints


def _cell(bits: Column) -> Column:
    """Set bits of each 2-bit segment, as a binary number in the segment's own place."""
    low, high = (x.bitwiseAND(0x5555555555555555) for x in (bits, F.shiftrightunsigned(bits, 1)))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _cells_within_one(cell: Column) -> Column:
    """The cell and those one step away along one axis; counts stay from 0 to 2."""
    steps = []
    for i in range(0, 64, 2):
        count = F.shiftrightunsigned(cell, i).bitwiseAND(3)
        # 0 and 1 differ in the count's last bit, 1 and 2 in both.
        steps += [F.when(count < 2, cell.bitwiseXOR(F.lit(_signed(1 << i)))),
                  F.when(count > 0, cell.bitwiseXOR(F.lit(_signed(3 << i))))]
    return F.array_compact(F.array(cell, *steps))


def _values_within_one(bits: Column) -> Column:
    return F.array(bits, *[bits.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])


def _around(prints: DataFrame, start: Column, within_one, radius: int) -> DataFrame:
    """(fingerprint, spot) for every spot within ``radius`` steps."""
    spots = prints.select("fingerprint", start.alias("spot"))
    for step in range(radius):
        spots = spots.select("fingerprint", F.explode(within_one(F.col("spot"))).alias("spot"))
        spots = spots.distinct() if step else spots
    return spots


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (src, dst) that connect the distinct fingerprints within ``max_bits`` of each other.

    Not every close pair is an edge, but every close pair is connected by
    edges between close pairs.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: pairs meet half way between their fingerprints")
    radius = max_bits // 2
    cells = _around(prints, _cell(F.col("fingerprint")), _cells_within_one, radius)
    shared = (cells.groupBy("spot").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .filter("a < b").select("spot"))
    near = checkpointed(cells.join(shared, "spot", "left_semi").select("fingerprint").distinct())
    met = _around(near, F.col("fingerprint"), _values_within_one, radius)
    hub = F.min("fingerprint").over(Window.partitionBy("spot"))
    return (met.select(hub.alias("src"), F.col("fingerprint").alias("dst"))
            .filter((F.col("src") != F.col("dst"))
                    & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)).distinct())


def _near_rows(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint, component, component_id) of every row; component is a fingerprint, also where ids are null."""
    prints = checkpointed(simhash(docs, shingle, id_col, text_col))
    each = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("_first")))
    parts = connected_components(near_links(each, max_bits))
    placed = each.join(parts.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    return prints.join(placed.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Rows are in one component when a chain of fingerprints, each within
    ``max_bits`` of the next, connects them; component_id is the smallest id
    in it. Null ids are smaller than none: a component has a null id only if
    all its ids are null. Rows without words share fingerprint 0. An empty
    table gives an empty result.
    """
    return _near_rows(docs, shingle, max_bits, id_col, text_col).select("id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id, and of its rows one with the smallest fingerprint."""
    groups = _near_rows(docs, shingle, max_bits, id_col, text_col)
    first = F.col("id").eqNullSafe(F.col("component_id"))
    best = groups.filter(first).groupBy("component").agg(F.min("fingerprint").alias("_best"))
    rows = groups.join(best, "component").select("id", F.col("fingerprint").alias("key"),
                                                 (first & (F.col("fingerprint") == F.col("_best"))).alias("stays"))
    return one_row_each(docs, _print_of(shingle)(F.col(text_col).cast("string")), rows, id_col)
