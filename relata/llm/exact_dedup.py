"""Exact deduplication of a batch of documents against immutable snapshots.

A snapshot holds one entry per distinct text already taken in, in buckets by
digest, and one static filter per bucket. The digests of a new batch are
first grouped among themselves, so each is looked up once however often it
repeats. The filters then screen them: those that no filter knows are new,
and only the rest are joined with the snapshot's buckets, where the texts
themselves are compared byte by byte.

Texts are equal when identical after lower-casing A-Z. Null counts as empty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from relata.llm import fuse_filter
from relata.llm.words import column_bytes
from relata.session import checkpointed, work_path

BUCKET_ROWS = 200_000
FILTER_SCHEMA = "bucket int, seed long, segment long, segments long, slots binary"


def _digests(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.lower() for t in column_bytes(batch.column(1))]
        columns = {"id": batch.column(0),
                   "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())}
        if with_text:
            columns["folded"] = pa.array(texts, pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """(id, text_sha256) of every row and, ``with_text``, folded: the lower-cased text in UTF-8."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(partial(_digests, with_text=with_text),
                             f"id {kind}, text_sha256 string" + ", folded binary" * with_text)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)).cast("int")


def _key():
    return F.xxhash64(F.col("text_sha256"), F.lit("key"))


def _build_filter(rows: pd.DataFrame) -> pd.DataFrame:
    made = fuse_filter.build(rows["key"].to_numpy(np.int64).view(np.uint64))
    return pd.DataFrame([{"bucket": rows["bucket"].iloc[0], **made}])


def _screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    known = np.zeros(len(rows), dtype=bool)
    for made in filters.to_dict("records"):
        known |= fuse_filter.contains(made, keys)
    return rows.loc[known, ["text_sha256"]]


def grouped(batch: DataFrame) -> DataFrame:
    """One row per digest of a batch: the largest id and the number of rows."""
    return batch.groupBy("text_sha256").agg(F.max("id").alias("last_id"), F.count("*").alias("rows"))


def write_snapshot(batch: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> dict:
    """Write the distinct texts of ``batch`` (from ``digests``) and their filters below ``path``.

    Returns what ``known_digests`` needs to use the snapshot. A bucket has
    about ``bucket_rows`` digests, so a filter stays near 9/8 of that in bytes.
    """
    spark = batch.sparkSession
    entries = batch.groupBy("text_sha256").agg(F.first("folded").alias("folded"))
    entries.write.parquet(f"{path}/entries")
    stored = spark.read.parquet(f"{path}/entries")
    buckets = max(1, math.ceil(stored.count() / bucket_rows))
    (stored.select(_bucket(buckets).alias("bucket"), _key().alias("key"))
     .groupBy("bucket").applyInPandas(_build_filter, FILTER_SCHEMA).write.parquet(f"{path}/filters"))
    return {"path": path, "buckets": buckets}


def known_digests(batch: DataFrame, groups: DataFrame, snapshot: dict, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The digests among ``groups`` whose texts are in the snapshot, byte by byte."""
    spark, buckets = batch.sparkSession, snapshot["buckets"]
    # A batch much larger than the snapshot is cut further, and each piece gets its bucket's filter.
    pieces = max(1, math.ceil(groups.count() / (buckets * bucket_rows)))
    asked = groups.select("text_sha256", _bucket(buckets).alias("bucket"), _key().alias("key"),
                          F.pmod(F.hash("text_sha256"), F.lit(pieces)).alias("piece"))
    filters = spark.read.parquet(f"{snapshot['path']}/filters").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    passed = (asked.groupBy("bucket", "piece").cogroup(filters.groupBy("bucket", "piece"))
              .applyInPandas(_screen, "text_sha256 string"))
    entries = spark.read.parquet(f"{snapshot['path']}/entries").withColumnRenamed("folded", "_stored")
    shown = groups.join(passed, "text_sha256", "left_semi").select(F.col("text_sha256").alias("_sha"), "last_id")
    texts = batch.join(shown, (F.col("text_sha256") == F.col("_sha")) & F.col("id").eqNullSafe(F.col("last_id")),
                       "left_semi")
    return texts.join(entries, "text_sha256").filter("folded = _stored").select("text_sha256").distinct()


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Of equal texts the row with the largest id stays. The table is taken in
    as two batches, split by a hash of the id: the first becomes a snapshot,
    the second is screened against it. Null ids are
    kept only where no equal text has an id. An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    second = F.pmod(F.xxhash64(F.col(id_col)), F.lit(2)) == 1
    rows = checkpointed(digests(docs, id_col, text_col, with_text=False)
                        .withColumn("second", F.pmod(F.xxhash64("id"), F.lit(2)) == 1))
    old, new = (checkpointed(grouped(rows.filter(F.col("second") == part))) for part in (False, True))
    snapshot = write_snapshot(digests(docs.filter(~second), id_col, text_col), work_path(spark, "exact-snapshot"))
    known = checkpointed(known_digests(digests(docs.filter(second), id_col, text_col), new, snapshot))
    # A digest of the second batch that the snapshot does not confirm stays a group of its own.
    new = (new.join(known.withColumn("_known", F.lit(True)), "text_sha256", "left")
           .withColumn("own", F.when(F.col("_known"), 0).otherwise(1)).drop("_known"))
    both = old.withColumn("own", F.lit(0)).unionByName(new)
    totals = both.groupBy("text_sha256", "own").agg(F.max("last_id").alias("keep_id"),
                                                    F.sum("rows").alias("group_size"))
    homes = (old.select("text_sha256", F.lit(0).alias("own"), F.lit(False).alias("second"))
             .unionByName(new.select("text_sha256", "own", F.lit(True).alias("second"))))
    found = homes.join(totals, ["text_sha256", "own"]).drop("own")
    return rows.join(found, ["text_sha256", "second"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def one_row_each(docs: DataFrame, key: Column, rows: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows that do not stay; of those that share id and key, one stays.

    ``rows`` has (id, key, stays) of every row of ``docs``, nulls in ids included. An id
    tells a row apart unless others share it; only for those is ``key`` computed again.
    """
    odd = checkpointed(rows.groupBy("id").agg(F.bool_or("stays").alias("stays"), F.count("*").alias("n"))
                       .filter("not stays or n > 1").select(F.col("id").alias("_id"), "n"))
    held, same = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id")), F.col("id").eqNullSafe(F.col("_id"))
    left, repeated = held.join(odd, same, "left_anti"), odd.filter("n > 1")
    if not repeated.isEmpty():
        stays = rows.filter("stays").join(repeated, same, "left_semi").select(F.col("id").alias("_id"), F.col("key").alias("_key"))
        again = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), key.alias("key")).join(repeated, same, "left_semi")
        left = left.unionByName(again.join(stays.distinct(), same & (F.col("key") == F.col("_key")), "left_semi")
                                .dropDuplicates(["id", "key"]).drop("key"))
    return left.select("row.*")


@F.arrow_udf(StringType())
def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(t.lower()).hexdigest() for t in column_bytes(texts)], pa.string())


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the largest id."""
    rows = exact_groups(docs, id_col, text_col).select("id", F.col("text_sha256").alias("key"), F.col("kept").alias("stays"))
    return one_row_each(docs, _digest(F.col(text_col).cast("string")), rows, id_col)
