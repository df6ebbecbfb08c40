"""From raw documents to token ids: filter by quality, deduplicate, mix sources, encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps
with the columns they came with; the last one adds their token ids. ``run``
writes each stage's result to the session's shared folder and reads it again
for the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import exact_dedup, mixing, quality, simhash
from relata.llm.bpe import BpeCodec
from relata.session import work_path
from relata.sources.tables import load


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted(docs, load(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources' words meet their target weights; some come several times."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text as ``token_ids``, in place of a column of that name."""
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), docs)
    return docs.withColumn("token_ids", codec.encode(F.col("text")))


STAGES = [
    ("quality", keep_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
