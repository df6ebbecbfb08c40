"""Jobs over the text tables: each applies one operator to a whole table.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from relata.llm.bpe import BpeCodec
from relata.llm.exact_dedup import exact_groups
from relata.llm.language_model import score_texts
from relata.llm.mixing import mix_plan
from relata.llm.quality import QualityModel
from relata.llm.simhash import near_groups
from relata.llm.vantage import nearest
from relata.llm.warc import read_archives, write_archives
from relata.session import work_path
from relata.sources.tables import load


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the equal text that stays, the size of its group, whether it stays, and the text's digest."""
    return exact_groups(load(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near copies."""
    return near_groups(load(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the tokens and of the text decoded from them."""
    docs = load(spark, data_dir, "documents")
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), docs)
    coded = docs.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score and class; a third of the ids is held out from training."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = QualityModel(spark, docs, labels.filter(fold("doc_id", 3) != 1))
    return (docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    return mix_plan(load(spark, data_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its probability under a language model; a tenth of the ids is held out from training."""
    docs = load(spark, data_dir, "documents")
    scored = score_texts(docs, docs.filter(fold("doc_id", 10) != 0)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its record as read back from the archives that all pages are written to."""
    folder = work_path(spark, "archives")
    manifest = write_archives(load(spark, data_dir, "pages"), folder)
    return read_archives(manifest, folder, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, the 20 others with the largest inner product."""
    return nearest(load(spark, data_dir, "embeddings"), "id % 20 = 0").withColumnRenamed("id", "vec_id")
