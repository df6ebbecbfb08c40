"""A word index of the catalogue, and look-ups in it.

The index is stored in folders by first character and sorted by word within
them, in small row groups. A look-up opens the files of one folder, and of
these reads only the row groups whose range of words holds the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions.text import search_words
from relata.plans.library import lib
from relata.session import work_path

ROW_GROUP_BYTES = 1 << 20
INDEX_SCHEMA = "word string, title_id bigint, in_title int, in_authors int, records bigint, initial string"


def word_index(titles: DataFrame) -> DataFrame:
    """(word, title_id, in_title, in_authors, records): how often each record holds each of its words.

    ``records`` is the number of records that hold the word. NULL titles, authors and entries hold none.
    """
    places = [(F.col("title"), 1, 0), (F.array_join("authors", "\n"), 0, 1)]
    found = None
    for text, title, authors in places:
        words = titles.select(F.explode(search_words(text)).alias("word"), "title_id",
                              F.lit(title).alias("t"), F.lit(authors).alias("a"))
        found = words if found is None else found.unionByName(words)
    postings = found.groupBy("word", "title_id").agg(F.sum("t").cast("int").alias("in_title"),
                                                     F.sum("a").cast("int").alias("in_authors"))
    records = postings.groupBy("word").agg(F.count("*").alias("records"))
    return postings.join(records, "word")


def save_index(index: DataFrame, path: str) -> str:
    """Write an index so that looking up a word reads little of it."""
    (index.withColumn("initial", F.substring("word", 1, 1)).repartitionByRange("word", "title_id")
     .sortWithinPartitions("initial", "word", "title_id")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("initial").parquet(path))
    return path


def load_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def look_up(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Records that hold every word of ``text``, with how often they hold them; none for a text without words."""
    words = spark.range(1).select(F.array_distinct(search_words(F.lit(text))).alias("words")).first().words
    # The first characters come from the words here, so that only their folders are listed and read.
    held = load_index(spark, path).filter(F.col("initial").isin([w[0] for w in words]) & F.col("word").isin(words))
    return (held.groupBy("title_id").agg(F.count("*").alias("_words"), F.sum("in_title").alias("in_title"),
                                         F.sum("in_authors").alias("in_authors"))
            .filter(F.col("_words") == len(words)).drop("_words"))


def catalogue_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word index of titles and authors, and return it."""
    path = save_index(word_index(lib(spark, data_dir, "titles")), work_path(spark, "search-index"))
    return load_index(spark, path).drop("initial")
