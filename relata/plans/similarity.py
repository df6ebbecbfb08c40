"""Similar items by their embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.operators.neighbours import most_similar
from relata.sources.tables import load


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding the ten others most similar to it by cosine."""
    return most_similar(load(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
