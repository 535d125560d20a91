"""Embeddings and what they are similar to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.neighbors import nearest_vectors
from tessera.plans.tables import load


def embeddings_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most similar to each embedding, by the cosine between them."""
    found = nearest_vectors(load(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
