"""Turning raw documents into training tokens.

Five stages run in order. Each takes the documents that the one before kept,
with the columns of the ``documents`` table, and the last returns token ids.
``run`` stores every stage's result in the cluster's shared folder, so a lost
executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, encoding, language, secret_scan, simhash
from tessera.llm.filters import split_by_filter
from tessera.llm.tables import load, stored


def _key() -> Column:
    """What a row is known by: its id and text, as ids may repeat."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("key"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys.id``.

    A filter of fixed size rules out nearly all rows that stay, and those are not
    moved. Only the others are joined with the keys.
    """
    listed = stored(keys.select("id").distinct(), "keys")
    possible, others = split_by_filter(docs, _key(), listed, "id")
    return others.unionByName(possible.join(listed, listed["id"] == _key(), "left_anti"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those whose text is NULL, empty or
    without letters. All others stay, also when no document is labelled with its
    language. An empty table stays empty, and further columns are kept."""
    found = language.identify(_keyed(docs), language.train(docs), "key")
    return _without(docs, found.where("letters = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id,
    and of repeated rows one. Documents with NULL or empty texts are one group. An
    empty table stays empty, and further columns are kept, whatever their names."""
    groups = simhash.near_duplicates(_keyed(docs), id_col="key")
    is_first = (F.col("id") == F.col("component")).alias("is_first")
    found = groups.groupBy("id", is_first).count().where("count > 1 or not is_first")
    listed = stored(found, "near-duplicates")
    possible, others = split_by_filter(docs, _key(), listed, "id")
    dropped = listed.where("not is_first")
    kept = possible.join(dropped, dropped["id"] == _key(), "left_anti")
    return others.unionByName(kept.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages. NULL and empty texts repeat
    none and stay, as does everything if the benchmark is empty. Further columns
    are kept, whatever their names."""
    found = decontamination.contamination(_keyed(docs), load(spark, sf_dir, "benchmark"), "key")
    return _without(docs, found.where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts and correct ``n_chars``. A NULL text stays
    NULL and keeps its ``n_chars``; no row is dropped."""
    length = F.coalesce(F.char_length("text").cast("bigint"), F.col("n_chars"))
    return secret_scan.redact(docs).withColumn("n_chars", length)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: NULL for a NULL text, none for an empty one."""
    return encoding.encode(docs).select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
