"""Prepare a text corpus for language-model training, from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``docs`` has
the columns of the table documents; so has the result of every stage but the
last.  :func:`run` writes each result to the shared folder and hands on what it
reads back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_duplicates, mixture, near_duplicates, packing, quality, tables


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the table labels rejects go."""
    return quality.good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the one with the smallest doc_id stays."""
    return exact_duplicates.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays; texts count as such from a similarity of 0.8 on."""
    return near_duplicates.without_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are weighted and put in training order; documents may come up to twice, or in part, or not at all."""
    mixed = mixture.training_order(mixture.mix(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of equal length."""
    return packing.pack_corpus(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = tables.documents(spark, folder)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
