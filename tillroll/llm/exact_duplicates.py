"""Find documents with equal texts, and keep the one with the smallest id.

Texts are equal when they agree byte for byte once every run of blanks is one
space.  Documents are grouped by a 128-bit hash of that text.  The bytes then
decide inside each group: the text is part of the grouping key, so two texts
that happen to share a hash stay apart.  Copies are combined before anything
is shuffled, so a text with any number of copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import BLANKS, documents, stored


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def equal_texts(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per text that occurs more than once: hash, sha256, keep_id, group_size, and whether its hash is shared."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("t"))
    classes = texts.groupBy(content_hash(F.col("t")).alias("hash"), "t").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return classes.select("hash", F.sha2("t", 256).alias("sha256"), "keep_id", "group_size")


def find_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every document.

    ``docs`` has doc_id and text; its other columns stay, except those named
    as the added ones.  A null text counts as empty, so empty texts are equal.
    A text that occurs once keeps its own doc_id.  Rows with a null doc_id are
    kept only if no equal text has an id.  Rows that repeat one doc_id and
    text share one verdict.  An empty table gives an empty result.
    """
    text = normalised(F.col("text"))
    groups = stored(
        equal_texts(docs, content_hash).where("group_size > 1")
        .select(F.col("hash").alias("_shared"), F.col("sha256").alias("_sha256"), "keep_id", "group_size"), "equal-texts")
    hashed = docs.drop("keep_id", "group_size", "kept", "text_sha256").select(
        "*", content_hash(text).alias("_hash"), F.sha2(text, 256).alias("text_sha256"))
    found = hashed.join(groups, (F.col("_hash") == F.col("_shared")) & (F.col("text_sha256") == F.col("_sha256")), "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        found.withColumn("keep_id", keep_id)
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .drop("_hash", "_shared", "_sha256")
    )


def copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document of the corpus."""
    return find_copies(documents(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that of the smallest doc_id, in its own columns.

    Of rows that repeat this id and text, one stays.  Rows without an id, and
    rows that share an id but not the text, are judged by their own text.
    """
    copies = stored(
        find_copies(docs.select("doc_id", "text")).where("group_size > 1")
        .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_copied"), "kept"), "copies")
    this_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_copied"))
    hashed = docs.withColumn("_sha256", F.sha2(normalised(F.col("text")), 256))
    left = hashed.join(copies.where("NOT kept").drop("kept").distinct(), this_row, "left_anti")
    repeated = stored(copies.where("kept").groupBy("_id", "_copied").count().where("count > 1").drop("count"), "repeated-rows")
    if repeated.isEmpty():
        return left.drop("_sha256")
    once = left.join(repeated, this_row, "left_semi").dropDuplicates(["doc_id", "_sha256"])
    return left.join(repeated, this_row, "left_anti").unionByName(once).drop("_sha256")
