"""Small shared steps of the corpus operators: stored intermediate tables and distributed running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import shared_scratch

# Pattern of one word, and of the blanks between words.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
BLOCK_ROWS = 1000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later jobs then read files instead of repeating the work, also after an
    executor is lost.
    """
    path = f"{shared_scratch(df.sparkSession)}/tillroll-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(a: Column, b: Column) -> Column:
    """Equality for joins on columns that may be null."""
    return a.eqNullSafe(b)


def block_count(rows: int) -> int:
    return rows // BLOCK_ROWS + 1


def block_of(order: Column, blocks: int) -> Column:
    """Map an evenly spread 64-bit ``order`` value to one of ``blocks`` ranges of it."""
    return F.floor((F.shiftright(order, 32) + F.lit(1 << 31)) * F.lit(blocks) / F.lit(float(1 << 32))).cast("long")


def sum_before(amount: str, groups: list[str], order: list[str]) -> Column:
    """Sum of ``amount`` over the earlier rows of the same group; 0 for the first."""
    w = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(w), F.lit(0))
