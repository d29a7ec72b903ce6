"""Audit how text filters interact: what each of them removes, in every order in which they may be applied.

Documents arrive as a stream of files, and every micro-batch takes the next
ones.  Four of the filters judge a text by itself.  The fifth removes copies,
all but the one with the smallest id, and a later batch may bring a smaller id.
So the state of the stream holds the smallest id of each different text.  When
a smaller one arrives, the document that had it is taken back from the counters
of its part of the corpus and put in again as a copy.

What every order removes follows from the final counters: for each part, the
number of documents that fail each combination of filters.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.llm.words import RunHashes, text_slices
from tillroll.sources.tables import shared_scratch

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Files in a micro-batch.
BATCH_FILES = 64
# Texts whose state is kept together, which spares a call of Python code for each of them.
PAGE_TEXTS = 16

# A group of documents as the counters see it: its part of the corpus, and whether its labels call it good or toxic.
GROUP = "part string, good int, toxic int"
PAGE = "texts array<binary>, ids array<long>, parts array<string>, good array<int>, toxic array<int>"

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CAPITAL = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARK = np.isin(np.arange(256), list(b"#$%&*|"))


def failed_filters(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bits of the filters A to D that each text in ``raw`` fails.

    A: under 50 words; B: under 65% of its words are different; C: over 5% of
    its characters are capital letters from A to Z; D: holds one of ``#$%&*|``.
    """
    def of_texts(found: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(found)])[starts])

    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[starts] = True
    solid = np.concatenate([[False], ~_BLANK[raw], [False]])
    begins = np.flatnonzero(solid[1:-1] & (edge[:-1] | ~solid[:-2]))
    ends = np.flatnonzero(solid[1:-1] & (edge[1:] | ~solid[2:])) + 1
    words = RunHashes(raw).of(begins, ends)
    first = np.searchsorted(begins, starts)
    total = np.diff(first)
    different = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
    fails = [total < 50, 100 * different < 65 * total,
             100 * of_texts(_CAPITAL[raw]) > 5 * of_texts((raw & 0xC0) != 0x80), of_texts(_MARK[raw]) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, part, the text's hash and the filters that it fails by itself, for each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, raw, starts in text_slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("doc_id", "part", "hash")), pa.array(failed_filters(raw, starts))],
                    names=["doc_id", "part", "hash", "failed"])

    text = F.coalesce("text", F.lit(""))
    last = F.lit((1 << 63) - 1)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("hash"), text.alias("text")).mapInArrow(
        run, "doc_id long, part string, hash binary, failed int")


def combined(rows: DataFrame) -> DataFrame:
    """Documents that differ in nothing but their id become one row, so that a frequent text is few rows in each task."""
    keys = [c for c in rows.columns if c != "doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys).aggregate([("doc_id", "min"), ("doc_id", "count")])
            yield from groups.select([*keys, "doc_id_min", "doc_id_count"]).rename_columns([*keys, "doc_id", "n"]).to_batches()

    types = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join(f"{c} {types[c]}" for c in keys) + ", doc_id long, n long")


def update_page(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new documents into the state of their texts; yield by how much the counters change."""
    firsts = {}
    if state.exists:
        texts, *groups = state.get
        firsts = dict(zip(map(bytes, texts), zip(*groups, strict=True), strict=True))
    changes: Counter = Counter()

    def put(group: tuple, failed: int, n: int) -> None:
        changes[*group, failed] += n

    for frame in frames:
        for text, failed, doc_id, n, *group in frame[["hash", "failed", "doc_id", "n", "part", "good", "toxic"]].itertuples(index=False):
            text, group = bytes(text), tuple(group)
            put(group, failed | COPY, n)
            old = firsts.get(text)
            if old is None or (doc_id, *group) < old:
                put(group, failed | COPY, -1)
                put(group, failed, 1)
                if old is not None:
                    put(old[1:], failed, -1)
                    put(old[1:], failed | COPY, 1)
                firsts[text] = (doc_id, *group)
    state.update((list(firsts), *map(list, zip(*firsts.values(), strict=True))))
    yield pd.DataFrame([(*key, n) for key, n in changes.items() if n], columns=["part", "good", "toxic", "failed", "n"])


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batch_files: int = BATCH_FILES) -> DataFrame:
    """Stream all files under ``path``: part, good, toxic, failed and n, the number of such documents.

    Each batch writes its changes to the counters under its own number, so one
    that is repeated after a failure counts once.
    """
    docs = spark.read.parquet(path)
    pages = docs.count() // PAGE_TEXTS + 1
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    # A stream takes a single file only as the match of a pattern.
    files = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", batch_files).parquet(f"{path[:-1]}[{path[-1]}]")
    labelled = judged(files).join(flags, "doc_id", "left").fillna(0, ["good", "toxic"])
    changes = combined(labelled).withColumn("page", F.pmod(F.xxhash64("hash"), F.lit(pages))).groupBy("page").applyInPandasWithState(
        update_page, f"{GROUP}, failed int, n long", PAGE, "update", GroupStateTimeout.NoTimeout)
    root = f"{shared_scratch(spark)}/tillroll-filter-audit-{uuid.uuid4().hex[:12]}"

    def save(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "good", "toxic", "failed").agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/changes/batch={number}")

    changes.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    found = spark.read.schema(f"{GROUP}, failed int, n long").option("recursiveFileLookup", True).parquet(f"{root}/changes")
    return found.groupBy("part", "good", "toxic", "failed").agg(F.sum("n").alias("n")).where("n > 0")


def interactions(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters does to each part, from the result of :func:`count_failures`."""
    steps = [(order, i + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(c) for c in order[:i]))
             for order in map("".join, permutations(FILTERS)) for i, name in enumerate(order)]
    table = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"), F.lit(f).alias("own"), F.lit(e).alias("earlier"))
                      for o, s, f, e in steps])
    combinations = counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"), F.sum(F.col("toxic") * F.col("n")).alias("toxic"))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0
    # In as many orders does one of the filters that remove a document come first.
    first_in = F.lit(len(steps) // len(FILTERS)) / F.bit_count("failed")

    def total(amount: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast("long")

    return combinations.select("*", F.inline(table)).groupBy("part", "filter_order", "step").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", F.col("failed") == F.col("own")).alias("unique_fails"), total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"),
        F.coalesce(F.sum(F.when(fails, F.col("n") * first_in)), F.lit(0)).cast("long").alias("shapley"))


def audit(spark: SparkSession, path: str, labels: DataFrame, batch_files: int = BATCH_FILES) -> DataFrame:
    """Audit the five filters on the Parquet table ``path`` (doc_id, text, source) with ``labels`` (doc_id, quality, toxic).

    One row per part (a source; null counts as the empty string), order of the
    filters and step: kept after it, removed by it, redundant (fail its filter
    but were gone before), unique_fails (fail no other filter), good_lost and
    toxic_lost (removed by it though labelled good, or toxic), shapley (removed
    by its filter in all orders together).  A null text counts as empty, a null
    doc_id as the largest.  Of rows with equal text and id, one is the first and
    the others are copies.  An empty table gives no rows.
    """
    return interactions(count_failures(spark, path, labels, batch_files))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters on all documents."""
    return audit(spark, f"{folder}/documents.parquet", spark.read.parquet(f"{folder}/labels.parquet"))
