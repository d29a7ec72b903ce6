"""Score text quality with a linear model over hashed word n-grams.

Texts are cut into runs of letters, digits and other marks.  Runs and pairs of
neighbours are hashed into a fixed number of slots; a text is the vector of
its slot counts, scaled to length 1.  A logistic regression on these vectors
is trained with follow-the-regularised-leader updates, one text at a time, and
a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import documents
from tillroll.llm.words import fold, mix64, text_slices

SLOTS = 1 << 18
# At most this many labelled texts are learned from, those with the smallest hashes of their ids.
TRAINING_TEXTS = 8000
EPOCHS = 3
# Step size, its smoothing, and the weights' lasso and ridge penalties.
ALPHA, BETA, LASSO, RIDGE = 2.0, 1.0, 0.02, 0.001
KEEP_SCORE = 0.3

_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_KIND[48:58] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of every text in turn; null and blank texts have none."""
    for _, _, raw, starts in text_slices(texts):
        kind = _KIND[raw]
        opens = np.ones(len(raw), dtype=bool)
        opens[1:] = kind[1:] != kind[:-1]
        opens[starts[:-1][starts[:-1] < len(raw)]] = True
        first = np.flatnonzero(opens)
        runs = fold(_LOWER[raw], first)
        seen = kind[first] > 0
        runs, first = runs[seen], first[seen]
        pairs = mix64(runs[:-1] * np.uint64(3) + runs[1:])
        pairs[runs[:-1] == runs[1:]] = 1  # a run that repeats itself is one feature, whatever it is
        cuts = np.searchsorted(first, starts)
        single, double = (runs % np.uint64(SLOTS)).astype(np.int64), (pairs % np.uint64(SLOTS)).astype(np.int64)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            slots, counts = np.unique(np.concatenate([single[a:b], double[a:max(a, b - 1)]]), return_counts=True)
            yield slots, counts / max(1.0, float(np.sqrt(np.square(counts, dtype=np.float64).sum())))


def train(texts: pd.Series, labels: np.ndarray) -> np.ndarray:
    """Weights of the slots, and last the constant, after EPOCHS passes over the labelled texts."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * LASSO - z[at]
        return np.where(np.abs(z[at]) <= LASSO, 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + RIDGE))

    examples = [(np.append(s, SLOTS), np.append(v, 1.0)) for s, v in vectors(pa.array(texts, pa.large_string()))]
    for _ in range(EPOCHS):
        for (at, x), label in zip(examples, labels.tolist(), strict=True):
            w = weights(at)
            slope = (1 / (1 + np.exp(-w @ x)) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(slice(None))


def learn(docs: DataFrame, labels: DataFrame, may_learn: Callable[[Column], Column] | None = None) -> np.ndarray:
    """Train on documents (doc_id, text) that have a label (doc_id, quality: 0 or 1).

    ``may_learn`` says of a doc_id column which rows may be used.  Null ids
    and labels are skipped; of several labels of one id the largest counts.
    Training runs in one task, on TRAINING_TEXTS texts at most.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    if may_learn is not None:
        usable = usable.where(may_learn(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(order=mix64(rows.doc_id.to_numpy().astype(np.uint64))).sort_values(["order", "text"])
        return pd.DataFrame({"weights": [train(rows.text, rows.quality.to_numpy()).astype(np.float32)]})

    found = examples.groupBy().applyInPandas(fit, "weights array<float>").first()
    return np.array(found.weights if found else np.zeros(SLOTS + 1), dtype=np.float64)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the chance that a text is good, to every row of ``docs``.

    ``docs`` has a column text; a column named score is replaced, others stay.
    Null and empty texts get the score of a text without features.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        w = model.value
        sums = np.array([w[s] @ v for s, v in vectors(pa.array(texts, pa.large_string()))]) + w[-1]
        return pd.Series(1 / (1 + np.exp(-sums)))

    return docs.withColumn("score", chance("text"))


def good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score KEEP_SCORE or more, in their own columns."""
    scored = score(docs.withColumnRenamed("score", "_score") if "score" in docs.columns else docs, learn(docs, labels))
    kept = scored.where(F.col("score") >= KEEP_SCORE).drop("score")
    return kept.withColumnRenamed("_score", "score") if "score" in docs.columns else kept


def remainder(doc_id: Column, divisor: int) -> Column:
    """Even split of documents by a checksum of their ids."""
    return F.crc32(doc_id.cast("string")) % divisor


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    weights = learn(docs, labels, lambda doc_id: remainder(doc_id, 5) != 0)
    return score(docs.select("doc_id", "text"), weights).select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
