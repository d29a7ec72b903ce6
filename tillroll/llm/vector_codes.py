"""Compress vectors to one byte per part: each part is replaced by the nearest entry of a codebook learned for its position.

Codebooks are learned in rounds: every part is assigned to its nearest entry,
then every entry moves to the mean of its parts.  Most parts keep their entry
from round to round, so a part is compared with all entries only if it might
not.  For that, each part carries a lower bound of its distance to all entries
but its own, stamped with the round in which it was measured.  As all earlier
codebooks are kept, the bound shrinks only by how far the entries lie from where
they were in that round, not by the sum of their moves since.

Components become whole numbers first, so distances are exact and reruns agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import same, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Whole components stay below this, so that sums of squares are exact in floating point.
LARGEST = 1 << 22
# Guards the comparison of two rounded distances.
SLACK = 1e-3

STATE = "vec_id {id}, label {label}, whole array<long>, code binary, bound binary, stamp binary, error long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the components of ``embedding`` times ``scale``, rounded down; incomplete vectors are left out."""
    # NaN counts as larger than infinity here.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.size("embedding") > 0).where(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole"))


def shifts(history: list[np.ndarray], part: int) -> np.ndarray:
    """For each earlier round and entry: the farthest that any other entry now is from its place in that round."""
    moved = np.sqrt(((history[-1][part] - np.stack([book[part] for book in history[:-1]])) ** 2).sum(axis=2))
    order = np.argsort(moved, axis=1)
    farthest = np.take_along_axis(moved, order[:, -1:], axis=1).repeat(moved.shape[1], axis=1)
    others = np.take_along_axis(moved, order[:, -2:-1], axis=1) if moved.shape[1] > 1 else np.zeros((len(moved), 1))
    np.put_along_axis(farthest, order[:, -1:], others, axis=1)
    return farthest


class Assignment:
    """The nearest entry of every part of some vectors, with the bounds that spare later comparisons."""

    def __init__(self, whole: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray):
        self.whole, self.code, self.bound, self.stamp = whole, code, bound, stamp
        self.error = np.zeros(len(whole), dtype=np.int64)
        self.compared = 0

    @classmethod
    def unknown(cls, whole: np.ndarray) -> Assignment:
        shape = whole.shape[:2]
        return cls(whole, np.zeros(shape, np.uint8), np.full(shape, -np.inf, np.float32), np.zeros(shape, np.uint8))

    def renew(self, history: list[np.ndarray]) -> None:
        """Find the nearest entries of the last codebook in ``history``; of equally near ones, the first."""
        for part, book in enumerate(history[-1]):
            x, code = self.whole[:, part], self.code[:, part]
            squares = ((x - book[code]) ** 2).sum(axis=1)
            bound = self.bound[:, part].astype(np.float64)
            if len(history) > 1:
                bound = bound - shifts(history, part)[self.stamp[:, part], code]
            open_ = np.flatnonzero(np.sqrt(squares) + SLACK >= bound)
            if len(open_):
                x = x[open_]
                distance = (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)
                nearest = distance.argmin(axis=1)
                rows = np.arange(len(open_))
                squares[open_] = distance[rows, nearest]
                distance[rows, nearest] = np.inf
                second = np.sqrt(distance.min(axis=1)).astype(np.float32)
                self.code[open_, part] = nearest
                self.bound[open_, part] = np.nextafter(second, np.float32(0))
                self.stamp[open_, part] = len(history) - 1
                self.compared += len(open_)
            self.error += squares.astype(np.int64)


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    whole = batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, parts, -1)
    if len(whole) and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"a component reaches {LARGEST} after scaling; choose a smaller scale")
    return whole.astype(np.float64)


def _blobs(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(rows, -1).copy()


def assign(vectors: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Assign the rows of :func:`whole_vectors`, or of an earlier call, to the last codebook in ``history``."""
    parts, known = len(history[-1]), "code" in vectors.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole, n = _parts(batch, parts), batch.num_rows
            found = Assignment(whole, *(_matrix(batch.column(c), kind, n) for c, kind in
                                        (("code", np.uint8), ("bound", np.float32), ("stamp", np.uint8)))
                               ) if known else Assignment.unknown(whole)
            found.renew(history)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("whole"), _blobs(found.code),
                 _blobs(found.bound), _blobs(found.stamp), pa.array(found.error)],
                names=["vec_id", "label", "whole", "code", "bound", "stamp", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(run, STATE.format(id=kinds["vec_id"], label=kinds["label"]))


def moved_entries(assigned: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook with each entry at the mean of its parts, rounded down; entries without parts stay.

    Each task adds up its own parts first, so what reaches the driver has the size of one codebook.
    """
    parts, entries, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                code = _matrix(batch.column("code"), np.uint8, batch.num_rows) + np.arange(parts) * entries
                whole = batch.column("whole").flatten().to_numpy().reshape(-1, width)
                for i, values in enumerate([*whole.T, None]):
                    total[:, i] += np.bincount(code.ravel(), values, parts * entries).astype(np.int64)
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["entry", "total"])

    sums = assigned.select("code", "whole").mapInArrow(run, "entry long, total array<long>").groupBy("entry").agg(
        F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width + 1)]).alias("total"))
    new = book.reshape(parts * entries, width).copy()
    for row in sums.collect():
        *total, n = row.total
        new[row.entry] = [x // n for x in total]
    return new.reshape(book.shape)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn codebooks from the rows of :func:`whole_vectors` and encode them all.

    Returns the assigned rows and the codebooks of all rounds, each an array of
    part, entry and position.  The parts of the first ``entries`` vectors by
    vec_id are the first codebook.  All vectors have the length of the first
    one that can be cut into equal parts; others can't be encoded and are left out.
    """
    fitting = vectors.where(F.size("whole") % parts == 0)
    first = fitting.orderBy("vec_id", "whole").select(F.size("whole").alias("length")).first()
    length = first.length if first else parts
    fitting = fitting.where(F.size("whole") == length)
    seeds = [row.whole for row in fitting.orderBy("vec_id", "whole").limit(entries).collect()]
    start = np.array(seeds, dtype=np.float64).reshape(len(seeds), parts, length // parts)
    history = [start.transpose(1, 0, 2)]
    assigned = fitting
    for _ in range(rounds):
        assigned = stored(assign(assigned, history), "vector-codes")
        history.append(moved_entries(assigned, history[-1]))
    return assign(assigned, history), history


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Encode ``vectors`` (vec_id, embedding, label): vec_id, code, error, label_error and codebooks_sha256.

    code has two hex digits per part, error is the squared distance between the
    scaled vector and its code's entries, and label_error its sum over the
    vectors with the same label, where null is a label too.  codebooks_sha256
    names the codebooks that the codes belong to.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out.  Repeated rows are encoded alike.  Fewer vectors than entries make
    smaller codebooks, and no vectors an empty result.
    """
    assigned, history = learn(whole_vectors(vectors, scale), parts, entries, rounds)
    numbers = ",".join(str(int(x)) for x in history[-1].ravel())
    # Written, so that Spark can split a label that many vectors share.
    codes = stored(assigned.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-errors")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, same(F.col("label"), F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the whole table of embeddings."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
