"""Pack tokenised documents into training sequences with little padding.

Documents become pieces of at most one sequence length.  How well pieces fit
together depends only on their lengths, so the packing is worked out on the
number of pieces of each length, a table that does not grow with the corpus:

1. start a sequence with the longest piece left and fill it greedily with the
   longest that fits;
2. if room is left, take out the smallest piece and put in two others that
   fill the larger gap more tightly;
3. use this pattern as often as there are pieces for it.

Each piece then finds its place by its running number among pieces of equal
length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import block_count, block_of, documents, stored, sum_before
from tillroll.llm.tokens import WordEncoder

SEQUENCE_TOKENS = 1024
# Ends every document.
END_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each into pieces: doc_id, piece, start, length, ids_crc32.

    A document that fits is one piece.  A longer one is cut so that only its
    first piece is shorter than ``capacity``.  A null text counts as empty and
    consists of the end token alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            doc_ids = batch.column("doc_id").to_pylist()
            done = 0
            for ids, starts in encoder.encode(batch.column("text")):
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    whole = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    at, piece, size = 0, 0, (len(whole) - 1) % capacity + 1
                    while at < len(whole):
                        rows.append((doc_ids[done], piece, at, size, zlib.crc32(whole[at:at + size])))
                        at, piece, size = at + size, piece + 1, capacity
                    done += 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_two_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Patterns of piece lengths and how often to use each, for ``counts[n]`` pieces of length n."""
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    lengths = np.arange(capacity + 1)
    patterns = []
    while left.any():
        free = left.copy()
        chosen: list[int] = []
        room = capacity
        while room and (fitting := np.flatnonzero(free[:room + 1])).size:
            # What one length can fill on its own is taken at once.
            best = int(fitting[-1])
            n = min(int(free[best]), room // best)
            chosen += [best] * n
            free[best] -= n
            room -= best * n
        if room:
            smallest = chosen[-1]
            gap = room + smallest
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:gap] > 0)
            second = np.minimum(longest[gap - first], first)
            second = np.where((second == first) & (free[first] < 2), longest[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if total.size and total.max() > smallest:
                i = int(total.argmax())
                chosen[-1:] = [int(first[i]), int(second[i])]
        used = Counter(chosen)
        times = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= times * k
        patterns.append((times, chosen))
    return patterns


def places(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, times, first sequence, offset) that say where pieces of a length go."""
    rows, taken, sequence = [], Counter(), 0
    for times, lengths in best_two_fit(counts):
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], times, sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which has the columns of :func:`cut_pieces` and may have others.

    Sequences are filled from offset 0 without gaps.  Repeated rows are packed
    as separate pieces.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    plan = spark.createDataFrame(places(counts), "_length long, _from long, _times long, _sequence long, offset long")
    blocks = block_count(int(counts.sum()))
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.withColumn("_order", order).withColumn("_block", block_of(F.col("_order"), blocks))
    starts = stored(
        dealt.groupBy("length", "_block").count().withColumn("_before", sum_before("count", ["length"], ["_block"]))
        .select(F.col("length").alias("_l"), F.col("_block").alias("_b"), "_before"), "pack-blocks")
    inside = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_order", "doc_id", "piece", "start"))
    numbered = dealt.join(starts, (F.col("length") == F.col("_l")) & (F.col("_block") == F.col("_b"))).withColumn(
        "_number", F.col("_before") + inside - 1)
    # The plan has a few rows per possible length, however large the corpus is.
    here = ((F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_from"))
            & (F.col("_number") < F.col("_from") + F.col("_times")))
    return numbered.join(F.broadcast(plan), here).withColumn(
        "sequence_id", F.col("_sequence") + F.col("_number") - F.col("_from")).select(*pieces.columns, "sequence_id", "offset")


def pack_corpus(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise, cut and pack ``docs`` (doc_id, text)."""
    return pack(stored(cut_pieces(docs, tokenizer), "pieces"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole corpus with the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return pack_corpus(documents(spark, folder), default_tokenizer())
