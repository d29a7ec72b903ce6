"""Fingerprint documents with Merkle trees, and compare fingerprints.

A text is cut into passages of a few words, paragraphs of passages, and
sections of paragraphs.  Passages end where the hash of a word says so, and
sections where the hash of a paragraph does, so an edit moves only the cuts
next to it.  Every node's hash covers its children's; the root covers all.

A fingerprint is the root in hexadecimal, then per section one ``.`` followed
by five characters for the section and five per passage.  Equal roots mean
equal texts.  Otherwise sections with equal hashes are equal, and the passages
of the others show where the texts differ.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import block_count, documents
from tillroll.llm.words import fold, text_slices, token_starts

WORDS_PER_PASSAGE = 4
PARAGRAPHS_PER_SECTION = 4
_NODE = 5
# Ranges of ids that documents are dealt to, at most.
MOST_BLOCKS = 10_000


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint every text; null counts as empty."""
    out: list[str] = []
    for _, _, raw, starts in text_slices(texts):
        out += _slice_fingerprints(raw, starts)[0]
    return out


def _slice_fingerprints(raw: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The fingerprint of each text, and where each passage of all texts begins."""
    words = token_starts(raw, starts)
    word = fold(raw, words)
    breaks = np.add.reduceat(raw == 10, words) > 0 if len(words) else np.zeros(0, dtype=bool)
    text_end = np.zeros(len(words) + 1, dtype=bool)
    text_end[np.searchsorted(words, starts)] = True
    text_end = text_end[1:]
    passage_end = text_end | breaks | (word % np.uint64(WORDS_PER_PASSAGE) == 0)
    passages = np.flatnonzero(np.r_[True, passage_end[:-1]]) if len(words) else words
    passage = fold(word, passages)
    last = passage_end.nonzero()[0]
    paragraph_end = (text_end | breaks)[last]
    paragraphs = np.flatnonzero(np.r_[True, paragraph_end[:-1]]) if len(words) else words
    paragraph = fold(passage, paragraphs)
    section_end = text_end[last][paragraph_end] | (paragraph % np.uint64(PARAGRAPHS_PER_SECTION) == 0)
    sections = np.flatnonzero(np.r_[True, section_end[:-1]]) if len(words) else words
    section = fold(paragraph, sections)

    passage_text, section_text = _names(passage), _names(section)
    first_passage = np.r_[paragraphs[sections], len(passages)]
    first_section = np.searchsorted(words[passages[first_passage[:-1]]] if len(words) else words, starts)
    out = []
    for a, b in zip(first_section[:-1].tolist(), first_section[1:].tolist(), strict=True):
        root = hashlib.blake2b(section[a:b].tobytes(), digest_size=16)
        cuts = first_passage[a:b + 1].tolist()
        body = [f".{section_text[i * _NODE:(i + 1) * _NODE]}{passage_text[p * _NODE:q * _NODE]}"
                for i, p, q in zip(range(a, b), cuts[:-1], cuts[1:], strict=True)]
        out.append(root.hexdigest() + "".join(body))
    return out, words[passages]


def _names(hashes: np.ndarray) -> str:
    """Five base64 characters (30 bits) for each hash."""
    alphabet = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
    digits = (hashes[:, None] >> np.array([34, 40, 46, 52, 58], dtype=np.uint64)) & np.uint64(63)
    return alphabet[digits.astype(np.intp)].tobytes().decode()


def _nodes(section: str) -> list[str]:
    return [section[i:i + _NODE] for i in range(_NODE, len(section), _NODE)]


def likeness(a: str, b: str) -> float:
    """Share of passages that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones."""
    (root_a, *left), (root_b, *right) = a.split("."), b.split(".")
    if root_a == root_b:
        return 1.0
    ours, theirs = Counter(left), Counter(right)
    equal = ours & theirs
    common = sum(n * (len(s) // _NODE - 1) for s, n in equal.items())
    differ_a = Counter(x for s in (ours - equal).elements() for x in _nodes(s))
    differ_b = Counter(x for s in (theirs - equal).elements() for x in _nodes(s))
    matched = common + sum((differ_a & differ_b).values())
    return matched / max(common + differ_a.total(), common + differ_b.total(), 1)


def new_passages(old: str | None, new: str | None) -> list[str]:
    """The passages of ``new`` that ``old`` lacks, in reading order: what an edit wrote.

    Sections with equal hashes are passed over whole.  Null counts as empty.
    Call it the other way round for what the edit removed.
    """
    before = Counter(fingerprints(pa.array([old], pa.string()))[0].split(".")[1:])
    found = []
    for _, _, raw, starts in text_slices(pa.array([new], pa.string())):
        (after,), passages = _slice_fingerprints(raw, starts)
        sections = after.split(".")[1:]
        kept = before & Counter(sections)
        known = Counter(node for s in (before - kept).elements() for node in _nodes(s))
        ends, at = np.r_[passages[1:], len(raw)], 0
        for section in sections:
            equal = kept[section] > 0
            kept[section] -= equal
            for node in _nodes(section):
                if not equal and known[node]:
                    known[node] -= 1
                elif not equal:
                    found.append(raw[passages[at]:ends[at]].tobytes().decode())
                at += 1
    return found


def with_follower(docs: DataFrame) -> DataFrame:
    """Bring every document together with the next one by doc_id, without a global sort in one task.

    Documents are dealt to blocks of consecutive ids.  The first document of
    each block is also sent to the end of the block before it (the very first
    to the end of the last), marked ``_guest``.  A document finds its block by
    binary search.  There are at most MOST_BLOCKS, which bounds what the driver
    holds; larger corpora have larger blocks, which are streamed.  Rows come back sorted inside
    each partition, so the row after a document is its follower.
    """
    blocks = min(block_count(docs.count()), MOST_BLOCKS)
    cuts = docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        numbers = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(cuts, numbers, side="right"), pa.int32())

    dealt = docs.withColumn("_block", block("doc_id"))
    firsts = sorted(dealt.groupBy("_block").agg(F.min("doc_id").alias("first")).collect())
    if not firsts:
        return dealt.withColumn("_guest", F.lit(False))
    home = [r[0] for r in firsts]
    before = docs.sparkSession.createDataFrame(
        [(r[1], home[i - 1]) for i, r in enumerate(firsts)], "_first long, _before int")
    guests = docs.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("_first"))).select(
        *docs.columns, F.col("_before").alias("_block"), F.lit(True).alias("_guest"))
    everyone = dealt.withColumn("_guest", F.lit(False)).unionByName(guests)
    return everyone.repartition("_block").sortWithinPartitions("_block", "_guest", "doc_id", "text")


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and its follower; rows arrive sorted by block."""
    waiting: tuple | None = None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            prints = fingerprints(rows.column("text"))
            found = []
            for row in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), prints,
                           rows.column("_guest").to_pylist(), rows.column("_block").to_pylist(), strict=True):
                if waiting and waiting[4] == row[4] and not waiting[3]:
                    found.append((waiting, row))
                waiting = row
            if found:
                yield _report(found)


def _report(pairs: list[tuple[tuple, tuple]]) -> pa.RecordBatch:
    edited = []
    for (_, text, *_), (_, follower, *_) in pairs:
        text, half = text or "", len(text or "") // 2
        edited.append(text[:len(text) - half] + (follower or "")[:half])
    prints = fingerprints(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([a[0] for a, _ in pairs], pa.int64()),
        "n_chars": pa.array([len(a[1] or "") for a, _ in pairs], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [a[2] for a, _ in pairs],
        "edited_fingerprint": prints,
        "near_edited": [likeness(a[2], p) for (a, _), p in zip(pairs, prints, strict=True)],
        "near_next": [likeness(a[2], b[2]) for a, b in pairs],
    })


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, one row per document.

    The edited text has its last half replaced by the beginning of the next
    document by doc_id; the last document is followed by the first.  Also
    tells how alike the document's fingerprint is to the edited text's and to
    the next document's.  ``docs`` has doc_id and text; other columns are
    dropped.  A null text counts as empty.  Null ids come first, rows with one
    id follow each other by text.  A single document follows itself.
    """
    return with_follower(docs.select("doc_id", "text")).mapInArrow(_compare, SCHEMA)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the corpus, each tested against an edit and against the next document."""
    return compare_with_edits(documents(spark, folder))
