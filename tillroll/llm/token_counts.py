"""Count the tokens of every prefix of a text, so that questions about budgets and truncation need no second encoding.

The tokens of a prefix are those of a shorter prefix and one more, its last.
Which token can be last depends only on the one before it.  So one pass over a
word, from its start, finds the exact number of tokens at each of its
characters.  Each task works a word out once, and many words at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import documents
from tillroll.llm.tokens import PATTERN, WordEncoder, word_starts
from tillroll.llm.words import RunHashes, fold, text_slices

SLICE_BYTES = 1 << 20
LIMIT = 1024
# A task forgets the words it has met when there are more than this.
KNOWN = 400_000


class PrefixCounter:
    """Counts the tokens of prefixes as the ``tokenizers`` library does with the given vocabulary file."""

    def __init__(self, path: str):
        self.encoding = WordEncoder(path).encoding
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.encoding.special_tokens_set))) or "(?!)")
        self.pieces = regex.compile(PATTERN)
        # Hashes and ids of the tokens of each length, by hash.
        self.vocabulary: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        tokens = sorted(self.encoding.token_byte_values(), key=len)
        for size, same in groupby(tokens, len):
            same = list(same)
            hashes = fold(np.frombuffer(b"".join(same), np.uint8), np.arange(0, size * len(same), size))
            order = np.argsort(hashes)
            self.vocabulary[size] = hashes[order], np.array([self.encoding.encode_single_token(t) for t in same])[order]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.counts = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.neighbours: dict[int, bool] = {}

    def _stay_apart(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether two tokens are still the same two when their bytes are encoded together."""
        pairs, where = np.unique(before << 32 | token, return_inverse=True)
        pairs = pairs.tolist()
        for pair in pairs:
            if pair not in self.neighbours:
                both = [pair >> 32, pair & 0xFFFFFFFF]
                together = b"".join(self.encoding.decode_tokens_bytes(both))
                self.neighbours[pair] = self.encoding._encode_single_piece(together) == both
        return np.array([self.neighbours[pair] for pair in pairs], dtype=bool)[where]

    def _piece_counts(self, pieces: list[bytes]) -> list[int]:
        """Tokens of each start of each piece, one after the other; the vocabulary's pattern must not split the pieces."""
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        depth = np.arange(1, len(raw) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = RunHashes(raw)
        ends, tokens = [], []
        for size, (known, ids) in self.vocabulary.items():
            end = np.flatnonzero(depth >= size) + 1
            if not len(end):
                break
            wanted = hashes.of(end - size, end)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            ends.append(end[hit])
            tokens.append(np.stack([np.full(hit.sum(), size), ids[at[hit]]]))
        end = np.concatenate(ends)
        size, token = np.concatenate(tokens, axis=1)
        # One character further in each round, all pieces at once.
        order = np.argsort(depth[end - 1], kind="stable")
        end, size, token = end[order], size[order], token[order]
        bounds = np.cumsum(np.bincount(depth[end - 1]))
        last, counts = np.zeros(len(raw) + 1, dtype=np.int64), np.zeros(len(raw) + 1, dtype=np.int64)
        for length, (a, b) in enumerate(pairwise(bounds.tolist()), 1):
            e, s, t = end[a:b], size[a:b], token[a:b]
            whole = s == length
            fits = whole.copy()
            fits[~whole] = self._stay_apart(last[(e - s)[~whole]], t[~whole])
            e, s = e[fits], s[fits]
            last[e] = t[fits]
            counts[e] = np.where(whole[fits], 0, counts[e - s]) + 1
        return counts[1:].tolist()

    def _ordinary(self, texts: list[str]) -> list[list[int]]:
        """Tokens of each prefix of texts without special tokens, by number of characters from 1 on."""
        pieces, plan = [], []
        for text in texts:
            for match in self.pieces.finditer(text):
                piece, (start, end) = match.group(), match.span()
                # Several blanks before a word lose the last one to it; a prefix that ends there has them all in one piece.
                more = text[end:end + 1] if piece.isspace() and text[end:end + 1].isspace() else ""
                pieces.append((piece + more).encode())
                plan.append((start, piece, len(piece + more)))
        found = self._piece_counts(pieces) if pieces else []
        results, at = [], 0
        for (start, piece, length), raw in zip(plan, pieces, strict=True):
            part = found[at:at + len(raw)]
            at += len(raw)
            if len(raw) > length:
                part = [n for i, n in enumerate(part, 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]
            if len(piece) == 3 and piece[0] == "'" and piece[1].isalpha():
                part[1] = 2  # Only the whole ending, such as 've, is one piece.
            if not start:
                counts, before = [], 0
                results.append(counts)
            counts += [before + n for n in part[len(counts) - start:]] if before else part
            before += part[len(piece) - 1]
        return results

    def _with_special(self, text: str) -> list[int]:
        """The same for one text with special tokens in it."""
        counts, at = [0], 0
        for match in self.special.finditer(text):
            found = [0, *self._ordinary([text[at:match.end()]])[0]]
            found[-1] = found[match.start() - at] + 1
            counts += [counts[-1] + n for n in found[1:]]
            at = match.end()
        rest = self._ordinary([text[at:]])[0] if at < len(text) else []
        return counts[1:] + [counts[-1] + n for n in rest]

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) + len(words) > KNOWN:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            texts = [w.decode() for w in new]
            found = [self._with_special(t) if self.special.search(t) else f for t, f in zip(texts, self._ordinary(texts), strict=True)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(f) for f in found])])
            self.counts = np.concatenate([self.counts, np.fromiter(chain.from_iterable(found), dtype=np.int32)])
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def count(self, texts: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
        """Yield, for a few texts at a time, the first and the end row and the lists of counts; null counts as empty."""
        for a, b, raw, starts in text_slices(texts, SLICE_BYTES):
            if not len(raw):
                yield a, b, pa.array([[]] * (b - a), pa.list_(pa.int32()))
                continue
            first = word_starts(raw, starts)
            offsets = np.append(first, len(raw)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
            coded = words.dictionary_encode()
            number = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            begin, end = self.ends[number], self.ends[number + 1]
            place = np.r_[0, np.cumsum(end - begin)]
            tokens = np.r_[0, np.cumsum(self.counts[end - 1], dtype=np.int64)]
            text = np.searchsorted(first, starts)
            before = tokens[:-1] - np.repeat(tokens[text[:-1]], np.diff(text))
            counts = self.counts[np.repeat(begin - place[:-1], end - begin) + np.arange(place[-1])]
            counts += np.repeat(before.astype(np.int32), end - begin)
            yield a, b, pa.ListArray.from_arrays(pa.array(place[text].astype(np.int32)), pa.array(counts))


def with_prefix_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with prefix_tokens: how many tokens the first character of ``text`` has, the first two, and so on.

    Write the result once, and every later question about lengths is a lookup:
    :func:`tokens_of_first`, :func:`characters_within`.  An empty or null text
    has an empty list.  Repeated rows stay.  A column of the same name is
    replaced.  Texts are counted as the vocabulary's library encodes them,
    without tokens around them; strings of special tokens inside them count as
    such a token.
    """
    docs = docs.drop("prefix_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer)
        for batch in batches:
            for a, b, counts in counter.count(batch.column("text")):
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, counts], names=[*batch.schema.names, "prefix_tokens"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))]))


def tokens_of_first(characters: int | Column) -> Column:
    """Tokens of the first so many characters of a text, or of all if it has fewer."""
    last = F.least(F.lit(characters), F.size("prefix_tokens"))
    return F.when(last > 0, F.get("prefix_tokens", last - 1)).otherwise(0)


def characters_within(tokens: int | Column) -> Column:
    """Length of the longest prefix that has at most so many tokens."""
    fits = F.transform("prefix_tokens", lambda n, i: F.when(n <= tokens, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0))


def truncated(counted: DataFrame, tokens: int) -> DataFrame:
    """Texts of a result of :func:`with_prefix_tokens`, cut so that each has at most so many tokens."""
    kept = characters_within(tokens)
    return counted.withColumn("text", F.col("text").substr(F.lit(1), kept)).withColumn(
        "prefix_tokens", F.slice("prefix_tokens", F.lit(1), F.coalesce(F.length("text"), F.lit(0))))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    tokens = tokens_of_first(F.size("prefix_tokens")).cast("long")
    return with_prefix_tokens(rows, tokenizer).select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document with the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
