"""Tell the language of a text by parsing it with texts of known languages.

For every language, a suffix automaton of a sample recognises each string that
occurs in the sample.  A text is cut greedily into the longest phrases that a
language's sample contains.  The better the language fits, the longer its
phrases: the language that needs the fewest, normalised by the length of its
sample, wins.

The automata are tables of next states, so a task moves many stretches of text
through them at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import documents
from tillroll.llm.words import text_slices

# A language is learned from this many texts at most, those with the smallest hashes of their ids,
# and from this many bytes of them.
SAMPLE_TEXTS = 60
SAMPLE_BYTES = 30_000
# Long texts are parsed in stretches of this many bytes side by side; each stretch starts a new phrase.
STRETCH = 1024
_NEW_PHRASE = np.int32(1 << 30)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def letters(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the letters of lower-case texts, with one blank (0) after each word; and where the texts now start."""
    letter = _LETTER[raw]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, raw, 0)[keep], np.r_[0, np.cumsum(keep)][starts]


def automaton(sample: np.ndarray) -> np.ndarray:
    """Next states of the sample's suffix automaton, one row of 256 per state; -1 where no such string occurs."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in sample.tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p != -1:
            q = steps[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(steps), 256), -1, dtype=np.int32)
    for state, row in enumerate(steps):
        table[state, list(row)] = list(row.values())
    return table


class Parser:
    """Automata of several languages over the letters that occur in their samples."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        cleaned = [letters(raw, np.array([0, len(raw)]))[0] for raw in
                   (np.frombuffer(samples[x], dtype=np.uint8) for x in self.languages)]
        known = np.unique(np.concatenate([np.zeros(1, dtype=np.uint8), *cleaned]))
        self.code = np.full(256, len(known), dtype=np.int32)
        self.code[known] = np.arange(len(known))
        self.width = len(known) + 1
        self.tables = []
        for sample in cleaned:
            steps = automaton(sample)[:, known]
            steps = np.c_[steps, np.full(len(steps), -1, dtype=np.int32)]
            # Where a phrase can't go on, the next one begins with the same letter.
            steps = np.where(steps < 0, np.maximum(steps[0], 0) * self.width + _NEW_PHRASE, steps * self.width)
            self.tables.append(steps.astype(np.int32).ravel())
        self.norms = np.array([np.log2(len(s) + 2) for s in cleaned])

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Normalised phrases that each language (column) needs for each text (row)."""
        out = [np.zeros((0, len(self.languages)))]
        for a, b, raw, starts in text_slices(pc.utf8_lower(texts.fill_null(""))):
            codes, starts = letters(raw, starts)
            codes = self.code[codes]
            sizes = np.diff(starts)
            stretches = -(-sizes // STRETCH)
            owner = np.repeat(np.arange(b - a), stretches)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
            begin = starts[:-1][owner] + nth * STRETCH
            length = np.minimum(STRETCH, starts[1:][owner] - begin)
            longest_first = np.argsort(-length, kind="stable")
            begin, length, owner = begin[longest_first], length[longest_first], owner[longest_first]
            running = np.searchsorted(-length, -np.arange(STRETCH), side="left")
            found = np.empty((b - a, len(self.languages)))
            for i, table in enumerate(self.tables):
                state, count = np.zeros(len(begin), dtype=np.int32), np.ones(len(begin), dtype=np.int32)
                for step in range(STRETCH):
                    n = running[step]
                    if not n:
                        break
                    went = table[state[:n] + codes[begin[:n] + step]]
                    count[:n] += went >> 30
                    state[:n] = went & (_NEW_PHRASE - 1)
                found[:, i] = np.bincount(owner, weights=count, minlength=b - a) * self.norms[i]
            out.append(found)
        return np.concatenate(out)


def learn(docs: DataFrame, may_learn: Callable[[Column], Column] | None = None) -> Parser:
    """Build the automata from documents (doc_id, text, lang) with a language; ``may_learn`` chooses by doc_id."""
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    if may_learn is not None:
        usable = usable.where(may_learn(F.col("doc_id")))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("n", order).where(F.col("n") <= SAMPLE_TEXTS).select("doc_id").distinct()
    rows = usable.join(F.broadcast(chosen), "doc_id").select(
        "lang", "doc_id", F.substring("text", 1, SAMPLE_BYTES).alias("text")).collect()
    samples: dict[str, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.lang, _scatter(r.doc_id), r.text)):
        so_far = samples.get(r.lang, b"")
        samples[r.lang] = (so_far + r.text.lower().encode() + b" ")[:SAMPLE_BYTES]
    return Parser(samples)


def _scatter(doc_id: int) -> int:
    return (doc_id * 0x9E3779B97F4A7C15) % (1 << 64)


def identify(docs: DataFrame, parser: Parser) -> DataFrame:
    """Add lang_pred and score to every row of ``docs``, which has a column text.

    Columns of these names are replaced, others stay.  A null text, or one
    without a letter, is ``und`` with score 0, as is every text if no language
    was learned.  Ties go to the language that sorts first.  The score is how
    far the winner is below the second, as a share of the second's phrases.
    """
    model = docs.sparkSession.sparkContext.broadcast(parser)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def best(texts: pd.Series) -> pd.DataFrame:
        p = model.value
        needed = p.phrases(pa.array(texts, pa.large_string()))
        ranked = np.sort(needed, axis=1)
        margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if needed.shape[1] > 1 else np.ones(len(needed))
        return pd.DataFrame({"lang_pred": np.array(p.languages)[needed.argmin(axis=1)], "score": np.clip(margin, 0, 1)})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not parser.languages:
        return docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    return (docs.withColumn("_best", best("text"))
            .withColumn("lang_pred", F.when(has_letter, F.col("_best.lang_pred")).otherwise("und"))
            .withColumn("score", F.when(has_letter, F.col("_best.score")).otherwise(0.0)).drop("_best"))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = documents(spark, folder)
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    parser = learn(docs, lambda doc_id: F.crc32(doc_id.cast("string")) % 4 != 2)
    return identify(docs.select("doc_id", "text"), parser).select(
        "doc_id", (part == 2).alias("held_out"), "lang_pred", "score")
