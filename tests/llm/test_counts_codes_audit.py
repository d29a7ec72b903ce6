"""Vector codes, token counts and the filter audit, against brute-force versions on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import filter_audit, token_counts, vector_codes
from tillroll.sources.tables import new_lake_root

VECTORS = "vec_id long, embedding array<float>, label int, code string, whole string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# -- vector codes ---------------------------------------------------------------------------

def plain_codes(rows, parts, entries, rounds, scale):
    """Encode with every distance measured in every round."""
    rows = sorted(r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    x = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * scale).astype(int).reshape(len(rows), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        code = ((x[:, :, None] - book[None]) ** 2).sum(axis=3).argmin(axis=2)
        for p in range(parts if last < rounds else 0):
            for k in set(code[:, p]):
                mine = x[code[:, p] == k, p]
                book[p, k] = mine.sum(axis=0) // len(mine)
    error = [int(sum(((x[i, p] - book[p, code[i, p]]) ** 2).sum() for p in range(parts))) for i in range(len(rows))]
    of_label = defaultdict(int)
    for row, e in zip(rows, error):
        of_label[row[2]] += e
    name = hashlib.sha256(",".join(map(str, book.ravel())).encode()).hexdigest()
    return [(r[0], "".join(f"{c:02x}" for c in code[i]), error[i], of_label[r[2]], name) for i, r in enumerate(rows)]


def vector_rows(n):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], rng.choice([None, 1, 2]), "x", "y") for i in range(n)]
    # Copies, ties and rows that can't be encoded.
    return rows + [(n, rows[0][1], 1, "x", "y"), (n + 1, None, 1, "x", "y"), (n + 2, [], 1, "x", "y"), (n + 3, [0.0] * 7 + [None], 1, "x", "y"),
                   (n + 4, [float("nan")] + [0.0] * 7, 1, "x", "y"), (n + 5, [float("inf")] + [0.0] * 7, 1, "x", "y")]


@pytest.mark.parametrize("n", [3, 400])
def test_codes_equal_those_of_comparing_everything(spark, n):
    rows = vector_rows(n)
    got = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(3), parts=4, entries=16, rounds=3, scale=100)
    assert sorted(map(tuple, got.collect())) == plain_codes(rows, 4, 16, 3, 100)


def test_no_vectors_give_no_codes(spark):
    assert vector_codes.compress(spark.createDataFrame([], VECTORS)).collect() == []


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(5)
    centres = rng.integers(-1000, 1000, (16, 1, 4))
    whole = (centres[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 1, 4))).astype(float)
    history = [centres.transpose(1, 0, 2).astype(float)]
    found = vector_codes.Assignment.unknown(whole)
    found.renew(history)
    assert found.compared == len(whole)
    history.append(history[-1] + 3)
    found.renew(history)
    assert found.compared < 1.1 * len(whole)


def test_far_components_are_refused(spark):
    with pytest.raises(Exception, match="smaller scale"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9] * 16, 1, "", "")], VECTORS)).collect()


# -- token counts ---------------------------------------------------------------------------

TEXTS = ["", None, " ", "I've been there, they'll see", "a   b\n\n c", "x<|endoftext|>  y<|endof", "Größe: 12 345 €", "日本語 テスト 😀😀",
         "-" * 200, " " * 90 + "end", "a  b", "don'x 'tis 'r", "na" * 3000]


def test_every_prefix_counts_as_the_tokenizer_counts_it(spark, tokenizer):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "kept")]
    got = token_counts.with_prefix_tokens(spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens string"), tokenizer)
    library = Tokenizer.from_file(tokenizer)
    assert got.count() == len(rows)
    for row in got.collect():
        text = row.text or ""
        ends = range(1, len(text) + 1) if len(text) < 1000 else [1, 999, len(text)]
        want = [len(e.ids) for e in library.encode_batch([text[:i] for i in ends], add_special_tokens=False)]
        assert [row.prefix_tokens[i - 1] for i in ends] == want
        assert len(row.prefix_tokens) == len(text)


def test_stored_counts_answer_questions(spark, tokenizer):
    text = "The quick brown fox jumps over the lazy dog"
    counted = token_counts.with_prefix_tokens(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), tokenizer)
    first, empty = counted.orderBy("doc_id").select(
        token_counts.tokens_of_first(9).alias("some"), token_counts.tokens_of_first(999).alias("all"), token_counts.characters_within(4).alias("fits")).collect()
    assert (first.some, first.all, text[:first.fits]) == (2, 9, "The quick brown fox")
    assert tuple(empty) == (0, 0, 0)
    cut = token_counts.truncated(counted, 2).orderBy("doc_id").collect()
    assert cut[0].text == "The quick" and len(cut[0].prefix_tokens) == 9 and cut[1].text is None


def test_totals_of_documents(spark, tokenizer):
    got = token_counts.count_tokens(spark.createDataFrame([(1, "é b"), (2, None), (3, "word " * 50)], "doc_id long, text string"), tokenizer, limit=50)
    assert sorted(map(tuple, got.collect())) == [(1, 4, 2, False), (2, 0, 0, False), (3, 250, 51, True)]


# -- filter audit ---------------------------------------------------------------------------

def plain_audit(rows, labels):
    """Apply the filters one after the other, in every order."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    fails = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": first[text] < i}
        fails.append((i, source or "", {name for name, failed in rules.items() if failed}))
    result, of_filter = {}, defaultdict(int)
    for order in permutations("ABCDE"):
        left = list(fails)
        for step, name in enumerate(order, 1):
            for part in {p for _, p, _ in fails}:
                mine = [r for r in left if r[1] == part]
                removed = [r for r in mine if name in r[2]]
                of_filter[part, name] += len(removed)
                result[part, "".join(order), step] = [
                    len(mine) - len(removed), len(removed), sum(r[1] == part and name in r[2] for r in fails) - len(removed),
                    sum(r[1] == part and r[2] == {name} for r in fails),
                    *(sum(labels.get(r[0], (0, 0))[k] == 1 for r in removed) for k in (0, 1)), name]
            left = [r for r in left if name not in r[2]]
    return {key: (*row[:-1], of_filter[key[0], row[-1]]) for key, row in result.items()}


def audit_rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(70)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 60, 80]))) + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\n"]) for _ in range(12)]
    return [(i, rng.choice([*texts, None]), rng.choice(["a", "b", None])) for i in range(150)]


def test_audit_takes_back_copies_counted_too_early(spark):
    rows = audit_rows()
    labels = {i: (i % 2, i % 3) for i in range(0, 150, 4)}
    path = f"{new_lake_root(spark, 'audit')}/documents.parquet"
    # The largest ids come first, so every batch brings smaller ones.
    for part in range(4):
        some = [r for r in rows if r[0] * 4 // 150 == 3 - part]
        spark.createDataFrame(some, "doc_id long, text string, source string").withColumn("hash", F.lit("x")).coalesce(1).write.mode("append").parquet(path)
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(spark, path, table, batch_files=1).collect()}
    assert got == plain_audit(rows, labels)


def test_audit_of_an_empty_table(spark):
    path = f"{new_lake_root(spark, 'audit')}/documents.parquet"
    spark.createDataFrame([], "doc_id long, text string, source string").coalesce(1).write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark, path, labels).collect() == []
