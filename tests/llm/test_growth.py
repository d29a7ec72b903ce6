"""Near-duplicate candidates and fingerprint neighbours on corpora larger than one list or block."""

import hashlib
import random

import pyarrow as pa
import pytest

from tillroll.llm import merkle, near_duplicates


def words(rng: random.Random, n: int) -> list[str]:
    return [f"{rng.randrange(10**6):x}" for _ in range(n)]


@pytest.mark.parametrize("pages", [100, 400])
def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch, pages):
    rng = random.Random(3)
    template = words(rng, 310)
    texts = [" ".join(template + words(rng, 90)) for _ in range(pages)]
    # One of them has a near copy, which has to be found all the same.
    texts.append(texts[5] + " and more")
    compared = []

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    verified = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", counting)
    found = near_duplicates.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 5 if i == pages else i for i in range(pages + 1)}
    assert sum(compared) <= 4 * pages


def test_fingerprints_meet_the_next_document_across_blocks(spark):
    rng = random.Random(5)
    # Ids are negative, dense and far apart; some rows share one, and some have none.
    ids = [None, None, -9, *range(2500), 2499, 10**15] + rng.sample(range(10**4, 10**12), 800)
    rows = [(i, rng.choice([None, "", " ".join(words(rng, rng.randrange(60)))])) for i in ids]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = []
    for (i, text), (_, follower) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, follower = text or "", follower or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        a, b, c = merkle.fingerprints(pa.array([text, edited, follower]))
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), a, b, merkle.likeness(a, b), merkle.likeness(a, c)))
    found = merkle.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_new_passages_hold_what_an_edit_wrote():
    rng = random.Random(9)
    old = words(rng, 3000)
    new = [*old[:1500], "brand", "new", "words", *old[1500:]]
    written = merkle.new_passages(" ".join(old), " ".join(new))
    assert "brand new words" in " ".join(p.strip() for p in written)
    assert sum(len(p.split()) for p in written) < 60
    assert merkle.new_passages("same text", "same text") == merkle.new_passages("x", None) == []
    assert merkle.new_passages(None, "été") == ["été"]
