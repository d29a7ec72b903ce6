"""Corpus operators on small made-up texts, against brute-force versions and exact round trips."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (exact_duplicates, language_id, licences, merkle, mixture, near_duplicates, packing,
                          quality, url_filter)
from tillroll.llm.tokens import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("an", "er", "il", "ot", "um")]


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [r.choice(WORDS) + r.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows and ids, one long text, and columns named like results."""
    long = " ".join(prose(1, 6000))
    rows = [(1, "A b  c"), (2, "A b\tc"), (2, "A b\tc"), (3, None), (4, ""), (5, " \n "), (None, "x y z"), (6, "x y z"),
            (7, long), (8, long.upper()), (9, long.replace(WORDS[0], "other", 1)), (10, "é ß 漢字 <|endoftext|> it's\n\nok")]
    return spark.createDataFrame([(i, t, "en" if i else None, "s" if i and i % 2 else None, 0, 0.5, "c") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (2, 1), (7, 1), (None, 1), (4, None)], "doc_id long, quality int")


def test_equal_texts_share_a_group_and_colliding_hashes_do_not(odd):
    for content_hash in (F.md5, lambda t: F.md5(F.lit("same"))):
        rows = exact_duplicates.find_copies(odd, content_hash).where("doc_id IS NOT NULL").distinct().collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
            1: (1, 3, True), 2: (1, 3, False), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True), 6: (6, 2, True),
            7: (7, 1, True), 8: (8, 1, True), 9: (9, 1, True), 10: (10, 1, True)}
    assert sorted(r.doc_id for r in exact_duplicates.without_copies(odd.where("doc_id <= 2")).collect()) == [1]


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_text(spark):
    a, b, c, d = (" ".join(prose(s, 60)) for s in range(4))
    rows = [(1, a), (None, a), (None, b), (5, a), (5, c), (7, d), (7, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep, copies in ((exact_duplicates.without_copies, 1), (near_duplicates.without_near_copies, 2)):
        left = Counter((r.doc_id, r.text) for r in keep(docs).collect())
        assert left == {(1, a): 1, (None, b): 1, (5, c): 1, (7, d): copies, (None, None): 1}


def check_near_copies(spark, texts):
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(max(1, len(t.split()) - 4))} for i, t in texts.items()}
    alike = [(a, b) for a in texts for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in alike:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


def test_near_copies_match_all_pairs(spark):
    texts = {}
    for family in range(12):
        base = prose(family, random.Random(family).choice([3, 40, 150, 700]))
        for copy in range(6):
            r = random.Random(family * 100 + copy)
            texts[family * 6 + copy] = " ".join(w if r.random() > 0.006 * copy else r.choice(WORDS) for w in base)
    check_near_copies(spark, texts)


def test_extended_and_shortened_near_copies_match_all_pairs(spark):
    # Each text has one partner, with 11 to 19% appended or 11 to 17% cut off.
    texts = []
    for n in (100, 200, 230, 260, 400, 1000, 4000):
        for percent in (11, 13, 15, 17, 19):
            words = prose(len(texts), n + n * percent // 100)
            texts += [" ".join(words[:n]), " ".join(words)]
        for percent in (11, 13, 14, 15, 17):
            words = prose(len(texts), n)
            texts += [" ".join(words), " ".join(words[n * percent // 100:])]
    check_near_copies(spark, dict(enumerate(texts)))


def test_pipeline_drops_copies_from_a_similarity_of_four_fifths_on(spark):
    # Every second text is the one before it with its last words cut off: similarities of 0.82 and 0.78, short and long.
    texts = [" ".join(words[:round(n * part) + 4]) for seed, n in enumerate((100, 1000)) for share in (0.82, 0.78)
             for words in [prose(10 * seed + round(100 * share), n + 4)] for part in (1, share)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 3, 4, 6, 7}


def test_packed_pieces_rebuild_every_document(spark, odd):
    tokenizer = packing.default_tokenizer()
    direct = Tokenizer.from_file(tokenizer)
    texts = [r.text or "" for r in odd.collect()] + ["it's 'x' a.b  c ", "a　b", "don't\n\n  stop "]
    encoded = [ids[a:b].tolist() for ids, starts in WordEncoder(tokenizer).encode(pa.array(texts, pa.large_string()))
               for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert encoded == [direct.encode(t, add_special_tokens=False).ids for t in texts]
    packed = packing.pack_corpus(odd.where("doc_id > 2"), tokenizer).toPandas()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= packing.SEQUENCE_TOKENS
    lengths = {r.doc_id: len(direct.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.where("doc_id > 2").collect()}
    assert packed.groupby("doc_id").length.sum().to_dict() == lengths
    assert (packed[packed.piece > 0].length == packing.SEQUENCE_TOKENS).all()


def test_mix_reaches_its_targets(spark):
    rows = [(i, " ".join(prose(i, 5 + i % 40)), "abcd"[i % 4 if i % 3 else 0]) for i in range(600)]
    mixed = mixture.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    sources = mixed.groupby("source").agg({"size": "sum", "taken": "sum", "source_size": "max", "target": "max"})
    assert (sources["size"] == sources.source_size).all() and (mixed.taken <= 2 * mixed["size"]).all()
    assert ((sources.taken - sources.target).abs() <= 1).all()
    # Targets by sharing out again and again what full sources can't take.
    weight, target, free = dict(zip("abcd", (3, 1, 2, 3), strict=True)), {}, 1.5 * mixed["size"].sum()
    while left := [s for s in "abcd" if s not in target]:
        share = {s: free * weight[s] / sum(weight[x] for x in left) for s in left}
        full = [s for s in left if share[s] > 2 * sources.source_size[s]]
        target |= {s: 2 * sources.source_size[s] for s in full} if full else share
        free -= sum(2 * sources.source_size[s] for s in full)
    assert all(math.isclose(sources.target[s], target[s]) for s in target)


def test_urls_follow_the_longest_rule_and_else_the_models(spark):
    urls = [f"https://{h}.example.{t}/{p}/{i}" for i in range(30) for h in ("www", "shop") for t in ("com", "net", "org") for p in ("en", "fr")]
    pages = [*urls, "HTTP://WWW.Example.COM/en/1?x://y/z", "http://com", "nothing", None]
    found = {r.url: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string")).collect()}
    pick = {u: (found[u].host, found[u].path, found[u].rule) for u in pages}
    assert pick["https://shop.example.com/en/0"][2] == "example.com/en/" and pick["https://www.example.com/en/0"][2] == "www.example.com/en/"
    assert pick["HTTP://WWW.Example.COM/en/1?x://y/z"] == ("www.example.com", "/en/1", "www.example.com/en/")
    assert pick["http://com"] == ("com", "", None) and pick["nothing"] == pick[None] == ("", "", None)
    assert found["https://www.example.org/fr/3"].log_ratio < found["https://www.example.org/en/3"].log_ratio


def test_licences_need_their_sentences_in_order(spark):
    bsd = [licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {"x |\n## Released under the MIT License.": ["MIT"], "\n * ".join(bsd): ["BSD-3-Clause"], " ".join(bsd[:3]): ["BSD-2-Clause"],
             " ".join([bsd[1], bsd[0], bsd[2]]): [], "The MIT License is short.": []}
    found = licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.licences for r in found} == texts


def test_urls_without_a_rule_are_judged_by_all_their_parts(spark):
    urls = [f"https://www.example.{end}" for i in range(30) for end in (f"com/a?lang=en&id={i}", f"net/fr/a?lang=fr&id={i}")]
    pages = [*urls, "https://www.example.org/a?lang=en", "https://www.example.org/a?lang=fr", "a?lang=en", "a?lang=fr"]
    found = {r.url: r.log_ratio for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string")).collect()}
    assert found[pages[-3]] < found[pages[-4]] and found[pages[-1]] < found[pages[-2]]


def check_licences(spark, texts):
    found = licences.find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.licences for r in found} == texts


def test_licence_notices_between_a_line_and_a_sentence(spark):
    check_licences(spark, {"## License\nReleased under the MIT License. See LICENSE.": ["MIT"]})


def test_wrapped_licence_headers(spark):
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    mpl = ["This Source Code Form is subject to the terms of the Mozilla Public", "License, v. 2.0. If a copy of the MPL was not distributed with this",
           "file, You can obtain one at http://mozilla.org/MPL/2.0/."]
    check_licences(spark, {
        "\n".join(gpl): ["GPL-3.0-or-later"], "/* " + "\n * ".join(mpl) + " */": ["MPL-2.0"], " ".join(gpl): ["GPL-3.0-or-later"],
        "# Copyright (C) 2020 A. Body\n#\n# " + "\n# ".join(gpl): ["GPL-3.0-or-later"],
        "# Copyright (C) 2020 A. Body\n# " + "\n# ".join(gpl): ["GPL-3.0-or-later"]})


def test_other_common_licences(spark):
    old = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\nLicense as "
           "published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.")
    check_licences(spark, {
        old.format("Lesser", "2.1"): ["LGPL-2.1-or-later"], old.format("Affero", "3"): ["AGPL-3.0-or-later"],
        "Licensed under the GPLv2.": ["GPL-2.0-only"], "This project is licensed under the GPLv2+.": ["GPL-2.0-or-later"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Released under the zlib License.": ["Zlib"], "Licensed under EPL-2.0": ["EPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)": ["BSL-1.0"]})


def test_quality_and_language_on_held_out_texts(spark):
    # Made-up languages, told apart by their endings, and made-up junk with marks after each word.
    rows = []
    for i in range(400):
        words = [w + ("us" if i % 2 else "en") for w in prose(i, 30)]
        rows.append((i, " ".join(w + "!!" for w in words) if i % 5 == 0 else " ".join(words), "la" if i % 2 else "nl", int(i % 5 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    weights = quality.learn(docs.drop("quality"), docs.select("doc_id", "quality"), lambda i: i < 300)
    parser = language_id.learn(docs, lambda i: i < 300)
    held_out = docs.where("doc_id >= 300")
    assert quality.score(held_out, weights).where("(score >= 0.3) = (quality = 1)").count() == 100
    assert language_id.identify(held_out, parser).where("lang = lang_pred").count() == 100
    unknown = spark.createDataFrame([(None,), ("12 !?",), ("",)], "text string")
    assert {r.lang_pred for r in language_id.identify(unknown, parser).collect()} == {"und"}


def test_fingerprints_tell_equal_edited_and_other_texts_apart(odd):
    a, b = (". ".join(prose(s, 400)) for s in (1, 2))
    same, edited, other = merkle.fingerprints(pa.array([a, a[:1500] + b[:1500], b]))
    assert merkle.likeness(same, merkle.fingerprints(pa.array([a]))[0]) == 1
    assert merkle.likeness(same, edited) > 0.3 > 0.05 > merkle.likeness(same, other)
    assert len(set(merkle.fingerprints(pa.array(["a b", "a  b", "A b", "", " "])))) == 5
    rows = {r.doc_id: r for r in merkle.compare_with_edits(odd.where("doc_id IN (1, 4, 6)")).collect()}
    assert rows[6].edited_sha256 == exact_sha("x yA ")


def exact_sha(text: str) -> str:
    import hashlib
    return hashlib.sha256(text.encode()).hexdigest()
