"""Corpus operators on tables with columns named like their own, and on rules that give one kind of example."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import exact_duplicates, mixture, url_filter

# Names that the operators use for columns of their own on the way.
INNER = ["hash", "sha256", "t", "kind", "block_start", "block_size", "room", "weight", "level", "form", "gram", "allow", "block", "tail", "context"]


@pytest.mark.parametrize("operator", [mixture.mix, exact_duplicates.find_copies, url_filter.judge_urls])
def test_columns_with_inner_names_stay(spark, operator):
    rows = spark.createDataFrame([(i, f"some text {i // 2}", "a", f"https://a.com/{i}") for i in range(6)], "doc_id long, text string, source string, url string")
    named = rows.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in INNER])
    plain = {r.doc_id: r for r in operator(rows).collect()}
    found = operator(named).collect()
    assert len(found) == 6
    for row in found:
        assert all(row[c] == f"{c}{row.doc_id}" for c in INNER)
        assert all(row[c] == plain[row.doc_id][c] for c in plain[row.doc_id].asDict())


@pytest.mark.parametrize("url", ["https://shop.com/a", "https://example.net/es/a"])
def test_one_kind_of_example_blocks_nothing_else(spark, url):
    pages = spark.createDataFrame([(url,), ("https://other.org/x",), (None,)], "url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert found["https://other.org/x"] == found[None] == "allow"
