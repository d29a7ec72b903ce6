"""Find documents that share most of their five-word shingles.

One hash function gives every shingle a number, and a document's sketch is the
SKETCH smallest of them.  Documents with equal shingle sets count as one from
then on.  The rest goes in steps that never compare all members of a group:

1. Inverted lists of the sketches' values say which documents share values.
   Those that share too few with anyone are done.
2. Each document is listed under its rarest values only: as many as it takes
   for any similar document to be listed under one of them as well.
3. In each list, all documents are compared with the most typical one.  Copies
   that drifted apart from a common origin join up this way.
4. Where a list still holds several groups, only the documents outside its
   largest group are compared with the others, and of two documents at least
   one must lack few of the values that similar documents share.

A comparison estimates the similarity from the union of both sketches; what
may reach the limit is verified on the whole shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import documents, stored
from tillroll.llm.words import shingle_hashes, text_slices, word_hashes

SKETCH = 256
# Values looked at to tell documents apart that share little with any other.
FIRST_VALUES = 32
# Linked when at least this many hundredths of the union are shared, unless a caller says otherwise.
PERCENT = 85
# Sketches are samples: shares taken from them may be off by this many standard deviations (1 in 100,000 is more).
DEVIATIONS = 4.5

SIGNATURE = "doc_id long, text_md5 string, n_shingles long, set_hash string, sketch array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of every text, as signed numbers; none for null texts and texts without words."""
    for a, b, raw, starts in text_slices(texts):
        words, first = word_hashes(raw, starts)
        for i in range(b - a):
            yield np.sort(shingle_hashes(words[first[i]:first[i + 1]]).view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, sketches = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            hashes.append(hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest())
            sketches.append(s[:SKETCH].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_md5"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.string()),
             pa.array(sketches, pa.list_(pa.int64()))],
            names=["doc_id", "text_md5", "n_shingles", "set_hash", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = batch.slice(at, 200)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(list(shingle_sets(rows.column("text"))), pa.list_(pa.int64()))],
                names=["doc_id", "shingles"])


def _noise(share: float, values: int = SKETCH) -> float:
    """How far a share of so many sampled values may lie from the true one."""
    return DEVIATIONS * math.sqrt(share * (1 - share) / values)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (doc_id, component) per linked document.

    Every document takes the smallest label among its neighbours, then its
    label's label, until none changes.  Labels reach twice as far each round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("m")).select(
        "doc_id", F.least("doc_id", "m").alias("component"))
    while True:
        labels = stored(labels, "labels")
        near = both.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("component").alias("near"))
        hooked = stored(labels.join(near, F.col("a") == F.col("doc_id")).select(
            "doc_id", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved")), "labels")
        if hooked.where("moved").isEmpty():
            return labels
        target = hooked.select(F.col("doc_id").alias("t"), F.col("component").alias("next"))
        labels = hooked.join(target, F.col("component") == F.col("t")).select("doc_id", F.col("next").alias("component"))


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) among candidate ``pairs`` (a, b): estimated from sketches, then verified on whole sets."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("sketch").alias(f"s_{name}"))

    shared = F.size(F.array_intersect("s_a", "s_b"))
    whole = (F.col("n_a") <= SKETCH) & (F.col("n_b") <= SKETCH)
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(F.array_intersect("s_a", "s_b"), union)) / F.size(union)
    likely = F.when(whole, _similar(shared, F.col("n_a"), F.col("n_b"), percent)).otherwise(
        estimate >= percent / 100 - _noise(percent / 100))
    passed = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(likely).select("a", "b", whole.alias("sure")), "likely")
    open_pairs = passed.where("NOT sure").select("a", "b")
    if open_pairs.isEmpty():
        return passed.select("a", "b")
    needed = open_pairs.select(F.col("a").alias("doc_id")).union(open_pairs.select("b")).distinct()
    sets = stored(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(_whole_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    ours, theirs = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    exact = open_pairs.join(ours, "a").join(theirs, "b").where(_similar(shared, F.size("s_a"), F.size("s_b"), percent))
    return passed.where("sure").select("a", "b").union(exact.select("a", "b"))


def most_missed(percent: int) -> float:
    """How many values of the sketch of their union two similar documents may not share, both sides together."""
    return SKETCH * (1 - percent / 100 + _noise(percent / 100))


def _listings(sketches: DataFrame, percent: int) -> DataFrame:
    """Rows (value, doc_id, n_shingles, place, most, missed): the rare values under which each document is to be found.

    ``place`` counts the document's values that are rarer.  A similar document
    found under this value has none of them in its sketch, and can have
    ``most`` shingles at most.  If both sketches are whole sets, it lacks those
    shingles altogether.  Else they may only lie above the longer document's
    last sketch value, so nothing but the ratio of sizes bounds it.

    ``missed`` counts the rarer ones among the document's lowest values only.
    Those of two similar documents lie in the sketch of their union, so any
    that only one of them has is a true difference: see :func:`most_missed`.
    """
    t = percent / 100
    lowest = math.ceil(SKETCH - most_missed(percent))
    values = sketches.select("doc_id", "n_shingles", F.size("sketch").alias("m"), F.posexplode("sketch").alias("at", "value")).withColumn(
        "low", (F.col("at") < lowest).cast("int"))
    common = stored(values.groupBy("value").count().where("count > 1"), "common-values")
    rare_first = Window.partitionBy("doc_id").orderBy("count", "value")
    whole = Window.partitionBy("doc_id")
    placed = values.join(common, "value").withColumn(
        "place", F.col("m") - F.count(F.lit(1)).over(whole) + F.row_number().over(rare_first) - 1).withColumn(
        "missed", F.least("m", F.lit(lowest)) - F.sum("low").over(whole) + F.sum("low").over(rare_first) - F.col("low"))
    n, left = F.col("n_shingles"), F.col("m") - F.col("place")
    most = F.when(n <= SKETCH * t, left * ((1 + t) / t) - n).otherwise(n / t) + 1e-6
    # Similar documents share at least this many values of their sketches.
    shared = F.least(t * n, F.lit(SKETCH * (t - _noise(t)))) - 1e-6
    return placed.withColumn("most", most).where(left >= shared).select("value", "doc_id", "n_shingles", "place", "most", "missed")


def links(sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Enough links (a, b) between different shingle sets to connect all that any chain of links connects."""
    t = percent / 100
    first = F.slice("sketch", 1, FIRST_VALUES)
    firsts = sketches.select("doc_id", F.size(first).alias("m"), F.explode(first).alias("value"))
    met = firsts.groupBy("value").count().where("count > 1").select("value")
    # Similar documents share a part t of these on average, and this part all but surely.
    part = min(0.5, t - _noise(t, FIRST_VALUES))
    close = firsts.join(met, "value").groupBy("doc_id", "m").count().where(F.col("count") >= F.greatest(
        F.lit(1), F.floor(F.col("m") * part))).select("doc_id")
    sketches = stored(sketches.join(close, "doc_id", "left_semi"), "close-sketches")
    listed = stored(_listings(sketches, percent), "listings")

    band = F.floor(F.log("n_shingles") / F.lit(math.log(1 / t)))
    typical = Window.partitionBy("value", "band").orderBy("place", "doc_id")
    leaders = listed.withColumn("band", band).withColumn("rank", F.row_number().over(typical)).where("rank = 1").select(
        "value", "band", F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("most").alias("most_a"))
    fits = (F.col("n_shingles") <= F.col("most_a")) & (F.col("n_a") <= F.col("most"))
    stars = listed.withColumn("band", band).join(leaders, ["value", "band"]).where(
        fits & (F.col("a") != F.col("doc_id"))).select(
        F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()
    found = stored(verified(stars, sketches, docs, percent), "star-links")

    groups = components(found)
    known = groups.select("doc_id", F.col("component").alias("c"))
    grouped = stored(listed.join(known, "doc_id", "left").withColumn("component", F.coalesce("c", "doc_id")).drop("c"), "grouped")
    sizes = grouped.groupBy("value", "component").count()
    largest = sizes.groupBy("value").agg(F.max(F.struct("count", "component")).alias("top"), F.count(F.lit(1)).alias("groups")).where(
        "groups > 1").select("value", F.col("top.component").alias("top"))
    # Two documents are compared under the rarest value that lists both, and only there.
    rarer = Window.partitionBy("doc_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    mixed = stored(grouped.join(largest, "value").withColumn("rarer", F.collect_list("value").over(rarer)), "mixed-lists")
    outside = mixed.where("component != top").select(
        "value", F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("most").alias("most_a"),
        F.col("component").alias("c_a"), F.col("rarer").alias("rarer_a"), F.col("missed").alias("missed_a"))
    once = ((F.col("component") == F.col("top")) | (F.col("a") < F.col("doc_id"))) & ~F.arrays_overlap("rarer", "rarer_a")
    # One of two similar documents misses at most half of what both may miss.  Pages that share only a template all miss
    # more, so none of them is compared with the rest of its list.
    bound = most_missed(percent)
    met = mixed.join(outside.where(F.col("missed_a") <= bound / 2), "value").unionByName(
        mixed.where(F.col("missed") <= bound / 2).join(outside.where(F.col("missed_a") > bound / 2), "value"))
    rest = met.where((F.col("c_a") != F.col("component")) & fits & once & (F.col("missed") + F.col("missed_a") <= bound)).select(
        F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()
    pairs = stored(rest.join(stars, ["a", "b"], "left_anti"), "rest-pairs")
    return found if pairs.isEmpty() else found.union(verified(pairs, sketches, docs, percent))


def text_md5() -> Column:
    """Tells rows apart that share an id, or have none."""
    return F.md5(F.coalesce("text", F.lit(""))).alias("text_md5")


def find_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group near-duplicates: doc_id, text_md5, n_shingles, component_id, kept; one row per row of ``docs`` (doc_id, text).

    Texts are linked when they share at least ``percent`` hundredths of their
    shingles.  A-Z count as a-z.  A text of one to four words has one shingle, all its
    words.  Null texts and texts without words have none and stay alone.
    component_id is the smallest doc_id that can be reached over links, and
    that document is kept.  Repeated rows share one verdict; a row without id
    joins a group of equal texts, but doesn't link others.  An empty table
    gives an empty result.
    """
    signed = stored(docs.select("doc_id", "text", text_md5()).mapInArrow(_signatures, SIGNATURE), "signatures")
    sets = stored(signed.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "shingle-groups")
    sketches = signed.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = components(links(sketches, docs, percent))
    classes = stored(
        sets.join(groups, F.col("first_id") == F.col("doc_id"), "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("set_hash", F.coalesce("component", "first_id").alias("component")), "near-groups")
    return (
        signed.drop("sketch").join(classes, "set_hash", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "text_md5", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_copies_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return find_near_copies(documents(spark, folder)).drop("text_md5")


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents that :func:`find_near_copies` keeps, in their own columns."""
    gone = stored(find_near_copies(docs, percent).where("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("text_md5").alias("_md5")).distinct(), "dropped-near")
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_md5() == F.col("_md5")), "left_anti")
