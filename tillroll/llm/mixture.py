"""Mix the sources of a corpus to target weights along a training curriculum.

Every source has a weight that changes over the course of training.  The
integral of that schedule is the source's share of all words; the running
integral says how much of the source has been asked for at any moment.  A
document that starts at word *c* of its source's demand is therefore trained
at the moment when the running integral reaches *c*: inverting it gives each
document its position, and sorting by position gives the training order.

Running totals inside a source are taken in two steps (blocks of about a
thousand documents, then inside each block), so a source with a third of all
documents is still spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import WORD, block_count, block_of, documents, same, stored, sum_before

# Weight schedules as (moment, weight) points, joined by straight lines; moments run from 0 to 1.
# Their integrals are 3, 1 and 2: the first kind fades out, the last fades in.
CURRICULUM = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)))
SHARE = 1.5
MOST_REPEATS = 2.0


def _integral(schedule: Sequence[tuple[float, float]]) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def _segments(schedule: Sequence[tuple[float, float]]) -> Column:
    """The schedule's lines as structs: start moment, weight there, slope, and demand so far."""
    rows, done = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        rows.append(F.struct(F.lit(t0).alias("t"), F.lit(w0).alias("w"), F.lit((w1 - w0) / (t1 - t0)).alias("slope"),
                             F.lit(done).alias("done")))
        done += (t1 - t0) * (w0 + w1) / 2
    return F.array(*rows)


def moment(kind: Column, fraction: Column, curriculum: Sequence = CURRICULUM) -> Column:
    """The moment at which a source of schedule number ``kind`` has been asked for ``fraction`` of its words."""
    demand = fraction * F.element_at(F.array(*[F.lit(_integral(s)) for s in curriculum]), kind + 1)
    lines = F.element_at(F.array(*[_segments(s) for s in curriculum]), kind + 1)
    line = F.element_at(F.filter(lines, lambda x: x["done"] <= demand), -1)
    rest = demand - line["done"]
    root = F.sqrt(F.greatest(line["w"] * line["w"] + 2 * line["slope"] * rest, F.lit(0.0)))
    return F.when(rest <= 0, line["t"]).otherwise(F.least(F.lit(1.0), line["t"] + 2 * rest / (line["w"] + root)))


def source_targets(sizes: DataFrame, curriculum: Sequence = CURRICULUM, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size): one row per source.

    Sources take the schedules in turn, in the order of their names, null
    last.  Together they get ``share`` times all words, by weight, but none
    more than ``most`` times its own size; what one can't take goes to the
    others by weight.  With sources sorted by how early they fill up, the
    common level is the largest that any number of full sources leads to.
    """
    weights = F.array(*[F.lit(_integral(s)) for s in curriculum])
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("kind", ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                                  % len(curriculum)).cast("int"))
        .withColumn("weight", F.element_at(weights, F.col("kind") + 1))
        .withColumn("room", F.col("source_size") * F.lit(most))
    )
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", wanted / open_weight)
        .withColumn("target", F.least("room", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "kind", "target")
    )


def mix(docs: DataFrame, curriculum: Sequence = CURRICULUM, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Say for every document how many of its words the mix takes, and where in training.

    ``docs`` has doc_id, text and source.  All its columns stay, and these are
    added (an input column of the same name is replaced):

    * size: words of the text; source_size: words of its source;
    * target: words the mix wants of that source;
    * taken: words it takes of this document, repeats counted;
    * passes: one struct (position, words) for every time the document is read.

    A source is read in an order drawn from a hash of doc_id, again and again
    until its target is reached, so at most one document per source is read in
    part.  A null or empty text has size 0 and is never taken.  A null source
    is a source of its own.  Repeated rows are separate documents.  An empty
    table gives an empty result.
    """
    blocks = block_count(docs.count())
    sized = docs.drop("size", "source_size", "target", "taken", "passes").select(
        "*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("_order"),
    ).withColumn("_block", block_of(F.col("_order"), blocks))
    sums = stored(sized.groupBy("source", "_block").agg(F.sum("size").alias("block_size")), "mix-blocks")
    targets = source_targets(sums.groupBy("source").agg(F.sum("block_size").alias("source_size")), curriculum, share, most)
    starts = stored(
        sums.join(targets.withColumnRenamed("source", "_s"), same(F.col("source"), F.col("_s")))
        .withColumn("_block_start", sum_before("block_size", ["source"], ["_block"]))
        .select("_s", F.col("_block").alias("_b"), "_block_start", "source_size", F.col("kind").alias("_kind"), "target"), "mix-starts")
    placed = sized.join(starts, same(F.col("source"), F.col("_s")) & (F.col("_block") == F.col("_b")))
    start = F.col("_block_start") + sum_before("size", ["source", "_block"], ["_order", "doc_id", "size"])

    def one_pass(n: int) -> Column:
        begins = F.col("_start") + F.col("source_size") * n
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begins))
        position = moment(F.col("_kind"), F.least(F.lit(1.0), begins / F.greatest("target", F.lit(1.0))), curriculum)
        return F.struct(position.alias("position"), words.alias("words"))

    passes = F.filter(F.array(*[one_pass(n) for n in range(math.ceil(most))]), lambda p: p["words"] > 0)
    return (
        placed.withColumn("_start", start).withColumn("passes", passes)
        .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]))
        .drop("_order", "_block", "_s", "_b", "_block_start", "_kind", "_start")
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: one row per reading of a document, sorted by position.

    ``mixed`` comes from :func:`mix`.  A document that is read in part keeps
    its first words.  Adds position (0 to 1) and words.
    """
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    led = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    cut = F.array_join(F.slice(pieces, 1, (F.col("_pass.words") + led).cast("int")), "")
    return (
        mixed.withColumn("_pass", F.explode("passes"))
        .withColumn("text", F.when(F.col("_pass.words") < F.col("size"), cut).otherwise(F.col("text")))
        .withColumn("position", F.col("_pass.position")).withColumn("words", F.col("_pass.words"))
        .drop("_pass", "passes").orderBy("position", "doc_id")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing plan of the whole corpus, one row per document, sorted by its first position."""
    return (
        mix(documents(spark, folder))
        .select("doc_id", "size", "source_size", "target", "taken", F.get("passes", F.lit(0))["position"].alias("position"))
        .orderBy("position", "doc_id")
    )
