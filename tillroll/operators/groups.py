"""Group things that share attributes, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Lake


def connected_groups(held: DataFrame, member: str, value: str, lake: Lake) -> DataFrame:
    """Rows (``member``, group_id): the smallest member that can be reached over shared values.

    ``held`` has one row per member and value it holds; neither is null.
    Members are never paired with each other: in each round, every value takes the smallest
    group among its holders, every member the smallest among its values, and
    then the group which that group's own first member has found.  The last
    step lets groups reach ever further, so long chains need few rounds.
    Each round is written to ``lake``, from where a lost executor's work
    resumes, and which lets Spark split a value that very many members hold.
    """
    shared = held.groupBy(value).count().where("count > 1").select(value)
    held = lake.write("groups", "held", held.join(shared, value, "left_semi").select(member, value))
    groups = lake.write("groups", "found", held.groupBy(member).agg(F.col(member).alias("group_id")))
    while True:
        values = held.join(groups, member).groupBy(value).agg(F.min("group_id").alias("group_id"))
        near = lake.write("groups", "near", held.join(values, value).groupBy(member).agg(F.min("group_id").alias("near")))
        further = near.select(F.col(member).alias("near"), F.col("near").alias("further"))
        step = lake.write("groups", "found", near.join(further, "near").join(groups, member).select(
            member, F.col("further").alias("group_id"), (F.col("further") < F.col("group_id")).alias("moved")))
        groups = step.drop("moved")
        if step.where("moved").isEmpty():
            return groups
