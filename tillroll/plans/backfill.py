"""Backfill a date range of the incrementally kept fact.

The fact's merges look at the order date alone, so a later change of status, a
back-dated order or a corrected line never reaches it.  A backfill replaces the
lines of a date range by what the wide table shows now.  The fact is stored by
month of the order date, and only the months that change are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scalars import ntz
from tillroll.plans import retail
from tillroll.plans.context import DEFAULT_RUN_TS, JobContext
from tillroll.plans.dimensions import RunAxis, fact_after_runs
from tillroll.sources.tables import Lake

MONTH = "order_month"
TABLE = ("gold", "fact_orders_by_month")


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none")))


def _months(*facts: DataFrame) -> list[str]:
    """The months in which some lines lie: few, however many lines there are."""
    return sorted({r[0] for fact in facts for r in _with_month(fact.select("order_date")).select(MONTH).distinct().collect()})


def store_by_month(lake: Lake, fact: DataFrame) -> None:
    """Write the whole fact, with the lines of each month brought together."""
    lines = _with_month(fact.drop("line_amount", "total_amount")).hint("rebalance", MONTH)
    lake.write(*TABLE, retail.with_amounts(lines), partition_by=[MONTH])


def backfill(lake: Lake, wide: DataFrame, start: str, end: str, run_ts: Column) -> DataFrame:
    """Make the stored fact hold exactly the lines of ``wide`` ordered from ``start`` up to, not including, ``end``.

    A line that moved into the range leaves its old month.  All other lines stay
    as they are, and a line without a date lies outside every range.  Returns
    the whole fact.
    """
    inside = F.coalesce((F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(end)), F.lit(False))
    new = retail.fact_rows(wide.where(inside), run_ts)
    schema = new.schema
    stored = lake.read_parts(*TABLE, schema, MONTH)
    ids = new.select("order_item_id")
    moved = stored.where(~inside).join(ids, "order_item_id", "left_semi")
    months = _months(new, stored.where(inside), moved)
    kept = lake.read_parts(*TABLE, schema, MONTH, months).where(~inside).join(ids, "order_item_id", "left_anti")
    lake.write_parts(*TABLE, _with_month(kept.unionByName(new)), MONTH, months)
    return lake.read_parts(*TABLE, schema, MONTH)


def fact_backfill(spark: SparkSession, root: str, start: str = "2026-04-01 00:00:00", end: str = "2026-07-01 00:00:00",
                  run_ts: str = DEFAULT_RUN_TS, lake: Lake | None = None) -> DataFrame:
    """Keep the fact over every daily run, then backfill a quarter of it."""
    c = JobContext(spark, root, lake=lake, run_ts=run_ts, label="backfill")
    store_by_month(c.lake, fact_after_runs(c, RunAxis.of(c)))
    return backfill(c.lake, c.obt, start, end, c.run_ts)
