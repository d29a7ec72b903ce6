"""Carry deletions at the source, which a change-time cursor never sees, through every layer of a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import ntz
from tillroll.plans import retail
from tillroll.sources.landing import SOURCE_TABLES
from tillroll.sources.tables import Lake

REPORT = "table_name string, rows_before bigint, rows_removed bigint, versions_closed bigint, rows_after bigint"


def sync_deletions(lake: Lake, source: dict[str, DataFrame], at: str) -> DataFrame:
    """Remove from ``lake`` what ``source`` (its tables by name, at least their keys) no longer has; report each table.

    Bronze, staging and fact lose the vanished keys' rows, the wide table is
    built anew, and open versions in the histories end at ``at``.  Tables
    without a change are not written.  Bronze comes last: a run that was
    stopped finds the same keys again.
    """
    gone = {name: df for (_, name), df in lake.write_many({
        ("vanished", t.name): lake.read("bronze", t.name).select(t.key).where(F.col(t.key).isNotNull())
        .join(source[t.name].select(t.key), t.key, "left_anti").distinct() for t in SOURCE_TABLES}).items()}
    report: dict[str, tuple[int, int, int, int]] = {}

    def remove(layer: str, name: str, table: str, key: str) -> None:
        rows = lake.read(layer, name)
        before, kept = rows.count(), rows.join(gone[table], key, "left_anti")
        removed = rows.join(gone[table], key, "left_semi").count()
        if removed:
            lake.write(layer, name, kept)
        report[name] = (before, removed, 0, before - removed)

    for t in SOURCE_TABLES:
        remove("silver_t", f"stg_{t.name}", t.name, t.key)
    wide = lake.read("silver_b", "obt")
    before = wide.count()
    if any(not df.isEmpty() for df in gone.values()):
        wide = lake.write("silver_b", "obt", retail.obt({f"stg_{t.name}": lake.read("silver_t", f"stg_{t.name}") for t in SOURCE_TABLES}))
    after = wide.count()
    report["obt"] = (before, before - after, 0, after)
    for dim, key in retail.DIM_KEYS.items():
        history = lake.read("gold", dim)
        marked = history.join(gone[dim.removeprefix("dim_")].withColumn("_gone", F.lit(True)), key, "left")
        ends = F.col("_gone").isNotNull() & F.col("valid_to").isNull()
        rows, closed = history.count(), marked.where(ends).count()
        if closed:
            lake.write("gold", dim, marked.withColumn("valid_to", F.when(ends, ntz(at)).otherwise(F.col("valid_to"))).select(*history.columns))
        report[dim] = (rows, 0, closed, rows)
    remove("gold", "fact_orders", "order_items", "order_item_id")
    for t in SOURCE_TABLES:
        remove("bronze", t.name, t.name, t.key)
    return lake.spark.createDataFrame([(name, *counts) for name, counts in report.items()], REPORT)
