"""What changed in the wide table between two instants: a feed of lines for its consumers, and restated revenue for finance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import line_amount, ntz
from tillroll.plans import retail
from tillroll.plans.context import JobContext
from tillroll.sources.landing import BY_NAME, EXTRACTED_AT, SOURCE_TABLES, distinct_versions, landed_until
from tillroll.sources.tables import Lake

LINE = "order_item_id"


def line_changes(before: DataFrame, after: DataFrame, key: str = LINE) -> DataFrame:
    """One row per ``key`` whose row differs between two tables of the same columns, each with unique keys.

    ``change`` is insert, update or delete.  ``changed_columns`` names the
    differing columns of an update in alphabetical order.  The other columns
    hold the row as it is in ``after``, or as it was if it is gone.  Nulls
    equal nulls.
    """
    columns = [x for x in after.columns if x != key]
    old, new = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{x}").eqNullSafe(F.col(f"new.{x}")), F.lit(x)) for x in sorted(columns)]))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (
        old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, change.alias("change"), differing.alias("differing"), F.coalesce("new", "old").alias("row"))
        .select(key, "change", F.when(F.col("change") == "update", F.col("differing")).alias("changed_columns"), "row.*")
    )


def _versions(c: JobContext, table: str, until: str) -> DataFrame:
    """Rows landed up to ``until``, each with the instant ``replaced_at`` at which a later batch replaced it, if any did."""
    t = BY_NAME[table]
    rows = distinct_versions(landed_until(c.landed(table), until), t.key).where(F.col(t.key).isNotNull())
    return rows.withColumn("replaced_at", F.lead(EXTRACTED_AT).over(Window.partitionBy(t.key).orderBy(EXTRACTED_AT)))


def _stood_at(instant: Column, rows: str) -> Column:
    landed, replaced = F.col(f"{rows}.{EXTRACTED_AT}"), F.col(f"{rows}.replaced_at")
    return (landed <= instant) & (replaced.isNull() | (instant < replaced))


def _staged_at_both(c: JobContext, table: str, since: str, until: str) -> DataFrame:
    """Staging rows as they stood at two instants, each once: ``at`` is 1 (since), 2 (until) or 3 (both).

    Where a key had no valid row at an instant, a row for it has ``present`` false.
    """
    t, model = BY_NAME[table], retail.STAGING[table]
    at = F.when(_stood_at(ntz(since), "v"), 1).otherwise(0) + F.when(_stood_at(ntz(until), "v"), 2).otherwise(0)
    rows = _versions(c, table, max(since, until)).alias("v").withColumn("at", at).where("at > 0").withColumn(
        "known", F.sum("at").over(Window.partitionBy(t.key)).cast("int"))
    own = F.struct("at", model.valid().alias("present"))
    missing = F.struct((3 - F.col("known")).alias("at"), F.lit(False).alias("present"))
    seen = F.explode(F.when(F.col("known") < 3, F.array(own, missing)).otherwise(F.array(own)))
    return model.project(rows.withColumn("seen", seen).select(*t.columns, "seen.at", "seen.present"))


def wide_at_both(c: JobContext, since: str, until: str) -> DataFrame:
    """The wide table as it stood at two instants, with ``at`` as in its staging tables: a line that stayed as it was is one row.

    The tables are written, and read from the lake as they stood at ``until``.
    """
    def stored(layer: str, name: str) -> DataFrame:
        return c.spark.read.parquet(c.lake.current_path(layer, name))

    c.lake.write_many(
        {("silver_t", f"stg_{t.name}"): _staged_at_both(c, t.name, since, until) for t in SOURCE_TABLES},
        read_as={("silver_t", f"stg_{t.name}"): f"""
            select {", ".join(retail.STAGING[t.name].columns)}, timestamp_ntz '{until}' as {retail.PROCESSED_AT}
            from {{stored}} where present and at & 2 <> 0""" for t in SOURCE_TABLES})
    staged = {f"stg_{t.name}": stored("silver_t", f"stg_{t.name}") for t in SOURCE_TABLES}
    spec = retail.OBT_SPEC
    lookups = {j["alias"] for j in spec["joins"] if j["type"] == "left"}
    for side in (spec["base"], *spec["joins"]):
        if side["alias"] not in lookups:
            staged[side["ref"]] = staged[side["ref"]].where("present")
    # Rows meet only if they stood at the same instant.
    at, joins = f"{spec['base']['alias']}.at", []
    for j in spec["joins"]:
        joins.append({**j, "within": None, "on": f"{j['on']} and ({at} & {j['alias']}.at) <> 0"})
        at = f"({at} & coalesce({j['alias']}.at, 3))"
    columns = []
    for x in spec["columns"]:
        alias = x["expr"].split(".")[0]
        columns.append({**x, "expr": f"if({alias}.present, {x['expr']}, null)"} if alias in lookups else x)
    wide = retail.obt(staged, {**spec, "joins": joins, "columns": [*columns, {"expr": at, "alias": "at"}]})
    names = ", ".join(x["alias"] for x in columns)
    c.lake.write("silver_b", "obt", wide, read_as=f"select {names} from {{stored}} where at & 2 <> 0")
    return stored("silver_b", "obt")


def obt_change_feed(spark: SparkSession, root: str, since: str = "2026-05-31 03:00:00", until: str = "2026-06-30 03:00:00",
                    lake: Lake | None = None) -> DataFrame:
    """Every line of the wide table that differs between the refreshes at ``since`` and ``until``.

    A renamed customer, store or product changes all its lines.  Applying the
    feed to the earlier table gives the later one.
    """
    c = JobContext(spark, root, lake=lake, run_ts=until, label="change-feed")
    wide = wide_at_both(c, since, until)
    return c.lake.write("silver_b", "obt_changes", line_changes(wide.where("at = 1").drop("at"), wide.where("at = 2").drop("at")))


def revenue_restatement(spark: SparkSession, root: str, first_month: str = "2025-01-01", last_month: str = "2026-05-01",
                        now: str = "2026-06-30 03:00:00", lake: Lake | None = None) -> DataFrame:
    """Each store's monthly revenue as reported at month end and as it stands now, with the causes of the difference.

    A month closes on the first day of the next one at 03:00.  A line counts
    in the month of its order's date, whatever the order's status.  ``added``
    and ``removed`` are lines that joined or left a month and store since it
    closed, ``corrected`` the changed amounts of those that stayed.

    An order's version can only be reported at the close of its own month, so
    all closes are found in one pass, without a wide table for each.
    """
    c = JobContext(spark, root, lake=lake, run_ts=now, label="restatement")
    month = F.trunc("order_date", "month")
    orders = _versions(c, "orders", now).withColumn("month", month).where(
        F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    close = F.expr("cast(add_months(month, 1) as timestamp_ntz) + interval 3 hours")
    # Each version counts at its month's close, if it stood then, and now, if it still stands.
    orders = orders.withColumn("seen", F.explode(F.array(
        F.struct(close.alias("at"), F.lit(True).alias("at_close")), F.struct(ntz(now).alias("at"), F.lit(False).alias("at_close")))))
    orders = c.lake.write("silver_t", "reported_orders", orders.alias("o").where(_stood_at(F.col("seen.at"), "o")).select(
        "order_id", "store_id", "month", "seen.at", "seen.at_close"))
    lines = _versions(c, "order_items", now).where(retail.STAGING["order_items"].valid()).select(
        LINE, "order_id", line_amount().alias("line_amount"), EXTRACTED_AT, "replaced_at")
    stores = c.landed("stores").where("store_id is not null").groupBy(F.col("store_id").alias("known_store")).agg(
        F.min(EXTRACTED_AT).alias("known_from"))
    sold = (
        orders.join(c.lake.write("silver_t", "line_versions", lines).alias("i"), "order_id").where(_stood_at(F.col("at"), "i"))
        .join(stores, (F.col("store_id") == F.col("known_store")) & (F.col("known_from") <= F.col("at")), "left")
        .groupBy(LINE, "month", F.col("known_store").alias("store_id"))
        .agg(F.max(F.when(F.col("at_close"), F.col("line_amount"))).alias("reported"),
             F.max(F.when(~F.col("at_close"), F.col("line_amount"))).alias("current"))
    )

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(31,2)").alias(name)

    reported, current = F.col("reported"), F.col("current")
    return c.lake.write("gold", "revenue_restatement", sold.groupBy("month", "store_id").agg(
        total(reported, "reported_revenue"), total(F.when(reported.isNull(), current), "added"),
        total(F.when(current.isNull(), reported), "removed"), total(current - reported, "corrected"),
        total(current, "current_revenue")))
