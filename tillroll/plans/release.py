"""Publish releases of the lake that pass every declared check.

Rows that break a rule are withheld, and so are the rows that depend on them.
Each release is a lake of its own, so the one before stays readable as it is.
A release counts as published once all its checks have passed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans import retail
from tillroll.plans.context import DEFAULT_RUN_TS, JobContext
from tillroll.sources.tables import Lake


class ReleaseRefused(ValueError):
    """A release failed some of its checks and was not published."""


def _known(rows: DataFrame, column: str, parents: DataFrame, parent_key: str, name: str) -> DataFrame:
    """``rows`` with a flag ``name``: whether ``column`` is a key of ``parents`` (unique keys)."""
    keys = parents.select(F.col(parent_key).alias("_key"), F.lit(True).alias("_found"))
    return rows.join(keys, F.col(column) == F.col("_key"), "left").withColumn(
        name, F.col("_found").isNotNull()).drop("_key", "_found")


def _judged(rows: DataFrame, rules: dict[str, Column], flags: list[str]) -> DataFrame:
    """``rows`` with the names of the rules that each of them breaks."""
    broken = F.array_compact(F.array(*[F.when(~holds, F.lit(name)) for name, holds in rules.items()]))
    return rows.withColumn("broken_rules", broken).drop(*flags)


def judge(staged: dict[str, DataFrame], keep) -> dict[str, DataFrame]:
    """Every staged row with its ``broken_rules``; parents are judged before the rows that depend on them.

    ``keep`` stores a judged table under its name and returns it read back.
    """
    def passed(name: str) -> DataFrame:
        return judged[name].where(F.size("broken_rules") == 0)

    judged = {name: keep(name, df.withColumn("broken_rules", F.array().cast("array<string>")))
              for name, df in staged.items() if name in ("stg_stores", "stg_products")}
    judged["stg_customers"] = keep("stg_customers", _judged(
        staged["stg_customers"], {"customer has an email": F.col("email").isNotNull()}, []))
    judged["stg_employees"] = keep("stg_employees", _judged(
        _known(staged["stg_employees"], "store_id", passed("stg_stores"), "store_id", "_store"),
        {"employee's store is known": F.col("store_id").isNull() | F.col("_store")}, ["_store"]))
    judged["stg_orders"] = keep("stg_orders", _judged(
        _known(staged["stg_orders"], "customer_id", passed("stg_customers"), "customer_id", "_customer"),
        {"order's customer is released": F.col("customer_id").isNull() | F.col("_customer")}, ["_customer"]))
    sold = passed("stg_orders").where("customer_id is not null")
    items = _known(staged["stg_order_items"], "order_id", sold, "order_id", "_order")
    judged["stg_order_items"] = keep("stg_order_items", _judged(
        _known(items, "product_id", passed("stg_products"), "product_id", "_product"),
        {"line's order is released and has a customer": F.col("_order"), "line's product is known": F.col("_product")},
        ["_order", "_product"]))
    return judged


def published_release(lake: Lake) -> Lake | None:
    """The latest release of ``lake`` that passed its checks, or None."""
    latest = lake.read("releases", "published")
    return None if latest is None else Lake(lake.spark, latest.first().root)


def trusted_release(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, lake: Lake | None = None) -> DataFrame:
    """Build, check and publish a release; returns its order-line fact.

    The lake keeps the judged rows in ``judged`` and the withheld ones, with
    the rules they break, in ``quarantine``.  The release holds staging, wide
    table, fact and the results of all checks.  Raises ``ReleaseRefused``, and
    leaves the published release as it is, if a check fails.
    """
    c = JobContext(spark, root, lake=lake, run_ts=run_ts, label="release")
    judged = judge(c.staged_tables, lambda name, df: c.lake.write("judged", name, df))
    c.lake.write_many({("quarantine", name): df.where(F.size("broken_rules") > 0) for name, df in judged.items()})

    release = Lake(spark, f"{c.lake.root}/release-{uuid.uuid4().hex[:12]}")
    written = release.write_many({
        ("silver_t", name): df.where(F.size("broken_rules") == 0).drop("broken_rules") for name, df in judged.items()})
    tables = {name: df for (_, name), df in written.items()}
    tables["obt"] = release.write("silver_b", "obt", retail.obt(tables))
    tables["fact_orders"] = release.write("gold", "fact_orders", retail.fact_rows(tables["obt"], c.run_ts))
    results = release.write("gates", "checks", quality.run_suite(
        tables, retail.staging_checks() + retail.obt_checks() + retail.fact_checks()))
    failed = [f"{r.table_name}.{r.column_name} {r.check_name}" for r in results.where("status = 'fail'").collect()]
    if failed:
        raise ReleaseRefused(f"not published, these checks fail: {', '.join(failed)}")
    c.lake.write("releases", "published", spark.createDataFrame([(release.root,)], "root string"))
    return tables["fact_orders"]
