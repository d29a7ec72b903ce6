"""Staging jobs (silver_t): first-run builds, incremental maintenance, and the
reports that account for rows the staging filters or cursors leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import SENTINEL_MARK, ntz
from tillroll.operators.runs import RUN_AT, rows_as_of, write_run_log
from tillroll.plans import retail
from tillroll.plans.context import DEFAULT_RUN_TS, JobContext, one_row_per_table
from tillroll.sources import landing
from tillroll.sources.landing import EXTRACTED_AT, UPDATED_AT, refuse_conflicting_batches
from tillroll.sources.tables import Lake


def _first_run(table: str, spark: SparkSession, root: str, run_ts: str, lake: Lake | None) -> DataFrame:
    c = JobContext(spark, root, lake=lake, run_ts=run_ts, label=f"stg-{table}")
    return c.lake.write("silver_t", f"stg_{table}", c.staged(table))


def build_stg_customers(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """Customers staging from bronze at the last batch: keyed rows, source columns, stamp."""
    return _first_run("customers", spark, root, run_ts, lake)


def build_stg_stores(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """Stores staging from bronze at the last batch: keyed rows, source columns, stamp."""
    return _first_run("stores", spark, root, run_ts, lake)


def build_stg_products(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """Products staging: keyed rows with a positive price, source columns, stamp."""
    return _first_run("products", spark, root, run_ts, lake)


def build_stg_employees(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """Employees staging from bronze at the last batch: keyed rows, source columns, stamp."""
    return _first_run("employees", spark, root, run_ts, lake)


def build_stg_orders(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """Orders staging: keyed rows of any status, source columns, stamp."""
    return _first_run("orders", spark, root, run_ts, lake)


def build_stg_order_items(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """Order-line staging: keyed lines with positive quantity and price, exact line amount, stamp."""
    return _first_run("order_items", spark, root, run_ts, lake)


# -- rows the staging filters drop ----------------------------------------------------

def quarantined_rows(bronze: DataFrame, table: str) -> DataFrame:
    """Rows of a bronze table that its staging filter rejects, with the first failing rule."""
    model = retail.STAGING[table]
    key = model.table.key
    reason = F.when(F.col(key).isNull(), "null_key")
    if "quantity" in model.positive:
        reason = reason.when(F.coalesce(F.col("quantity") > 0, F.lit(False)) == F.lit(False), "quantity_not_positive")
    if "unit_price" in model.positive:
        reason = reason.when(F.coalesce(F.col("unit_price") > 0, F.lit(False)) == F.lit(False), "price_not_positive")
    return bronze.where(~model.valid()).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_key"),
        reason.alias("reason"),
        F.col(UPDATED_AT),
    )


def staging_quarantine(spark, root, lake=None) -> DataFrame:
    """Every bronze product and order line that staging drops, with its reason; written to quarantine."""
    c = JobContext(spark, root, lake=lake, label="quarantine")
    q = quarantined_rows(c.state("products"), "products").unionByName(
        quarantined_rows(c.state("order_items"), "order_items")
    )
    return c.lake.write("quarantine", "staging_rejects", q)


def bronze_reconciliation(spark, root) -> DataFrame:
    """Per table: landed, bronze and staged rows, rows dropped by staging, and stale bronze rows.

    A bronze row is stale when some batch landed a newer ``updated_at`` for
    its key: a late batch replaced a newer version.
    """
    c = JobContext(spark, root, label="reconcile")
    rows = []
    for t in landing.SOURCE_TABLES:
        landed = c.landed(t.name)
        newest = landed.groupBy(t.key).agg(F.max(UPDATED_AT).alias("_newest"))
        bronze = c.state(t.name)
        b = bronze.join(newest, t.key, "left").agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(F.col(UPDATED_AT) < F.col("_newest")).alias("stale_rows"),
            F.count_if(retail.STAGING[t.name].valid()).alias("staged_rows"),
        )
        landed_rows = landed.agg(F.count(F.lit(1))).scalar()
        rows.append(
            b.select(
                F.lit(t.name).alias("table_name"),
                landed_rows.cast("bigint").alias("landed_rows"),
                F.col("bronze_rows").cast("bigint"),
                F.col("staged_rows").cast("bigint"),
                (F.col("bronze_rows") - F.col("staged_rows")).cast("bigint").alias("dropped_rows"),
                F.col("stale_rows").cast("bigint"),
            )
        )
    return one_row_per_table(rows)


# -- incremental staging over every daily run ---------------------------------------------

def incremental_staging_changes(landed: DataFrame, table: str) -> DataFrame:
    """What each incremental staging run writes, with one run per landed batch, in landing order.

    Run 1 stages every valid row; each later run takes the valid bronze rows
    whose ``updated_at`` is strictly after staging's mark and replaces the
    staged row of their key.  ``processed_at`` is the batch instant of the
    run that last wrote the row.

    Closed form, equal to replaying the runs: a row can only be taken by the
    run of the batch that carried it (afterwards the mark is at least as
    high), and the mark before batch b is the running maximum of the valid
    rows' ``updated_at`` over earlier batches.  So each row is tested once
    against a per-batch mark.  The per-batch marks are one row per batch,
    small by construction, and broadcast to the row test.
    """
    model = retail.STAGING[table]
    key = model.table.key
    rows = landing.distinct_versions(landed, key).where(model.valid())
    per_batch = rows.groupBy(EXTRACTED_AT).agg(F.max(UPDATED_AT).alias("_batch_max"))
    order = Window.orderBy(EXTRACTED_AT)
    marks = per_batch.select(
        EXTRACTED_AT,
        F.max("_batch_max").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_mark_before"),
        (F.row_number().over(order) == 1).alias("_first_run"),
    )
    taken = rows.join(F.broadcast(marks), EXTRACTED_AT).where(
        F.col("_first_run") | (F.col(UPDATED_AT) > F.coalesce(F.col("_mark_before"), ntz(SENTINEL_MARK)))
    )
    rows = taken.drop("_mark_before", "_first_run").withColumn(RUN_AT, F.col(EXTRACTED_AT))
    return model.project(rows.drop(EXTRACTED_AT)).withColumn(retail.PROCESSED_AT, F.col(RUN_AT))


def replay_incremental_staging(landed: DataFrame, table: str) -> DataFrame:
    """Staging after the last of those runs."""
    return rows_as_of(incremental_staging_changes(landed, table), landing.BY_NAME[table].key).drop(RUN_AT)


def _incremental(table: str, spark, root, lake) -> DataFrame:
    """Write what every run changes, and return staging as the last run left it."""
    c = JobContext(spark, root, lake=lake, label=f"inc-{table}")
    key = landing.BY_NAME[table].key
    refuse_conflicting_batches(c.landed(table), key)
    log = write_run_log(c.lake, "silver_t", f"stg_{table}", incremental_staging_changes(c.landed(table), table))
    return rows_as_of(log, key).drop(RUN_AT)


def stg_orders_incremental(spark, root, lake=None) -> DataFrame:
    """Orders staging maintained by one strict-cursor run per landed batch."""
    return _incremental("orders", spark, root, lake)


def stg_order_items_incremental(spark, root, lake=None) -> DataFrame:
    """Order-line staging maintained by one strict-cursor run per landed batch (filter before merge)."""
    return _incremental("order_items", spark, root, lake)


def cursor_gap_reconciliation(spark, root) -> DataFrame:
    """Order lines where incremental staging differs from a full rebuild at the last batch.

    Differences come from late batches, corrections that kept their
    ``updated_at``, and lines that turned invalid (the old valid row stays).
    """
    c = JobContext(spark, root, label="gap")
    inc = replay_incremental_staging(c.landed("order_items"), "order_items")
    full = c.staged("order_items")
    cols = ["order_id", "product_id", "quantity", "unit_price", UPDATED_AT]
    a = inc.select("order_item_id", *[F.col(x).alias(f"a_{x}") for x in cols], F.lit(True).alias("in_incremental"))
    r = full.select("order_item_id", *[F.col(x).alias(f"r_{x}") for x in cols], F.lit(True).alias("in_rebuild"))
    j = a.join(r, "order_item_id", "full")
    same = F.lit(True)
    for x in cols:
        same = same & F.col(f"a_{x}").eqNullSafe(F.col(f"r_{x}"))
    both = F.col("in_incremental").isNotNull() & F.col("in_rebuild").isNotNull()
    return j.where(~(both & same)).select(
        "order_item_id",
        F.coalesce(F.col("in_incremental"), F.lit(False)).alias("in_incremental"),
        F.coalesce(F.col("in_rebuild"), F.lit(False)).alias("in_rebuild"),
        F.col(f"a_{UPDATED_AT}").alias("incremental_updated_at"),
        F.col(f"r_{UPDATED_AT}").alias("rebuild_updated_at"),
    )
