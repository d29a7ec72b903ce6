"""Quality jobs: single assertions, the gating suites, freshness and landing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.operators.intervals import interval_max
from tillroll.plans import retail
from tillroll.plans.context import DEFAULT_RUN_TS, JobContext, one_row_per_table
from tillroll.plans.dimensions import RunAxis, table_intervals
from tillroll.sources import landing
from tillroll.sources.landing import EXTRACTED_AT, SOURCE_TABLES, UPDATED_AT


def check_unique_review_ids(spark, root) -> DataFrame:
    """Each non-null review id landed more than once, with its number of rows."""
    c = JobContext(spark, root)
    return quality.unique(c.reviews(), "review_id", "occurrences")


def check_customer_email_not_null(spark, root) -> DataFrame:
    """Staged customers without an email."""
    c = JobContext(spark, root)
    return quality.not_null(c.staged("customers"), "email").select("customer_id", UPDATED_AT)


def check_order_customer_relationship(spark, root) -> DataFrame:
    """Staged orders whose non-null customer id has no staged customer."""
    c = JobContext(spark, root)
    return quality.relationships(c.staged("orders"), "customer_id", c.staged("customers"), "customer_id").select(
        "order_id", "customer_id"
    )


def check_quantity_range(spark, root) -> DataFrame:
    """Bronze order lines whose quantity is not above zero (nulls pass)."""
    c = JobContext(spark, root)
    return quality.accepted_range(c.state("order_items"), "quantity", min_value=0).select("order_item_id", "quantity")


def checks_staging(spark, root) -> DataFrame:
    """The eighteen staging checks, one report row each; any failure blocks the wide table."""
    c = JobContext(spark, root)
    return quality.run_suite(c.staged_tables, retail.staging_checks())


def checks_obt(spark, root) -> DataFrame:
    """The five wide-table checks, one report row each; any failure blocks the gold layer."""
    c = JobContext(spark, root)
    return quality.run_suite({"obt": c.obt}, retail.obt_checks())


def checks_fact(spark, root) -> DataFrame:
    """The six fact checks, run after the fact is built."""
    c = JobContext(spark, root)
    wide = c.obt
    fact = c.lake.write("gold", "fact_orders", retail.fact_rows(wide, c.run_ts))
    return quality.run_suite({"obt": wide, "fact_orders": fact}, retail.fact_checks())


def newest_rows(c: JobContext, instant=None) -> DataFrame:
    parts = [
        c.state(t.name, instant).agg(F.max(UPDATED_AT).alias("newest")).select(
            F.lit(t.name).alias("table_name"), "newest")
        for t in SOURCE_TABLES
    ]
    parts.append(c.reviews().agg(F.max("arrived_at").alias("newest")).select(
        F.lit("reviews").alias("table_name"), "newest"))
    return one_row_per_table(parts)


def source_freshness(spark, root, run_ts=DEFAULT_RUN_TS, instant=None) -> DataFrame:
    """Age of each source's newest row at ``run_ts``: pass up to 24 h, warn up to 48 h, error beyond."""
    c = JobContext(spark, root, run_ts=run_ts)
    return quality.freshness(newest_rows(c, instant), c.run_ts).select("table_name", "newest", "age_seconds", "status")


def landing_duplicates(spark, root) -> DataFrame:
    """Per change-capture table: landed rows, distinct rows, exact duplicates, keys and batches."""
    c = JobContext(spark, root)
    rows = []
    for t in SOURCE_TABLES:
        landed = c.landed(t.name)
        stats = landed.agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct(F.col(t.key)).alias("distinct_keys"),
            F.count_distinct(F.col(EXTRACTED_AT)).alias("batches"),
        )
        distinct_rows = landed.distinct().agg(F.count(F.lit(1))).scalar()
        rows.append(stats.select(
            F.lit(t.name).alias("table_name"),
            F.col("landed_rows").cast("bigint"),
            distinct_rows.cast("bigint").alias("distinct_rows"),
            (F.col("landed_rows") - distinct_rows).cast("bigint").alias("duplicate_rows"),
            F.col("distinct_keys").cast("bigint"),
            F.col("batches").cast("bigint"),
        ))
    return one_row_per_table(rows)


def rows_with_marks(c: JobContext, table: str) -> DataFrame:
    """Landed rows of one table with mark_before, the bronze high-water mark just before their batch.

    The mark before batch b is the largest ``updated_at`` over the state at
    the previous batch, i.e. over the rows current in that run; it is
    computed for every run at once with a dyadic interval maximum.  The first
    batch has none.
    """
    key = landing.BY_NAME[table].key
    rows = landing.distinct_versions(c.landed(table), key)
    runs = landing.batch_instants(rows.select(EXTRACTED_AT)).cache()
    n = runs.count()
    iv = table_intervals(c, RunAxis(runs, n), table)
    marks = interval_max(iv, UPDATED_AT, n).select(
        (F.col("run_idx") + 1).alias("run_idx"), F.col(UPDATED_AT).alias("mark_before")
    )
    # At most one row per run: small by construction.
    return iv.join(F.broadcast(marks), "run_idx", "left")


LATE = f"{UPDATED_AT} <= mark_before"
MAX_LAG = f"cast(max(timestampdiff(SECOND, {UPDATED_AT}, mark_before)) filter (where {LATE}) as bigint)"


def late_rows(c: JobContext, table: str) -> DataFrame:
    """One table's rows no newer than the mark before their batch, counted."""
    return rows_with_marks(c, table).where(LATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.count_distinct(F.col(landing.BY_NAME[table].key)).cast("bigint").alias("late_keys"),
        F.expr(MAX_LAG).alias("max_lag_seconds"),
    ).select(F.lit(table).alias("table_name"), "late_rows", "late_keys", "max_lag_seconds")


def late_rows_report(spark, root) -> DataFrame:
    """Per table: landed rows a strict change-time cursor misses, the keys concerned and the worst lag."""
    c = JobContext(spark, root)
    return one_row_per_table([late_rows(c, t.name) for t in SOURCE_TABLES])


def late_rows_by_day(spark, root) -> DataFrame:
    """Per table and landing day: landed rows, those a strict change-time cursor misses, and the worst lag."""
    c = JobContext(spark, root)
    return one_row_per_table([
        rows_with_marks(c, t.name).groupBy(F.col(EXTRACTED_AT).cast("date").alias("landing_day")).agg(
            F.count(F.lit(1)).alias("landed_rows"), F.count_if(F.expr(LATE)).alias("late_rows"), F.expr(MAX_LAG).alias("max_lag_seconds"),
        ).select(F.lit(t.name).alias("table_name"), "landing_day", "landed_rows", "late_rows", "max_lag_seconds")
        for t in SOURCE_TABLES
    ])
