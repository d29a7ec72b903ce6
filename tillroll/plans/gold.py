"""Wide-table and gold jobs on the state at one instant (first-run semantics)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.history import snapshot
from tillroll.operators.wide import build_wide, parse_spec
from tillroll.plans import retail
from tillroll.plans.context import DEFAULT_RUN_TS, JobContext
from tillroll.plans.reports import latest_review_rows
from tillroll.sources import landing

# An item-grain wide table: each staged line with its order's status and its
# product's category; lines keep their row when the order or product is missing.
ITEM_STATUS_SPEC = {
    "base": {"ref": "stg_order_items", "alias": "oi"},
    "joins": [
        {"ref": "stg_orders", "alias": "o", "type": "left", "on": "oi.order_id = o.order_id"},
        {"ref": "stg_products", "alias": "p", "on": "oi.product_id = p.product_id"},
    ],
    "columns": [
        {"expr": "oi.order_item_id", "alias": "order_item_id"},
        {"expr": "oi.order_id", "alias": "order_id"},
        {"expr": "o.order_status", "alias": "order_status"},
        {"expr": "oi.product_id", "alias": "product_id"},
        {"expr": "p.category", "alias": "product_category"},
        {"expr": "oi.line_amount", "alias": "line_amount"},
    ],
}

# Staged order lines whose order is not staged (an anti join through the same spec machinery).
ORPHAN_LINES_SPEC = {
    "base": {"ref": "stg_order_items", "alias": "oi"},
    "joins": [{"ref": "stg_orders", "alias": "o", "type": "left anti", "on": "oi.order_id = o.order_id"}],
    "columns": [
        {"expr": "oi.order_item_id", "alias": "order_item_id"},
        {"expr": "oi.order_id", "alias": "order_id"},
        {"expr": "oi.product_id", "alias": "product_id"},
        {"expr": "oi.line_amount", "alias": "line_amount"},
    ],
}

# The shipped wide table's joins with one more: the store each employee belongs to, to see who sells away from home.
HOME_STORE_SPEC = {
    "base": retail.OBT_SPEC["base"],
    "joins": [
        *retail.OBT_SPEC["joins"],
        {"ref": "stg_stores", "alias": "home", "type": "left", "on": "e.store_id = home.store_id"},
    ],
    "columns": [
        {"expr": "oi.order_item_id", "alias": "order_item_id"},
        {"expr": "o.order_id", "alias": "order_id"},
        {"expr": "o.order_date", "alias": "order_date"},
        {"expr": "c.loyalty_tier", "alias": "loyalty_tier"},
        {"expr": "s.store_id", "alias": "store_id"},
        {"expr": "s.region", "alias": "region"},
        {"expr": "e.employee_id", "alias": "employee_id"},
        {"expr": "home.store_id", "alias": "home_store_id"},
        {"expr": "home.store_id <> s.store_id", "alias": "away"},
        {"expr": "p.brand", "alias": "brand"},
        {"expr": "oi.line_amount", "alias": "line_amount"},
    ],
}


def build_obt(spark, root, run_ts=DEFAULT_RUN_TS, lake=None, spec: dict | None = None) -> DataFrame:
    """Rebuild the one-big-table of order lines from the six staged tables (overwritten per run).

    ``spec`` replaces the shipped join specification for this run only.
    """
    c = JobContext(spark, root, lake=lake, run_ts=run_ts, label="obt")
    return c.obt if spec is None else c.lake.write("silver_b", "obt", retail.obt(c.staged_tables, spec))


def obt_with_home_stores(spark, root) -> DataFrame:
    """The wide table of one run with each employee's home store."""
    return build_obt(spark, root, spec=HOME_STORE_SPEC)


def gold_reviews(spark, root, lake=None) -> DataFrame:
    """One current row per review, with its product's name and when the reviewer first bought the product.

    A review is verified if that purchase was on or before the review's date.
    Ratings outside 1 to 5 become null.
    """
    c = JobContext(spark, root, lake=lake, label="reviews")
    reviews = latest_review_rows(c.reviews().where(F.col("review_id").isNotNull()))
    purchases = c.obt.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "customer_id", "product_id").agg(F.min("order_date").alias("purchased_at"))
    names = c.staged_tables["stg_products"].select("product_id", "product_name")
    published = reviews.join(purchases, ["customer_id", "product_id"], "left").join(names, "product_id", "left").select(
        "review_id", "product_id", "product_name", "customer_id",
        F.when(F.col("rating").between(1, 5), F.col("rating")).alias("rating"), "review_date", "review_text", "purchased_at",
        F.coalesce(F.col("purchased_at").cast("date") <= F.col("review_date"), F.lit(False)).alias("verified"))
    return c.lake.write("gold", "reviews", published)


def _spec_job(spec: dict, spark, root, refs: list[str]) -> DataFrame:
    s = parse_spec(spec)
    c = JobContext(spark, root, label="spec")
    staged = {f"stg_{r}": c.staged(r) for r in refs}
    return build_wide(staged, s)


def item_status_wide(spark, root) -> DataFrame:
    """Item-grain wide table built from a declarative spec: two left lookups, chosen columns."""
    return _spec_job(ITEM_STATUS_SPEC, spark, root, ["order_items", "orders", "products"])


def orphan_order_lines(spark, root) -> DataFrame:
    """Staged order lines whose order is not staged, from a spec with a left anti join."""
    return _spec_job(ORPHAN_LINES_SPEC, spark, root, ["order_items", "orders"])


def eph_customers(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Distinct customers of the wide table, stamped with the run instant (not stored)."""
    c = JobContext(spark, root, run_ts=run_ts)
    return retail.eph_customers(c.obt, c.run_ts)


def eph_orders(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Distinct orders of the wide table, stamped with the run instant (not stored)."""
    c = JobContext(spark, root, run_ts=run_ts)
    return retail.eph_orders(c.obt, c.run_ts)


def build_fact_orders(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """First load of the order-line fact from the wide table, keyed on order_item_id."""
    c = JobContext(spark, root, lake=lake, run_ts=run_ts, label="fact")
    return c.lake.write("gold", "fact_orders", retail.fact_rows(c.obt, c.run_ts))


def first_snapshot_sources(c: JobContext, wide: DataFrame, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Source relation of each history dimension for one run."""
    out = {}
    for dim, (table, cols) in retail.DIMENSIONS.items():
        out[dim] = staged[f"stg_{table}"].select(*cols)
    out["dim_customers"] = retail.eph_customers(wide, c.run_ts)
    out["dim_orders"] = retail.eph_orders(wide, c.run_ts)
    return out


def lakehouse_first_load(spark, root, run_ts=DEFAULT_RUN_TS, lake=None) -> DataFrame:
    """First run on an empty lake: bronze, staging, wide table, five dimensions and the fact.

    Each layer is written and read back before the next one uses it, so the
    wide table is computed once for its three consumers and every stage
    starts from a short lineage.  Returns the fact table.
    """
    c = JobContext(spark, root, lake=lake, run_ts=run_ts, label="first-load")
    lake = c.lake
    bronze = lake.write_many({("bronze", t.name): c.state(t.name) for t in landing.SOURCE_TABLES})
    staged_w = lake.write_many({
        ("silver_t", f"stg_{t.name}"): retail.STAGING[t.name].build(bronze[("bronze", t.name)], c.run_ts)
        for t in landing.SOURCE_TABLES
    })
    staged = {name: df for (_, name), df in staged_w.items()}
    wide = lake.write("silver_b", "obt", retail.obt(staged))
    gold = {
        ("gold", dim): snapshot(None, src.where(F.col(retail.DIM_KEYS[dim]).isNotNull()), retail.DIM_KEYS[dim],
                                validate=False)
        for dim, src in first_snapshot_sources(c, wide, staged).items()
    }
    gold[("gold", "fact_orders")] = retail.fact_rows(wide, c.run_ts)
    return lake.write_many(gold)[("gold", "fact_orders")]
