"""Sales reports over the order-line fact, the wide table and the landed history.

All reports aggregate with built-in functions, so Spark combines partial
aggregates map-side before each shuffle; exact money stays decimal.  Text
that users typed (statuses, tiers, categories, regions) is grouped after
trimming and lower-casing, so spelling variants do not split a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import month_start, normalized
from tillroll.plans import retail
from tillroll.plans.context import DEFAULT_RUN_TS, JobContext
from tillroll.sources import landing
from tillroll.sources.landing import EXTRACTED_AT

PAIR_MIN_SUPPORT = 10
TOP_PRODUCTS = 10


def _fact(c: JobContext) -> DataFrame:
    return retail.fact_rows(c.obt, c.run_ts)


def daily_store_revenue(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per store and order day: lines, orders, units and exact revenue (every status counts)."""
    c = JobContext(spark, root, run_ts=run_ts)
    return _fact(c).groupBy("store_id", F.col("order_date").cast("date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )


def monthly_category_revenue(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per month and normalised category: lines, units, revenue and the category's share of the month."""
    c = JobContext(spark, root, run_ts=run_ts)
    wide = c.obt
    g = wide.groupBy(month_start("order_date").alias("month"), normalized("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )
    month_total = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy("month"))
    return g.withColumn("share", F.col("revenue").cast("double") / month_total)


def top_products_by_revenue(spark, root, top: int = TOP_PRODUCTS) -> DataFrame:
    """The top products by revenue in each normalised category (ties by product id)."""
    c = JobContext(spark, root)
    g = c.obt.where(F.col("product_id").isNotNull()).groupBy(
        normalized("product_category").alias("category"), "product_id"
    ).agg(F.sum("line_amount").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).withColumn(
        "rank", F.col("rank").cast("int")
    )


def customer_lifetime_value(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per customer: orders, lines, exact revenue, first and last order, average order value."""
    c = JobContext(spark, root, run_ts=run_ts)
    g = _fact(c).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amount").alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return g.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


def cancelled_order_amount(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per store: what cancelled orders still carry in the fact, and its share of the store's amount."""
    c = JobContext(spark, root, run_ts=run_ts)
    cancelled = normalized("order_status") == "cancelled"
    g = _fact(c).groupBy("store_id").agg(
        F.count_distinct(F.when(cancelled, F.col("order_id"))).alias("cancelled_orders"),
        F.count_if(cancelled).alias("cancelled_lines"),
        F.sum(F.when(cancelled, F.col("line_amount"))).alias("cancelled_amount"),
        F.sum("line_amount").alias("_total"),
    )
    return g.where(F.col("cancelled_lines") > 0).select(
        "store_id", "cancelled_orders", "cancelled_lines", "cancelled_amount",
        (F.col("cancelled_amount").cast("double") / F.col("_total").cast("double")).alias("cancelled_share"),
    )


def employee_sales_ranking(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Employees ranked by revenue within their store (ties share a rank, gaps follow)."""
    c = JobContext(spark, root, run_ts=run_ts)
    g = _fact(c).where(F.col("store_id").isNotNull() & F.col("employee_id").isNotNull()).groupBy(
        "store_id", "employee_id"
    ).agg(F.count_distinct("order_id").alias("orders"), F.sum("line_amount").alias("revenue"))
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc())
    return g.withColumn("sales_rank", F.rank().over(w).cast("int"))


def store_revenue_rollup(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Revenue from store to state to region to the chain, with subtotal rows told apart by level."""
    c = JobContext(spark, root, run_ts=run_ts)
    stores = c.staged("stores").select("store_id", normalized("region").alias("region"), "state")
    f = _fact(c).select("store_id", "line_amount").join(stores, "store_id", "left")
    g = f.rollup("region", "state", "store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amount").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return g.select(level.cast("int").alias("level"), "region", "state", "store_id", "lines", "revenue")


def basket_size_distribution(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """How many orders have one, two, three... fact lines, with their units."""
    c = JobContext(spark, root, run_ts=run_ts)
    per_order = _fact(c).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_size"), F.sum("quantity").alias("_units")
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_units").cast("bigint").alias("units")
    )


def product_pair_affinity(spark, root, min_support: int = PAIR_MIN_SUPPORT, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Pairs of distinct products bought in the same order, with support and lift.

    Pairs are only formed between products that are themselves frequent
    enough (in at least ``min_support`` orders): a pair cannot be more
    frequent than either of its products, so this prunes exactly.  Each
    order's frequent products are paired inside the order (a self-join on
    the order id), and pair counts are combined map-side.
    """
    c = JobContext(spark, root, run_ts=run_ts)
    baskets = _fact(c).where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    n_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") >= min_support)
    fb = baskets.join(frequent.select("product_id"), "product_id")
    a = fb.select("order_id", F.col("product_id").alias("product_a"))
    b = fb.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b"
    ).agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_support)
    na = counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    nb = counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    return pairs.join(na, "product_a").join(nb, "product_b").select(
        "product_a", "product_b", F.col("together").cast("bigint"),
        (F.col("together") * n_orders / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"),
    )


def product_pair_affinity_by_category(spark, root) -> DataFrame:
    """Pairs of products of one normalised category bought in the same order, with support and lift within it.

    Lines without a category form one of their own.  A staged product has one
    category, so a product's orders are counted by its id alone.
    """
    c = JobContext(spark, root)
    baskets = c.lake.write("reports", "baskets", c.obt.where(F.col("product_id").isNotNull()).select(
        normalized("product_category").alias("category"), "order_id", "product_id").distinct())
    orders = baskets.groupBy(F.col("category").alias("_category")).agg(F.count_distinct("order_id").alias("n"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.select(F.col("category").alias("_category"), "order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id").where(F.col("category").eqNullSafe(F.col("_category")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("category", "product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    )
    return (
        pairs.join(bought.toDF("product_a", "n_a"), "product_a").join(bought.toDF("product_b", "n_b"), "product_b")
        .join(orders, F.col("category").eqNullSafe(F.col("_category")))
        .select("category", "product_a", "product_b", "together",
                (F.col("together") / F.col("n")).alias("support"),
                (F.col("together") * F.col("n") / (F.col("n_a") * F.col("n_b"))).alias("lift"))
    )


def customer_cohort_retention(spark, root, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    c = JobContext(spark, root, run_ts=run_ts)
    f = _fact(c).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    first = f.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = f.join(first, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    return act.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")).join(
        sizes, "cohort"
    ).select("cohort", "months_since", F.col("active").cast("bigint"), F.col("cohort_size").cast("bigint"))


def open_orders_by_store(spark, root) -> DataFrame:
    """Per store: staged orders still pending, processing or on hold, and the oldest of them."""
    c = JobContext(spark, root)
    s = normalized("order_status")
    o = c.staged("orders").where(s.isin("pending", "processing", "on hold"))
    return o.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.min("order_date").alias("oldest_order_date"),
        F.count_if(s == "pending").alias("pending"),
        F.count_if(s == "processing").alias("processing"),
        F.count_if(s == "on hold").alias("on_hold"),
    )


def customer_tier_changes(spark, root) -> DataFrame:
    """Every loyalty-tier change of each customer across landed batches (case and blanks ignored)."""
    c = JobContext(spark, root)
    rows = landing.distinct_versions(c.landed("customers"), "customer_id").select(
        "customer_id", EXTRACTED_AT, normalized("loyalty_tier").alias("tier")
    )
    w = Window.partitionBy("customer_id").orderBy(EXTRACTED_AT)
    r = rows.withColumn("old_tier", F.lag("tier").over(w)).withColumn("_n", F.row_number().over(w))
    return r.where((F.col("_n") > 1) & ~F.col("tier").eqNullSafe(F.col("old_tier"))).select(
        "customer_id", F.col(EXTRACTED_AT).alias("changed_at"), "old_tier", F.col("tier").alias("new_tier")
    )


def order_status_transitions(spark, root) -> DataFrame:
    """Counts of observed order-status transitions (first sighting counts as from null)."""
    c = JobContext(spark, root)
    rows = landing.distinct_versions(c.landed("orders"), "order_id").select(
        "order_id", EXTRACTED_AT, normalized("order_status").alias("status")
    )
    w = Window.partitionBy("order_id").orderBy(EXTRACTED_AT)
    r = rows.withColumn("from_status", F.lag("status").over(w)).withColumn("_n", F.row_number().over(w))
    t = r.where((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("from_status")))
    return t.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


# After the landing instant, these decide which of a review's rows is current: the highest counts, null being lowest.
REVIEW_COLUMNS = ("rating", "product_id", "customer_id", "review_date", "review_text")


def latest_review_rows(reviews: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """Each review id once, with ``columns`` of its row that landed last.

    A file can carry one review id twice with different values; then the row
    that is higher in ``columns``, compared in their order, counts.
    """
    newest = F.max(F.struct("arrived_at", *columns)).alias("newest")
    return reviews.groupBy("review_id").agg(newest).select("review_id", "newest.*")


def review_rating_summary(spark, root) -> DataFrame:
    """Per product: counted reviews, mean rating, five-star count; each review once, ratings 1-5 only."""
    c = JobContext(spark, root)
    r = c.reviews().where(F.col("review_id").isNotNull() & F.col("product_id").isNotNull())
    latest = latest_review_rows(r, ("rating", "product_id"))
    valid = latest.where(F.col("rating").between(1, 5))
    g = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.count_if(F.col("rating") == 5).alias("five_star"),
    )
    names = c.staged("products").select("product_id", "product_name")
    return g.join(names, "product_id", "left").select("product_id", "product_name", "reviews", "avg_rating", "five_star")


# -- approximate reports (bounded memory per group) ---------------------------------------

def approx_distinct_customers(spark, root, rsd: float = 0.01, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Estimated distinct customers per store and month (HyperLogLog++), exact line counts."""
    c = JobContext(spark, root, run_ts=run_ts)
    return _fact(c).groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_est"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_order_value_quantiles(spark, root, accuracy: int = 10000, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Approximate median and 90th percentile order value per store, in bounded memory."""
    c = JobContext(spark, root, run_ts=run_ts)
    orders = _fact(c).groupBy("store_id", "order_id").agg(F.sum("line_amount").cast("double").alias("_value"))
    return orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_value", 0.9, accuracy).alias("p90"),
    )


def approx_hot_products(spark, root, share: float = 0.01, tracked: int = 20_000, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Products carrying at least ``share`` of all order lines, with their approximate share, in one pass.

    A frequent-items sketch follows up to ``tracked`` products per task, which
    bounds memory and keeps shares exact to well under a thousandth.
    """
    c = JobContext(spark, root, run_ts=run_ts)
    lines = _fact(c).where(F.col("product_id").isNotNull())
    most = int(1 / share) + 1
    top = lines.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"))
    return top.select("n", F.inline("top")).select(
        F.col("item").alias("product_id"), (F.col("count") / F.col("n")).alias("est_share")).where(F.col("est_share") >= share)
