"""History dimensions and the order-line fact over every daily run.

A daily run happens at each batch instant landed by any of the six tables.
Replaying hundreds of runs one by one would mean hundreds of jobs, each
rewriting whole tables; the jobs here compute the state those runs leave in
one pass, from per-key validity intervals on the run axis
(``tillroll.operators.intervals``):

* change-time dimensions (products, stores, employees, and a full customer
  history): each key's staged rows in run order, versioned by
  ``history_from_runs``;
* run-stamped dimensions (customers and orders seen in the wide table): one
  version per run in which the key appears, derived from when each order has
  at least one valid line;
* the incremental fact: each run's inclusive order-date mark is the running
  maximum of the wide table's latest order date, so each line's last
  rewrite is found without materialising any run's wide table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import SENTINEL_MARK, ntz
from tillroll.operators.history import history_from_runs, version_at
from tillroll.operators.incremental import is_small
from tillroll.operators.intervals import asof_join, expand, index_runs, interval_max, islands, version_intervals
from tillroll.operators.runs import RUN_AT, rows_as_of, versions_as_of, write_run_log
from tillroll.plans import retail
from tillroll.plans.context import JobContext
from tillroll.sources import landing
from tillroll.sources.landing import EXTRACTED_AT, SOURCE_TABLES, UPDATED_AT

CATALOG_INSTANT = "2026-01-01 00:00:00"


# -- change-time dimensions ----------------------------------------------------------------

def staged_changes(c: JobContext, table: str, columns: list[str]) -> DataFrame:
    """Each staged row a run sees for the first time: valid landed rows, one per key and batch."""
    model = retail.STAGING[table]
    rows = landing.distinct_versions(c.landed(table), model.table.key).where(model.valid())
    return rows.select(*columns, EXTRACTED_AT)


def change_time_history(c: JobContext, table: str, columns: list[str]) -> DataFrame:
    return history_with_runs(c, table, columns).drop(RUN_AT)


def history_with_runs(c: JobContext, table: str, columns: list[str]) -> DataFrame:
    """The history over every run, with the run that opened each version."""
    rows = staged_changes(c, table, columns).withColumn(RUN_AT, F.col(EXTRACTED_AT))
    return history_from_runs(rows, landing.BY_NAME[table].key, EXTRACTED_AT, UPDATED_AT, keep=[*columns, RUN_AT])


def _keep_history(name: str, table: str, columns: list[str], spark, root, lake) -> DataFrame:
    """Write the versions that each run opened, and return the history as the last run left it."""
    c = JobContext(spark, root, lake=lake, label=name)
    key = landing.BY_NAME[table].key
    landing.refuse_conflicting_batches(c.landed(table), key)
    return versions_as_of(write_run_log(c.lake, "gold", name, history_with_runs(c, table, columns)), key).drop(RUN_AT)


def _dimension(dim: str, spark, root, lake) -> DataFrame:
    return _keep_history(dim, *retail.DIMENSIONS[dim], spark, root, lake)


def dim_products(spark, root, lake=None) -> DataFrame:
    """Type 2 product history over every daily run (name, category, brand, price, active flag)."""
    return _dimension("dim_products", spark, root, lake)


def dim_stores(spark, root, lake=None) -> DataFrame:
    """Type 2 store history over every daily run (name, city, state, region, type)."""
    return _dimension("dim_stores", spark, root, lake)


def dim_employees(spark, root, lake=None) -> DataFrame:
    """Type 2 employee history over every daily run (names, store, role, active flag)."""
    return _dimension("dim_employees", spark, root, lake)


def customer_history(spark, root, lake=None) -> DataFrame:
    """Type 2 history of staged customers with every attribute, over every daily run."""
    return _keep_history("customer_history", "customers", landing.BY_NAME["customers"].columns, spark, root, lake)


def catalog_as_of(spark, root, instant=CATALOG_INSTANT) -> DataFrame:
    """The product catalogue as it stood at ``instant`` (half-open validity)."""
    c = JobContext(spark, root)
    h = change_time_history(c, "products", retail.DIMENSIONS["dim_products"][1])
    return version_at(h, ntz(instant)).select(
        "product_id", "product_name", "category", "unit_price", "is_active", "valid_from"
    )


def product_price_history(spark, root) -> DataFrame:
    """Per product: versions, price changes between consecutive versions, price range, current price."""
    c = JobContext(spark, root)
    h = change_time_history(c, "products", retail.DIMENSIONS["dim_products"][1])
    w = Window.partitionBy("product_id").orderBy("valid_from")
    h = h.withColumn("_prev", F.lag("unit_price").over(w)).withColumn("_n", F.row_number().over(w))
    changed = (F.col("_n") > 1) & ~F.col("unit_price").eqNullSafe(F.col("_prev"))
    return h.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_if(changed).cast("bigint").alias("price_changes"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("unit_price"))).alias("current_price"),
    )


# -- the run axis and order presence --------------------------------------------------------

@dataclass
class RunAxis:
    """Dense run numbering over every batch instant any source table landed."""

    runs: DataFrame  # extracted_at, batch_idx; one row per run
    n: int

    @classmethod
    def of(cls, c: JobContext) -> "RunAxis":
        instants = None
        for t in SOURCE_TABLES:
            x = c.landed(t.name).select(EXTRACTED_AT)
            instants = x if instants is None else instants.unionByName(x)
        runs = landing.batch_instants(instants).cache()
        return cls(runs, runs.count())

    def instant(self, df: DataFrame, idx: str = "run_idx", out: str = "run_at") -> DataFrame:
        r = F.broadcast(self.runs.select(F.col("batch_idx").alias(idx), F.col(EXTRACTED_AT).alias(out)))
        return df.join(r, idx)


def table_intervals(c: JobContext, axis: RunAxis, table: str) -> DataFrame:
    """Every landed row of a table with the runs it is current in: [start, end)."""
    key = landing.BY_NAME[table].key
    rows = index_runs(landing.distinct_versions(c.landed(table), key), axis.runs)
    return version_intervals(rows, key, axis.n)


def _split_on_first(c: JobContext, axis: RunAxis, seg: DataFrame, col: str, parent: str) -> DataFrame:
    """Null ``col`` in the runs before its parent key first appears (the lookup finds nothing).

    Each segment becomes at most two pieces, [start, first) without the id
    and [first, end) with it, produced by one ``explode``; the parent side
    is one row per parent key, and the segments are only shuffled if it is large.
    """
    first = index_runs(c.landed(parent), axis.runs).groupBy(F.col(landing.BY_NAME[parent].key).alias("_pk")).agg(
        F.min("run_idx").alias("_first"))
    if is_small(first):
        first = F.broadcast(first)
    j = seg.join(first, seg[col] == first["_pk"], "left").drop("_pk")
    cut = F.coalesce(F.col("_first"), F.col("end"))
    pieces = F.array(
        F.struct(F.col("start").alias("s"), F.least(F.col("end"), cut).alias("e"),
                 F.lit(None).cast("long").alias("v")),
        F.struct(F.greatest(F.col("start"), cut).alias("s"), F.col("end").alias("e"), F.col(col).alias("v")),
    )
    out = j.withColumn("_piece", F.explode(pieces)).where(F.col("_piece.s") < F.col("_piece.e"))
    return out.withColumn("start", F.col("_piece.s")).withColumn("end", F.col("_piece.e")).withColumn(
        col, F.col("_piece.v")
    ).drop("_piece", "_first")


def order_segments(c: JobContext, axis: RunAxis) -> DataFrame:
    """Runs in which each order is in the wide table, with its wide-table attributes.

    An order is in run r's wide table when it is staged and at least one of
    its lines is staged (valid) in r.  Customer, store and employee ids are
    the looked-up ones: null in runs before that parent was first staged.
    Output: (order_id, start, end, order_date, order_status, customer_id,
    store_id, employee_id), non-overlapping per order.
    """
    items = table_intervals(c, axis, "order_items").where(retail.STAGING["order_items"].valid())
    live = islands(items.where(F.col("order_id").isNotNull()).select("order_id", "start", "end"), "order_id")
    orders = table_intervals(c, axis, "orders").select(
        "order_id", F.col("start").alias("_os"), F.col("end").alias("_oe"),
        "order_date", "order_status", "customer_id", "store_id", "employee_id",
    )
    seg = live.join(orders, "order_id").select(
        "order_id",
        F.greatest("start", "_os").alias("start"),
        F.least("end", "_oe").alias("end"),
        "order_date", "order_status", "customer_id", "store_id", "employee_id",
    ).where(F.col("start") < F.col("end"))
    for col, parent in (("customer_id", "customers"), ("store_id", "stores"), ("employee_id", "employees")):
        seg = _split_on_first(c, axis, seg, col, parent)
    return seg


def _write_run_stamped(c: JobContext, name: str, key: str, columns: list[str], segments: DataFrame, axis: RunAxis) -> DataFrame:
    """Write one version per run of each key's non-overlapping ``[start, end)`` segments, valid until the key's next run.

    Versions of one segment differ only in their run.  So a segment is stored
    once, with the list of its runs and the first run of the key's next
    segment, and becomes versions when the table is read.
    """
    # One row, with one entry per run: small by construction.
    instants = axis.runs.agg(F.sort_array(F.collect_list(EXTRACTED_AT)).alias("_all"))
    following = F.lead("start").over(Window.partitionBy(key).orderBy("start"))
    stored = segments.withColumn("_following", following).crossJoin(F.broadcast(instants)).select(
        *columns, F.get("_all", F.col("_following").cast("int")).alias("next_run"),
        F.slice("_all", F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int")).alias("runs"))
    kept = ", ".join(columns)
    return c.lake.write("gold", name, stored, read_as=f"""
        select {kept}, valid_from as {UPDATED_AT}, md5(concat(string({key}), '|', string(valid_from))) as scd_id,
               valid_from as scd_updated_at, valid_from, valid_to
        from (select {kept}, inline(arrays_zip(runs, concat(slice(runs, 2, size(runs)), array(next_run)))) as (valid_from, valid_to)
              from {{stored}})""")


def write_orders_history(c: JobContext, axis: RunAxis, seg: DataFrame) -> DataFrame:
    cols = ["order_id", "order_date", "order_status", "customer_id", "store_id", "employee_id"]
    return _write_run_stamped(c, "dim_orders", "order_id", cols, seg, axis)


def write_customers_history(c: JobContext, axis: RunAxis, seg: DataFrame) -> DataFrame:
    present = islands(seg.where(F.col("customer_id").isNotNull()), "customer_id")
    versions = table_intervals(c, axis, "customers").select(
        "customer_id", F.col("start").alias("_from"), F.col("end").alias("_to"), "first_name", "last_name")
    named = present.join(versions, "customer_id").withColumn("start", F.greatest("start", "_from")).withColumn(
        "end", F.least("end", "_to")).where(F.col("start") < F.col("end"))
    return _write_run_stamped(c, "dim_customers", "customer_id", ["customer_id", "first_name", "last_name"], named, axis)


def dim_orders(spark, root, lake=None) -> DataFrame:
    """Order dimension: a version per order and run in which the order is in the wide table."""
    c = JobContext(spark, root, lake=lake, label="dim-orders")
    axis = RunAxis.of(c)
    return write_orders_history(c, axis, order_segments(c, axis))


def dim_customers(spark, root, lake=None) -> DataFrame:
    """Customer dimension: a version per customer and run in which the customer is in the wide table."""
    c = JobContext(spark, root, lake=lake, label="dim-customers")
    axis = RunAxis.of(c)
    return write_customers_history(c, axis, order_segments(c, axis))


# -- the incremental fact -------------------------------------------------------------------

def order_takes(segments: DataFrame, axis: RunAxis) -> DataFrame:
    """The runs of each order segment in which its lines are merged into the fact.

    The fact's mark before a run is the latest order date of all earlier runs,
    so it never falls: an order is taken from the first run of its segment on,
    or not at all.  That run lifts the mark to the order's date at least, and
    the order is taken again only while the mark stays exactly there.
    """
    latest = interval_max(segments.where("order_date is not null"), "order_date", axis.n)
    earlier = Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, -1)
    # One row per run: small by construction.
    marks = (
        axis.runs.select(F.col("batch_idx").alias("run_idx")).join(latest, "run_idx", "left")
        .select("run_idx", F.max("order_date").over(earlier).alias("_mark"))
        .withColumn("_until", F.max("run_idx").over(Window.partitionBy("_mark")) + 1)
        .select(F.col("run_idx").alias("start"), "_mark", *[F.lead(x).over(Window.orderBy("run_idx")).alias(f"_next{x}") for x in ("_mark", "_until")])
    )
    again = F.when(F.col("order_date") == F.col("_next_mark"), F.col("_next_until")).otherwise(F.col("start") + 1)
    return (
        segments.join(F.broadcast(marks), "start")
        .where((F.col("start") == 0) | (F.col("order_date") >= F.coalesce("_mark", ntz(SENTINEL_MARK))))
        .withColumn("end", F.least("end", again)).select(segments.columns)
    )


def stored_segments(c: JobContext, axis: RunAxis) -> DataFrame:
    """The order segments, written, so that they are found once."""
    return c.lake.write("runs", "order_segments", order_segments(c, axis))


def _taken_lines(c: JobContext, axis: RunAxis, segments: DataFrame | None) -> DataFrame:
    """The lines of :func:`fact_changes` without the columns that their others give."""
    segments = segments if segments is not None else stored_segments(c, axis)
    items = table_intervals(c, axis, "order_items").where(retail.STAGING["order_items"].valid()).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", F.col("start").alias("_from"), F.col("end").alias("_to"))
    # The stretches of runs in which a product is staged: mostly one, and never more than there are runs.
    products = islands(table_intervals(c, axis, "products").where(retail.STAGING["products"].valid()), "product_id").groupBy(
        "product_id").agg(F.collect_list(F.struct("start", "end")).alias("_staged"))
    # Products are looked up before the orders, while the lines are narrow.
    lines = expand(
        items.join(products, "product_id", "left").join(order_takes(segments, axis), "order_id")
        .withColumn("start", F.greatest("start", "_from")).withColumn("end", F.least("end", "_to"))
    )
    run = F.col("run_idx")
    staged = F.exists("_staged", lambda stretch: (stretch["start"] <= run) & (run < stretch["end"]))
    return axis.instant(lines.withColumn("product_id", F.when(staged, F.col("product_id")))).select(
        *[x for x in retail.FACT_COLUMNS if x != "line_amount"], RUN_AT)


def _fact_rows(lines: DataFrame) -> DataFrame:
    return retail.with_amounts(lines).select(
        *retail.FACT_COLUMNS, "total_amount", F.col(RUN_AT).alias(retail.PROCESSED_AT), RUN_AT)


def fact_changes(c: JobContext, axis: RunAxis, segments: DataFrame | None = None) -> DataFrame:
    """The lines that each run's inclusive-watermark merge writes to the fact, stamped with the run.

    Run 1 loads its whole wide table; each later run takes the wide-table lines
    whose order date is at or after the fact's latest order date and replaces
    their fact rows.
    """
    return _fact_rows(_taken_lines(c, axis, segments))


def fact_after_runs(c: JobContext, axis: RunAxis, segments: DataFrame | None = None) -> DataFrame:
    """The order-line fact after the last of those merges."""
    return _fact_rows(rows_as_of(_taken_lines(c, axis, segments), "order_item_id")).drop(RUN_AT)


def fact_orders_incremental(spark, root, lake=None) -> DataFrame:
    """The order-line fact maintained by one inclusive order-date merge per daily run."""
    c = JobContext(spark, root, lake=lake, label="fact-inc")
    log = write_run_log(c.lake, "gold", "fact_orders", fact_changes(c, RunAxis.of(c)))
    return rows_as_of(log, "order_item_id").drop(RUN_AT)


def fact_with_product_version(spark, root) -> DataFrame:
    """Each fact line with the product version valid at its order date (catalogue as it was)."""
    c = JobContext(spark, root)
    fact = retail.fact_rows(c.obt, c.run_ts).select("order_item_id", "product_id", "order_date")
    h = change_time_history(c, "products", retail.DIMENSIONS["dim_products"][1]).select(
        "product_id", "valid_from", "valid_to", "scd_id", F.col("unit_price").alias("list_price"),
        F.col("product_name").alias("version_name"),
    )
    j = asof_join(fact, h, "product_id", "order_date", "valid_from",
                  ["valid_to", "scd_id", "list_price", "version_name"], salt_by="order_item_id")
    inside = F.col("scd_id").isNotNull() & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    return j.select(
        "order_item_id", "product_id", "order_date",
        *[F.when(inside, F.col(x)).alias(x) for x in ("scd_id", "list_price", "version_name")],
    )
