"""Remove the personal data of inactive customers from every layer of a lake, and keep their sales.

A customer is inactive when neither their own row, nor any of their orders, nor
any of their reviews is newer than a cutoff.  Their names, email and phone become
null wherever the lake stores them, in all versions of the histories too, and
their reviews lose the customer.  Numbers, dates and ids of versions stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scalars import ntz
from tillroll.operators.runs import RUN_AT, RUN_MONTH, versions_as_of
from tillroll.plans.context import JobContext
from tillroll.plans.dimensions import customer_history
from tillroll.plans.gold import lakehouse_first_load
from tillroll.sources.landing import UPDATED_AT
from tillroll.sources.tables import Lake

PERSON = ("first_name", "last_name", "email", "phone")
# Where the lake stores personal data, in columns that become null for an inactive customer.
PERSONAL = {
    ("bronze", "customers"): PERSON,
    ("bronze", "reviews"): ("customer_id",),
    ("silver_t", "stg_customers"): PERSON,
    ("silver_b", "obt"): ("customer_first_name", "customer_last_name"),
    ("gold", "dim_customers"): PERSON[:2],
    ("gold", "customer_history"): PERSON,
}


def inactive_customers(customers: DataFrame, orders: DataFrame, reviews: DataFrame, cutoff: str) -> DataFrame:
    """Ids of the customers without any sign of life since ``cutoff``."""
    since = ntz(cutoff)
    seen = orders.where(F.col(UPDATED_AT) >= since).select("customer_id").unionByName(
        reviews.where(F.col("arrived_at") >= since).select("customer_id")).where("customer_id is not null").distinct()
    return customers.where(F.col(UPDATED_AT) < since).select("customer_id").join(seen, "customer_id", "left_anti")


def anonymise(lake: Lake, cutoff: str) -> list[str]:
    """Rewrite every table of the lake that holds personal data of customers inactive since ``cutoff``.

    Earlier versions of these tables, which still hold the data, are removed if
    this run wrote them.  Returns the paths of those that earlier runs wrote, for
    the owner of the storage to remove.  A second run changes nothing.
    """
    found = inactive_customers(*[lake.read("bronze", t) for t in ("customers", "orders", "reviews")], cutoff)
    inactive = lake.write("runs", "inactive_customers", found).select(F.col("customer_id").alias("_inactive"))
    tables = {}
    for (layer, name), columns in PERSONAL.items():
        rows = lake.read(layer, name)
        if rows is not None:
            marked = rows.join(inactive, F.col("customer_id") == F.col("_inactive"), "left")
            known = F.col("_inactive").isNull()
            tables[layer, name] = marked.select(*[F.when(known, F.col(c)).alias(c) if c in columns else c for c in rows.columns])
    left = []
    for (layer, name), rows in tables.items():
        lake.write(layer, name, rows, partition_by=[RUN_MONTH] if RUN_MONTH in rows.columns else None)
        left += lake.remove_older(layer, name)
    return left


def anonymise_inactive_customers(spark: SparkSession, root: str, cutoff: str = "2025-06-30 03:00:00", lake: Lake | None = None) -> DataFrame:
    """Build the lake with its customer history, anonymise it, and return that history."""
    c = JobContext(spark, root, lake=lake, label="anonymise")
    lakehouse_first_load(spark, root, lake=c.lake)
    customer_history(spark, root, lake=c.lake)
    c.lake.write("bronze", "reviews", c.reviews())
    anonymise(c.lake, cutoff)
    return versions_as_of(c.lake.read("gold", "customer_history"), "customer_id").drop(RUN_AT)
