"""The retail sales model, expressed with the generic operators.

Layers: bronze (keyed copies of the six operational tables), silver_t
(staging: filtered, stamped), silver_b (the one-big-table of order lines),
gold (Type 2 dimensions and the order-line fact).

Staging keeps rows with a key (and, for products and order lines, positive
prices and quantities), projects the source columns and stamps
``processed_at`` with the run instant.  No trimming, casting or
de-duplication happens here: text stays as the source wrote it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import line_amount
from tillroll.operators.quality import Check
from tillroll.operators.wide import build_wide
from tillroll.sources.landing import BY_NAME, SOURCE_TABLES, SourceTable

PROCESSED_AT = "processed_at"


@dataclass(frozen=True)
class StagingModel:
    table: SourceTable
    positive: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"stg_{self.table.name}"

    def valid(self) -> Column:
        """Row filter: non-null key and every listed column strictly positive (null fails)."""
        cond = F.col(self.table.key).isNotNull()
        for c in self.positive:
            cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
        return cond

    @property
    def columns(self) -> list[str]:
        cols = [c for c in self.table.columns]
        if self.table.name == "order_items":
            i = cols.index("unit_price") + 1
            cols = cols[:i] + ["line_amount"] + cols[i:]
        return cols

    def project(self, bronze: DataFrame) -> DataFrame:
        """Staging columns (without the processing stamp), from bronze rows."""
        df = bronze
        if self.table.name == "order_items":
            df = df.withColumn("line_amount", line_amount())
        extra = [c for c in bronze.columns if c not in self.columns and c not in ("extracted_at", PROCESSED_AT)]
        return df.select(*self.columns, *extra)

    def build(self, bronze: DataFrame, run_ts: Column) -> DataFrame:
        """First-run staging: validity filter, projection, processing stamp."""
        return self.project(bronze.where(self.valid())).withColumn(PROCESSED_AT, run_ts)


STAGING = {
    "customers": StagingModel(BY_NAME["customers"]),
    "stores": StagingModel(BY_NAME["stores"]),
    "products": StagingModel(BY_NAME["products"], ("unit_price",)),
    "employees": StagingModel(BY_NAME["employees"]),
    "orders": StagingModel(BY_NAME["orders"]),
    "order_items": StagingModel(BY_NAME["order_items"], ("quantity", "unit_price")),
}

# The shipped one-big-table: orders, then their customer, store and employee,
# then the order lines (this inner join sets the grain), then each line's product.
OBT_SPEC = {
    "base": {"ref": "stg_orders", "alias": "o"},
    "joins": [
        {"ref": "stg_customers", "alias": "c", "type": "left", "on": "o.customer_id = c.customer_id"},
        {"ref": "stg_stores", "alias": "s", "type": "left", "on": "o.store_id = s.store_id"},
        {"ref": "stg_employees", "alias": "e", "type": "left", "on": "o.employee_id = e.employee_id"},
        {"ref": "stg_order_items", "alias": "oi", "type": "inner", "on": "o.order_id = oi.order_id"},
        {"ref": "stg_products", "alias": "p", "type": "left", "on": "oi.product_id = p.product_id", "within": "oi"},
    ],
    "columns": [
        {"expr": "o.order_id", "alias": "order_id"},
        {"expr": "o.order_date", "alias": "order_date"},
        {"expr": "o.order_status", "alias": "order_status"},
        {"expr": "c.customer_id", "alias": "customer_id"},
        {"expr": "c.first_name", "alias": "customer_first_name"},
        {"expr": "c.last_name", "alias": "customer_last_name"},
        {"expr": "s.store_id", "alias": "store_id"},
        {"expr": "s.store_name", "alias": "store_name"},
        {"expr": "e.employee_id", "alias": "employee_id"},
        {"expr": "oi.order_item_id", "alias": "order_item_id"},
        {"expr": "oi.quantity", "alias": "quantity"},
        {"expr": "oi.unit_price", "alias": "unit_price"},
        # The staged line amount, found again after the joins instead of being shuffled for each.
        {"expr": "oi.quantity * oi.unit_price", "alias": "line_amount"},
        {"expr": "p.product_id", "alias": "product_id"},
        {"expr": "p.product_name", "alias": "product_name"},
        {"expr": "p.category", "alias": "product_category"},
    ],
}

FACT_COLUMNS = [
    "order_item_id", "order_id", "order_date", "order_status", "customer_id", "store_id",
    "employee_id", "product_id", "quantity", "unit_price", "line_amount",
]

# Attributes each history dimension keeps from its staging source.
DIMENSIONS = {
    "dim_products": ("products", ["product_id", "product_name", "category", "sub_category", "brand",
                                  "unit_price", "is_active", "updated_at"]),
    "dim_stores": ("stores", ["store_id", "store_name", "city", "state", "region", "store_type", "updated_at"]),
    "dim_employees": ("employees", ["employee_id", "first_name", "last_name", "store_id", "role",
                                    "is_active", "updated_at"]),
}
DIM_KEYS = {"dim_products": "product_id", "dim_stores": "store_id", "dim_employees": "employee_id",
            "dim_customers": "customer_id", "dim_orders": "order_id"}


def obt(staged: dict[str, DataFrame], spec: dict | None = None) -> DataFrame:
    """The wide table from staged tables named ``stg_<table>``."""
    return build_wide(staged, spec or OBT_SPEC)


def fact_rows(wide: DataFrame, run_ts: Column) -> DataFrame:
    """Order-line fact rows: natural keys, measures, total = the line's own amount."""
    return wide.select(
        *FACT_COLUMNS,
        F.col("line_amount").alias("total_amount"),
        run_ts.alias(PROCESSED_AT),
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Fact rows from ones without their two amounts, which need not be shuffled: quantity and price give both."""
    amount = line_amount()
    return lines.select("*", amount.alias("line_amount"), amount.alias("total_amount"))


def eph_customers(wide: DataFrame, run_ts: Column) -> DataFrame:
    """Distinct customers of the wide table (nulls equal), stamped with the run instant."""
    return (
        wide.select("customer_id", F.col("customer_first_name").alias("first_name"),
                    F.col("customer_last_name").alias("last_name"))
        .distinct()
        .withColumn("updated_at", run_ts)
    )


def eph_orders(wide: DataFrame, run_ts: Column) -> DataFrame:
    """Distinct orders of the wide table (nulls equal), stamped with the run instant."""
    return (
        wide.select("order_id", "order_date", "order_status", "customer_id", "store_id", "employee_id")
        .distinct()
        .withColumn("updated_at", run_ts)
    )


def staging_checks() -> list[Check]:
    """The eighteen staging assertions that gate the wide-table build."""
    checks: list[Check] = []
    for t in SOURCE_TABLES:
        n = f"stg_{t.name}"
        checks += [Check(n, t.key, "unique"), Check(n, t.key, "not_null")]
        if t.name == "customers":
            checks.append(Check(n, "email", "not_null"))
        if t.name == "products":
            checks.append(Check(n, "unit_price", "range", min_value=0))
        if t.name == "employees":
            checks.append(Check(n, "store_id", "relationships", "stg_stores", "store_id"))
        if t.name == "orders":
            checks.append(Check(n, "customer_id", "relationships", "stg_customers", "customer_id"))
        if t.name == "order_items":
            checks.append(Check(n, "order_id", "relationships", "stg_orders", "order_id"))
            checks.append(Check(n, "quantity", "range", min_value=0))
    return checks


def obt_checks() -> list[Check]:
    """The five wide-table assertions that gate the gold layer."""
    return [
        Check("obt", "order_item_id", "unique"),
        Check("obt", "order_id", "not_null"),
        Check("obt", "customer_id", "not_null"),
        Check("obt", "order_item_id", "not_null"),
        Check("obt", "product_id", "not_null"),
    ]


def fact_checks() -> list[Check]:
    """The six fact-table assertions, run after the fact is written."""
    return [
        Check("fact_orders", "order_item_id", "unique"),
        Check("fact_orders", "order_item_id", "not_null"),
        Check("fact_orders", "order_id", "not_null"),
        Check("fact_orders", "customer_id", "relationships", "obt", "customer_id"),
        Check("fact_orders", "quantity", "range", min_value=0),
        Check("fact_orders", "line_amount", "range", min_value=0),
    ]
