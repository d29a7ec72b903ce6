"""Landed change-capture extracts: typed reads and point-in-time source state.

A landing table holds every extract a change-capture job delivered: the
source columns, the source's own change time ``updated_at`` and the instant
``extracted_at`` the extract landed.  All rows sharing one ``extracted_at``
form a *batch*; a batch carries the whole current row of each key it holds,
and the same batch may be landed twice (exact copies).

The *state* of the source at an instant T is, per key, the row of the latest
batch not after T.  That is what a full extraction at T would have read, and
what a keyed bronze table holds after upserting every batch up to T.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import ntz
from tillroll.operators.incremental import DuplicateKeyError

EXTRACTED_AT = "extracted_at"
UPDATED_AT = "updated_at"

_money = T.DecimalType(10, 2)
_ts = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class SourceTable:
    """Describes one operational source table and its change-capture landing."""

    name: str
    key: str
    schema: T.StructType
    cursor: str = UPDATED_AT
    references: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def landing_name(self) -> str:
        return f"cdc_{self.name}"

    @property
    def columns(self) -> list[str]:
        """Source columns (key first, then attributes, then ``updated_at``)."""
        return [f.name for f in self.schema.fields if f.name != EXTRACTED_AT]

    @property
    def landed_schema(self) -> T.StructType:
        return self.schema


STORES = SourceTable(
    "stores",
    "store_id",
    _schema(
        ("store_id", T.LongType()), ("store_name", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("region", T.StringType()), ("store_type", T.StringType()),
        ("opened_date", T.DateType()), (UPDATED_AT, _ts), (EXTRACTED_AT, _ts),
    ),
)
CUSTOMERS = SourceTable(
    "customers",
    "customer_id",
    _schema(
        ("customer_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("phone", T.StringType()), ("signup_date", T.DateType()),
        ("loyalty_tier", T.StringType()), (UPDATED_AT, _ts), (EXTRACTED_AT, _ts),
    ),
)
PRODUCTS = SourceTable(
    "products",
    "product_id",
    _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("sub_category", T.StringType()), ("brand", T.StringType()), ("unit_price", _money),
        ("is_active", T.BooleanType()), (UPDATED_AT, _ts), (EXTRACTED_AT, _ts),
    ),
)
EMPLOYEES = SourceTable(
    "employees",
    "employee_id",
    _schema(
        ("employee_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("store_id", T.LongType()), ("role", T.StringType()), ("hire_date", T.DateType()),
        ("is_active", T.BooleanType()), (UPDATED_AT, _ts), (EXTRACTED_AT, _ts),
    ),
    references=(("store_id", "stores"),),
)
ORDERS = SourceTable(
    "orders",
    "order_id",
    _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("store_id", T.LongType()),
        ("employee_id", T.LongType()), ("order_date", _ts), ("order_status", T.StringType()),
        (UPDATED_AT, _ts), (EXTRACTED_AT, _ts),
    ),
    references=(("customer_id", "customers"), ("store_id", "stores"), ("employee_id", "employees")),
)
ORDER_ITEMS = SourceTable(
    "order_items",
    "order_item_id",
    _schema(
        ("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", _money), (UPDATED_AT, _ts), (EXTRACTED_AT, _ts),
    ),
    references=(("order_id", "orders"), ("product_id", "products")),
)

# The six operational tables, parents before children (the extraction order).
SOURCE_TABLES: tuple[SourceTable, ...] = (STORES, CUSTOMERS, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
BY_NAME = {t.name: t for t in SOURCE_TABLES}

REVIEWS_SCHEMA = _schema(
    ("review_id", T.LongType()), ("product_id", T.LongType()), ("customer_id", T.LongType()),
    ("rating", T.IntegerType()), ("review_text", T.StringType()), ("review_date", T.DateType()),
    ("source_file", T.StringType()), ("arrived_at", _ts),
)
# Columns a review CSV file carries (the landing path and time come from the file itself).
REVIEW_CSV_SCHEMA = T.StructType(REVIEWS_SCHEMA.fields[:6])


def read_landed(spark: SparkSession, root: str, table: SourceTable | str) -> DataFrame:
    """Read a landing table with its declared schema (no inference)."""
    t = BY_NAME[table] if isinstance(table, str) else table
    return spark.read.schema(t.landed_schema).parquet(f"{root.rstrip('/')}/{t.landing_name}.parquet")


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed review rows with their declared schema."""
    return spark.read.schema(REVIEWS_SCHEMA).parquet(f"{root.rstrip('/')}/reviews.parquet")


def landed_until(landed: DataFrame, instant=None, after=None) -> DataFrame:
    """Batches landed in (after, instant]; either bound may be omitted.

    Bounds are literals, so the filter reaches the Parquet scan.
    """
    out = landed
    if instant is not None:
        out = out.where(F.col(EXTRACTED_AT) <= ntz(instant))
    if after is not None:
        out = out.where(F.col(EXTRACTED_AT) > ntz(after))
    return out


def distinct_versions(landed: DataFrame, key: str) -> DataFrame:
    """One row per (key, batch): landing the same batch twice yields exact copies.

    Rows are brought together by key, so that a window over each key's batches
    needs no shuffle of its own.
    """
    return landed.repartition(key).dropDuplicates([key, EXTRACTED_AT])


def refuse_conflicting_batches(landed: DataFrame, key: str) -> None:
    """Raise when any batch carries two different rows for one key."""
    bad = landed.distinct().groupBy(key, EXTRACTED_AT).count().where(F.col("count") > 1).limit(1).collect()
    if bad:
        raise DuplicateKeyError(f"batch has several rows for one key: {bad[0].asDict()}")


def state_at(landed: DataFrame, key: str, instant=None, keep_extracted_at: bool = False) -> DataFrame:
    """Per key, the row of the latest batch not after ``instant`` (all batches if None).

    A later batch wins even when it carries an older ``updated_at``.  The
    ``row_number() = 1`` filter lets Spark apply a partial per-key limit
    before the shuffle, so at most one row per key and input split crosses
    the network.  Per-key groups are bounded by the number of batches.
    """
    rows = landed_until(landed, instant)
    w = Window.partitionBy(key).orderBy(F.col(EXTRACTED_AT).desc())
    out = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    if not keep_extracted_at:
        out = out.drop(EXTRACTED_AT)
    return out


def batch_instants(landed: DataFrame) -> DataFrame:
    """Distinct batch instants with a dense 0-based index in landing order.

    One row per batch (daily extracts: a few hundred per year), so the result
    is small by construction and safe to broadcast; the window runs over that
    small set only.
    """
    b = landed.select(EXTRACTED_AT).distinct()
    return b.withColumn("batch_idx", F.row_number().over(Window.orderBy(EXTRACTED_AT)) - 1)
