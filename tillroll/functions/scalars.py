"""Scalar column helpers shared by the operators and the retail model.

Everything here builds JVM-side Column expressions, so callers stay inside
whole-stage codegen and never drop into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value an empty incremental target reports as its high-water mark.
SENTINEL_MARK = "1900-01-01 00:00:00"


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A TIMESTAMP_NTZ literal.

    Built from text so that the session time zone never shifts the instant
    (a Python datetime literal would become a zoned TIMESTAMP).
    """
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def normalized(col: str | Column) -> Column:
    """Text folded for grouping: surrounding blanks trimmed, lower case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact line amount: the line's own quantity times its own price.

    int x decimal(10,2) gives decimal(21,2); no floating point is involved.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p


def scd_id(key: str | Column, updated_at: str | Column = "updated_at") -> Column:
    """Version id of a history row: MD5 of '<key>|<updated_at>'.

    Both parts are cast to text (NULL as empty); timestamps render as
    'yyyy-MM-dd HH:mm:ss' with fractional seconds minus trailing zeros.
    """
    k = F.col(key) if isinstance(key, str) else key
    u = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    return F.md5(
        F.concat(
            F.coalesce(k.cast("string"), F.lit("")),
            F.lit("|"),
            F.coalesce(u.cast("string"), F.lit("")),
        )
    )


def month_start(col: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")
