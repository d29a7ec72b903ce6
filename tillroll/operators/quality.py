"""Data-quality assertions and freshness gates.

Each assertion returns the offending rows (empty means the check passes):

* ``unique``: one row per duplicated non-null value, with its count;
* ``not_null``: rows where the column is null;
* ``relationships``: rows whose non-null key has no parent row;
* ``accepted_range``: rows outside the bounds (null passes).

``run_suite`` evaluates a list of checks into one report of failures per
check.  Checks of one table that need only a row-wise predicate (not-null,
range) are folded into a single aggregate pass with ``count_if``; uniqueness
is a grouped count with map-side combine; relationships are an anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    parents = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return df.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def _range_violation(column: str, min_value=None, max_value=None, inclusive: bool = False) -> Column:
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= F.lit(min_value)) if inclusive else (c > F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((c <= F.lit(max_value)) if inclusive else (c < F.lit(max_value)))
    return c.isNotNull() & ~ok


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = False) -> DataFrame:
    return df.where(_range_violation(column, min_value, max_value, inclusive))


@dataclass(frozen=True)
class Check:
    """One assertion on one column of a named table."""

    table: str
    column: str
    kind: str  # 'unique', 'not_null', 'relationships' or 'range'
    parent: str | None = None
    parent_column: str | None = None
    min_value: object = None
    max_value: object = None
    inclusive: bool = False


REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, status string"


def run_suite(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Report ``(table_name, column_name, check_name, failures, status)``, one row per check.

    ``failures`` counts offending rows, except for uniqueness where it counts
    the duplicated non-null values.  Evaluation is lazy: one action computes
    every check.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        by_table.setdefault(c.table, []).append((i, c))
    for table, items in by_table.items():
        df = tables[table]
        row_wise = [(i, c) for i, c in items if c.kind in ("not_null", "range")]
        if row_wise:
            aggs = []
            for i, c in row_wise:
                pred = F.col(c.column).isNull() if c.kind == "not_null" else _range_violation(
                    c.column, c.min_value, c.max_value, c.inclusive
                )
                aggs.append(F.count_if(pred).alias(f"c{i}"))
            counts = df.agg(*aggs)
            stack = ", ".join(
                f"{i}, '{c.table}', '{c.column}', '{c.kind}', c{i}" for i, c in row_wise
            )
            parts.append(
                counts.selectExpr(
                    f"stack({len(row_wise)}, {stack}) as (pos, table_name, column_name, check_name, failures)"
                )
            )
        for i, c in items:
            if c.kind == "unique":
                n = unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            elif c.kind == "relationships":
                # Rows are counted per key before the join, so a hot key is one row of it.
                keys = df.groupBy(c.column).count()
                parents = tables[c.parent].select(c.parent_column).distinct()
                n = relationships(keys, c.column, parents, c.parent_column).agg(
                    F.coalesce(F.sum("count"), F.lit(0)).alias("failures")
                )
            elif c.kind in ("not_null", "range"):
                continue
            else:
                raise ValueError(f"unknown check kind {c.kind!r}")
            parts.append(
                n.select(
                    F.lit(i).alias("pos"),
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check_name"),
                    F.col("failures"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.withColumn("failures", F.col("failures").cast("bigint"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
        .orderBy("pos")
        .drop("pos")
    )


def freshness(newest: DataFrame, run_ts: Column, warn_after_s: int = 24 * 3600,
              error_after_s: int = 48 * 3600) -> DataFrame:
    """Freshness status from rows ``(table_name, newest)``.

    ``age_seconds`` is the whole seconds from ``newest`` to ``run_ts``;
    status is 'pass' up to the warn limit, 'warn' up to the error limit,
    'error' beyond it or when the source is empty (null newest).
    """
    age_s = F.timestamp_diff("SECOND", F.col("newest"), run_ts).cast("bigint")
    return newest.withColumn("age_seconds", age_s).withColumn(
        "status",
        F.when(F.col("newest").isNull(), "error")
        .when(F.col("age_seconds") <= warn_after_s, "pass")
        .when(F.col("age_seconds") <= error_after_s, "warn")
        .otherwise("error"),
    )
