"""Incremental maintenance of keyed tables: marks, cursor filters and upserts.

These are the building blocks of change ingestion and of the incremental
staging and fact models:

* ``high_water_mark``: the largest cursor value already in a target, or a
  sentinel when the target exists but is empty;
* ``changed_since``: rows strictly after (or at-or-after) a mark;
* ``upsert``: replace matched keys whole, insert the rest.

Marks are expressed as scalar subqueries, so one plan carries them and the
comparison reaches the Parquet scan's pushed filters; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import SENTINEL_MARK, ntz


# Up to so many keys are sent to every task; more are joined by shuffling.
BROADCAST_KEYS = 1_000_000


class DuplicateKeyError(ValueError):
    """A batch carries two different rows for one key."""


def high_water_mark(target: DataFrame, column: str, sentinel: str | None = SENTINEL_MARK) -> DataFrame:
    """One-row DataFrame ``mark``: max(column) over the target, or the sentinel when empty.

    Null values in the column are ignored, as max() does.
    """
    m = F.max(F.col(column))
    if sentinel is not None:
        m = F.coalesce(m, ntz(sentinel))
    return target.agg(m.alias("mark"))


def mark_value(target: DataFrame, column: str, sentinel: str | None = SENTINEL_MARK) -> Column:
    """The high-water mark as a scalar-subquery Column, usable inside any filter."""
    return high_water_mark(target, column, sentinel).scalar()


def changed_since(source: DataFrame, column: str, mark: Column, inclusive: bool = False) -> DataFrame:
    """Rows whose ``column`` is after the mark (at or after it when inclusive).

    Rows with a null in the column never pass.
    """
    c = F.col(column)
    return source.where(c >= mark if inclusive else c > mark)


def assert_unique_keys(batch: DataFrame, key: str | list[str]) -> None:
    """Raise DuplicateKeyError when two *different* rows share a key.

    Exact copies are not a conflict.  Costs one aggregation job.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dup = batch.distinct().groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch has several different rows for key {dup[0].asDict()}")


def latest_per_key(batch: DataFrame, key: str | list[str], latest_by: list[str]) -> DataFrame:
    """Keep, per key, the row that is last under ``latest_by`` (then the whole row as tie-break)."""
    from pyspark.sql import Window

    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(c).desc_nulls_last() for c in latest_by]
    order += [F.col(c).desc_nulls_last() for c in batch.columns if c not in keys and c not in latest_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def is_small(keys: DataFrame) -> bool:
    """Whether ``keys`` has so few rows that each task can hold them; runs a job to count them."""
    return keys.count() <= BROADCAST_KEYS


def without_keys(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``target`` whose key ``rows`` lacks.

    New keys are most of what a table usually takes in.  So the keys that both
    have are found first, from the key columns alone.  If these are few, the
    rows of ``target`` stay where they are, instead of being shuffled.
    """
    if rows.isEmpty():
        return target
    shared = target.select(*keys).join(rows.select(*keys), keys, "left_semi").distinct()
    if is_small(shared):
        return target.join(F.broadcast(shared), keys, "left_anti")
    return target.join(rows.select(*keys), keys, "left_anti")


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: str | list[str],
    latest_by: list[str] | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Replace the target rows whose key the batch carries, insert new keys.

    * keys the batch lacks stay unchanged (no deletes);
    * exact duplicate rows in the batch count once;
    * two different rows for one key raise, unless ``latest_by`` names the
      columns that decide which one is newest;
    * a column only the batch has is added, null in untouched rows; a column
      only the target has is kept, null in the batch's rows.

    The plan is an anti-join plus a union.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = batch.distinct()
    if latest_by:
        rows = latest_per_key(rows, keys, latest_by)
    elif check_unique:
        assert_unique_keys(rows, keys)
    if target is None:
        return rows
    kept = without_keys(target, rows, keys)
    merged = rows.unionByName(kept, allowMissingColumns=True)
    order = list(rows.columns) + [c for c in target.columns if c not in rows.columns]
    return merged.select(*order)


def apply_with_mark(
    target: DataFrame | None,
    source: DataFrame,
    key: str | list[str],
    cursor: str,
    inclusive: bool = False,
    sentinel: str = SENTINEL_MARK,
) -> tuple[DataFrame, DataFrame]:
    """One incremental run: (rows taken from the source, merged target).

    A missing target means a full build without a filter; an existing one,
    even empty, filters the source by its mark (sentinel when empty).
    """
    if target is None:
        taken = source
        return taken, taken
    taken = changed_since(source, cursor, mark_value(target, cursor, sentinel), inclusive)
    return taken, upsert(target, taken, key)
