"""Type 2 history (slowly changing dimensions) by the change-time strategy.

Each history row is one version of a key: the source's columns plus
``scd_id``, ``scd_updated_at``, ``valid_from`` and ``valid_to`` (null while
the version is open).  Rules for one snapshot run, per source key:

* no open version (or first run): insert one, valid from ``updated_at``;
* ``updated_at`` later than the open version's ``valid_from``: close it at
  ``updated_at`` and insert a new version, even if nothing else changed;
* otherwise nothing, even if attributes changed;
* keys missing from the source keep their open version (no hard deletes).

``snapshot`` applies one run.  ``history_from_runs`` computes the history a
sequence of runs leaves behind in one pass, from the per-key sequence of
source rows in run order; it is what a replay of many daily runs uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import scd_id
from tillroll.operators.incremental import DuplicateKeyError

HISTORY_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")


def _versions(source: DataFrame, key: str, updated_at: str) -> DataFrame:
    return (
        source.withColumn("scd_id", scd_id(key, updated_at))
        .withColumn("scd_updated_at", F.col(updated_at))
        .withColumn("valid_from", F.col(updated_at))
        .withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    )


def check_source_keys(source: DataFrame, key: str) -> None:
    """Refuse a snapshot source with a null key or two rows for one key."""
    bad = (
        source.groupBy(key)
        .count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise DuplicateKeyError(f"snapshot source has a null or repeated key: {bad[0].asDict()}")


def snapshot(history: DataFrame | None, source: DataFrame, key: str, updated_at: str = "updated_at",
             validate: bool = True) -> DataFrame:
    """The history after one snapshot run of ``source`` (see module rules)."""
    if validate:
        check_source_keys(source, key)
    cols = source.columns
    if history is None:
        return _versions(source, key, updated_at).select(*cols, *HISTORY_COLUMNS)
    open_rows = history.where(F.col("valid_to").isNull()).select(
        F.col(key), F.col("valid_from").alias("_open_from")
    )
    probe = source.join(open_rows, on=key, how="left")
    fresh = probe.where(F.col("_open_from").isNull() | (F.col(updated_at) > F.col("_open_from")))
    new_versions = _versions(fresh.drop("_open_from"), key, updated_at).select(*cols, *HISTORY_COLUMNS)
    closing = fresh.where(F.col("_open_from").isNotNull()).select(
        F.col(key), F.col("_open_from"), F.col(updated_at).alias("_close_at")
    )
    h = history.join(closing, on=key, how="left")
    is_open_match = F.col("valid_to").isNull() & (F.col("valid_from") == F.col("_open_from"))
    h = h.withColumn("valid_to", F.when(is_open_match, F.col("_close_at")).otherwise(F.col("valid_to")))
    h = h.drop("_open_from", "_close_at").select(*history.columns)
    return h.unionByName(new_versions, allowMissingColumns=True)


def history_from_runs(rows: DataFrame, key: str, run_order: str, updated_at: str = "updated_at",
                      keep: list[str] | None = None) -> DataFrame:
    """History left by snapshotting, run after run, each key's latest source row.

    ``rows`` holds one row per key and run in which the key's source row
    *changed* (for a staged change-capture table: each batch that carried
    the key with a valid row).  Runs in which a key's row did not change, or
    in which the key was absent, never add a version, so they need no row.

    A row opens a version exactly when its ``updated_at`` exceeds every
    earlier row of the key; the version's ``valid_to`` is the next opened
    version's ``valid_from``.  Per-key groups are bounded by the number of
    runs, so the window never collects an unbounded group.
    """
    cols = keep or [c for c in rows.columns if c != run_order]
    rows = rows.where(F.col(key).isNotNull())
    prior = Window.partitionBy(key).orderBy(run_order).rowsBetween(Window.unboundedPreceding, -1)
    opened = rows.withColumn("_prior_max", F.max(updated_at).over(prior)).where(
        F.col("_prior_max").isNull() | (F.col(updated_at) > F.col("_prior_max"))
    )
    nxt = Window.partitionBy(key).orderBy(updated_at)
    out = _versions(opened.select(*cols), key, updated_at).withColumn(
        "valid_to", F.lead(updated_at).over(nxt)
    )
    return out.select(*cols, *HISTORY_COLUMNS)


def version_at(history: DataFrame, instant_col) -> DataFrame:
    """Versions valid at an instant: valid_from <= t < valid_to (open-ended when null)."""
    t = instant_col
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
