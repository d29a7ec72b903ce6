"""Bronze-layer jobs: extraction, cursors, upserts, validation and sandboxes."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scalars import SENTINEL_MARK, ntz
from tillroll.operators.incremental import DuplicateKeyError, apply_with_mark, high_water_mark, mark_value, changed_since
from tillroll.operators.runs import RUN_AT, rows_as_of, write_run_log
from tillroll.plans.context import JobContext, one_row_per_table
from tillroll.sources import landing
from tillroll.sources.cdc import changed_state, ingest_all, landing_extractor
from tillroll.sources.landing import EXTRACTED_AT, UPDATED_AT, SOURCE_TABLES
from tillroll.sources.tables import Lake


def cdc_full_extract(spark, root, instant=None) -> DataFrame:
    """Whole current state of the order-items source at ``instant`` (default: last batch)."""
    c = JobContext(spark, root)
    t = landing.BY_NAME["order_items"]
    return c.state("order_items", instant).select(*t.columns)


def cdc_incremental_extract(spark, root, since="2026-06-01 00:00:00", instant=None) -> DataFrame:
    """Order-items source rows changed strictly after ``since``, as an extraction at ``instant`` sees them."""
    c = JobContext(spark, root)
    t = landing.BY_NAME["order_items"]
    return changed_state(c.landed(t), t.key, since, instant).select(*t.columns)


def cdc_ordered_extract(spark, root, since="2026-05-01 00:00:00", instant=None) -> DataFrame:
    """Orders changed after ``since``, oldest change first, for consumers applying changes in order."""
    c = JobContext(spark, root)
    t = landing.BY_NAME["orders"]
    return changed_state(c.landed(t), t.key, since, instant).select(*t.columns).orderBy(
        F.col(UPDATED_AT).asc_nulls_last()
    )


def bronze_last_cursor(spark, root, instant="2026-03-01 03:00:00") -> DataFrame:
    """Per table, the largest change time in bronze at ``instant``; null when bronze is empty."""
    c = JobContext(spark, root)
    return one_row_per_table([
        c.state(t.name, instant).agg(F.max(UPDATED_AT).alias("last_cursor"))
        .select(F.lit(t.name).alias("table_name"), "last_cursor")
        for t in SOURCE_TABLES
    ])


def high_water_marks(spark, root, instant="2025-06-01 03:00:00") -> DataFrame:
    """Per table, the target's high-water mark at ``instant``, plus an empty orders target."""
    c = JobContext(spark, root)
    rows = [
        high_water_mark(c.state(t.name, instant), UPDATED_AT).select(F.lit(t.name).alias("table_name"), "mark")
        for t in SOURCE_TABLES
    ]
    empty = c.state("orders", instant).where(F.lit(False))
    rows.append(high_water_mark(empty, UPDATED_AT).select(F.lit("empty").alias("table_name"), "mark"))
    return one_row_per_table(rows)


def cursor_filter_strict(spark, root, target_at="2026-06-01 03:00:00", source_at=None) -> DataFrame:
    """Order-items source rows strictly after the target's change-time mark."""
    c = JobContext(spark, root)
    target = c.state("order_items", target_at)
    return changed_since(c.state("order_items", source_at), UPDATED_AT, mark_value(target, UPDATED_AT))


def cursor_filter_inclusive(spark, root, target_at="2026-06-01 03:00:00", source_at=None) -> DataFrame:
    """Orders whose order date is at or after the target's latest order date."""
    c = JobContext(spark, root)
    target = c.state("orders", target_at)
    return changed_since(c.state("orders", source_at), "order_date", mark_value(target, "order_date"), inclusive=True)


def incremental_merge(spark, root, first_at="2026-01-01 03:00:00", second_at=None, lake=None) -> DataFrame:
    """Customers target: full build at ``first_at``, then one strict-cursor merge at ``second_at``.

    Each run writes a new version of the target, which becomes current only
    after the merge succeeded.
    """
    c = JobContext(spark, root, lake=lake, label="merge")
    t = landing.BY_NAME["customers"]
    _, first = apply_with_mark(None, c.state("customers", first_at), t.key, UPDATED_AT)
    target = c.lake.write("silver_t", "customers", first)
    _, second = apply_with_mark(target, c.state("customers", second_at), t.key, UPDATED_AT)
    return c.lake.write("silver_t", "customers", second)


def schema_append_columns(spark, root, first_at="2026-01-01 03:00:00", second_at=None, lake=None) -> DataFrame:
    """A merge whose batch carries a column the target lacks: the target gains it, null in old rows."""
    c = JobContext(spark, root, lake=lake, label="evolve")
    t = landing.BY_NAME["customers"]
    first = c.state("customers", first_at).drop("phone")
    target = c.lake.write("silver_t", "customers", first)
    _, second = apply_with_mark(target, c.state("customers", second_at), t.key, UPDATED_AT)
    return c.lake.write("silver_t", "customers", second)


def bronze_upsert(spark, root, lake=None) -> DataFrame:
    """Orders bronze after applying every landed batch in landing order, each replacing its keys' rows whole.

    Each batch is kept as it was applied, so bronze can be read as of any of
    them, and the number of its rows is reported in ``orders_batches``.  A batch
    with two different rows for one key is refused.
    """
    c = JobContext(spark, root, lake=lake, label="bronze")
    t = landing.BY_NAME["orders"]
    landed = c.landed(t)
    landing.refuse_conflicting_batches(landed, t.key)
    batches = landing.distinct_versions(landed, t.key).withColumnRenamed(EXTRACTED_AT, RUN_AT)
    log = write_run_log(c.lake, "bronze", t.name, batches)
    c.lake.write("bronze", f"{t.name}_batches", log.groupBy(RUN_AT).agg(F.count(F.lit(1)).alias("rows")))
    return rows_as_of(log, t.key).select(*t.columns)


def _seed_bronze(c: JobContext, instant) -> None:
    c.lake.write_many({("bronze", t.name): c.state(t.name, instant).select(*t.columns) for t in SOURCE_TABLES})


class IngestError(RuntimeError):
    """Some tables could not be ingested; the others were."""


def require_all_ingested(report: DataFrame) -> DataFrame:
    """Pass on an ingestion report (a row per table), or raise with the name and error of every table that failed."""
    failed = report.where("error IS NOT NULL").orderBy("table_name").collect()
    if failed:
        raise IngestError("; ".join(f"{r['table_name']}: {r['error']}" for r in failed))
    return report


def _with_total(report: DataFrame) -> DataFrame:
    r = report.select("table_name", "rows_ingested", "bronze_rows")
    total = r.agg(F.lit("total").alias("table_name"), F.sum("rows_ingested").cast("bigint").alias("rows_ingested"),
                  F.sum("bronze_rows").cast("bigint").alias("bronze_rows"))
    return r.unionByName(total)


def cdc_ingest_all(spark, root, bronze_at="2026-06-29 03:00:00", source_at=None, lake=None) -> DataFrame:
    """One change-capture run over the six tables, with bronze as of ``bronze_at``.

    If a table fails, the others are still written before the run raises.
    """
    c = JobContext(spark, root, lake=lake, label="ingest")
    _seed_bronze(c, bronze_at)
    report = ingest_all(spark, c.lake, SOURCE_TABLES, landing_extractor(spark, root, source_at))
    return _with_total(require_all_ingested(report))


def cdc_ingest_restart(spark, root, bronze_at="2026-06-29 03:00:00", source_at=None, lake=None) -> DataFrame:
    """A run that stopped after three tables, resumed over all six from bronze's own cursors."""
    c = JobContext(spark, root, lake=lake, label="restart")
    _seed_bronze(c, bronze_at)
    extract = landing_extractor(spark, root, source_at)
    require_all_ingested(ingest_all(spark, c.lake, SOURCE_TABLES[:3], extract))
    report = require_all_ingested(ingest_all(spark, c.lake, SOURCE_TABLES, extract))
    return report.select("table_name", "rows_ingested", "bronze_rows")


def constraint_violations(states: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking declared keys and references: (table_name, row_key, column_name, violation)."""
    parts = []
    for t in SOURCE_TABLES:
        df = states[t.name]
        parts.append(df.where(F.col(t.key).isNull()).select(
            F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"),
            F.lit(t.key).alias("column_name"), F.lit("not_null").alias("violation")))
        parts.append(df.where(F.col(UPDATED_AT).isNull()).select(
            F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"),
            F.lit(UPDATED_AT).alias("column_name"), F.lit("not_null").alias("violation")))
        dups = df.where(F.col(t.key).isNotNull()).groupBy(t.key).count().where("count > 1")
        parts.append(dups.select(
            F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"),
            F.lit(t.key).alias("column_name"), F.lit("primary_key").alias("violation")))
        for col, parent in t.references:
            pk = landing.BY_NAME[parent].key
            parents = states[parent].select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
            # Each referenced key is looked up once, however many rows refer to it.
            unknown = df.select(F.col(col).alias("_fk")).where("_fk is not null").distinct().join(
                parents, F.col("_fk") == F.col("_pk"), "left_anti")
            orphans = df.join(unknown, F.col(col) == F.col("_fk"))
            parts.append(orphans.select(
                F.lit(t.name).alias("table_name"), F.col(t.key).alias("row_key"),
                F.lit(col).alias("column_name"), F.lit("foreign_key").alias("violation")))
    return one_row_per_table(parts)


def constrained_load(spark, root, lake=None) -> DataFrame:
    """Validate the current source state against keys and references before loading.

    Offending rows go to a quarantine table with their reason, accepted rows
    to the typed bronze tables; a primary-key violation fails the load.
    """
    c = JobContext(spark, root, lake=lake, label="constrained")
    states = {name: df for (_, name), df in c.lake.write_many(
        {("arriving", t.name): c.state(t.name).select(*t.columns) for t in SOURCE_TABLES}).items()}
    violations = c.lake.write("quarantine", "constraint_violations", constraint_violations(states))
    if violations.where(F.col("violation") == "primary_key").limit(1).count():
        raise DuplicateKeyError("primary-key violations found; load refused")
    for t in SOURCE_TABLES:
        bad = violations.where(F.col("table_name") == t.name).select(F.col("row_key").alias(t.key)).distinct()
        ok = states[t.name].where(F.col(t.key).isNotNull()).join(bad, t.key, "left_anti")
        c.lake.write("bronze", t.name, ok)
    return violations


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def clone_tables(spark: SparkSession, tables: dict[str, DataFrame], sandbox: str, location: str,
                 source_namespace: str = "bronze") -> bool:
    """Copy tables into a sandbox database, replacing an earlier sandbox of that name.

    The copies are files under ``location``, a folder that doesn't exist yet,
    registered in the catalog as external tables.  Refusing a sandbox named
    like the source keeps experiments off the source tables.  Returns whether
    the database is new; its own folder then lies under ``location`` too.
    """
    if not _IDENT.match(sandbox):
        raise ValueError(f"bad sandbox name {sandbox!r}")
    if sandbox.lower() == source_namespace.lower():
        raise ValueError("the sandbox must differ from the source namespace")
    for name, df in tables.items():
        df.write.parquet(f"{location}/{name}")
    created = not spark.catalog.databaseExists(sandbox)
    if created:
        spark.sql(f"CREATE DATABASE {sandbox} LOCATION '{location}/database'")
    empty_sandbox(spark, sandbox)
    for name in tables:
        spark.catalog.createTable(f"{sandbox}.{name}", path=f"{location}/{name}", source="parquet")
    return created


def empty_sandbox(spark: SparkSession, sandbox: str) -> None:
    """Take all tables of a sandbox out of the catalog.

    Their files stay, for whoever manages the storage to remove.  A database
    that holds tables of another kind is no sandbox and is left as it is.
    """
    if not _IDENT.match(sandbox):
        raise ValueError(f"bad sandbox name {sandbox!r}")
    tables = [t for t in spark.catalog.listTables(sandbox) if not t.isTemporary]
    other = [t.name for t in tables if t.tableType != "EXTERNAL"]
    if other:
        raise ValueError(f"{sandbox} is not a sandbox: it owns the files of {', '.join(other)}")
    for t in tables:
        spark.sql(f"DROP TABLE {sandbox}.`{t.name}`")


def sandbox_clone(spark, root, sandbox: str | None = None, lake=None, drop: bool = False) -> DataFrame:
    """Copy bronze into a sandbox and compare: per table source rows, clone rows, same content.

    ``drop`` takes the sandbox out of the catalog once it is compared, its
    database too if this run made it.
    """
    c = JobContext(spark, root, lake=lake, label="sandbox")
    sandbox = sandbox or f"sandbox_{uuid.uuid4().hex[:8]}"
    written = c.lake.write_many({("bronze", t.name): c.state(t.name).select(*t.columns) for t in SOURCE_TABLES})
    bronze = {name: df for (_, name), df in written.items()}
    created = clone_tables(spark, bronze, sandbox, f"{c.lake.root}/sandbox/{sandbox}-{uuid.uuid4().hex[:8]}")
    rows = []
    for t in SOURCE_TABLES:
        src, cl = bronze[t.name], spark.table(f"{sandbox}.{t.name}")
        diff = src.exceptAll(cl).unionByName(cl.exceptAll(src))
        stats = src.agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.lit(t.name).alias("table_name"),
            F.col("source_rows").cast("bigint"),
            cl.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("clone_rows"),
            (diff.agg(F.count(F.lit(1))).scalar() == 0).alias("same_content"),
        )
        rows.append(stats)
    report = c.lake.write("quarantine", f"{sandbox}_report", one_row_per_table(rows))
    if drop:
        empty_sandbox(spark, sandbox)
        if created:
            spark.sql(f"DROP DATABASE {sandbox} RESTRICT")
    return report


def adhoc_layer_sql(spark, root, query: str | None = None, lake=None) -> DataFrame:
    """Run ad-hoc SQL over the bronze, staging, wide and gold tables by table name.

    Registers every current table of ``lake`` as a view and runs ``query``
    (default: row counts of every table); the lake itself is not changed.
    Without a lake, a new one is built from the landing folder first.
    """
    from tillroll.plans.gold import lakehouse_first_load

    c = JobContext(spark, root, lake=lake, label="adhoc")
    if lake is None:
        lakehouse_first_load(spark, root, lake=c.lake)
        c.lake.write("bronze", "reviews", c.reviews()).createOrReplaceTempView("reviews")
    views = c.lake.register_views(("bronze", "silver_t", "silver_b", "gold"), prefix_layer=True)
    if query is None:
        query = " UNION ALL ".join(
            f"SELECT '{v}' AS table_name, COUNT(*) AS row_count FROM {v}" for v in sorted(views)
        )
    return spark.sql(query)
