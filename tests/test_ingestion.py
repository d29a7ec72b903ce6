"""Ingestion runs with a failing table, and sandboxes that replace each other."""

import pytest

from tillroll.plans import ingestion
from tillroll.sources.landing import SOURCE_TABLES


def test_a_new_sandbox_replaces_all_tables_of_the_old_one(spark, lake):
    def names():
        return sorted(t.name for t in spark.catalog.listTables("trial_copy") if not t.isTemporary)

    first = {"a": spark.range(3), "b": spark.range(4)}
    ingestion.clone_tables(spark, first, "trial_copy", f"{lake.root}/one")
    assert names() == ["a", "b"]
    ingestion.clone_tables(spark, {"a": spark.range(5)}, "trial_copy", f"{lake.root}/two")
    assert names() == ["a"] and spark.table("trial_copy.a").count() == 5
    # The files of the earlier copies are not the library's to remove.
    assert spark.read.parquet(f"{lake.root}/one/b").count() == 4
    ingestion.empty_sandbox(spark, "trial_copy")
    assert names() == []
    for bad in ("bronze", "no; name"):
        with pytest.raises(ValueError):
            ingestion.clone_tables(spark, first, bad, f"{lake.root}/three")


def test_sandbox_and_ingestion_reports_cover_every_table(spark, sf001):
    clone = ingestion.sandbox_clone(spark, sf001).collect()
    assert {r.table_name for r in clone} == {t.name for t in SOURCE_TABLES}
    assert all(r.same_content and r.source_rows == r.clone_rows > 0 for r in clone)
