"""Refreshing a lake that holds data, its gates, and reading it by SQL, on the sample landing tables."""

import duckdb
import pytest

from tillroll.plans import ingestion

FIRST, SECOND = "2026-03-01 03:00:00", "2026-06-30 03:00:00"


def test_sql_does_not_change_the_lake_it_reads(spark, sf001, lake):
    lake.write("bronze", "stores", spark.range(3))
    rows = ingestion.adhoc_layer_sql(spark, sf001, lake=lake).collect()
    assert [tuple(r) for r in rows] == [("bronze_stores", 3)]
    assert lake.version_count("bronze", "stores") == 1
