"""Loading operational tables from CSV files, and replacing a date range of the fact, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import backfill, ingestion

HEADER = "store_id,store_name,city,state,region,store_type,opened_date"
LOADED = "2026-01-02 03:04:05"


def test_backfill_writes_only_the_months_that_change(spark, sf001, lake):
    once = backfill.fact_backfill(spark, sf001, lake=lake)
    layer, name = backfill.TABLE
    parts = [f.getPath().getName() for f in lake._fs(lake.current_path(layer, name))[1].listStatus(lake._Path(lake.current_path(layer, name)))]
    months = {p.split("=")[1] for p in parts if p.startswith("order_month")}
    assert {"2026-04", "2026-05", "2026-06"} <= months and len(months) < 10
    # The fact is stored by month at once, without another copy.
    assert "fact_orders" not in lake.tables("runs")
    once = lake.write("test", "once", once)
    again = backfill.backfill(lake, lake.read("silver_b", "obt"), "2026-04-01 00:00:00", "2026-07-01 00:00:00", F.lit("2026-06-30 06:00:00").cast("timestamp_ntz"))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_changes_are_extracted_oldest_first(spark, sf001):
    times = [r.updated_at for r in ingestion.cdc_ordered_extract(spark, sf001).collect()]
    assert times == sorted(times) and len(set(times)) > 10
