"""Physical plans: filters reach the scan, the wide table stays JVM-side and has no Cartesian product."""

import io
import os
from contextlib import redirect_stdout

from tillroll.plans import ingestion, reports, retail
from tillroll.plans.context import JobContext
from tillroll.sources import landing


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cursor_and_instant_reach_the_parquet_scan(spark, sf001):
    p = plan(ingestion.cdc_incremental_extract(spark, sf001, since="2026-06-01 00:00:00",
                                               instant="2026-06-30 03:00:00"))
    assert "GreaterThan(updated_at,2026-06-01T00:00)" in p
    assert "LessThanOrEqual(extracted_at,2026-06-30T03:00)" in p


def test_mark_stays_one_plan_as_a_scalar_subquery(spark, sf001):
    # The mark filters the source state, so it sits above the latest-row window, not at the scan;
    # the target's own instant still reaches its scan.
    p = plan(ingestion.cursor_filter_strict(spark, sf001))
    assert "Subquery" in p
    assert "LessThanOrEqual(extracted_at,2026-06-01T03:00)" in p


def test_wide_table_plan_has_no_cartesian_product_or_python(spark, sf001):
    c = JobContext(spark, sf001)
    p = plan(retail.obt({f"stg_{t.name}": c.staged(t.name) for t in landing.SOURCE_TABLES}))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "WindowGroupLimit" in p
    # Only the columns the wide table needs are read from order lines.
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,product_id:bigint,quantity:int,unit_price" in p


def test_lines_meet_their_products_before_their_orders(spark, sf001):
    c = JobContext(spark, sf001)
    wide = retail.obt({f"stg_{t.name}": c.landed(t.name) for t in landing.SOURCE_TABLES})
    joins = [line for line in wide._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    # The outermost join comes first: no lookup shuffles the wide rows.
    assert "Inner" in joins[0] and len(joins) == 5


def test_reports_read_the_written_wide_table(spark, sf001):
    for report in (reports.daily_store_revenue, reports.monthly_category_revenue, reports.product_pair_affinity):
        p = plan(report(spark, sf001))
        assert "silver_b/obt" in p and "cdc_" not in p
