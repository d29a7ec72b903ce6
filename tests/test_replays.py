"""One-pass replays against a run-by-run simulation in pandas.

The simulation applies the daily runs literally, one landed batch at a time:
rebuild each source state, filter, compute the mark from the target and
merge.  The library computes the same result in one Spark pass.
"""

import os

import pandas as pd
import pytest

from tillroll.operators.runs import rows_as_of, versions_as_of
from tillroll.plans import dimensions, ingestion, staging
from tillroll.plans.context import JobContext
from tillroll.plans.dimensions import RunAxis, change_time_history, fact_after_runs
from tillroll.plans.staging import replay_incremental_staging
from tillroll.sources import landing

MIDDLE, LAST = "2025-09-14 03:00:00", "2026-06-30 03:00:00"

SENTINEL = pd.Timestamp("1900-01-01")
KEYS = {"stores": "store_id", "customers": "customer_id", "products": "product_id",
        "employees": "employee_id", "orders": "order_id", "order_items": "order_item_id"}


def landed(root, table):
    return pd.read_parquet(os.path.join(root, f"cdc_{table}.parquet"))


def state(df, key, at):
    s = df[df["extracted_at"] <= at].sort_values("extracted_at", kind="stable")
    return s.drop_duplicates(key, keep="last")


def valid_items(df):
    return df[df["order_item_id"].notna() & (df["quantity"].fillna(0) > 0) & (df["unit_price"].fillna(0) > 0)]


def simulate_staging(df, key, valid, last=None):
    runs = sorted(r for r in df["extracted_at"].unique() if last is None or r <= pd.Timestamp(last))
    staged = None
    for b in runs:
        src = valid(state(df, key, b))
        if staged is None:
            taken = src
        else:
            mark = staged["updated_at"].max() if len(staged) else SENTINEL
            taken = src[src["updated_at"] > mark]
        taken = taken.assign(processed_at=b)
        staged = taken if staged is None else pd.concat([staged[~staged[key].isin(taken[key])], taken])
    return staged


def frame(sdf, cols):
    return sdf.select(*cols).toPandas().sort_values(cols[0]).reset_index(drop=True)


def same(got, want):
    """Compare two frames cell by cell, numbers as floats and missing values alike."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)

    def norm(df):
        out = df.copy()
        for c in out.columns:
            if c.endswith("_at") or c.endswith("_date"):
                out[c] = pd.to_datetime(out[c]).astype(str)
            else:
                num = pd.to_numeric(out[c], errors="coerce")
                out[c] = num.astype(float).round(6).astype(str) if num.notna().sum() == out[c].notna().sum() \
                    else out[c].astype(str)
        return out.reset_index(drop=True)

    pd.testing.assert_frame_equal(norm(got), norm(want))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_item_staging_matches_runs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    df = landed(root, "order_items")
    want = simulate_staging(df, "order_item_id", valid_items)
    c = JobContext(spark, root)
    got = replay_incremental_staging(c.landed("order_items"), "order_items")
    cols = ["order_item_id", "order_id", "quantity", "unit_price", "updated_at", "processed_at"]
    same(frame(got, cols), want[cols].sort_values("order_item_id").reset_index(drop=True))


def test_incremental_order_staging_matches_runs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    df = landed(root, "orders")
    want = simulate_staging(df, "order_id", lambda s: s[s["order_id"].notna()])
    c = JobContext(spark, root)
    got = replay_incremental_staging(c.landed("orders"), "orders")
    cols = ["order_id", "order_status", "updated_at", "processed_at"]
    same(frame(got, cols), want[cols].sort_values("order_id").reset_index(drop=True))


def test_product_history_matches_runs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    df = landed(root, "products")
    runs = sorted(df["extracted_at"].unique())
    history = []  # (product_id, valid_from, valid_to, unit_price)
    open_rows = {}
    for b in runs:
        src = state(df, "product_id", b)
        src = src[src["product_id"].notna() & (src["unit_price"].fillna(0) > 0)]
        for r in src.itertuples():
            cur = open_rows.get(r.product_id)
            if cur is None or r.updated_at > history[cur][1]:
                if cur is not None:
                    history[cur] = history[cur][:2] + (r.updated_at,) + history[cur][3:]
                history.append((r.product_id, r.updated_at, None, float(r.unit_price)))
                open_rows[r.product_id] = len(history) - 1
    c = JobContext(spark, root)
    got = change_time_history(c, "products", ["product_id", "unit_price", "updated_at"])
    g = sorted((int(r.product_id), r.valid_from, r.valid_to, float(r.unit_price)) for r in got.collect())
    w = sorted((int(p), vf.to_pydatetime(), None if vt is None else vt.to_pydatetime(), up)
               for p, vf, vt, up in history)
    assert g == w


def test_incremental_fact_matches_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = {t: landed(root, t) for t in KEYS}
    runs = sorted(pd.concat([d["extracted_at"] for d in tables.values()]).unique())
    fact = None
    for b in runs:
        st = {t: state(d, KEYS[t], b) for t, d in tables.items()}
        o = st["orders"]
        items = valid_items(st["order_items"])
        prods = st["products"][st["products"]["unit_price"].fillna(0) > 0]
        w = o.merge(items, on="order_id", suffixes=("", "_i"))
        w = w.merge(st["customers"][["customer_id"]].assign(_c=1), on="customer_id", how="left")
        w["customer_id"] = w["customer_id"].where(w["_c"].notna())
        w = w.merge(st["stores"][["store_id"]].assign(_s=1), on="store_id", how="left")
        w["store_id"] = w["store_id"].where(w["_s"].notna())
        w = w.merge(st["employees"][["employee_id"]].assign(_e=1), on="employee_id", how="left")
        w["employee_id"] = w["employee_id"].where(w["_e"].notna())
        w = w.merge(prods[["product_id"]].assign(_p=1), on="product_id", how="left")
        w["product_id"] = w["product_id"].where(w["_p"].notna())
        w = w.assign(processed_at=b)[["order_item_id", "order_id", "order_date", "customer_id", "store_id",
                                      "employee_id", "product_id", "quantity", "processed_at"]]
        if fact is None:
            fact = w
        else:
            mark = fact["order_date"].max()
            mark = SENTINEL if pd.isna(mark) else mark
            taken = w[w["order_date"] >= mark]
            fact = pd.concat([fact[~fact["order_item_id"].isin(taken["order_item_id"])], taken])
    c = JobContext(spark, root)
    got = fact_after_runs(c, RunAxis.of(c))
    cols = ["order_item_id", "order_id", "order_date", "customer_id", "store_id", "employee_id", "product_id",
            "quantity", "processed_at"]
    same(frame(got, cols), fact[cols].sort_values("order_item_id").reset_index(drop=True))


@pytest.mark.parametrize("run", [MIDDLE, LAST])
def test_staging_can_be_read_as_any_run_left_it(spark, sf001, lake, run):
    staging.stg_order_items_incremental(spark, sf001, lake=lake)
    want = simulate_staging(landed(sf001, "order_items"), "order_item_id", valid_items, run)
    cols = ["order_item_id", "order_id", "quantity", "unit_price", "updated_at", "processed_at"]
    got = rows_as_of(lake.read("silver_t", "stg_order_items"), "order_item_id", run)
    same(frame(got, cols), want[cols].sort_values("order_item_id").reset_index(drop=True))


@pytest.mark.parametrize("run", [MIDDLE, LAST])
def test_bronze_can_be_read_as_any_batch_left_it(spark, sf001, lake, run):
    ingestion.bronze_upsert(spark, sf001, lake=lake)
    df = landed(sf001, "orders")
    cols = ["order_id", "order_status", "updated_at"]
    got = rows_as_of(lake.read("bronze", "orders"), "order_id", run)
    same(frame(got, cols), state(df, "order_id", run)[cols].sort_values("order_id").reset_index(drop=True))
    counted = {r["run_at"]: r["rows"] for r in lake.read("bronze", "orders_batches").collect()}
    assert counted == df.drop_duplicates(["order_id", "extracted_at"]).groupby("extracted_at").size().to_dict()


def until(spark, data_dir, folder, run):
    """A landing folder that ends with ``run``."""
    for t in KEYS:
        landing.read_landed(spark, data_dir, t).where(f"extracted_at <= timestamp_ntz'{run}'").write.parquet(f"{folder}/cdc_{t}.parquet")
    return folder


def test_histories_and_fact_can_be_read_as_a_middle_run_left_them(spark, sf001, lake, tmp_path):
    earlier = until(spark, sf001, str(tmp_path), MIDDLE)
    for job, table, key, run_at in ((dimensions.dim_products, "dim_products", "product_id", "run_at"),
                                    (dimensions.customer_history, "customer_history", "customer_id", "run_at"),
                                    (dimensions.dim_orders, "dim_orders", "order_id", "valid_from")):
        job(spark, sf001, lake=lake)
        want = job(spark, earlier)
        got = versions_as_of(lake.read("gold", table), key, MIDDLE, run_at).select(want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
    dimensions.fact_orders_incremental(spark, sf001, lake=lake)
    want = dimensions.fact_orders_incremental(spark, earlier)
    got = rows_as_of(lake.read("gold", "fact_orders"), "order_item_id", MIDDLE).select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
