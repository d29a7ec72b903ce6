"""Operator behaviour on small rows built here, including nulls, copies and repeated keys."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.scalars import ntz, scd_id
from tillroll.operators import quality
from tillroll.operators.history import history_from_runs, snapshot
from tillroll.operators.incremental import (DuplicateKeyError, apply_with_mark, changed_since,
                                            high_water_mark, mark_value, upsert)
from tillroll.operators.wide import SpecError, build_wide, parse_spec

T0 = dt.datetime(2025, 1, 1, 3, 0)


def ts(h):
    return T0 + dt.timedelta(hours=h)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_replaces_inserts_and_keeps_absent(spark):
    target = spark.createDataFrame([(1, "a", ts(0)), (2, "b", ts(0))], "k long, v string, updated_at timestamp_ntz")
    batch = spark.createDataFrame([(2, "B", ts(5)), (3, "c", ts(5)), (3, "c", ts(5))],
                                  "k long, v string, updated_at timestamp_ntz")
    out = upsert(target, batch, "k")
    assert rows(out, "k", "v") == [(1, "a"), (2, "B"), (3, "c")]
    # Applying the same batch again changes nothing.
    assert rows(upsert(out, batch, "k"), "k", "v") == rows(out, "k", "v")
    # An empty batch changes nothing.
    assert rows(upsert(out, batch.where("false"), "k"), "k", "v") == rows(out, "k", "v")


def test_upsert_refuses_conflicting_rows_unless_told_which_wins(spark):
    batch = spark.createDataFrame([(1, "x", ts(1)), (1, "y", ts(2))], "k long, v string, updated_at timestamp_ntz")
    with pytest.raises(DuplicateKeyError):
        upsert(None, batch, "k")
    assert rows(upsert(None, batch, "k", latest_by=["updated_at"]), "k", "v") == [(1, "y")]


def test_upsert_adds_new_columns_null_in_old_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(2, "B", "new")], "k long, v string, extra string")
    out = upsert(target, batch, "k")
    assert out.columns == ["k", "v", "extra"]
    assert rows(out, "k", "v", "extra") == [(1, "a", None), (2, "B", "new")]


def test_marks_and_cursor_filters(spark):
    target = spark.createDataFrame([(1, ts(10))], "k long, updated_at timestamp_ntz")
    src = spark.createDataFrame([(1, ts(9)), (2, ts(10)), (3, ts(11)), (4, None)], "k long, updated_at timestamp_ntz")
    m = mark_value(target, "updated_at")
    assert rows(changed_since(src, "updated_at", m), "k") == [(3,)]
    assert rows(changed_since(src, "updated_at", m, inclusive=True), "k") == [(2,), (3,)]
    empty = target.where("false")
    assert high_water_mark(empty, "updated_at").collect()[0]["mark"] == dt.datetime(1900, 1, 1)
    # A missing target means a full build; an empty one filters against the sentinel.
    taken, _ = apply_with_mark(None, src, "k", "updated_at")
    assert taken.count() == 4
    taken, _ = apply_with_mark(empty, src, "k", "updated_at")
    assert taken.count() == 3


def test_snapshot_rules(spark):
    s1 = spark.createDataFrame([(1, "a", ts(1)), (2, "b", ts(1)), (3, "c", ts(1))],
                               "k long, v string, updated_at timestamp_ntz")
    h1 = snapshot(None, s1, "k")
    # Newer: close and open; equal with another value: nothing; older: nothing; missing: stays open.
    s2 = spark.createDataFrame([(1, "a2", ts(2)), (2, "b2", ts(1)), (3, "c0", ts(0))],
                               "k long, v string, updated_at timestamp_ntz")
    h2 = snapshot(h1, s2.where("k != 3").unionByName(s2.where("k = 3")), "k")
    got = rows(h2, "k", "v", "valid_from", "valid_to")
    assert got == [(1, "a", ts(1), ts(2)), (1, "a2", ts(2), None), (2, "b", ts(1), None), (3, "c", ts(1), None)]
    h3 = snapshot(h2, s2.where("k = 1"), "k")
    assert h3.count() == h2.count()
    with pytest.raises(DuplicateKeyError):
        snapshot(h2, s2.unionByName(s2), "k")
    with pytest.raises(DuplicateKeyError):
        snapshot(h2, spark.createDataFrame([(None, "x", ts(3))], "k long, v string, updated_at timestamp_ntz"), "k")


def test_scd_id_text_form(spark):
    r = spark.createDataFrame([(7, ts(0) + dt.timedelta(microseconds=500000))], "k long, u timestamp_ntz").select(
        scd_id("k", "u").alias("id")).collect()[0]["id"]
    import hashlib

    assert r == hashlib.md5(b"7|2025-01-01 03:00:00.5").hexdigest()


def test_history_from_runs_equals_run_by_run_snapshots(spark):
    rnd = random.Random(7)
    landed = []
    for run in range(12):
        for k in range(1, 6):
            if rnd.random() < 0.5:
                # Change times move forward, stall (a correction) or go back (a late row).
                landed.append((k, run, f"v{k}-{run}", ts(rnd.choice([run, run, run - 3, run - 1]))))
    df = spark.createDataFrame(landed, "k long, run int, v string, updated_at timestamp_ntz")
    closed = history_from_runs(df, "k", "run", keep=["k", "v", "updated_at"])
    h = None
    state = {}
    for run in range(12):
        for k, r, v, u in landed:
            if r == run:
                state[k] = (k, v, u)
        src = spark.createDataFrame(list(state.values()), "k long, v string, updated_at timestamp_ntz")
        h = snapshot(h, src, "k")
        h = spark.createDataFrame(h.collect(), h.schema)
    cols = ["k", "v", "updated_at", "scd_id", "valid_from", "valid_to"]
    assert rows(closed, *cols) == rows(h, *cols)


def test_wide_spec_validation_and_join_types(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, b_id long")
    b = spark.createDataFrame([(10, "x"), (30, "z")], "b_id long, name string")
    tables = {"a": a, "b": b}
    cols = [{"expr": "a.id", "alias": "id"}, {"expr": "b.name", "alias": "name"}]
    # No type means left; YAML may load the bare 'on' key as True.
    spec = {"base": {"ref": "a", "alias": "a"}, "joins": [{"ref": "b", "alias": "b", True: "a.b_id = b.b_id"}],
            "columns": cols}
    assert rows(build_wide(tables, spec), "id", "name") == [(1, "x"), (2, None), (3, None)]
    anti = {"base": {"ref": "a", "alias": "a"},
            "joins": [{"ref": "b", "alias": "b", "type": "left anti", "on": "a.b_id = b.b_id"}],
            "columns": [{"expr": "a.id", "alias": "id"}]}
    assert rows(build_wide(tables, anti), "id") == [(2,), (3,)]
    theta = {"base": {"ref": "a", "alias": "a"},
             "joins": [{"ref": "b", "alias": "b", "type": "inner", "on": "a.b_id < b.b_id"}],
             "columns": cols}
    assert rows(build_wide(tables, theta), "id", "name") == [(1, "z"), (2, "z")]
    only_base = {"base": {"ref": "a", "alias": "a"}, "columns": [{"expr": "a.id * 2", "alias": "twice"}]}
    assert rows(build_wide(tables, only_base), "twice") == [(2,), (4,), (6,)]
    with pytest.raises(SpecError):
        parse_spec({"base": {"ref": "a", "alias": "a"}, "joins": [{"ref": "b", "alias": "b"}], "columns": cols})
    with pytest.raises(SpecError):
        parse_spec({"base": {"ref": "a", "alias": "a"}, "columns": []})
    with pytest.raises(SpecError):
        parse_spec({"base": {"ref": "a", "alias": "a"},
                    "joins": [{"ref": "b", "alias": "b", "type": "sideways", "on": "true"}], "columns": cols})


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "a@x", 0), (2, "b@x", None), (None, "", -1)],
                               "id long, email string, qty int")
    parent = spark.createDataFrame([(1,)], "id long")
    assert rows(quality.unique(df, "id"), "id", "occurrences") == [(1, 2)]
    assert quality.not_null(df, "email").count() == 1
    assert rows(quality.relationships(df, "id", parent, "id"), "id") == [(2,)]
    assert rows(quality.accepted_range(df, "qty", min_value=0), "qty") == [(-1,), (0,)]
    report = quality.run_suite({"t": df, "p": parent}, [
        quality.Check("t", "id", "unique"), quality.Check("t", "email", "not_null"),
        quality.Check("t", "id", "relationships", "p", "id"), quality.Check("t", "qty", "range", min_value=0),
    ])
    assert [tuple(r) for r in report.collect()] == [
        ("t", "id", "unique", 1, "fail"), ("t", "email", "not_null", 1, "fail"),
        ("t", "id", "relationships", 1, "fail"), ("t", "qty", "range", 2, "fail"),
    ]


def test_freshness_thresholds(spark):
    run = ts(48)
    newest = spark.createDataFrame(
        [("a", ts(24)), ("b", ts(24) - dt.timedelta(seconds=1)), ("c", ts(0)),
         ("d", ts(0) - dt.timedelta(seconds=1)), ("e", None)],
        "table_name string, newest timestamp_ntz")
    got = {r["table_name"]: r["status"] for r in quality.freshness(newest, ntz(run)).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "e": "error"}


def test_presence_over_many_runs_is_stored_once_per_segment(spark, lake):
    from tillroll.plans.context import JobContext
    from tillroll.plans.dimensions import RunAxis, write_orders_history

    runs = spark.range(300).selectExpr("cast(id as int) batch_idx", "timestamp_ntz'2025-01-01 03:00:00' + make_interval(0, 0, 0, id) extracted_at")
    segments = spark.sql("""
        select stack(2, 0, 200, 'new', 250, 300, 'paid') as (start, end, order_status), id as order_id, id as customer_id,
               timestamp_ntz'2025-01-01' order_date, id as store_id, id as employee_id from range(20)""")
    c = JobContext(spark, "unused", lake=lake)
    history = write_orders_history(c, RunAxis(runs, 300), segments)
    assert spark.read.parquet(lake.current_path("gold", "dim_orders")).count() == 40
    one = lake.read("gold", "dim_orders").where("order_id = 7").orderBy("valid_from").collect()
    assert history.count() == 20 * 250 and len(one) == 250
    instants = [r.valid_from for r in one]
    assert [r.valid_to for r in one] == [*instants[1:], None] and (instants[200] - instants[199]).days == 51
    assert [r.order_status for r in one] == ["new"] * 200 + ["paid"] * 50
    # Rows of an unfolded table are stored as they are when written again.
    again = lake.write("gold", "dim_orders", history.where("order_id = 7"))
    assert again.columns == history.columns and again.count() == 250


def test_lake_tables_are_stored_with_a_dense_compression(spark, lake):
    lake.write("gold", "numbers", spark.range(5))
    assert all(f.endswith(".zstd.parquet") for f in lake.read("gold", "numbers").inputFiles())


def test_merging_few_known_keys_leaves_stored_rows_in_place(spark, monkeypatch):
    target = spark.range(1000).selectExpr("id as k", "'old' as v")
    batch = spark.createDataFrame([(5, "new"), (2000, "new"), (None, "new")], "k long, v string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        merged = upsert(target, batch, "k")
        plan = merged._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr("tillroll.operators.incremental.BROADCAST_KEYS", 0)
        shuffled = upsert(target, batch, "k")
        assert [line for line in plan.splitlines() if "LeftAnti" in line and "BroadcastHashJoin" in line]
        for result in (merged, shuffled):
            assert result.count() == 1002
            assert {r.k for r in result.where("v = 'new'").collect()} == {5, 2000, None}
    finally:
        spark.conf.set(threshold, before)


def test_lookup_within_a_joined_relation_gives_the_same_rows(spark):
    tables = {
        "orders": spark.createDataFrame([(1,), (2,), (3,)], "order_id long"),
        "lines": spark.createDataFrame([(1, 7), (1, 8), (2, None), (9, 7)], "order_id long, product_id long"),
        "products": spark.createDataFrame([(7, "x"), (7, "y"), (None, "z")], "product_id long, name string"),
    }
    lookup = {"ref": "products", "alias": "p", "on": "l.product_id = p.product_id"}
    spec = {"base": {"ref": "orders", "alias": "o"},
            "joins": [{"ref": "lines", "alias": "l", "type": "inner", "on": "o.order_id = l.order_id"}, lookup],
            "columns": [{"expr": "o.order_id"}, {"expr": "l.product_id"}, {"expr": "p.name"}]}
    within = {**spec, "joins": [spec["joins"][0], {**lookup, "within": "l"}]}
    plain, early = build_wide(tables, spec), build_wide(tables, within)
    assert plain.exceptAll(early).isEmpty() and early.exceptAll(plain).isEmpty() and early.count() == 4
    for bad in ({"within": "o"}, {"within": "l", "type": "inner"}):
        with pytest.raises(SpecError):
            parse_spec({**spec, "joins": [spec["joins"][0], {**lookup, **bad}]})
