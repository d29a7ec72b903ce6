"""Releases, deletions, sandboxes, change feeds and account groups: what their SQL doesn't show."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.groups import connected_groups
from tillroll.operators.quality import Check
from tillroll.plans import comparisons, ingestion, release, retail
from tillroll.plans.deletions import sync_deletions
from tillroll.plans.gold import build_obt, lakehouse_first_load
from tillroll.plans.staging import build_stg_products
from tillroll.sources.landing import SOURCE_TABLES

CUT = "2026-07-01 06:00:00"


def test_release_passes_all_checks_and_accounts_for_every_row(spark, sf001, lake):
    release.trusted_release(spark, sf001, lake=lake)
    published = release.published_release(lake)
    checks = published.read("gates", "checks").collect()
    assert len(checks) == 29 and {r.status for r in checks} == {"pass"}
    for t in SOURCE_TABLES:
        name = f"stg_{t.name}"
        withheld = lake.read("quarantine", name)
        assert published.read("silver_t", name).unionByName(withheld.drop("broken_rules")).exceptAll(lake.read("silver_t", name)).isEmpty()
        assert published.read("silver_t", name).count() + withheld.count() == lake.read("silver_t", name).count()
    assert lake.read("quarantine", "stg_order_items").count() > 0


def test_failed_release_leaves_the_published_one(spark, sf001, lake, monkeypatch):
    release.trusted_release(spark, sf001, lake=lake)
    before = release.published_release(lake).root
    monkeypatch.setattr(retail, "fact_checks", lambda: [Check("fact_orders", "quantity", "range", min_value=10**6)])
    with pytest.raises(release.ReleaseRefused, match="fact_orders.quantity"):
        release.trusted_release(spark, sf001, lake=lake)
    assert release.published_release(lake).root == before


def test_deletions_reach_every_layer_once(spark, sf001, lake):
    lakehouse_first_load(spark, sf001, lake=lake)
    source = {t.name: lake.read("bronze", t.name) for t in SOURCE_TABLES}
    source["orders"] = source["orders"].where("order_id % 3 > 0")
    source["products"] = source["products"].where("product_id <> 1")
    report = {r.table_name: r for r in sync_deletions(lake, source, CUT).collect()}
    assert len(report) == 19
    assert all(r.rows_before - r.rows_removed == r.rows_after for r in report.values())
    assert report["orders"].rows_removed > 0 and report["obt"].rows_removed > 0
    # The lines still exist at the source, so the fact keeps them.
    assert report["fact_orders"].rows_removed == report["order_items"].rows_removed == 0
    assert report["dim_products"].versions_closed == 1 and report["dim_stores"].versions_closed == 0
    closed = lake.read("gold", "dim_orders").where(f"valid_to = timestamp_ntz '{CUT}'")
    assert closed.count() == report["dim_orders"].versions_closed == closed.where("order_id % 3 = 0").count() > 0
    again = sync_deletions(lake, source, "2026-07-02 06:00:00").collect()
    assert {(r.rows_removed, r.versions_closed) for r in again} == {(0, 0)}


def test_change_feed_turns_the_earlier_table_into_the_later(spark):
    columns = "order_item_id long, b string, a int"
    before = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "gone", 3), (4, None, None)], columns)
    after = spark.createDataFrame([(1, "X", 9), (2, None, 2), (4, "", None), (5, None, None)], columns)
    rows = {r.order_item_id: tuple(r)[1:] for r in comparisons.line_changes(before, after).collect()}
    assert rows == {1: ("update", ["a", "b"], "X", 9), 3: ("delete", None, "gone", 3), 4: ("update", ["b"], "", None),
                    5: ("insert", None, None, None)}


def test_change_feed_stores_unchanged_lines_once(spark, sf001, lake):
    comparisons.obt_change_feed(spark, sf001, lake=lake)
    stored = spark.read.parquet(lake.table_dir("silver_b", "obt"))
    assert stored.count() < 1.5 * stored.select("order_item_id").distinct().count()
    # The lake shows the later state.
    for layer, name, now in (("silver_b", "obt", build_obt(spark, sf001)),
                             ("silver_t", "stg_products", build_stg_products(spark, sf001).drop("processed_at"))):
        read = lake.read(layer, name).select(now.columns)
        assert read.exceptAll(now).isEmpty() and now.exceptAll(read).isEmpty()


def test_change_feed_finds_lookups_that_came_or_went(spark, tmp_path):
    first, second = "2026-05-01 03:00:00", "2026-06-01 03:00:00"
    landed = {
        "stores": [(1, "Old", first), (1, "New", second), (2, "Same", first)],
        "customers": [(1, "Late", second), (2, "Known", first)],
        "employees": [(1, "Eve", first)],
        "products": [(1, "Lamp", 5, first), (1, "Lamp", 0, second), (2, "Cup", 5, first), (2, "Cup", 6, second)],
        "orders": [(1, 1, 2, first), (2, 2, 1, first), (3, 2, 2, first), (4, 2, 2, second)],
        "order_items": [(1, 1, 2, 1, first), (2, 2, 2, 1, first), (3, 3, 1, 1, first), (4, 3, 2, 1, first), (5, 4, 2, 1, second),
                        (6, 3, 2, 1, first), (6, 3, 2, 0, second)],
    }
    names = {"stores": "store_id, store_name", "customers": "customer_id, first_name", "employees": "employee_id, first_name",
             "products": "product_id, product_name, unit_price", "orders": "order_id, customer_id, store_id",
             "order_items": "order_item_id, order_id, product_id, quantity"}
    for t in SOURCE_TABLES:
        columns = [*names[t.name].split(", "), "extracted_at"]
        rows = [{"unit_price": 1, **dict(zip(columns, row))} for row in landed[t.name]]
        spark.createDataFrame([tuple(str(r[f]) if f in r else None for f in t.schema.names) for r in rows],
                              ", ".join(f"{f} string" for f in t.schema.names)).select(
            *[F.col(f.name).cast(f.dataType) for f in t.schema]).write.parquet(f"{tmp_path}/cdc_{t.name}.parquet")
    feed = {r.order_item_id: r for r in comparisons.obt_change_feed(spark, str(tmp_path), first, second).collect()}
    assert {k: (r.change, r.changed_columns) for k, r in feed.items()} == {
        1: ("update", ["customer_first_name", "customer_id"]), 2: ("update", ["store_name"]),
        3: ("update", ["product_id", "product_name"]), 5: ("insert", None), 6: ("delete", None)}
    assert feed[1].customer_first_name == "Late" and feed[3].product_id is None and feed[6].quantity == 1


def test_dropped_sandbox_leaves_no_database(spark, sf001, lake):
    report = ingestion.sandbox_clone(spark, sf001, sandbox="short_lived", lake=lake, drop=True)
    assert all(r.same_content for r in report.collect())
    assert not spark.catalog.databaseExists("short_lived")


def test_ordered_extract_is_oldest_first(spark, sf001):
    times = [r.updated_at for r in ingestion.cdc_ordered_extract(spark, sf001).collect()]
    assert len(times) > 1 and times == sorted(times)


def test_groups_follow_chains_and_shared_values(spark, lake):
    rng = random.Random(7)
    ids = rng.sample(range(1000), 300)
    held = {(a, f"chain{i}") for i, pair in enumerate(zip(ids[:60], ids[1:60], strict=False)) for a in pair}
    held |= {(a, "everybody's") for a in ids[60:160]} | {(rng.choice(ids[160:]), f"v{rng.randrange(120)}") for _ in range(150)}
    group = {a: a for a, _ in held}
    changed = True
    while changed:
        changed = False
        for value in {v for _, v in held}:
            members = [a for a, v in held if v == value]
            low = min(group[a] for a in members)
            changed |= any(group[a] != low for a in members)
            group.update(dict.fromkeys(members, low))
    found = connected_groups(spark.createDataFrame(sorted(held), "id long, v string"), "id", "v", lake)
    linked = {r.id: r.group_id for r in found.collect()}
    assert {a: linked.get(a, a) for a in group} == group
    assert connected_groups(spark.createDataFrame([], "id long, v string"), "id", "v", lake).isEmpty()
