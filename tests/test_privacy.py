"""Anonymising a lake: no file keeps what was removed, and a second run changes nothing."""

import glob

import duckdb

from tillroll.plans import privacy

CUTOFF = "2025-06-30 03:00:00"


def test_no_file_of_the_lake_holds_removed_values(spark, sf001, lake):
    history = privacy.anonymise_inactive_customers(spark, sf001, CUTOFF, lake)
    inactive = {r.customer_id for r in lake.read("runs", "inactive_customers").collect()}
    con = duckdb.connect()
    landed = con.execute(f"select distinct customer_id, email, phone from '{sf001}/cdc_customers.parquet'").fetchall()
    kept = {v for i, *values in landed if i not in inactive for v in values}
    removed = {v for i, *values in landed if i in inactive for v in values} - kept - {None, ""}
    assert len(removed) > 10
    root = lake.root.removeprefix("file:")
    files = glob.glob(f"{root}/**/*.parquet", recursive=True)
    assert len(files) > 20
    for file in files:
        text = [c for c, kind, *_ in con.execute(f"describe select * from '{file}'").fetchall() if kind == "VARCHAR"]
        for column in text:
            assert not removed & {v for v, in con.execute(f"select distinct {column} from '{file}'").fetchall()}, (file, column)
    assert lake.read("bronze", "reviews").where("customer_id is null").count() > 0

    before = {t: lake.write("test", t[1], lake.read(*t)) for t in privacy.PERSONAL}
    assert privacy.anonymise(lake, CUTOFF) == []
    for t, rows in before.items():
        after = lake.read(*t).select(rows.columns)
        assert rows.exceptAll(after).isEmpty() and after.exceptAll(rows).isEmpty()
    assert history.columns[:5] == ["customer_id", "first_name", "last_name", "email", "phone"]


def test_versions_of_earlier_runs_are_left_to_their_owner(spark, lake):
    other = type(lake)(spark, lake.root)
    other.write("bronze", "customers", spark.range(1))
    lake.write("bronze", "customers", spark.range(2))
    lake.write("bronze", "customers", spark.range(3))
    assert lake.remove_older("bronze", "customers") == [f"{lake.root}/bronze/customers/v=000001"]
    assert lake.read("bronze", "customers").count() == 3 and lake.version_count("bronze", "customers") == 2
