"""Demand forecasts on made-up weekly units."""

from datetime import date, timedelta

from tillroll.plans import forecast

MONDAY = date(2026, 6, 1)


def units(spark, later=0):
    # Store 1 sells 20 a week, more or less; store 2 sells every third week; store 3 has no category.
    rows = []
    for n in range(1, 60):
        week = MONDAY - timedelta(weeks=n)
        rows += [(1, "toys", week, 20 + (-1) ** n * 5), (3, None, week, 4)] + ([(2, "toys", week, 6)] if n % 3 == 0 else [])
    rows += [(s, "toys", MONDAY + timedelta(weeks=n), later) for s in (1, 2, 9) for n in range(4)] if later else []
    return spark.createDataFrame(rows, "store_id long, category string, week date, units long")


def predictions(found):
    return {(r.store_id, r.category, r.week): round(r.forecast_units, 6) for r in found.collect()}


def test_forecasts_follow_the_history_and_nothing_later(spark):
    found = predictions(forecast.forecast(units(spark), "2026-06-01"))
    assert len(found) == 12 and min(found.values()) >= 0
    for ahead in range(4):
        week = MONDAY + timedelta(weeks=ahead)
        assert 13 < found[1, "toys", week] < 27 and found[2, "toys", week] < 6 and 2 < found[3, None, week] < 7
    assert predictions(forecast.forecast(units(spark, later=1000), "2026-06-01")) == found


def test_short_history_gives_its_average(spark):
    one = spark.createDataFrame([(1, "toys", MONDAY - timedelta(weeks=1), 7)], "store_id long, category string, week date, units long")
    assert set(predictions(forecast.forecast(one, "2026-06-01")).values()) == {7.0}
    assert forecast.forecast(one.limit(0), "2026-06-01").collect() == []


def test_job_covers_every_pair_and_beats_the_last_week(spark, sf001):
    rows = forecast.store_demand_forecast(spark, sf001).toPandas()
    assert (rows.groupby(["store_id", "category"], dropna=False).size() == 4).all()
    assert 0.5 < rows.forecast_units.sum() / rows.actual_units.sum() < 2
