"""Forecast the units that each store sells of each product category in the coming weeks.

A linear model learns, from every past week and for every distance up to the
horizon, how the units of a later week follow from the averages of the weeks
before.  Series are short (one row per store, category and week), whatever the
number of order lines.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import normalized
from tillroll.plans.context import JobContext

WEEKS = 4
# The units of the last so many weeks, on average, are what the model knows of a series.
SPANS = (1, 4, 13, 52)
FEATURES = [f"last_{n}" for n in SPANS]


def weekly_units(wide: DataFrame) -> DataFrame:
    """Units per store, category and week (its Monday); text case and blanks don't split a category, null is one of its own."""
    return wide.where("store_id is not null and order_date is not null").groupBy(
        "store_id", normalized("product_category").alias("category"), F.date_trunc("week", "order_date").cast("date").alias("week")
    ).agg(F.sum("quantity").cast("bigint").alias("units"))


def series(units: DataFrame, last_week: Column) -> DataFrame:
    """``units`` with a row for every week up to ``last_week``, without gaps, and the averages of the weeks up to each."""
    first = units.agg(F.min("week")).scalar()
    pair = ["store_id", "category"]
    # A week without sales counts as 0; the zero rows are added up with the others, so null categories need no join.
    zeros = units.select(pair).distinct().select(*pair, F.explode(F.sequence(first, last_week, F.expr("interval 7 days"))).alias("week"))
    full = units.unionByName(zeros.withColumn("units", F.lit(0).cast("bigint"))).groupBy(*pair, "week").agg(F.sum("units").alias("units"))
    weeks = Window.partitionBy(*pair).orderBy("week")
    return full.select("*", *[F.avg("units").over(weeks.rowsBetween(1 - n, 0)).alias(name) for n, name in zip(SPANS, FEATURES, strict=True)])


def forecast(units: DataFrame, first_week: str, weeks: int = WEEKS) -> DataFrame:
    """Predict store_id, category, week and forecast_units for ``weeks`` weeks from the Monday ``first_week`` on.

    Only the rows of ``units`` before that are looked at.  With less history
    than the horizon needs, the average of the last weeks is the forecast.
    """
    first = date.fromisoformat(first_week)
    last_week = F.lit(first - timedelta(weeks=1))
    known = series(units.where(F.col("week") < F.lit(first)), last_week)
    order = Window.partitionBy("store_id", "category").orderBy("week")
    later = F.array(*[F.struct(F.lit(n).alias("ahead"), F.lead("units", n).over(order).cast("double").alias("label"))
                      for n in range(1, weeks + 1)])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known.withColumn("_later", later))
    rows = rows.select("store_id", "category", "week", "last_13", "features", F.inline("_later"))
    past, coming = rows.where("label is not null"), rows.where(F.col("week") == last_week)
    if past.isEmpty():
        predicted = coming.withColumn("prediction", F.col("last_13"))
    else:
        predicted = LinearRegression(regParam=0.01).fit(past).transform(coming)
    return predicted.select("store_id", "category", F.date_add("week", F.col("ahead") * 7).alias("week"),
                            F.greatest("prediction", F.lit(0.0)).alias("forecast_units"))


def store_demand_forecast(spark: SparkSession, root: str, first_week: str = "2026-06-01", lake=None) -> DataFrame:
    """Forecasts of four weeks beside what was sold in them, for every store and category seen before."""
    c = JobContext(spark, root, lake=lake, label="forecast")
    units = c.lake.write("gold", "weekly_units", weekly_units(c.obt))
    actual = units.select(F.col("store_id").alias("_store"), F.col("category").alias("_category"), F.col("week").alias("_week"), F.col("units"))
    found = forecast(units, first_week)
    return found.join(
        actual, (found.store_id == F.col("_store")) & found.category.eqNullSafe(F.col("_category")) & (found.week == F.col("_week")), "left"
    ).select("store_id", "category", "week", "forecast_units", F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))
