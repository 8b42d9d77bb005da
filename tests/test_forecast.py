"""Forecast laws and a holdout backtest against the seasonal-naive forecast."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators import forecast
from storelens.plans import reports


def test_planted_weekly_pattern_is_found():
    rng = np.random.default_rng(7)
    days = pd.Series([dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(140)])
    weekly = np.array([5.0, 5.0, 5.0, 5.0, 12.0, 20.0, 9.0])
    y = np.array([weekly[d.weekday()] for d in days]) + rng.normal(0, 0.5, len(days))
    row = forecast.fit_series("P", days, y)
    assert row["seasonal_periods"] == ["WEEKLY"]
    out = forecast.forecast_model(row, 14, 0.9)
    for r in out:
        expected = weekly[r["forecast_timestamp"].date().weekday()]
        assert abs(r["forecast_value"] - expected) < 2.0
    assert all(r["prediction_interval_lower_bound"] <= r["forecast_value"] <= r["prediction_interval_upper_bound"]
               for r in out)


def test_short_and_constant_series_fall_back_to_mean():
    days = pd.Series([dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(60)])
    row = forecast.fit_series("P", days, np.zeros(60))
    assert (row["p"], row["d"], row["q"]) == (0, 0, 0)
    assert forecast.forecast_model(row, 3, 0.9)[0]["forecast_value"] == 0.0


def test_forecast_laws_and_backtest(spark, data_dir):
    dense = reports.demand_training_data(spark, os.path.join(data_dir, "sf0.01"))
    daily = dense.groupBy("product_id", "sales_date").agg(F.sum("daily_units_sold").alias("y")).cache()
    last = daily.agg(F.max("sales_date")).first()[0]
    cut = last - dt.timedelta(days=14)
    train = daily.filter(F.col("sales_date") <= F.lit(cut)).withColumnRenamed("y", "daily_units_sold")
    models = forecast.train_demand_model(train).cache()
    fc = forecast.forecast_demand(models, 14, 0.9).cache()
    products = models.count()
    assert fc.count() == products * 14
    assert fc.filter(~((F.col("prediction_interval_lower_bound") <= F.col("forecast_value"))
                       & (F.col("forecast_value") <= F.col("prediction_interval_upper_bound")))).count() == 0
    w = Window.partitionBy("product_id").orderBy("forecast_timestamp")
    drops = fc.withColumn("_prev", F.lag("standard_error").over(w)).filter(F.col("standard_error") < F.col("_prev") - 1e-12)
    assert drops.count() == 0
    test = daily.filter(F.col("sales_date") > F.lit(cut))
    pred = fc.select("product_id", F.to_date("forecast_timestamp").alias("sales_date"), "forecast_value")
    naive = daily.select("product_id", F.date_add("sales_date", 7).alias("sales_date"), F.col("y").alias("naive"))
    r = test.join(pred, ["product_id", "sales_date"]).join(naive, ["product_id", "sales_date"]).agg(
        F.avg(F.abs(F.col("y") - F.col("forecast_value"))).alias("model"),
        F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive")).first()
    assert r.model <= 1.1 * r.naive


def test_forecast_summaries_agree_with_the_dashboard(spark, data_dir):
    from storelens.operators import quality
    from storelens.plans import forecasting
    root = os.path.join(data_dir, "sf0.01")
    dash = forecasting.dashboard_of(spark, root).cache()
    regional = forecast.regional_demand_forecast(dash, reports.demand_features(spark, root))
    # A product id repeated in the product table repeats its dashboard rows, and each row is split alike.
    rows = dash.groupBy("product_id", "forecast_date").agg(F.count(F.lit(1)).alias("n"))
    shares = regional.groupBy("product_id", "forecast_date").agg(F.sum("regional_share").alias("s")).join(
        rows, ["product_id", "forecast_date"])
    assert shares.filter(F.abs(F.col("s") - F.col("n")) > 1e-9).count() == 0
    back = regional.groupBy("product_id", "forecast_date").agg(F.sum("forecasted_units").alias("u"))
    joined = dash.groupBy("product_id", "forecast_date").agg(F.sum("forecasted_units").alias("d")).join(
        back, ["product_id", "forecast_date"])
    assert joined.filter(F.abs(F.col("u") - F.col("d")) > 1e-6).count() == 0
    summary = forecast.forecast_category_summary(dash)
    assert abs(summary.agg(F.sum("forecasted_units")).first()[0]
               - dash.agg(F.sum("forecasted_units")).first()[0]) < 0.01 * summary.count() + 1e-6
    done = quality.forecast_completeness(dash).first()
    last = reports.demand_training_data(spark, root).agg(F.max("sales_date")).first()[0]
    assert done.forecast_days == 14 and done.first_forecast_date == last + dt.timedelta(days=1)


def test_zero_filled_days_are_spread_over_tasks(spark):
    day = dt.date(2026, 1, 1)
    sold = [(f"p{p}", day + dt.timedelta(days=d), 2) for p in range(20) for d in (p, p, 49)] + [("p0", None, 1), (None, day, 1)]
    dense = forecast.sparse_to_dense(spark.createDataFrame(sold, "product_id string, sales_date date, daily_units_sold long"), 100)
    assert dense.rdd.getNumPartitions() >= 10
    units = {(r.product_id, (r.sales_date - day).days): r.daily_units_sold for r in dense.collect()}
    assert units == {(f"p{p}", d): 4 if d == p else 2 if d == 49 else 0 for p in range(20) for d in range(p, 50)}
