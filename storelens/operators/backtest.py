"""How good the demand forecasts are: the last known days forecast from the days before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.exprs import is_true, safe_div
from storelens.operators.forecast import forecast_demand, train_demand_model
from storelens.sources.sinks import materialize


def demand_forecast_backtest(series: DataFrame, horizon: int = 14, confidence: float = 0.90) -> DataFrame:
    """Forecast errors per product over the last `horizon` days of a dense daily series.

    Models see only earlier days. `naive_absolute_error` is the error of repeating the last week before the forecast,
    `wape` the absolute error over the units sold (null without sales), and `interval_coverage` the share of days whose
    units lie in the prediction interval. Forecasts below 0 count as 0.
    """
    daily = materialize(series.groupBy("product_id", "sales_date").agg(F.sum("daily_units_sold").alias("units")),
                        "daily_units")
    last = daily.agg(F.max("sales_date")).first()[0]
    cut = F.date_sub(F.lit(last).cast("date"), horizon)
    models = train_demand_model(daily.filter(F.col("sales_date") <= cut), units_col="units")
    forecasts = forecast_demand(models, horizon, confidence).select(
        "product_id", F.to_date("forecast_timestamp").alias("sales_date"), "forecast_value",
        F.col("prediction_interval_lower_bound").alias("lower"), F.col("prediction_interval_upper_bound").alias("upper"))

    same_weekday = F.date_add(cut, (F.datediff("sales_date", cut) - 1) % 7 - 6)
    week = daily.filter(F.col("sales_date").between(F.date_sub(cut, 6), cut)).select(
        "product_id", F.col("sales_date").alias("weekday"), F.col("units").alias("naive"))
    days = (daily.filter(F.col("sales_date") > cut).withColumn("weekday", same_weekday)
            .join(week, ["product_id", "weekday"], "left").join(forecasts, ["product_id", "sales_date"], "left"))
    forecast = F.greatest("forecast_value", F.lit(0.0))
    errors = days.groupBy("product_id").agg(
        F.sum("units").alias("actual_units"), F.sum(forecast).alias("forecast_units"),
        F.sum(F.abs(forecast - F.col("units"))).alias("absolute_error"),
        F.sum(F.abs(F.coalesce("naive", F.lit(0)) - F.col("units"))).alias("naive_absolute_error"),
        F.avg(is_true(F.col("units").between(F.col("lower"), F.col("upper"))).cast("int")).alias("interval_coverage"))
    return errors.select("product_id", "actual_units", "forecast_units", "absolute_error", "naive_absolute_error",
                         safe_div("absolute_error", "actual_units").alias("wape"), "interval_coverage")
