"""Ready-to-run demand forecasting reports over a folder of bronze tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import backtest, forecast, quality
from storelens.plans import reports
from storelens.plans.tables import Sources
from storelens.sources.bronze import read_bronze
from storelens.sources.sinks import materialize


def training_series(spark: SparkSession, root: str) -> DataFrame:
    """The dense demand series, written once so that the fit and its checks read files."""
    return materialize(reports.demand_training_data(spark, root), "demand_training_data")


def fitted_models(spark: SparkSession, root: str, holidays=None, series: DataFrame | None = None) -> DataFrame:
    """The per-product model table fitted on the dense demand series, written once."""
    series = series if series is not None else training_series(spark, root)
    return materialize(forecast.train_demand_model(series, holidays), "demand_models")


def train_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """One fitted demand model per product: order, drift, AIC, variance and training span."""
    return forecast.model_summary(fitted_models(spark, root))


def evaluate_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostics of each product's chosen demand model."""
    return forecast.evaluate_demand_model(fitted_models(spark, root))


def demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors per product over the last 14 known days."""
    return backtest.demand_forecast_backtest(reports.demand_training_data(spark, root))


def forecast_demand(spark: SparkSession, root: str, horizon: int = 14, confidence: float = 0.90) -> DataFrame:
    """Daily point forecasts with prediction intervals for each product, written with the time of the run."""
    forecasts = forecast.forecast_demand(fitted_models(spark, root), horizon, confidence)
    return _written(forecasts, f"product_demand_forecast_{horizon}_day")


def _written(forecasts: DataFrame, table: str) -> DataFrame:
    """`forecasts` as read back from a new table that also has their prediction timestamp."""
    return materialize(forecasts.withColumn("prediction_timestamp", F.current_timestamp()), table).select(*forecasts.columns)


def holiday_calendar(spark: SparkSession, root: str, region: str = "IN") -> list[dt.date]:
    """The distinct holidays of a calendar region; a few dates a year."""
    rows = read_bronze(spark, root, "holidays_raw").filter((F.col("region") == region) & F.col("holiday_date").isNotNull())
    return sorted(row[0] for row in rows.select("holiday_date").distinct().collect())


def holiday_demand_forecast(series: DataFrame, holidays: list[dt.date], horizon: int = 14,
                            confidence: float = 0.90) -> DataFrame:
    """Daily forecasts per product that learn what past holidays did to demand and apply it to coming ones.

    `holiday_effect` is the part of the forecast that is there because of the holiday, 0 on other days.
    """
    models = materialize(forecast.train_demand_model(series, holidays), "holiday_demand_models")
    day = F.to_date("forecast_timestamp")
    forecasts = forecast.forecast_demand(models, horizon, confidence, holidays).withColumn("is_holiday", day.isin(holidays))
    effects = models.select("product_id", F.coalesce("holiday_effect", F.lit(0.0)).alias("_effect"))
    return _written(forecasts.join(effects, "product_id").select(
        "product_id", day.alias("forecast_date"), "is_holiday",
        F.when(F.col("is_holiday"), F.col("_effect")).otherwise(0.0).alias("holiday_effect"), "forecast_value",
        F.col("prediction_interval_lower_bound").alias("forecast_lower_bound"),
        F.col("prediction_interval_upper_bound").alias("forecast_upper_bound")), "holiday_demand_forecast")


def forecast_demand_7_day(spark: SparkSession, root: str) -> DataFrame:
    """Legacy 7-day forecast at 80% from the sparse per-region feature table, summed and zero-filled."""
    series = forecast.sparse_to_dense(materialize(reports.demand_features(spark, root), "demand_features"))
    models = forecast.train_demand_model(series)
    out = forecast.forecast_demand(models, horizon=7, confidence=0.80)
    return out.select("product_id", "forecast_timestamp", "forecast_value", "prediction_interval_lower_bound",
                      "prediction_interval_upper_bound", "confidence_level")


def dashboard_of(spark: SparkSession, root: str, forecasts: DataFrame | None = None) -> DataFrame:
    """The forecast dashboard over the given or freshly fitted forecasts."""
    src = Sources(spark, root)
    training = training_series(spark, root)
    last = training.agg(F.max("sales_date")).first()[0]
    if forecasts is None:
        forecasts = forecast.forecast_demand(fitted_models(spark, root, series=training))
    return forecast.demand_forecast_dashboard(forecasts, src.products, src.latest_inventory_position, last)


def demand_forecast_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Forecast units and revenue per product and day against stock, with cover and risk."""
    return dashboard_of(spark, root)


def forecast_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Forecast units, revenue and high-risk products by day and category."""
    return forecast.forecast_category_summary(dashboard_of(spark, root))


def forecast_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Rows, products, days and date range of the forecast dashboard."""
    return quality.forecast_completeness(dashboard_of(spark, root))


def regional_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each product's daily forecast split across regions by its historical share."""
    return forecast.regional_demand_forecast(dashboard_of(spark, root), reports.demand_features(spark, root))
