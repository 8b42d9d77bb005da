"""Ready-to-run dashboard datasets over a folder of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens import DEFAULT_AS_OF
from storelens.operators import dashboards, features, forecast, insights
from storelens.plans import forecasting, models, reports
from storelens.plans.reports import AsOf
from storelens.plans.tables import Sources
from storelens.sources.sinks import materialize


def executive_dashboard(spark: SparkSession, root: str, filters: dict | None = None,
                        date_range: tuple | None = None) -> DataFrame:
    """Headline sales KPIs overall and by date, region, store, category and brand."""
    return dashboards.executive_dashboard(reports.enterprise_sales_clean(spark, root), filters, date_range)


def inventory_dashboard(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    """Status and reorder counts with warehouse stock overall and by region, store and product."""
    return dashboards.inventory_dashboard(reports.inventory_health_kpi(spark, root), filters)


def customer_dashboard(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                       filters: dict | None = None) -> DataFrame:
    """Customers, value, spend and churn risk overall and by tier, risk, state, gender and orders."""
    return dashboards.customer_dashboard(reports.customer_kpi(spark, root, as_of), filters)


def product_dashboard(spark: SparkSession, root: str, filters: dict | None = None, k: int = 10) -> DataFrame:
    """Totals, top products, velocity mix, category and brand shares and returns by product.

    The product KPI rows (one per product) feed seven sections, so they are written once and read back.
    """
    perf = materialize(reports.product_performance_kpi(spark, root), "product_performance_kpi")
    return dashboards.product_dashboard(perf, filters, k)


def insights_dashboard(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Regional forecasts, churn risk bands and recommendation edges with lift in one table."""
    return dashboards.insights_dashboard(forecasting.regional_demand_forecast(spark, root),
                                         models.churn_retention_actions(spark, root, as_of), _recommendations(spark, root))


def insights_filter_kpis(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Forecasts, churn risk and recommendations overall and by product, region, category and customer segment."""
    forecasts = materialize(forecasting.demand_forecast_dashboard(spark, root), "demand_forecast_dashboard")
    regional = forecast.regional_demand_forecast(forecasts, reports.demand_features(spark, root))
    return insights.insights_filter_kpis(forecasts, regional, models.churn_retention_actions(spark, root, as_of),
                                         _recommendations(spark, root))


def _recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Product recommendations with their lift but without names, which take most of the room."""
    esc = Sources(spark, root).enterprise_sales_clean
    baskets = materialize(features.purchase_baskets(esc, features.RECOMMENDATION_ATTRS), "purchase_baskets")
    recommendations = features.recommendations_with_lift(esc, baskets=baskets)
    return materialize(recommendations.drop("product_name", "recommended_product_name", "recommended_category"), "recommendations")
