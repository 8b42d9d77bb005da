"""KPI marts and feature tables of the enterprise and basic flows.

The enterprise marts read enterprise_sales_clean, the basic ones the
point-of-sale feed. All are single `groupBy` aggregations with map-side
partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.exprs import count_distinct, date_lit, days_between, is_true, money_sum, safe_div, utc_date
from storelens.operators.lookups import lookup
from storelens.operators.silver import inventory_status


def daily_sales_kpi(sales_clean: DataFrame) -> DataFrame:
    """Basic daily sales by region, store and category, over the undeduplicated clean feed."""
    s = sales_clean.withColumn("sales_date", utc_date("transaction_ts"))
    return s.groupBy("sales_date", "region", "store_id", "category").agg(
        money_sum("net_sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_units_sold"),
        count_distinct("transaction_id").alias("total_transactions"),
        F.avg(F.col("net_sales_amount").cast("double")).alias("avg_transaction_value"))


def daily_store_kpi(sales_dedup: DataFrame) -> DataFrame:
    """Basic daily revenue, units and transactions per region and store, over deduplicated sales."""
    return sales_dedup.groupBy("transaction_date", "region", "store_id").agg(
        money_sum("net_sales").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count_distinct("transaction_id").alias("total_transactions"),
        F.avg(F.col("net_sales").cast("double")).alias("avg_transaction_value"))


EXEC_KEYS = ["sales_date", "region", "store_id", "store_name", "category", "brand"]


def executive_sales_kpi(esc: DataFrame) -> DataFrame:
    """Twelve sales measures by day, region, store, category and brand."""
    agg = esc.groupBy(*EXEC_KEYS).agg(
        count_distinct("transaction_id").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount").alias("total_discount"),
        money_sum("tax").alias("total_tax"),
        money_sum("net_sales").alias("net_sales"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("gross_profit").alias("gross_profit"),
        F.avg(F.col("total_amount").cast("double")).alias("average_order_value"),
        F.count_if(F.col("is_returned")).alias("return_count"))
    return agg.select(*EXEC_KEYS, "total_orders", "unique_customers", "total_quantity_sold", "gross_sales",
                      "total_discount", "total_tax", "net_sales", "total_revenue", "gross_profit",
                      safe_div("gross_profit", "net_sales").alias("gross_margin"), "average_order_value",
                      "return_count")


CUSTOMER_KPI_KEYS = ["customer_id", "customer_name", "loyalty_tier", "gender", "age", "customer_city",
                     "customer_state"]


def customer_kpi(esc: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Spend, recency and churn band per buying customer."""
    agg = esc.groupBy(*CUSTOMER_KPI_KEYS).agg(
        count_distinct("transaction_id").alias("total_orders"),
        money_sum("total_amount").alias("customer_lifetime_value"),
        F.avg(F.col("total_amount").cast("double")).alias("average_spend"),
        F.max("sales_date").alias("last_purchase_date"))
    days = days_between(date_lit(as_of), "last_purchase_date")
    band = (F.when(days > 120, "High Churn Risk").when(days > 60, "Medium Churn Risk").otherwise("Low Churn Risk"))
    return agg.select(*CUSTOMER_KPI_KEYS, "total_orders", "customer_lifetime_value", "average_spend",
                      "last_purchase_date", days.alias("days_since_last_purchase"), band.alias("churn_risk_segment"))


def inventory_health_kpi(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock status and reorder flag for every snapshot row, with store and product names."""
    out = lookup(inventory, stores, "store_id", "store_id", {"store_name": "store_name", "region": "region"})
    out = lookup(out, products, "product_id", "product_id",
                 {"product_name": "product_name", "category": "category", "brand": "brand"})
    stock, level = F.col("current_stock"), F.col("reorder_level")
    return out.select(
        "store_id", "store_name", "region", "product_id", "product_name", "category", "brand", "current_stock",
        "warehouse_stock", "reorder_level",
        inventory_status(stock, level, ("Stock Out", "Understock", "Overstock", "Healthy")).alias("inventory_status"),
        is_true(stock < level).alias("reorder_required"))


PRODUCT_KEYS = ["product_id", "product_name", "category", "sub_category", "brand"]


def product_performance_kpi(esc: DataFrame) -> DataFrame:
    """Sales, profit, margin, returns and a velocity band per product."""
    agg = esc.groupBy(*PRODUCT_KEYS).agg(
        F.sum("quantity").alias("total_units_sold"),
        money_sum("net_sales").alias("total_net_sales"),
        money_sum("gross_profit").alias("total_profit"),
        F.count_if(F.col("is_returned")).alias("return_count"))
    units = F.col("total_units_sold")
    velocity = F.when(units >= 200, "Fast Moving").when(units >= 50, "Medium Moving").otherwise("Slow Moving")
    return agg.select(*PRODUCT_KEYS, "total_units_sold", "total_net_sales", "total_profit",
                      safe_div("total_profit", "total_net_sales").alias("margin_percent"), "return_count",
                      velocity.alias("product_velocity"))


def demand_features(esc: DataFrame) -> DataFrame:
    """Daily units and revenue per product and region; days without sales have no row."""
    return esc.groupBy("sales_date", "product_id", "product_name", "category", "region").agg(
        F.sum("quantity").alias("daily_units_sold"), money_sum("total_amount").alias("daily_revenue"))


def churn_features(esc: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Six churn features per customer and a recency label (1 when more than 120 days)."""
    agg = esc.groupBy("customer_id").agg(
        count_distinct("transaction_id").alias("order_count"),
        money_sum("total_amount").alias("lifetime_value"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.max("sales_date").alias("_last"),
        count_distinct("category").alias("category_diversity"),
        F.count_if(F.col("is_returned")).alias("return_count"))
    recency = days_between(date_lit(as_of), "_last")
    return agg.select("customer_id", "order_count", "lifetime_value", "avg_order_value",
                      recency.alias("recency_days"), "category_diversity", "return_count",
                      F.when(recency > 120, 1).otherwise(0).cast("int").alias("churn_label"))


def recommendation_features(esc: DataFrame) -> DataFrame:
    """Purchase rows, quantity and spend per customer and product."""
    return esc.groupBy("customer_id", "product_id", "product_name", "category").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("total_spend"))
