"""Gold marts over the silver tables: customers, stores, inventory, returns, promotions, supply chain.

Each mart aggregates its facts per key first and only then joins to its
dimension, so joins see one row per key. Distinct counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exprs import count_distinct, date_lit, days_between, is_true, money_sum, safe_div, \
    strict_greatest, strict_least
from storelens.operators.latest import aggregate_with_latest


def _zero(c: str, dtype: str = "long") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


def customer_360(customers: DataFrame, sales: DataFrame, returns: DataFrame, behavior: DataFrame,
                 as_of: dt.date | str) -> DataFrame:
    """One profile per customer row and behaviour row: sales, returns, behaviour, recency and segments.

    `sales` is sales_unified_clean, `returns` returns_events_clean and
    `behavior` customer_behavior_summary.
    """
    latest_cat = F.max_by(F.col("category"),
                          F.when(F.col("category").isNotNull(),
                                 F.struct("sales_date", "transaction_timestamp", "transaction_id")))
    s = aggregate_with_latest(sales, ["customer_id"], [
        count_distinct("transaction_id").alias("total_orders"),
        F.sum("quantity").alias("total_units_purchased"),
        money_sum("total_amount").alias("customer_lifetime_value"),
        money_sum("gross_profit").alias("customer_lifetime_profit"),
        F.avg(F.col("total_amount").cast("double")).alias("average_order_value"),
        count_distinct("product_id").alias("unique_products_purchased"),
        count_distinct("category").alias("unique_categories_purchased"),
        F.min("sales_date").alias("first_purchase_date"),
        F.max("sales_date").alias("last_purchase_date"),
        F.lit(True).alias("_has_sales")], latest_cat.alias("latest_category"))
    r = returns.groupBy("customer_id").agg(
        count_distinct("return_id").alias("total_returns"),
        F.sum("return_quantity").alias("total_return_quantity"),
        money_sum("completed_refund_amount").alias("total_refund_amount"))
    b = behavior.select(F.col("customer_id").alias("_bid"), "total_customer_events", "product_view_count",
                        "add_to_cart_count", "checkout_started_count", "session_count", "unique_products_viewed",
                        "latest_channel", "latest_device_type", "view_to_cart_rate", "cart_to_checkout_rate",
                        F.col("loyalty_tier").alias("_btier"))
    base = customers.select("customer_id", "customer_name", "gender", "age", "city", "state", "loyalty_tier",
                            "joining_date")
    out = (base.join(s, "customer_id", "left").join(r, "customer_id", "left")
           .join(b, base["customer_id"] == b["_bid"], "left"))
    recency = days_between(date_lit(as_of), "last_purchase_date")
    clv = F.coalesce(F.col("customer_lifetime_value"), F.lit(0).cast("decimal(38,2)"))
    churn = (F.when(F.col("_has_sales").isNull(), "No Purchase").when(recency > 120, "High")
             .when(recency > 60, "Medium").otherwise("Low"))
    value = (F.when(clv >= 100000, "High Value").when(clv >= 25000, "Medium Value").when(clv > 0, "Standard")
             .otherwise("No Purchase"))
    orders = F.coalesce(F.col("total_orders"), F.lit(0).cast("long"))
    returns_n = F.coalesce(F.col("total_returns"), F.lit(0).cast("long"))
    return out.select(
        "customer_id", "customer_name", "gender", "age", "city", "state", "loyalty_tier", "joining_date",
        orders.alias("total_orders"), _zero("total_units_purchased"), clv.alias("customer_lifetime_value"),
        _zero("customer_lifetime_profit", "decimal(38,2)"), _zero("average_order_value", "double"),
        _zero("unique_products_purchased"), _zero("unique_categories_purchased"), "first_purchase_date",
        "last_purchase_date", recency.alias("recency_days"), returns_n.alias("total_returns"),
        _zero("total_return_quantity"), _zero("total_refund_amount", "decimal(38,2)"),
        safe_div(returns_n, F.when(orders > 0, orders)).alias("return_rate"),
        _zero("total_customer_events"), _zero("product_view_count"), _zero("add_to_cart_count"),
        _zero("checkout_started_count"), _zero("session_count"), _zero("unique_products_viewed"),
        "latest_channel", "latest_device_type", "view_to_cart_rate", "cart_to_checkout_rate", "latest_category",
        churn.alias("churn_risk_segment"), value.alias("customer_value_segment"))


def store_performance(stores: DataFrame, sales: DataFrame, returns: DataFrame, positions: DataFrame) -> DataFrame:
    """Store KPIs and a weighted 0-100 score; any NULL or zero-divisor term makes the score NULL.

    The score's maxima run over the output rows, one per store dimension row
    (reference data of bounded size), through an unpartitioned window.
    """
    s = sales.groupBy("store_id").agg(
        count_distinct("transaction_id").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("units_sold"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("gross_profit").alias("gross_profit"),
        money_sum("net_sales_before_tax").alias("_net"),
        F.avg(F.col("total_amount").cast("double")).alias("average_order_value"))
    r = returns.groupBy("store_id").agg(count_distinct("return_id").alias("return_count"),
                                        money_sum("completed_refund_amount").alias("refunded_amount"))
    st = F.col("inventory_status")
    i = positions.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("inventory_records"),
        F.count_if(st == "STOCK_OUT").alias("stockout_count"),
        F.count_if(st == "UNDERSTOCK").alias("understock_count"),
        F.count_if(st == "OVERSTOCK").alias("overstock_count"),
        F.count_if(st == "HEALTHY").alias("healthy_inventory_count"))
    base = stores.select("store_id", "store_name", "city", "state", "region", "store_type")
    out = base.join(s, "store_id", "left").join(r, "store_id", "left").join(i, "store_id", "left")
    out = out.select(
        "store_id", "store_name", "city", "state", "region", "store_type", _zero("total_orders"),
        _zero("unique_customers"), _zero("units_sold"), _zero("total_revenue", "decimal(38,2)"),
        _zero("gross_profit", "decimal(38,2)"), F.coalesce(safe_div("gross_profit", "_net"), F.lit(0.0))
        .alias("gross_margin"), _zero("average_order_value", "double"), _zero("return_count"),
        _zero("refunded_amount", "decimal(38,2)"), _zero("inventory_records"), _zero("stockout_count"),
        _zero("understock_count"), _zero("overstock_count"), _zero("healthy_inventory_count"))
    out = out.withColumn("return_rate", safe_div("return_count", "total_orders"))
    everything = Window.partitionBy()
    max_rev = F.max(F.col("total_revenue").cast("double")).over(everything)
    max_profit = F.max(F.col("gross_profit").cast("double")).over(everything)
    raw = (F.lit(40.0) * safe_div("total_revenue", max_rev) + F.lit(30.0) * safe_div("gross_profit", max_profit)
           + F.lit(20.0) * (F.lit(1.0) - strict_least("return_rate", F.lit(1.0)))
           + F.lit(10.0) * safe_div("healthy_inventory_count", "inventory_records"))
    score = F.round(strict_least(F.lit(100.0), raw), 2)
    return out.select(
        "store_id", "store_name", "city", "state", "region", "store_type", "total_orders", "unique_customers",
        "units_sold", "total_revenue", "gross_profit", "gross_margin", "average_order_value", "return_count",
        "refunded_amount", "return_rate", "inventory_records", "stockout_count", "understock_count",
        "overstock_count", "healthy_inventory_count", score.alias("store_performance_score"))


def inventory_optimization(positions: DataFrame, sales: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recent demand, days of stock, stock-out risk, reorder quantity and action per stock position."""
    since = F.date_sub(date_lit(as_of), 30)
    d = (sales.filter(F.col("sales_date") >= since)
         .groupBy("store_id", "product_id")
         .agg(F.sum("quantity").alias("units_sold_30_days"), count_distinct("sales_date").alias("active_sales_days")))
    out = positions.join(d, ["store_id", "product_id"], "left")
    units = F.coalesce(F.col("units_sold_30_days"), F.lit(0).cast("long"))
    days_n = F.coalesce(F.col("active_sales_days"), F.lit(0).cast("long"))
    avg_units = F.coalesce(safe_div(units, days_n), F.lit(0.0))
    out = out.select("*", units.alias("_units"), days_n.alias("_days"), avg_units.alias("_avg"))
    stock, level, avg = F.col("current_stock"), F.col("reorder_level"), F.col("_avg")
    days_of_stock = safe_div(stock, avg)
    risk_score = (F.when(stock == 0, 1.0).when(avg == 0, 0.10).when(days_of_stock <= 3, 0.95)
                  .when(days_of_stock <= 7, 0.75).when(days_of_stock <= 14, 0.40).otherwise(0.10))
    risk_level = (F.when(is_true((stock == 0) | (days_of_stock <= 3)), "Critical")
                  .when(is_true(days_of_stock <= 7), "High").when(is_true(stock < level), "Medium")
                  .otherwise("Low"))
    target = strict_greatest((level * 3).cast("double"), avg * 30)
    reorder = strict_greatest(F.ceil(target - stock), F.lit(0)).cast("long")
    below = is_true(stock < level)
    action = (F.when(below & is_true(F.col("warehouse_stock") > strict_greatest(level * 3, stock)),
                     "Transfer from warehouse")
              .when(below, "Create purchase order")
              .when(F.col("inventory_status") == "OVERSTOCK", "Reduce replenishment or transfer stock")
              .otherwise("No action"))
    return out.select(
        "store_id", "product_id", "store_name", "region", "product_name", "category", "brand", "current_stock",
        "warehouse_stock", "reorder_level", "inventory_status", F.col("_units").alias("units_sold_30_days"),
        F.col("_days").alias("active_sales_days"), avg.alias("average_daily_units"),
        days_of_stock.alias("estimated_days_of_stock"), F.lit(risk_score).cast("double").alias("stockout_risk_score"),
        risk_level.alias("risk_level"), reorder.alias("optimized_reorder_quantity"),
        action.alias("recommended_action"))


RETURN_KEYS = ["return_date", "region", "store_id", "store_name", "category", "sub_category", "brand", "product_id",
               "product_name", "return_reason", "return_status"]


def returns_analytics(returns: DataFrame) -> DataFrame:
    """Returns by day, store, product, reason and status."""
    return returns.groupBy(*RETURN_KEYS).agg(
        count_distinct("return_id").alias("return_count"),
        count_distinct("customer_id").alias("impacted_customers"),
        F.sum("return_quantity").alias("returned_quantity"),
        money_sum("refund_amount").alias("requested_refund_amount"),
        money_sum("completed_refund_amount").alias("completed_refund_amount"),
        F.avg(F.col("refund_amount").cast("double")).alias("average_refund_amount"))


CAMPAIGN_KEYS = ["campaign_id", "campaign_name", "region", "category", "campaign_product_id", "discount_percent",
                 "start_date", "end_date", "campaign_status"]
_SALE_KEYS = ["transaction_id", "customer_id", "region", "sales_date", "product_id", "category", "quantity",
              "total_amount", "gross_profit"]


def _best_campaigns(campaigns: DataFrame, key: str) -> DataFrame:
    """The campaign event that wins each (region, day, `key`): the largest discount, then the latest event."""
    days = campaigns.filter((F.col("start_date") <= F.col("end_date")) & F.col(key).isNotNull()).withColumn(
        "_day", F.explode(F.sequence("start_date", "end_date")))
    return days.groupBy(F.col("region").alias("_region"), "_day", F.col(key).alias("_key")).agg(
        F.max(F.struct("discount_percent", "event_timestamp", "event_id", *CAMPAIGN_KEYS[:5], *CAMPAIGN_KEYS[6:]))
        .alias("_best"))


def promotion_effectiveness(campaigns: DataFrame, sales: DataFrame) -> DataFrame:
    """Credit each sale row to its best matching campaign event and total per campaign.

    A match needs the same region, the sale date inside the campaign's
    inclusive range, and the same product or category. The winner of each
    (region, day, product) and of each (region, day, category) is found among
    the campaigns alone. A sale then meets at most two campaigns, in two
    equi-joins, and takes the better one, so the work grows with the sales
    plus the campaigns' days rather than with their pairs.
    """
    events = campaigns.filter(F.col("region").isNotNull()).withColumnRenamed("product_id", "campaign_product_id")
    credited = sales.select(*_SALE_KEYS)
    for sale_key, campaign_key in (("product_id", "campaign_product_id"), ("category", "category")):
        best = _best_campaigns(events, campaign_key)
        same = ((credited["region"] == best["_region"]) & (credited["sales_date"] == best["_day"])
                & (credited[sale_key] == best["_key"]))
        credited = credited.join(best, same, "left").withColumn(f"_by_{sale_key}", F.col("_best")).drop(*best.columns)
    winner = F.greatest("_by_product_id", "_by_category")
    credited = (credited.withColumn("_c", winner).filter(F.col("_c").isNotNull())
                .select(*[c for c in _SALE_KEYS if c not in ("region", "category")], "_c.*")
                .withColumnsRenamed({"region": "c_region", "category": "c_category"}))
    agg = credited.groupBy("campaign_id", "campaign_name", "c_region", "c_category", "campaign_product_id",
                           "discount_percent", "start_date", "end_date", "campaign_status").agg(
        count_distinct("transaction_id").alias("attributed_orders"),
        count_distinct("customer_id").alias("attributed_customers"),
        F.sum("quantity").alias("attributed_units"),
        money_sum("total_amount").alias("attributed_revenue"),
        money_sum("gross_profit").alias("attributed_profit"))
    return agg.select(
        "campaign_id", "campaign_name", F.col("c_region").alias("region"), F.col("c_category").alias("category"),
        "campaign_product_id", "discount_percent", "start_date", "end_date", "campaign_status",
        "attributed_orders", "attributed_customers", "attributed_units", "attributed_revenue", "attributed_profit",
        safe_div("attributed_profit", "attributed_revenue").alias("attributed_margin"),
        F.lit("ESTIMATED_ATTRIBUTION").alias("attribution_method"))


SUPPLY_KEYS = ["movement_date", "warehouse_id", "destination_region", "destination_store_id",
               "destination_store_name", "category", "brand", "product_id", "product_name", "warehouse_event_type",
               "shipment_status"]


def supply_chain_kpi(movements: DataFrame) -> DataFrame:
    """Shipment volume, lead time, delay and delivery rates per day, route, product and status."""
    st = F.col("shipment_status")
    agg = movements.groupBy(*SUPPLY_KEYS).agg(
        count_distinct("warehouse_event_id").alias("shipment_count"),
        F.sum("quantity").alias("total_quantity"),
        F.avg(F.col("expected_lead_time_days").cast("double")).alias("average_expected_lead_time_days"),
        F.count_if(st == "DELAYED").alias("delayed_shipment_count"),
        F.count_if(st == "DELIVERED").alias("delivered_shipment_count"))
    return agg.select("*", safe_div("delayed_shipment_count", "shipment_count").alias("delay_rate"),
                      safe_div("delivered_shipment_count", "shipment_count").alias("delivery_completion_rate"))


def realtime_executive_kpi(sales: DataFrame) -> DataFrame:
    """Daily KPIs by region and source system over the unified clean sales.

    The four distinct counts are exact. Spark evaluates them through one
    `Expand`, so the input is projected to the ten columns used first.
    """
    s = sales.select("sales_date", "region", "source_system", "transaction_id", "customer_id", "store_id",
                     "product_id", "quantity", "gross_sales", "discount", "tax", "total_amount", "gross_profit",
                     "net_sales_before_tax")
    agg = s.groupBy("sales_date", "region", "source_system").agg(
        count_distinct("transaction_id").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("store_id").alias("active_stores"),
        count_distinct("product_id").alias("products_sold"),
        F.sum("quantity").alias("units_sold"),
        money_sum("gross_sales").alias("gross_sales"),
        money_sum("discount").alias("total_discount"),
        money_sum("tax").alias("total_tax"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("gross_profit").alias("gross_profit"),
        money_sum("net_sales_before_tax").alias("_net"))
    return agg.select(
        "sales_date", "region", "source_system", "total_orders", "unique_customers", "active_stores",
        "products_sold", "units_sold", "gross_sales", "total_discount", "total_tax", "total_revenue",
        "gross_profit", safe_div("gross_profit", "_net").alias("gross_margin"),
        safe_div("total_revenue", "total_orders").alias("average_order_value"))
