"""Ready-to-run reports over a folder of bronze tables.

Each function takes a session and the folder holding the bronze tables and
returns the report as a DataFrame (lazy; the caller writes or collects it).
Functions with `as_of` take the reporting date, which defaults to the end of
the sample span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens import DEFAULT_AS_OF
from storelens.operators import enterprise, features, gold, planning, quality
from storelens.plans.tables import Sources
from storelens.sources.sinks import materialize

AsOf = dt.date | str


# Silver tables.
def sales_unified_clean(spark: SparkSession, root: str) -> DataFrame:
    """Batch and streamed sales merged, latest version per transaction, validated and enriched."""
    return Sources(spark, root).sales_unified_clean


def enterprise_sales_clean(spark: SparkSession, root: str) -> DataFrame:
    """Batch sales with positive quantity and price, enriched with dimensions, profit and a return flag."""
    return Sources(spark, root).enterprise_sales_clean


def latest_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per store and product: the latest event overrides the snapshot."""
    return Sources(spark, root).latest_inventory_position


def returns_events_clean(spark: SparkSession, root: str) -> DataFrame:
    """Valid return events with customer, product and store attributes and completed refunds."""
    return Sources(spark, root).returns_events_clean


def customer_behavior_summary(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts, sessions, channels and latest channel and device per customer and tier."""
    return Sources(spark, root).customer_behavior_summary


def promotion_events_clean(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Valid campaign events with duration and an active-on-`as_of` flag."""
    return Sources(spark, root, as_of).promotion_events_clean


def warehouse_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid warehouse shipments with destination store, product, lead time and delay flag."""
    return Sources(spark, root).warehouse_movement_summary


def sales_clean(spark: SparkSession, root: str) -> DataFrame:
    """Basic point-of-sale feed with positive quantities and net sales; no deduplication."""
    return Sources(spark, root).sales_clean


def sales_clean_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Basic feed filtered to positive quantities, then the latest-ingested row per transaction."""
    return Sources(spark, root).sales_clean_dedup


# Advanced gold marts.
def customer_360_of(src: Sources) -> DataFrame:
    """Customer 360 over the silver frames of `src`."""
    return gold.customer_360(src.customers, src.sales_unified_clean, src.returns_events_clean,
                             src.customer_behavior_summary, src.as_of)


def store_performance_of(src: Sources) -> DataFrame:
    """Store performance over the silver frames of `src`."""
    return gold.store_performance(src.stores, src.sales_unified_clean, src.returns_events_clean,
                                  src.latest_inventory_position)


def inventory_optimization_of(src: Sources) -> DataFrame:
    """Inventory optimisation over the silver frames of `src`."""
    return gold.inventory_optimization(src.latest_inventory_position, src.sales_unified_clean, src.as_of)


def promotion_effectiveness_of(src: Sources) -> DataFrame:
    """Promotion attribution over the silver frames of `src`."""
    return gold.promotion_effectiveness(src.promotion_events_clean, src.sales_unified_clean)


def customer_360(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One profile per customer: sales, returns, behaviour, recency and churn and value segments."""
    return customer_360_of(Sources(spark, root, as_of))


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per store: sales, return and inventory KPIs and a weighted 0-100 score."""
    return store_performance_of(Sources(spark, root))


def inventory_optimization(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per stock position: recent demand, days of stock, risk, reorder quantity and action."""
    return inventory_optimization_of(Sources(spark, root, as_of))


def returns_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Returns by day, store, product, reason and status."""
    return gold.returns_analytics(Sources(spark, root).returns_events_clean)


def promotion_effectiveness(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Sales credited to their best matching campaign event, totalled per campaign."""
    return promotion_effectiveness_of(Sources(spark, root, as_of))


def supply_chain_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Shipment volume, lead time, delay and delivery rates by day, route, product and status."""
    return gold.supply_chain_kpi(Sources(spark, root).warehouse_movement_summary)


def realtime_executive_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Daily executive KPIs by region and source system over the unified clean sales."""
    return gold.realtime_executive_kpi(Sources(spark, root).sales_unified_clean)


# Basic and enterprise marts and features.
def daily_sales_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Basic daily sales by region, store and category over the undeduplicated feed."""
    return enterprise.daily_sales_kpi(Sources(spark, root).sales_clean)


def daily_store_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Basic daily revenue, units and transactions per region and store over deduplicated sales."""
    return enterprise.daily_store_kpi(Sources(spark, root).sales_clean_dedup)


def executive_sales_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Twelve sales measures by day, region, store, category and brand."""
    return enterprise.executive_sales_kpi(Sources(spark, root).enterprise_sales_clean)


def customer_kpi(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Spend, recency and churn band per buying customer."""
    return enterprise.customer_kpi(Sources(spark, root).enterprise_sales_clean, as_of)


def inventory_health_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Stock status and reorder flag for every snapshot row."""
    src = Sources(spark, root)
    return enterprise.inventory_health_kpi(src.inventory, src.products, src.stores)


def product_performance_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit, margin, returns and velocity band per product."""
    return enterprise.product_performance_kpi(Sources(spark, root).enterprise_sales_clean)


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily units and revenue per product and region (sparse)."""
    return enterprise.demand_features(Sources(spark, root).enterprise_sales_clean)


def churn_features(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Six churn features per customer and a recency-based label."""
    return enterprise.churn_features(Sources(spark, root).enterprise_sales_clean, as_of)


def recommendation_features(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows, quantity and spend per customer and product."""
    return enterprise.recommendation_features(Sources(spark, root).enterprise_sales_clean)


def churn_training_data(spark: SparkSession, root: str, observation_date: AsOf = features.OBSERVATION_DATE,
                        feature_days: int = 180, outcome_days: int = 60) -> DataFrame:
    """Point-in-time churn rows: window features before the observation date and a forward label."""
    src = Sources(spark, root)
    return features.churn_training_data(src.sales_unified_clean, src.returns_events_clean, observation_date,
                                        feature_days, outcome_days)


def demand_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily demand per product over the global sales calendar, zero-filled."""
    return features.demand_training_data(Sources(spark, root).sales_unified_clean)


def recency_profile(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Counts, extremes, mean and approximate deciles of customer recency."""
    return features.recency_profile(customer_360(spark, root, as_of))


def churn_label_distribution(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Customers and percentage per basic churn label."""
    return features.churn_label_distribution(churn_features(spark, root, as_of))


def product_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top co-purchased products per product, ranks 1..k with ties kept."""
    esc = Sources(spark, root).enterprise_sales_clean
    baskets = materialize(features.purchase_baskets(esc, features.RECOMMENDATION_ATTRS), "purchase_baskets")
    return features.product_recommendations(esc, k, baskets=baskets)


def basket_lift(spark: SparkSession, root: str) -> DataFrame:
    """Lift of every ordered co-purchased product pair over customers."""
    esc = Sources(spark, root).enterprise_sales_clean
    return features.basket_lift(esc, baskets=materialize(features.purchase_baskets(esc), "purchase_baskets"))


def customer_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five products for each customer that buyers of the same products bought and they haven't."""
    esc = Sources(spark, root).enterprise_sales_clean
    named = materialize(features.purchase_baskets(esc, features.RECOMMENDATION_ATTRS), "purchase_baskets")
    recommended = materialize(features.product_recommendations(esc, baskets=named).select(
        "product_id", "recommended_product_id", "common_customer_count").distinct(), "recommendations")
    return features.customer_recommendations(recommended, materialize(features.purchase_baskets(named), "customer_products"), k)


def restocking_plan(spark: SparkSession, root: str) -> DataFrame:
    """Transfers and supplier orders that bring every understocked store to its target stock."""
    return planning.restocking_plan(Sources(spark, root).latest_inventory_position)


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of each campaign against the equally long period before it."""
    src = Sources(spark, root)
    return planning.promotion_uplift(src.promotion_events_clean, materialize(src.sales_unified_clean, "sales_unified_clean"))


# Data quality and reconciliation.
def sales_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that stand in the batch and the streamed sales feed, and the fields on which these disagree."""
    src = Sources(spark, root)
    return planning.sales_feed_reconciliation(src.sales, src.sales_events)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of bronze row counts."""
    src = Sources(spark, root)
    return quality.data_quality_summary(src.sales, src.customers, src.products, src.inventory)


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids with more than one batch sales row."""
    return quality.duplicate_transactions(Sources(spark, root).sales)


def invalid_product(spark: SparkSession, root: str) -> DataFrame:
    """Batch sales whose product id is NULL or unknown."""
    src = Sources(spark, root)
    return quality.invalid_product(src.sales, src.products)


def missing_customer(spark: SparkSession, root: str) -> DataFrame:
    """Batch sales whose customer id is NULL or unknown."""
    src = Sources(spark, root)
    return quality.missing_customer(src.sales, src.customers)


def null_validation(spark: SparkSession, root: str) -> DataFrame:
    """Batch sales missing a transaction, customer, product or store id."""
    return quality.null_validation(Sources(spark, root).sales)


def sales_validation(spark: SparkSession, root: str) -> DataFrame:
    """Batch sales with a non-positive quantity or total amount."""
    return quality.sales_validation(Sources(spark, root).sales)


def inventory_validation(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with negative store stock."""
    return quality.inventory_validation(Sources(spark, root).inventory)


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per bronze event kind, largest first."""
    src = Sources(spark, root)
    return quality.event_counts({"SALES": src.sales_events, "INVENTORY": src.inventory_events,
                                 "RETURN": src.return_events, "PROMOTION": src.promotion_events,
                                 "CUSTOMER": src.customer_events, "WAREHOUSE": src.warehouse_events})


def gold_summary(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Row count of each advanced gold mart under its metric label."""
    src = Sources(spark, root, as_of, write_silver=True)
    return quality.gold_summary({
        "CUSTOMERS": customer_360_of(src), "STORES": store_performance_of(src),
        "INVENTORY_ITEMS": inventory_optimization_of(src),
        "RETURN_KPI_ROWS": gold.returns_analytics(src.returns_events_clean),
        "PROMOTION_KPI_ROWS": promotion_effectiveness_of(src),
        "SUPPLY_CHAIN_ROWS": gold.supply_chain_kpi(src.warehouse_movement_summary)})


def bronze_gate(spark: SparkSession, root: str) -> DataFrame:
    """Input gate: both batch and streamed sales have rows."""
    src = Sources(spark, root)
    return quality.bronze_gate(src.sales, src.sales_events)


def silver_gate(spark: SparkSession, root: str) -> DataFrame:
    """Silver gate: unified sales exist and none has a non-positive quantity or price."""
    return quality.silver_gate(Sources(spark, root).sales_unified_clean)


def gold_gate(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Output gate: customer, store and inventory marts all have rows."""
    src = Sources(spark, root, as_of, write_silver=True)
    return quality.gold_gate(customer_360_of(src), store_performance_of(src), inventory_optimization_of(src))


# Router views over the message log (batch reading of the same rules the stream applies).
def router_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Router counters over the message log: received, parsed and failed."""
    from storelens.sources.messages import router_metrics as metrics
    return metrics(Sources(spark, root).classified_events)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter rows for every retail-events message the router cannot route."""
    from storelens.sources.messages import dead_letters as letters
    return letters(Sources(spark, root).classified_events)
