"""Semantics on small hand-made rows: deduplication order, NULL-strict scores, pair counting, streams."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import assert_same_rows
from storelens.operators import features, gold, silver
from storelens.operators.latest import aggregate_with_latest
from storelens.plans import reports, streams
from storelens.sources.schemas import BASIC_SALES, SALES, event_schema

T = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def _basic(tx, qty, ingested):
    return (tx, T, "S1", "North", "P1", "Item", "Shoes", "C1", qty, Decimal("10.00"), Decimal("1.00"), "CARD",
            ingested)


def test_basic_dedup_filters_first(spark):
    rows = [_basic("TX1", 2, T), _basic("TX1", 0, T + dt.timedelta(hours=1)), _basic(None, 1, T),
            _basic(None, 3, T + dt.timedelta(hours=2))]
    df = spark.createDataFrame(rows, BASIC_SALES)
    out = {(r.transaction_id, r.quantity) for r in silver.sales_clean_dedup(df).collect()}
    assert out == {("TX1", 2), (None, 3)}


def test_unified_dedups_then_filters(spark):
    sale = ("TX1", T, "C1", "P1", "S1", 2, Decimal("5.00"), Decimal("0.00"), Decimal("1.80"), "CARD", None,
            Decimal("11.80"))
    sales = spark.createDataFrame([sale], SALES)
    later = ("e1", "SALES", T + dt.timedelta(days=1), "TX1", "C1", "P1", "S1", 0, Decimal("5.00"), Decimal("0.00"),
             Decimal("0.00"), "CARD", None, Decimal("0.00"), T)
    events = spark.createDataFrame([later], event_schema("SALES"))
    empty = spark.createDataFrame([], "customer_id string, customer_name string, gender string, age bigint, "
                                      "city string, state string, loyalty_tier string")
    prods = spark.createDataFrame([], "product_id string, product_name string, category string, sub_category "
                                      "string, brand string, cost_price decimal(18,2), selling_price decimal(18,2)")
    stores = spark.createDataFrame([], "store_id string, store_name string, city string, state string, "
                                       "region string, store_type string")
    assert silver.sales_unified_clean(sales, events, empty, prods, stores).count() == 0
    assert silver.sales_unified_clean(sales, events.limit(0), empty, prods, stores).count() == 1


def test_store_score_null_without_inventory(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    perf = reports.store_performance(spark, root)
    bad = perf.filter((F.col("inventory_records") == 0) | (F.col("total_orders") == 0))
    assert bad.filter(F.col("store_performance_score").isNotNull()).count() == 0
    assert perf.filter(F.col("store_performance_score") > 100).count() == 0


def test_lift_is_symmetric(spark, data_dir):
    lift = reports.basket_lift(spark, os.path.join(data_dir, "sf0.01"))
    a = lift.select("product_id", "recommended_product_id", "lift")
    b = lift.select(F.col("recommended_product_id").alias("product_id"),
                    F.col("product_id").alias("recommended_product_id"), "lift")
    assert a.exceptAll(b).count() == 0
    assert lift.filter(F.col("common_customers") > F.least("customers_a", "customers_b")).count() == 0


def test_dense_series_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    dense = reports.demand_training_data(spark, root)
    days = dense.select("sales_date").distinct().count()
    products = dense.select("product_id", "product_name", "category", "brand").distinct().count()
    assert dense.count() == days * products
    unified = reports.sales_unified_clean(spark, root).filter(F.col("product_id").isNotNull())
    assert dense.agg(F.sum("daily_units_sold")).first()[0] == unified.agg(F.sum("quantity")).first()[0]


def test_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert_same_rows(streams.sales_events_stream_to_unified(spark, root).select(
        *reports.sales_unified_clean(spark, root).columns).collect(),
        reports.sales_unified_clean(spark, root).collect())
    assert_same_rows(streams.streaming_inventory_position(spark, root).collect(),
                     reports.latest_inventory_position(spark, root).collect())


def test_attribution_bounded_by_revenue(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    promo = reports.promotion_effectiveness(spark, root)
    total = reports.sales_unified_clean(spark, root).agg(F.sum("total_amount")).first()[0]
    attributed = promo.agg(F.sum("attributed_revenue")).first()[0] or 0
    assert attributed <= total
    assert gold.CAMPAIGN_KEYS == promo.columns[:9]


def test_sales_after_the_outcome_window_change_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sales = reports.sales_unified_clean(spark, root)
    returns = reports.returns_events_clean(spark, root)
    # Copies of real rows moved past the outcome window (made up for the test).
    later = sales.limit(200).withColumn("sales_date", F.date_add(F.lit(features.OBSERVATION_DATE), 61))
    base = features.churn_training_data(sales, returns)
    moved = features.churn_training_data(sales.unionByName(later), returns)
    assert_same_rows(base.collect(), moved.collect())


def test_latest_values_are_sorted_without_the_copies_for_distinct_counts(spark):
    rows = spark.createDataFrame([("c1", None, "s1", "p1", 1, "WEB"), ("c1", None, "s2", "p1", 3, "STORE"), ("c1", "x", "s2", None, 2, "WEB"),
                                  (None, None, "s3", "p2", 5, None), (None, None, "s3", "p3", 4, "WEB")],
                                 "customer string, tier string, session string, product string, at int, channel string")
    found = aggregate_with_latest(rows, ["customer", "tier"], [F.countDistinct("session").alias("sessions"),
                                                               F.countDistinct("product").alias("products")],
                                  F.max_by("channel", "at").alias("channel"))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("gid" in step for step in plan) and not any("SortAggregate" in step and "gid" in step for step in plan)
    assert {tuple(r) for r in found.collect()} == {("c1", None, 2, 1, "STORE"), ("c1", "x", 1, 0, "WEB"), (None, None, 1, 2, None)}


def test_customer_profiles_and_behavior_hash_their_distinct_counts(spark, data_dir):
    for report in (reports.customer_behavior_summary, reports.customer_360):
        plan = report(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not any("SortAggregate" in step and "gid" in step for step in plan)


def test_events_of_a_busy_account_are_joined_in_several_tasks(spark):
    number = F.col("id").cast("string")
    events = spark.range(400_000).select(
        F.when(F.col("id") >= 0, "c1").alias("customer_id"), F.lit("LOGIN").alias("customer_event_type"), F.lit("WEB").alias("channel"),
        F.lit("PHONE").alias("device_type"), F.lit(None).cast("string").alias("product_id"), F.sha2(number, 256).alias("session_id"),
        F.lit("GOLD").alias("loyalty_tier"), F.lit(T).alias("event_timestamp"), F.sha2(F.concat(number, F.lit("e")), 256).alias("event_id"))
    customers = spark.createDataFrame([("c1", "Ann", "F", 40, "X", "Y", "GOLD")],
                                      "customer_id string, customer_name string, gender string, age long, city string, state string, "
                                      "loyalty_tier string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = silver.customer_behavior_summary(events, customers)
        assert [(r.total_customer_events, r.session_count) for r in found.collect()] == [(400_000, 400_000)]
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
