"""The quality audit, pair lift, filtered insights, forecast backtest, bronze store and stream replay on small rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from storelens.operators import audit, backtest, enterprise, features, insights, quality, silver
from storelens.sources.bronze import read_bronze
from storelens.sources.schemas import BASIC_SALES, INVENTORY, PRODUCTS, SALES
from storelens.sources.store import create_bronze_tables, put_table
from storelens.streaming.replay import stream_replay_check


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_audit_names_every_failed_check(spark):
    good = {"transaction_id": "t1", "customer_id": "c", "product_id": "p", "store_id": "s", "quantity": 1}
    sales = _rows(spark, SALES, good, good | {"transaction_id": "t2"}, good | {"transaction_id": "t2", "product_id": "P"},
                  good | {"transaction_id": None}, good | {"transaction_id": None, "quantity": 0},
                  good | {"transaction_id": "t3", "customer_id": None}, good | {"transaction_id": "t4", "store_id": None})
    products = spark.createDataFrame([("p",), ("p",), (None,)], "product_id string")
    customers = spark.createDataFrame([("c",), (None,)], "customer_id string")
    found = audit.failed_sales(sales, products, customers)
    assert found.columns == [*SALES.names, "failed_checks"]
    assert sorted((r.transaction_id or "", r.failed_checks) for r in found.collect()) == [
        ("", ["duplicate_transactions", "null_validation"]),
        ("", ["duplicate_transactions", "null_validation", "sales_validation"]),
        ("t2", ["duplicate_transactions"]), ("t2", ["duplicate_transactions", "invalid_product"]),
        ("t3", ["missing_customer", "null_validation"]), ("t4", ["null_validation"])]
    stock = _rows(spark, INVENTORY, {"inventory_id": "a", "current_stock": -1}, {"inventory_id": "b", "current_stock": 0}, {})
    assert [(r.inventory_id, r.failed_checks) for r in audit.failed_stock(stock).collect()] == [("a", ["inventory_validation"])]


def test_pair_lift_equals_basket_lift(spark):
    baskets = spark.createDataFrame([(f"c{c}", f"p{p}") for c in range(12) for p in range(6) if (c * p + c) % 4 < 2],
                                    "customer_id string, product_id string")
    full = features.basket_lift(None, baskets=baskets)
    asked = full.filter("product_id < recommended_product_id")
    assert sorted(features.lift_of_pairs(asked.union(asked), baskets).collect()) == sorted(asked.collect()) != []


def test_filtered_insights(spark):
    forecasts = spark.createDataFrame([("p1", "A", 2.0, 20.0), ("p1", "A", 3.0, None), (None, "B", 1.0, 5.0)],
                                      "product_id string, category string, forecasted_units double, forecasted_revenue double")
    regional = spark.createDataFrame([("N", 1.5, 2.5), (None, 1.0, 1.0)],
                                     "region string, forecasted_units double, forecasted_revenue double")
    retention = spark.createDataFrame([("c1", "High", "VIP"), ("c1", "Critical", "VIP"), ("c2", "Low", "New")],
                                      "customer_id string, churn_risk string, customer_value_segment string")
    edges = spark.createDataFrame([("p1", "p2", "A"), ("p1", "p2", "A2"), ("p3", "p2", "A")],
                                  "product_id string, recommended_product_id string, category string")
    lift = spark.createDataFrame([("p1", "p2", 2.0), ("p3", "p2", 4.0)],
                                 "product_id string, recommended_product_id string, lift double")
    got = {tuple(r[:2]): tuple(r[2:]) for r in
           insights.insights_filter_kpis(forecasts, regional, retention, edges, lift).collect()}
    assert got[("CATEGORY", "A")] == (5.0, 20.0, None, 1, 3.0)
    assert got[("CATEGORY", "A2")] == (0.0, 0.0, None, 1, 2.0)
    assert got[("PRODUCT", None)] == (1.0, 5.0, None, 0, None)
    assert got[("REGION", None)] == (1.0, 1.0, None, None, None)
    assert got[("SEGMENT", "VIP")] == (None, None, 1, None, None) and got[("SEGMENT", "New")][2] == 0
    assert got[("ALL", None)][:4] == (6.0, 25.0, 1, 1)
    with_lift = edges.join(lift, ["product_id", "recommended_product_id"])
    assert got == {tuple(r[:2]): tuple(r[2:]) for r in
                   insights.insights_filter_kpis(forecasts, regional, retention, with_lift).collect()}
    none = insights.insights_filter_kpis(*(df.limit(0) for df in (forecasts, regional, retention, edges, lift)))
    assert [tuple(r) for r in none.collect()] == [("ALL", None, 0.0, 0.0, 0, 0, None)]


def test_backtest_does_not_see_the_last_days(spark):
    first = dt.date(2026, 1, 1)
    series = [("p", first + dt.timedelta(d), 5 + d % 7) for d in range(70)]
    late = [(p, day, units + (100 if day >= first + dt.timedelta(56) else 0)) for p, day, units in series]
    schema = "product_id string, sales_date date, daily_units_sold long"
    plain, raised = (backtest.demand_forecast_backtest(spark.createDataFrame(rows, schema)).first() for rows in (series, late))
    assert plain.forecast_units == raised.forecast_units
    assert (plain.actual_units, plain.naive_absolute_error) == (112, 0) and raised.naive_absolute_error == 1400
    assert plain.absolute_error == pytest.approx(plain.wape * 112) and plain.wape < 0.4
    assert raised.interval_coverage == 0


def test_bronze_tables_are_created_once(spark):
    store = tempfile.mkdtemp(prefix="run-store-", dir="/tmp")
    put_table(spark, store, "products_raw", _rows(spark, PRODUCTS, {"product_id": "p"}))
    assert read_bronze(spark, store, "products_raw").count() == 1
    first = create_bronze_tables(spark, store).collect()
    assert len(first) == 17 and all(r.row_count == 0 for r in first)
    event = read_bronze(spark, store, "sales_events_raw").schema
    put_table(spark, store, "sales_events_raw", spark.createDataFrame(
        [("e", "SALES", dt.datetime(2026, 1, 1), *[None] * (len(event) - 3))], event))
    again = {r.table_name: r.row_count for r in create_bronze_tables(spark, store).collect()}
    assert again.pop("sales_events_raw") == 1 and not any(again.values())
    assert read_bronze(spark, store, "sales_events_raw").columns == event.names


def test_replayed_batch_changes_no_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = stream_replay_check(spark, root).collect()
    messages = read_bronze(spark, root, "retail_messages").filter("topic = 'retail-events'").count()
    assert len(found) == 7 and all(r.unchanged and r.rows_before == r.rows_after for r in found)
    assert sum(r.rows_before for r in found) == messages and sum(r.replayed_rows for r in found) > 0


def test_counts_and_gates(spark):
    some, none = spark.range(3), spark.range(0)
    assert [tuple(r) for r in quality.event_counts({"A": none, "B": some}).collect()] == [("B", 3), ("A", 0)]
    assert sorted(tuple(r) for r in quality.gold_summary({"A": none, "B": some}).collect()) == [("A", 0), ("B", 3)]
    assert quality.gold_gate(some, some).first().passed and not quality.gold_gate(some, none).first().passed


def test_basic_sales_and_their_daily_kpis(spark):
    sale = {"transaction_id": "t", "transaction_ts": dt.datetime(2026, 1, 1, 9), "store_id": "s", "region": "N",
            "category": "A", "quantity": 2, "unit_price": Decimal("5.00"), "discount_amount": Decimal("1.00")}
    raw = _rows(spark, BASIC_SALES, sale, sale, sale | {"transaction_id": "u", "quantity": 1}, sale | {"quantity": 0})
    clean = silver.sales_clean(raw)
    assert sorted(r.net_sales_amount for r in clean.collect()) == [4, 9, 9]
    day = enterprise.daily_sales_kpi(clean).first()
    assert (day.total_sales, day.total_units_sold, day.total_transactions) == (22, 5, 2)
    assert day.avg_transaction_value == pytest.approx(22 / 3)
    store = enterprise.daily_store_kpi(silver.sales_clean_dedup(raw)).first()
    assert (store.revenue, store.units_sold, store.total_transactions, store.avg_transaction_value) == (13, 3, 2, 6.5)
