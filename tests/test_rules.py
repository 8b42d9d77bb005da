"""Rule layers fed with fixed scores and forecasts (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from storelens.operators import churn, forecast


def test_retention_rules_at_thresholds(spark):
    rows = [("a", 0.8, Decimal("100000.00")), ("b", 0.8, Decimal("99999.99")), ("c", 0.6, Decimal("25000.00")),
            ("d", 0.6, Decimal("0.00")), ("e", 0.4, Decimal("5.00")), ("f", 0.39, Decimal("-1.00"))]
    df = spark.createDataFrame(rows, "customer_id string, churn_probability double, lifetime_value decimal(38,2)")
    got = {r.customer_id: (r.churn_risk, r.recommended_retention_action, r.retention_priority,
                           r.customer_value_segment) for r in churn.retention_actions(df).collect()}
    a = churn.RETENTION_ACTIONS
    assert got["a"] == ("Critical", a[0], 1, "High Value")
    assert got["b"] == ("Critical", a[1], 2, "Medium Value")
    assert got["c"] == ("High", a[2], 2, "Medium Value")
    assert got["d"] == ("High", a[3], 3, "No Value")
    assert got["e"] == ("Medium", a[4], 3, "Standard Value")
    assert got["f"] == ("Low", a[5], 4, "No Value")


def test_confusion_and_roc_on_fixed_scores(spark):
    rows = [("a", 1, True, 0.9), ("b", 1, False, 0.5), ("c", 0, False, 0.5), ("d", 0, True, 0.1), ("e", 1, False, 0.3)]
    scored = spark.createDataFrame(rows, "customer_id string, churn_label int, is_holdout boolean, "
                                         "churn_probability double")
    cm = {r.expected_label: (r.predicted_0, r.predicted_1) for r in churn.churn_confusion_matrix(scored).collect()}
    assert cm == {0: (1, 1), 1: (1, 2)}
    only_positive = scored.filter("churn_label = 1")
    cm1 = {r.expected_label: (r.predicted_0, r.predicted_1)
           for r in churn.churn_confusion_matrix(only_positive).collect()}
    assert cm1[0] == (0, 0)
    roc = churn.churn_roc_curve(scored).orderBy("threshold").collect()
    assert [r.threshold for r in roc] == [round(i / 20, 2) for i in range(1, 20)]
    for r in roc:
        assert r.true_positives + r.false_positives + r.true_negatives + r.false_negatives == 5
    recalls = [r.recall for r in roc]
    assert recalls == sorted(recalls, reverse=True)
    at_half = [r for r in roc if r.threshold == 0.5][0]
    assert (at_half.true_positives, at_half.false_positives) == (2, 1)


def test_dashboard_rules_on_fixed_forecasts(spark):
    ts = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    fc = spark.createDataFrame(
        [("P1", ts, 2.0, 0.5, 0.9, -1.0, 5.0), ("P2", ts, -3.0, 0.5, 0.9, -4.0, 1.0), ("P3", ts, 10.0, 0.5, 0.9, 8.0, 12.0),
         ("P4", ts, 1.0, 0.5, 0.9, 0.5, 1.5), ("P1", ts - dt.timedelta(days=1), 2.0, 0.5, 0.9, 1.0, 3.0)],
        "product_id string, forecast_timestamp timestamp, forecast_value double, standard_error double, "
        "confidence_level double, prediction_interval_lower_bound double, prediction_interval_upper_bound double")
    products = spark.createDataFrame(
        [("P1", "One", "Shoes", "Run", "B", Decimal("10.00")), ("P2", "Two", "Shoes", "Run", "B", Decimal("5.00")),
         ("P3", "Three", "Toys", "Kid", "C", Decimal("1.50")), ("P3", "Three again", "Toys", "Kid", "C", Decimal("2.00"))],
        "product_id string, product_name string, category string, sub_category string, brand string, "
        "selling_price decimal(18,2)")
    positions = spark.createDataFrame(
        [("S1", "P1", 3, 1, 2), ("S2", "P1", 2, 1, 2), ("S1", "P2", 0, 4, 1), ("S1", "P3", 69, 0, 3)],
        "store_id string, product_id string, current_stock bigint, warehouse_stock bigint, reorder_level bigint")
    out = forecast.demand_forecast_dashboard(fc, products, positions, dt.date(2026, 6, 30)).collect()
    assert len(out) == 5
    by = {(r.product_id, r.product_name): r for r in out}
    p1 = by[("P1", "One")]
    assert (p1.forecasted_units, p1.forecast_lower_bound, p1.current_stock, p1.warehouse_stock) == (2.0, 0.0, 5, 2)
    assert p1.forecast_inventory_status == "High Stock Risk" and p1.estimated_stock_coverage_days == 2.5
    p2 = by[("P2", "Two")]
    assert p2.forecasted_units == 0.0 and p2.estimated_stock_coverage_days is None
    assert p2.forecast_inventory_status == "Critical Stock Risk"
    assert by[("P3", "Three")].forecast_inventory_status == "Medium Stock Risk"
    assert by[("P3", "Three again")].forecasted_revenue == 20.0
    p4 = by[("P4", None)]
    assert p4.current_stock == 0 and p4.forecast_inventory_status == "Critical Stock Risk"


def test_tasks_read_small_parts_of_files(spark):
    from storelens.session import apply_required_conf
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    apply_required_conf(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
