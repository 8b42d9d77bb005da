"""Jobs: gates stop a run, a rerun gives the same tables, and what is written equals the reports."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from helpers import assert_same_rows
from storelens.plans import audits, forecasting, jobs, reports
from storelens.sources.bronze import read_bronze

TABLES = ["stores_raw", "products_raw", "customers_raw", "sales_raw_enterprise", "returns_raw",
          "inventory_raw_enterprise", "sales_events_raw", "inventory_events_raw", "return_events_raw",
          "promotion_events_raw", "customer_events_raw", "retail_messages"]


def test_failed_bronze_gate_writes_nothing(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-gate-", dir="/tmp")
    for t in TABLES:
        df = read_bronze(spark, src, t)
        if t == "sales_events_raw":
            df = df.limit(0)
        df.write.parquet(os.path.join(root, t))
    out = tempfile.mkdtemp(prefix="run-gate-out-", dir="/tmp")
    with pytest.raises(jobs.GateFailed) as failed:
        jobs.refresh_advanced(spark, root, os.path.join(out, "lake"))
    assert failed.value.gate == "bronze_gate" and failed.value.written == []
    assert not os.path.exists(os.path.join(out, "lake"))


def test_basic_refresh_is_repeatable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-basic-", dir="/tmp"), "lake")
    first = sorted(jobs.refresh_basic(spark, root, out).collect())
    table = sorted(spark.read.parquet(os.path.join(out, "daily_store_kpi")).collect())
    assert sorted(jobs.refresh_basic(spark, root, out).collect()) == first
    assert sorted(spark.read.parquet(os.path.join(out, "daily_store_kpi")).collect()) == table


def test_enterprise_refresh_writes_its_reports(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-enterprise-", dir="/tmp"), "lake")
    written = {r.table_name: r.row_count for r in jobs.refresh_enterprise(spark, root, out).collect()}
    assert len(written) == 8
    for name, rows in written.items():
        expected = getattr(reports, name)(spark, root)
        table = spark.read.parquet(os.path.join(out, name)).select(*expected.columns).collect()
        assert len(table) == rows
        assert_same_rows(table, expected.collect())


def test_daily_sales_are_written_by_date(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-daily-", dir="/tmp"), "lake")
    written = {r.table_name: r.row_count for r in jobs.refresh_daily_sales(spark, root, out).collect()}
    assert written["sales_clean"] == reports.sales_clean(spark, root).count() > 0
    expected = reports.daily_sales_kpi(spark, root)
    assert_same_rows(spark.read.parquet(f"{out}/daily_sales_kpi").select(*expected.columns).collect(), expected.collect())
    assert any(name.startswith("transaction_date=") for name in os.listdir(f"{out}/sales_clean"))


def test_week_ahead_covers_every_product(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = forecasting.forecast_demand_7_day(spark, root).collect()
    features = reports.demand_features(spark, root).collect()
    last = max(r.sales_date for r in features if r.sales_date)
    days = {last + dt.timedelta(days=h) for h in range(1, 8)}
    products = {r.product_id for r in features if r.product_id is not None}
    assert len(rows) == 7 * len(products) and {r.product_id for r in rows} == products
    assert {r.forecast_timestamp.date() for r in rows} == days
    for r in rows:
        assert r.prediction_interval_lower_bound <= r.forecast_value <= r.prediction_interval_upper_bound
        assert r.confidence_level == 0.8


def test_audit_writes_failing_rows_and_counts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-audit-", dir="/tmp"), "audit")
    found = audits.data_quality_audit(spark, root, out).collect()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == len(found) > 0
    sales = read_bronze(spark, root, "sales_raw_enterprise")
    assert set(sales.columns) <= set(quarantine.columns)
    failed = Counter(check for r in found for check in r.failed_checks)
    for r in spark.read.parquet(f"{out}/check_counts").collect():
        assert r.rows_failed == failed.pop(r.check_name, 0) <= r.rows_checked
    assert not failed
    invalid = {r.transaction_id for r in reports.sales_validation(spark, root).collect()}
    assert {r.record_id for r in found if "sales_validation" in r.failed_checks} == invalid
