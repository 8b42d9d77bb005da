"""Jobs and streams on feeds without rows, after a failed start, and on events with unknown ids."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_rows
from storelens.operators.gold import promotion_effectiveness
from storelens.operators.silver import inventory_positions, latest_inventory_events
from storelens.plans import forecasting, jobs, models, platform, reports, streams
from storelens.sources.bronze import read_bronze
from storelens.sources.messages import decode, typed_value, with_fields
from storelens.sources.schemas import BRONZE
from storelens.sources.sinks import write_table
from storelens.streaming import maintain


def _with_empty(spark, source: str, *tables: str) -> str:
    """A folder with the tables of `source`, of which `tables` have no rows."""
    root = tempfile.mkdtemp(prefix="run-quiet-", dir="/tmp")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(source, name), os.path.join(root, name))
    for table in tables:
        spark.createDataFrame([], BRONZE[table]).write.parquet(f"{root}/{table}.parquet")
    return root


def test_refresh_without_returns_and_ingestion_without_messages(spark, data_dir):
    root = _with_empty(spark, os.path.join(data_dir, "sf0.001"), "return_events_raw", "retail_messages", "customer_events_raw")
    written = {r.table_name: r.row_count for r in jobs.refresh_advanced(spark, root).collect()}
    assert written["returns_events_clean"] == 0 and written["sales_unified_clean"] > 0
    assert streams.ingest_basic_sales(spark, root).count() == 0
    assert streams.streaming_customer_behavior(spark, root).count() == 0


def test_a_date_gets_one_file(spark):
    path = tempfile.mkdtemp(prefix="run-files-", dir="/tmp") + "/table"
    rows = spark.range(0, 9000, 1, 9).select(F.date_add(F.lit("2026-01-01"), (F.col("id") % 30).cast("int")).alias("day"), "id")
    assert write_table(rows, path, ["day"], ["id"]) == 9000
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) == 30


def test_sales_stream_recovers_from_a_failed_start(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-start-", dir="/tmp")

    def fail(*_):
        raise RuntimeError("stopped for the test")
    with monkeypatch.context() as patched:
        patched.setattr(maintain.silver, "conform_unified", fail)
        with pytest.raises(StreamingQueryException):
            maintain.maintain_unified_sales(spark, root, f"{base}/out", f"{base}/checkpoint")
    maintain.maintain_unified_sales(spark, root, f"{base}/out", f"{base}/checkpoint")
    assert maintain.current_unified_sales(spark, f"{base}/out").count() == reports.sales_unified_clean(spark, root).count() > 0


def _routed(spark, bodies):
    rows = [(i, None, "retail-events", bytearray(b.encode())) for i, b in enumerate(bodies)]
    return decode(spark.createDataFrame(rows, BRONZE["retail_messages"]))


def test_bodies_must_be_one_object(spark):
    # Deliberately broken message bodies, made up for the test.
    bodies = ['{"a":1}', '{"a":1}] junk', '{"a":1}} junk', '{"a":1} junk', '{"a":1}, 2', '{"a":1,"a":2}', '[{"a":1}]', '"a"', ""]
    assert [r.obj is not None for r in _routed(spark, bodies).orderBy("message_id").collect()] == [
        True, False, False, False, False, True, False, False, False]


def test_values_must_fit_their_column(spark):
    long, money, instant = (BRONZE["sales_raw_enterprise"][c].dataType for c in ("quantity", "unit_price", "transaction_timestamp"))
    cases = [(5, long, True), ("5", long, True), (" 5 ", long, False), (5.5, long, False), (10.25, money, True), ("10.5", money, True),
             ("10.0000000001", money, False), (" 1.5", money, False), ("12:30", instant, False), ("2026-01-02T12:30:00Z", instant, True)]
    for value, kind, fits in cases:
        row = with_fields(_routed(spark, [json.dumps({"x": value})]), [("x", kind)]).first()
        assert row["_ok_x"] == fits, (value, kind)


def test_unknown_ids_keep_events_and_stock(spark):
    at = dt.datetime(2026, 1, 1)
    event = {"event_id": "e", "event_timestamp": at, "current_stock": 1, "event_type": "INVENTORY"}
    events = [event | {"store_id": s, "product_id": p, "event_id": e} for s, p, e in
              [("S", None, "a"), ("S", None, "b"), (None, "P", "a"), ("S", "P", "a")]]
    stock = [{"store_id": s, "product_id": p, "current_stock": 9} for s, p in [("S", None), (None, "P"), ("S", "P"), ("S", "Q")]]
    frame = lambda rows, table: spark.createDataFrame([tuple(r.get(c) for c in BRONZE[table].names) for r in rows], BRONZE[table])
    found = inventory_positions(frame(stock, "inventory_raw_enterprise"), latest_inventory_events(frame(events, "inventory_events_raw")))
    assert sorted((r.store_id or "", r.product_id or "", r.current_stock) for r in found.collect()) == [
        ("", "P", 1), ("", "P", 9), ("S", "", 1), ("S", "", 9), ("S", "P", 1), ("S", "Q", 9)]


def test_a_sale_goes_to_its_best_campaign(spark):
    day = lambda n: dt.date(2026, 3, n)
    campaign = "event_id string, event_timestamp timestamp, campaign_id string, campaign_name string, region string, category string, " \
               "product_id string, discount_percent decimal(18,2), start_date date, end_date date, campaign_status string"
    rows = [(e, dt.datetime(2026, 1, 1), e, e, "North", c, p, Decimal(d), day(a), day(b), "ACTIVE") for e, c, p, d, a, b in
            [("category", "Toys", None, 10, 1, 10), ("product", None, "P1", 20, 5, 6), ("reversed", "Toys", None, 90, 9, 2)]]
    sale = "transaction_id string, customer_id string, region string, sales_date date, product_id string, category string, " \
           "quantity long, total_amount decimal(18,2), gross_profit decimal(18,2)"
    sales = [(f"T{i}", "C", r, day(d), p, "Toys", 1, 100, 10) for i, (r, d, p) in
             enumerate([("North", 5, "P1"), ("North", 5, "P1"), ("North", 7, "P1"), ("North", 10, "P2"), ("North", 11, "P2"), ("South", 5, "P1")])]
    found = promotion_effectiveness(spark.createDataFrame(rows, campaign),
                                    spark.createDataFrame(sales, sale.replace("decimal(18,2)", "long")))
    assert {r.campaign_id: r.attributed_orders for r in found.collect()} == {"category": 2, "product": 2}


def test_saved_churn_model_scores_without_fitting(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    path = tempfile.mkdtemp(prefix="run-model-", dir="/tmp") + "/churn"
    fitted = {r.customer_id: r.churn_probability for r in models.train_churn_model(spark, root, path).collect() if r.customer_id}
    scores = {r.customer_id: r.churn_probability for r in models.score_saved_churn_model(spark, root, path, "2026-03-31").collect()}
    assert scores.keys() == fitted.keys() and all(abs(scores[c] - fitted[c]) < 1e-9 for c in scores)
    # Reports on the saved model need no tables.
    first, second = (models.evaluate_churn_model(spark, "/nowhere", path).first() for _ in range(2))
    assert first == second and first.roc_auc > 0.5
    assert models.churn_confusion_matrix(spark, "/nowhere", path=path).count() == 2


def test_basic_model_learns_its_rule(spark, data_dir):
    path = tempfile.mkdtemp(prefix="run-model-", dir="/tmp") + "/basic"
    root = os.path.join(data_dir, "sf0.01")
    rows = models.train_basic_churn_model(spark, root, path).collect()
    right = sum((r.churn_probability >= 0.5) == (r.churn_label == 1) for r in rows)
    assert right > 0.9 * len(rows)
    fitted = {r.customer_id: r.churn_probability for r in rows}
    for r in models.predict_churn(spark, root, path=path).collect():
        assert r.churn_probability == pytest.approx(fitted[r.customer_id])
        assert r.predicted_churn_label == int(r.churn_probability >= 0.5)


def test_drift_of_a_saved_model(spark, data_dir):
    path = tempfile.mkdtemp(prefix="run-model-", dir="/tmp") + "/drift"
    dates = ["2025-12-31", "2026-03-31", "2031-01-01"]
    rows = models.churn_model_drift(spark, os.path.join(data_dir, "sf0.01"), dates, path).orderBy("observation_date").collect()
    assert [str(r.observation_date) for r in rows] == dates
    for r, date in zip(rows, dates):
        scored = spark.read.parquet(f"{path}/scores/{date}").collect()
        assert (r.customers, r.churned_customers) == (len(scored), sum(s.churn_label for s in scored))
    assert rows[0].roc_auc > 0.5 and 0 < rows[1].mean_churn_probability < 1
    assert tuple(rows[2])[1:] == (0, 0, None, None, None, None, None)


def test_holidays_reach_the_forecast(spark):
    start = dt.date(2025, 1, 1)
    holidays = [start + dt.timedelta(days=n) for n in range(5, 420, 25)]
    days = [start + dt.timedelta(days=n) for n in range(400)]
    rows = [("P", d, 10 + d.toordinal() * 7 % 5 + 20 * (d in holidays)) for d in days]
    found = forecasting.holiday_demand_forecast(spark.createDataFrame(rows, "product_id string, sales_date date, daily_units_sold long"), holidays)
    effects = {r.forecast_date: r.holiday_effect for r in found.collect()}
    coming = [d for d in effects if d in holidays]
    assert len(effects) == 14
    assert all(effects[d] == 0 for d in effects if d not in holidays)
    assert all(10 < effects[d] < 30 for d in coming)


def test_platform_run_without_messages_gives_the_kpis_of_the_tables(spark, data_dir):
    root = _with_empty(spark, os.path.join(data_dir, "sf0.001"), "retail_messages")
    expected = reports.realtime_executive_kpi(spark, root)
    found = platform.ingest_and_refresh(spark, root)
    assert found.columns == expected.columns
    assert_same_rows(found.collect(), expected.collect())
