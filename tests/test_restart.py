"""Restart and failure behaviour of the streaming jobs and the CSV loader."""

import os
import tempfile

import pytest

from storelens.plans.jobs import load_bronze_csv
from storelens.sources.bronze import read_bronze
from storelens.sources.sinks import read_batches
from storelens.streaming import maintain, router


def _fresh(tag: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{tag}-", dir="/tmp")


def test_router_restart_repeats_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = _fresh("router")
    out, ckpt = f"{base}/tables", f"{base}/checkpoint"
    q = router.route_retail_events(spark, root, out, ckpt)
    first = read_batches(spark, f"{out}/router_outcomes").count()
    observed = [p["observedMetrics"]["router_metrics"] for p in q.recentProgress if p.get("observedMetrics")]
    table = read_batches(spark, f"{out}/router_metrics").collect()
    assert sum(o["events_received"] for o in observed) == sum(r.events_received for r in table) == first
    events_first = read_batches(spark, f"{out}/sales_events_raw").count()
    router.route_retail_events(spark, root, out, ckpt)
    assert read_batches(spark, f"{out}/router_outcomes").count() == first
    assert read_batches(spark, f"{out}/sales_events_raw").count() == events_first
    messages = read_bronze(spark, root, "retail_messages").filter("topic = 'retail-events'").count()
    assert first == messages


def test_replayed_batch_rewrites_its_own_output(spark, data_dir):
    """Drop the last commit so the stream runs batch 0 again: its folders are replaced, not doubled."""
    root = os.path.join(data_dir, "sf0.001")
    base = _fresh("replay")
    out, ckpt = f"{base}/tables", f"{base}/checkpoint"
    router.ingest_pos_sales(spark, root, out, ckpt)
    before = read_batches(spark, f"{out}/sales_raw_enterprise").count()
    commits = os.path.join(ckpt, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    router.ingest_pos_sales(spark, root, out, ckpt)
    assert read_batches(spark, f"{out}/sales_raw_enterprise").count() == before


def test_inventory_stream_restart_keeps_positions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = _fresh("inventory")
    out, ckpt = f"{base}/tables", f"{base}/checkpoint"
    maintain.maintain_inventory_position(spark, root, out, ckpt)
    first = sorted(maintain.current_inventory_position(spark, out).collect())
    maintain.maintain_inventory_position(spark, root, out, ckpt)
    assert sorted(maintain.current_inventory_position(spark, out).collect()) == first


def test_malformed_csv_leaves_old_table(spark, data_dir):
    base = _fresh("csv")
    csv_root, out = f"{base}/csv", f"{base}/bronze"
    os.makedirs(f"{csv_root}/returns_raw.csv")
    with open(f"{csv_root}/returns_raw.csv/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("return_id,transaction_id,return_reason,return_date\nR1,T1,Damaged,2025-02-01\n")
    loaded = load_bronze_csv(spark, csv_root, out, ["returns_raw"]).collect()
    assert loaded[0].rows_loaded == 1
    # Made-up malformed feed for the test: a date that is not a date.
    with open(f"{csv_root}/returns_raw.csv/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("return_id,transaction_id,return_reason,return_date\nR2,T2,Late,not-a-date\n")
    with pytest.raises(Exception):
        load_bronze_csv(spark, csv_root, out, ["returns_raw"])
    assert [r.return_id for r in spark.read.parquet(f"{out}/returns_raw").collect()] == ["R1"]
    assert os.path.isdir(f"{out}/sales_events_raw")


def test_sales_stream_restarts_with_other_parallelism(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    base = _fresh("restart")
    out, ckpt = f"{base}/tables", f"{base}/checkpoint"
    maintain.maintain_unified_sales(spark, root, out, ckpt, with_kpi=True)
    first = sorted(maintain.current_executive_kpi(spark, out).collect(), key=repr)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        maintain.maintain_unified_sales(spark, root, out, ckpt, with_kpi=True)
        assert sorted(maintain.current_executive_kpi(spark, out).collect(), key=repr) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
