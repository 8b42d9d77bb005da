"""The restocking plan unit by unit, and restated KPIs against a rebuild."""

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from helpers import assert_same_rows
from storelens.operators.planning import promotion_uplift, restocking_plan
from storelens.plans import reports, restatement
from storelens.sources.bronze import read_bronze


def _plan(positions):
    """Transfers by lining up every single unit."""
    lowest = {}
    for store, product, stock, level in positions:
        if None not in (store, product, stock, level) and level >= 0:
            key = (product, store)
            lowest[key] = min(lowest.get(key, (stock, -level)), (stock, -level))
    found = Counter()
    for product in {p for p, _ in lowest}:
        stores = sorted((s, stock, -level) for (p, s), (stock, level) in lowest.items() if p == product)
        needed = [s for s, stock, level in stores if stock < level for _ in range(3 * level - stock)]
        spare = [s for s, stock, level in stores if stock > 5 * level for _ in range(stock - 3 * level)]
        for i, store in enumerate(needed):
            found[product, store, spare[i] if i < len(spare) else None] += 1
    return {(*key, n) for key, n in found.items()}


def test_plan_moves_each_unit_once(spark, data_dir):
    chance = random.Random(5)
    rows = [(f"s{chance.randrange(12):02}", f"p{i % 40}", chance.choice([0, 1, 3, 20, 60, 90]), chance.choice([0, 2, 5, 9]))
            for i in range(600)]
    rows += [(None, "p1", 0, 5), ("s1", None, 0, 5), ("s1", "p1", None, 5), ("s1", "p1", 0, None), ("s1", "p1", 0, -1), ("s", "q", -2, 1)]
    schema = "store_id string, product_id string, current_stock long, reorder_level long"
    found = restocking_plan(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in found.collect()} == _plan(rows)
    root = os.path.join(data_dir, "odd")
    positions = reports.latest_inventory_position(spark, root).select("store_id", "product_id", "current_stock", "reorder_level")
    assert {tuple(r) for r in reports.restocking_plan(spark, root).collect()} == _plan([tuple(r) for r in positions.collect()])


def test_restated_kpis_equal_a_rebuild(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        early = tempfile.mkdtemp(prefix="run-early-", dir="/tmp")
        for name in os.listdir(root):
            if name != "sales_events_raw.parquet":
                os.symlink(os.path.join(root, name), os.path.join(early, name))
        in_time = F.col("ingestion_timestamp") < F.lit("2026-06-01T00:00:00Z").cast("timestamp")
        read_bronze(spark, root, "sales_events_raw").filter(in_time).write.parquet(f"{early}/sales_events_raw")
        out = tempfile.mkdtemp(prefix="run-restated-", dir="/tmp") + "/kpis"
        changes = restatement.restate_late_sales(spark, root, out=out).collect()
        before, after = (reports.realtime_executive_kpi(spark, r) for r in (early, root))
        assert_same_rows(restatement.current_kpis(spark, out).select(*after.columns).collect(), after.collect())
        key = lambda r: (r.sales_date, r.region, r.source_system)
        old, new = ({key(r): r for r in kpi.collect()} for kpi in (before, after))
        differing = {k for k in old.keys() | new.keys() if k not in old or k not in new
                     or any(old[k][m] != new[k][m] for m in restatement.MEASURES)}
        assert differing and {key(r) for r in changes} == differing
        for r in changes:
            assert r.change_type == ("ADDED" if key(r) not in old else "REMOVED" if key(r) not in new else "CHANGED")
            assert r.orders_before == (old[key(r)].total_orders if key(r) in old else None)
            assert r.revenue_after == (new[key(r)].total_revenue if key(r) in new else None)
        written = spark.read.parquet(f"{out}/realtime_executive_kpi").filter("batch_id = 1").select("sales_date").distinct()
        assert {r.sales_date for r in written.collect()} == {r.sales_date for r in changes}
    assert restatement.restate_late_sales(spark, root, "2100-01-01T00:00:00Z").count() == 0


def test_uplift_meets_one_sum_per_category_and_day(spark):
    day = dt.date(2026, 1, 1)
    sales = spark.createDataFrame(
        [("N", p, c, day + dt.timedelta(days=d), 1 + d, 1.0) for d in range(4) for p, c in (("p1", "A"), ("p2", "A"), ("p1", "B"), ("p1", None))],
        "region string, product_id string, category string, sales_date date, quantity long, total_amount double")
    campaigns = spark.createDataFrame([("c", "N", p, "A", day + dt.timedelta(days=2), day + dt.timedelta(days=3)) for p in ("p1", None)],
                                      "campaign_id string, region string, product_id string, category string, start_date date, end_date date")
    uplift = promotion_uplift(campaigns, sales)
    assert re.search(r"Aggregate \[region#\d+, category#\d+, sales_date#\d+\]", uplift._jdf.queryExecution().optimizedPlan().toString())
    assert {r.product_id: (r.units_before, r.units_during) for r in uplift.collect()} == {"p1": (12, 28), None: (6, 14)}
