"""Stream-maintained tables over several micro-batches equal the batch rebuild.

The event tables are split by the test into four files in arrival order, so
late events and replays land in later micro-batches than the rows they
correct.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows
from storelens.operators import gold
from storelens.plans import reports
from storelens.sources.bronze import read_bronze
from storelens.sources.schemas import BRONZE
from storelens.streaming import maintain

STATIC = ["stores_raw", "products_raw", "customers_raw", "sales_raw_enterprise", "inventory_raw_enterprise"]
STREAMED = ["sales_events_raw", "customer_events_raw", "inventory_events_raw"]


@pytest.fixture(scope="module")
def split_root(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    root = tempfile.mkdtemp(prefix="run-split-", dir="/tmp")
    for t in STATIC:
        read_bronze(spark, src, t).write.parquet(os.path.join(root, t))
    for t in STREAMED:
        df = read_bronze(spark, src, t)
        # Four arrival slices; the window over the whole table is fine for this small test table.
        tagged = df.withColumn("_part", F.ntile(4).over(Window.orderBy("ingestion_timestamp", "event_id")))
        for i in range(1, 5):
            tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                os.path.join(root, t, f"arrival={i}"))
    return root


def _flatten(spark, root, table):
    return spark.read.parquet(*[os.path.join(root, table, d) for d in sorted(os.listdir(os.path.join(root, table)))
                                if d.startswith("arrival=")])


def test_unified_sales_over_batches(spark, split_root):
    base = tempfile.mkdtemp(prefix="run-unified-", dir="/tmp")
    out, ckpt = f"{base}/tables", f"{base}/checkpoint"
    maintain.maintain_unified_sales(spark, split_root, out, ckpt, with_kpi=True, files_per_batch=1)
    got = maintain.current_unified_sales(spark, out)
    batch_view = os.path.join(base, "flat")
    for t in STATIC:
        spark.read.parquet(os.path.join(split_root, t)).write.parquet(os.path.join(batch_view, t))
    _flatten(spark, split_root, "sales_events_raw").write.parquet(os.path.join(batch_view, "sales_events_raw"))
    expected = reports.sales_unified_clean(spark, batch_view)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())
    kpi = maintain.current_executive_kpi(spark, out)
    expected_kpi = gold.realtime_executive_kpi(expected)
    assert_same_rows(kpi.select(*expected_kpi.columns).collect(), expected_kpi.collect())
    changes = spark.read.parquet(f"{out}/sales_unified_clean").filter("not removed")
    per_batch = {r.batch_id: r["count"] for r in changes.groupBy("batch_id").count().collect()}
    # The batch sales and a quarter of the events come first; after that only touched transactions are written.
    assert len(per_batch) == 4 and max(per_batch) == 3 and max(per_batch.values()) == per_batch[0]
    maintain.maintain_unified_sales(spark, split_root, out, ckpt, with_kpi=True, files_per_batch=1)
    assert_same_rows(maintain.current_unified_sales(spark, out).select(*expected.columns).collect(),
                     expected.collect())


def test_behavior_and_inventory_over_batches(spark, split_root):
    base = tempfile.mkdtemp(prefix="run-others-", dir="/tmp")
    maintain.maintain_customer_behavior(spark, split_root, f"{base}/b", f"{base}/b_ckpt", files_per_batch=1)
    maintain.maintain_inventory_position(spark, split_root, f"{base}/i", f"{base}/i_ckpt", files_per_batch=1)
    batch_view = os.path.join(base, "flat")
    for t in STATIC:
        spark.read.parquet(os.path.join(split_root, t)).write.parquet(os.path.join(batch_view, t))
    for t in ("customer_events_raw", "inventory_events_raw"):
        _flatten(spark, split_root, t).write.parquet(os.path.join(batch_view, t))
    expected_b = reports.customer_behavior_summary(spark, batch_view)
    got_b = maintain.current_summary(spark, f"{base}/b")
    assert_same_rows(got_b.select(*expected_b.columns).collect(), expected_b.collect())
    expected_i = reports.latest_inventory_position(spark, batch_view)
    got_i = maintain.current_inventory_position(spark, f"{base}/i")
    assert_same_rows(got_i.select(*expected_i.columns).collect(), expected_i.collect())


def _sale_events(spark, folder, name, *events):
    """Add a file of sale events: (transaction, time, customer, quantity)."""
    rows = [{"event_id": f"{name}-{i}", "transaction_id": t, "event_timestamp": at, "customer_id": c, "product_id": "p",
             "store_id": "s", "quantity": q, "unit_price": Decimal("2.00"), "total_amount": Decimal("2.00") * q}
            for i, (t, at, c, q) in enumerate(events)]
    schema = BRONZE["sales_events_raw"]
    (spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).coalesce(1)
     .write.parquet(f"{folder}/sales_events_raw/arrival={name}"))


def test_late_correction_changes_only_its_days(spark):
    root, base = (tempfile.mkdtemp(prefix="run-late-", dir="/tmp") for _ in range(2))
    for t in STATIC:
        spark.createDataFrame([], BRONZE[t]).write.parquet(f"{root}/{t}")
    day = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc)
    out, ckpt = f"{base}/tables", f"{base}/checkpoint"
    run = lambda: maintain.maintain_unified_sales(spark, root, out, ckpt, with_kpi=True)

    def kpis():
        rows = maintain.current_executive_kpi(spark, out).collect()
        return {r.sales_date and r.sales_date.day: (r.total_orders, r.unique_customers, r.units_sold) for r in rows}
    _sale_events(spark, root, "1", ("a", day(1), "x", 1), ("b", day(1), "y", 1), ("c", day(2), "x", 1), ("d", day(3), "x", 1),
                 ("e", None, "x", 1))
    run()
    assert kpis() == {1: (2, 2, 2), 2: (1, 1, 1), 3: (1, 1, 1), None: (1, 1, 1)}
    # b moves to day 4, c becomes invalid, e gets a time; an older version of a changes nothing.
    _sale_events(spark, root, "2", ("b", day(4), "y", 5), ("c", day(2) + dt.timedelta(hours=1), "x", 0),
                 ("a", day(1) - dt.timedelta(hours=1), "z", 9), ("e", day(4), "x", 2))
    run()
    assert kpis() == {1: (1, 1, 1), 3: (1, 1, 1), 4: (2, 2, 7)}
    written = spark.read.parquet(f"{out}/realtime_executive_kpi").filter("batch_id > 0").select("day").distinct().collect()
    assert {r.day.day if r.day.year > 1000 else None for r in written} == {1, 2, 4, None}
    expected = reports.sales_unified_clean(spark, root)
    assert_same_rows(maintain.current_unified_sales(spark, out).select(*expected.columns).collect(), expected.collect())
