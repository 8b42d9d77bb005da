"""Dashboard filters restrict the input rows before aggregation."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from storelens.plans import dashboards


def test_region_filter_matches_region_breakdown(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    full = dashboards.executive_dashboard(spark, root)
    north = dashboards.executive_dashboard(spark, root, filters={"region": "North"})
    all_row = north.filter(F.col("dimension") == "ALL").drop("dimension", "dim_value").collect()
    region_row = full.filter((F.col("dimension") == "region") & (F.col("dim_value") == "North")).drop(
        "dimension", "dim_value").collect()
    assert_same_rows(all_row, region_row)
    assert north.filter(F.col("dimension") == "region").select("dim_value").distinct().collect()[0][0] == "North"


def test_date_range_filter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lo, hi = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    dash = dashboards.executive_dashboard(spark, root, date_range=(lo, hi))
    days = [r.dim_value for r in dash.filter(F.col("dimension") == "sales_date").collect()]
    assert days and all(lo.isoformat() <= d <= hi.isoformat() for d in days)


def test_inventory_filter_by_status(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    dash = dashboards.inventory_dashboard(spark, root, filters={"inventory_status": "Overstock"})
    total = dash.filter(F.col("dimension") == "ALL").first()
    assert total.overstock_count > 0
    assert total.stock_out_count == total.understock_count == total.healthy_count == 0
