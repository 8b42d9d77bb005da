"""Restate the reported daily executive KPIs once late and corrected sales have arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.exprs import is_true
from storelens.operators import gold, silver
from storelens.operators.latest import ordered_row
from storelens.plans.tables import Sources
from storelens.session import new_run_folder
from storelens.sources.sinks import append_batch, materialize, read_newest

CUTOFF = "2026-06-01T00:00:00Z"
KPI_KEY = ["sales_date", "region", "source_system"]
MEASURES = ["total_orders", "unique_customers", "active_stores", "products_sold", "units_sold", "gross_sales", "total_discount",
            "total_tax", "total_revenue", "gross_profit"]


def sales_before_and_after(src: Sources, cutoff: str) -> DataFrame:
    """Unified clean sales as they were `reported` without the events ingested from `cutoff` on, and as they are `current`.

    A sale that these events don't change is one row with both flags.
    """
    early = is_true(F.col("ingestion_timestamp") < F.lit(cutoff).cast("timestamp"))
    versions = silver.unified_sales_versions(src.sales, src.sales_events.filter(early)).withColumn("late", F.lit(False)).unionByName(
        silver.unified_sales_versions(src.sales.limit(0), src.sales_events.filter(~early)).withColumn("late", F.lit(True)))
    row = ordered_row(["transaction_id", "late"], silver.UNIFIED_ORDER, versions.columns)
    latest = materialize(versions.groupBy("transaction_id").agg(F.max(F.when(~F.col("late"), row)).alias("before"),
                                                                F.max(row).alias("after")), "sale_versions")
    same = F.col("before").eqNullSafe(F.col("after"))
    parts = [(latest.filter(same), "after", True, True), (latest.filter(~same & F.col("before").isNotNull()), "before", True, False),
             (latest.filter(~same), "after", False, True)]
    return reduce(DataFrame.unionByName, [
        silver.conform_unified(rows.select("transaction_id", f"{version}.*"), src.customers, src.products, src.stores)
        .withColumn("reported", F.lit(reported)).withColumn("current", F.lit(current)) for rows, version, reported, current in parts])


def restate_late_sales(spark: SparkSession, root: str, cutoff: str = CUTOFF, out: str | None = None) -> DataFrame:
    """Write the KPIs as reported before `cutoff`, then write anew the days that later arrivals change; return the changes.

    `current_kpis` reads the table in `out`. The days that no changed sale touches are neither counted again nor written.
    """
    table = f"{out or new_run_folder(spark, 'restated_kpis')}/realtime_executive_kpi"
    sales = materialize(sales_before_and_after(Sources(spark, root), cutoff), "sales_before_and_after")
    append_batch(gold.realtime_executive_kpi(sales.filter("reported")).withColumn("removed", F.lit(False)), table, 0)
    # At most as many rows as the calendar has days.
    days = sales.filter("reported != current").select("sales_date").distinct()
    touched = sales.join(F.broadcast(days), sales["sales_date"].eqNullSafe(days["sales_date"]), "left_semi")
    before, after = (materialize(gold.realtime_executive_kpi(touched.filter(state)), "kpis") for state in ("reported", "current"))
    changes = materialize(_changes(before, after), "kpi_changes")
    # A changed day is replaced whole; the added row says that its earlier rows are gone.
    changed = changes.select("sales_date").distinct()
    rows = after.join(F.broadcast(changed), after["sales_date"].eqNullSafe(changed["sales_date"]), "left_semi")
    append_batch(rows.withColumn("removed", F.lit(False)).unionByName(changed.withColumn("removed", F.lit(True)), True), table, 1)
    return changes


def current_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The restated KPI table in `out`."""
    return read_newest(spark, f"{out}/realtime_executive_kpi", ["sales_date"])


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The keys whose row was added, removed or has another measure."""
    states = [kpi.select(F.struct(*KPI_KEY).alias("key"), F.struct(*MEASURES).alias(name)) for kpi, name in ((before, "old"), (after, "new"))]
    kind = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").otherwise("CHANGED")
    return states[0].join(states[1], "key", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "key.*", kind.alias("change_type"), F.col("old.total_orders").alias("orders_before"),
        F.col("new.total_orders").alias("orders_after"), F.col("old.total_revenue").alias("revenue_before"),
        F.col("new.total_revenue").alias("revenue_after"))
