"""Data-quality checks, reconciliation counts and refresh gates.

Checks that list offending rows are filters or anti-joins; counts are
one-row global aggregates (partial counts per task, one final merge).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each table under its name.

    The tables are tagged and unioned, then counted in one aggregate, so
    the scans read no columns and no join is needed.
    """
    tagged = None
    for i, df in enumerate(tables.values()):
        part = df.select(F.lit(i).alias("_t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("_t") == i).alias(name) for i, name in enumerate(tables)])


def data_quality_summary(sales: DataFrame, customers: DataFrame, products: DataFrame,
                         inventory: DataFrame) -> DataFrame:
    """One row of bronze row counts."""
    return row_counts({"TotalSales": sales, "Customers": customers, "Products": products,
                       "InventoryRecords": inventory})


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Transaction ids with more than one row (NULL is one value)."""
    return (sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def invalid_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose product id is NULL or not in the product dimension."""
    known = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return sales.join(known, "product_id", "left_anti").select("transaction_id", "product_id")


def missing_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose customer id is NULL or not in the customer dimension."""
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return sales.join(known, "customer_id", "left_anti").select("transaction_id", "customer_id")


def null_validation(sales: DataFrame) -> DataFrame:
    """Sales missing a transaction, customer, product or store id."""
    return sales.filter(F.col("transaction_id").isNull() | F.col("customer_id").isNull()
                        | F.col("product_id").isNull() | F.col("store_id").isNull())


def sales_validation(sales: DataFrame) -> DataFrame:
    """Sales with a non-positive quantity or total amount (NULL tests are unknown)."""
    return sales.filter((F.col("quantity") <= 0) | (F.col("total_amount") <= 0))


def inventory_validation(inventory: DataFrame) -> DataFrame:
    """Snapshot rows with negative store stock."""
    return inventory.filter(F.col("current_stock") < 0)


def labelled_counts(tables: Mapping[str, DataFrame], label: str, value: str, order_desc: bool = False) -> DataFrame:
    """One row per table: its label and row count (0 when empty)."""
    parts = [t.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if order_desc:
        out = out.orderBy(F.col(value).desc(), F.col(label))
    return out


def event_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per event kind, largest first."""
    return labelled_counts(tables, "event_type", "event_count", order_desc=True)


def gold_summary(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per gold mart under its metric label."""
    return labelled_counts(marts, "metric", "value")


def bronze_gate(sales: DataFrame, sales_events: DataFrame) -> DataFrame:
    """Passed when both sales inputs have rows."""
    out = row_counts({"batch_rows": sales, "event_rows": sales_events})
    return out.select(((F.col("batch_rows") > 0) & (F.col("event_rows") > 0)).alias("passed"), "batch_rows",
                      "event_rows")


def silver_gate(unified: DataFrame) -> DataFrame:
    """Passed when unified sales exist and none has a non-positive quantity or price."""
    out = unified.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
                      F.count_if(F.col("unit_price") <= 0).alias("bad_price"))
    return out.select(((F.col("rows") > 0) & (F.col("bad_quantity") == 0) & (F.col("bad_price") == 0))
                      .alias("passed"), "rows", "bad_quantity", "bad_price")


def gold_gate(*marts: DataFrame) -> DataFrame:
    """Passed when every mart has at least one row."""
    out = row_counts({f"_m{i}": m.limit(1) for i, m in enumerate(marts)})
    passed = F.lit(True)
    for i in range(len(marts)):
        passed = passed & (F.col(f"_m{i}") > 0)
    return out.select(passed.alias("passed"))


def forecast_completeness(dashboard: DataFrame) -> DataFrame:
    """Rows, products, days and date range of the forecast dashboard."""
    return dashboard.agg(F.count(F.lit(1)).alias("forecast_rows"),
                         F.countDistinct("product_id").alias("forecasted_products"),
                         F.countDistinct("forecast_date").alias("forecast_days"),
                         F.min("forecast_date").alias("first_forecast_date"),
                         F.max("forecast_date").alias("last_forecast_date"))
