"""Rows that fail data-quality checks, each with the names of all the checks that it fails."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.exprs import is_true

SALES_CHECKS = ("duplicate_transactions", "invalid_product", "missing_customer", "null_validation", "sales_validation")
STOCK_CHECKS = ("inventory_validation",)


def _failing(rows: DataFrame, columns: list[str], checks: Mapping[str, Column]) -> DataFrame:
    """Rows with a true check: `columns` and `failed_checks`, in alphabetical order."""
    failed = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(checks)]))
    return rows.select(*columns, failed.alias("failed_checks")).filter(F.size("failed_checks") > 0)


def failed_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales that repeat a transaction id, lack an id, name an unknown product or customer, or have no positive amount.

    An unknown transaction id counts as one id. Repeated ids are counted before the join, with partial counts, and the
    joins are plain equi-joins, so adaptive execution can split an id that many rows share.
    """
    repeated = (sales.groupBy(F.col("transaction_id").alias("_id")).agg(F.count(F.lit(1)).alias("_copies"))
                .filter("_copies > 1"))
    known_products = products.select(F.col("product_id").alias("_product")).dropna().distinct()
    known_customers = customers.select(F.col("customer_id").alias("_customer")).dropna().distinct()
    rows = (sales.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_id")), "left")
            .join(known_products, F.col("product_id") == F.col("_product"), "left")
            .join(known_customers, F.col("customer_id") == F.col("_customer"), "left"))
    ids = ["transaction_id", "customer_id", "product_id", "store_id"]
    return _failing(rows, sales.columns, {
        "duplicate_transactions": F.col("_copies").isNotNull(),
        "invalid_product": F.col("_product").isNull(),
        "missing_customer": F.col("_customer").isNull(),
        "null_validation": F.array_contains(F.array(*[F.col(c).isNull() for c in ids]), True),
        "sales_validation": is_true((F.col("quantity") <= 0) | (F.col("total_amount") <= 0))})


def failed_stock(inventory: DataFrame) -> DataFrame:
    """Snapshot rows with negative store stock."""
    return _failing(inventory, inventory.columns, {"inventory_validation": is_true(F.col("current_stock") < 0)})
