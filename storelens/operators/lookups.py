"""Dimension lookups: left equi-joins that attach customer, product and store attributes.

Dimension joins are plain left equi-joins. Every dimension row with the id
matches, so a repeated id repeats the fact row, and an unknown id yields NULL
attributes. No broadcast is forced: Catalyst broadcasts a side whose estimated
size is under `spark.sql.autoBroadcastJoinThreshold`, and adaptive execution
switches to a broadcast only after measuring the side at run time; everything
larger stays a shuffle join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Mapping[str, str]) -> DataFrame:
    """Left-join `dim` on `fact_key == dim_key`, adding `columns` (dim name -> output name)."""
    key_alias = f"_lk_{dim_key}"
    right = dim.select(F.col(dim_key).alias(key_alias),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = facts.join(right, facts[fact_key] == right[key_alias], "left")
    return joined.drop(key_alias)


CUSTOMER_ATTRS = {"customer_name": "customer_name", "gender": "gender", "age": "age",
                  "city": "customer_city", "state": "customer_state", "loyalty_tier": "loyalty_tier"}
PRODUCT_ATTRS = {"product_name": "product_name", "category": "category", "sub_category": "sub_category",
                 "brand": "brand", "cost_price": "cost_price", "selling_price": "selling_price"}
STORE_ATTRS = {"store_name": "store_name", "city": "store_city", "state": "store_state", "region": "region",
               "store_type": "store_type"}


def enrich_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach customer, product and store attributes to sale rows."""
    out = lookup(sales, customers, "customer_id", "customer_id", CUSTOMER_ATTRS)
    out = lookup(out, products, "product_id", "product_id", PRODUCT_ATTRS)
    return lookup(out, stores, "store_id", "store_id", STORE_ATTRS)

