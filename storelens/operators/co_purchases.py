"""Counts of the customers that any two products have in common.

A customer with n products has n x n pairs, so pairs aren't shuffled. The products are dealt into slices, and each pair of
slices is one task's share: it gets the part of every basket that lies in either slice and counts the pairs itself. A purchase
is sent to two tasks per slice at most, and the number of slices grows with the square root of the purchases.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs that a task counts at once.
CHUNK = 1 << 22

PAIR_SCHEMA = ("a_product_id string, b_product_id string, common_customers bigint, customers_a bigint, customers_b bigint")


def common_customers(purchases: DataFrame, slice_size: int, strongest: int | None = None) -> DataFrame:
    """Common customers of every ordered pair of different products, and all customers of each.

    `purchases` has one row per customer and product. With `strongest`, pairs that surely have that many stronger ones of the
    same first product may be left out.
    """
    slices = max(1, ceil(sqrt(purchases.count() / slice_size)))
    customers = purchases.groupBy("product_id").agg(F.count("*").alias("customers"))
    parts = (purchases.join(customers, "product_id")
             .groupBy("customer_id", F.pmod(F.xxhash64("product_id"), F.lit(slices)).alias("slice"))
             .agg(F.collect_list("product_id").alias("products"), F.collect_list("customers").alias("customers"))
             .groupBy("customer_id").agg(F.collect_list(F.struct("slice", "products", "customers")).alias("parts"))
             .filter((F.size("parts") > 1) | (F.size(F.col("parts")[0]["products"]) > 1)))
    shares = (parts.select("parts", F.explode("parts").alias("a")).select("a", F.explode("parts").alias("b"))
              .select(F.col("a.slice").alias("a_slice"), F.col("b.slice").alias("b_slice"),
                      F.col("a.products").alias("a"), F.col("b.products").alias("b"),
                      F.col("a.customers").alias("a_customers"), F.col("b.customers").alias("b_customers"))
              .repartition(slices * slices, "a_slice", "b_slice"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from count_pairs(pa.Table.from_batches(batches), strongest)

    return shares.groupBy("a_slice", "b_slice").applyInArrow(count, PAIR_SCHEMA)


def count_pairs(baskets: pa.Table, strongest: int | None) -> Iterator[pa.RecordBatch]:
    """Counted pairs of a product in list `a` and one in list `b` of the same row."""
    a, b = (baskets[side].combine_chunks() for side in "ab")
    products = pa.concat_arrays([a.flatten(), b.flatten()]).dictionary_encode()
    codes, names = products.indices.to_numpy(), products.dictionary
    customers = np.zeros(len(names), np.int64)
    customers[codes] = np.concatenate([baskets[f"{side}_customers"].combine_chunks().flatten().to_numpy() for side in "ab"])
    a_sizes, b_sizes = (np.diff(side.offsets.to_numpy()) for side in (a, b))
    a_codes, b_codes = np.split(codes, [a_sizes.sum()])

    # Purchases of list `a` by product; each meets the `b` products of its basket.
    order = np.argsort(a_codes, kind="stable")
    first = a_codes[order].astype(np.int64)
    basket = np.repeat(np.arange(len(a_sizes)), a_sizes)[order]
    size = b_sizes[basket]
    begin = (np.cumsum(b_sizes) - b_sizes)[basket]
    ends = np.append(np.flatnonzero(np.diff(first)) + 1, len(first))
    pairs = np.cumsum(size)[ends - 1]
    start = done = 0
    while done < len(ends):
        # As many whole products as fit into a chunk, one at least.
        before = pairs[done - 1] if done else 0
        done = max(done + 1, int(np.searchsorted(pairs, before + CHUNK, "right")))
        end = ends[done - 1]
        sizes = size[start:end]
        second = b_codes[np.arange(sizes.sum()) + np.repeat(begin[start:end] - (np.cumsum(sizes) - sizes), sizes)]
        found, common = np.unique(np.repeat(first[start:end] * len(names), sizes) + second, return_counts=True)
        x, y = np.divmod(found, len(names))
        x, y, common = (v[x != y] for v in (x, y, common))
        if strongest:
            x, y, common = _strongest(x, y, common, strongest)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(x)), names.take(pa.array(y)), pa.array(common),
                                          pa.array(customers[x]), pa.array(customers[y])],
                                         ["a_product_id", "b_product_id", "common_customers", "customers_a", "customers_b"])
        start = end


def _strongest(x: np.ndarray, y: np.ndarray, common: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of each `x` that have fewer than `k` stronger ones."""
    order = np.lexsort((-common, x))
    x, y, common = x[order], y[order], common[order]
    begins = np.searchsorted(x, x)
    last = np.minimum(begins + k, np.searchsorted(x, x, "right")) - 1
    keep = common >= common[last]
    return x[keep], y[keep], common[keep]
