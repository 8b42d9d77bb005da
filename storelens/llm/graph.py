"""Connected components over an edge table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in `edges` (columns `a`, `b`, long): one row (`node`, `root`), root the smallest node.

    Alternates the large-star and small-star steps: every node links its larger neighbours, then its smaller ones, to
    the smallest node it knows. Stars replace paths, so a few steps suffice even for long chains. Each step is written
    to the shared folder, so lineage stays short and a lost executor costs one step. Neighbour minima are combined
    before the shuffle and written before they are joined, so Spark can split a node with very many links. No edges give no rows; self-links, nulls and
    repeated edges are harmless.
    """
    pairs = edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = materialize(pairs.distinct(), "components"), None
    while (now := _fingerprint(pairs)) != state:
        state = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")),
                             "components")
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = materialize(large, "components")
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "components")
        small = large.join(lowest, "a")
        pairs = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b")))
                 .filter("a != b").distinct())
        pairs = materialize(pairs, "components")
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and an order-free hash: equal before and after a step that changed nothing."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
