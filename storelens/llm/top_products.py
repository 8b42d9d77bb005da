"""Exact search for the largest inner products.

Candidates are taken in order of falling length, in blocks. For a block, the inner products over the leading directions of
the candidates' singular value decomposition are worked out first; by the Cauchy-Schwarz inequality the rest can't add more
than the product of the remaining lengths. Only candidates that can still enter a query's best `k` are multiplied in full,
and a query is done once even the longest candidate left is too short.

Queries and candidates meet in tasks of bounded size: a group of queries with a share of the candidate blocks. The longest
candidates go first. Their scores tell how long a candidate must be to matter to each query, so queries of like needs form
groups, and a group is sent only the blocks that can still change its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.sinks import materialize

BLOCK = 1024
QUERIES = 2048
SHARE = 1 << 15
LEADING = 16
EXACT = 2.0 ** 53


def _filled(vector: pa.Scalar, dimension: int) -> np.ndarray:
    """Components of a vector, with zeros for those that it lacks."""
    values = vector.values.to_numpy()
    return np.pad(values, (0, dimension - len(values)))


def _pack(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors in the order of the rows: ids and components as bytes, and the length of the first vector."""
    ids, vectors = [], []

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.array(ids, np.int64).tobytes()]),
                                           pa.array([np.array(vectors, np.float64).tobytes()]),
                                           pa.array([float(np.linalg.norm(vectors[0]))])], ["ids", "vectors", "length"])
    for batch in batches:
        for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
            ids.append(key)
            vectors.append(_filled(vector, dimension))
            if len(ids) == BLOCK:
                yield block()
                ids, vectors = [], []
    if ids:
        yield block()


def _pack_queries(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    """Queries in the form of blocks of one vector."""
    for batch in batches:
        ids = [np.int64(key).tobytes() for key in batch.column("id").to_pylist()]
        vectors = [_filled(vector, dimension).tobytes() for vector in batch.column("vector")]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(vectors, pa.binary()), batch.column("queries"),
                                          batch.column("low")], ["ids", "vectors", "queries", "low"])


def _products(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two components over the vectors of a task."""
    total = np.zeros((dimension, dimension))
    for batch in batches:
        for packed in batch.column("vectors"):
            block = np.frombuffer(packed.as_buffer()).reshape(-1, dimension)
            total += block.T @ block
    i, j = np.indices(total.shape).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                     vector_col: str = "vector") -> DataFrame:
    """The `k` candidates with the largest inner product for every row that satisfies `is_query`.

    All rows of other ids are candidates. Returns (`query_id`, `rank` from 1, the candidate's id, `score`); ties go to the
    smaller id, and a query with fewer candidates gets all. Vectors hold whole numbers as doubles; scores are exact. Rows
    without an id or a vector, or with a null, infinite or undefined component, take no part. Shorter vectors count as
    filled up with zeros. Rows that repeat an id are candidates each; queries that repeat one share a ranking.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = materialize(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                                      F.coalesce(is_query, F.lit(False)).alias("is_query"))
                       .filter(F.col("id").isNotNull() & F.forall("vector", finite))
                       .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), "vectors")
    dimension = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] or 1
    blocks = materialize(
        rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
        .select("id", "vector").mapInArrow(lambda batches: _pack(batches, dimension), "ids binary, vectors binary, length double")
        .withColumn("block", F.monotonically_increasing_id()), "blocks")
    sums = blocks.mapInArrow(lambda batches: _products(batches, dimension), "i long, j long, total double")
    gram = np.zeros((dimension, dimension))
    for i, j, total in sums.groupBy("i", "j").agg(F.sum("total")).collect():
        gram[i, j] = total
    directions = np.linalg.eigh(gram)[1][:, ::-1].copy()

    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    groups = max(1, -(-n_queries // QUERIES))
    asked = rows.filter("is_query").select("id", "length", "vector")
    longest = materialize(blocks.orderBy("block").limit(SHARE // BLOCK), "longest")
    of_group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    first = materialize(_meet(asked.withColumn("queries", of_group).withColumn("low", F.lit(None).cast("long")), longest,
                              F.sequence(F.lit(0), F.lit(groups - 1)), 1, dimension, directions, k), "first_scores")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = first.withColumn("rank", F.row_number().over(order))
    low = ranked.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("low"))
    # A query with a positive least score has no use for candidates shorter than this; the others can use any.
    needed = F.when(F.col("low") > 0, F.col("low") / F.sqrt("length") * (1 - 1e-9)).otherwise(-1.0)
    grouped = materialize(asked.join(low, "id", "left").withColumn("needed", needed).repartitionByRange(groups, "needed", "id")
                          .withColumn("queries", F.spark_partition_id()), "queries")
    least = dict(grouped.groupBy("queries").agg(F.min("needed")).collect())
    needs = F.lit([least.get(group, math.inf) for group in range(max(least, default=0) + 1)])
    useful = F.filter(F.sequence(F.lit(0), F.size(needs) - 1), lambda group: F.get(needs, group) <= F.col("length"))
    rest = blocks.join(longest.select("block"), "block", "left_anti")
    later = _meet(grouped, rest, useful, max(1, -(-n_rows // SHARE)), dimension, directions, k)
    return (first.unionByName(later).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _meet(asked: DataFrame, blocks: DataFrame, groups: Column, shares: int, dimension: int, directions: np.ndarray,
          k: int) -> DataFrame:
    """The best `k` of each share of `blocks` for every query, where `groups` lists the query groups that a block is sent to."""
    asks = asked.select("id", "vector", "queries", "low").mapInArrow(
        lambda batches: _pack_queries(batches, dimension), "ids binary, vectors binary, queries int, low long")
    tasks = (asks.select("queries", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(True).alias("asks"),
                         "ids", "vectors", "low")
             .unionByName(blocks.select(F.explode(groups).alias("queries"), F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int")
                                        .alias("share"), F.lit(False).alias("asks"), "ids", "vectors",
                                        F.lit(None).cast("long").alias("low"))))
    return tasks.groupBy("queries", "share").applyInPandas(
        lambda group: _search(group, directions, k), "query_id long, id long, score long")


def _search(group: pd.DataFrame, directions: np.ndarray, k: int) -> pd.DataFrame:
    """The best `k` of a share of the candidates for each query of a block."""
    dimension = len(directions)
    unpack = lambda part: (np.concatenate([np.frombuffer(x, np.int64) for x in part["ids"]] or [np.empty(0, np.int64)]),
                           np.concatenate([np.frombuffer(x).reshape(-1, dimension) for x in part["vectors"]]
                                          or [np.empty((0, dimension))]))
    query_ids, queries = unpack(group[group["asks"]])
    ids, candidates = unpack(group[~group["asks"]])
    lengths = np.linalg.norm(candidates, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, candidates, lengths = ids[order], candidates[order], lengths[order]
    turned, query_turned = candidates @ directions, queries @ directions
    rest, query_rest = (np.linalg.norm(x[:, LEADING:], axis=1) for x in (turned, query_turned))
    query_lengths = np.linalg.norm(queries, axis=1)
    slack = 1e-9 * (query_lengths * lengths.max(initial=0) + 1)
    exact = (query_lengths.max(initial=0) * lengths.max(initial=0) < EXACT)

    top = np.empty((3, 0), np.int64)  # query's place, score, candidate's place; by query, best first
    least = group.loc[group["asks"], "low"].astype(float).fillna(-np.inf).to_numpy()
    for at in range(0, len(ids), BLOCK):
        part = slice(at, at + BLOCK)
        open_ = np.flatnonzero(query_lengths * lengths[at] + slack >= least)
        if not len(open_):
            break
        bound = query_turned[open_, :LEADING] @ turned[part, :LEADING].T + np.outer(query_rest[open_], rest[part])
        q, c = np.nonzero((bound + slack[open_, None] >= least[open_, None]) & (query_ids[open_, None] != ids[None, part]))
        if exact and len(q) > bound.size // 8:
            score = (queries[open_] @ candidates[part].T)[q, c]
        elif exact:
            score = np.einsum("ij,ij->i", queries[open_[q]], candidates[at + c])
        else:
            score = np.array([sum(int(x) * int(y) for x, y in zip(queries[open_[i]], candidates[at + j])) for i, j in zip(q, c)])
        enters = score >= least[open_[q]]
        new = np.array([open_[q[enters]], score[enters].astype(np.int64), at + c[enters]])
        top = np.concatenate([top, new], axis=1)
        top = top[:, np.lexsort((ids[top[2]], -top[1], top[0]))]
        first = np.searchsorted(top[0], np.arange(len(queries) + 1))
        top = top[:, np.arange(top.shape[1]) - first[top[0]] < k]
        first = np.searchsorted(top[0], np.arange(len(queries) + 1))
        full = np.flatnonzero(np.diff(first) == k)
        least[full] = np.maximum(least[full], top[1, first[full] + k - 1])
    return pd.DataFrame({"query_id": query_ids[top[0]], "id": ids[top[2]], "score": top[1]})


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products for every twentieth vector of the `embeddings` table, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.when(finite, steps).alias("vector"))
    return largest_products(vectors, F.col("vec_id") % 20 == 0)
