"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are clustered by direction. By the triangle inequality on angles, no member of a cluster can have a larger inner
product with a candidate than their lengths times the cosine of the candidate's angle to the cluster's centre, less the
cluster's widest angle. Candidates are sorted by that bound once per cluster, and every member walks this one list until its
result is certain: nothing further down can reach its worst result so far, or the least score asked for.

The walk is done twice, first for the positives of each anchor, then for the negatives just below each positive. By then the
least useful score is known, so candidates that no member of a cluster can use are left out before anything is shuffled.
Clusters meet candidates in tasks of bounded size, whatever the number of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.words import map_texts
from storelens.sources.sinks import materialize

MAX_CLUSTERS = 1024
SAMPLE = 20_000
GROUP_ASKS = 4096
SHARE = 1 << 15
STEP = 1024
EXACT = 2.0 ** 53
LONGEST = 2 ** 63 - 1
PACKED = "ids binary, labels binary, vectors binary, bounds binary"


@dataclass
class Clusters:
    """Unit centres, and per cluster the widest angle of a member, the least bound of use to one, and its number of parts."""

    centres: np.ndarray
    widest: np.ndarray
    floors: np.ndarray
    parts: np.ndarray


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), dimension))
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(dimension) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _angles(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the vectors and their angles to the centres; a zero vector has no direction and angle 0."""
    lengths = np.linalg.norm(vectors, axis=1)
    cosines = vectors / np.maximum(lengths, 1e-300)[:, None] @ centres.T
    return lengths, np.where(lengths[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0)


def cluster_centres(vectors: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Directions of `n` clusters by spherical k-means. They decide how early a walk ends, never what it finds."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    centres = units[np.linspace(0, len(units) - 1, n).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _assign(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Nearest cluster, angle to its centre, and the least bound of use for every ask."""
    for batch in batches:
        lengths, angles = _angles(_matrix(batch.column("vector"), centres.shape[1]), centres)
        cluster = np.argmin(angles, axis=1)
        low = batch.column("low").to_numpy().astype(float)
        floor = np.where((lengths > 0) & (low > -LONGEST), low / np.maximum(lengths, 1e-300), -np.inf)
        added = [cluster.astype(np.int32), angles[np.arange(len(cluster)), cluster], floor]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)],
                                         [*batch.schema.names, "cluster", "angle", "floor"])


def _deal(batches: Iterator[pa.RecordBatch], clusters: Clusters, shares: int) -> Iterator[pa.RecordBatch]:
    """Candidates packed for every cluster that can use them, with their bounds."""
    share = TaskContext.get().partitionId()
    for batch in batches:
        share = (share + 1) % shares
        ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        vectors = _matrix(batch.column("vector"), clusters.centres.shape[1])
        lengths, angles = _angles(vectors, clusters.centres)
        bounds = lengths[:, None] * np.cos(np.maximum(0, angles - clusters.widest)) + 1e-6 * (lengths[:, None] + 1)
        rows = []
        for cluster in range(len(clusters.centres)):
            useful = np.flatnonzero(bounds[:, cluster] >= clusters.floors[cluster])
            if len(useful):
                packed = [x[useful].tobytes() for x in (ids, labels, vectors, bounds[:, cluster])]
                rows += [(cluster, part, share, *packed) for part in range(clusters.parts[cluster])]
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in columns[:3]),
                                              *(pa.array(c, pa.binary()) for c in columns[3:])],
                                             ["cluster", "part", "share", "ids", "labels", "vectors", "bounds"])


def _products(asks: np.ndarray, candidates: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers as longs; those beyond the range of a long stay at its end."""
    if exact:
        return (asks @ candidates.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    return np.clip(whole(asks) @ whole(candidates).T, -LONGEST, LONGEST).astype(np.int64)


def _walk(asks: pd.DataFrame, packed: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The best `k` candidates of a share for each ask of a cluster, by one list sorted by falling bound."""
    vectors = np.stack(asks["vector"].to_list()) if len(asks) else np.empty((0, 1))
    join = lambda name, kind: np.frombuffer(b"".join(packed[name]), kind)
    bounds = join("bounds", np.float64)
    order = np.argsort(-bounds, kind="stable")
    bounds, ids, labels = bounds[order], join("ids", np.int64)[order], join("labels", np.int64)[order]
    candidates = join("vectors", np.float64).reshape(len(ids), -1)[order]
    vectors = np.pad(vectors, ((0, 0), (0, candidates.shape[1] - vectors.shape[1]))) if len(ids) else vectors
    lengths = np.linalg.norm(vectors, axis=1)
    exact = lengths.max(initial=0) * np.linalg.norm(candidates, axis=1).max(initial=0) < EXACT
    ask_ids, ask_labels, low, high = (asks[c].to_numpy() for c in ("id", "label", "low", "high"))
    # Asks of one anchor share its products.
    distinct, vector_of = np.unique(vectors, axis=0, return_inverse=True) if len(ids) else (vectors, None)

    top = np.empty((3, 0), np.int64)  # ask, score, candidate's place; by ask, best first
    least = low.copy()  # a useful score is at least this
    for at in range(0, len(ids), STEP):
        open_ = np.flatnonzero(lengths * bounds[at] + 1e-6 >= least)
        if not len(open_):
            break
        part = slice(at, at + STEP)
        needed, of = np.unique(vector_of[open_], return_inverse=True)
        score = _products(distinct[needed], candidates[part], exact)[of]
        fits = (score >= least[open_, None]) & (score <= high[open_, None]) & (ask_ids[open_, None] != ids[None, part])
        fits &= (ask_labels[open_, None] == labels[None, part]) == same_label
        ask, place = np.nonzero(fits)
        top = np.concatenate([top, [open_[ask], score[ask, place], at + place]], axis=1)
        top = top[:, np.lexsort((ids[top[2]], -top[1], top[0]))]
        first = np.searchsorted(top[0], np.arange(len(asks) + 1))
        top = top[:, np.arange(top.shape[1]) - first[top[0]] < k]
        first = np.searchsorted(top[0], np.arange(len(asks) + 1))
        full = np.flatnonzero(np.diff(first) == k)
        least[full] = np.maximum(low[full], top[1, first[full] + k - 1])
    return pd.DataFrame({"ask": asks["ask"].to_numpy()[top[0]], "id": ids[top[2]], "score": top[1]})


def _best_candidates(asks: DataFrame, rows: DataFrame, centres: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """For every ask the best `k` of `rows` with a score from `low` to `high`: (`ask`, `id`, `score`, `rank`)."""
    columns = "ask long, id long, label long, vector array<double>, low long, high long"
    assigned = materialize(map_texts(asks.select(*(c.split()[0] for c in columns.split(", "))),
                                     lambda batches: _assign(batches, centres),
                                     f"{columns}, cluster int, angle double, floor double"), "asks")
    clusters = Clusters(centres, np.zeros(len(centres)), np.full(len(centres), np.inf), np.zeros(len(centres), int))
    for row in assigned.groupBy("cluster").agg(F.max("angle"), F.min("floor"), F.count("*")).collect():
        clusters.widest[row[0]], clusters.floors[row[0]], clusters.parts[row[0]] = row[1], row[2], -(-row[3] // GROUP_ASKS)
    shares = max(1, -(-rows.count() // SHARE))
    dealt = map_texts(rows, lambda batches: _deal(batches, clusters, shares),
                      f"cluster int, part int, share int, {PACKED}")
    parts = F.element_at(F.lit(np.maximum(clusters.parts, 1).tolist()), F.col("cluster") + 1)
    asked = (assigned.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    keys = ["cluster", "part", "share"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
        lambda a, c: _walk(a, c, k, same_label), "ask long, id long, score long")
    order = Window.partitionBy("ask").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   members: int = 1024, id_col: str = "vec_id", vector_col: str = "vector",
                   label_col: str = "label") -> DataFrame:
    """Rows of other labels that score from `percent` to 100 percent of an anchor's positive.

    An anchor's positives are the `positives` other rows of its label with the largest inner products. For each of them, the
    first `negatives` rows of other labels are returned, best first, that score no more than it and at least `percent` percent
    of it: (`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`). Ties go to the smaller id.

    Ids and labels are whole numbers, and so are the vectors' components (as doubles). Rows with a null id, label or vector,
    or a null, infinite or undefined component, take no part. Shorter vectors count as filled up with zeros. Rows that repeat
    an id are candidates each, but never for an anchor of that id; of anchors that repeat one, the greatest by label and
    vector counts. Scores beyond the range of a long stay at its end. A negative positive has no hard negatives.

    `members` is the number of anchors aimed at per cluster. Centres come from at most `SAMPLE` anchors, and there are at most
    `MAX_CLUSTERS`; both affect the speed alone.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    source = materialize(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite)), "vectors")
    rows = source.select("id", "label", "vector")
    anchors = materialize(source.filter("anchor").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
                          .select("id", "row.*"), "anchors")
    n_anchors = anchors.count()
    dimension = source.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] or 1
    sample = anchors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    centres = cluster_centres(_matrix(sample, dimension), min(MAX_CLUSTERS, max(1, -(-n_anchors // members))))

    every = anchors.select(F.col("id").alias("ask"), "id", "label", "vector", F.lit(-LONGEST).alias("low"),
                           F.lit(LONGEST).alias("high"))
    found = materialize(_best_candidates(every, rows, centres, positives, same_label=True)
                        .filter("score >= 0").withColumn("pair", F.monotonically_increasing_id()), "positives")
    pairs = found.select("pair", F.col("ask").alias("anchor_id"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    # The least whole score of at least `percent` percent, without leaving the range of a long.
    low = F.expr(f"score div 100 * {percent} + (score % 100 * {percent} + 99) div 100")
    below = (found.select("pair", F.col("ask").alias("id"), low.alias("low"), F.col("score").alias("high"))
             .join(anchors, "id").withColumnRenamed("pair", "ask"))
    hard = _best_candidates(below, rows, centres, negatives, same_label=False)
    return (hard.select(F.col("ask").alias("pair"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(pairs, "pair")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the `embeddings` table, in steps of 1/256.

    Every seventh row goes by the next label, as a stand-in for labels that are noisy.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.when(finite, steps).alias("vector"),
                                                                       label.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
