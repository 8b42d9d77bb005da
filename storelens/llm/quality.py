"""Text quality as a sparse ensemble of rules over statistics of the text.

A random forest finds thresholds that tell good texts from bad ones. Every path from a root to a node of it is a rule,
a conjunction of comparisons. A lasso-penalised logistic regression weighs the rules and drops most of them. What is left
is compiled into one Spark column expression, so scoring needs no model library and can be read by people.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.words import Texts, map_texts, mix, text_groups
from storelens.sources.sinks import materialize

STATISTICS = ["words", "word_bytes", "upper", "digits", "symbols", "marks", "line_words", "ended_lines", "marked_words",
              "distinct_words", "top_word", "repeated_triples"]


def _bytes_in(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes_in("0123456789")
SYMBOLS = _bytes_in("#*$%&|<>{}[]\\^~_=+@/")
MARKS = _bytes_in("!?.,;:")
ENDS = _bytes_in(".!?\"')")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per document: its id, `text_hash` and `STATISTICS`, shares of bytes, words or lines unless the name says otherwise.

    `words` is the logarithm of one more than the number of words. Null and empty texts have zeros throughout.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (map_texts(source, _statistics, f"id {kind}, text_hash long, " + ", ".join(f"{name} double" for name in STATISTICS))
            .withColumnRenamed("id", id_col))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column("text")):
                values = _text_values(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi], batch.column("text_hash")[lo:hi], *map(pa.array, values.T)],
                    ["id", "text_hash", *STATISTICS])


def _text_values(texts: Texts) -> np.ndarray:
    data, offsets = texts.data, texts.offsets
    starts, ends, first = texts.words()
    hashes = texts.hashes(starts, ends)
    triples = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:]))) if len(hashes) > 2 else hashes[:0]
    marked = (SYMBOLS | MARKS)[data[ends - 1]]
    word_of_line_end = ENDS[data[ends - 1]]
    breaks = np.flatnonzero(data == 10)
    last_words = np.searchsorted(starts, breaks) - 1  # the last word before each line break
    out = np.zeros((len(texts), len(STATISTICS)))
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if a == b:
            continue
        part = np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256)
        size, words = offsets[i + 1] - offsets[i], b - a
        inner = last_words[np.searchsorted(breaks, offsets[i]):np.searchsorted(breaks, offsets[i + 1])]
        line_ends = np.unique(np.append(inner[inner >= a], b - 1))
        _, counts = np.unique(hashes[a:b], return_counts=True)
        runs = triples[a:max(a, b - 2)]
        out[i] = [np.log1p(words), (ends[a:b] - starts[a:b]).mean(), part[UPPER].sum() / size, part[DIGITS].sum() / size,
                  part[SYMBOLS].sum() / size, part[MARKS].sum() / size, words / len(line_ends),
                  word_of_line_end[line_ends].mean(), marked[a:b].mean(), len(counts) / words, counts.max() / words,
                  1 - len(np.unique(runs)) / len(runs) if len(runs) else 0]
    return out


def tree_rules(forest: str) -> list[tuple[tuple[int, str, float], ...]]:
    """The distinct rules in a forest's `toDebugString`: for every node below a root, the comparisons that lead there."""
    rules, path = {}, []
    for line in forest.splitlines():
        if "Tree " in line:
            path = []
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent, feature, sign, limit = len(found[1]), int(found[2]), found[3], float(found[4])
            path = [step for step in path if step[0] < indent] + [(indent, (feature, sign, limit))]
            rules[tuple(sorted({step for _, step in path}))] = None
    return list(rules)


def _holds(rule: tuple[tuple[int, str, float], ...]) -> Column:
    condition = F.lit(True)
    for feature, sign, limit in rule:
        value = F.col(STATISTICS[feature])
        condition = condition & (value <= limit if sign == "<=" else value > limit)
    return condition.cast("double")


def fit_quality(labelled: DataFrame, max_rows: int = 50_000, trees: int = 20, depth: int = 3, penalty: float = 0.002,
                seed: int = 0) -> Column:
    """A column expression over `STATISTICS`: the probability that a text is good.

    `labelled` has the statistics and `label` (1 good, 0 bad). Of more than `max_rows` rows a random sample of about
    that size is used. Without rows of both labels the score is the same for all texts: the label, or 0.5 without any.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    rows = labelled if sum(counts.values()) <= max_rows else labelled.sample(max_rows / sum(counts.values()), seed)
    rows = materialize(rows.select(*STATISTICS, F.col("label").cast("double")), "labelled")
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed).fit(
        rows.select(array_to_vector(F.array(*STATISTICS)).alias("x"), "label"))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(counts.get(1, 0) / sum(counts.values()))
    table = materialize(rows.select(F.array(*map(_holds, rules)).alias("x"), "label"), "rules")
    weights = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        table.select(array_to_vector("x").alias("x"), "label"))
    margin = F.lit(float(weights.intercept))
    for rule, weight in zip(rules, weights.coefficients.toArray()):
        if weight:
            margin = margin + F.lit(float(weight)) * _holds(rule)
    return 1 / (1 + F.exp(-margin))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: the id, `text_hash`, `held_out`, `score` (0 to 1, higher is better) and `predicted` (1 from 0.5 on).

    `labels` has the id and `quality` (1 good, 0 bad). A third of all ids is `held_out`: their labels are never learned
    from, so they show how well the scores generalise. Rows without an id are held out, too; null labels are passed over.
    """
    statistics = materialize(text_statistics(docs, id_col, text_col), "statistics")
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(True))
    known = labels.select(id_col, F.col("quality").alias("label")).filter("label in (0, 1)")
    score = fit_quality(statistics.filter(~held_out).join(known, id_col))
    return (statistics.select(id_col, "text_hash", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_bad_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that `score_quality` predicts to be bad; columns stay as they are."""
    bad = (score_quality(docs, labels, id_col, text_col).filter("predicted = 0")
           .select(F.col(id_col).alias("_bad_id"), F.col("text_hash").alias("_bad_hash")).distinct())
    same = docs[id_col].eqNullSafe(F.col("_bad_id")) & (F.xxhash64(docs[text_col]) == F.col("_bad_hash"))
    return docs.join(bad, same, "left_anti")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the `documents` table, learned from the `labels` table."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in ("documents", "labels"))
    return score_quality(documents, labels).drop("text_hash")
