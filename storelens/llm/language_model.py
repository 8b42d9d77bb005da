"""Score texts with a hidden Markov language model learned from the corpus itself.

All words of the training texts are counted. The most frequent of them are classes of their own; each other word belongs to
the class of its last two letters, and its chance within the class follows from its count. States and
classes are trained with Baum-Welch: every task adds up expected counts over its texts, Spark sums them across tasks, and
a few rounds of that give the model. A text's score is its exact likelihood by the forward recursion.

Words are known by 64-bit hashes. What reaches the driver is bounded by the number of classes, never by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.hidden_markov import HiddenMarkov, expected_counts, log_likelihoods
from storelens.llm.words import Texts, map_texts, text_groups
from storelens.sources.sinks import materialize

END = 0
ENDINGS = 1024
MOST_OWN_WORDS = 60_000  # classes are stored in 16 bits
TOKENS_TOGETHER = 1 << 22


@dataclass
class Vocabulary:
    """Frequent words (sorted hashes) with their training counts; words and their number by ending for all others."""

    words: np.ndarray
    counts: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    distinct: int

    def frequencies(self) -> np.ndarray:
        """Training tokens of each class: the frequent words, then the endings."""
        return np.concatenate([self.counts, self.ending_tokens]).astype(float)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, an end after each text's words, and the offsets of the texts."""
    starts, ends, first = texts.words()
    last = texts.data[ends - 1].astype(np.int64)
    before = np.where(ends - starts > 1, texts.data[ends - 2], 0).astype(np.int64)
    endings = ((last | 32) * 31 + (before | 32)) % ENDINGS
    offsets = first + np.arange(len(first))
    tokens = np.insert(texts.hashes(starts, ends).view(np.int64), first[1:], END)
    return tokens, np.insert(endings, first[1:], 0), offsets


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of every token in `texts` (`text` binary): (`word`, `ending`, `trained`)."""
    counted = map_texts(texts.select("text"), _count, "word long, ending int, trained long")
    return counted.groupBy("word", "ending").agg(F.sum("trained").alias("trained"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        for _, _, texts in text_groups(batch.column("text")):
            held.append(_tokens(texts)[:2])
            size += len(held[-1][0])
            if size >= TOKENS_TOGETHER:
                yield _word_counts(held)
                held, size = [], 0
    if held:
        yield _word_counts(held)


def _word_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    tokens, endings = map(np.concatenate, zip(*parts))
    words, first, counts = np.unique(tokens, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings[first].astype(np.int32)), pa.array(counts)],
                                      ["word", "ending", "trained"])


def choose_vocabulary(counts: DataFrame, own_words: int) -> tuple[Vocabulary, Column]:
    """The vocabulary with at most `own_words` frequent words, and the condition for rows of `counts` that are such.

    Words are taken by steps of a hundredth of their logarithmic frequency, as many steps as there is room for.
    """
    step = F.floor(F.ln("trained") * 100).cast("int")
    least, room = 0, own_words
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            least = row["step"] + 1
            break
    frequent = step >= least
    own = counts.filter(frequent).select("word", "trained").toPandas().sort_values("word")
    endings = np.zeros((2, ENDINGS), np.int64)
    for row in counts.filter(~frequent).groupBy("ending").agg(F.sum("trained"), F.count("*")).collect():
        endings[:, row[0]] = row[1:]
    tokens, distinct = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")).first()
    return Vocabulary(own["word"].to_numpy(np.int64), own["trained"].to_numpy(np.int64), *endings, tokens, distinct), frequent


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Classes of each text's tokens, the rare words, and what follows from the vocabulary alone."""
    own = len(vocabulary.words)
    in_ending = np.log10(vocabulary.ending_tokens + 0.5 * (vocabulary.ending_words + 1))
    for batch in batches:
        for lo, hi, texts in text_groups(batch.column("text")):
            tokens, endings, offsets = _tokens(texts)
            place = np.minimum(np.searchsorted(vocabulary.words, tokens), max(own - 1, 0))
            rare = vocabulary.words[place] != tokens if own else np.ones(len(tokens), bool)
            count = vocabulary.counts[place] if own else np.zeros(len(tokens))
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
            classes = np.where(rare, own + endings, place).astype(np.uint16)
            rare_offsets = np.concatenate([[0], np.cumsum(rare)])[offsets].astype(np.int32)
            columns = {
                "classes": pa.array([classes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                "rare": pa.ListArray.from_arrays(pa.array(rare_offsets), pa.array(tokens[rare])),
                "n_tokens": pa.array(np.diff(offsets)), "known": pa.array(sums(~rare).astype(np.int64)),
                "own_logs": pa.array(sums(np.where(rare, 0, np.log10(count + 0.5)))),
                "rare_logs": pa.array(sums(np.where(rare, in_ending[endings], 0)))}
            yield pa.RecordBatch.from_arrays([batch.column("id")[lo:hi], batch.column("held_out")[lo:hi], *columns.values()],
                                             ["id", "held_out", *columns])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with the classes of all their tokens and the offsets of the texts."""
    for batch in batches:
        for lo, hi, texts in text_groups(batch.column("classes")):
            yield batch.slice(lo, hi - lo), texts.data.view(np.uint16).astype(np.int64), texts.offsets // 2


def train(encoded: DataFrame, frequencies: np.ndarray, states: int = 8, rounds: int = 5) -> HiddenMarkov:
    """Train on all texts of `encoded`. Each round, tasks send a row of expected counts per class that they met."""
    model = HiddenMarkov.initial(frequencies, states)
    names = [f"s{i}" for i in range(states)]
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(frequencies) + states + 1, states))
            for _, classes, offsets in _sequences(batches):
                total += expected_counts(model, classes, offsets)
            met = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), *map(pa.array, total[met].T.copy())],
                                             ["row", *names])

        summed = (map_texts(encoded.select("classes"), count, "row int, " + ", ".join(f"{n} double" for n in names))
                  .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        counts = np.zeros((len(frequencies) + states + 1, states))
        counts[summed["row"].to_numpy(int)] = summed[names].to_numpy()
        model = HiddenMarkov.estimated(counts, frequencies)
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", states: int = 8,
                rounds: int = 5, own_words: int = 60_000) -> DataFrame:
    """Learn from four fifths of the documents and score all of them; a row per input row.

    Returns the id, `held_out` (the text taught the model nothing), `n_tokens` (words and one end), `n_known` (those in
    training texts), `train_tokens`, `base_score` (log10 probability by single word counts) and `score` (log10 probability
    by the model). Which documents are held out follows from the id; rows without one are. Null texts are empty and have
    the end alone.

    The model has `states` hidden states and learns in `rounds` passes. At most `own_words` of the most frequent training
    words (60,000 at most) are classes of their own; all others share 1,024 classes by their endings.
    """
    if not 0 < own_words <= MOST_OWN_WORDS:
        raise ValueError(f"own_words must be from 1 to {MOST_OWN_WORDS}, not {own_words}")
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(True))
    source = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counts = materialize(count_words(source.filter("not held_out")), "word_counts")
    vocabulary, frequent = choose_vocabulary(counts, own_words)
    encoded = materialize(
        map_texts(source, lambda batches: _encode(batches, vocabulary),
                  f"id {kind}, held_out boolean, classes binary, rare array<long>, n_tokens long, known long, "
                  "own_logs double, rare_logs double")
        .withColumn("row", F.monotonically_increasing_id()), "encoded")
    model = train(encoded.filter("not held_out"), vocabulary.frequencies(), states, rounds)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, classes, offsets in _sequences(batches):
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in carried), pa.array(log_likelihoods(model, classes, offsets))],
                                             [*carried, "likelihood"])

    carried = ["row", "id", "held_out", "n_tokens", "known", "own_logs", "rare_logs"]
    scored = map_texts(
        encoded.select(*carried, "classes"), likelihood, f"row long, id {kind}, held_out boolean, n_tokens long, known long, own_logs double, rare_logs double, "
                    "likelihood double")
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts.filter(~frequent).select("word", "trained"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("trained", F.lit(0)) + 0.5)).alias("logs"), F.count("trained").alias("more")))
    logs = F.coalesce("logs", F.lit(0.0))
    total = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("own_logs") + logs - F.col("n_tokens") * total).alias("base_score"),
        (F.col("likelihood") + logs - F.col("rare_logs")).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of the `documents` table."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
