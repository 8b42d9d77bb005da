"""The hidden Markov model against plain recursions, and what held-out texts may change."""

import itertools
import math
import zlib

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import hidden_markov
from storelens.llm.hidden_markov import HiddenMarkov, expected_counts, log_likelihoods
from storelens.llm.language_model import score_texts

MODEL = HiddenMarkov(np.array([0.6, 0.3, 0.1]), np.array([[0.7, 0.2, 0.1], [0.1, 0.8, 0.1], [0.3, 0.3, 0.4]]),
                     np.array([[0.1, 0.6, 0.2], [0.2, 0.3, 0.1], [0.3, 0.05, 0.3], [0.4, 0.05, 0.4]]))


def _plain_counts(model, classes):
    """Baum-Welch counts of one whole sequence, one token at a time."""
    n, states = len(classes), len(model.start)
    forward, backward = np.zeros((n, states)), np.ones((n, states))
    for t, c in enumerate(classes):
        forward[t] = (forward[t - 1] @ model.transitions if t else model.start) * model.emissions[c]
        forward[t] /= forward[t].sum()
    for t in range(n - 2, -1, -1):
        backward[t] = model.transitions @ (model.emissions[classes[t + 1]] * backward[t + 1])
        backward[t] /= backward[t].sum()
    counts = np.zeros((len(model.emissions) + states + 1, states))
    for t, c in enumerate(classes):
        here = forward[t] * backward[t]
        counts[c] += here / here.sum()
        if t:
            move = forward[t - 1][:, None] * model.transitions * (model.emissions[c] * backward[t])
            counts[len(model.emissions):-1] += move / move.sum()
        else:
            counts[-1] += here / here.sum()
    return counts


def test_training_learns_from_whole_texts(monkeypatch):
    monkeypatch.setattr(hidden_markov, "SEGMENT", 7)
    monkeypatch.setattr(hidden_markov, "TOKENS_TOGETHER", 60)
    lengths = [1, 0, 7, 8, 100, 14, 15, 3, 250, 0]
    classes = np.random.Generator(np.random.PCG64(1)).integers(0, 4, sum(lengths))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    expected = sum(_plain_counts(MODEL, classes[a:b]) for a, b in itertools.pairwise(offsets) if b > a)
    assert np.allclose(expected_counts(MODEL, classes, offsets), expected)
    assert not expected_counts(MODEL, classes[:0], np.array([0, 0])).any()


def test_likelihood_is_the_sum_over_all_state_paths():
    classes = [0, 3, 1, 1, 2, 0]
    total = 0.0
    for path in itertools.product(range(3), repeat=len(classes)):
        chance = MODEL.start[path[0]] * math.prod(MODEL.transitions[a, b] for a, b in itertools.pairwise(path))
        total += chance * math.prod(MODEL.emissions[c, s] for c, s in zip(classes, path))
    found = log_likelihoods(MODEL, np.array(classes * 2), np.array([0, 6, 6, 12]))
    assert np.allclose(found, [math.log10(total), 0, math.log10(total)])


def test_held_out_texts_teach_nothing(spark):
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * 7 + k * k) % 40}" for k in range(30))) for i in range(60)]
    changed = next(i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1)
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    other = docs.withColumn("text", F.when(F.col("doc_id") == changed, "brand new words " * 50 + "a1 a2 a3").otherwise(F.col("text")))
    # So few own words that most share classes, which only training texts may choose.
    before, after = ({r.doc_id: tuple(r) for r in score_texts(d, states=2, rounds=2, own_words=20).collect()} for d in (docs, other))
    assert before.pop(changed) != after.pop(changed)
    for i, row in before.items():
        assert row[:-2] == after[i][:-2] and np.allclose(row[-2:], after[i][-2:], rtol=1e-9)
