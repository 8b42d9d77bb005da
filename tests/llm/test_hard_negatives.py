"""Hard negatives against all products, with clusters, parts and shares small enough for every border to be crossed."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storelens.llm import hard_negatives as module
from storelens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, vector array<double>, label int, id string"


def _plain(rows, every, positives=5, negatives=5):
    """The same by all products, with Python's whole numbers."""
    rows = [(i, [int(x) for x in v], label) for i, v, label, _ in rows]
    found = []
    for anchor, u, label in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(near[:negatives])]
    return found


def _same(found, expected):
    assert expected and sorted(tuple(r) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("members", [1024, 8])
def test_equal_to_all_products(spark, monkeypatch, members):
    monkeypatch.setattr(module, "SHARE", 300)
    monkeypatch.setattr(module, "STEP", 16)
    monkeypatch.setattr(module, "GROUP_ASKS", 10)
    chance = np.random.default_rng(3)
    middles = chance.normal(size=(12, 10)) * 20
    vectors = np.floor(middles[np.arange(900) % 12] + chance.normal(size=(900, 10)) * 3)
    vectors[100:300] = vectors[100]  # many copies, so ties
    vectors[400:420] = 0
    rows = [(i, v.tolist(), int(chance.integers(3)), "a") for i, v in enumerate(vectors)]
    _same(hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, members=members), _plain(rows, 20))


def test_odd_rows(spark):
    rows = [(i, [float(i % 5), 3.0, -float(i % 3)], i % 2, None) for i in range(40)]
    odd = [(None, [1.0, 1.0, 1.0], 1, ""), (100, None, 1, ""), (120, [1.0, None, 1.0], 1, ""), (140, [float("nan")] * 3, 1, ""),
           (160, [float("inf")] * 3, 1, ""), (180, [1.0, 1.0, 1.0], None, "")]
    again = rows[20]  # a repeated anchor is one anchor, but a candidate twice for others
    found = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 20 == 0)
    _same(found, _plain(rows, 20))
    twice = hard_negatives(spark.createDataFrame(rows + [again], SCHEMA), F.col("vec_id") == 20)
    _same(twice, [r for r in _plain(rows, 20) if r[0] == 20])


def test_large_numbers_few_rows_and_none(spark):
    # Products of these don't fit a double's 53 bits.
    rows = [(0, [3e8, 1.0], 0, ""), (1, [3e8, 3.0], 0, ""), (2, [3e8, 2.0], 1, ""), (3, [3e8, 4.0], 1, "")]
    _same(hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0), _plain(rows, 4))
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA).limit(0), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).count() == 0


def test_a_walk_ends_once_its_result_is_certain(monkeypatch):
    """One member, and candidates of falling length in its direction: the first step holds all that can be found."""
    monkeypatch.setattr(module, "STEP", 10)
    multiplied, products = [], module._products
    monkeypatch.setattr(module, "_products", lambda a, c, exact: multiplied.append(len(c)) or products(a, c, exact))
    lengths = np.arange(500, 0, -1.0)
    packed = pd.DataFrame({"ids": [np.arange(500).tobytes()], "labels": [np.zeros(500, np.int64).tobytes()],
                           "vectors": [np.stack([lengths, 0 * lengths], axis=1).tobytes()], "bounds": [lengths.tobytes()]})
    ask = pd.DataFrame({"ask": [7], "id": [-1], "label": [0], "vector": [np.array([2.0, 1.0])], "low": [-10**9], "high": [10**9]})
    found = module._walk(ask, packed, 5, same_label=True)
    assert found.values.tolist() == [[7, i, 1000 - 2 * i] for i in range(5)]
    assert sum(multiplied) < 100
