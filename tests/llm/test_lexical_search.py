"""Ranked search against scores worked out term by term in plain Python."""

import math
import re
from collections import Counter

from storelens.llm import lexical_search
from storelens.llm.lexical_search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(FOLD))


def _ranked(docs, items, k):
    counted = [(doc, Counter(_terms(text))) for doc, text in docs]
    counted = [(doc, c, sum(c.values())) for doc, c in counted if c]
    n, total = len(counted), sum(length for _, _, length in counted)
    df = Counter(term for _, c, _ in counted for term in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c, length in counted:
            m = 100 - 75 + 75 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return rows


def _both(docs, items, k=10):
    expected = _ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], k)
    found = search_documents(docs, items, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(repr, expected)), sorted(repr(tuple(r)) for r in found.collect())


def test_ranks_equal_plain_scores(spark, odd_documents):
    texts = ["shared passages, long LONG long word!", "é-row 3", None, "", "...", "Twice the same row", "no such-terms zzz",
             "Twice the same row"]
    items = spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(texts)], "item_id int, text string, doc_id int")
    expected, found = _both(odd_documents, items)
    assert expected and expected == found


def test_many_tiles_ties_and_pieces(spark, monkeypatch):
    # Small tiles and pieces, so that a few rows cross all of their borders.
    monkeypatch.setattr(lexical_search, "PIECE_TERMS", 7)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    monkeypatch.setattr(lexical_search, "TERM_TILE", 3)
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j % 23}" for j in range(i % 40))) for i in range(300)],
                                 "doc_id long, text string").coalesce(3)
    items = spark.createDataFrame([(f"i{i}", " ".join(f"W{j * j % 29}" for j in range(i, 3 * i))) for i in range(25)],
                                  "item_id string, text string")
    expected, found = _both(docs, items, k=4)
    assert expected and expected == found


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert search_documents(no_documents, items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
