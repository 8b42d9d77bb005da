"""Line deduplication, near-duplicate groups and connected components against plain Python."""

import random
import re
from collections import defaultdict

import pytest

from storelens.llm import near_duplicates as near_duplicates_module
from storelens.llm.graph import connected_components
from storelens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from storelens.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\x0b\f\r"


def test_lines_stay_in_the_last_document(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).lower()].add(doc)
    shared = {line for line, docs in holders.items() if len(line) >= 40 and len(docs) >= 5}
    assert shared
    expected = []
    for doc, text in rows:
        keys = [(line, line.strip(SPACE).lower()) for line in (text or "").split("\n")]
        kept = [line for line, key in keys if key not in shared or max(holders[key]) == doc]
        expected.append((doc, None if text is None else "\n".join(kept), len(keys) - len(kept)))
    found = drop_repeated_lines(odd_documents)
    assert found.columns == odd_documents.columns + ["n_dropped"]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found.select("doc_id", "text", "n_dropped").collect())


def test_long_documents_have_long_bitmaps(spark):
    repeated = "a line that is repeated in all of the documents here"
    texts = [(i, "\n".join(repeated if n % 97 == 0 else f"{i} {n}" for n in range(1000))) for i in range(5)]
    kept = dict(drop_repeated_lines(spark.createDataFrame(texts, "doc_id int, text string")).select("doc_id", "text").collect())
    assert kept[4] == texts[4][1]
    assert kept[0].split("\n") == [f"0 {n}" for n in range(1000) if n % 97]


def _components(sets, percent):
    names = {i: i for i in range(len(sets))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((names[i], names[j]))
                names = {k: low if v == high else v for k, v in names.items()}
    return names


@pytest.mark.parametrize("signatures, shingles", [(1000, 60_000), (3, 300)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, signatures, shingles):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SIGNATURES", signatures)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", shingles)
    chance = random.Random(3)
    texts = []
    for _ in range(12):
        words = [chance.choice("abcdefghij") + str(chance.randrange(50)) for _ in range(chance.randint(1, 120))]
        for edits in range(chance.randint(1, 12)):
            copy = list(words)
            for _ in range(edits % 5):
                copy[chance.randrange(len(copy))] = "edit" + str(chance.randrange(1000))
            texts.append(" ".join(copy) if edits % 2 else "\t".join(copy).upper())
    texts += ["", " \n", "", None]
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()) for w in words]
    expected = _components(sets, 85)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in near_duplicates(docs, words=3, percent=85).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    kept = {r.doc_id for r in drop_near_duplicates(docs, words=3, percent=85).collect()}
    assert kept == set(expected.values())


def test_pairs_at_a_low_threshold_are_found(spark):
    texts = [(i, " ".join([f"both{i // 2}-{k}" for k in range(20)] + [f"own{i}-{k}" for k in range(10)])) for i in range(120)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id int, text string"), words=1, percent=50)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(120)}


def test_a_group_larger_than_a_block_is_compared_whole(spark):
    base = [f"w{i}" for i in range(1500)]
    texts = [(i, " ".join(base[:7 * i] + [f"own{i}"] + base[7 * i + 1:])) for i in range(100)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id int, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_odd_rows_keep_their_place(odd_documents, no_documents):
    found = near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.filter("doc_id = 3").count() == 2
    for function in (near_duplicates, drop_near_duplicates, drop_repeated_lines):
        assert function(no_documents).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (None, 3), (5, 6)]
    roots = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert roots == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)}


def test_texts_without_near_copies_are_not_shuffled(spark):
    texts = spark.range(4000).selectExpr("xxhash64(id) as text_hash", "id")
    wanted = spark.range(0, 4000, 10).selectExpr("xxhash64(id) as text_hash")
    found = near_duplicates_module._likely(texts, wanted)
    assert "BuildRight" in found._jdf.queryExecution().executedPlan().toString()
    ids = {r.id for r in found.collect()}
    assert set(range(0, 4000, 10)) <= ids
    assert len(ids) < 1000
