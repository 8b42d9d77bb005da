"""The digest index against plain grouping, over several loads and in a new catalog."""

import hashlib
import re
from collections import defaultdict

from storelens.llm.exact_duplicates import add_texts, distinct_documents, open_index


def _normal(text):
    return re.sub("[ \t\n\x0b\f\r]+", " ", text or "")


def test_groups_equal_plain_grouping(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(r.doc_id, _normal(r.text)) for r in odd_documents.collect()]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text].append(doc)
    expected = []
    for doc, text in rows:
        low = min((d for d in groups[text] if d is not None), default=None)
        expected.append((doc, low, len(groups[text]), doc == low, hashlib.sha256(text.encode()).hexdigest()))
    found = distinct_documents(spark, str(tmp_path)).collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found)


def test_only_white_space_runs_are_folded(spark):
    texts = ["a b", "a \t\n b", " a b", "a b", "a b", "A b", "a b ", "a\x1cb"]
    open_index(spark, "folded", spark.conf.get("spark.checkpoint.dir") + "/folded")
    found = add_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "folded")
    assert {r.doc_id for r in found.collect() if not r.kept} == {1}


def test_later_loads_meet_the_index(spark, tmp_path):
    load = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    answers = lambda found: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect())
    open_index(spark, "loads", f"{tmp_path}/index", buckets=4)
    assert answers(add_texts(load([(5, "one"), (7, "two"), (9, "one")]), "loads")) == [
        (5, 5, 2, True), (7, 7, 1, True), (9, 5, 2, False)]
    second = load([(1, "one"), (2, "three"), (3, " three"), (4, "three"), (6, None)])
    expected = [(1, 5, 1, False), (2, 2, 2, True), (3, 3, 1, True), (4, 2, 2, False), (6, 6, 1, True)]
    assert answers(add_texts(second, "loads")) == expected
    assert answers(add_texts(second, "loads")) == expected  # a repeated load
    spark.sql("DROP TABLE loads")  # the files stay, as they do for a new session
    open_index(spark, "loads", f"{tmp_path}/index", buckets=4)
    assert answers(add_texts(second, "loads")) == expected
    assert spark.table("loads").count() == 5
    assert add_texts(second.limit(0), "loads").count() == 0


def test_the_index_is_not_shuffled(spark, tmp_path):
    open_index(spark, "buckets", f"{tmp_path}/index", buckets=4)
    add_texts(spark.createDataFrame([(i, str(i)) for i in range(50)], "doc_id long, text string"), "buckets")
    other = spark.table("buckets").limit(10).repartition(4, "digest")
    plan = other.join(spark.table("buckets").hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
