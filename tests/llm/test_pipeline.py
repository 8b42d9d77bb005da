"""The corpus pipeline: every stage as it is wired, and the whole against the stages one by one."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm.repeated_lines import drop_repeated_lines

pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")),
                                reason="no vocabulary file in TOKENIZER_DIR")


def _key(rows):
    return sorted((r.doc_id is None, r.doc_id, r.text) for r in rows)


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    """A folder with good, bad, copied and almost copied texts, made up for the test, and their labels."""
    root = tempfile.mkdtemp(prefix="run-corpus-", dir="/tmp")
    shared = "This line stands in many of the documents and says the same in each of them."
    good = lambda i: "\n".join(" ".join(f"word{i * 97 + n * 13 + k}" for k in range(12)) + " and so it ends." for n in range(8))
    rows = [(i, good(i) + "\n" + shared if i % 3 else "WIN!! $$$ CLICK!! " * (5 + i % 7), i % 3 > 0) for i in range(300)]
    rows += [(1000 + i, good(i) + " ", True) for i in range(1, 60, 3)]
    rows += [(2000 + i, good(i).replace("word", "word", 1) + " One more.", True) for i in range(1, 60, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").select(
        "doc_id", F.lit("web").alias("source"), F.lit("en").alias("lang"), "text", F.length("text").cast("long").alias("n_chars"), "good")
    docs.drop("good").write.parquet(f"{root}/documents.parquet")
    docs.select("doc_id", F.col("good").cast("int").alias("quality")).write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_take_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], corpus).cache())
        assert kept[-1].columns == columns if name != "tokens" else set(columns) < set(kept[-1].columns)
    _, good, lines, single, mixed, tokens = kept
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(good) == {r.doc_id for r in docs.filter("text not like 'WIN%'").collect()}
    assert _key(lines.collect()) == _key(drop_repeated_lines(good).collect())
    assert lines.filter("text like '%This line stands%'").count() == 1
    assert lines.filter("n_chars != length(text)").isEmpty()
    assert ids(single) == {i for i in range(300) if i % 3} and single.count() == 200
    assert ids(mixed) <= ids(single) and 120 < mixed.count() < 300
    assert _key(tokens.collect()) == _key(mixed.collect()) and tokens.filter("size(tokens) = 0").isEmpty()
    assert _key(corpus_pipeline.run(spark, corpus).collect()) == _key(tokens.collect())


def test_odd_and_empty_tables(spark, data_dir, corpus):
    odd = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert 0 < odd.count() and "tokens" in odd.columns
    empty = tempfile.mkdtemp(prefix="run-corpus-", dir="/tmp")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
