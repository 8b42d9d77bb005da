"""Exact search against all products, and archives against the pages that went in."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import top_products
from storelens.llm.top_products import largest_products
from storelens.llm.warc import archived_pages


def test_largest_products_equal_all_products(spark):
    chance = np.random.default_rng(2)
    vectors = np.floor(chance.normal(size=(3000, 24)) * chance.exponential(8, size=(3000, 1)))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1.0, None]), (5002, [float("nan")]), (5003, [float("inf")]), (None, [1e6] * 24), (5020, None)]
    found = largest_products(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"),
                             F.col("vec_id") % 20 == 0, k=7).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(found) == len(got) == 150 * 7
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:7]
        assert [got[query, n + 1] for n in range(7)] == [(i, int(scores[i])) for i in order]


def test_short_vectors_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK", 32)
    monkeypatch.setattr(top_products, "SHARE", 64)
    monkeypatch.setattr(top_products, "QUERIES", 16)
    sent = []
    meet = top_products._meet

    def counted(asked, blocks, groups, *rest):
        sent.append((blocks.count(), blocks.select(F.explode(groups)).count(), asked.select("queries").distinct().count()))
        return meet(asked, blocks, groups, *rest)
    monkeypatch.setattr(top_products, "_meet", counted)
    chance = np.random.default_rng(4)
    vectors = np.floor(chance.normal(size=(2000, 8)) * 1000 * 0.99 ** np.arange(2000)[:, None])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = largest_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, k=3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    for query in range(0, 2000, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(2000), -scores)) if i != query][:3]
        assert [got[query, n + 1] for n in range(3)] == [(i, int(scores[i])) for i in order]
    (first, _, _), (blocks, copies, groups) = sent
    assert first == 2 and blocks > 50 and copies < blocks * groups / 3


def test_few_or_no_candidates(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [-2.0, 3.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in largest_products(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -2)]
    assert largest_products(two.limit(0), F.lit(True)).count() == 0


# Payloads made up to look like archives: records, wrong lengths and bare magic text.
FAKE = ("x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
        "WARC/1.1\r\nContent-Length: 50000\r\n\r\ntail")


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_archives_keep_every_page(spark, tmp_path, split_bytes):
    pages = [(i, FAKE * (i % 4) + "\nWARC/1.0\r\n" * (i % 3) + "é" * i + "\n" * (i % 2)) for i in range(60)]
    pages += [(100, "same"), (101, "same"), (102, "same"), (102, "same"), (None, "same"), (103, None), (104, "")]
    rows = [(i, "http://a.example/ \r\nWARC/1.1", html) for i, html in pages]
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2).write.parquet(f"{tmp_path}/pages.parquet")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = archived_pages(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    last = {}
    for page, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, html in pages:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        first = last[html or ""] == page
        expected.append((page, len(body), digest, "response" if first else "revisit", None if first else last[html or ""]))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
