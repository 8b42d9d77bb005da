"""Byte-pair encoding against the tokenizers library, and mixtures against their target weights."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.byte_pairs import BytePairs, Encoder, decode_tokens, encode_texts
from storelens.llm.mixing import mix_sources, source_rates

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="no vocabulary file in TOKENIZER_DIR")


@needs_file
def test_streamed_tokens_equal_the_library():
    pairs, library, chance = BytePairs(FILE), Tokenizer.from_file(FILE), random.Random(1)
    pieces = [t.decode("utf-8", "ignore") for t in pairs.bytes_of.values()]
    for n in range(200):
        text = "".join(chance.choice(pieces if n % 2 else "thean") for _ in range(chance.randint(0, 300)))
        encoder = Encoder(pairs, step=chance.choice([5, 64, 512]), window=chance.choice([9, 1000]))
        assert list(encoder.ids(text)) == library.encode(text, add_special_tokens=False).ids


@needs_file
def test_windows_cut_no_piece():
    pairs, library = BytePairs(FILE), Tokenizer.from_file(FILE)
    for text in ["we've they're  I'll\n it's !'ve", "é we've they're  I'll\n it's", "a\x1cb \x1f\x85c 12'd"]:
        for window in range(3, 12):
            assert Encoder(pairs, window=window).ids(text) == library.encode(text, add_special_tokens=False).ids


@needs_file
def test_texts_survive_the_round_trip(odd_documents, no_documents):
    library = Tokenizer.from_file(FILE)
    found = decode_tokens(encode_texts(odd_documents, FILE), FILE)
    assert found.columns == odd_documents.columns + ["tokens", "decoded"]
    for row in found.collect():
        assert row.decoded == (row.text or "")
        assert row.tokens == library.encode(row.text or "", add_special_tokens=False).ids
    assert decode_tokens(encode_texts(no_documents, FILE), FILE).count() == 0


@needs_file
def test_broken_bytes_become_replacement_characters(spark):
    ids = Tokenizer.from_file(FILE).encode("é", add_special_tokens=False).ids
    pairs = BytePairs(FILE)
    rows = [([pairs.single[0xC3]],), ([999_999],), (None,), (ids,)]
    found = decode_tokens(spark.createDataFrame(rows, "tokens array<int>"), FILE)
    assert [r.decoded for r in found.collect()] == ["�", "", "", "é"]


def test_mixture_meets_its_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                      F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mix_sources(docs, {"small": 0.5, "large": 0.5}, size=2.0)
    shares = dict(mixed.groupBy("source").count().collect())
    assert shares["small"] == pytest.approx(20_000, rel=0.05) and shares["large"] == pytest.approx(20_000, rel=0.05)
    small = mixed.filter("source = 'small'").groupBy("doc_id").count().agg(F.variance("count"), F.count("*")).first()
    assert small[1] == pytest.approx(2000, rel=0.01)
    assert small[0] == pytest.approx(10, rel=0.15)
    assert mixed.exceptAll(mix_sources(docs, {"small": 0.5, "large": 0.5}, size=2.0)).isEmpty()
    assert mix_sources(docs, {"small": 1.0}).filter("source = 'large'").isEmpty()


def test_mixture_of_odd_rows(odd_documents, no_documents):
    assert source_rates(odd_documents).count() == 3
    mixed = mix_sources(odd_documents, size=20.0)
    assert mixed.columns == odd_documents.columns + ["copy"]
    assert mixed.select("doc_id").distinct().count() >= 10
    assert mix_sources(no_documents).count() == 0
