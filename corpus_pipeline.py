"""Prepare the `documents` table for training a language model.

Bad texts go, then lines and documents that repeat others; sources are mixed to their target weights, and what is left is
encoded. Each stage works on the written result of the one before, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.byte_pairs import decode_tokens, encode_texts
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import drop_near_duplicates
from storelens.llm.quality import drop_bad_texts
from storelens.llm.repeated_lines import drop_repeated_lines
from storelens.sources.sinks import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the `labels` table."""
    return drop_bad_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long lines that at least five of them share, but for the last document with each."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their `tokens`; `text` is what these decode to. The vocabulary is in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode_tokens(encode_texts(docs, tokenizer), tokenizer, text_col="text")


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
