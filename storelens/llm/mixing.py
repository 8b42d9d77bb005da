"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: the text it should contribute over the text it has. A document's number of copies
is drawn from the Poisson distribution with that mean, by inverting it at a number hashed from the seed and the
document. So every document is decided on its own, the same way in every run, and each source meets its share on
average however its texts are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.sinks import materialize


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _poisson_cdf(rates: pd.Series) -> pd.Series:
    """P(count <= k) for k = 0, 1, ... as far as double precision tells the values from 1."""
    def cdf(rate: float) -> np.ndarray:
        k = np.arange(1, int(rate + 12 * np.sqrt(rate) + 40))
        return np.exp(np.concatenate([[-rate], np.cumsum(np.log(rate / k)) - rate])).cumsum()
    return rates.map(cdf)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, size: float = 1.0,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The repetition rate of each source: (`source`, `weight`, `rate`), weights adding up to 1.

    `weights` gives each source's target share of the text; sources it doesn't name get none. Without it a source's
    target is its own share to the power `smoothing`, which lifts small sources. `size` is the mixture's amount of text
    over that of `docs`. Text is measured in characters, plus one for the end of each document. Rows without a source
    are a source of their own.
    """
    amount = materialize(docs.groupBy(F.col(source_col).alias("source"))
                         .agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)) + F.lit(1.0)).alias("amount")), "sources")
    if weights is None:
        amount = amount.withColumn("target", F.pow("amount", F.lit(smoothing)))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "named string, target double")
        amount = amount.join(named, F.col("source").eqNullSafe(F.col("named")), "left").fillna(0.0, ["target"])
    all_text, all_targets = amount.agg(F.sum("amount"), F.sum("target")).first()
    share = F.col("target") / F.lit(all_targets or 1.0)
    return amount.select("source", share.alias("weight"), (share * (all_text or 0.0) * size / F.col("amount")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, size: float = 1.0,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`docs` with every document repeated by its Poisson count (perhaps 0), in random order over all partitions.

    Adds `copy`, counting a document's copies from 1; a column of that name is replaced. For the other parameters see
    `source_rates`. Rows that repeat an id and a text get the same count. The order depends on the seed alone.
    """
    rates = materialize(source_rates(docs, weights, smoothing, size, source_col, text_col).filter("rate > 0")
                        .select("source", _poisson_cdf("rate").alias("cdf")), "poisson")
    columns = [c for c in docs.columns if c != "copy"]
    row = docs.select(F.struct(*columns).alias("_row"), F.col(source_col).alias("_source"),
                      F.xxhash64(F.lit(seed), id_col, text_col).alias("_hash"))
    uniform = F.shiftrightunsigned("_hash", 11) * F.lit(2.0 ** -53)
    drawn = row.join(rates, F.col("_source").eqNullSafe(F.col("source"))).select(
        "_row", "_hash", F.struct(F.col("cdf"), uniform.alias("u")).alias("_draw"))
    count = F.size(F.filter("_draw.cdf", lambda p: p <= F.col("_draw.u")))
    copies = (drawn.select("_row", "_hash", count.alias("_count")).filter("_count > 0")
              .select("_row", "_hash", F.explode(F.sequence(F.lit(1), "_count")).alias("copy")))
    return (copies.withColumn("_order", F.xxhash64(F.lit(seed), "_hash", "copy"))
            .repartition("_order").sortWithinPartitions("_order").select("_row.*", "copy"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The `documents` table as a mixture in which small sources weigh more than their share."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
