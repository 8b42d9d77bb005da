"""Headline measures of the insights dashboard under each of its filters."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.exprs import count_distinct

# Filters that each measure answers to.
MEASURES = {
    "forecasted_units": ("ALL", "PRODUCT", "CATEGORY", "REGION"),
    "forecasted_revenue": ("ALL", "PRODUCT", "CATEGORY", "REGION"),
    "high_churn_risk_customers": ("ALL", "SEGMENT"),
    "recommended_products": ("ALL", "PRODUCT", "CATEGORY"),
}


def _filtered(filters: Mapping[str, str | None]) -> Column:
    """Generates `filter_name` and `filter_value` for each filter on a row; a filter without a column takes all rows."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias("filter_name"),
                 (F.col(column) if column else F.lit(None)).cast("string").alias("filter_value"))
        for name, column in filters.items()]))


def insights_filter_kpis(forecasts: DataFrame, regional: DataFrame, retention: DataFrame, recommendations: DataFrame,
                         lift: DataFrame | None = None) -> DataFrame:
    """Forecasts, churn risk and recommendations overall and by product, region, category and customer segment.

    A measure is null under filters that don't apply to it. Where one applies but has no rows, sums and counts are 0
    and the average lift is null. `lift` has at least the pairs of `recommendations`; without it, these have that column themselves.
    """
    keys = ["filter_name", "filter_value"]
    sums = [F.sum("forecasted_units").alias("forecasted_units"), F.sum("forecasted_revenue").alias("forecasted_revenue")]
    at_risk = F.when(F.col("churn_risk").isin("Critical", "High"), F.col("customer_id"))
    by_topic = {"ALL": None, "PRODUCT": "product_id", "CATEGORY": "category"}
    pair = ["product_id", "recommended_product_id"]
    edges = recommendations if lift is None else recommendations.select(*pair, "category").join(lift.select(*pair, "lift"), pair)
    # Pairs are many, so each is brought together once, not once per filter, and then only added up.
    pairs = edges.groupBy(*pair).agg(F.max("lift").alias("lift"), F.collect_set(F.struct("category")).alias("categories"))
    topics = F.concat(F.array(F.struct(F.lit("ALL").alias("filter_name"), F.lit(None).cast("string").alias("filter_value"))),
                      F.transform("categories", lambda c: F.struct(F.lit("CATEGORY").alias("filter_name"),
                                                                   c["category"].alias("filter_value"))))
    by_partner = (pairs.select("recommended_product_id", "lift", F.inline(topics)).groupBy(*keys, "recommended_product_id")
                  .agg(F.sum("lift").alias("_lift"), F.count("lift").alias("_pairs")))
    parts = [
        forecasts.select("forecasted_units", "forecasted_revenue", _filtered(by_topic)).groupBy(*keys).agg(*sums),
        regional.select("forecasted_units", "forecasted_revenue", _filtered({"REGION": "region"})).groupBy(*keys).agg(*sums),
        retention.select(at_risk.alias("customer"), _filtered({"ALL": None, "SEGMENT": "customer_value_segment"}))
        .groupBy(*keys).agg(count_distinct("customer").alias("high_churn_risk_customers")),
        by_partner.groupBy(*keys).agg(F.count("*").alias("recommended_products"),
                                      (F.sum("_lift") / F.sum("_pairs")).alias("average_lift")),
        pairs.groupBy(F.lit("PRODUCT").alias("filter_name"), F.col("product_id").alias("filter_value"))
        .agg(F.count("*").alias("recommended_products"), F.avg("lift").alias("average_lift")),
        forecasts.sparkSession.createDataFrame([("ALL", None)], "filter_name string, filter_value string"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    values = together.groupBy(*keys).agg(*[F.max(m).alias(m) for m in [*MEASURES, "average_lift"]])
    filled = [F.when(F.col("filter_name").isin(*names), F.coalesce(F.col(m), F.lit(0))).alias(m)
              for m, names in MEASURES.items()]
    return values.select(*keys, *filled, "average_lift")
