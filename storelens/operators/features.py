"""Model features, profiles and co-purchase statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exprs import count_distinct, date_lit, days_between, money_sum
from storelens.operators.co_purchases import common_customers
from storelens.sources.sinks import materialize

OBSERVATION_DATE = dt.date(2026, 3, 31)

# Co-purchase pairs are counted in one task up to this many purchases; the number of tasks grows with them.
SLICE_SIZE = 25_000


def churn_training_data(sales: DataFrame, returns: DataFrame, observation_date: dt.date | str = OBSERVATION_DATE,
                        feature_days: int = 180, outcome_days: int = 60) -> DataFrame:
    """Point-in-time churn rows: features over `feature_days` before the date, label from the next `outcome_days`.

    Date bounds are literals, so they reach the scans of date-partitioned
    inputs as partition filters. Sales after the outcome window never
    affect a row.
    """
    obs = date_lit(observation_date)
    start = F.date_sub(obs, feature_days)
    end = F.date_add(obs, outcome_days)
    # One pass over the whole span: feature measures count only window rows, the label only later ones.
    span = sales.filter((F.col("sales_date") >= start) & (F.col("sales_date") <= end))
    in_window = F.col("sales_date") <= obs

    def w(c: str) -> F.Column:
        return F.when(in_window, F.col(c))

    f = span.groupBy("customer_id").agg(
        count_distinct(w("transaction_id")).alias("order_count"),
        money_sum(w("total_amount")).alias("lifetime_value"),
        F.avg(w("total_amount").cast("double")).alias("avg_order_value"),
        F.sum(w("quantity")).alias("total_units"),
        count_distinct(w("category")).alias("category_diversity"),
        count_distinct(w("product_id")).alias("product_diversity"),
        count_distinct(w("store_id")).alias("store_diversity"),
        F.min(w("sales_date")).alias("_first"), F.max(w("sales_date")).alias("_last"),
        count_distinct(F.when(~in_window, F.col("transaction_id"))).alias("future_order_count"))
    f = f.filter(F.col("_last").isNotNull())
    r = (returns.filter((F.col("return_date") >= start) & (F.col("return_date") <= obs))
         .groupBy("customer_id").agg(count_distinct("return_id").alias("return_count"),
                                     money_sum("completed_refund_amount").alias("refund_amount")))
    out = f.join(r, "customer_id", "left")
    tenure = days_between("_last", "_first")
    # A NULL customer id is one customer that matches no returns and no future orders.
    future_n = F.when(F.col("customer_id").isNull(), F.lit(0).cast("long")).otherwise(
        F.coalesce(F.col("future_order_count"), F.lit(0).cast("long")))
    return out.select(
        "customer_id", "order_count", "lifetime_value", "avg_order_value", "total_units", "category_diversity",
        "product_diversity", "store_diversity", days_between(obs, "_last").alias("recency_days"),
        tenure.alias("customer_tenure_days"),
        (F.lit(30.0) * F.col("order_count").cast("double") / (tenure + 1).cast("double"))
        .alias("monthly_purchase_frequency"),
        F.coalesce("return_count", F.lit(0).cast("long")).alias("return_count"),
        F.coalesce("refund_amount", F.lit(0).cast("decimal(38,2)")).alias("refund_amount"),
        future_n.alias("future_order_count"), F.when(future_n == 0, 1).otherwise(0).cast("int").alias("churn_label"),
        obs.alias("observation_date"))


def demand_training_data(sales: DataFrame) -> DataFrame:
    """Dense daily demand per product over the global sales calendar, zero-filled.

    The daily totals are written once; the calendar bounds are fetched from
    them as two literals, so the sales are read and cleaned a single time.
    Each product's daily totals are gathered into a map keyed by date (at
    most one entry per calendar day, so bounded by the calendar, not by the
    data), then the product's date sequence is expanded and looked up: one
    aggregation and no join.
    """
    keys = ["product_id", "product_name", "category", "brand"]
    totals = materialize(sales.groupBy("sales_date", *keys).agg(
        F.sum("quantity").alias("units"), money_sum("total_amount").alias("revenue")), "daily_demand")
    lo, hi = totals.agg(F.min("sales_date"), F.max("sales_date")).first()
    daily = totals.filter(F.col("product_id").isNotNull())
    if lo is None:
        return daily.select("sales_date", *keys, F.col("units").alias("daily_units_sold"),
                            F.col("revenue").alias("daily_revenue"))
    # A sale without a date falls on no calendar day.
    series = daily.filter(F.col("sales_date").isNotNull()).groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct("sales_date", F.struct("units", "revenue")))).alias("_days"))
    grid = series.select(*keys, "_days", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("sales_date"))
    day = F.col("_days")[F.col("sales_date")]
    return grid.select("sales_date", *keys,
                       F.coalesce(day["units"], F.lit(0).cast("long")).alias("daily_units_sold"),
                       F.coalesce(day["revenue"], F.lit(0).cast("decimal(38,2)")).alias("daily_revenue"))


def recency_profile(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rows, distinct values, extremes, mean and approximate deciles of `recency_days`.

    Deciles come from `percentile_approx` (relative rank error 1/accuracy);
    the end points are replaced by the exact minimum and maximum.
    """
    fractions = [i / 10 for i in range(11)]
    agg = profiles.agg(
        F.count(F.lit(1)).alias("customers"),
        F.countDistinct("recency_days").alias("distinct_recency_values"),
        F.min("recency_days").alias("min_recency"), F.max("recency_days").alias("max_recency"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
        F.percentile_approx("recency_days", fractions, accuracy).alias("_q"))
    inner = F.slice("_q", 2, 9)
    deciles = F.when(F.col("min_recency").isNull(), F.lit(None)).otherwise(
        F.concat(F.array("min_recency"), inner, F.array("max_recency")))
    return agg.select("customers", "distinct_recency_values", "min_recency", "max_recency", "avg_recency",
                      deciles.cast("array<bigint>").alias("recency_deciles"))


def churn_label_distribution(features: DataFrame) -> DataFrame:
    """Customers and percentage per churn label."""
    counts = features.groupBy("churn_label").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    pct = F.round((F.col("customer_count") * 100).cast("decimal(38,6)") / total, 2).cast("double")
    return counts.select("churn_label", "customer_count", pct.alias("percentage"))


def purchase_baskets(sales: DataFrame, attrs: tuple[str, ...] = ()) -> DataFrame:
    """Each customer's whole purchase history: distinct (customer, product, *attrs); NULL ids never pair."""
    cols = ["customer_id", "product_id", *attrs]
    return (sales.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .select(*cols).distinct())


def co_purchase_pairs(baskets: DataFrame, item_cols: list[str], slice_size: int = SLICE_SIZE,
                      strongest: int | None = None) -> DataFrame:
    """Distinct customers per ordered pair of different items in the same basket.

    `baskets` has one row per (customer_id, *item_cols), where every customer of a product has all of its rows, as the clean
    sales do. Returns `a_<col>`, `b_<col>` for each item column, `common_customers`, and all customers of each product as
    `customers_a` and `customers_b`. With `strongest`, only pairs with fewer than that many stronger ones of the same first product.
    """
    purchases = baskets.select("customer_id", "product_id")
    attrs = [c for c in item_cols if c != "product_id"]
    pairs = common_customers(purchases.distinct() if attrs else purchases, slice_size, strongest)
    if strongest:
        pairs = _ranked(pairs, strongest)
    if attrs:
        items = baskets.select(*item_cols).distinct()
        for side in "ab":
            pairs = pairs.join(items.select(*[F.col(c).alias(f"{side}_{c}") for c in item_cols]), f"{side}_product_id")
        pairs = _ranked(pairs, strongest) if strongest else pairs
    return pairs.select(*[f"{side}_{c}" for side in "ab" for c in item_cols], "common_customers", "customers_a", "customers_b",
                        *["recommendation_rank"] * bool(strongest))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The pairs at ranks 1 to `k` of their first product, ties kept."""
    w = Window.partitionBy("a_product_id").orderBy(F.col("common_customers").desc())
    return pairs.withColumn("recommendation_rank", F.rank().over(w)).filter(F.col("recommendation_rank") <= k)


RECOMMENDATION_ATTRS = ("product_name", "category")


def product_recommendations(esc: DataFrame, k: int = 5, slice_size: int = SLICE_SIZE,
                            baskets: DataFrame | None = None) -> DataFrame:
    """For each product, the products most often bought by the same customers; ranks 1..k, ties kept.

    `baskets` may be given precomputed (`purchase_baskets(esc, RECOMMENDATION_ATTRS)`), e.g. written once
    so the pair join reads files instead of recomputing the clean sales for each of its inputs.
    """
    return recommendations_with_lift(esc, k, slice_size, baskets).drop("lift")


def recommendations_with_lift(esc: DataFrame, k: int = 5, slice_size: int = SLICE_SIZE,
                              baskets: DataFrame | None = None) -> DataFrame:
    """`product_recommendations` with the `lift` of each pair, from the counts that rank it."""
    attrs = RECOMMENDATION_ATTRS
    baskets = baskets if baskets is not None else purchase_baskets(esc, attrs)
    ranked = co_purchase_pairs(baskets, ["product_id", *attrs], slice_size, k)
    return _with_lift(ranked, baskets).select(
        F.col("a_product_id").alias("product_id"), F.col("a_product_name").alias("product_name"),
        F.col("a_category").alias("category"), F.col("b_product_id").alias("recommended_product_id"),
        F.col("b_product_name").alias("recommended_product_name"),
        F.col("b_category").alias("recommended_category"),
        F.col("common_customers").alias("common_customer_count"),
        F.col("recommendation_rank").cast("int").alias("recommendation_rank"), "lift")


def basket_lift(esc: DataFrame, slice_size: int = SLICE_SIZE, baskets: DataFrame | None = None) -> DataFrame:
    """Lift of each ordered co-purchased pair over customers: common * N / (n_a * n_b).

    `baskets` may be given precomputed (`purchase_baskets(esc)`).
    """
    baskets = baskets if baskets is not None else purchase_baskets(esc)
    return _lift(common_customers(baskets, slice_size), baskets)


def lift_of_pairs(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """`basket_lift` for the given (product_id, recommended_product_id) only.

    Each purchase meets the few partners asked for, not the rest of its basket. `baskets` has one row per customer and
    product (`purchase_baskets(esc)`).
    """
    wanted = pairs.select(F.col("product_id").alias("a_product_id"),
                          F.col("recommended_product_id").alias("b_product_id")).distinct()
    first = baskets.select("customer_id", F.col("product_id").alias("a_product_id"))
    second = baskets.select("customer_id", F.col("product_id").alias("b_product_id"))
    common = (first.join(wanted, "a_product_id").join(second, ["customer_id", "b_product_id"])
              .groupBy("a_product_id", "b_product_id").agg(F.count(F.lit(1)).alias("common_customers")))
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    for side in "ab":
        common = common.join(per_product.select(F.col("product_id").alias(f"{side}_product_id"),
                                                F.col("_n").alias(f"customers_{side}")), f"{side}_product_id")
    return _lift(common, baskets)


def customer_recommendations(recommended: DataFrame, baskets: DataFrame, k: int = 5) -> DataFrame:
    """For each customer the `k` best products that they haven't bought, by what buyers of the same products bought.

    `recommended` has the pairs of `product_recommendations` with their counts, `baskets` one row per customer and product. A
    product's score adds up the common customers of each purchase that recommends it; ties go to the smaller product id.
    """
    pairs = recommended.select("product_id", "recommended_product_id", "common_customer_count").distinct()
    bought = baskets.select("customer_id", F.col("product_id").alias("recommended_product_id"))
    scores = (baskets.join(pairs, "product_id").groupBy("customer_id", "recommended_product_id")
              .agg(F.sum("common_customer_count").alias("score"))
              .join(bought, ["customer_id", "recommended_product_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "recommended_product_id")
    return scores.withColumn("recommendation_rank", F.row_number().over(order)).filter(F.col("recommendation_rank") <= k).select(
        "customer_id", "recommendation_rank", "recommended_product_id", "score")


def _lift(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """The columns of `basket_lift` for counted pairs that have the customers of both products."""
    return _with_lift(pairs, baskets).select(
        F.col("a_product_id").alias("product_id"), F.col("b_product_id").alias("recommended_product_id"),
        "common_customers", "customers_a", "customers_b", "total_customers", "lift")


def _with_lift(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    total = baskets.agg(F.countDistinct("customer_id")).first()[0]
    out = pairs.withColumn("total_customers", F.lit(total))
    lift = (F.col("common_customers").cast("double") * F.col("total_customers").cast("double")
            / (F.col("customers_a").cast("double") * F.col("customers_b").cast("double")))
    return out.withColumn("lift", lift)
