"""Dashboard datasets: headline measures overall and per dimension value, in one long table.

Breakdowns use grouping sets, so the input is scanned once and every
dimension's rows are aggregated from the rows themselves (distinct counts are
never summed from finer groups). Optional filters are equality predicates
applied before aggregation, so they reach the scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exprs import count_distinct, money_sum, safe_div
from storelens.sources.sinks import materialize


def apply_filters(df: DataFrame, filters: Mapping[str, object] | None,
                  date_range: tuple[dt.date | str, dt.date | str] | None = None, date_col: str = "sales_date"):
    """Keep rows equal to every filter value and inside the inclusive date range."""
    for col, value in (filters or {}).items():
        df = df.filter(F.col(col) == F.lit(value))
    if date_range is not None:
        lo, hi = date_range
        df = df.filter(F.col(date_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return df


def by_dimensions(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                  as_text: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows `dimension, dim_value` for 'ALL' and for each value of each dimension, plus `measures`.

    `as_text` gives the text form of a dimension where a plain cast is not it.
    """
    as_text = dict(as_text or {})
    keyed = df.select("*", *[(as_text.get(d, F.col(d).cast("string"))).alias(f"_k_{d}") for d in dims])
    keys = [f"_k_{d}" for d in dims]
    sets = [[]] + [[k] for k in keys]
    agg = keyed.groupingSets(sets, *keys).agg(*measures, *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    dimension = F.lit("ALL")
    value = F.lit(None).cast("string")
    for d, k in zip(dims, keys):
        dimension = F.when(F.col(f"_g_{k}") == 0, F.lit(d)).otherwise(dimension)
        value = F.when(F.col(f"_g_{k}") == 0, F.col(k)).otherwise(value)
    out_cols = [c for c in agg.columns if not c.startswith(("_g_", "_k_"))]
    return agg.select(dimension.alias("dimension"), value.alias("dim_value"), *out_cols)


def executive_dashboard(esc: DataFrame, filters: Mapping[str, object] | None = None,
                        date_range: tuple | None = None) -> DataFrame:
    """Headline sales KPIs overall and by date, region, store, category and brand.

    Amounts are summed once per combination of dimensions and rolled up from there. Only ids are expanded for the
    distinct counts; both read the clean sales from one written table.
    """
    dims, ids = ["sales_date", "region", "store_id", "category", "brand"], ["transaction_id", "customer_id"]
    amounts = ["total_amount", "net_sales", "gross_profit"]
    rows = materialize(apply_filters(esc, filters, date_range).select(*dims, *ids, *amounts, "is_returned"), "dashboard_sales")
    cells = rows.groupBy(*dims).agg(*[money_sum(c).alias(c) for c in amounts],
                                    F.count_if(F.col("is_returned")).alias("returns"))
    sums = by_dimensions(cells, dims, [
        money_sum("total_amount").alias("total_revenue"), money_sum("net_sales").alias("net_sales"),
        money_sum("gross_profit").alias("gross_profit"), F.coalesce(F.sum("returns"), F.lit(0)).alias("return_count")])
    counts = by_dimensions(rows.select(*dims, *ids), dims, [
        count_distinct("transaction_id").alias("total_orders"), count_distinct("customer_id").alias("unique_customers")])
    counts = counts.withColumnsRenamed({"dimension": "_dimension", "dim_value": "_value"})
    out = sums.join(counts, (F.col("dimension") == F.col("_dimension")) & F.col("dim_value").eqNullSafe(F.col("_value")))
    return out.select("dimension", "dim_value", "total_revenue", "net_sales", "gross_profit",
                      safe_div("gross_profit", "net_sales").alias("gross_margin"), "total_orders",
                      "unique_customers", safe_div("total_revenue", "total_orders").alias("average_order_value"),
                      "return_count")


def inventory_dashboard(health: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """Status and reorder counts with warehouse stock, overall and by region, store and product."""
    rows = apply_filters(health, filters)
    st = F.col("inventory_status")
    measures = [F.count_if(st == "Stock Out").alias("stock_out_count"),
                F.count_if(st == "Understock").alias("understock_count"),
                F.count_if(st == "Overstock").alias("overstock_count"),
                F.count_if(st == "Healthy").alias("healthy_count"),
                F.count_if(F.col("reorder_required")).alias("reorder_required_count"),
                F.coalesce(F.sum("warehouse_stock"), F.lit(0).cast("long")).alias("warehouse_stock")]
    return by_dimensions(rows, ["region", "store_id", "product_id"], measures)


def low_stock_products(dashboard: DataFrame) -> DataFrame:
    """Product rows of the inventory dashboard with understock."""
    return dashboard.filter((F.col("dimension") == "product_id") & (F.col("understock_count") > 0))


def overstock_products(dashboard: DataFrame) -> DataFrame:
    """Product rows of the inventory dashboard with overstock."""
    return dashboard.filter((F.col("dimension") == "product_id") & (F.col("overstock_count") > 0))


def customer_dashboard(customer_kpi: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """Customers, value, spend and churn risk overall and by tier, risk, state, gender and order count."""
    rows = apply_filters(customer_kpi, filters)
    high = F.when(F.col("churn_risk_segment") == "High Churn Risk", F.col("customer_id"))
    measures = [count_distinct("customer_id").alias("total_customers"),
                money_sum("customer_lifetime_value").alias("customer_lifetime_value"),
                F.avg("average_spend").alias("average_spend"),
                F.sum("total_orders").alias("total_orders"),
                F.countDistinct(high).alias("high_churn_risk_customers")]
    return by_dimensions(rows, ["loyalty_tier", "churn_risk_segment", "customer_state", "gender", "total_orders"],
                         measures)


def product_dashboard(perf: DataFrame, filters: Mapping[str, object] | None = None, k: int = 10) -> DataFrame:
    """Totals, top products by sales and profit, velocity mix, category and brand shares, returns.

    Top lists use `orderBy().limit(k)`, which Spark runs as a per-partition
    top-k followed by one small merge.
    """
    rows = apply_filters(perf, filters)
    schema_cols = ["section", "item", "item_rank", "value", "share"]

    def section(df: DataFrame, name: str, item: Column, value: Column, rank: Column | None = None,
                share: Column | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"),
                         (rank if rank is not None else F.lit(None)).cast("int").alias("item_rank"),
                         value.cast("double").alias("value"),
                         (share if share is not None else F.lit(None)).cast("double").alias("share"))

    totals = rows.agg(F.sum("total_units_sold").alias("units"), F.sum("total_net_sales").alias("net_sales"),
                      F.sum("total_profit").alias("profit"), F.sum("return_count").alias("returns"))
    total_rows = totals.select(F.inline(F.array(
        F.struct(F.lit("units").alias("item"), F.col("units").cast("double").alias("value")),
        F.struct(F.lit("net_sales").alias("item"), F.col("net_sales").cast("double").alias("value")),
        F.struct(F.lit("profit").alias("item"), F.col("profit").cast("double").alias("value")),
        F.struct(F.lit("margin").alias("item"), safe_div("profit", "net_sales").alias("value")),
        F.struct(F.lit("returns").alias("item"), F.col("returns").cast("double").alias("value")))))
    parts = [section(total_rows, "TOTAL", F.col("item"), F.col("value"))]
    for name, col in (("TOP_SALES", "total_net_sales"), ("TOP_PROFIT", "total_profit")):
        top = (rows.filter(F.col(col).isNotNull()).orderBy(F.col(col).desc(), F.col("product_id").asc())
               .limit(k).select("product_id", col))
        rank = F.row_number().over(Window.orderBy(F.col(col).desc(), F.col("product_id").asc()))
        parts.append(section(top, name, F.col("product_id"), F.col(col), rank))
    velocity = rows.groupBy("product_velocity").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(section(velocity, "VELOCITY", F.col("product_velocity"), F.col("_n")))
    overall = rows.agg(F.sum("total_net_sales")).first()[0]
    for name, col in (("CATEGORY", "category"), ("BRAND", "brand")):
        g = rows.groupBy(col).agg(F.sum("total_net_sales").alias("_v"))
        share = F.try_divide(F.col("_v").cast("double"), F.lit(overall).cast("double"))
        parts.append(section(g, name, F.col(col), F.col("_v"), share=share))
    returns = rows.filter(F.col("return_count") > 0)
    parts.append(section(returns, "RETURNS", F.col("product_id"), F.col("return_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*schema_cols)


INSIGHTS_COLUMNS = ["section", "forecast_date", "product_id", "region", "segment", "related_product_id",
                    "measure", "value", "rank"]


def insights_dashboard(regional: DataFrame, retention: DataFrame, recommendations: DataFrame,
                       lift: DataFrame | None = None) -> DataFrame:
    """Forecast by day, product and region; churn by risk band; recommendation edges with lift.

    Without `lift`, `recommendations` has that column itself.
    """
    def shape(df: DataFrame, section: str, **cols: Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"),
                         *[cols.get(c, F.lit(None)).cast(t).alias(c) for c, t in (
                             ("forecast_date", "date"), ("product_id", "string"), ("region", "string"),
                             ("segment", "string"), ("related_product_id", "string"), ("measure", "string"),
                             ("value", "double"), ("rank", "int"))])

    forecast_units = shape(regional, "FORECAST", forecast_date=F.col("forecast_date"), product_id=F.col("product_id"),
                           region=F.col("region"), measure=F.lit("forecasted_units"),
                           value=F.col("forecasted_units"))
    forecast_rev = shape(regional, "FORECAST", forecast_date=F.col("forecast_date"), product_id=F.col("product_id"),
                         region=F.col("region"), measure=F.lit("forecasted_revenue"),
                         value=F.col("forecasted_revenue"))
    churn = retention.groupBy("churn_risk").agg(F.count(F.lit(1)).alias("_n"),
                                                F.avg("churn_probability").alias("_p"))
    churn_n = shape(churn, "CHURN", segment=F.col("churn_risk"), measure=F.lit("customers"), value=F.col("_n"))
    churn_p = shape(churn, "CHURN", segment=F.col("churn_risk"), measure=F.lit("average_churn_probability"),
                    value=F.col("_p"))
    edges = recommendations if lift is None else recommendations.join(
        lift.select(F.col("product_id"), F.col("recommended_product_id"), F.col("lift")),
        ["product_id", "recommended_product_id"], "left")
    rec_n = shape(edges, "RECOMMENDATION", product_id=F.col("product_id"),
                  related_product_id=F.col("recommended_product_id"), measure=F.lit("common_customers"),
                  value=F.col("common_customer_count"), rank=F.col("recommendation_rank"))
    rec_l = shape(edges, "RECOMMENDATION", product_id=F.col("product_id"),
                  related_product_id=F.col("recommended_product_id"), measure=F.lit("lift"), value=F.col("lift"),
                  rank=F.col("recommendation_rank"))
    out = forecast_units
    for p in (forecast_rev, churn_n, churn_p, rec_n, rec_l):
        out = out.unionByName(p)
    return out
