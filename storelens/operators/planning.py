"""Decisions from the clean tables: restocking, campaign uplift, and where the two sales feeds disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exprs import days_between, is_true, money_sum, safe_div


def restocking_plan(positions: DataFrame) -> DataFrame:
    """How every understocked store reaches its target stock: units of overstocked stores first, then supplier orders.

    The units that stores need and those that others can spare are laid along one line per product, stores in order of their
    id. The line is cut wherever a receiver or a sender changes, and each piece is one transfer; `from_store_id` is NULL where
    no spare units are left.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")
    # Of repeated positions the lowest stock counts, then the highest level.
    stores = (positions.filter((level >= 0) & F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & stock.isNotNull())
              .groupBy("product_id", "store_id").agg(F.min(F.struct("current_stock", (-level).alias("_level"))).alias("_row"))
              .select("product_id", "store_id", "_row.current_stock", (-F.col("_row._level")).alias("reorder_level")))
    needs = F.when(stock < level, level * 3 - stock)
    spares = F.when(stock > level * 5, stock - level * 3)
    lines = stores.select("product_id", "store_id", needs.isNotNull().alias("_needs"), F.coalesce(needs, spares).alias("_units"))
    line = Window.partitionBy("product_id", "_needs").orderBy("store_id")
    laid = lines.filter("_units > 0").withColumn("_end", F.sum("_units").over(line)).withColumn("_start", F.col("_end") - F.col("_units"))

    interval = F.struct(F.col("_end").alias("end"), "store_id")
    cuts = (laid.select("product_id", "_needs", interval.alias("_of"), F.explode(F.array("_start", "_end")).alias("_at"), "_start")
            .withColumn("_of", F.when(F.col("_at") == F.col("_start"), F.col("_of")))
            .groupBy("product_id", "_at").agg(F.max(F.when(F.col("_needs"), F.col("_of"))).alias("_to"),
                                              F.max(F.when(~F.col("_needs"), F.col("_of"))).alias("_from")))
    along = Window.partitionBy("product_id").orderBy("_at")
    pieces = cuts.select("product_id", "_at", (F.lead("_at").over(along) - F.col("_at")).alias("quantity"),
                         F.last("_to", True).over(along).alias("_to"), F.last("_from", True).over(along).alias("_from"))
    sender = F.when(F.col("_from.end") > F.col("_at"), F.col("_from.store_id"))
    return (pieces.filter(F.col("_to.end") > F.col("_at"))
            .groupBy("product_id", F.col("_to.store_id").alias("to_store_id"), sender.alias("from_store_id"))
            .agg(F.sum("quantity").cast("long").alias("quantity")))


CAMPAIGN = ["campaign_id", "region", "product_id", "category", "start_date", "end_date"]


def promotion_uplift(campaigns: DataFrame, sales: DataFrame) -> DataFrame:
    """Each campaign's sales against those of the equally long period before it.

    Sales are added up by day and region, once by product and once by category. A campaign's days then meet one sum of their
    category, and those sales of their product that have another one, so neither join grows with the pairs of sales and campaigns.
    """
    first, last = sales.agg(F.min("sales_date"), F.max("sales_date")).first()
    daily = sales.groupBy("region", "product_id", "category", "sales_date").agg(
        F.sum("quantity").alias("units"), money_sum("total_amount").alias("revenue"))
    by_category = daily.groupBy("region", "category", "sales_date").agg(F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))
    daily, by_category = (sums.select(*[F.col(c).alias(f"_{c}") for c in sums.columns]) for sums in (daily, by_category))
    length = days_between("end_date", "start_date") + 1
    distinct = campaigns.select(*CAMPAIGN).distinct().withColumn("_campaign", F.struct(*CAMPAIGN))
    opening = F.date_sub("start_date", length.cast("int"))
    days = distinct.withColumn("_day", F.explode(F.sequence(opening, "end_date")))
    here = (F.col("region") == F.col("_region")) & (F.col("_day") == F.col("_sales_date"))
    same_category = F.col("category") == F.col("_category")
    matched = days.join(by_category, here & same_category).unionByName(
        days.join(daily, here & (F.col("product_id") == F.col("_product_id"))).filter(~is_true(same_category)).drop("_product_id"))
    during = F.col("_day") >= F.col("start_date")
    sums = matched.groupBy("_campaign").agg(
        F.sum(F.when(~during, F.col("_units"))).alias("units_before"), F.sum(F.when(during, F.col("_units"))).alias("units_during"),
        F.sum(F.when(~during, F.col("_revenue"))).alias("revenue_before"),
        F.sum(F.when(during, F.col("_revenue"))).alias("revenue_during"))
    known = is_true((opening >= F.lit(first)) & (F.col("end_date") <= F.lit(last)))
    units = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units_before", "units_during")]
    revenue = [F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("revenue_before", "revenue_during")]
    return distinct.join(sums, "_campaign", "left").select(
        *CAMPAIGN, *units, *revenue,
        F.when(known, safe_div(F.coalesce("units_during", F.lit(0)), "units_before") - 1).alias("unit_uplift"))


FEED_FIELDS = ["customer_id", "discount", "payment_method", "product_id", "quantity", "salesperson", "store_id", "tax",
               "total_amount", "unit_price"]


def sales_feed_reconciliation(sales: DataFrame, sales_events: DataFrame) -> DataFrame:
    """The transactions of both feeds with their row counts and the fields on which the feeds have no value in common.

    Each value of a transaction is looked at by itself, so an id that very many rows share is spread over all tasks.
    """
    known = F.col("transaction_id").isNotNull()
    counts = [feed.filter(known).groupBy("transaction_id").agg(F.count("*").alias(name))
              for feed, name in ((sales, "batch_rows"), (sales_events, "event_rows"))]
    both = counts[0].join(counts[1], "transaction_id")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in FEED_FIELDS]))
    rows = (sales.select("transaction_id", *FEED_FIELDS, F.lit(True).alias("_batch"))
            .unionByName(sales_events.select("transaction_id", *FEED_FIELDS, F.lit(False).alias("_batch"))))
    differing = (rows.join(both.select("transaction_id"), "transaction_id")
                 .select("transaction_id", "_batch", values.alias("_v")).select("transaction_id", "_batch", "_v.*")
                 .groupBy("transaction_id", "field", "value").agg((F.bool_or("_batch") & ~F.bool_and("_batch")).alias("_common"))
                 .groupBy("transaction_id", "field").agg(F.bool_or("_common").alias("_common")).filter("not _common")
                 .groupBy("transaction_id").agg(F.array_sort(F.collect_list("field")).alias("differing_fields")))
    return both.join(differing, "transaction_id", "left").select(
        "transaction_id", "batch_rows", "event_rows",
        F.coalesce("differing_fields", F.array().cast("array<string>")).alias("differing_fields"))
