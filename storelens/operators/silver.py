"""Silver layer: cleaned, deduplicated and conformed tables.

Every function takes bronze DataFrames and returns a DataFrame; nothing is
collected. Deduplication uses `latest_per_key` (a partial-aggregating
`max_by`), so a transaction or stock key that holds a large share of the rows
is reduced on the map side rather than sorted whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exprs import date_lit, days_between, is_true, safe_div, utc_date
from storelens.operators.latest import aggregate_with_latest, latest_per_key
from storelens.operators.lookups import (CUSTOMER_ATTRS, PRODUCT_ATTRS, STORE_ATTRS, enrich_sales, lookup)

SALE_COLUMNS = ["transaction_id", "transaction_timestamp", "customer_id", "product_id", "store_id", "quantity",
                "unit_price", "discount", "tax", "payment_method", "salesperson", "total_amount"]

ENRICHMENT = (list(CUSTOMER_ATTRS.values()) + list(PRODUCT_ATTRS.values()) + list(STORE_ATTRS.values()))

BASIC_COLUMNS = ["transaction_id", "transaction_ts", "store_id", "region", "product_id", "product_name", "category",
                 "customer_id", "quantity", "unit_price", "discount_amount", "payment_method", "ingestion_ts"]


def _money(c) -> F.Column:
    return c.cast("decimal(38,2)")


def sales_clean(sales_raw: DataFrame) -> DataFrame:
    """Basic feed rows with a positive quantity, plus net sales; no deduplication."""
    return (sales_raw.filter(F.col("quantity") > 0)
            .select(*BASIC_COLUMNS,
                    _money(F.col("quantity") * F.col("unit_price") - F.col("discount_amount"))
                    .alias("net_sales_amount")))


def sales_clean_dedup(sales_raw: DataFrame) -> DataFrame:
    """Positive-quantity basic feed rows, then the latest-ingested row per transaction.

    Filtering comes first, so an older valid row survives a newer invalid one.
    Ties on `ingestion_ts` go to the row greatest in the remaining columns.
    """
    valid = sales_raw.filter(F.col("quantity") > 0).select(*BASIC_COLUMNS)
    latest = latest_per_key(valid, ["transaction_id"], ["ingestion_ts"])
    gross = _money(F.col("quantity") * F.col("unit_price"))
    return latest.select(
        "transaction_id", "transaction_ts", utc_date("transaction_ts").alias("transaction_date"), "store_id",
        "region", "product_id", "product_name", "category", "customer_id", "quantity", "unit_price",
        "discount_amount", gross.alias("gross_sales"), _money(gross - F.col("discount_amount")).alias("net_sales"),
        "payment_method", "ingestion_ts")


def enterprise_sales_clean(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
                           returns: DataFrame) -> DataFrame:
    """Batch sales with positive quantity and price, enriched, with profit and a return flag.

    No deduplication: repeated sales, repeated dimension ids and two returns
    of one sale all repeat the row.
    """
    valid = sales.filter(is_valid_sale()).select(*SALE_COLUMNS)
    enriched = enrich_sales(valid, customers, products, stores)
    ret = returns.select(F.col("transaction_id").alias("_ret_tx"), F.col("return_reason").alias("return_reason"),
                         F.lit(True).alias("_ret"))
    joined = enriched.join(ret, enriched["transaction_id"] == ret["_ret_tx"], "left")
    gross = _money(F.col("quantity") * F.col("unit_price"))
    net = _money(gross - F.col("discount"))
    return joined.select(
        "transaction_id", "transaction_timestamp", utc_date("transaction_timestamp").alias("sales_date"),
        "customer_id", "product_id", "store_id", "quantity", "unit_price", "discount", "tax", "total_amount",
        "payment_method",
        "salesperson", *ENRICHMENT,
        gross.alias("gross_sales"), net.alias("net_sales"),
        _money(net - F.col("quantity") * F.col("cost_price")).alias("gross_profit"),
        F.coalesce(F.col("_ret"), F.lit(False)).alias("is_returned"), "return_reason")


def unified_sales_versions(sales: DataFrame, sales_events: DataFrame) -> DataFrame:
    """Batch and streamed sale rows in one shape, tagged with their source."""
    batch = sales.select(*SALE_COLUMNS, F.lit("BATCH").alias("source_system"),
                         F.col("transaction_id").alias("source_record_id"))
    stream = sales_events.select(
        "transaction_id", F.col("event_timestamp").alias("transaction_timestamp"), *SALE_COLUMNS[2:],
        F.lit("STREAMING").alias("source_system"), F.col("event_id").alias("source_record_id"))
    return batch.unionByName(stream)


UNIFIED_ORDER = ["transaction_timestamp", "source_system", "source_record_id"]


def latest_sale_versions(versions: DataFrame) -> DataFrame:
    """One version per transaction id: latest time, then source, then record id."""
    return latest_per_key(versions, ["transaction_id"], UNIFIED_ORDER)


def is_valid_sale() -> Column:
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def conform_unified(latest: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Validate the latest versions and add dimensions, profit and margin."""
    valid = latest.filter(is_valid_sale() & F.col("transaction_id").isNotNull())
    enriched = enrich_sales(valid, customers, products, stores)
    gross = _money(F.col("quantity") * F.col("unit_price"))
    net = _money(gross - F.col("discount"))
    profit = _money(net - F.col("quantity") * F.col("cost_price"))
    return enriched.select(
        "transaction_id", "transaction_timestamp", utc_date("transaction_timestamp").alias("sales_date"),
        "customer_id", "product_id", "store_id", "quantity", "unit_price", "discount", "tax", "total_amount",
        "payment_method", "salesperson", *ENRICHMENT,
        gross.alias("gross_sales"), net.alias("net_sales_before_tax"),
        _money(net + F.col("tax")).alias("calculated_total_amount"), profit.alias("gross_profit"),
        safe_div(profit, net).alias("gross_margin"), "source_system", "source_record_id")


def sales_unified_clean(sales: DataFrame, sales_events: DataFrame, customers: DataFrame, products: DataFrame,
                        stores: DataFrame) -> DataFrame:
    """Batch and streamed sales merged; latest version per transaction; then validated and enriched.

    Validation follows deduplication, so an invalid latest version removes
    the sale rather than reviving an older valid one.
    """
    latest = latest_sale_versions(unified_sales_versions(sales, sales_events))
    return conform_unified(latest, customers, products, stores)


INVENTORY_STATUS_ORDER = ["event_timestamp", "event_id"]
INVENTORY_EVENT_COLUMNS = ["store_id", "product_id", *INVENTORY_STATUS_ORDER, "current_stock", "warehouse_stock",
                           "reorder_level", "change_reason"]


def inventory_status(stock: F.Column, level: F.Column, labels=("STOCK_OUT", "UNDERSTOCK", "OVERSTOCK", "HEALTHY")):
    """Stock class: zero, below the reorder level, above five times it, else healthy (NULLs fall through)."""
    return (F.when(stock == 0, labels[0])
            .when(stock < level, labels[1])
            .when(stock > level * 5, labels[2])
            .otherwise(labels[3]))


def latest_inventory_events(inventory_events: DataFrame) -> DataFrame:
    """Latest event per (store, product) by event time, ties to the greatest event id; an unknown id is one id."""
    return latest_per_key(inventory_events, ["store_id", "product_id"], INVENTORY_STATUS_ORDER, INVENTORY_EVENT_COLUMNS)


def inventory_positions(snapshot: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Latest event per key, else every snapshot row of a key without events.

    Events and snapshot rows are tagged and unioned, and one window per
    (store, product) tells whether the key has an event, so the events are
    read and shuffled once. A key is a store-product pair, so no window
    partition holds more than that pair's few rows. Snapshot rows with an
    unknown store or product match no event, so they all stay.
    """
    from_events = latest_events.select(
        "store_id", "product_id", "current_stock", "warehouse_stock", "reorder_level",
        F.col("event_timestamp").alias("last_updated"), "change_reason", F.lit("STREAMING").alias("source_system"),
        F.lit(1).alias("_event"))
    from_snapshot = snapshot.select(
        "store_id", "product_id", "current_stock", "warehouse_stock", "reorder_level", "last_updated",
        F.lit("BATCH_LOAD").alias("change_reason"), F.lit("BATCH").alias("source_system"), F.lit(0).alias("_event"))
    unknown = F.col("store_id").isNull() | F.col("product_id").isNull()
    tagged = from_events.unionByName(from_snapshot)
    has_event = F.max("_event").over(Window.partitionBy("store_id", "product_id"))
    return (tagged.withColumn("_has_event", has_event)
            .filter((F.col("_event") == 1) | (F.col("_has_event") == 0) | unknown)
            .drop("_event", "_has_event"))


def classify_positions(positions: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store and product attributes, stock status and reorder needs."""
    out = lookup(positions, stores, "store_id", "store_id",
                 {"store_name": "store_name", "city": "store_city", "state": "store_state", "region": "region",
                  "store_type": "store_type"})
    out = lookup(out, products, "product_id", "product_id",
                 {"product_name": "product_name", "category": "category", "sub_category": "sub_category",
                  "brand": "brand"})
    stock, level = F.col("current_stock"), F.col("reorder_level")
    reorder_qty = F.when(stock.isNull() | level.isNull(), F.lit(None).cast("long")).otherwise(
        F.greatest(level * 3 - stock, F.lit(0)))
    return out.select(
        "store_id", "product_id", "store_name", "store_city", "store_state", "region", "store_type",
        "product_name", "category", "sub_category", "brand", "current_stock", "warehouse_stock", "reorder_level",
        "last_updated", "change_reason", "source_system", inventory_status(stock, level).alias("inventory_status"),
        is_true(stock < level).alias("reorder_required"),
        reorder_qty.cast("long").alias("recommended_reorder_quantity"))


def latest_inventory_position(inventory: DataFrame, inventory_events: DataFrame, products: DataFrame,
                              stores: DataFrame) -> DataFrame:
    """Current stock per store and product: the latest event beats the snapshot, even when older."""
    positions = inventory_positions(inventory, latest_inventory_events(inventory_events))
    return classify_positions(positions, products, stores)


def returns_events_clean(return_events: DataFrame, customers: DataFrame, products: DataFrame,
                         stores: DataFrame) -> DataFrame:
    """Valid return events with dimensions and the completed refund amount."""
    valid = return_events.filter((F.col("return_quantity") > 0) & (F.col("refund_amount") >= 0)
                                 & F.col("return_id").isNotNull())
    out = lookup(valid, customers, "customer_id", "customer_id",
                 {"customer_name": "customer_name", "loyalty_tier": "loyalty_tier"})
    out = lookup(out, products, "product_id", "product_id",
                 {"product_name": "product_name", "category": "category", "sub_category": "sub_category",
                  "brand": "brand"})
    out = lookup(out, stores, "store_id", "store_id", {"store_name": "store_name", "region": "region"})
    completed = F.when(F.col("return_status") == "REFUNDED", F.col("refund_amount")).otherwise(
        F.lit(0).cast("decimal(18,2)"))
    return out.select(
        "event_id", "return_id", "event_timestamp", utc_date("event_timestamp").alias("return_date"),
        "transaction_id", "customer_id", "customer_name", "loyalty_tier", "product_id", "product_name", "category",
        "sub_category", "brand", "store_id", "store_name", "region", "return_quantity", "refund_amount",
        "return_reason", "return_status", completed.cast("decimal(18,2)").alias("completed_refund_amount"))


BEHAVIOR_KEYS = ["customer_id", "customer_name", "gender", "age", "city", "state", "loyalty_tier"]


BEHAVIOR_DISTINCT = {"session_count": "session_id", "unique_products_viewed": "product_id", "channel_count": "channel"}


def customer_behavior_summary(customer_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Funnel counts, sessions, channels and the latest channel and device per customer and tier.

    Every measure is a partial aggregate, so the shared account that carries
    a large share of the events is combined on the map side.
    """
    distinct = {out: F.countDistinct(c) for out, c in BEHAVIOR_DISTINCT.items()}
    return _behavior_rates(aggregate_with_latest(_behavior_events(customer_events, customers), BEHAVIOR_KEYS,
                                                 _behavior_counts(F.lit(True), distinct), _latest_access(F.lit(True))))


def streamed_behavior_summary(customer_events: DataFrame, customers: DataFrame) -> DataFrame:
    """The same summary for a stream of events.

    Streams have no distinct counts. Each value of a customer that hasn't occurred before becomes a row beside the events,
    and these rows are counted.
    """
    events = _behavior_events(customer_events, customers)
    values = F.explode(F.array(*[F.struct(F.lit(out).alias("measure"), F.col(c).alias("value"))
                                 for out, c in BEHAVIOR_DISTINCT.items()]))
    first = (events.select(*BEHAVIOR_KEYS, values.alias("_new")).select(*BEHAVIOR_KEYS, "_new.*")
             .filter(F.col("value").isNotNull()).dropDuplicates().drop("value"))
    distinct = {out: F.count_if(F.col("measure") == out) for out in BEHAVIOR_DISTINCT}
    is_event = F.col("measure").isNull()
    return _behavior_rates(events.unionByName(first, True).groupBy(*BEHAVIOR_KEYS).agg(
        *_behavior_counts(is_event, distinct), _latest_access(is_event)))


def _behavior_events(customer_events: DataFrame, customers: DataFrame) -> DataFrame:
    events = customer_events.select(
        "customer_id", "customer_event_type", "channel", "device_type", "product_id", "session_id",
        F.col("loyalty_tier").alias("_event_tier"), "event_timestamp", "event_id")
    dim = customers.select(F.col("customer_id").alias("_cid"), "customer_name", "gender", "age", "city", "state",
                           F.col("loyalty_tier").alias("_dim_tier"))
    joined = events.join(dim, events["customer_id"] == dim["_cid"], "left").drop("_cid")
    return joined.withColumn("loyalty_tier", F.coalesce("_event_tier", "_dim_tier")).drop("_event_tier", "_dim_tier")


def _behavior_counts(is_event: Column, distinct: dict[str, Column]) -> list[Column]:
    et = F.col("customer_event_type")
    return [
        F.count_if(is_event).alias("total_customer_events"),
        F.count_if(et == "LOGIN").alias("login_count"),
        F.count_if(et == "PRODUCT_VIEW").alias("product_view_count"),
        F.count_if(et == "ADD_TO_CART").alias("add_to_cart_count"),
        F.count_if(et == "REMOVE_FROM_CART").alias("remove_from_cart_count"),
        F.count_if(et == "CHECKOUT_STARTED").alias("checkout_started_count"),
        *[measure.alias(out) for out, measure in distinct.items()],
        F.max("event_timestamp").alias("latest_customer_event_timestamp")]


def _latest_access(is_event: Column) -> Column:
    latest = F.max_by(F.struct("channel", "device_type"), F.when(is_event, F.struct("event_timestamp", "event_id")))
    return latest.alias("_latest")


def _behavior_rates(agg: DataFrame) -> DataFrame:
    return agg.select(
        *BEHAVIOR_KEYS, "total_customer_events", "login_count", "product_view_count", "add_to_cart_count",
        "remove_from_cart_count", "checkout_started_count", "session_count", "unique_products_viewed",
        "channel_count", "latest_customer_event_timestamp", F.col("_latest.channel").alias("latest_channel"),
        F.col("_latest.device_type").alias("latest_device_type"),
        safe_div("add_to_cart_count", "product_view_count").alias("view_to_cart_rate"),
        safe_div("checkout_started_count", "add_to_cart_count").alias("cart_to_checkout_rate"))


def promotion_events_clean(promotion_events: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Valid campaign events with duration and an active-on-`as_of` flag; every event stays a row."""
    valid = promotion_events.filter(F.col("campaign_id").isNotNull()
                                    & F.col("discount_percent").between(0, 100)
                                    & (F.col("end_date") >= F.col("start_date")))
    day = date_lit(as_of)
    active = is_true((F.col("start_date") <= day) & (day <= F.col("end_date"))
                     & (F.col("campaign_status") == "ACTIVE"))
    return valid.select(
        "event_id", "event_timestamp", "campaign_id", "campaign_name", "product_id", "category", "region",
        "discount_percent", "campaign_status", "start_date", "end_date",
        (days_between("end_date", "start_date") + 1).alias("campaign_duration_days"),
        active.alias("is_currently_active"))


def warehouse_movement_summary(warehouse_events: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Valid shipments with destination store, product, expected lead time and a delay flag."""
    valid = warehouse_events.filter((F.col("quantity") > 0) & F.col("warehouse_event_id").isNotNull())
    out = lookup(valid, stores, "destination_store_id", "store_id",
                 {"store_name": "destination_store_name", "region": "destination_region"})
    out = lookup(out, products, "product_id", "product_id",
                 {"product_name": "product_name", "category": "category", "brand": "brand"})
    movement = utc_date("event_timestamp")
    return out.select(
        "event_id", "event_timestamp", movement.alias("movement_date"), "warehouse_event_id", "warehouse_id",
        "destination_store_id", "destination_store_name", "destination_region", "product_id", "product_name",
        "category", "brand", "quantity", "warehouse_event_type", "shipment_status", "expected_delivery_date",
        days_between("expected_delivery_date", movement).alias("expected_lead_time_days"),
        is_true(F.col("shipment_status") == "DELAYED").alias("is_delayed"))
