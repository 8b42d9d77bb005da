"""Fixed schemas of the bronze tables.

Money is DECIMAL(18,2), counts are BIGINT, instants are UTC timestamps. Every
column is nullable; readers apply these schemas so that a drifted file fails
loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(18, 2)


def _schema(ddl: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in ddl])


S, L, D, TS, DT = StringType(), LongType(), MONEY, TimestampType(), DateType()

STORES = _schema([("store_id", S), ("store_name", S), ("city", S), ("state", S), ("region", S),
                  ("store_type", S), ("opening_date", DT)])

PRODUCTS = _schema([("product_id", S), ("product_name", S), ("category", S), ("sub_category", S), ("brand", S),
                    ("cost_price", D), ("selling_price", D), ("supplier", S), ("reorder_level", L)])

CUSTOMERS = _schema([("customer_id", S), ("customer_name", S), ("gender", S), ("age", L), ("city", S),
                     ("state", S), ("loyalty_tier", S), ("joining_date", DT), ("email", S), ("phone", S)])

SALES = _schema([("transaction_id", S), ("transaction_timestamp", TS), ("customer_id", S), ("product_id", S),
                 ("store_id", S), ("quantity", L), ("unit_price", D), ("discount", D), ("tax", D),
                 ("payment_method", S), ("salesperson", S), ("total_amount", D)])

RETURNS = _schema([("return_id", S), ("transaction_id", S), ("return_reason", S), ("return_date", DT)])

INVENTORY = _schema([("inventory_id", S), ("store_id", S), ("product_id", S), ("current_stock", L),
                     ("warehouse_stock", L), ("reorder_level", L), ("last_updated", TS)])

PROMOTIONS = _schema([("campaign_id", S), ("campaign_name", S), ("start_date", DT), ("end_date", DT),
                      ("discount_percent", L)])

# The basic, denormalized point-of-sale feed.
BASIC_SALES = _schema([("transaction_id", S), ("transaction_ts", TS), ("store_id", S), ("region", S),
                       ("product_id", S), ("product_name", S), ("category", S), ("customer_id", S),
                       ("quantity", L), ("unit_price", D), ("discount_amount", D), ("payment_method", S),
                       ("ingestion_ts", TS)])

# Customers and stock as the basic feeds give them.
BASIC_CUSTOMERS = _schema([("customer_id", S), ("customer_name", S), ("email", S), ("loyalty_tier", S), ("city", S),
                           ("state", S), ("signup_date", DT), ("ingestion_ts", TS)])

BASIC_INVENTORY = _schema([("inventory_event_id", S), ("event_ts", TS), ("store_id", S), ("warehouse_id", S),
                           ("product_id", S), ("product_name", S), ("category", S), ("stock_on_hand", L),
                           ("reorder_level", L), ("reorder_quantity", L), ("ingestion_ts", TS)])

ENVELOPE_HEAD = [("event_id", S), ("event_type", S), ("event_timestamp", TS)]
ENVELOPE_TAIL = [("ingestion_timestamp", TS)]

# Body fields of each routed event kind, in table order.
EVENT_BODIES: dict[str, list[tuple[str, object]]] = {
    "SALES": [("transaction_id", S), ("customer_id", S), ("product_id", S), ("store_id", S), ("quantity", L),
              ("unit_price", D), ("discount", D), ("tax", D), ("payment_method", S), ("salesperson", S),
              ("total_amount", D)],
    "INVENTORY": [("inventory_id", S), ("store_id", S), ("product_id", S), ("previous_stock", L),
                  ("quantity_change", L), ("current_stock", L), ("warehouse_stock", L), ("reorder_level", L),
                  ("change_reason", S)],
    "RETURN": [("return_id", S), ("transaction_id", S), ("customer_id", S), ("product_id", S), ("store_id", S),
               ("return_quantity", L), ("refund_amount", D), ("return_reason", S), ("return_status", S)],
    "PROMOTION": [("campaign_id", S), ("campaign_name", S), ("product_id", S), ("category", S), ("region", S),
                  ("discount_percent", D), ("campaign_status", S), ("start_date", DT), ("end_date", DT)],
    "CUSTOMER": [("customer_id", S), ("customer_event_type", S), ("channel", S), ("device_type", S),
                 ("store_id", S), ("product_id", S), ("session_id", S), ("loyalty_tier", S)],
    "WAREHOUSE": [("warehouse_event_id", S), ("warehouse_id", S), ("destination_store_id", S), ("product_id", S),
                  ("quantity", L), ("warehouse_event_type", S), ("shipment_status", S),
                  ("expected_delivery_date", DT)],
}

# Bronze event table written for each kind.
EVENT_TABLES = {
    "SALES": "sales_events_raw",
    "INVENTORY": "inventory_events_raw",
    "RETURN": "return_events_raw",
    "PROMOTION": "promotion_events_raw",
    "CUSTOMER": "customer_events_raw",
    "WAREHOUSE": "warehouse_events_raw",
}


def event_schema(kind: str) -> StructType:
    return _schema(ENVELOPE_HEAD + EVENT_BODIES[kind] + ENVELOPE_TAIL)


FAILED_EVENTS = _schema([("failed_timestamp", TS), ("event_type", S), ("raw_payload", S), ("error_message", S),
                         ("job_name", S)])

MESSAGES = _schema([("message_id", L), ("publish_time", TS), ("topic", S), ("data", BinaryType())])

# Every bronze table by name.
BRONZE: dict[str, StructType] = {
    "stores_raw": STORES,
    "products_raw": PRODUCTS,
    "customers_raw": CUSTOMERS,
    "sales_raw_enterprise": SALES,
    "returns_raw": RETURNS,
    "inventory_raw_enterprise": INVENTORY,
    "promotions_raw": PROMOTIONS,
    "sales_raw": BASIC_SALES,
    "customer_raw": BASIC_CUSTOMERS,
    "inventory_raw": BASIC_INVENTORY,
    "holidays_raw": _schema([("holiday_date", DT), ("region", S), ("holiday_name", S)]),
    "failed_retail_events": FAILED_EVENTS,
    "retail_messages": MESSAGES,
    **{table: event_schema(kind) for kind, table in EVENT_TABLES.items()},
}

# Tables fed by streams: created only where absent, never replaced by a load.
STREAM_TABLES = frozenset(list(EVENT_TABLES.values()) + ["failed_retail_events", "sales_raw"])
