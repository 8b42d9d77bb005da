"""Ready-to-run streaming jobs: each runs its stream to the end of the available input in a fresh
folder under the session's shared root and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from storelens.operators import gold, silver
from storelens.plans.tables import Sources
from storelens.session import new_run_folder
from storelens.sources.bronze import read_bronze
from storelens.sources.schemas import BASIC_SALES, SALES
from storelens.sources.sinks import read_batches
from storelens.streaming import maintain, router


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_run_folder(spark, name)
    return f"{base}/tables", f"{base}/checkpoint"


def _with_message_id(fields) -> StructType:
    return StructType([StructField("message_id", LongType()), *fields])


def route_retail_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the event router stream; return each message's outcome, event type and error."""
    out, ckpt = _folders(spark, "route_retail_events")
    router.route_retail_events(spark, root, out, ckpt)
    schema = "message_id long, outcome string, event_type string, error_message string"
    return read_batches(spark, f"{out}/router_outcomes", schema).select("message_id", "outcome", "event_type",
                                                                "error_message")


def ingest_pos_sales(spark: SparkSession, root: str) -> DataFrame:
    """Run point-of-sale ingestion; return the rows appended to the batch sales table."""
    out, ckpt = _folders(spark, "ingest_pos_sales")
    router.ingest_pos_sales(spark, root, out, ckpt)
    return read_batches(spark, f"{out}/sales_raw_enterprise", _with_message_id(SALES)).select(
        "message_id", "transaction_id", "transaction_timestamp", "customer_id", "product_id", "store_id", "quantity",
        "unit_price", "discount", "tax", "payment_method", "salesperson", "total_amount")


def ingest_basic_sales(spark: SparkSession, root: str) -> DataFrame:
    """Run basic point-of-sale ingestion; return the rows appended to the denormalized feed."""
    out, ckpt = _folders(spark, "ingest_basic_sales")
    router.ingest_basic_sales(spark, root, out, ckpt)
    return read_batches(spark, f"{out}/sales_raw", _with_message_id(BASIC_SALES)).select(
        "message_id", "transaction_id", "transaction_ts", "store_id", "region", "product_id", "product_name",
        "category", "customer_id", "quantity", "unit_price", "discount_amount", "payment_method", "ingestion_ts")


def sales_events_stream_to_unified(spark: SparkSession, root: str) -> DataFrame:
    """Keep the unified clean sales current from the sales event stream; return it."""
    out, ckpt = _folders(spark, "sales_events_stream_to_unified")
    maintain.maintain_unified_sales(spark, root, out, ckpt)
    return _or_empty(maintain.current_unified_sales(spark, out), Sources(spark, root).sales_unified_clean)


def streaming_executive_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily executive KPIs current from the sales event stream; return them."""
    out, ckpt = _folders(spark, "streaming_executive_kpi")
    maintain.maintain_unified_sales(spark, root, out, ckpt, with_kpi=True)
    return _or_empty(maintain.current_executive_kpi(spark, out),
                     gold.realtime_executive_kpi(Sources(spark, root).sales_unified_clean))


def streaming_customer_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Keep the customer behaviour summary current from the customer event stream."""
    out, ckpt = _folders(spark, "streaming_customer_behavior")
    maintain.maintain_customer_behavior(spark, root, out, ckpt)
    return _or_empty(maintain.current_summary(spark, out), silver.customer_behavior_summary(
        read_bronze(spark, root, "customer_events_raw"), read_bronze(spark, root, "customers_raw")))


def streaming_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest stock positions current from the inventory event stream."""
    out, ckpt = _folders(spark, "streaming_inventory_position")
    maintain.maintain_inventory_position(spark, root, out, ckpt)
    return _or_empty(maintain.current_inventory_position(spark, out), Sources(spark, root).latest_inventory_position)


def _or_empty(table: DataFrame | None, like: DataFrame) -> DataFrame:
    """`table` with the columns of `like`, or no rows where the stream had no input."""
    return like.limit(0) if table is None else table.select(*like.columns)
