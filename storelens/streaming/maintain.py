"""Tables kept current by Structured Streaming over the bronze event tables.

Each stream keeps what it knows of every key in Spark's own state store: the latest version of a sale, the latest stock event
of a store and product, the counts of a customer and the values already counted. A micro-batch reads no earlier events. It
appends the new rows of the keys that it touched to a table of changes, under its batch number, so a batch replayed after a
failure replaces its own rows. The current table is, for each key, what the last batch with that key wrote.

Ordering is by event time, never arrival, so late events and replays resolve as a rebuild from all events resolves them.
State lasts as long as the stream, since a correction may come at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.exprs import is_true, utc_date
from storelens.operators import gold, silver
from storelens.operators.latest import latest_row
from storelens.sources.bronze import read_bronze, read_stream
from storelens.sources.schemas import event_schema
from storelens.sources.sinks import append_batch, exists, materialize, read_newest

POSITION_KEYS = ["store_id", "product_id"]


def _run(changes: DataFrame, handler, checkpoint: str, available_now: bool, timeout_s: float | None):
    """Pass the keys that each micro-batch changed to `handler`."""
    q = (changes.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"})).start())
    if available_now:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()
    return q


def _day(date: str | Column) -> Column:
    """The day that a sale is stored under; sales without a time share one long past."""
    return F.coalesce(date, F.lit("1000-01-01").cast("date"))


def maintain_unified_sales(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                           timeout_s: float | None = None, with_kpi: bool = False, files_per_batch: int | None = None):
    """Keep the unified clean sales current from the batch sales and the sales event stream, upserting by transaction.

    The state holds the latest version of each transaction and the days of all its versions. A batch writes the clean rows of
    the transactions that it touched to `out/sales_unified_clean`, sorted by day, and takes them off their other days.

    With `with_kpi`, the daily executive KPIs follow: only the days that a batch touched are read and counted again, so a sale
    that is corrected late leaves the distinct counts of its old day and joins those of its new one.
    """
    versions = silver.unified_sales_versions(
        read_stream(spark, root, "sales_raw_enterprise"),
        read_stream(spark, root, "sales_events_raw", event_schema("SALES"), files_per_batch))
    customers, products, stores = (read_bronze(spark, root, t) for t in ("customers_raw", "products_raw", "stores_raw"))
    latest = (versions.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
              .agg(latest_row(["transaction_id"], silver.UNIFIED_ORDER, versions.columns).alias("latest"),
                   F.collect_set(_day(utc_date("transaction_timestamp"))).alias("days")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch.select("transaction_id", "latest.*", "days"), "changed_sales")
        if changed.isEmpty():
            return
        clean = silver.conform_unified(changed, customers, products, stores)
        gone = changed.filter((F.size("days") > 1) | ~is_true(silver.is_valid_sale()))
        rows = clean.withColumn("day", _day("sales_date")).withColumn("removed", F.lit(False)).unionByName(
            gone.select("transaction_id", F.explode("days").alias("day"), F.lit(True).alias("removed")), True)
        append_batch(rows, f"{out}/sales_unified_clean", batch_id, sort_by=["day", "transaction_id"])
        if with_kpi:
            # At most as many as the calendar has days.
            days = [r[0] for r in changed.select(F.explode("days")).distinct().collect()]
            kpi = gold.realtime_executive_kpi(_sales_rows(spark, out).filter(F.col("day").isin(days)))
            # A day without sales is written as removed.
            touched = changed.select(F.explode("days").alias("day"), F.lit(True).alias("removed")).distinct()
            kpi = kpi.withColumn("day", _day("sales_date")).withColumn("removed", F.lit(False)).unionByName(touched, True)
            append_batch(kpi, f"{out}/realtime_executive_kpi", batch_id)

    return _run(latest, handle, checkpoint, available_now, timeout_s)


def _sales_rows(spark: SparkSession, out: str) -> DataFrame | None:
    return read_newest(spark, f"{out}/sales_unified_clean", ["day", "transaction_id"])


def current_unified_sales(spark: SparkSession, out: str) -> DataFrame | None:
    """The stream-maintained unified clean sales; None before the first sale."""
    rows = _sales_rows(spark, out)
    return rows.drop("day") if rows is not None else None


def current_executive_kpi(spark: SparkSession, out: str) -> DataFrame | None:
    """The stream-maintained daily executive KPIs; None before the first sale."""
    rows = read_newest(spark, f"{out}/realtime_executive_kpi", ["day"])
    return rows.drop("day") if rows is not None else None


def maintain_customer_behavior(spark: SparkSession, root: str, out: str, checkpoint: str,
                               available_now: bool = True, timeout_s: float | None = None,
                               files_per_batch: int | None = None):
    """Keep the customer behaviour summary current in `out/customer_behavior_summary`.

    The distinct counts are exact: the state remembers each customer's sessions, products and channels as rows of their own,
    so those of an account with very many events spread over all tasks.
    """
    events = read_stream(spark, root, "customer_events_raw", event_schema("CUSTOMER"), files_per_batch)
    summary = silver.streamed_behavior_summary(events, read_bronze(spark, root, "customers_raw"))
    return _run(summary, lambda batch, batch_id: append_batch(batch, f"{out}/customer_behavior_summary", batch_id),
                checkpoint, available_now, timeout_s)


def current_summary(spark: SparkSession, out: str) -> DataFrame | None:
    """The stream-maintained customer behaviour summary; None before the first event."""
    return read_newest(spark, f"{out}/customer_behavior_summary", silver.BEHAVIOR_KEYS)


def maintain_inventory_position(spark: SparkSession, root: str, out: str, checkpoint: str,
                                available_now: bool = True, timeout_s: float | None = None,
                                files_per_batch: int | None = None):
    """Keep the latest stock positions current in `out/latest_inventory_position`.

    The snapshot's positions come first, once, as batch -1. The state holds the latest event of each store and product, so an
    older late event changes nothing.
    """
    snapshot, products, stores = (read_bronze(spark, root, t) for t in ("inventory_raw_enterprise", "products_raw", "stores_raw"))
    events = read_stream(spark, root, "inventory_events_raw", event_schema("INVENTORY"), files_per_batch)
    payload = silver.INVENTORY_EVENT_COLUMNS
    latest = events.groupBy(*POSITION_KEYS).agg(latest_row(POSITION_KEYS, silver.INVENTORY_STATUS_ORDER, payload).alias("latest"))
    table = f"{out}/latest_inventory_position"

    def write(snapshot: DataFrame, latest_events: DataFrame, batch_id: int) -> None:
        rows = silver.classify_positions(silver.inventory_positions(snapshot, latest_events), products, stores)
        append_batch(rows, table, batch_id)

    if not exists(spark, f"{table}/batch_id=-1/_SUCCESS"):
        write(snapshot, spark.createDataFrame([], event_schema("INVENTORY")).select(*payload), -1)
    return _run(latest, lambda batch, batch_id: write(snapshot.limit(0), batch.select(*POSITION_KEYS, "latest.*"), batch_id),
                checkpoint, available_now, timeout_s)


def current_inventory_position(spark: SparkSession, out: str) -> DataFrame | None:
    """The stream-maintained stock positions; None where there are none.

    An event for an unknown store or product replaces no row of the snapshot.
    """
    unknown = F.col("store_id").isNull() | F.col("product_id").isNull()
    return read_newest(spark, f"{out}/latest_inventory_position", [*POSITION_KEYS, F.when(unknown, F.col("source_system"))])
