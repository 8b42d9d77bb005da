"""Structured Streaming jobs over broker messages.

One streaming query per job reads the message table as a stream and, for
each micro-batch, persists the validated batch once and fans it out to every
sink (six typed event tables, the dead-letter table, an outcome log and the
router counters). Each sink writes the batch under its own `batch_id`
folder with overwrite, so a batch replayed after a failure replaces its own
output; together with the checkpoint this gives each batch's output exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources import messages as msg
from storelens.sources.bronze import read_stream
from storelens.sources.schemas import BASIC_SALES, EVENT_TABLES, MESSAGES, SALES
from storelens.sources.sinks import append_batch, event_date

ROUTER_JOB = "enterprise-retail-event-router"


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The message table of folder `root` read as an unbounded stream of new files."""
    return read_stream(spark, root, "retail_messages", MESSAGES)


def _run(query_builder, checkpoint: str, available_now: bool, timeout_s: float | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()
    return q


def route_batch(batch: DataFrame, batch_id: int, out: str, job_name: str = ROUTER_JOB) -> None:
    """Fan one classified micro-batch out to the event tables, dead letters, outcome log and counters."""
    batch.persist()
    try:
        now = F.current_timestamp()
        for kind, table in EVENT_TABLES.items():
            rows = msg.routed_events(batch, kind, now).withColumn("event_date", event_date("event_timestamp"))
            append_batch(rows, f"{out}/{table}", batch_id, ["event_date"])
        failed = msg.dead_letters(batch, job_name, now).withColumn("failure_date", event_date("failed_timestamp"))
        append_batch(failed, f"{out}/failed_retail_events", batch_id, ["failure_date"])
        append_batch(batch.select("message_id", "outcome", "event_type", "error_message"),
                     f"{out}/router_outcomes", batch_id)
        append_batch(msg.router_metrics(batch), f"{out}/router_metrics", batch_id)
    finally:
        batch.unpersist()


def route_retail_events(spark: SparkSession, root: str, out: str, checkpoint: str,
                        available_now: bool = True, timeout_s: float | None = None):
    """Start (and with `available_now`, finish) the event router stream.

    The counters are also observed on the stream (`router_metrics` in each
    progress report's observed metrics), for monitoring without a query.
    """
    classified = msg.classify_events(message_stream(spark, root)).observe("router_metrics", *msg.router_counters())
    builder = classified.writeStream.foreachBatch(lambda df, bid: route_batch(df, bid, out))
    return _run(builder, checkpoint, available_now, timeout_s)


def ingest_sales_batch(batch: DataFrame, batch_id: int, out: str, table: str, partition_col: str | None) -> None:
    batch.persist()
    try:
        accepted = batch.filter(F.col("error_message").isNull()).drop("error_message", "publish_time",
                                                                     "raw_payload")
        if partition_col:
            accepted = accepted.withColumn("sale_date", event_date(partition_col))
        append_batch(accepted, f"{out}/{table}", batch_id, ["sale_date"] if partition_col else [])
        rejected = batch.filter(F.col("error_message").isNotNull()).select(
            "message_id", "publish_time", "raw_payload", "error_message")
        append_batch(rejected, f"{out}/{table}_quarantine", batch_id)
    finally:
        batch.unpersist()


def _sales_stream(spark: SparkSession, root: str, topic: str, fields, require=()) -> DataFrame:
    return msg.checked_sales(message_stream(spark, root), topic, fields, require)


def ingest_pos_sales(spark: SparkSession, root: str, out: str, checkpoint: str,
                     available_now: bool = True, timeout_s: float | None = None):
    """Stream point-of-sale messages into the batch sales table (transaction id required)."""
    fields = [(f.name, f.dataType) for f in SALES]
    checked = _sales_stream(spark, root, "pos-sales", fields, ["transaction_id"])
    builder = checked.writeStream.foreachBatch(
        lambda df, bid: ingest_sales_batch(df, bid, out, "sales_raw_enterprise", None))
    return _run(builder, checkpoint, available_now, timeout_s)


def ingest_basic_sales(spark: SparkSession, root: str, out: str, checkpoint: str,
                       available_now: bool = True, timeout_s: float | None = None):
    """Stream basic point-of-sale messages into `sales_raw`, partitioned by transaction date."""
    fields = [(f.name, f.dataType) for f in BASIC_SALES]
    checked = _sales_stream(spark, root, "basic-sales", fields)
    builder = checked.writeStream.foreachBatch(
        lambda df, bid: ingest_sales_batch(df, bid, out, "sales_raw", "transaction_ts"))
    return _run(builder, checkpoint, available_now, timeout_s)

