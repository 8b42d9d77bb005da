"""A partitioned, append-only log of broker messages in a folder, and its reader.

A message has a topic, a partition of it, and an offset that counts the messages of that partition. Each append adds files to
the log and never touches earlier ones. The reader is a stream over these files: its checkpoint knows which of them it has
taken, so each message is delivered once, whenever it is stopped and resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from storelens.operators.numbering import number_rows
from storelens.sources.schemas import MESSAGES
from storelens.sources.sinks import append_batch, exists, read_table

LOG = StructType([StructField("topic", MESSAGES["topic"].dataType), StructField("log_partition", IntegerType()),
                  StructField("log_offset", LongType()), *[f for f in MESSAGES if f.name != "topic"]])
PARTITION = ["topic", "log_partition"]


def append_messages(spark: SparkSession, log: str, messages: DataFrame, partitions: int = 4) -> None:
    """Append `messages` to the folder `log`, in order of publishing; offsets go on from the last ones.

    A message belongs to the partition `message_id` modulo `partitions`. There may be one writer at a time. An append that
    failed leaves no files, unless it failed while publishing them; `log` must then be checked before it is repeated.
    """
    keyed = messages.withColumn("log_partition", F.pmod("message_id", F.lit(partitions)).cast("int"))
    numbered = number_rows(keyed, [F.col("publish_time"), F.col("message_id")], PARTITION, "_place")
    if exists(spark, log):
        ends = read_table(spark, log, LOG).groupBy(*PARTITION).agg((F.max("log_offset") + 1).alias("_end"))
        ends = ends.select(F.struct(*PARTITION).alias("_key"), "_end")
        numbered = numbered.withColumn("_key", F.struct(*PARTITION)).join(F.broadcast(ends), "_key", "left")
    else:
        numbered = numbered.withColumn("_end", F.lit(0))
    offset = F.col("_place") + F.coalesce("_end", F.lit(0))
    numbered.withColumn("log_offset", offset.cast("long")).select(*LOG.names).write.mode("append").parquet(log)


def read_message_log(spark: SparkSession, log: str, files_per_batch: int | None = None) -> DataFrame:
    """The log as an unbounded stream of messages with their places in it."""
    reader = spark.readStream.schema(LOG)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(log)


def ingest_message_log(spark: SparkSession, log: str, out: str, checkpoint: str, available_now: bool = True,
                       files_per_batch: int | None = None):
    """Deliver the messages of `log` to the table `out`, each once; goes on where the last call with `checkpoint` stopped.

    With `available_now` it ends when all messages are delivered, else it waits for more. `read_batches` reads the table.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    query = (read_message_log(spark, log, files_per_batch).writeStream
             .foreachBatch(lambda batch, batch_id: append_batch(batch, out, batch_id))
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if available_now:
        query.awaitTermination()
    return query
