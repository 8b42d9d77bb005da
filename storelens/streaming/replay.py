"""Check that the event router's tables survive a replayed micro-batch unchanged.

A crash between writing a batch and committing it makes the stream process the batch again under its old number. The
check puts a finished stream into that state, through a copy of its checkpoint without the last commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storelens.session import new_run_folder
from storelens.sources.schemas import BRONZE, EVENT_TABLES
from storelens.sources.sinks import exists, materialize
from storelens.streaming import router

TABLES = [*EVENT_TABLES.values(), "failed_retail_events"]
PROCESSING_TIMES = {"ingestion_timestamp", "failed_timestamp"}


def copy_without_last_commit(spark: SparkSession, checkpoint: str, copy: str) -> int | None:
    """Copy a stream's checkpoint as it was before its last commit; return that batch's number, None without commits."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(checkpoint), hadoop.Path(copy)
    fs = source.getFileSystem(conf)
    commits = hadoop.Path(source, "commits")
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(commits) if f.getPath().getName().isdigit()]
    if not numbers:
        return None
    fs.mkdirs(hadoop.Path(target, "commits"))
    names = [f.getPath().getName() for f in fs.listStatus(source)]
    kept = [name for name in names if name != "commits"] + [f"commits/{n}" for n in numbers if n != max(numbers)]
    for name in kept:
        hadoop.FileUtil.copy(fs, hadoop.Path(source, name), fs, hadoop.Path(target, name), False, conf)
    return max(numbers)


def _rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = StructType([*BRONZE[table], StructField("batch_id", LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names)


def _compared(table: str, before: DataFrame, after: DataFrame, batch: int | None) -> DataFrame:
    """One row on `table`: its row counts, and whether both states hold the same rows equally often."""
    columns = [c for c in BRONZE[table].names if c not in PROCESSING_TIMES]
    is_replayed = F.coalesce(F.col("batch_id") == F.lit(batch), F.lit(False)).cast("long")
    states = (before.select(*columns, F.lit(1).alias("before"), F.lit(0).alias("after"), F.lit(0).alias("replayed"))
              .unionByName(after.select(*columns, F.lit(0).alias("before"), F.lit(1).alias("after"),
                                        is_replayed.alias("replayed"))))
    sums = [F.sum(c).alias(c) for c in ("before", "after", "replayed")]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return states.groupBy(*columns).agg(*sums).agg(
        total("before").alias("rows_before"), total("replayed").alias("replayed_rows"), total("after").alias("rows_after"),
        F.coalesce(F.bool_and(F.col("before") == F.col("after")), F.lit(True)).alias("unchanged")
    ).select(F.lit(table).alias("table_name"), "*")


def stream_replay_check(spark: SparkSession, root: str) -> DataFrame:
    """Route the messages of folder `root` into new tables, replay the last micro-batch, and compare every table.

    All columns are compared but the times of processing.
    """
    base = new_run_folder(spark, "stream_replay_check")
    out = f"{base}/tables"
    router.route_retail_events(spark, root, out, f"{base}/checkpoint")
    before = {table: materialize(_rows(spark, f"{out}/{table}", table), f"before_{table}") for table in TABLES}
    batch = copy_without_last_commit(spark, f"{base}/checkpoint", f"{base}/replay")
    if batch is not None:
        router.route_retail_events(spark, root, out, f"{base}/replay")
    return reduce(DataFrame.unionByName, [
        _compared(table, before[table], _rows(spark, f"{out}/{table}", table), batch) for table in TABLES])
