"""Table writers on plain Parquet.

`write_table` replaces a table whole, partitioned and clustered as declared. `append_batch` and `read_newest` write and read
tables of changes, to which a stream adds the rows of each micro-batch. `VersionedTable` keeps the numbered versions of a table
that is replaced whole while its old rows stay on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (),
                mode: str = "overwrite") -> int:
    """Write `df` to `path` as Parquet and return the number of rows written.

    Rows of a partition value are brought together first, so it gets one file
    rather than one from every task; adaptive execution splits a value that is
    too large for one task. Within a task rows are sorted by the partition and
    cluster columns, so Parquet row-group statistics follow the latter.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    order = list(partition_by) + [c for c in cluster_by if c not in partition_by]
    out = df.sortWithinPartitions(*order) if order else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema).count()


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A written table with the schema it was written with, also where it has no rows and so no files."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder under the session's shared root and return it read back.

    Used where one result feeds several actions (a model fit makes many
    passes): later passes scan Parquet instead of recomputing the plan, and
    the lineage is cut, so a lost executor re-reads files rather than
    recomputing from the raw tables.
    """
    from storelens.session import new_run_folder
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


class VersionedTable:
    """A table stored as numbered, immutable versions under one folder."""

    def __init__(self, spark: SparkSession, root: str, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        done = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                done.append(int(name[2:]))
        return sorted(done)

    def current(self) -> DataFrame | None:
        """The newest finished version, or None when there is none."""
        vs = self.versions()
        if not vs:
            return None
        path = f"{self.root}/v={vs[-1]}"
        return self.spark.read.parquet(path) if self.schema is None else read_table(self.spark, path, self.schema)

    def current_or_empty(self) -> DataFrame:
        cur = self.current()
        if cur is not None:
            return cur
        return self.spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame, version: int, partition_by: Sequence[str] = ()) -> None:
        """Write `df` as version `version`, replacing a partial earlier attempt of the same version."""
        df = df.hint("rebalance", *partition_by) if partition_by else df
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/v={version}")


def append_batch(df: DataFrame, table_root: str, batch_id: int, partition_by: Sequence[str] = (),
                 sort_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under `batch_id=<n>`; replaying the batch replaces the same folder.

    Rows sorted by `sort_by` let readers skip the files and row groups that can't hold what they look for.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df
    df = df.sort(*sort_by) if sort_by else df
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table_root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """All micro-batch rows of a table written by `append_batch` (without the batch column)."""
    if not exists(spark, table_root):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", table_root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_root).drop("batch_id")


def read_newest(spark: SparkSession, table_root: str, keys: Sequence[str | Column]) -> DataFrame | None:
    """The current rows of a table of changes written by `append_batch`; None where it has no rows yet.

    For each key these are the rows of the last batch that wrote any. Where the table has a column `removed`, rows in which it
    is true only say that earlier ones are gone.
    """
    if not exists(spark, table_root):
        return None
    changes = spark.read.parquet(table_root)
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    rows = changes.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")).drop("batch_id", "_newest")
    return rows.filter(~F.col("removed")).drop("removed") if "removed" in rows.columns else rows


def event_date(col: str) -> Column:
    """UTC date of an instant, the partition column of event tables."""
    return F.to_date(F.col(col))
