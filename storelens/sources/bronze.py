"""Readers for bronze tables stored as Parquet, one table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import apply_required_conf
from storelens.sources.schemas import BRONZE
from storelens.sources.sinks import VersionedTable, exists, is_file, read_table


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table `name` under `root`, in any store that Spark reads.

    That is `<name>.parquet` if there, else the folder `<name>`, or its newest version where the folder has versions.
    """
    path, folder = f"{root}/{name}.parquet", f"{root}/{name}"
    if exists(spark, path) or not exists(spark, folder):
        return path
    versions = VersionedTable(spark, folder).versions()
    return f"{folder}/v={versions[-1]}" if versions else folder


def read_stream(spark: SparkSession, root: str, name: str, schema=None,
                files_per_batch: int | None = None) -> DataFrame:
    """Table `name` read as a stream of new files with its fixed schema.

    A table stored as a folder is watched whole; a table stored as a single
    `<name>.parquet` file is watched through its folder with a file-name
    filter, since a stream source is always a folder.
    """
    apply_required_conf(spark)
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(schema if schema is not None else BRONZE[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one bronze table with its fixed schema.

    The explicit schema keeps the scan free of inference and lets Catalyst
    prune columns and push filters into the Parquet reader.
    """
    schema = BRONZE[name]
    return read_table(spark, table_path(spark, root, name), schema)
