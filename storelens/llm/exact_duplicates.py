"""Exact deduplication against a persistent index of text digests, with Spark expressions only.

The index is a Parquet table of one row per distinct text: its SHA-256 and the id of the row that stays. It is bucketed
and sorted by digest, so a new load meets it in a sort-merge join without shuffling the index. Digests that the index
lacks are appended; texts are never stored, and files of earlier loads are never rewritten.

Digests are counted before they are joined, so a text that a third of all rows hold is one row in every join with the
index. Where its rows get their result back, adaptive execution splits them over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_run_folder
from storelens.sources.sinks import materialize


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with every run of ASCII white space as one space; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "), 256))


def open_index(spark: SparkSession, table: str, folder: str, id_type: str = "bigint", buckets: int | None = None) -> None:
    """Name the index in `folder` as `table` in this session's catalog; a folder without files is an empty index.

    `buckets` must be the same whenever the same index is opened; the default is the number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")


def add_texts(docs: DataFrame, table: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Enter the texts of `docs` into the index and say which rows of `docs` stay.

    Returns per input row: the id, `keep_id`, `group_size` (rows of `docs` with this text), `kept` and `digest`.
    A text that the index knew keeps the id it was first entered with; of equal new texts the smallest id stays.
    Loading the same rows again changes nothing and gives the same answer, so a load that failed can be repeated.

    Null texts count as empty, and all empty texts are equal. A row without an id stays only if no row with its text has
    one. Rows that repeat an id and a text get equal results.
    """
    spark = docs.sparkSession
    hashed = materialize(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    groups = materialize(hashed.groupBy("digest").agg(F.min("id").alias("low"), F.count("*").alias("group_size")),
                         "digest_groups")
    index = spark.table(table)
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()["data_type"])
    new = groups.join(index.hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("low").alias("keep_id")).repartition(buckets, "digest").write.insertInto(table)
    spark.catalog.refreshTable(table)
    entries = groups.join(spark.table(table).hint("merge"), "digest").select("digest", "keep_id", "group_size")
    return (hashed.join(materialize(entries, "digest_entries"), "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "digest"))


def distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The `documents` table entered into a new index: which row of each group of equal texts stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    folder = new_run_folder(spark, "digest_index")
    table = f"digest_index_{folder.rsplit('/', 1)[1]}"
    open_index(spark, table, folder, docs.schema["doc_id"].dataType.simpleString())
    return add_texts(docs, table).select("doc_id", "keep_id", "group_size", "kept",
                                         F.lower(F.hex("digest")).alias("text_sha256"))
