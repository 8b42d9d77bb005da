"""Lines that many documents share, removed from all documents but one, with Spark expressions only.

Every long line becomes a 128-bit hash with its document and position; texts are left where they are. The hashes are
dealt out by range of (hash, document) and sorted by position within, so a line that a third of all documents hold is
spread over many tasks. Each task streams past the first occurrence in every document; counts and the last holder of
a line come from these. What comes back to the documents is a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.sinks import materialize

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = 64


def line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Which lines each document keeps: a row (`id`, `text_hash`, `keep`) per document that loses a line.

    Lines count as equal without white space at their ends and without the case of A-Z. A line of at least `min_chars`
    characters in at least `min_docs` documents stays only in the document with the largest id.

    `keep` lists the 64-line words of the bitmap that have a cleared bit, as (word number, bits); all other lines stay.
    Rows with the same id are one document; rows without an id are one as well, and hold a line only if no other does.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line"))
    line = F.btrim("line", F.lit(SPACE))
    is_ascii = F.length("key") == F.octet_length("key")
    folded = F.when(is_ascii, F.lower("key")).otherwise(F.translate("key", UPPER, LOWER))
    occurrences = materialize(
        lines.select("id", "text_hash", "pos", line.alias("key")).filter(F.length("key") >= min_chars)
        .select("id", "text_hash", "pos", folded.alias("key"))
        .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line_hashes")

    in_document = Window.partitionBy("h1", "h2", "id").orderBy("text_hash", "pos")
    first = (occurrences.repartitionByRange("h1", "h2", "id")
             .withColumn("nth", F.row_number().over(in_document)).filter("nth = 1"))
    shared = materialize(first.groupBy("h1", "h2").agg(F.count("*").alias("holders"), F.max("id").alias("last"))
                         .filter(F.col("holders") >= min_docs).select("h1", "h2", "last"), "shared_lines")

    bit = F.expr(f"shiftleft(1L, pos % {WORD})")
    return (occurrences.join(shared, ["h1", "h2"]).filter(~F.col("id").eqNullSafe(F.col("last")))
            .groupBy("id", "text_hash", F.expr(f"pos div {WORD}").cast("int").alias("word"))
            .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """`docs` with the lines that `line_bitmaps` clears removed from the text, and `n_dropped`, their number.

    Null texts stay null; a text that loses every line becomes empty. Other columns pass through; one named
    `n_dropped` is replaced.
    """
    bitmaps = line_bitmaps(docs, min_chars, min_docs, id_col, text_col)
    row = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"))
    joined = row.join(bitmaps, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash")), "left")
    cleared = F.aggregate("keep", F.lit(0), lambda n, w: n + F.bit_count(F.bitwise_not(w["bits"])))
    text = F.when(F.col("keep").isNull(), F.col("_row")[text_col]).otherwise(
        _kept_lines(F.col("_row")[text_col], F.col("keep")))
    columns = [text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.coalesce(cleared, F.lit(0)).cast("long").alias("n_dropped"))


def _kept_lines(text: Column, keep: Column) -> Column:
    """The lines whose bit is set, joined again. The words are laid out by number first, for access in one step."""
    words = F.map_from_entries(keep)
    dense = F.transform(F.sequence(F.lit(0), F.element_at(keep, -1)["word"]),
                        lambda w: F.coalesce(F.element_at(words, w), F.lit(-1).cast("long")))
    both = F.struct(F.split(text, "\n", -1).alias("lines"), dense.alias("bits"))
    kept = F.transform(F.array(both), lambda x: F.filter(
        x["lines"], lambda _, i: F.coalesce(
            F.getbit(F.get(x["bits"], F.floor(i / WORD).cast("int")), i % WORD), F.lit(1)) == 1))
    return F.array_join(kept[0], "\n")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What line deduplication leaves of each text in the `documents` table: line counts and a hash of the text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    cleaned = drop_repeated_lines(docs.withColumn("n_lines", n_lines.cast("long")))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
