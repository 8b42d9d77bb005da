"""Write pages to WARC archives and read archives of any size back, in parallel and record by record.

An archive is read in splits, cut wherever the start of a record seems to be. But a payload can hold that magic text as
well, so a cut is only a candidate. Tasks emit each candidate's place and that of the record behind it, which follows from
its length. A record is real if the chain of successors from the start of the file leads to it. Chains are cut into runs of
records that follow each other within a split, and pointer jumping over the runs finds those that the chain reaches in a
few rounds. Text cut in the wrong places is put together again.

Only Spark's own readers and writers touch the files, so any store that Spark knows will do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.words import map_texts
from storelens.session import new_run_folder
from storelens.sources.sinks import materialize

CUT = b"\nWARC/1."
END = "\r\n\r\n"
# The value of WARC-Profile for revisit records whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(value: Column) -> Column:
    """SHA-1 in upper-case base32: every 5 hexadecimal digits are 4 digits to the base 32."""
    digest = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html") -> None:
    """Write a record per page to new archives in the folder `path`; a null body is empty.

    Of pages with equal bodies of at least `min_bytes` bytes, that with the largest id becomes a response. The others
    become revisits that refer to it and leave the body out. Rows that repeat this id are responses each, and so are all
    rows if none has an id.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(body_col, F.lit("")).alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body"))).withColumn("size", F.octet_length("body"))
    copies = materialize(rows.filter(F.col("size") >= min_bytes).groupBy("digest")
                         .agg(F.count("*").alias("n"), F.max("id").alias("original"))
                         .filter("n > 1 and original is not null").select("digest", "original"), "copies")
    copy = (F.col("size") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.when(copy, http).otherwise(F.concat(http, "body"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s+", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(copy, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("id"), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.when(copy, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), name("original"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END), block)
    rows.join(copies, "digest", "left").select(record.alias("record")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str, with_text: bool) -> DataFrame:
    """The archives in `path`, cut at every magic text.

    `at` counts bytes from a split's first piece. For a piece that looks like a record, `head` is the size of its header and
    `size` that of its block. `skip` is where the payload behind the block's HTTP header starts.
    """
    lines = (spark.read.option("lineSep", CUT.decode()).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     F.col("value").cast("binary").alias("text")))
    schema = "file string, split long, at long, length long, head long, size long, skip long"
    return map_texts(lines, lambda batches: _measure(batches, with_text), schema + ", text binary" * with_text)


def _measure(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    place, at = None, 0
    for batch in batches:
        rows = []
        for file, split, text in zip(*(batch.column(c) for c in ("file", "split", "text"))):
            if place != (place := (file.as_py(), split.as_py())):
                at = 0
            piece = text.as_py()
            head = piece.find(b"\r\n\r\n") + 4
            size = re.search(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", piece[:head], re.IGNORECASE)
            known = size and re.match(rb"(WARC/1\.)?\d\r\n", piece)
            http = piece.find(b"\r\n\r\n", head) + 4 if piece.startswith(b"HTTP/", head) else head
            rows.append((at, len(piece), head if known else None, int(size[1]) if known else None, max(http, head)))
            at += len(piece) + len(CUT)
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
        names = ["file", "split", "at", "length", "head", "size", "skip", *["text"] * with_text]
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("split"), *columns,
                                          *[batch.column("text")] * with_text], names)


def _chain(pieces: DataFrame) -> DataFrame:
    """`pieces` with their place in the file, `start`, and `is_record`: the chain from the file's start leads there."""
    end = F.col("at") + F.col("length") + len(CUT)
    spans = pieces.groupBy("file", "split").agg(F.max(end).alias("span"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = spans.select("file", "split", F.coalesce(F.sum("span").over(earlier), F.lit(0)).alias("base"))
    following = F.col("start") + F.col("head") + F.col("size") + len(END) + len(CUT) - 1
    in_split = Window.partitionBy("file", "split").orderBy("start")
    breaks = ~F.lag("next").over(in_split).eqNullSafe(F.col("start"))
    placed = materialize(
        pieces.join(bases, ["file", "split"]).withColumn("start", F.col("base") + F.col("at")).withColumn("next", following)
        .withColumn("breaks", breaks)
        .withColumn("run", F.last(F.when(F.col("breaks"), F.col("start")), ignorenulls=True).over(in_split)), "pieces")

    runs = placed.groupBy("file", "run").agg(F.max_by("next", "start").alias("start"))
    jumps = materialize(runs.join(placed.select("file", "start", F.col("run").alias("to")), ["file", "start"])
                        .select("file", "run", "to", F.col("start").alias("entry")), "jumps")
    reached = materialize(placed.filter("start = 0").select("file", "run", F.lit(0).cast("long").alias("entry")), "reached")
    while not jumps.isEmpty():
        reached = materialize(reached.unionByName(
            reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")), "reached")
        then = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("later"), F.col("entry").alias("later_entry"))
        jumps = materialize(jumps.join(then, ["file", "to"]).select(
            "file", "run", F.col("later").alias("to"), F.col("later_entry").alias("entry")), "jumps")
    is_record = F.col("head").isNotNull() & F.coalesce(F.col("start") >= F.col("entry"), F.lit(False))
    return placed.join(reached, ["file", "run"], "left").withColumn("is_record", is_record)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives in `path`.

    Returns (`file`, `header`, `record_type`, `record_id`, `target_uri`, `refers_to`, `payload_digest`, `http`, `payload`);
    fields that a record lacks are empty. What follows a record whose length is wrong can't be told from payload and is left
    out. An archive cut short keeps what there is of its last record.
    """
    whole = F.col("is_record") & (F.col("head") + F.col("size") <= F.col("length"))
    so_far = Window.partitionBy("file").orderBy("start")
    owner = F.max(F.when(F.col("is_record"), F.struct("start", "next"))).over(so_far)
    odd = materialize(_chain(_pieces(spark, path, with_text=False)).filter(~whole).withColumn("owner", owner)
                      .select("file", "split", "at", "start", F.when(F.col("start") < F.col("owner.next"), F.col("owner.start"))
                              .alias("owner")), "cut_records")
    pieces, place = _pieces(spark, path, with_text=True), ["file", "split", "at"]
    records = pieces.join(odd, place, "left_anti").select("file", "head", "size", "skip", "text")
    if not odd.isEmpty():
        parts = F.array_sort(F.collect_list(F.struct("start", "head", "size", "skip", "text")))
        joined = F.aggregate("parts", F.lit(b""), lambda text, p: F.when(F.length(text) == 0, p["text"])
                             .otherwise(F.concat(text, F.lit(CUT), p["text"])))
        first = F.col("parts")[0]
        records = records.unionByName(
            pieces.join(odd, place).filter("owner is not null").groupBy("file", "owner").agg(parts.alias("parts"))
            .select("file", *(first[c].alias(c) for c in ("head", "size", "skip")), joined.alias("text")))
    header = F.expr("cast(substring(text, 1, head) as string)")
    field = lambda name: F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return (records.withColumn("header", header)
            .select("file", "header", field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
                    field("WARC-Target-URI").alias("target_uri"), field("WARC-Refers-To").alias("refers_to"),
                    field("WARC-Payload-Digest").alias("payload_digest"),
                    F.expr("cast(substring(text, head + 1, skip - head) as string)").alias("http"),
                    F.expr("substring(text, skip + 1, head + size - skip)").alias("payload")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the `pages` table and list the records as read back from the archives."""
    path = new_run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    is_copy = F.col("record_type") == "revisit"
    stated = F.regexp_extract("http", r"(?i)Content-Length: *(\d+)", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(is_copy, stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(is_copy, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(base32_sha1(F.col("payload")))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
