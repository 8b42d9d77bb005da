"""Row numbers, the lookup copy of the sales, and the message log."""

import os
import tempfile
from collections import defaultdict
from storelens.sources.message_log import LOG, append_messages, ingest_message_log
from storelens.sources.schemas import MESSAGES
from storelens.sources.sinks import read_batches


def test_log_delivers_each_message_once(spark):
    base = tempfile.mkdtemp(prefix="run-log-", dir="/tmp")
    log, out, checkpoint = f"{base}/log", f"{base}/out", f"{base}/checkpoint"
    rows = [(i // 2, None, "a" if i % 5 else "b", bytearray([0, 255, i % 256])) for i in range(400)]
    rows = [tuple({"message_id": r[0], "publish_time": r[1], "topic": r[2], "data": r[3]}.get(c) for c in MESSAGES.names) for r in rows]
    for part in (rows[:100], rows[100:101], rows[101:]):
        append_messages(spark, log, spark.createDataFrame(part, MESSAGES))
        ingest_message_log(spark, log, out, checkpoint, files_per_batch=2)
    ingest_message_log(spark, log, out, checkpoint)
    found = read_batches(spark, out, LOG).collect()
    assert sorted((r.message_id, bytes(r.data)) for r in found) == sorted(
        (r[MESSAGES.names.index("message_id")], bytes(r[MESSAGES.names.index("data")])) for r in rows)
    offsets = defaultdict(list)
    for r in found:
        assert r.log_partition == r.message_id % 4
        offsets[r.topic, r.log_partition].append((r.log_offset, r.message_id))
    for entries in offsets.values():
        entries.sort()
        assert [e[0] for e in entries] == list(range(len(entries)))
        assert [e[1] for e in entries] == sorted(e[1] for e in entries)


def test_tasks_read_small_parts_of_large_shuffles(spark):
    rows = spark.range(4_000_000).selectExpr("id", "uuid() AS word").repartition("id")
    assert rows.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
