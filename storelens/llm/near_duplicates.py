"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates.

1. Every text becomes its set of word shingles, and the set a signature of `COORDINATES` minimum hashes. Texts with the
   same set count as one from here on.
2. Two signatures that agree on at least `matches` coordinates are candidates. Each set is posted under its coordinate-value
   pairs, rarest first, and only as many as two candidates need to meet once. So values that many texts share are
   skipped, and posting lists with the same members are merged into one.
3. Collisions are counted between the members of a list. Candidates that hang together form a cluster.
4. Within a cluster the full shingle sets decide which texts are linked, and connected components of the links are the
   groups of near duplicates.

Steps 3 and 4 compare the members of a list or cluster in blocks of bounded size. Every block also holds the most central
member, which links most near copies to each other at once. Only members left over meet the other blocks, so a large
group of near copies costs little more than reading it. No row is written for a pair; a spanning set of links leaves a block.

The match threshold follows from the similarity: a pair right at it has fewer matches at most once in `PAIRS_PER_MISS`
cases, and a more similar pair is missed far less often.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.graph import connected_components
from storelens.llm.words import Texts, map_texts, mix, text_groups
from storelens.sources.sinks import materialize

PAIRS_PER_MISS = 1_000_000_000
COORDINATES = 48
BLOCK_SIGNATURES = 1_000
BLOCK_SHINGLES = 60_000
FILTER_WORDS = 1 << 19


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` or more.

    Returns a row per input row: the id, `text_hash` (with the id it names the row in `docs`), `n_shingles`,
    `component_id` (the smallest id in the group) and `kept` (the row's id is the component's).

    A text with fewer words than a shingle is one shingle of all its words. Texts without words are linked with
    nothing and keep their own id. Rows without an id can join a group but never name it, unless the group has no id
    at all; then `component_id` is null and `kept` is true. Repeated rows get equal results.
    """
    matches = _match_threshold(percent)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(map_texts(
        texts, lambda batches: _sketches(batches, words),
        f"id {id_type}, text_hash long, n_shingles long, set_id long, signature array<int>"), "sketches")
    sets = materialize(sketches.filter("n_shingles > 0").drop("id").dropDuplicates(["set_id"]), "sets")

    postings = materialize(_shared_postings(sets, COORDINATES - matches + 1), "postings")
    candidates = _connect(postings, sets.select("set_id", F.col("signature").alias("content")), BLOCK_SIGNATURES,
                          lambda batches: _compare(batches, _signatures, lambda members: _colliding(members, matches)))
    central = postings.groupBy("set_id").agg(F.max("score").alias("score"))
    clusters = materialize(
        candidates.select(F.col("root").alias("group"), F.col("node").alias("set_id"))
        .join(central, "set_id").join(sets.select("set_id", "text_hash", F.col("n_shingles").alias("weight")), "set_id"),
        "clusters")
    contents = materialize(
        _likely(texts.select("text_hash", F.col("text").alias("content")), clusters)
        .join(clusters.select("text_hash"), "text_hash", "left_semi")
        .dropDuplicates(["text_hash"]).join(clusters.select("set_id", "text_hash"), "text_hash")
        .select("set_id", "content"), "contents")
    roots = _connect(clusters.drop("text_hash"), contents, BLOCK_SHINGLES,
                     lambda batches: _compare(batches, lambda column: _sets(column, words),
                                              lambda members: _similar(members, percent)))

    light = sketches.select("id", "text_hash", "n_shingles", "set_id")
    grouped = (light.groupBy("set_id").agg(F.min("id").alias("low"))
               .join(roots, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "low", F.coalesce("root", "set_id").alias("group")))
    lowest = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    named = materialize(grouped.join(lowest, "group").select("set_id", "component_id"), "groups")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return (light.join(named, "set_id", "left")
            .select(F.col("id").alias(id_col), "text_hash", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of near duplicates, that with the smallest id; columns stay as they are.

    Of rows that repeat an id and a text one stays.
    """
    groups = near_duplicates(docs, words, percent, id_col, text_col)
    kept = groups.filter("kept").select(F.col(id_col).alias("_kept_id"), F.col("text_hash").alias("_kept_hash")).distinct()
    row = docs.select(F.struct("*").alias("_row"), F.xxhash64(text_col).alias("_hash"), F.col(id_col).alias("_id"))
    same = F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash"))
    return row.join(kept, same, "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")


def _match_threshold(percent: int) -> int:
    """Coordinates on which a pair of `percent` similarity agrees, but for one in `PAIRS_PER_MISS` cases."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    same, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += math.comb(COORDINATES, matches) * same ** matches * (1 - same) ** (COORDINATES - matches)
        if missed > 1 / PAIRS_PER_MISS:
            return max(matches, 1)
    return COORDINATES


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose `text_hash` is in `wanted`, and a few others: a filter that sends no text to another task.

    Every wanted hash marks one bit. Up to `FILTER_WORDS` words of 64 bits there are 16 bits a hash, so about one in 17 other texts
    passes; with more hashes more of them do.
    """
    words = max(1, min(FILTER_WORDS, wanted.count() // 4))
    word = F.pmod(F.col("text_hash"), F.lit(words))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(text_hash, 58) as int))")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marked"))
    return texts.join(F.broadcast(marks), (word == F.col("word")) & (F.col("marked").bitwiseAND(bit) != 0), "left_semi")


def _shared_postings(sets: DataFrame, prefix: int) -> DataFrame:
    """Posting lists (`group`) of two or more sets, from the `prefix` rarest values of each signature.

    `score` tells how often the values of a set occur in all signatures: the most central member has the highest.
    """
    values = sets.select("set_id", F.posexplode("signature")).select("set_id", F.xxhash64("pos", "col").alias("key"))
    counts = values.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    own = Window.partitionBy("set_id")
    unshared = F.lit(COORDINATES) - F.count("*").over(own)
    rare = (values.join(counts, "key")
            .select("set_id", "key", F.sum("holders").over(own).alias("score"),
                    (unshared + F.row_number().over(own.orderBy("holders", "key"))).alias("place"))
            .filter(F.col("place") <= prefix))
    lists = (rare.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor("set_id").alias("content"))
             .filter("members > 1").groupBy("content", "members").agg(F.min("key").alias("key")))
    return rare.join(lists, "key").select(F.col("key").alias("group"), "set_id", "score", F.lit(1).cast("long").alias("weight"))


def _connect(members: DataFrame, contents: DataFrame, block_weight: int,
             compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The `root` of each `node` that is linked: members of a group are linked where their `content` is alike.

    `members` has `group`, `set_id`, `weight` and `score`; the members of a block weigh about `block_weight` together.
    """
    def compared(tasks: DataFrame) -> DataFrame:
        rows = tasks.distinct().join(contents, "set_id").repartition("task").sortWithinPartitions("task")
        return materialize(map_texts(rows.select("task", "set_id", "content"), compare, "a long, b long"), "links")

    def blocks(weight: str) -> Column:
        return F.ceil(F.col(weight) / block_weight)

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    groups = materialize(members.groupBy("group").agg(F.sum("weight").alias("total"),
                                                      F.max_by("set_id", F.struct("score", "set_id")).alias("center")), "blocks")
    large = groups.filter(blocks("total") > 1)
    own = F.pmod(F.xxhash64("set_id"), blocks("total"))
    links = compared(
        members.join(groups, "group").select("set_id", F.xxhash64("group", own).alias("task"))
        .unionByName(large.select("group", F.col("center").alias("set_id"), each(blocks("total")).alias("block"))
                     .select("set_id", F.xxhash64("group", "block").alias("task"))))
    roots = connected_components(links)
    if large.isEmpty():
        return roots

    placed = (members.join(large.select("group", "total"), "group").join(roots, F.col("set_id") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    main = (placed.groupBy("group", "root", "total").agg(F.sum("weight").alias("weight"))
            .groupBy("group", "total").agg(F.max(F.struct("weight", "root")).alias("main"))
            .select("group", F.col("main.root").alias("main"), F.col("main.weight").alias("linked"),
                    (F.col("total") - F.col("main.weight")).alias("left_over"))
            .filter("left_over > 0"))
    placed = materialize(placed.select("group", "set_id", "root").join(main, "group"), "left-over")
    if placed.isEmpty():
        return roots

    linked = placed.filter("root = main").withColumn("own", F.pmod(F.xxhash64("set_id"), blocks("linked")))
    rest = placed.filter("root != main").withColumn("own", F.pmod(F.xxhash64("set_id"), blocks("left_over")))
    tasks = (linked.select("group", "set_id", "own", each(blocks("left_over")).alias("other"), F.lit(True).alias("mixed"))
             .unionByName(rest.select("group", "set_id", each(blocks("linked")).alias("own"), F.col("own").alias("other"),
                                      F.lit(True).alias("mixed")))
             .unionByName(rest.select("group", "set_id", "own", each(blocks("left_over")).alias("other"))
                          .select("group", "set_id", F.least("own", "other").alias("own"),
                                  F.greatest("own", "other").alias("other"), F.lit(False).alias("mixed"))))
    more = compared(tasks.select("set_id", F.xxhash64("group", "own", "other", "mixed").alias("task")))
    return connected_components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def _shingles(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    starts, ends, first = texts.words()
    hashes = texts.hashes(starts, ends)
    rolled = hashes[:max(0, len(hashes) - words + 1)].copy()
    for i in range(1, words):
        rolled = mix(rolled) + hashes[i:i + len(rolled)]
    rolled = mix(rolled)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words:
            yield np.unique(rolled[lo:hi - words + 1])
        else:
            short = np.uint64(hi - lo)
            for h in hashes[lo:hi]:
                short = mix(short + h)
            yield np.array([short] if hi > lo else [], np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and identity of every text's shingle set, and its signature."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, COORDINATES, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    with np.errstate(over="ignore"):
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column("text")):
                sizes, ids, signatures = [], [], []
                for shingles in _shingles(texts, words):
                    sizes.append(len(shingles))
                    if len(shingles):
                        low = np.array([(shingles * f).min() for f in factors])
                        ids.append(mix(shingles.sum(keepdims=True) + mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True)))[0])
                        signatures.append(mix(low).astype(np.uint32).view(np.int32))
                    else:
                        ids.append(np.uint64(0))
                        signatures.append([])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi], batch.column("text_hash")[lo:hi], pa.array(sizes, pa.int64()),
                     pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(signatures, pa.list_(pa.int32()))],
                    ["id", "text_hash", "n_shingles", "set_id", "signature"])


def _compare(batches: Iterator[pa.RecordBatch], read: Callable[[pa.Array], Iterable[np.ndarray]],
             alike: Callable[[list[np.ndarray]], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Links within each task; the rows of a task follow each other."""
    task, ids, members = None, [], []
    for batch in batches:
        links = []
        for row_task, set_id, member in zip(batch.column("task").to_pylist(), batch.column("set_id").to_pylist(),
                                            read(batch.column("content"))):
            if row_task != task:
                links += _spanning_links(ids, members, alike)
                task, ids, members = row_task, [], []
            ids.append(set_id)
            members.append(member)
        if links:
            yield _edges(links)
    yield _edges(_spanning_links(ids, members, alike))


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _spanning_links(ids: list[int], members: list[np.ndarray],
                    alike: Callable[[list[np.ndarray]], np.ndarray]) -> list[tuple[int, int]]:
    """Link every member to the first one that it reaches over pairs that are alike."""
    if len(ids) < 2:
        return []
    linked = alike(members)
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        lower = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (lower == label).all():
            return [(ids[i], ids[j]) for i, j in enumerate(label.tolist()) if i != j]
        label = lower


def _signatures(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, COORDINATES)


def _colliding(members: list[np.ndarray], matches: int) -> np.ndarray:
    """Which pairs of signatures agree on at least `matches` coordinates."""
    collisions = np.zeros((len(members), len(members)), np.uint8)
    for values in np.array(members).T:
        collisions += values[:, None] == values[None, :]
    return collisions >= matches


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    with np.errstate(over="ignore"):
        for _, _, texts in text_groups(column):
            yield from _shingles(texts, words)


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of shingle sets have a similarity of at least `percent`."""
    sizes, common = np.array([len(s) for s in sets], np.float64), _common(sets)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _common(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0/1 matrices over the elements that repeat."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [lo, lo + width]))
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - lo)), np.float32)
        table[owner[part], column[part] - lo] = 1
        common += table @ table.T
    return common


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table: three-word shingles, similarity 85 percent or more."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, words=3, percent=85).drop("text_hash")
