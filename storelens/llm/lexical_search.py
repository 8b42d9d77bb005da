"""Ranked lexical search for a set of items over all documents, as dense matrix products.

1. One pass over the texts finds the items' terms in every document. What it writes is compact: the term numbers and
   counts of a document, not its text. Document frequencies and lengths are added up from that.
2. Each task takes its documents in tiles. A tile's term impacts form a dense matrix over the terms that occur in it; times
   the items' term weights, tile by tile of the vocabulary, that gives the scores of all items at once.
3. All values are whole numbers, and items are cut into pieces so short that no partial sum reaches 2^53. Products in
   doubles are exact therefore, and equal scores are real ties.
4. A task keeps the best documents of every item, and a window over these ranks them.

Items are taken in blocks of bounded size, each with its own passes, so neither the vocabulary of a task nor what reaches
the driver grows with the number of items or documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.words import Texts, map_texts, text_groups
from storelens.sources.sinks import materialize

# With weights under 45,000 and impacts under 1,000,000, so many terms sum to less than 2^53.
PIECE_TERMS = 100_000
ITEM_BYTES = 8 << 20
TERM_TILE = 1024
DOCUMENT_TILE = 1024

# Terms are runs of ASCII letters, digits and everything beyond ASCII; other bytes become spaces.
_TERM_BYTES = np.full(256, 32, np.uint8)
for _bytes in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _TERM_BYTES[list(_bytes)] = list(_bytes)


@dataclass
class Items:
    """A block of items: ids, sorted term hashes, and pieces of items as counts of their terms.

    Entry j says that piece `piece[j]` holds term `term[j]` `repeats[j]` times; piece p belongs to item `owner[p]`.
    """

    ids: pa.Array
    vocabulary: np.ndarray
    owner: np.ndarray
    piece: np.ndarray
    term: np.ndarray
    repeats: np.ndarray


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the first term of each text (one more entry than texts)."""
    spaced = Texts(_TERM_BYTES[texts.data], texts.offsets)
    starts, ends, first = spaced.words()
    with np.errstate(over="ignore"):
        return spaced.hashes(starts, ends), first


def _read_items(rows: pa.Table) -> Items:
    """Items with at least one term, cut into pieces."""
    hashes, lengths = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in rows.combine_chunks().to_batches():
        for _, _, texts in text_groups(batch.column("text")):
            found, first = _terms(texts)
            hashes.append(found)
            lengths.append(np.diff(first))
    lengths = np.concatenate(lengths)
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pieces = -(-lengths // PIECE_TERMS)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(term)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    piece = np.repeat(np.cumsum(pieces) - pieces, lengths) + place // PIECE_TERMS
    entries, repeats = np.unique(np.stack([piece, term]), axis=1, return_counts=True)
    return Items(rows.column("id").combine_chunks(), vocabulary, owner, *entries, repeats)


def _matches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms, and the numbers and counts of the items' terms, for every text with a term."""
    for batch in batches:
        for lo, hi, texts in text_groups(batch.column("text")):
            hashes, first = _terms(texts)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == hashes)
            document = np.searchsorted(first, known, "right") - 1
            found, counts = np.unique(document * len(vocabulary) + place[known], return_counts=True)
            document, term = np.divmod(found, len(vocabulary))
            bounds = np.searchsorted(document, np.arange(hi - lo + 1))
            length = np.diff(first)
            rows = np.flatnonzero(length)
            packed = lambda values, kind: pa.array(
                [values[bounds[i]:bounds[i + 1]].astype(kind).tobytes() for i in rows], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[lo:hi].take(pa.array(rows)), pa.array(length[rows]), packed(term, np.int32),
                 packed(counts, np.int32)], ["id", "n_terms", "terms", "counts"])


def _document_frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        for terms in batch.column("terms"):
            total[np.frombuffer(terms.as_buffer(), np.int32)] += 1
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["term", "documents"])


def _tile_scores(items: Items, weights: np.ndarray, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray,
                 n_documents: int) -> np.ndarray:
    """Scores (item, document) of a tile, from its impacts as (term, document, value) entries sorted by term."""
    met, row = np.unique(terms, return_inverse=True)
    place = np.minimum(np.searchsorted(met, items.term), max(len(met) - 1, 0))
    held = np.flatnonzero(met[place] == items.term) if len(met) else np.empty(0, np.int64)
    held = held[np.argsort(place[held], kind="stable")]
    column = place[held]
    total = np.zeros((len(items.owner), n_documents))
    for lo in range(0, len(met), TERM_TILE):
        width = min(TERM_TILE, len(met) - lo)
        a, b = np.searchsorted(column, [lo, lo + width])
        weight = np.zeros((len(items.owner), width))
        weight[items.piece[held[a:b]], column[a:b] - lo] = items.repeats[held[a:b]] * weights[items.term[held[a:b]]]
        a, b = np.searchsorted(row, [lo, lo + width])
        impact = np.zeros((width, n_documents))
        impact[row[a:b] - lo, documents[a:b]] = impacts[a:b]
        total += weight @ impact
    if len(items.owner) == len(items.ids):  # one piece each
        return total.astype(np.int64)
    scores = np.zeros((len(items.ids), n_documents), np.int64)
    np.add.at(scores, items.owner, total.astype(np.int64))
    return scores


def _best(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, n_documents: int, n_terms: int,
          k: int) -> Iterator[pa.RecordBatch]:
    """The best `k` documents of a task for each item, with all rules for ties."""
    top = np.empty((3, 0), np.int64)  # item, score, document
    least = np.zeros(len(items.ids), np.int64)
    for batch in batches:
        for at in range(0, len(batch), DOCUMENT_TILE):
            tile = batch.slice(at, DOCUMENT_TILE)
            ids = tile.column("id").to_numpy()
            lengths = tile.column("n_terms").to_numpy()
            join = lambda name: np.frombuffer(b"".join(tile.column(name).to_pylist()), np.int32).astype(np.int64)
            terms, counts = join("terms"), join("counts")
            held = np.array([len(x.as_buffer()) // 4 for x in tile.column("terms")])
            documents = np.repeat(np.arange(len(tile)), held)
            norm = 25 + 75 * lengths * n_documents // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * norm[documents])
            order = np.argsort(terms, kind="stable")
            scores = _tile_scores(items, weights, terms[order], documents[order], impacts[order], len(tile))
            item, document = np.nonzero((scores > 0) & (scores >= least[:, None]))
            top = np.concatenate([top, [item, scores[item, document], ids[document]]], axis=1)
            top = top[:, np.lexsort((top[2], -top[1], top[0]))]
            first = np.searchsorted(top[0], np.arange(len(items.ids) + 1))
            top = top[:, np.arange(top.shape[1]) - first[top[0]] < k]
            first = np.searchsorted(top[0], np.arange(len(items.ids) + 1))
            full = np.flatnonzero(np.diff(first) == k)
            least[full] = top[1, first[full] + k - 1]
    yield pa.RecordBatch.from_arrays([pa.array(top[0]), items.ids.take(pa.array(top[0])), pa.array(top[2]), pa.array(top[1])],
                                     ["item", "item_id", "id", "score"])


def _search_block(texts: DataFrame, items: Items, item_type: str, k: int) -> DataFrame:
    """The best `k` documents for each item of a block, ranked."""
    matches = materialize(map_texts(texts, lambda batches: _matches(batches, items.vocabulary),
                                    "id long, n_terms long, terms binary, counts binary"), "item_terms")
    n_documents, n_terms = matches.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    frequency = np.zeros(len(items.vocabulary))
    for term, documents in (matches.select("terms").mapInArrow(
            lambda batches: _document_frequencies(batches, len(items.vocabulary)), "term long, documents long")
            .groupBy("term").agg(F.sum("documents")).collect()):
        frequency[term] = documents
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequency + 1)))
    found = map_texts(matches.filter("id IS NOT NULL"),
                      lambda batches: _best(batches, items, weights, n_documents, n_terms, k),
                      f"item long, item_id {item_type}, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("item")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rank all documents for each item by the terms they share and return the first `k`.

    A term is a run of letters and digits, without the case of A-Z. With N documents that have a term, L terms in all, n
    in a document, df documents holding a term and tf its occurrences in one, a document's score is the sum over the
    item's terms, repeats included, of floor(1000 ln((2N + 2) / (2df + 1))) * floor(10^9 tf / (1000 tf + 8m)), where m is
    25 + floor(75 n N / L). Frequent terms weigh less, repeats in a document count ever less, and long documents need more.

    Returns the item's id, `rank` from 1, the document's id (a whole number) and `score`, for scores above 0; ties go to the
    smaller id. Null texts have no terms, and items without terms find nothing. Each row of `items` is searched for by
    itself, also where it repeats an id. Documents without an id count in N, L and df but aren't ranked; rows that repeat an
    id are ranked each.
    """
    source = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    item_type = source.schema["id"].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, -(-size // ITEM_BYTES))
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, id long, score long, rank int")
    for block in range(n_blocks):
        rows = source.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block)
        read = _read_items(rows.toArrow())
        if len(read.vocabulary):
            ranked = _search_block(texts, read, item_type, k)
            found = found.unionByName(materialize(ranked, "ranked")) if n_blocks > 1 else ranked
    return found.select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents of the `documents` table that match each item of `benchmark` best."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
