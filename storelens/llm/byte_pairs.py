"""Byte-pair encoding and decoding as streaming transducers.

Text is cut into pieces (words with their leading space, numbers, punctuation, white space), which are encoded one by
one. A long piece is read through a window: a merge list has a *sufficient lookahead*, a number of bytes after which
nothing further to the right can change a token, so tokens are emitted once that many bytes follow them and memory
doesn't grow with the piece. Decoding feeds token bytes to an incremental UTF-8 state machine.

Ids equal those of the `tokenizers` library for the same file, special tokens in a text included.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.words import map_texts

# The split pattern of byte-level BPE files.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pieces for texts of ASCII characters only, which Python's own matcher finds in half the time.
ASCII_PIECES = r""" ?[A-Za-z]++| ?[0-9]++|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-z0-9]++|\s+(?!\S)|\s+"""
STEP = 512
WINDOW = 1 << 16
CACHE = 400_000
OUT_TOKENS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The vocabulary and merge list of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        merges = [(vocabulary[to_bytes(a)], vocabulary[to_bytes(b)]) for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [vocabulary[bytes([b])] for b in range(256)]
        self.rank_of = {pair: rank for rank, pair in enumerate(merges)}
        self.made = [vocabulary[self.bytes_of[a] + self.bytes_of[b]] for a, b in merges]
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """The bytes to the right of a token that can decide on it.

        Merge (a, b) fails where b, or a token that ends b, is taken by an earlier merge with what follows. That merge
        can fail in the same way, and so on; ranks fall along such a chain, so its longest length follows by dynamic
        programming over the merges in their order.
        """
        made_by = {}
        takers: dict[int, tuple[list[int], list[int]]] = {}  # by left token: ranks, furthest reach up to that rank
        furthest = 0
        for (a, b), rank in self.rank_of.items():
            reach, last, before = 0, b, rank
            while True:
                ranks, reaches = takers.get(last, ([], []))
                if n := bisect_left(ranks, before):
                    reach = max(reach, reaches[n - 1])
                if last not in made_by:
                    break
                before, last = made_by[last]
            reach += len(self.bytes_of[b])
            ranks, reaches = takers.setdefault(a, ([], []))
            ranks.append(rank)
            reaches.append(max(reach, reaches[-1] if reaches else 0))
            made_by.setdefault(self.made[rank], (rank, b))
            furthest = max(furthest, reach)
        return furthest

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of a piece: the earliest merge that applies, at its first place, until none applies."""
        ids, rank_of, never = [self.single[b] for b in piece], self.rank_of.get, len(self.made)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), never)
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), never)
        return ids

    def stream(self, chunks: Iterator[bytes]) -> Iterator[int]:
        """Token ids of a piece that arrives in chunks. At most a chunk and the lookahead are held at a time."""
        held = b""
        for chunk in chunks:
            held += chunk
            at = 0
            for token in self.merge(held):
                if at + len(self.bytes_of[token]) + self.lookahead > len(held):
                    break
                at += len(self.bytes_of[token])
                yield token
            held = held[at:]
        yield from self.merge(held)


class TokenBytes(dict):
    """Bytes by token id; ids outside the vocabulary have none."""

    def __missing__(self, token: int) -> bytes:
        return b""


class KnownPieces(dict):
    """Token ids by piece, worked out when first asked for. Forgets all when full."""

    def __init__(self, pairs: BytePairs, step: int = STEP):
        super().__init__()
        self.pairs, self.step = pairs, step

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(piece) > self.step:
            chunks = (piece[i:i + self.step].encode() for i in range(0, len(piece), self.step))
            return tuple(self.pairs.stream(chunks))
        if len(self) >= CACHE:
            self.clear()
        ids = self[piece] = tuple(self.pairs.merge(piece.encode()))
        return ids


class Encoder:
    """Encodes texts, a window of characters at a time."""

    def __init__(self, pairs: BytePairs, step: int = STEP, window: int = WINDOW):
        self.pairs, self.window = pairs, window
        self.pieces, self.ascii_pieces = regex.compile(PIECES), re.compile(ASCII_PIECES, re.ASCII)
        self.special = regex.compile("|".join(map(regex.escape, pairs.special)) or r"(?!)")
        self.known = KnownPieces(pairs, step)

    def ids(self, text: str) -> list[int]:
        """Token ids of a text."""
        found: list[int] = []
        at = 0
        for special in self.special.finditer(text):
            self._plain(text, at, special.start(), found)
            found.append(self.pairs.special[special.group()])
            at = special.end()
        self._plain(text, at, len(text), found)
        return found

    def _plain(self, text: str, at: int, end: int, found: list[int]) -> None:
        """Add the ids of `text[at:end]`.

        A window's last piece may go on behind it, or be a contraction cut in two, so the next one starts two pieces back.
        """
        pattern = self.ascii_pieces if text.isascii() else self.pieces
        while at < end:
            pieces = pattern.findall(text, at, min(end, at + self.window))
            if at + self.window < end:
                pieces = pieces[:-2] or [pattern.match(text, at, end).group()]
            found.extend(chain.from_iterable(map(self.known.__getitem__, pieces)))
            at += sum(map(len, pieces))


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """`docs` with `tokens`, the token ids of each text under the byte-level BPE file `tokenizer`.

    Null and empty texts have no tokens. Other columns pass through; one named `tokens` is replaced. The file is read
    once and sent to the executors; its size is that of a vocabulary.
    """
    pairs = BytePairs(tokenizer)
    plain = docs.drop("tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pairs)
        for batch in batches:
            column, first, found, lengths = batch.column(text_col), 0, [], []
            for row in range(len(batch)):
                before = len(found)
                found += encoder.ids(column[row].as_py() or "")
                lengths.append(len(found) - before)
                if len(found) >= OUT_TOKENS or row == len(batch) - 1:
                    offsets = pa.array([0, *lengths], pa.int32()).to_numpy().cumsum(dtype="int32")
                    tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found, pa.int32()))
                    part = batch.slice(first, row + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, "tokens"])
                    first, found, lengths = row + 1, [], []

    schema = plain.withColumn("tokens", F.lit(None).cast("array<int>")).schema
    return map_texts(plain, encode, schema)


def decode_tokens(encoded: DataFrame, tokenizer: str, tokens_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """`encoded` with `text_col`, the text of its token ids; a column of that name is replaced.

    Ids outside the vocabulary are passed over, bytes that are no UTF-8 become U+FFFD, and null is the empty text.
    """
    bytes_of = TokenBytes(BytePairs(tokenizer).bytes_of)
    others = [c for c in encoded.columns if c != text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.column(tokens_col):
                state = codecs.getincrementaldecoder("utf-8")("replace")
                ids = row.values.to_numpy() if row.is_valid else []
                parts = [state.decode(b"".join(map(bytes_of.__getitem__, ids[at:at + STEP].tolist())))
                         for at in range(0, len(ids), STEP)]
                texts.append("".join([*parts, state.decode(b"", final=True)]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())],
                                             [*others, text_col])

    schema = encoded.select(*others).withColumn(text_col, F.lit(None).cast("string")).schema
    return map_texts(encoded.select(*others), decode, schema)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and hashes of the ids and of the text decoded from them, for the `documents` table."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), tokenizer)
    digest = F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256)
    counted = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "tokens")
    return decode_tokens(counted, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
