"""Line-first cleaning: judge every line of a text, drop those that fail, then reject texts that lost too much.

A line fails if
- punctuation: it is short and doesn't end like a sentence, many of its words end in symbols, `!` or `?`, or many
  repeat the word before them in the line;
- navigation: separators such as `|` stand between its words, as in menus and breadcrumbs;
- boilerplate: it holds a phrase of licences, cookie notices and page furniture.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.words import Texts, map_texts, mix, text_groups

# Phrases of lines that say nothing about a page's subject, in lower case.
BOILERPLATE = ["all rights reserved", "licensed under", "privacy policy", "terms of use", "terms of service", "use cookies",
               "enable javascript", "lorem ipsum", "skip to content", "subscribe to our newsletter"]
SYMBOLS = b"#*$%&|<>"
NOISY_ENDS = SYMBOLS + b"!?~^=_"
SEPARATORS = b"|<>/*-"
SENTENCE_ENDS = b".!?:;\"')]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are of the words of a line or text."""

    short_line: int = 8
    noisy_words: float = 0.4
    stuttered_words: float = 0.4
    separators: float = 0.2
    lost_words: float = 0.5
    min_words: int = 20
    repeated_percent: int = 30
    window: int = 8


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Clean every text: a row per input row with the id, the counts below, `base_failed`, `kept` and `cleaned`.

    - `n_words`, `word_chars`: words, and the characters in them; `n_symbols`: characters of `#*$%&|<>`;
    - `n_dup_lines`: lines with a word that equal an earlier line;
    - `n_repeat_words`: words in runs of `window` words that occur twice or more, the first time included;
    - `n_lost_words`: words of the lines that fail a rule.

    `base_failed` marks texts with fewer than `min_words` words or more than `repeated_percent` percent of repeated
    words. `kept` is false for these and for texts that lose more than the share `lost_words` of their words.
    `cleaned` is the text without its failed lines. Null and empty texts have no words, so they are not kept.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counted = map_texts(source, lambda batches: _clean(batches, rules),
                        f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", cleaned binary")
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeated_percent * F.col("n_words"))
    return counted.select(
        F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("n_lost_words") <= rules.lost_words * F.col("n_words"))).alias("kept"),
        F.col("cleaned").cast("string").alias("cleaned"))


def _clean(batches: Iterator[pa.RecordBatch], rules: LineRules) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for batch in batches:
            for lo, hi, texts in text_groups(batch.column("text")):
                counts, cleaned = _clean_texts(texts, rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[lo:hi], *map(pa.array, counts), pa.array(cleaned, pa.binary())],
                    ["id", *COUNTS, "cleaned"])


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set between each two successive places."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])


def _is_in(values: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[values]


def _clean_texts(texts: Texts, rules: LineRules) -> tuple[list[np.ndarray], list[bytes]]:
    data, offsets = texts.data, texts.offsets
    newlines = np.flatnonzero(data == 10)
    n_lines = np.bincount(np.searchsorted(offsets, newlines, "right") - 1, minlength=len(texts)) + 1
    first_line = np.concatenate([[0], np.cumsum(n_lines)])
    opens, closes = np.zeros((2, first_line[-1]), bool)
    opens[first_line[:-1]] = closes[first_line[1:] - 1] = True
    line_starts, line_ends = np.empty((2, len(opens)), np.int64)
    line_starts[opens], line_starts[~opens] = offsets[:-1], newlines + 1
    line_ends[closes], line_ends[~closes] = offsets[1:], newlines
    bounds = np.append(line_starts, len(data))

    starts, ends, first = texts.words()
    words = np.searchsorted(starts, bounds)
    per_line = np.diff(words)
    hashes = texts.hashes(starts, ends, fold_case=False)
    stutter = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    stutter[words[:-1][per_line > 0]] = False
    fails = _failed_lines(data, starts, ends, words, bounds, rules)
    fails |= _sums(stutter, words) > rules.stuttered_words * np.diff(words)
    lines_words = np.concatenate([[0], np.cumsum(per_line * fails)])
    line_hashes = texts.hashes(line_starts, line_ends, fold_case=False)
    letters = ((data & 0xC0) != 0x80) & ~_is_in(data, b" \t\n\x0b\x0c\r")
    duplicated, repeated, cleaned = [], [], []
    for i in range(len(texts)):
        a, b = first_line[i], first_line[i + 1]
        with_word = line_hashes[a:b][per_line[a:b] > 0]
        duplicated.append(len(with_word) - len(np.unique(with_word)))
        repeated.append(_repeated_words(hashes[first[i]:first[i + 1]], rules.window))
        if fails[a:b].any():
            cleaned.append(b"\n".join(data[s:e].tobytes() for s, e in zip(line_starts[a:b][~fails[a:b]],
                                                                        line_ends[a:b][~fails[a:b]])))
        else:
            cleaned.append(data[offsets[i]:offsets[i + 1]].tobytes())
    return [np.diff(first), _sums(letters, offsets), _sums(_is_in(data, SYMBOLS), offsets), np.array(duplicated, np.int64),
            np.array(repeated, np.int64), np.diff(lines_words[first_line])], cleaned


def _failed_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, bounds: np.ndarray,
                  rules: LineRules) -> np.ndarray:
    """Whether each line fails a rule. Line i has the words from `words[i]` to `words[i + 1]`; lines without any pass."""
    count = np.diff(words)
    last_bytes = data[ends - 1]
    noisy = _sums(_is_in(last_bytes, NOISY_ENDS), words) > rules.noisy_words * count
    separator = (ends - starts == 1) & _is_in(last_bytes, SEPARATORS)
    navigation = _sums(separator, words) > rules.separators * count
    ended = np.ones(len(count), bool)
    ended[count > 0] = _is_in(last_bytes[words[1:][count > 0] - 1], SENTENCE_ENDS)
    boilerplate = np.zeros(len(count), bool)
    lower = data.tobytes().lower()
    for phrase in map(str.encode, BOILERPLATE):
        at = lower.find(phrase)
        while at >= 0:
            line = np.searchsorted(bounds, at, "right") - 1
            boilerplate[line] |= at + len(phrase) <= bounds[line + 1]
            at = lower.find(phrase, at + 1)
    return (count > 0) & (noisy | navigation | boilerplate | ~ended & (count < rules.short_line))


def _repeated_words(hashes: np.ndarray, window: int) -> int:
    """Words covered by windows that occur at least twice."""
    windows = len(hashes) - window + 1
    if windows < 2:
        return 0
    rolled = hashes[:windows].copy()
    for i in range(1, window):
        rolled = mix(rolled) + hashes[i:i + windows]
    order = np.argsort(rolled)
    same = rolled[order][1:] == rolled[order][:-1]
    if not same.any():
        return 0
    change = np.zeros(len(hashes) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[twice] += 1
    change[twice + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts of line-first cleaning for the `documents` table."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("cleaned")
