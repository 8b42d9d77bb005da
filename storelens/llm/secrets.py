"""Find secrets in texts with Spark expressions only: fixed patterns, and strings that look random.

Two Markov models over characters, one of secrets and one of ordinary strings, are trained from labelled samples.
A long string counts as random if the log-likelihood ratio of the models speaks for a secret.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind of secret, pattern, and the group that must have so many characters. A run of hexadecimal digits or capitals is
# matched whole, so its least length can stand in the pattern.
PATTERNS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
STRING = r"[A-Za-z0-9+/_=-]{20,}"
# Strings to learn from may be shorter. `MARK` stands where a fixed pattern matched.
MARK = "\0"
MARKED_STRING = r"[A-Za-z0-9+/_=\x00-]{10,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
CODES = len(ALPHABET) + 1
SMOOTHING = 0.1
BLOCK = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running_sum(steps: Column) -> Column:
    """Sums of the first 1, 2, ... values of an array, through sums of blocks, so long arrays stay cheap."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    block = lambda i: F.floor(i / BLOCK).cast("int")

    def summed(s: Column) -> Column:
        before = F.aggregate(F.sequence(F.lit(0), block(F.size(s))), F.array(F.lit(0).cast("long")), lambda sums, b:
                             F.array_append(sums, F.element_at(sums, -1) + total(F.slice(s, b * BLOCK + 1, F.lit(BLOCK)))))
        return _let(before, lambda sums: F.transform(s, lambda _, i: F.get(sums, block(i)) + total(
            F.slice(s, block(i) * BLOCK + 1, i % BLOCK + 1))))
    return _let(steps, summed)


def _matches(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose group has `least` characters: (start, kind, end, value), null if none.

    Texts between the matches and the matches themselves alternate, so their lengths add up to the positions.
    """
    parts = F.struct(F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"))

    def placed(p: Column) -> Column:
        steps = F.zip_with(F.slice(p["gaps"], F.lit(1), F.size(p["hits"])), p["hits"],
                           lambda gap, hit: (gap + F.length(hit)).cast("long"))
        return _let(_running_sum(steps), lambda ends: F.transform(ends, lambda end, i: F.struct(
            (end - F.length(F.get(p["hits"], i))).alias("start"), F.lit(order).alias("kind"), end.alias("end"),
            F.get(p["values"], i).alias("value"))))
    return F.when(F.rlike(text, F.lit(pattern)),
                  F.filter(_let(parts, placed), lambda s: F.length(s["value"]) >= least))


def _pairs(value: Column) -> Column:
    """Numbers of the character pairs of a string: a * CODES + b for characters a and b, 0 standing for others."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return _let(codes, lambda c: F.zip_with(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))),
                                            F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda a, b: a * CODES + b))


def fit_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, secret over ordinary, from samples (`value`, `is_secret`).

    A character's chance after another is mixed with its chance in both kinds of samples, which weighs `SMOOTHING`. All
    chances are shares of counts, so more samples of the same sort leave the ratios as they are. A pair that no sample has
    speaks for neither side: its ratio is 0. What reaches the driver are counts of pairs, whose number is fixed.
    """
    counts = {True: [0] * CODES ** 2, False: [0] * CODES ** 2}
    pairs = samples.select("is_secret", F.explode(_pairs(F.col("value"))).alias("pair"))
    for row in pairs.groupBy("is_secret", "pair").count().collect():
        counts[row["is_secret"]][row["pair"]] = row["count"]
    shares = [[sum(count[b::CODES]) / max(sum(count), 1) for b in range(CODES)] for count in counts.values()]
    overall = [sum(both) / 2 for both in zip(*shares)]
    after = {kind: [sum(count[a:a + CODES]) for a in range(0, CODES ** 2, CODES)] for kind, count in counts.items()}

    def log_chance(kind: bool, pair: int) -> float:
        first, second = divmod(pair, CODES)
        if not after[kind][first]:
            return math.log(overall[second])
        return math.log((1 - SMOOTHING) * counts[kind][pair] / after[kind][first] + SMOOTHING * overall[second])
    return [log_chance(True, pair) - log_chance(False, pair) if counts[True][pair] or counts[False][pair] else 0.0
            for pair in range(CODES ** 2)]


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for `fit_markov`, from every text.

    Secrets are what the fixed patterns find, in both cases, and a random string made from the text's hash. Ordinary are
    all long strings that no fixed pattern touches.
    """
    found = F.concat(*(F.coalesce(F.transform(_matches(F.col(text_col), *rule), lambda s: s["value"]), F.array())
                       for rule in _rules()))
    marked = F.col(text_col)
    for pattern, _, _ in PATTERNS.values():
        marked = F.regexp_replace(marked, pattern, MARK)
    strings = F.coalesce(F.regexp_extract_all(marked, F.lit(MARKED_STRING), F.lit(0)), F.array())
    ordinary = F.filter(strings, lambda v: ~F.contains(v, F.lit(MARK)))
    random = F.base64(F.unhex(F.sha2(F.xxhash64(text_col).cast("string"), 256)))
    secrets = F.concat(found, F.transform(found, lambda v: F.upper(v)), F.array(random))
    labelled = lambda values, is_secret: F.transform(
        values, lambda v: F.struct(v.alias("value"), F.lit(is_secret).alias("is_secret")))
    return docs.select(F.inline(F.concat(labelled(secrets, True), labelled(ordinary, False))))


def _rules() -> list[tuple[int, str, int, int]]:
    return [(order, *rule) for order, rule in enumerate(PATTERNS.values())]


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = 15.0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets in every text: the id and `secrets`, an array of (start, kind, end, value) by start, then kind.

    Kinds are numbered in the order of `PATTERNS`; the last one is a random string that no pattern covers, with a
    log-likelihood ratio above `threshold`. Positions count characters from 0, the end excluded. Null and empty texts
    have no secrets.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    text = F.col(text_col)
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    found = docs.select(F.col(id_col).alias("id"),
                        F.concat(*(F.coalesce(_matches(text, *rule), empty) for rule in _rules())).alias("found"),
                        F.coalesce(_matches(text, len(PATTERNS), STRING, 0, 0), empty).alias("strings"))
    ratio = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
    is_new = lambda s: ~F.exists("found", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
    added = F.filter("strings", lambda s: is_new(s) & (ratio(s["value"]) > threshold))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("found", added)).alias("secrets"))


def _listed(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the `documents` table: counts by pattern, a hash of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, fit_markov(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *(count(kind).alias(f"n_{name}") for kind, name in enumerate(PATTERNS)),
                        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
