"""Keep one row per key: the greatest by an ordering.

Implemented as the maximum of one struct, order columns first, rather than a `row_number` window: the aggregate runs a
partial step before the shuffle, so a key that holds a large share of the rows is reduced on every map task instead of being
sorted whole inside one task. NULL keys group together, and a NULL in the ordering sorts lowest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct `keys`, the one greatest in the columns `order`, then in all others that it keeps.

    The result keeps the `payload` columns (default: all columns) in their input order.
    """
    payload = list(payload) if payload is not None else list(df.columns)
    picked = df.groupBy(*keys).agg(latest_row(keys, order, payload).alias("_latest"))
    return picked.select(*keys, "_latest.*").select(*payload)


def ordered_row(keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> Column:
    """The non-key columns of a row as a struct that compares by `order` first."""
    return F.struct(*order, *[c for c in payload if c not in keys and c not in order])


def latest_row(keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> Column:
    """The aggregate behind `latest_per_key`: the greatest row of a group as a struct."""
    return F.max(ordered_row(keys, order, payload))


def aggregate_with_latest(df: DataFrame, keys: Sequence[str], measures: Sequence[Column], latest: Column) -> DataFrame:
    """`measures` and the named aggregate `latest` per group of `keys`; NULL is a key like any other.

    Spark sorts the whole input of an aggregate that keeps text, and several distinct counts copy every row for each of them. So
    `latest` is found on its own: only the plain rows are sorted, and their copies are hashed.
    """
    found = df.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(latest)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return df.groupBy(*keys).agg(*measures).join(found, same).drop(*[f"_of_{k}" for k in keys])
