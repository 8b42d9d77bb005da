"""Column expressions shared by the silver, gold and feature layers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def _any_null(cols: Iterable[Column]) -> Column:
    cond = None
    for c in cols:
        test = c.isNull()
        cond = test if cond is None else (cond | test)
    return cond


def strict_least(*cols: str | Column) -> Column:
    """LEAST that is NULL when any argument is NULL (Spark's own skips NULLs)."""
    cs = [col(c) for c in cols]
    return F.when(_any_null(cs), F.lit(None)).otherwise(F.least(*cs))


def strict_greatest(*cols: str | Column) -> Column:
    """GREATEST that is NULL when any argument is NULL."""
    cs = [col(c) for c in cols]
    return F.when(_any_null(cs), F.lit(None)).otherwise(F.greatest(*cs))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant; the session time zone is pinned to UTC."""
    return F.to_date(col(ts))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from `earlier` to `later`, as BIGINT."""
    return F.datediff(col(later), col(earlier)).cast("long")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum with two places."""
    return F.sum(col(c)).cast(MONEY_SUM)


def count_distinct(c: str | Column) -> Column:
    """Distinct non-null values."""
    return F.countDistinct(col(c))


def is_true(cond: Column) -> Column:
    """A predicate where NULL reads as false."""
    return F.coalesce(cond, F.lit(False))
