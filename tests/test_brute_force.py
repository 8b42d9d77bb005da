"""Queries without SQL checked against brute-force Python over the same rows."""

import datetime as dt
import json
import os
from decimal import Decimal, InvalidOperation

import pytest

from pyspark.sql.types import DateType, DecimalType, LongType, StringType, TimestampType

from storelens.plans import models, reports
from storelens.sources import messages as msg
from storelens.sources.bronze import read_bronze
from storelens.sources.schemas import BASIC_SALES, EVENT_BODIES, SALES

KINDS = list(EVENT_BODIES)


def _typed(value, dtype):
    """(ok, value) reading a parsed JSON value as a column type; None is always fine."""
    if value is None:
        return True, None
    if isinstance(dtype, StringType):
        if isinstance(value, (dict, list)):
            return False, None
        return True, value if isinstance(value, str) else json.dumps(value)
    if isinstance(dtype, LongType):
        if isinstance(value, bool):
            return False, None
        if isinstance(value, int):
            return True, value
        if isinstance(value, float):
            return (True, int(value)) if value.is_integer() else (False, None)
        if isinstance(value, str):
            if value.strip() != value:
                return False, None
            try:
                return True, int(value)
            except ValueError:
                return False, None
        return False, None
    if isinstance(dtype, DecimalType):
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            return False, None
        try:
            d = Decimal(str(value))
        except InvalidOperation:
            return False, None
        return (True, d) if d == d.quantize(Decimal("0.01")) else (False, None)
    if isinstance(dtype, TimestampType):
        if not isinstance(value, str):
            return False, None
        try:
            t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        except ValueError:
            return False, None
        return True, t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    if isinstance(dtype, DateType):
        if not isinstance(value, str):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    raise TypeError(dtype)


def _parse(data: bytes):
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "json", None
    if not isinstance(obj, dict):
        return "json", None
    return None, obj


def _route(data: bytes):
    err, obj = _parse(data)
    if err:
        return "FAILED", "UNKNOWN"
    raw = obj.get("event_type", "")
    t = "NONE" if raw is None else str(raw).upper()
    if not obj.get("event_id"):
        return "FAILED", t
    if t == "":
        return "FAILED", ""
    if t not in KINDS:
        return "FAILED", t
    fields = dict([("event_id", StringType()), ("event_type", StringType()), ("event_timestamp", TimestampType()),
                   ("ingestion_timestamp", TimestampType())] + EVENT_BODIES[t])
    if set(obj) - set(fields):
        return "FAILED", t
    if not all(_typed(obj.get(n), dtype)[0] for n, dtype in fields.items()):
        return "FAILED", t
    return t, t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(spark, data_dir, request):
    return read_bronze(spark, os.path.join(data_dir, request.param), "retail_messages")


def test_router_outcomes_match_python(spark, messages):
    rows = messages.filter("topic = 'retail-events'").select("message_id", "data").collect()
    expected = sorted((r.message_id, *_route(bytes(r.data))) for r in rows)
    got = sorted((r.message_id, r.outcome, r.event_type)
                 for r in msg.classify_events(messages).select("message_id", "outcome", "event_type").collect())
    assert got == expected


@pytest.mark.parametrize("topic,schema,require", [("pos-sales", SALES, ["transaction_id"]),
                                                  ("basic-sales", BASIC_SALES, [])])
def test_sales_ingestion_matches_python(spark, messages, topic, schema, require):
    fields = [(f.name, f.dataType) for f in schema]
    expected = []
    for r in messages.filter(f"topic = '{topic}'").select("message_id", "data").collect():
        err, obj = _parse(bytes(r.data))
        if err or set(obj) - {n for n, _ in fields}:
            continue
        if any(not isinstance(obj.get(n), str) for n in require):
            continue
        typed = [_typed(obj.get(n), d) for n, d in fields]
        if all(ok for ok, _ in typed):
            expected.append((r.message_id, *[v for _, v in typed]))
    accepted, _ = msg.accepted_sales(messages, topic, fields, require)
    got = []
    for r in accepted.collect():
        vals = []
        for (n, d), v in zip(fields, r[1:]):
            if isinstance(d, TimestampType) and v is not None:
                v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v
            vals.append(v)
        got.append((r.message_id, *vals))
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_recency_deciles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    prof = reports.recency_profile(spark, root).first()
    values = sorted(r.recency_days for r in reports.customer_360(spark, root).collect() if r.recency_days is not None)
    n = len(values)
    assert prof.min_recency == values[0] and prof.max_recency == values[-1]
    assert prof.distinct_recency_values == len(set(values))
    assert prof.recency_deciles[0] == values[0] and prof.recency_deciles[-1] == values[-1]
    assert prof.recency_deciles == sorted(prof.recency_deciles)
    for i, v in enumerate(prof.recency_deciles[1:-1], start=1):
        ranks = [k for k, x in enumerate(values) if x == v]
        target = i / 10 * (n - 1)
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_holdout_metrics_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = models.train_churn_model(spark, root)
    hold = [(r.churn_label, r.churn_probability) for r in scored.filter("is_holdout").collect()]
    pos = [p for y, p in hold if y == 1]
    neg = [p for y, p in hold if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    tp = sum(1 for y, p in hold if y == 1 and p >= 0.5)
    fp = sum(1 for y, p in hold if y == 0 and p >= 0.5)
    metrics = models.churn.evaluate_churn_model(scored).first()
    assert abs(metrics.roc_auc - auc) < 1e-9
    assert abs(metrics.precision - tp / (tp + fp)) < 1e-12
    assert metrics.accuracy == pytest.approx(
        sum(1 for y, p in hold if (p >= 0.5) == (y == 1)) / len(hold))
    share = scored.filter("is_holdout").count() / scored.count()
    assert 0.12 <= share <= 0.28


def test_dead_letter_payloads_match_python(spark, messages):
    rows = messages.filter("topic = 'retail-events'").select("data").collect()
    expected = sorted(bytes(r.data).decode("utf-8", errors="replace") for r in rows
                      if _route(bytes(r.data))[0] == "FAILED")
    got = sorted(r.raw_payload for r in msg.dead_letters(msg.classify_events(messages)).collect())
    assert got == expected
