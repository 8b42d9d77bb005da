"""Routing rules of the broker-message router on small hand-made messages (all made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.sources import messages as msg
from storelens.sources.schemas import MESSAGES

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SALE = ('"transaction_id": "TX1", "customer_id": "C1", "product_id": "P1", "store_id": "S1", "quantity": 2, '
        '"unit_price": 10.5, "discount": 1, "tax": 3.42, "payment_method": "CARD", "salesperson": null, '
        '"total_amount": 23.42')
CASES = [
    # (body, outcome, event_type, error)
    (b'{"event_id": "e1", "event_type": "sales", "event_timestamp": "2025-01-02 10:00:00", ' + SALE.encode() + b'}',
     "SALES", "SALES", None),
    (b'{"event_id": "e2", "event_type": "SALES", "event_timestamp": "2025-01-02T10:00:00+05:30", '
     + SALE.replace('"quantity": 2', '"quantity": "2"').encode() + b'}', "SALES", "SALES", None),
    (b'{"event_id": "e3", "event_type": "SALES", "event_timestamp": "2025-01-02 10:00:00", '
     + SALE.encode() + b'} trailing', "FAILED", "UNKNOWN", msg.INVALID_JSON),
    (b'[1, 2, 3]', "FAILED", "UNKNOWN", msg.INVALID_JSON),
    (b'{"event_id": "e4", "event_type": "SALES"', "FAILED", "UNKNOWN", msg.INVALID_JSON),
    (b'\xff\xfe{"event_id": "e5"}', "FAILED", "UNKNOWN", msg.INVALID_UTF8),
    (b'{"event_id": "", "event_type": "SALES"}', "FAILED", "SALES", "event_id is missing"),
    (b'{"event_id": 0, "event_type": "return"}', "FAILED", "RETURN", "event_id is missing"),
    (b'{"event_id": false, "event_type": "SALES"}', "FAILED", "SALES", "event_id is missing"),
    (b'{"event_id": null, "event_type": "SALES"}', "FAILED", "SALES", "event_id is missing"),
    (b'{"event_id": [], "event_type": "SALES"}', "FAILED", "SALES", "event_id is missing"),
    (b'{"event_type": "SALES"}', "FAILED", "SALES", "event_id is missing"),
    (b'{"event_id": "e6", "event_type": ""}', "FAILED", "", "event_type is missing"),
    (b'{"event_id": "e7"}', "FAILED", "", "event_type is missing"),
    (b'{"event_id": "e8", "event_type": null}', "FAILED", "NONE", "Unsupported event_type: NONE"),
    (b'{"event_id": "e9", "event_type": " sales"}', "FAILED", " SALES", "Unsupported event_type:  SALES"),
    (b'{"event_id": "e10", "event_type": "REFUND"}', "FAILED", "REFUND", "Unsupported event_type: REFUND"),
    (b'{"event_id": "e11", "event_type": "SALES", "coupon_code": "X", ' + SALE.encode() + b'}', "FAILED", "SALES",
     "unknown field(s): coupon_code"),
    (b'{"event_id": "e12", "event_type": "SALES", ' + SALE.replace('"quantity": 2', '"quantity": 2.5').encode()
     + b'}', "FAILED", "SALES", "invalid value for quantity"),
    (b'{"event_id": 7, "event_type": "warehouse", "warehouse_event_id": "W1", "quantity": 3, '
     b'"expected_delivery_date": "2025-01-09"}', "WAREHOUSE", "WAREHOUSE", None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, T0, "retail-events", bytearray(body)) for i, (body, *_rest) in enumerate(CASES)]
    return msg.classify_events(spark.createDataFrame(rows, MESSAGES)).cache()


def test_outcomes(classified):
    got = {r.message_id: (r.outcome, r.event_type, r.error_message)
           for r in classified.select("message_id", "outcome", "event_type", "error_message").collect()}
    for i, (_, outcome, event_type, error) in enumerate(CASES):
        assert got[i][0] == outcome, (i, got[i])
        assert got[i][1] == event_type, (i, got[i])
        if error is not None:
            assert got[i][2] == error, (i, got[i])
        else:
            assert got[i][2] is None, (i, got[i])


def test_typed_sale(classified):
    rows = msg.routed_events(classified, "SALES").orderBy("event_id").collect()
    assert [r.event_id for r in rows] == ["e1", "e2"]
    first = rows[0]
    assert first.quantity == 2 and str(first.unit_price) == "10.50" and str(first.tax) == "3.42"
    assert first.event_timestamp.astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 2, 10, tzinfo=dt.timezone.utc)
    assert rows[1].event_timestamp.astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 2, 4, 30,
                                                                                 tzinfo=dt.timezone.utc)
    assert rows[1].quantity == 2


def test_metrics_law(classified):
    m = msg.router_metrics(classified).first()
    routed = classified.filter(F.col("outcome") != "FAILED").count()
    unsupported = classified.filter(F.col("error_message").startswith("Unsupported")).count()
    assert m.events_received == len(CASES) == routed + m.events_failed
    assert m.events_parsed == routed + unsupported


def test_dead_letters_keep_payload(classified):
    letters = msg.dead_letters(classified).collect()
    assert len(letters) == sum(1 for c in CASES if c[1] == "FAILED")
    assert all(r.job_name == "enterprise-retail-event-router" for r in letters)
    assert any("�" in r.raw_payload for r in letters)


def test_restricted_classification_routes_the_same_rows(spark, data_dir):
    import os

    from storelens.sources.bronze import read_bronze
    messages = read_bronze(spark, os.path.join(data_dir, "sf0.01"), "retail_messages")
    full = msg.routed_events(msg.classify_events(messages), "WAREHOUSE").drop("ingestion_timestamp")
    narrow = msg.routed_events(msg.classify_events(messages, kinds=["WAREHOUSE"]), "WAREHOUSE").drop(
        "ingestion_timestamp")
    assert full.count() > 0
    assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0
