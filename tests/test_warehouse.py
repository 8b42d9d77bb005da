"""Warehouse shipments and the supply chain KPIs on small rows."""

import datetime as dt

import pytest

from storelens.operators.gold import supply_chain_kpi
from storelens.operators.silver import warehouse_movement_summary
from storelens.sources.schemas import BRONZE


def _rows(spark, table, *rows):
    schema = BRONZE[table]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


@pytest.fixture(scope="module")
def movements(spark):
    shipment = {"event_id": "e1", "event_timestamp": dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc), "warehouse_event_id": "w1",
                "warehouse_id": "W", "destination_store_id": "s", "product_id": "p", "quantity": 4, "warehouse_event_type": "SHIPPED",
                "shipment_status": "DELAYED", "expected_delivery_date": dt.date(2026, 3, 5)}
    events = _rows(spark, "warehouse_events_raw", shipment, shipment | {"event_id": "e2"},
                   shipment | {"event_id": "e3", "warehouse_event_id": "w2", "expected_delivery_date": dt.date(2026, 2, 27)},
                   shipment | {"event_id": "e4", "shipment_status": "DELIVERED", "expected_delivery_date": None},
                   shipment | {"event_id": "e5", "shipment_status": None, "destination_store_id": "unknown", "product_id": None},
                   shipment | {"event_id": "e6", "quantity": 0}, shipment | {"event_id": "e7", "quantity": None},
                   shipment | {"event_id": "e8", "warehouse_event_id": None})
    return warehouse_movement_summary(
        events, _rows(spark, "products_raw", {"product_id": "p", "product_name": "Pen", "category": "Office", "brand": "B"}),
        _rows(spark, "stores_raw", {"store_id": "s", "store_name": "Shop", "region": "North"}))


def test_movements(movements):
    found = {r.event_id: r for r in movements.collect()}
    assert found.keys() == {"e1", "e2", "e3", "e4", "e5"}
    first, last = found["e1"], found["e5"]
    assert (first.movement_date, first.destination_store_name, first.destination_region, first.product_name, first.brand) == (
        dt.date(2026, 3, 1), "Shop", "North", "Pen", "B")
    assert [found[e].expected_lead_time_days for e in ("e1", "e3", "e4")] == [4, -2, None]
    assert [found[e].is_delayed for e in ("e1", "e4", "e5")] == [True, False, False]
    assert (last.destination_store_name, last.destination_region, last.product_name) == (None, None, None)


def test_supply_chain_kpis(movements):
    found = {r.shipment_status: r for r in supply_chain_kpi(movements).collect()}
    delayed, delivered, unknown = found["DELAYED"], found["DELIVERED"], found[None]
    # Two events of one shipment count once, but their quantities and delays count twice.
    assert (delayed.shipment_count, delayed.total_quantity, delayed.delayed_shipment_count, delayed.delay_rate) == (2, 12, 3, 1.5)
    assert delayed.average_expected_lead_time_days == pytest.approx(2)
    assert (delivered.delivery_completion_rate, delivered.delay_rate, delivered.average_expected_lead_time_days) == (1, 0, None)
    assert (unknown.destination_store_id, unknown.delay_rate) == ("unknown", 0)
