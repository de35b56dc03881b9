"""Ten hand-built order lines that pin the OTIF semantics.

Every line orders 10 units, is promised for 2025-01-10 and ships with
carrier A unless stated otherwise (all rows are made up for the test):

 1  10 shipped, delivered 01-10 23:59:59          -> OTIF
 2  10 shipped, delivered 01-11 00:00:00          -> late, full (1 day)
 3   9 shipped, delivered 01-09                   -> on time, short
 4   9 shipped, delivered 01-13                   -> late, short (2-3 days)
 5  12 shipped, delivered 01-14                   -> late, full (4+ days)
 6  no shipment                                   -> not delivered
 7  10 shipped, never delivered                   -> not delivered
 8  10 shipped, delivered 01-09, no promise       -> late, full (4+ days)
 9  carrier B twice: 4 delivered 01-09, 6 never   -> OTIF, two rows
10  10 shipped, delivered 01-10 and again 01-12   -> OTIF
"""

import datetime as dt

import pytest

from otiflake.operators import kpi, marts, quality
from otiflake.operators.facts import load_facts
from otiflake.sources.schemas import MASTER, STAGING
from otiflake.sources.tables import Inputs

D = dt.date
TS = dt.datetime
RUN = D(2025, 1, 5)
CREATED = TS(2025, 1, 5, 9, 0, 0)


def _shipment(sid, carrier):
    return (sid, carrier, "W1", "Aland", "North", "Origin", "Bland", "South", "Dest", None,
            TS(2025, 1, 8, 8, 0, 0), TS(2025, 1, 8, 9, 0, 0), RUN)


@pytest.fixture(scope="module")
def facts(spark):
    lines = [(1, k, "SKU1", 10, "OPEN", CREATED, RUN) for k in range(1, 11)]
    promises = [(1, k, D(2025, 1, 8), D(2025, 1, 10), CREATED, RUN) for k in range(1, 11) if k != 8]
    ships = [_shipment(100 + k, "A") for k in (1, 2, 3, 4, 5, 7, 8, 10)] + [_shipment(191, "B"), _shipment(192, "B")]
    qty = {1: 10, 2: 10, 3: 9, 4: 9, 5: 12, 7: 10, 8: 10, 10: 10}
    ship_lines = [(100 + k, 1, k, q, RUN) for k, q in qty.items()] + [(191, 1, 9, 4, RUN), (192, 1, 9, 6, RUN)]
    delivered = {101: TS(2025, 1, 10, 23, 59, 59), 102: TS(2025, 1, 11), 103: TS(2025, 1, 9, 12),
                 104: TS(2025, 1, 13, 12), 105: TS(2025, 1, 14, 12), 108: TS(2025, 1, 9, 12),
                 191: TS(2025, 1, 9, 12), 110: TS(2025, 1, 10, 12)}
    events = [(s, "DELIVERED", t, "Dest", "Bland", t, t.date()) for s, t in delivered.items()]
    events.append((110, "DELIVERED", TS(2025, 1, 12, 12), "Dest", "Bland", TS(2025, 1, 12, 12), D(2025, 1, 12)))
    frames = {
        "stg_orders": [(1, "C1", "STANDARD", CREATED, "OPEN", RUN)],
        "stg_order_lines": lines,
        "stg_promises": promises,
        "stg_shipments": ships,
        "stg_shipment_lines": ship_lines,
        "stg_tracking_events": events,
        "customer_master": [("C1", "Customer One", "Retail", "Bland", "South")],
        "product_master": [("SKU1", "Widget", "Parts", "pcs")],
        "carrier_master": [("A", "Carrier A", "Parcel"), ("B", "Carrier B", "Express")],
        "warehouse_master": [("W1", "Warehouse 1", "Aland", "North", "Origin")],
        "service_level_master": [("STANDARD", "Standard Delivery", 3)],
        "destination_cities": [("Dest", "South", "Bland")],
    }
    schemas = {**STAGING, **MASTER}
    inputs = Inputs(**{n: spark.createDataFrame(rows, schemas[n]) for n, rows in frames.items()})
    return load_facts(inputs, 3)


def test_line_flags_and_labels(facts):
    status = marts.line_status(facts)
    flags = {r.line_number: (r.is_on_time, r.is_in_full, r.is_otif) for r in status.collect()}
    assert flags == {1: (1, 1, 1), 2: (0, 1, 0), 3: (1, 0, 0), 4: (0, 0, 0), 5: (0, 1, 0), 6: (0, 0, 0),
                     7: (0, 1, 0), 8: (0, 1, 0), 9: (1, 1, 1), 10: (1, 1, 1)}
    rows = marts.delivery_status_labels(marts.delivery_rows(facts)).collect()
    assert len(rows) == 11
    labels = {}
    for r in rows:
        labels.setdefault(r.line_number, set()).add((r.delivery_status, r.lateness_bucket))
    assert labels == {
        1: {("OTIF", "On Time")}, 2: {("Late - Full", "1 Day Late")},
        3: {("On Time - Short Ship", "On Time")}, 4: {("Late - Short Ship", "2-3 Days Late")},
        5: {("Late - Full", "4+ Days Late")}, 6: {("Not Delivered", "Pending")},
        7: {("Not Delivered", "Pending")}, 8: {("Late - Full", "4+ Days Late")},
        9: {("OTIF", "On Time")}, 10: {("OTIF", "On Time")},
    }


def test_daily_and_mart_counts(facts):
    status = marts.line_status(facts)
    day = kpi.daily_otif(status).collect()
    assert [(r.order_lines, r.otif_lines, r.otif_rate) for r in day] == [(9, 3, 0.3333)]
    mart = marts.daily_metrics(marts.delivery_rows(facts), facts.orders).collect()
    assert [(r.total_order_lines, r.otif_lines, r.otif_rate) for r in mart] == [(10, 4, 0.4)]


def test_carrier_rates_can_exceed_one(facts):
    status = marts.line_status(facts)
    perf = {r.carrier_name: (r.order_lines, r.otif_lines, r.otif_rate)
            for r in kpi.carrier_performance(status, facts.shipment_lines, facts.shipments, facts.carriers).collect()}
    assert perf == {"A": (8, 2, 0.25), "B": (1, 2, 2.0)}
    once = {r.carrier_name: r.otif_rate for r in kpi.carrier_performance(
        status, facts.shipment_lines, facts.shipments, facts.carriers, distinct_lines=True).collect()}
    assert once == {"A": 0.25, "B": 1.0}


def test_risk_summary(facts):
    status = marts.line_status(facts)
    risk = {r.risk_type: r.affected_rows for r in quality.dq_kpi_risk_summary(
        quality.dq_missing_or_invalid_promise(facts.order_lines, facts.promises), status,
        quality.dq_invalid_ordered_qty(facts.order_lines)).collect()}
    assert risk == {"MISSING_PROMISE": 1, "MISSING_DELIVERY_EVENT": 2, "INVALID_ORDER_QTY": 0}
