"""Histories, restatements, quarantine and explanatory reports on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from otiflake.operators import codes, generate, history, kpi, marts, otif_reports, quarantine, restatements
from otiflake.operators.facts import load_facts
from otiflake.sources.schemas import MASTER, STAGING
from otiflake.sources.tables import Inputs


def day(d):
    return dt.date(2025, 1, d)


def at(d, hour=9):
    return dt.datetime(2025, 1, d, hour)


def shipment(i, d, carrier="A"):
    return (i, carrier, "W1", "Aland", "North", "Origin", "Bland", "South", "Dest", None, at(d), at(d), day(d))


def inputs(spark, **rows):
    """Inputs with the given staged rows and small masters; tables not given are empty."""
    masters = {
        "customer_master": [("C1", "Customer One", "Retail", None, None)], "product_master": [("SKU1", "Widget", "Parts", "pcs")],
        "carrier_master": [("A", "Carrier A", None), ("B", "Carrier B", None)], "warehouse_master": [("W1", "Warehouse 1", "Aland", None, "Origin")],
        "service_level_master": [("STANDARD", "Standard", 3)], "destination_cities": [("Dest", "South", "Bland")],
    }
    return Inputs(**{n: spark.createDataFrame({**masters, **rows}.get(n, []), s) for n, s in {**STAGING, **MASTER}.items()})


def test_order_versions_begin_with_changes_only(spark):
    state = lambda status, d, level="STANDARD": (1, "C1", level, at(1), status, day(d))
    i = inputs(spark, stg_orders=[state("NEW", 1), state("NEW", 2), state("SHIPPED", 3), state("SHIPPED", 3), state("NEW", 5), state("LOST", 6, "other")])
    got = history.order_history(i.stg_orders, i.service_level_master)
    assert [(r.version, r.order_status, r.valid_from, r.valid_to) for r in got.orderBy("version").collect()] == [
        (1, "NEW", day(1), day(3)), (2, "SHIPPED", day(3), day(5)), (3, "NEW", day(5), None)]
    assert [r.order_status for r in history.orders_as_of(got, "2025-01-04").collect()] == ["SHIPPED"]


@pytest.mark.parametrize("until", ["2025-09-20", "2025-10-31"])
def test_history_gives_back_the_orders_of_a_past_day(spark, small_dir, until):
    i = Inputs.read(spark, small_dir)
    past = load_facts(i.with_staging(stg_orders=i.stg_orders.where(F.col("run_date") <= F.lit(until)))).orders.drop("created_date")
    found = history.orders_as_of(history.order_history(i.stg_orders, i.service_level_master), until)
    assert past.exceptAll(found).isEmpty() and found.exceptAll(past).isEmpty() and not past.isEmpty()


def staged_lines(spark):
    """Line 1 is delivered on time on the 5th, then re-promised to the 4th; line 2 is never delivered."""
    return inputs(
        spark,
        stg_order_lines=[(1, n, "SKU1", 10, "OPEN", at(1), day(1)) for n in (1, 2)],
        stg_promises=[(1, 1, day(3), day(6), at(1), day(1)), (1, 2, day(3), day(6), at(1), day(1)), (1, 1, day(3), day(4), at(7), day(7))],
        stg_shipments=[shipment(7, 3)],
        stg_shipment_lines=[(7, 1, 1, 4, day(3)), (7, 1, 1, 10, day(4)), (7, 1, 2, 10, day(3))],
        stg_tracking_events=[(7, "DELIVERED", at(5), None, None, at(5), day(5)), (7, "DELIVERED", at(5), None, None, at(5), day(6))],
    )


def test_restatements_follow_deliveries_and_new_promises(spark):
    i = staged_lines(spark)
    i = i.with_staging(stg_shipment_lines=i.stg_shipment_lines.where("line_number = 1"))
    tables = (i.stg_order_lines, i.stg_promises, i.stg_shipment_lines, i.stg_tracking_events)
    got = restatements.otif_restatements(*tables)
    expected = [(day(1), day(6), 2, 0, 2, 0), (day(5), day(6), 2, 1, 0, 1), (day(7), day(4), 1, 0, 1, 0), (day(7), day(6), 1, 0, -1, -1)]
    assert sorted(map(tuple, got.collect())) == expected
    stored = spark.createDataFrame([(day(6), 2, 0)], "promised_delivery_date date, order_lines long, otif_lines long")
    assert sorted(map(tuple, restatements.otif_restatements(*tables, since="2025-01-02", stored=stored).collect())) == expected[1:]


def test_restatements_add_up_to_the_daily_report(spark, small_dir):
    i = Inputs.read(spark, small_dir)
    changed = restatements.otif_restatements(i.stg_order_lines, i.stg_promises, i.stg_shipment_lines, i.stg_tracking_events)
    total = changed.groupBy("promised_delivery_date").agg(F.sum("order_lines_change").alias("order_lines"), F.sum("otif_lines_change").alias("otif_lines"))
    daily = kpi.daily_otif(marts.line_status(load_facts(i))).drop("otif_rate")
    assert total.where("order_lines > 0").exceptAll(daily).isEmpty() and daily.exceptAll(total).isEmpty()


def test_backlog_counts_each_day(spark):
    rows = [(day(2), at(5)), (day(3), None), (day(3), at(3)), (day(1), at(2)), (None, None), (day(9), None)]
    status = spark.createDataFrame(rows, "promised_delivery_date date, actual_delivery_at timestamp_ntz")
    span = spark.createDataFrame([(day(2),), (day(6),)], "run_date date")
    got = [tuple(r) for r in otif_reports.overdue_backlog(status, span).orderBy("calendar_date").collect()]
    assert got == [(day(2), 1, 1, 1, 0), (day(3), 2, 1, 0, 1), (day(4), 2, 0, 0, 2), (day(5), 1, 0, 1, 2), (day(6), 1, 0, 0, 3)]
    assert otif_reports.overdue_backlog(status, span.limit(0)).isEmpty()


def test_backlog_moves_by_new_and_late_lines(spark, small_dir):
    i = Inputs.read(spark, small_dir)
    rows = otif_reports.overdue_backlog(marts.line_status(load_facts(i)), i.stg_tracking_events).orderBy("calendar_date").collect()
    for before, r in zip(rows, rows[1:]):
        assert (r.calendar_date - before.calendar_date).days == 1
        assert r.overdue_lines == before.overdue_lines + r.newly_overdue - r.delivered_late


def test_rows_wait_for_their_parents_and_never_replace_later_states(spark):
    order = lambda i, d, code="C1", level="STANDARD": (i, code, level, at(1), "NEW", day(d))
    line = lambda i, qty, d: (i, 1, "SKU1", qty, "OPEN", at(1), day(d))
    i = inputs(
        spark,
        stg_orders=[order(1, 3), order(2, 1, "C" * 21), order(3, 1, level="other")],
        stg_order_lines=[line(1, 5, 1), line(1, 6, 2), line(1, 7, 4), line(2, 5, 1), line(3, 5, 1), line(3, 5, 1)],
        stg_promises=[(1, 1, day(2), day(4), at(1), day(2)), (1, 9, day(2), day(4), at(1), day(2))],
        stg_shipments=[shipment(7, 5)],
        stg_shipment_lines=[(7, 1, 1, 5, day(4))],
        stg_tracking_events=[(7, "PICKED_UP", at(4), None, None, at(4), day(4)), (7, "E" * 41, at(1), None, None, at(4), day(4)), (7, "E" * 41, at(4), None, None, at(4), day(4))],
    )
    rows = quarantine.sort_out(i)
    got = quarantine.quarantine_counts({n: quarantine.quarantined(df) for n, df in rows.items()}).collect()
    assert {(r.table_name[4:], r.run_date.day, r.reason, r.release_date and r.release_date.day, r.quarantined_rows) for r in got} == {
        ("orders", 1, "invalid", None, 2), ("order_lines", 1, "missing_parent", 3, 1), ("order_lines", 2, "missing_parent", 3, 1),
        ("order_lines", 1, "missing_parent", None, 3), ("promises", 2, "missing_parent", 3, 1), ("promises", 2, "missing_parent", None, 1),
        ("shipment_lines", 4, "missing_parent", 5, 1), ("tracking_events", 4, "missing_parent", 5, 1), ("tracking_events", 4, "invalid", None, 1),
    }
    facts = quarantine.released_facts(rows)
    assert [(r.order_id, r.ordered_qty) for r in facts["fact_order_lines"].collect()] == [(1, 7)]
    assert {n: df.count() for n, df in facts.items()} == {n: 1 for n in facts}


def test_codes_match_without_case_accents_and_outer_spaces(spark):
    carriers = [("DHL", "x", None), ("Été", "x", None), ("ete", "x", None), ("A B", "x", None)]
    staged = ["DHL", "dhl", "dhl", " Dhl ", "ETE", "a  b", "none", "DéHL"]
    i = inputs(spark, carrier_master=carriers, stg_shipments=[shipment(n, 1, c) for n, c in enumerate(staged)])
    got = {r.staged_code: (r.staged_rows, r.candidates, r.master_code) for r in codes.reconcile_codes(i).collect()}
    assert got == {"dhl": (2, 1, "DHL"), " Dhl ": (1, 1, "DHL"), "ETE": (1, 2, None), "a  b": (1, 0, None), "none": (1, 0, None), "DéHL": (1, 0, None)}


def test_failure_drivers_count_a_line_once_per_member(spark):
    i = staged_lines(spark)
    i = i.with_staging(
        stg_shipments=spark.createDataFrame([shipment(7, 3), shipment(8, 3), shipment(9, 3, "B")], STAGING["stg_shipments"]),
        stg_shipment_lines=i.stg_shipment_lines.where("line_number = 1").unionByName(
            spark.createDataFrame([(8, 1, 1, 0, day(3)), (9, 1, 1, 0, day(3))], STAGING["stg_shipment_lines"])),
        stg_promises=i.stg_promises.where("run_date < date'2025-01-07'"),
    )
    f = load_facts(i)
    got = otif_reports.otif_failure_drivers(marts.line_status(f), f.order_lines, f.orders, f.shipment_lines, f.shipments, f.products, f.customers)
    rows = {(r.dimension, r.member): tuple(r)[2:] for r in got.collect()}
    assert rows[("carrier", "A")] == rows[("carrier", "B")] == (1, 0, 0.0, -0.5, 2)
    assert rows[("carrier", None)] == rows[("lane", None)] == (1, 1, 1.0, 0.5, 1)
    assert rows[("product_category", "Parts")] == rows[("service_level", None)] == rows[("customer_segment", None)] == (2, 1, 0.5, 0.0, 1)


def test_mart_and_report_differ_by_left_out_and_repeated_rows(spark):
    order_lines = [(o, 1, "SKU1", 1, "OPEN", dt.datetime(2023 if o == 3 else 2025, 1, 1), day(1)) for o in (1, 2, 3)]
    i = inputs(
        spark, stg_orders=[(o, "C1", "STANDARD", at(1), "NEW", day(1)) for o in (1, 3)], stg_order_lines=order_lines,
        stg_promises=[(o, 1, day(2), day(4), at(1), day(1)) for o in (1, 2, 3)], stg_shipments=[shipment(7, 2), shipment(8, 2)],
        stg_shipment_lines=[(7, 1, 1, 1, day(2)), (8, 1, 1, 1, day(2))],
    )
    f = load_facts(i)
    status = marts.line_status_detail(f)
    mart = marts.daily_metrics(marts.delivery_rows(f, status), f.orders)
    got = otif_reports.reconcile_daily_figures(kpi.daily_otif(status), mart, status, f.order_lines, f.orders).collect()
    assert [tuple(r) for r in got] == [(day(4), 3, 2, 1, 2, 0.0, 0.0, 0.0)]


def test_three_weeks_of_sample_data(spark):
    """Fifty orders a day; three of every 78 order ids pair a warehouse with its own city."""
    places = {3: (3, 3), 14: (2, 1), 34: (4, 8)}
    city = {w: f"City {c:02}" for w, c in places.values()}
    warehouses = [(f"W{n}", f"Warehouse {n}", "Aland", None, city.get(n, f"Site {n}")) for n in range(6)]
    i = inputs(spark, warehouse_master=warehouses, destination_cities=[(f"City {n:02}", "South", "Aland") for n in range(13)])
    orders = generate.gen_orders(spark, "2025-01-01", "2025-01-21", 50)
    shipments = generate.gen_shipments(orders, i.warehouse_master, i.carrier_master, i.destination_cities)
    assert (orders.count(), generate.gen_order_lines(orders).count()) == (1050, 1890)
    assert (shipments.count(), generate.gen_tracking_events(shipments).count()) == (1009, 5045)
