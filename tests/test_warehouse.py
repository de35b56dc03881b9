"""Persisted warehouse: range loads, chunking, restarts, reruns, failures and curated data.

Inputs are clean sample drops from the generators, with later re-stagings
that change order statuses and line quantities, built by the test itself.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from otiflake.operators import generate, quarantine
from otiflake.operators.facts import load_facts
from otiflake.operators.keys import deal_by_range, number_histories
from otiflake.plans import warehouse as wh
from otiflake.plans import warehouse_jobs
from otiflake.sources.store import Warehouse
from otiflake.sources.tables import Inputs
from tests.helpers import canonical, duck

DAYS = (dt.date(2025, 1, 1), dt.date(2025, 1, 6))
CALENDAR = ("2024-01-01", "2026-12-31")

FACT_COLUMNS = {
    "orders": ["order_id", "customer_code", "service_level_code", "order_created_at", "order_status", "created_date"],
    "order_lines": ["order_id", "line_number", "sku", "ordered_qty", "line_status", "order_line_created_at"],
    "promises": ["order_id", "line_number", "promised_ship_date", "promised_delivery_date", "promise_updated_at"],
    "shipments": ["shipment_id", "carrier_code", "warehouse_code", "origin_city", "dest_city", "actual_ship_at"],
    "shipment_lines": ["shipment_id", "order_id", "line_number", "shipped_qty"],
    "events": ["shipment_id", "event_type", "event_time", "event_city", "ingested_at", "event_date"],
}


@pytest.fixture(scope="module")
def sample_dir(spark, small_dir):
    """Six days of generated drops plus re-stagings one day later, written as input tables."""
    masters = Inputs.read(spark, small_dir)
    orders = generate.gen_orders(spark, DAYS[0].isoformat(), (DAYS[1] - dt.timedelta(days=1)).isoformat(), 12)
    lines = generate.gen_order_lines(orders)
    promises = generate.derive_promises(lines, orders)
    shipments = generate.gen_shipments(orders, masters.warehouse_master, masters.carrier_master, masters.destination_cities)
    ship_lines = generate.gen_shipment_lines(lines, shipments)
    events = generate.gen_tracking_events(shipments).withColumn(
        "run_date", F.least(F.to_date("event_time"), F.lit(DAYS[1]))
    )
    later = F.date_add("run_date", 1)
    orders = orders.unionByName(
        orders.where(F.col("order_id") % 7 == 0).withColumn("order_status", F.lit("SHIPPED")).withColumn("run_date", later)
    )
    lines = lines.unionByName(
        lines.where(F.col("order_id") % 5 == 0).withColumn("ordered_qty", F.col("ordered_qty") + 1).withColumn("run_date", later)
    )
    out = tempfile.mkdtemp(prefix="otiflake-sample-")
    for name, df in {
        "stg_orders": orders, "stg_order_lines": lines, "stg_promises": promises, "stg_shipments": shipments,
        "stg_shipment_lines": ship_lines, "stg_tracking_events": events,
    }.items():
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    for name in ["customer_master", "product_master", "carrier_master", "warehouse_master",
                 "service_level_master", "destination_cities"]:
        getattr(masters, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _warehouse(spark, inputs):
    store = Warehouse(spark, tempfile.mkdtemp(prefix="otiflake-wh-"))
    store.create()
    wh.seed(store, inputs, CALENDAR)
    return store


def _facts_rows(facts):
    return {k: canonical(getattr(facts, k).select(*cols).collect()) for k, cols in FACT_COLUMNS.items()}


def _ids(store):
    columns = {"fact_order_lines": ["order_line_id", "order_id", "line_number"], "dim_customer": ["customer_id", "customer_code"],
               "dim_lane": ["lane_id", "origin_city", "dest_city"]}
    return {table: canonical(store.current(table).select(*cols).collect()) for table, cols in columns.items()}


@pytest.fixture(scope="module")
def loaded(spark, sample_dir):
    inputs = Inputs.read(spark, sample_dir)
    store = _warehouse(spark, inputs)
    wh.load_days(store, inputs, *DAYS)
    return store, inputs


def test_range_load_equals_set_based_loads(loaded):
    store, inputs = loaded
    assert {r.run_date: r.status for r in wh.run_audit(store).collect()} == {DAYS[0] + dt.timedelta(days=k): "SUCCESS" for k in range(6)}
    stored = _facts_rows(wh.stored_facts(store))
    assert stored == _facts_rows(load_facts(inputs, 3))
    assert len(stored["orders"]) == 60


def test_table_audit_counts_every_key_once_as_inserted(loaded):
    store, _ = loaded
    got = {r.table_name: (r.ins, r.upd) for r in wh.table_audit(store).groupBy("table_name").agg(
        F.sum("inserted_rows").alias("ins"), F.sum("updated_rows").alias("upd")).collect()}
    orders = store.current("fact_orders")
    assert got["fact_orders"] == (60, orders.where("order_id % 7 = 0").count())
    assert got["fact_tracking_events"] == (store.current("fact_tracking_events").count(), 0)


def test_restart_after_a_stop_equals_one_run_with_the_same_ids(spark, loaded, monkeypatch):
    reference, inputs = loaded
    store = _warehouse(spark, inputs)
    append, written = Warehouse.append, []

    def stop(self, table, rows):
        written.append(table)
        if len(written) > 15:
            raise KeyboardInterrupt
        append(self, table, rows)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Warehouse, "append", stop)
        wh.load_days(store, inputs, *DAYS, chunk_days=2)
    assert store.last_loaded_day() == DAYS[0] + dt.timedelta(days=1)
    wh.load_days(store, inputs, *DAYS, chunk_days=2)
    assert _facts_rows(wh.stored_facts(store)) == _facts_rows(wh.stored_facts(reference))
    runs = [(r.run_date, r.status) for r in wh.run_audit(store).collect()]
    assert len([r for r in runs if r[1] == "SUCCESS"]) == 6 and len([r for r in runs if r[1] == "FAILED"]) == 2
    for table, rows in _ids(store).items():
        ids = [r[0] for r in rows]
        assert len(set(ids)) == len(ids), table
        assert [r[1:] for r in rows] == [r[1:] for r in _ids(reference)[table]], table


def test_rerunning_a_day_changes_nothing(spark, loaded):
    store, inputs = loaded
    before, ids = _facts_rows(wh.stored_facts(store)), _ids(store)
    rows = wh.daily_load(store, inputs, DAYS[1]).collect()
    assert len(rows) == 6 and {(r.status, r.inserted_rows, r.updated_rows) for r in rows} == {("SUCCESS", 0, 0)}
    assert _facts_rows(wh.stored_facts(store)) == before and _ids(store) == ids


def test_failed_day_stops_the_range_and_adds_nothing(spark, sample_dir):
    inputs = Inputs.read(spark, sample_dir)
    bad_day = DAYS[0] + dt.timedelta(days=3)
    # A made-up broken row for the test: an order without customer code.
    broken = inputs.stg_orders.where(F.col("run_date") == F.lit(bad_day)).limit(1).withColumn("customer_code", F.lit(None).cast("string"))
    dirty = inputs.with_staging(stg_orders=inputs.stg_orders.unionByName(broken))
    store = _warehouse(spark, dirty)
    wh.load_days(store, dirty, *DAYS)
    audit = {r.run_date: r for r in wh.run_audit(store).collect()}
    assert [audit[d].status for d in sorted(audit)] == ["SUCCESS"] * 3 + ["FAILED"] and max(audit) == bad_day
    assert "not_null_customer_code" in audit[bad_day].error_message
    clean = dirty.with_staging(**{n: df.where(F.col("run_date") < F.lit(bad_day)) for n, df in dirty.staging().items()})
    assert _facts_rows(wh.stored_facts(store)) == _facts_rows(load_facts(clean, 3))


def test_refreshed_names_and_added_milestones_stay_as_they_are_when_repeated(spark, sample_dir):
    inputs = Inputs.read(spark, sample_dir)
    store = _warehouse(spark, inputs)
    wh.load_days(store, inputs, DAYS[0], DAYS[0])
    ids = _ids(store)
    loaded_name = {r.carrier_code: r.carrier_name for r in store.current("dim_carrier").collect()}
    wh.refresh_master_data(store, inputs)
    names = {r.carrier_code: r.carrier_name for r in store.current("dim_carrier").collect()}
    assert names == {r.carrier_code: r.carrier_name for r in inputs.carrier_master.collect()} != loaded_name
    assert _ids(store) == ids
    wh.append_milestones(store)
    counts = [store.rows(t).count() for t in ("dim_carrier", "dim_customer", "fact_tracking_events")]
    wh.refresh_master_data(store, inputs)
    wh.append_milestones(store)
    assert [store.rows(t).count() for t in ("dim_carrier", "dim_customer", "fact_tracking_events")] == counts
    types = store.current("fact_tracking_events").groupBy("shipment_id").agg(F.count_distinct("event_type").alias("n"))
    assert {r.n for r in types.collect()} == {5}


def test_staging_an_empty_day_replaces_the_earlier_copy_and_reset_keeps_it(spark, sample_dir):
    inputs = Inputs.read(spark, sample_dir)
    store, orders = _warehouse(spark, inputs), inputs.stg_orders
    for day in DAYS:
        store.stage("stg_orders", orders, day)
    store.stage("stg_orders", orders.limit(0), DAYS[0])
    wh.load_days(store, inputs, DAYS[0], DAYS[0])
    store.create(reset=True)
    assert store.current("fact_shipments").isEmpty() and store.current("dim_carrier").isEmpty() and store.last_loaded_day() is None
    assert wh.run_audit(store).count() == 1
    assert canonical(store.staged("stg_orders").collect()) == canonical(orders.where(F.col("run_date") == F.lit(DAYS[1])).collect())


def test_single_tables_loaded_twice_keep_their_ids(spark, sample_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    store = Warehouse(spark, root)
    ids = lambda table, *cols: canonical(store.current(table).select(*cols).collect())
    lines = canonical(warehouse_jobs.load_order_lines(spark, sample_dir, root).collect())
    seeded = canonical(warehouse_jobs.seed_customers(spark, sample_dir, root).collect())
    before = ids("fact_order_lines", "order_line_id", "order_id", "line_number"), ids("dim_customer", "customer_id", "customer_code")
    loaded = {r.customer_code: r.customer_name for r in warehouse_jobs.load_customers(spark, sample_dir, root).collect()}
    staged = {r.customer_code for r in Inputs.read(spark, sample_dir).stg_orders.select("customer_code").distinct().collect()}
    assert all(loaded[code] == code for code in staged) and staged
    # The master's names return; each line and customer keeps its id.
    assert canonical(warehouse_jobs.load_order_lines(spark, sample_dir, root).collect()) == lines
    again = canonical(warehouse_jobs.seed_customers(spark, sample_dir, root).collect())
    assert [r for r in again if r[0] in {s[0] for s in seeded}] == seeded
    after = ids("fact_order_lines", "order_line_id", "order_id", "line_number"), ids("dim_customer", "customer_id", "customer_code")
    assert after[0] == before[0] and set(before[1]) <= set(after[1])


def test_orders_lost_to_a_lookup_are_counted_per_drop(spark, odd_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse_jobs.load_orders(spark, odd_dir, root)
    counted = {r.run_date: r.dropped_rows for r in spark.read.parquet(f"{root}/dropped_orders").collect()}
    expected = duck(odd_dir).execute(
        "SELECT run_date, count(*) FROM stg_orders WHERE customer_code IS NULL OR service_level_code IS NULL"
        " OR service_level_code NOT IN (SELECT service_level_code FROM service_level_master) GROUP BY 1"
    ).fetchall()
    assert counted == dict(expected) and counted


def test_events_are_stored_by_their_date(spark, sample_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    events = warehouse_jobs.load_tracking_events(spark, sample_dir, root)
    days = {r.event_date.isoformat() for r in events.select("event_date").distinct().collect()}
    assert {p.name for p in (tmp_path / "warehouse/fact_tracking_events").glob("run_id=*/*")} == {f"event_date={d}" for d in days}
    count = events.count()
    assert warehouse_jobs.load_tracking_events(spark, sample_dir, root).count() == count


def test_load_into_an_empty_table_deals_its_rows_once(spark, small_dir, monkeypatch):
    inputs, plans = Inputs.read(spark, small_dir), []
    store = _warehouse(spark, inputs)
    monkeypatch.setattr(Warehouse, "append", lambda self, table, rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    wh.apply_drops(store, inputs, F.lit(1), tables=["fact_shipments"])
    assert plans[0].count("Exchange hashpartitioning") == 1


def _plans(spark, inputs, monkeypatch, tables):
    """The plans by which a load would write the tables of a new warehouse."""
    store, plans = _warehouse(spark, inputs), {}
    monkeypatch.setattr(Warehouse, "append", lambda self, table, rows: plans.update({table: rows._jdf.queryExecution().executedPlan().toString()}))
    wh.apply_drops(store, inputs, F.lit(1), tables=tables)
    return plans


def test_new_events_are_compared_where_they_are_stored(spark, small_dir, monkeypatch):
    plan = _plans(spark, Inputs.read(spark, small_dir), monkeypatch, ["fact_tracking_events"])["fact_tracking_events"]
    assert plan.count("Exchange ") == 1 and "hashpartitioning(event_date" in plan


def test_changed_codes_are_worked_out_once(spark, small_dir, monkeypatch):
    plans = _plans(spark, Inputs.read(spark, small_dir), monkeypatch, ["dim_customer", "fact_order_lines"])
    assert "stg_orders" not in plans["dim_customer"] and "ExistingRDD" not in plans["fact_order_lines"]


def test_lines_are_numbered_by_drop_and_keep_their_id(spark):
    rows = [(order, line, run, run == first) for order in range(50) for line in (1, 2) for first in [order % 3] for run in range(first, first + 1 + order % 2)]
    dated = F.date_add(F.lit("2025-01-01").cast("date"), F.col("run"))
    changed = spark.createDataFrame(rows, "order_id long, line_number int, run int, inserted boolean").withColumn("run_date", dated)
    key = ["order_id", "line_number"]
    got = number_histories(deal_by_range(changed, "order_id"), key, "id", 7).collect()
    ids = {(r.order_id, r.line_number): r.id for r in got}
    assert len(got) == len(rows) and all(ids[r.order_id, r.line_number] == r.id for r in got)
    assert sorted(ids.values()) == list(range(8, 108))
    assert sorted(ids, key=ids.get) == sorted(ids, key=lambda k: (k[0] % 3, k))


def test_milestones_are_made_after_shipments_met_their_events(spark, small_dir):
    facts = load_facts(Inputs.read(spark, small_dir), 3)
    plan = generate.backfill_milestones(facts.shipments, facts.events)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")


def test_events_of_one_shipment_meet_it_drop_by_drop(spark, small_dir):
    events = quarantine.sort_out(Inputs.read(spark, small_dir))["stg_tracking_events"]
    joins = [line for line in events._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "run_date" in joins[0]
