"""Ready-to-run jobs: each takes a session and the folder holding the input
tables, loads every staged drop as the warehouse load defines, and returns
the lazy result DataFrame of one analysis.

These are the entry points a scheduler or a notebook calls; the operators
they compose live in :mod:`otiflake.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from otiflake.operators import codes, dashboard, dims, generate, kpi, loads, marts, otif_reports, quality, reports
from otiflake.operators.facts import Facts, load_facts
from otiflake.sources.tables import Inputs

REPROCESS_DAYS = 3


def _facts(spark: SparkSession, tables_dir: str) -> tuple[Inputs, Facts]:
    inputs = Inputs.read(spark, tables_dir)
    return inputs, load_facts(inputs, REPROCESS_DAYS)


# --- loads ------------------------------------------------------------------


def load_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse dimension after every drop."""
    i = Inputs.read(spark, tables_dir)
    return loads.load_warehouses(i.warehouse_master, i.stg_shipments)


def load_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier dimension after every drop."""
    i = Inputs.read(spark, tables_dir)
    return loads.load_carriers(i.carrier_master, i.stg_shipments)


def load_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane dimension: seeded network overwritten by the latest staged shipment per lane."""
    i = Inputs.read(spark, tables_dir)
    network = dims.build_lane_network(i.warehouse_master, i.destination_cities)
    return loads.load_lanes(network, i.stg_shipments)


def load_promises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promises fact: the last loaded promise per line."""
    _, f = _facts(spark, tables_dir)
    return f.promises


def load_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments fact after every drop."""
    _, f = _facts(spark, tables_dir)
    return f.shipments


def load_shipment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment-lines fact after every drop."""
    _, f = _facts(spark, tables_dir)
    return f.shipment_lines


def rejected_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop: events rejected as too old, future-dated or already stored, and loaded."""
    i = Inputs.read(spark, tables_dir)
    return loads.rejected_event_counts(i.stg_tracking_events, REPROCESS_DAYS)


def dropped_lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop and table: staged rows dropped because a lookup failed."""
    i = Inputs.read(spark, tables_dir)
    return loads.dropped_lookup_rows(
        i.stg_orders, i.stg_order_lines, i.stg_promises, i.stg_shipment_lines, i.service_level_master
    )


def promise_reversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose active promise was replaced by an older one."""
    i = Inputs.read(spark, tables_dir)
    return loads.promise_reversions(i.stg_promises, i.stg_order_lines)


def lane_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes with conflicting regions or distances inside one drop."""
    i = Inputs.read(spark, tables_dir)
    return loads.lane_conflicts(i.stg_shipments)


# --- dimensions ---------------------------------------------------------------


def build_lane_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse-location to delivery-city lane with its deterministic distance."""
    i = Inputs.read(spark, tables_dir)
    return dims.build_lane_network(i.warehouse_master, i.destination_cities)


def seed_master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service levels, carriers and warehouses seeded from their masters."""
    i = Inputs.read(spark, tables_dir)
    return dims.seed_master_data(i.service_level_master, i.carrier_master, i.warehouse_master)


# --- KPIs ---------------------------------------------------------------------


def first_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest DELIVERED event per shipment."""
    _, f = _facts(spark, tables_dir)
    return kpi.first_delivery(f.events)


def line_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order line: first delivery over its shipments and total shipped quantity."""
    _, f = _facts(spark, tables_dir)
    return kpi.line_fulfilment(f.shipment_lines, kpi.first_delivery(f.events))


def order_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core OTIF result: one row per order line with its flags."""
    _, f = _facts(spark, tables_dir)
    return marts.line_status(f)


def daily_otif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OTIF per promised delivery date inside the calendar."""
    _, f = _facts(spark, tables_dir)
    return kpi.daily_otif(marts.line_status(f))


def first_days_otif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest promised dates of the daily OTIF result."""
    return kpi.first_days_otif(daily_otif(spark, tables_dir), 10)


def carrier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier name: distinct lines, OTIF over line-shipment rows, ratio."""
    _, f = _facts(spark, tables_dir)
    return kpi.carrier_performance(marts.line_status(f), f.shipment_lines, f.shipments, f.carriers)


def carrier_performance_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier OTIF with each line counted once per carrier."""
    _, f = _facts(spark, tables_dir)
    return kpi.carrier_performance(
        marts.line_status(f), f.shipment_lines, f.shipments, f.carriers, distinct_lines=True
    )


def lane_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lane label: distinct lines, OTIF over line-shipment rows, ratio."""
    _, f = _facts(spark, tables_dir)
    return kpi.lane_performance(marts.line_status(f), f.shipment_lines, f.shipments)


def warehouse_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse name: distinct lines, OTIF over line-shipment rows, ratio."""
    _, f = _facts(spark, tables_dir)
    return kpi.warehouse_performance(marts.line_status(f), f.shipment_lines, f.shipments, f.warehouses)


def performance_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers and warehouses ranked by OTIF rate."""
    _, f = _facts(spark, tables_dir)
    return kpi.performance_leaderboard(marts.line_status(f), f.shipment_lines, f.shipments, f.carriers, f.warehouses)


# --- delivery detail and marts -----------------------------------------------


def delivery_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and shipment: lateness, transit and status labels."""
    _, f = _facts(spark, tables_dir)
    return marts.delivery_status_labels(marts.delivery_rows(f))


def order_delivery_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalised delivery detail joined to every dimension."""
    _, f = _facts(spark, tables_dir)
    return marts.order_delivery_detail(f)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery mart."""
    _, f = _facts(spark, tables_dir)
    return marts.daily_metrics(marts.delivery_rows(f), f.orders)


def carrier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier mart."""
    _, f = _facts(spark, tables_dir)
    return marts.carrier_metrics(marts.delivery_rows(f), f.carriers)


def warehouse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse mart."""
    _, f = _facts(spark, tables_dir)
    return marts.warehouse_metrics(marts.delivery_rows(f), f.warehouses)


def lane_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane mart."""
    _, f = _facts(spark, tables_dir)
    return marts.lane_metrics(marts.delivery_rows(f), f.lanes)


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer mart."""
    _, f = _facts(spark, tables_dir)
    return marts.customer_metrics(marts.delivery_rows(f), f.orders, f.customers)


def service_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-level mart."""
    _, f = _facts(spark, tables_dir)
    return marts.service_level_metrics(marts.delivery_rows(f), f.orders, f.service_levels)


def tracking_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored event with shipment context and hours since shipping."""
    _, f = _facts(spark, tables_dir)
    return marts.tracking_journey(f)


# --- data quality ---------------------------------------------------------------


def dq_order_line_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ_ORD_001."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_order_line_without_order(f.order_lines, f.orders)


def dq_invalid_ordered_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ_ORD_002."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_invalid_ordered_qty(f.order_lines)


def dq_missing_or_invalid_promise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ_PRM_001."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_missing_or_invalid_promise(f.order_lines, f.promises)


def dq_shipment_line_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ_SHP_001."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_shipment_line_integrity(f.shipment_lines, f.shipments, f.order_lines)


def dq_delivered_before_shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ_EVT_001."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_delivered_before_shipped(f.events, f.shipments)


def dq_duplicate_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ_EVT_002."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_duplicate_tracking_events(f.events)


def dq_kpi_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three OTIF risk counts."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_kpi_risk_summary(
        quality.dq_missing_or_invalid_promise(f.order_lines, f.promises),
        marts.line_status(f),
        quality.dq_invalid_ordered_qty(f.order_lines),
    )


def dq_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-row data-quality scorecard."""
    _, f = _facts(spark, tables_dir)
    return quality.dq_scorecard(
        quality.dq_missing_or_invalid_promise(f.order_lines, f.promises),
        marts.line_status(f),
        quality.dq_invalid_ordered_qty(f.order_lines),
        quality.dq_order_line_without_order(f.order_lines, f.orders),
        quality.dq_delivered_before_shipped(f.events, f.shipments),
        quality.dq_duplicate_tracking_events(f.events),
    )


# --- dashboard ----------------------------------------------------------------


def executive_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row executive scorecard."""
    _, f = _facts(spark, tables_dir)
    return dashboard.executive_scorecard(marts.line_status(f), f.shipment_lines, f.shipments)


def otif_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OTIF trend with target band."""
    _, f = _facts(spark, tables_dir)
    return dashboard.otif_trend(marts.line_status(f))


def carrier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked by OTIF rate."""
    _, f = _facts(spark, tables_dir)
    return dashboard.carrier_ranking(marts.line_status(f), f.shipment_lines, f.shipments, f.carriers)


def worst_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lanes with the lowest OTIF rate."""
    _, f = _facts(spark, tables_dir)
    return dashboard.worst_lanes(marts.line_status(f), f.shipment_lines, f.shipments, 10)


def geo_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OTIF by customer country and region."""
    _, f = _facts(spark, tables_dir)
    return dashboard.geo_performance(marts.line_status(f), f.orders, f.customers)


def service_level_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OTIF rates per service level."""
    _, f = _facts(spark, tables_dir)
    return dashboard.service_level_split(marts.line_status(f), f.orders)


def drill_down(spark: SparkSession, tables_dir: str, **filters: str) -> DataFrame:
    """Delivery rows behind a dashboard selection (no filters: every row)."""
    _, f = _facts(spark, tables_dir)
    return dashboard.drill_down(marts.order_delivery_detail(f), **filters)


# --- reports --------------------------------------------------------------------


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the six staging tables and the six loaded facts."""
    i, f = _facts(spark, tables_dir)
    return reports.row_counts({**i.staging(), **f.fact_tables()})


def events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per event type."""
    _, f = _facts(spark, tables_dir)
    return reports.events_by_type(f.events)


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per promised delivery date."""
    _, f = _facts(spark, tables_dir)
    return reports.approx_daily_customers(f.order_lines, f.promises, f.orders)


def transit_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate transit-hour quantiles per carrier and lane."""
    _, f = _facts(spark, tables_dir)
    return reports.transit_time_quantiles(f.shipments, kpi.first_delivery(f.events))


# --- calendar and generators ---------------------------------------------------


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar covering every whole year that the staged orders, promises and events touch."""
    i = Inputs.read(spark, tables_dir)
    dates = (
        i.stg_orders.select(F.to_date("order_created_at").alias("d"))
        .unionByName(i.stg_promises.select(F.col("promised_delivery_date").alias("d")))
        .unionByName(i.stg_tracking_events.select(F.to_date("event_time").alias("d")))
    )
    lo, hi = dates.agg(F.min("d"), F.max("d")).first()
    return dims.build_dim_date(spark, f"{lo.year}-01-01", f"{hi.year}-12-31")


def gen_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample orders over the staged orders' date span at their average daily volume."""
    i = Inputs.read(spark, tables_dir)
    d = F.to_date("order_created_at")
    lo, hi, n = i.stg_orders.agg(F.min(d), F.max(d), F.count_distinct("order_id")).first()
    days = (hi - lo).days + 1
    return generate.gen_orders(spark, lo.isoformat(), hi.isoformat(), max(1, -(-n // days)))


def gen_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample lines for every distinct staged order row."""
    return generate.gen_order_lines(Inputs.read(spark, tables_dir).stg_orders)


def derive_promises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A derived promise for every staged line whose order is staged the same day."""
    i = Inputs.read(spark, tables_dir)
    return generate.derive_promises(i.stg_order_lines, i.stg_orders)


def gen_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sample shipment per distinct staged order row."""
    i = Inputs.read(spark, tables_dir)
    return generate.gen_shipments(i.stg_orders, i.warehouse_master, i.carrier_master, i.destination_cities)


def gen_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five milestone events per distinct staged shipment row with a ship time."""
    return generate.gen_tracking_events(Inputs.read(spark, tables_dir).stg_shipments)


def predict_late_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on delivered lines, then score the open ones for the risk of missing OTIF."""
    from otiflake.operators import predict

    _, f = _facts(spark, tables_dir)
    features = predict.line_features(f, marts.line_status(f)).persist()
    model = predict.train_risk_model(features)
    return predict.score_open_lines(model, features)


def carrier_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each carrier's deliveries are: delivered lines per lateness bucket."""
    _, f = _facts(spark, tables_dir)
    return reports.carrier_lateness_profile(marts.delivery_rows(f))


def event_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop, staged events by days between event and ingestion."""
    return reports.event_ingest_lag(Inputs.read(spark, tables_dir).stg_tracking_events)


def promise_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final promised date: lines re-promised later or earlier, and the mean shift."""
    i = Inputs.read(spark, tables_dir)
    return loads.promise_drift(i.stg_promises, i.stg_order_lines)


def overdue_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: order lines overdue, newly overdue and delivered late."""
    i, f = _facts(spark, tables_dir)
    return otif_reports.overdue_backlog(marts.line_status(f), i.stg_tracking_events)


def otif_failure_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers, warehouses, lanes, service levels, categories and segments ranked by missed lines above the average."""
    _, f = _facts(spark, tables_dir)
    return otif_reports.otif_failure_drivers(
        marts.line_status(f), f.order_lines, f.orders, f.shipment_lines, f.shipments, f.products, f.customers
    )


def reconcile_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged codes that are in no master as spelled, with the master code they mean."""
    return codes.reconcile_codes(Inputs.read(spark, tables_dir))


def reconcile_daily_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promised date: why the daily mart and the daily OTIF report differ."""
    _, f = _facts(spark, tables_dir)
    status = marts.line_status_detail(f)
    mart = marts.daily_metrics(marts.delivery_rows(f, status), f.orders)
    return otif_reports.reconcile_daily_figures(kpi.daily_otif(status), mart, status, f.order_lines, f.orders)
