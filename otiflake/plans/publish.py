"""Expose the analyses to SQL and dashboard clients as named views and extract folders.

The loaded facts, the line status and the delivery rows feed almost every
result, so they are written once and read back; every view is then a cheap plan over those
extracts instead of recomputing the loads for each view.  Each view is
registered as a temporary view under its name and written as a parquet
extract (small marts also as CSV for spreadsheet users).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.operators import dashboard, kpi, marts, quality
from otiflake.operators.facts import Facts, load_facts
from otiflake.operators.kpi import STATUS_COLUMNS
from otiflake.session import work_dir
from otiflake.sources.tables import Inputs

# Views whose extracts are also written as CSV (one row per day or entity).
CSV_VIEWS = {"vw_kpi_otif", "vw_carrier_performance", "vw_warehouse_performance", "vw_lane_performance",
             "vw_dq_kpi_risk_summary", "vw_dashboard_data_quality"}


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def view_definitions(facts: Facts, status: DataFrame, rows: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every published view as a function of the loaded facts and the two shared extracts.

    The summaries of data quality read the views before them.
    """
    sl, sh = facts.shipment_lines, facts.shipments
    shipped = rows.where("shipment_id is not null")
    published = lambda *issues: [rows.sparkSession.table(f"vw_dq_{issue}") for issue in issues]
    risk_summary = lambda promises, quantities: quality.dq_kpi_risk_summary(promises, status, quantities)
    scorecard = lambda promises, *others: quality.dq_scorecard(promises, status, *others)

    return {
        "vw_order_line_delivery_status": lambda: status.select(*STATUS_COLUMNS),
        "vw_kpi_otif": lambda: kpi.daily_otif(status),
        "vw_carrier_performance": lambda: kpi.carrier_performance(status, sl, sh, facts.carriers, shipped=shipped),
        "vw_lane_performance": lambda: kpi.lane_performance(status, sl, sh, shipped=shipped),
        "vw_warehouse_performance": lambda: kpi.warehouse_performance(status, sl, sh, facts.warehouses, shipped=shipped),
        "vw_dq_order_line_without_order": lambda: quality.dq_order_line_without_order(facts.order_lines, facts.orders),
        "vw_dq_invalid_ordered_qty": lambda: quality.dq_invalid_ordered_qty(facts.order_lines),
        "vw_dq_missing_or_invalid_promise": lambda: quality.dq_missing_or_invalid_promise(facts.order_lines, facts.promises),
        "vw_dq_shipment_line_integrity": lambda: quality.dq_shipment_line_integrity(sl, sh, facts.order_lines),
        "vw_dq_delivered_before_shipped": lambda: quality.dq_delivered_before_shipped(facts.events, sh),
        "vw_dq_duplicate_tracking_events": lambda: quality.dq_duplicate_tracking_events(facts.events),
        "vw_dq_kpi_risk_summary": lambda: risk_summary(*published("missing_or_invalid_promise", "invalid_ordered_qty")),
        "vw_dashboard_order_delivery": lambda: marts.order_delivery_detail(facts, rows),
        "vw_dashboard_daily_metrics": lambda: marts.daily_metrics(rows, facts.orders),
        "vw_dashboard_carrier_metrics": lambda: marts.carrier_metrics(rows, facts.carriers),
        "vw_dashboard_warehouse_metrics": lambda: marts.warehouse_metrics(rows, facts.warehouses),
        "vw_dashboard_lane_metrics": lambda: marts.lane_metrics(rows, facts.lanes),
        "vw_dashboard_customer_metrics": lambda: marts.customer_metrics(rows, facts.orders, facts.customers),
        "vw_dashboard_service_level_metrics": lambda: marts.service_level_metrics(rows, facts.orders, facts.service_levels),
        "vw_dashboard_tracking_journey": lambda: marts.tracking_journey(facts),
        "vw_dashboard_data_quality": lambda: scorecard(*published(
            "missing_or_invalid_promise", "invalid_ordered_qty", "order_line_without_order", "delivered_before_shipped", "duplicate_tracking_events"
        )),
        "vw_dashboard_otif_trend": lambda: dashboard.otif_trend(status),
    }


def publish_views(spark: SparkSession, facts: Facts, extracts_dir: str) -> DataFrame:
    """Register every view and write its extract; returns (view_name, extract_path, row_count).

    The loaded facts themselves are written first, so no view re-derives
    them from the staging drops.
    """
    shared = os.path.join(extracts_dir, "_shared")
    facts = Facts(**{k: _materialise(v, os.path.join(shared, k)) for k, v in facts.tables().items()})
    status = _materialise(marts.line_status_detail(facts), os.path.join(extracts_dir, "_shared", "line_status"))
    rows = _materialise(marts.delivery_rows(facts, status), os.path.join(extracts_dir, "_shared", "delivery_rows"))
    listing = []
    for name, build in view_definitions(facts, status, rows).items():
        path = os.path.join(extracts_dir, name)
        df = _materialise(build(), path)
        df.createOrReplaceTempView(name)
        if name in CSV_VIEWS:
            df.coalesce(1).write.mode("overwrite").option("header", True).csv(path + "_csv")
        listing.append((name, path))
    out = None
    for name, path in listing:
        part = spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(path).alias("extract_path"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def publish_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every drop, then publish all views and extracts under the shared work folder."""
    facts = load_facts(Inputs.read(spark, tables_dir))
    return publish_views(spark, facts, work_dir(spark, "extracts"))
