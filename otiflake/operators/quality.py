"""Data-quality rules over the loaded facts.

Each rule returns its offending rows led by a constant ``rule_id`` and
``rule_description``; the summaries count them.  Rules are anti joins,
filters and grouped counts, so they scale with the facts they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otiflake.operators.kpi import DELIVERED
from otiflake.operators.loads import EVENT_KEY, LINE_KEY

# Rule identifiers and their descriptions, as published to dashboard users.
RULES = {
    "DQ_ORD_001": "Order line without matching order",
    "DQ_ORD_002": "Ordered quantity is zero or negative",
    "DQ_PRM_001": "Missing or invalid promise dates",
    "DQ_SHP_001": "Shipment line without valid shipment or order line",
    "DQ_EVT_001": "Delivered event occurs before shipment creation",
    "DQ_EVT_002": "Duplicate tracking events detected",
}


def _rule(rule_id: str) -> list:
    return [F.lit(rule_id).alias("rule_id"), F.lit(RULES[rule_id]).alias("rule_description")]


def dq_order_line_without_order(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """DQ_ORD_001: order lines whose order is not in the orders fact."""
    orphans = order_lines.join(orders.select("order_id"), "order_id", "left_anti")
    return orphans.select(*_rule("DQ_ORD_001"), *LINE_KEY)


def dq_invalid_ordered_qty(order_lines: DataFrame) -> DataFrame:
    """DQ_ORD_002: order lines with an ordered quantity of zero or below."""
    return order_lines.where(F.col("ordered_qty") <= 0).select(*_rule("DQ_ORD_002"), *LINE_KEY, "ordered_qty")


def dq_missing_or_invalid_promise(order_lines: DataFrame, promises: DataFrame) -> DataFrame:
    """DQ_PRM_001: lines with no promise, or delivery promised strictly before shipping."""
    p = promises.select(*LINE_KEY, "promised_ship_date", "promised_delivery_date", F.lit(True).alias("_has"))
    j = order_lines.select(*LINE_KEY).join(p, LINE_KEY, "left")
    bad = F.col("_has").isNull() | (F.col("promised_delivery_date") < F.col("promised_ship_date"))
    return j.where(bad).select(*_rule("DQ_PRM_001"), *LINE_KEY, "promised_ship_date", "promised_delivery_date")


def dq_shipment_line_integrity(shipment_lines: DataFrame, shipments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """DQ_SHP_001: shipment lines whose shipment or order line is missing (one row either way)."""
    s = shipments.select("shipment_id", F.lit(True).alias("_ship"))
    ol = order_lines.select(*LINE_KEY, F.lit(True).alias("_line"))
    j = shipment_lines.join(s, "shipment_id", "left").join(ol, LINE_KEY, "left")
    return j.where(F.col("_ship").isNull() | F.col("_line").isNull()).select(
        *_rule("DQ_SHP_001"), "shipment_id", *LINE_KEY
    )


def dq_delivered_before_shipped(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """DQ_EVT_001: DELIVERED events strictly before their shipment's creation (one row per event)."""
    d = events.where(F.col("event_type") == F.lit(DELIVERED)).select("shipment_id", "event_time")
    j = d.join(shipments.select("shipment_id", "shipment_created_at"), "shipment_id", "inner")
    return j.where(F.col("event_time") < F.col("shipment_created_at")).select(
        *_rule("DQ_EVT_001"), "shipment_id", "event_time", "shipment_created_at"
    )


def dq_duplicate_tracking_events(events: DataFrame) -> DataFrame:
    """DQ_EVT_002: event business keys stored more than once, with their row counts."""
    g = events.groupBy(*EVENT_KEY).agg(F.count("*").alias("duplicate_count")).where(F.col("duplicate_count") > 1)
    return g.select(*_rule("DQ_EVT_002"), *EVENT_KEY, "duplicate_count")


def missing_delivery_lines(status: DataFrame) -> DataFrame:
    """Order lines (not shipments) without any delivery."""
    return status.where(F.col("actual_delivery_at").isNull())


def _counted(label_col: str, label: str, df: DataFrame, count_col: str, extra: dict | None = None) -> DataFrame:
    cols = [F.lit(label).alias(label_col), F.count("*").alias(count_col)]
    out = df.agg(*cols[1:]).select(cols[0], F.col(count_col))
    for k, v in (extra or {}).items():
        out = out.withColumn(k, F.lit(v))
    return out


def dq_kpi_risk_summary(promise_issues: DataFrame, status: DataFrame, invalid_qty: DataFrame) -> DataFrame:
    """Always three rows: missing or invalid promises, undelivered lines, invalid quantities."""
    parts = [
        _counted("risk_type", "MISSING_PROMISE", promise_issues, "affected_rows"),
        _counted("risk_type", "MISSING_DELIVERY_EVENT", missing_delivery_lines(status), "affected_rows"),
        _counted("risk_type", "INVALID_ORDER_QTY", invalid_qty, "affected_rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Scorecard issue types and their fixed severities, in display order.
SCORECARD = [
    ("Missing Promise", "High"),
    ("Missing Delivery Event", "Medium"),
    ("Invalid Order Qty", "High"),
    ("Orphaned Order Line", "Critical"),
    ("Delivered Before Shipped", "Critical"),
    ("Duplicate Tracking Event", "Low"),
]


def dq_scorecard(
    promise_issues: DataFrame,
    status: DataFrame,
    invalid_qty: DataFrame,
    orphan_lines: DataFrame,
    delivered_early: DataFrame,
    duplicate_events: DataFrame,
) -> DataFrame:
    """Always six rows: each issue type with its count and fixed severity.

    Shipment-line integrity is deliberately not part of the scorecard.
    """
    sources = [
        promise_issues,
        missing_delivery_lines(status),
        invalid_qty,
        orphan_lines,
        delivered_early,
        duplicate_events,
    ]
    out = None
    for (issue, severity), df in zip(SCORECARD, sources):
        part = _counted("issue_type", issue, df, "issue_count", {"severity": severity})
        out = part if out is None else out.unionByName(part)
    return out
