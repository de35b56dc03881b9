"""Declared schemas of every table the warehouse reads or writes.

Schemas are never inferred: staging drops and master data are read with the
types below, so a producer that changes a column type fails loudly instead of
silently widening a fact.  Timestamps carry no zone (``TimestampNTZType``).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, TS, B = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)
DEC82 = T.DecimalType(8, 2)


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# --------------------------------------------------------------------------
# Staging drops: business keys only, tagged with the day they were dropped.
# --------------------------------------------------------------------------
STAGING = {
    "stg_orders": _schema(
        ("order_id", L, False),
        ("customer_code", S, True),
        ("service_level_code", S, False),
        ("order_created_at", TS, False),
        ("order_status", S, False),
        ("run_date", D, False),
    ),
    "stg_order_lines": _schema(
        ("order_id", L, False),
        ("line_number", I, False),
        ("sku", S, True),
        ("ordered_qty", I, False),
        ("line_status", S, False),
        ("order_line_created_at", TS, False),
        ("run_date", D, False),
    ),
    "stg_promises": _schema(
        ("order_id", L, False),
        ("line_number", I, False),
        ("promised_ship_date", D, False),
        ("promised_delivery_date", D, False),
        ("promise_updated_at", TS, False),
        ("run_date", D, False),
    ),
    "stg_shipments": _schema(
        ("shipment_id", L, False),
        ("carrier_code", S, False),
        ("warehouse_code", S, False),
        ("origin_country", S, False),
        ("origin_region", S, True),
        ("origin_city", S, False),
        ("dest_country", S, False),
        ("dest_region", S, True),
        ("dest_city", S, False),
        ("distance_km", DEC82, True),
        ("shipment_created_at", TS, False),
        ("actual_ship_at", TS, True),
        ("run_date", D, False),
    ),
    "stg_shipment_lines": _schema(
        ("shipment_id", L, False),
        ("order_id", L, False),
        ("line_number", I, False),
        ("shipped_qty", I, False),
        ("run_date", D, False),
    ),
    "stg_tracking_events": _schema(
        ("shipment_id", L, False),
        ("event_type", S, False),
        ("event_time", TS, False),
        ("event_city", S, True),
        ("event_country", S, True),
        ("ingested_at", TS, False),
        ("run_date", D, False),
    ),
}

# Staging keys within one drop (``run_date`` completes each of them).
STAGING_KEYS = {
    "stg_orders": ["order_id"],
    "stg_order_lines": ["order_id", "line_number"],
    "stg_promises": ["order_id", "line_number"],
    "stg_shipments": ["shipment_id"],
    "stg_shipment_lines": ["shipment_id", "order_id", "line_number"],
    "stg_tracking_events": ["shipment_id", "event_type", "event_time"],
}

# Columns a staged row may leave empty; every other column is required.
STAGING_NULLABLE = {
    "origin_region",
    "dest_region",
    "distance_km",
    "actual_ship_at",
    "event_city",
    "event_country",
}

# Declared text lengths of the warehouse columns, in characters.
TEXT_LIMITS = {
    "customer_code": 20,
    "service_level_code": 20,
    "carrier_code": 20,
    "warehouse_code": 20,
    "sku": 30,
    "order_status": 30,
    "line_status": 30,
    "event_type": 40,
    "origin_country": 60,
    "dest_country": 60,
    "event_country": 60,
    "origin_region": 60,
    "dest_region": 60,
    "origin_city": 80,
    "dest_city": 80,
    "event_city": 80,
}

# Orders of the second feed: one message holds an order with its lines and promises.
FEED_ORDERS = T.StructType(
    [f for f in STAGING["stg_orders"].fields if f.name != "run_date"]
    + [
        T.StructField(column, T.ArrayType(T.StructType([f for f in STAGING[name].fields if f.name not in ("order_id", "run_date")])))
        for column, name in (("lines", "stg_order_lines"), ("promises", "stg_promises"))
    ]
    + [T.StructField("run_date", D)]
)

# --------------------------------------------------------------------------
# Master data supplied by the business.
# --------------------------------------------------------------------------
MASTER = {
    "customer_master": _schema(
        ("customer_code", S, False),
        ("customer_name", S, False),
        ("customer_segment", S, True),
        ("country", S, True),
        ("region", S, True),
    ),
    "product_master": _schema(
        ("sku", S, False),
        ("product_name", S, False),
        ("product_category", S, True),
        ("uom", S, True),
    ),
    "carrier_master": _schema(
        ("carrier_code", S, False),
        ("carrier_name", S, False),
        ("carrier_type", S, True),
    ),
    "warehouse_master": _schema(
        ("warehouse_code", S, False),
        ("warehouse_name", S, False),
        ("country", S, False),
        ("region", S, True),
        ("city", S, False),
    ),
    "service_level_master": _schema(
        ("service_level_code", S, False),
        ("service_level_name", S, False),
        ("promised_days", I, False),
    ),
    "destination_cities": _schema(
        ("city", S, False),
        ("region", S, False),
        ("country", S, False),
    ),
}

# --------------------------------------------------------------------------
# The star schema: seven dimensions and six facts.  Dimension rows and order
# lines carry surrogate ids that never change; facts refer to dimensions by
# code, so no load has to shuffle facts by a code to look an id up.
# --------------------------------------------------------------------------
DIMENSIONS = {
    "dim_date": _schema(
        ("date_id", I, False),
        ("calendar_date", D, False),
        ("year", I, False),
        ("month", I, False),
        ("month_name", S, False),
        ("week_of_year", I, False),
        ("day_of_month", I, False),
        ("day_of_week", I, False),
        ("is_weekend", B, False),
    ),
    "dim_customer": _schema(
        ("customer_id", L, False),
        ("customer_code", S, False),
        ("customer_name", S, False),
        ("customer_segment", S, True),
        ("country", S, True),
        ("region", S, True),
    ),
    "dim_product": _schema(
        ("product_id", L, False),
        ("sku", S, False),
        ("product_name", S, False),
        ("product_category", S, True),
        ("uom", S, True),
    ),
    "dim_warehouse": _schema(
        ("warehouse_id", L, False),
        ("warehouse_code", S, False),
        ("warehouse_name", S, False),
        ("country", S, True),
        ("region", S, True),
        ("city", S, True),
    ),
    "dim_carrier": _schema(
        ("carrier_id", L, False),
        ("carrier_code", S, False),
        ("carrier_name", S, False),
        ("carrier_type", S, True),
    ),
    "dim_service_level": _schema(
        ("service_level_id", L, False),
        ("service_level_code", S, False),
        ("service_level_name", S, False),
        ("promised_days", I, False),
    ),
    "dim_lane": _schema(
        ("lane_id", L, False),
        ("origin_country", S, False),
        ("origin_region", S, True),
        ("origin_city", S, False),
        ("dest_country", S, False),
        ("dest_region", S, True),
        ("dest_city", S, False),
        ("distance_km", DEC82, True),
    ),
}

FACTS = {
    "fact_orders": _schema(
        ("order_id", L, False),
        ("customer_code", S, False),
        ("service_level_code", S, False),
        ("order_created_at", TS, False),
        ("order_status", S, False),
    ),
    "fact_order_lines": _schema(
        ("order_line_id", L, False),
        ("order_id", L, False),
        ("line_number", I, False),
        ("sku", S, False),
        ("ordered_qty", I, False),
        ("line_status", S, False),
        ("order_line_created_at", TS, False),
    ),
    "fact_promises": _schema(
        ("order_id", L, False),
        ("line_number", I, False),
        ("promised_ship_date", D, False),
        ("promised_delivery_date", D, False),
        ("promise_updated_at", TS, False),
    ),
    "fact_shipments": _schema(
        ("shipment_id", L, False),
        ("carrier_code", S, False),
        ("warehouse_code", S, False),
        ("origin_country", S, False),
        ("origin_city", S, False),
        ("dest_country", S, False),
        ("dest_city", S, False),
        ("shipment_created_at", TS, False),
        ("actual_ship_at", TS, True),
    ),
    "fact_shipment_lines": _schema(
        ("shipment_id", L, False),
        ("order_id", L, False),
        ("line_number", I, False),
        ("shipped_qty", I, False),
    ),
    "fact_tracking_events": _schema(
        ("shipment_id", L, False),
        ("event_type", S, False),
        ("event_time", TS, False),
        ("event_city", S, True),
        ("event_country", S, True),
        ("ingested_at", TS, False),
        ("event_date", D, False),
    ),
}

AUDIT = {
    "etl_run_audit": _schema(
        ("run_id", L, False),
        ("run_date", D, False),
        ("reprocess_days", I, False),
        ("started_at", TS, False),
        ("finished_at", TS, True),
        ("status", S, False),
        ("error_message", S, True),
    ),
    "etl_table_audit": _schema(
        ("run_id", L, False),
        ("run_date", D, False),
        ("table_name", S, False),
        ("inserted_rows", L, False),
        ("updated_rows", L, False),
    ),
}

STAR = {**DIMENSIONS, **FACTS}

# The columns that name one thing in a star table; events are only ever added.
STAR_KEYS = {
    "dim_customer": ["customer_code"],
    "dim_product": ["sku"],
    "dim_warehouse": ["warehouse_code"],
    "dim_carrier": ["carrier_code"],
    "dim_service_level": ["service_level_code"],
    "dim_lane": ["origin_country", "origin_city", "dest_country", "dest_city"],
    "fact_orders": ["order_id"],
    "fact_order_lines": ["order_id", "line_number"],
    "fact_promises": ["order_id", "line_number"],
    "fact_shipments": ["shipment_id"],
    "fact_shipment_lines": ["shipment_id", "order_id", "line_number"],
}
ALL_TABLES = {**STAR, **STAGING, **AUDIT}

FACT_ORDER = [
    "fact_orders",
    "fact_order_lines",
    "fact_promises",
    "fact_shipments",
    "fact_shipment_lines",
    "fact_tracking_events",
]
