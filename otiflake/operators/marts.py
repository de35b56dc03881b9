"""Denormalised delivery detail and the reporting marts built on it.

:func:`delivery_rows` is the grain of every mart: one row per shipment line
of a known shipment, plus one row (with a NULL shipment) per order line that
has none.  A line split over two shipments therefore appears twice, and the
marts count it twice in their line and unit totals -- that is their
definition, not an accident.  Build the detail once and persist or write it
when several marts are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.functions import (
    CALENDAR_END,
    CALENDAR_START,
    avg2,
    calendar_attributes,
    in_calendar,
    lane_label,
    lookup,
    rate,
    whole_hours_between,
)
from otiflake.operators.kpi import STATUS_COLUMNS, first_delivery, line_fulfilment, order_line_status
from otiflake.operators.facts import Facts
from otiflake.operators.loads import LANE_KEY, LINE_KEY


DETAIL_LINE_COLUMNS = ("sku", "line_status", "created_date")
DETAIL_PROMISE_COLUMNS = ("promised_ship_date",)


def line_status(facts: Facts) -> DataFrame:
    """Order-line status over loaded facts (exactly the status columns)."""
    return line_status_detail(facts).select(*STATUS_COLUMNS)


def line_status_detail(facts: Facts) -> DataFrame:
    """Order-line status plus the line and promise attributes the delivery detail needs."""
    fulfil = line_fulfilment(facts.shipment_lines, first_delivery(facts.events))
    return order_line_status(
        facts.order_lines, fulfil, facts.promises, DETAIL_LINE_COLUMNS, DETAIL_PROMISE_COLUMNS
    )


def delivery_rows(facts: Facts, status: DataFrame | None = None) -> DataFrame:
    """Line x known-shipment rows with dates, day differences and status labels.

    Day differences are NULL when an input is NULL; ``transit_days`` uses the
    line's first delivery and this shipment's ship date, so it can be
    negative on a split line.
    """
    status = status if status is not None else line_status_detail(facts)
    if "promised_ship_date" not in status.columns:
        prom = facts.promises.select(*LINE_KEY, "promised_ship_date")
        status = status.join(prom, LINE_KEY, "left")
    ship = facts.shipments.select(
        "shipment_id", "shipment_created_at", "actual_ship_at", "carrier_code", "warehouse_code", *LANE_KEY
    )
    sl = facts.shipment_lines.join(ship, "shipment_id", "inner")
    rows = status.join(sl, LINE_KEY, "left")
    delivered = F.to_date("actual_delivery_at")
    shipped = F.to_date("actual_ship_at")
    days_late = F.datediff(delivered, F.col("promised_delivery_date"))
    status_label = (
        F.when(F.col("actual_delivery_at").isNull(), "Not Delivered")
        .when(F.col("is_otif") == 1, "OTIF")
        .when(F.col("is_on_time") == 1, "On Time - Short Ship")
        .when(F.col("is_in_full") == 1, "Late - Full")
        .otherwise("Late - Short Ship")
    )
    bucket = (
        F.when(F.col("actual_delivery_at").isNull(), "Pending")
        .when(F.col("days_late") <= 0, "On Time")
        .when(F.col("days_late") == 1, "1 Day Late")
        .when(F.col("days_late") <= 3, "2-3 Days Late")
        .otherwise("4+ Days Late")
    )
    return (
        rows.withColumn("actual_delivery_date", delivered)
        .withColumn("days_late", days_late)
        .withColumn("ship_days_late", F.datediff(shipped, F.col("promised_ship_date")))
        .withColumn("transit_days", F.datediff(delivered, shipped))
        .withColumn("delivery_status", status_label)
        .withColumn("lateness_bucket", bucket)
    )


def delivery_status_labels(rows: DataFrame) -> DataFrame:
    """The label columns of the delivery rows."""
    return rows.select(
        "order_id", "line_number", "shipment_id", "days_late", "ship_days_late", "transit_days",
        "delivery_status", "lateness_bucket",
    )


def order_delivery_detail(facts: Facts, rows: DataFrame | None = None) -> DataFrame:
    """Delivery rows joined to every dimension: the source of the dashboards.

    Dimension joins are left joins on codes, so no delivery row is lost;
    ``order_known`` says whether the line's order is in the orders fact.
    Dimensions stay on the small side of each join: the build side is chosen
    by Spark from their size (broadcast while under the threshold, a
    shuffled join beyond it).
    """
    rows = rows if rows is not None else delivery_rows(facts)
    if "created_date" not in rows.columns:
        lines = facts.order_lines.select(*LINE_KEY, *DETAIL_LINE_COLUMNS)
        rows = rows.join(lines, LINE_KEY, "left")
    rows = rows.withColumnRenamed("created_date", "order_date")
    orders = facts.orders.select(
        "order_id", "customer_code", "service_level_code", "order_created_at", "order_status",
        F.lit(True).alias("order_known"),
    )
    lanes = facts.lanes.select(
        *LANE_KEY, "origin_region", "dest_region", "distance_km"
    )
    places = [F.col(c).alias(f"warehouse_{c}") for c in ("country", "region", "city")]
    warehouses = facts.warehouses.select("warehouse_code", "warehouse_name", *places)
    detail = (
        rows.join(orders, "order_id", "left")
        .join(facts.customers, "customer_code", "left")
        .join(facts.products.select("sku", "product_name", "product_category"), "sku", "left")
        .join(facts.service_levels, "service_level_code", "left")
        .join(lookup(facts.carriers, "carrier_code", "carrier_name", "carrier_type"), "carrier_code", "left")
        .join(lookup(warehouses, *warehouses.columns), "warehouse_code", "left")
        .join(lanes, LANE_KEY, "left")
    )
    return detail.select(
        "order_id", "line_number", "order_known", "order_date",
        *calendar_attributes("order_date", "order_"),
        "promised_delivery_date", "promised_ship_date",
        F.year("promised_delivery_date").alias("promise_year"),
        F.month("promised_delivery_date").alias("promise_month"),
        F.date_format("promised_delivery_date", "MMMM").alias("promise_month_name"),
        "customer_code", "customer_name", "customer_segment",
        F.col("country").alias("customer_country"), F.col("region").alias("customer_region"),
        "sku", "product_name", "product_category",
        "service_level_code", "service_level_name", F.col("promised_days").alias("service_level_days"),
        "order_status", "ordered_qty", "line_status",
        "shipment_id", "shipment_created_at", "actual_ship_at",
        "carrier_code", "carrier_name", "carrier_type",
        "warehouse_code", "warehouse_name", "warehouse_country", "warehouse_region", "warehouse_city",
        "origin_country", "origin_region", "origin_city", "dest_country", "dest_region", "dest_city",
        "distance_km", lane_label("origin_city", "dest_city").alias("lane_name"),
        "shipped_qty", "total_shipped_qty", "actual_delivery_at", "actual_delivery_date",
        "days_late", "ship_days_late", "transit_days",
        "is_on_time", "is_in_full", "is_otif", "delivery_status", "lateness_bucket",
    )


# ---------------------------------------------------------------------------
# Marts: aggregate the delivery rows by promised delivery date and one more axis.
# ---------------------------------------------------------------------------


def _mean(col: str) -> Column:
    return avg2(F.sum(col), F.count(col))


def _dated(rows: DataFrame, start: str, end: str) -> DataFrame:
    return rows.where(in_calendar("promised_delivery_date", start, end))


def daily_metrics(rows: DataFrame, orders: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Daily mart by promised delivery date with calendar attributes and all measures.

    Rows whose order is unknown, or whose line was created outside the calendar, drop out.
    """
    known = _dated(rows, start, end).where(in_calendar("created_date", start, end)).join(orders.select("order_id"), "order_id", "left_semi")
    g = known.groupBy(F.col("promised_delivery_date").alias("calendar_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_order_lines"),
        F.sum(F.col("ordered_qty").cast("long")).alias("total_units_ordered"),
        F.sum(F.col("shipped_qty").cast("long")).alias("total_units_shipped"),
        F.sum("is_otif").cast("long").alias("otif_lines"),
        F.sum("is_on_time").cast("long").alias("on_time_lines"),
        F.sum("is_in_full").cast("long").alias("in_full_lines"),
        _mean("days_late").alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"),
        _mean("transit_days").alias("avg_transit_days"),
    )
    return g.select(
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.date_format("calendar_date", "MMMM").alias("month_name"),
        F.weekofyear("calendar_date").alias("week_of_year"),
        (F.weekday("calendar_date") + 1).alias("day_of_week"),
        (F.weekday("calendar_date") >= 5).alias("is_weekend"),
        "total_orders", "total_order_lines", "total_units_ordered", "total_units_shipped",
        "otif_lines", "on_time_lines", "in_full_lines",
        rate("otif_lines", "total_order_lines").alias("otif_rate"),
        rate("on_time_lines", "total_order_lines").alias("on_time_rate"),
        rate("in_full_lines", "total_order_lines").alias("in_full_rate"),
        "avg_days_late", "max_days_late", "avg_transit_days",
    )


def carrier_metrics(rows: DataFrame, carriers: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Carrier mart: shipped rows per carrier and promised delivery date.

    Like the marts below, it aggregates by code and joins names to the small
    result, so that no shuffle gathers all rows of a dominant carrier.
    """
    r = _dated(rows, start, end).where(F.col("shipment_id").isNotNull())
    g = r.groupBy("carrier_code", "promised_delivery_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_order_lines"),
        F.sum(F.col("shipped_qty").cast("long")).alias("total_units_shipped"),
        F.sum("is_otif").cast("long").alias("otif_lines"),
        F.sum("is_on_time").cast("long").alias("_on_time"),
        _mean("days_late").alias("avg_days_late"),
        _mean("transit_days").alias("avg_transit_days"),
    )
    return g.join(carriers, "carrier_code").select(
        "carrier_code", "carrier_name", "carrier_type", "promised_delivery_date",
        "total_orders", "total_order_lines", "total_units_shipped", "otif_lines",
        rate("otif_lines", "total_order_lines").alias("otif_rate"),
        rate("_on_time", "total_order_lines").alias("on_time_rate"),
        "avg_days_late", "avg_transit_days",
    )


def warehouse_metrics(rows: DataFrame, warehouses: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Warehouse mart: shipped rows per warehouse and promised delivery date."""
    r = _dated(rows, start, end).where(F.col("shipment_id").isNotNull())
    keys = ["warehouse_code", "warehouse_name", "country", "region", "city", "promised_delivery_date"]
    g = r.groupBy("warehouse_code", "promised_delivery_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_order_lines"),
        F.sum("is_otif").cast("long").alias("otif_lines"),
        F.sum("is_on_time").cast("long").alias("_on_time"),
        _mean("days_late").alias("avg_days_late"),
    )
    return g.join(warehouses, "warehouse_code").select(
        *keys, "total_orders", "total_order_lines", "otif_lines",
        rate("otif_lines", "total_order_lines").alias("otif_rate"),
        rate("_on_time", "total_order_lines").alias("on_time_rate"),
        "avg_days_late",
    )


def lane_metrics(rows: DataFrame, lanes: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Lane mart: shipped rows per lane (both countries and cities) and promised date."""
    r = _dated(rows, start, end).where(F.col("shipment_id").isNotNull())
    g = r.groupBy(*LANE_KEY, "promised_delivery_date").agg(
        F.count("*").alias("total_order_lines"),
        F.sum("is_otif").cast("long").alias("otif_lines"),
        _mean("days_late").alias("avg_days_late"),
        _mean("transit_days").alias("avg_transit_days"),
    )
    return g.join(lanes.select(*LANE_KEY, "distance_km"), LANE_KEY, "left").select(
        *LANE_KEY, lane_label("origin_city", "dest_city").alias("lane_name"), "distance_km",
        "promised_delivery_date", "total_order_lines", "otif_lines",
        rate("otif_lines", "total_order_lines").alias("otif_rate"),
        "avg_days_late", "avg_transit_days",
    )


def customer_metrics(
    rows: DataFrame, orders: DataFrame, customers: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Customer mart per segment, country, region (NULLs form groups) and promised date.

    Rows whose order is unknown drop out; shipped or not, every row counts.
    Rows are first summed up per customer and date: an order has one
    customer, so its distinct count stays exact when customers are added up.
    """
    o = orders.select("order_id", "customer_code")
    c = customers.select("customer_code", "customer_segment", "country", "region")
    r = _dated(rows, start, end).join(o, "order_id", "inner")
    per_customer = r.groupBy("customer_code", "promised_delivery_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum(F.col("ordered_qty").cast("long")).alias("units"),
        F.sum("is_otif").alias("otif"),
        F.sum("days_late").alias("late"),
        F.count("days_late").alias("dated"),
    )
    keys = ["customer_segment", "country", "region", "promised_delivery_date"]
    g = per_customer.join(c, "customer_code", "left").groupBy(*keys).agg(
        F.count("customer_code").alias("unique_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("lines").alias("total_order_lines"),
        F.sum("units").alias("total_units_ordered"),
        F.sum("otif").alias("otif_lines"),
        avg2(F.sum("late"), F.sum("dated")).alias("avg_days_late"),
    )
    return g.select(
        *keys, "unique_customers", "total_orders", "total_order_lines", "total_units_ordered", "otif_lines",
        rate("otif_lines", "total_order_lines").alias("otif_rate"), "avg_days_late",
    )


def service_level_metrics(
    rows: DataFrame, orders: DataFrame, levels: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Service-level mart per service level and promised date; unknown orders drop out."""
    o = orders.select("order_id", "service_level_code")
    r = _dated(rows, start, end).join(o, "order_id", "inner")
    keys = ["service_level_code", "service_level_name", "promised_days", "promised_delivery_date"]
    g = r.groupBy("service_level_code", "promised_delivery_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_order_lines"),
        F.sum("is_otif").cast("long").alias("otif_lines"),
        F.sum("is_on_time").cast("long").alias("_on_time"),
        _mean("days_late").alias("avg_days_late"),
        _mean("transit_days").alias("avg_transit_days"),
    )
    return g.join(levels, "service_level_code").select(
        *keys, "total_orders", "total_order_lines", "otif_lines",
        rate("otif_lines", "total_order_lines").alias("otif_rate"),
        rate("_on_time", "total_order_lines").alias("on_time_rate"),
        "avg_days_late", "avg_transit_days",
    )


def tracking_journey(facts: Facts, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Each stored event of a known shipment with date parts, shipment times and places.

    Events are the largest table and one long-running shipment can own a
    large share of them; the join on shipment id relies on adaptive
    execution to split such a skewed partition.
    """
    ev = facts.events.where(in_calendar("event_date", start, end))
    ship = (
        facts.shipments.select(
            "shipment_id", "shipment_created_at", "actual_ship_at", "carrier_code", "warehouse_code",
            lane_label("origin_city", "dest_city").alias("lane_name"),
        )
        .join(lookup(facts.carriers, "carrier_code", "carrier_name"), "carrier_code", "left")
        .join(lookup(facts.warehouses, "warehouse_code", "warehouse_name"), "warehouse_code", "left")
    )
    j = ev.join(ship, "shipment_id", "inner")
    return j.select(
        "shipment_id", "event_type", "event_time", "event_date",
        F.year("event_date").alias("year"), F.month("event_date").alias("month"),
        (F.weekday("event_date") + 1).alias("day_of_week"),
        F.hour("event_time").alias("event_hour"),
        "event_city", "event_country", "shipment_created_at", "actual_ship_at",
        "carrier_name", "warehouse_name", "lane_name",
        whole_hours_between("actual_ship_at", "event_time").alias("hours_since_ship"),
    )
