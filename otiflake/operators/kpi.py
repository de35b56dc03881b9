"""On-time in-full (OTIF) results per order line and their roll-ups.

The core result is :func:`order_line_status`: exactly one row per order line
with its shipped quantity, first delivery, promised date and three 0/1 flags.
Everything else aggregates it, alone or fanned out again through shipment
lines to carriers, lanes and warehouses.

Shape of the plan: events are reduced to one row per shipment *before* they
meet shipment lines, and shipment lines to one row per order line *before*
they meet order lines and promises, so no join ever multiplies event rows by
line rows.  Order lines, fulfilment and promises all share the (order id,
line number) key, so their two left joins are co-partitioned and cost one
shuffle of each input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import CALENDAR_END, CALENDAR_START, flag, in_calendar, lane_label, lookup, rate
from otiflake.operators.loads import LINE_KEY

DELIVERED = "DELIVERED"


def first_delivery(events: DataFrame) -> DataFrame:
    """Earliest DELIVERED event per shipment (event type compared exactly)."""
    return (
        events.where(F.col("event_type") == F.lit(DELIVERED))
        .groupBy("shipment_id")
        .agg(F.min("event_time").alias("delivered_at"))
    )


def line_fulfilment(shipment_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order line: earliest delivery over all its shipments and total shipped quantity.

    A line split over shipments is on time if its first delivered shipment is,
    and its quantity counts shipments that never arrived.
    """
    joined = shipment_lines.join(deliveries, "shipment_id", "left")
    return joined.groupBy(*LINE_KEY).agg(
        F.min("delivered_at").alias("actual_delivery_at"),
        F.sum(F.col("shipped_qty").cast("long")).alias("total_shipped_qty"),
    )


STATUS_COLUMNS = [
    *LINE_KEY, "ordered_qty", "total_shipped_qty", "actual_delivery_at", "promised_delivery_date",
    "is_on_time", "is_in_full", "is_otif",
]


def order_line_status(
    order_lines: DataFrame,
    fulfilment: DataFrame,
    promises: DataFrame,
    line_columns: tuple[str, ...] = (),
    promise_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per order line with on-time, in-full and OTIF flags (never NULL).

    On time: the delivery's date is on or before the promised delivery date.
    In full: shipped quantity at least the ordered quantity.  Missing
    shipments, deliveries or promises give 0.  ``line_columns`` and
    ``promise_columns`` carry more attributes of the line and its promise
    along, so later steps need not read those tables a second time.
    """
    lines = order_lines.select(*LINE_KEY, "ordered_qty", *line_columns)
    prom = promises.select(*LINE_KEY, "promised_delivery_date", *promise_columns)
    j = lines.join(fulfilment, LINE_KEY, "left").join(prom, LINE_KEY, "left")
    on_time = flag(F.to_date("actual_delivery_at") <= F.col("promised_delivery_date"))
    in_full = flag(F.col("total_shipped_qty") >= F.col("ordered_qty"))
    return j.select(
        *LINE_KEY,
        "ordered_qty",
        "total_shipped_qty",
        "actual_delivery_at",
        "promised_delivery_date",
        on_time.alias("is_on_time"),
        in_full.alias("is_in_full"),
        (on_time * in_full).alias("is_otif"),
        *line_columns,
        *promise_columns,
    )


def daily_otif(status: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Per promised delivery date in the calendar: lines, OTIF lines and OTIF rate.

    Lines without a promise, or promised outside the calendar, drop out.
    """
    s = status.where(in_calendar("promised_delivery_date", start, end))
    g = s.groupBy("promised_delivery_date").agg(
        F.count("*").alias("order_lines"), F.sum("is_otif").cast("long").alias("otif_lines")
    )
    return g.withColumn("otif_rate", rate("otif_lines", "order_lines"))


def first_days_otif(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest promised dates of a daily OTIF result, ascending (a top-n report)."""
    return daily.orderBy("promised_delivery_date").limit(n)


def shipped_line_rows(status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Order-line status fanned out to one row per (line, known shipment).

    Unshipped lines and shipment lines of unknown shipments drop out.  The
    shipment side is joined first (on shipment id), then the result meets the
    per-line status on the line key.
    """
    sl = shipment_lines.select("shipment_id", *LINE_KEY).join(shipments, "shipment_id", "inner")
    return sl.join(status, LINE_KEY, "inner")


def _performance(rows: DataFrame, group: list[str], distinct_lines: bool) -> DataFrame:
    """Distinct lines, OTIF sum and ratio per group.

    First aggregated to one row per (group, line) -- keyed by the line, so a
    hot group (one dominant carrier) is spread over many tasks -- and only
    then to one row per group.  The OTIF sum counts line-shipment rows unless
    ``distinct_lines`` is set, in which case each line counts once per group.
    """
    per_line = rows.groupBy(*group, *LINE_KEY).agg(
        F.sum("is_otif").cast("long").alias("_otif_rows"),
        F.max("is_otif").cast("long").alias("_otif_once"),
    )
    otif = "_otif_once" if distinct_lines else "_otif_rows"
    g = per_line.groupBy(*group).agg(
        F.count("*").alias("order_lines"), F.sum(otif).cast("long").alias("otif_lines")
    )
    return g.withColumn("otif_rate", rate("otif_lines", "order_lines"))


def carrier_performance(
    status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, carriers: DataFrame, distinct_lines: bool = False,
    shipped: DataFrame | None = None,
) -> DataFrame:
    """Per carrier name: distinct shipped lines, OTIF sum over line-shipment rows, ratio.

    By default a line on two shipments of one carrier counts twice in the
    OTIF sum but once in the line count, so the ratio can exceed 1; set
    ``distinct_lines`` to count each line once per carrier.  ``shipped`` gives
    the rows of :func:`shipped_line_rows` if they are stored already.
    """
    shipped = shipped or shipped_line_rows(status, shipment_lines, shipments.select("shipment_id", "carrier_code"))
    rows = shipped.join(lookup(carriers, "carrier_code", "carrier_name"), "carrier_code")
    return _performance(rows, ["carrier_name"], distinct_lines)


def lane_performance(
    status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, distinct_lines: bool = False,
    shipped: DataFrame | None = None,
) -> DataFrame:
    """Per lane label ``origin → dest`` (countries ignored): the carrier measures."""
    shipped = shipped or shipped_line_rows(status, shipment_lines, shipments.select("shipment_id", "origin_city", "dest_city"))
    rows = shipped.withColumn("lane", lane_label("origin_city", "dest_city"))
    return _performance(rows, ["lane"], distinct_lines)


def warehouse_performance(
    status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, warehouses: DataFrame, distinct_lines: bool = False,
    shipped: DataFrame | None = None,
) -> DataFrame:
    """Per warehouse name: the carrier measures."""
    shipped = shipped or shipped_line_rows(status, shipment_lines, shipments.select("shipment_id", "warehouse_code"))
    rows = shipped.join(lookup(warehouses, "warehouse_code", "warehouse_name"), "warehouse_code")
    return _performance(rows, ["warehouse_name"], distinct_lines)


def performance_leaderboard(
    status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Carriers and warehouses with their performance, each ranked by descending OTIF rate then name.

    The shipped lines are built once and count under their carrier and their
    warehouse.  The ranking runs over one row per carrier or warehouse.
    """
    ship = (
        shipments.select("shipment_id", "carrier_code", "warehouse_code")
        .join(lookup(carriers, "carrier_code", "carrier_name"), "carrier_code", "left")
        .join(lookup(warehouses, "warehouse_code", "warehouse_name"), "warehouse_code", "left")
    )
    entity = lambda kind: F.struct(F.lit(kind).alias("entity_type"), F.col(f"{kind}_name").alias("entity_name"))
    rows = shipped_line_rows(status, shipment_lines, ship).select(*LINE_KEY, "is_otif", F.inline(F.array(entity("carrier"), entity("warehouse"))))
    performance = _performance(rows.where("entity_name is not null"), ["entity_type", "entity_name"], distinct_lines=False)
    order = Window.partitionBy("entity_type").orderBy(F.col("otif_rate").desc(), F.col("entity_name").asc())
    return performance.withColumn("position", F.row_number().over(order))
