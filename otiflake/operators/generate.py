"""Deterministic sample drops and milestone backfill.

The generators build staging drops of any size with integer arithmetic on
ids -- no randomness, so the same inputs always give the same rows -- and run
as ordinary distributed Spark jobs (``spark.range``, ``explode``, joins to
small master lists).  ``backfill_milestones`` completes tracking histories
with the standard milestones; it invents deliveries, so it is never part of
the daily load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from otiflake.functions import broadcast_if_small

# Hours after the ship time of each standard milestone, and where it happens.
MILESTONES = [
    ("PICKED_UP", 0, "origin"),
    ("IN_TRANSIT", 4, "origin"),
    ("AT_HUB", 12, "hub"),
    ("OUT_FOR_DELIVERY", 24, "destination"),
    ("DELIVERED", 28, "destination"),
]
HUB_CITY = "Distribution Hub"
# Minutes between a backfilled milestone and its ingestion (DELIVERED: none).
BACKFILL_INGEST_LAG_MINUTES = 5


def _hours(ts: Column, hours: Column | int) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", h, ts)


def delivery_delay_hours(shipment_id: Column) -> Column:
    """Extra hours before delivery: 24 when ``id mod 100`` is 85-94, 48 when 95 or more."""
    m = shipment_id % 100
    return F.when(m >= 95, 48).when(m >= 85, 24).otherwise(0)


def _milestone_rows(ship_at: Column, shipment_id: Column) -> Column:
    """An array of the five milestone structs of one shipment (exploded by the caller)."""
    items = []
    for event_type, hours, place in MILESTONES:
        extra = delivery_delay_hours(shipment_id) if event_type == "DELIVERED" else F.lit(0)
        when = _hours(ship_at, F.lit(hours) + extra)
        if place == "origin":
            city, country = F.col("origin_city"), F.col("origin_country")
        elif place == "hub":
            city, country = F.lit(HUB_CITY), F.col("dest_country")
        else:
            city, country = F.col("dest_city"), F.col("dest_country")
        items.append(
            F.struct(
                F.lit(event_type).alias("event_type"),
                when.alias("event_time"),
                city.alias("event_city"),
                country.alias("event_country"),
            )
        )
    return F.array(*items)


def gen_orders(
    spark: SparkSession, start: str, end: str, orders_per_day: int, customers: int = 75
) -> DataFrame:
    """Staged orders for every day of ``[start, end]`` at a fixed number per day.

    Order ``n`` (from 1) of day ``d`` (days since ``start``) gets id
    ``yyyymmdd * 10^w + n`` (``w`` wide enough for ``orders_per_day``),
    customer ``CUST_`` + ``1 + (7n + 13d) mod customers``, STANDARD when
    ``(n + d) mod 10 < 7`` else EXPRESS, and a creation time of
    ``21600 + (1234n + 5678d) mod 57600`` seconds after midnight.  There is
    no cap on orders per day.
    """
    from datetime import date

    n_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    width = max(4, len(str(orders_per_day)))
    pad = max(3, len(str(customers)))
    ids = spark.range(0, max(n_days, 0) * orders_per_day)
    d = (F.col("id") / orders_per_day).cast("long")
    n = F.col("id") % orders_per_day + 1
    day = F.date_add(F.lit(start).cast("date"), d.cast("int"))
    ymd = (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")
    secs = F.lit(21600) + (F.lit(1234) * n + F.lit(5678) * d) % 57600
    created = F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz"))
    return ids.select(
        (ymd * F.lit(10**width) + n).alias("order_id"),
        F.concat(F.lit("CUST_"), F.lpad(((F.lit(7) * n + F.lit(13) * d) % customers + 1).cast("string"), pad, "0")).alias(
            "customer_code"
        ),
        F.when((n + d) % 10 < 7, "STANDARD").otherwise("EXPRESS").alias("service_level_code"),
        created.alias("order_created_at"),
        F.lit("CLOSED").alias("order_status"),
        day.alias("run_date"),
    )


def gen_order_lines(stg_orders: DataFrame) -> DataFrame:
    """One to four lines per distinct staged order row, with deterministic SKU and quantity.

    Line count by ``order_id mod 10``: 0-4 one, 5-7 two, 8 three, 9 four.
    Line ``k``: SKU ``SKU_`` + 3 digits of ``(7 id + 13k) mod 150 + 1``,
    quantity ``(3 id + 17k) mod 20 + 1``.
    """
    rows = stg_orders.select("order_id", "order_created_at", "run_date").distinct()
    m = F.col("order_id") % 10
    count = F.when(m <= 4, 1).when(m <= 7, 2).when(m == 8, 3).otherwise(4)
    lines = rows.select("*", F.explode(F.sequence(F.lit(1), count)).alias("line_number"))
    k = F.col("line_number").cast("long")
    sku = F.concat(F.lit("SKU_"), F.lpad(((F.lit(7) * F.col("order_id") + F.lit(13) * k) % 150 + 1).cast("string"), 3, "0"))
    qty = ((F.lit(3) * F.col("order_id") + F.lit(17) * k) % 20 + 1).cast("int")
    return lines.select(
        "order_id",
        F.col("line_number").cast("int").alias("line_number"),
        sku.alias("sku"),
        qty.alias("ordered_qty"),
        F.lit("CLOSED").alias("line_status"),
        F.col("order_created_at").alias("order_line_created_at"),
        "run_date",
    )


def derive_promises(stg_order_lines: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """A promise for every staged line whose order is staged on the same run date.

    Ship on the order date plus ``line_number mod 2`` days; deliver one day
    later for EXPRESS (exact code), three otherwise -- fixed offsets, not
    the service-level master.
    """
    lines = stg_order_lines.select("order_id", "line_number", "run_date").distinct()
    orders = stg_orders.groupBy("order_id", "run_date").agg(
        F.max(F.struct("order_created_at", "service_level_code")).alias("_o")
    )
    j = lines.join(orders, ["order_id", "run_date"], "inner")
    ship = F.date_add(F.to_date("_o.order_created_at"), (F.col("line_number") % 2).cast("int"))
    days = F.when(F.col("_o.service_level_code") == "EXPRESS", 1).otherwise(3)
    return j.select(
        "order_id",
        "line_number",
        ship.alias("promised_ship_date"),
        F.date_add(ship, days).alias("promised_delivery_date"),
        F.col("_o.order_created_at").alias("promise_updated_at"),
        "run_date",
    )


def _numbered(master: DataFrame, order_by: str, alias: str) -> DataFrame:
    """Master rows numbered 0.. in ``order_by`` order (masters are small, fixed lists)."""
    return master.withColumn(alias, F.row_number().over(Window.orderBy(order_by)) - 1)


def gen_shipments(
    stg_orders: DataFrame, warehouse_master: DataFrame, carrier_master: DataFrame, destination_cities: DataFrame
) -> DataFrame:
    """One staged shipment per distinct staged order row; same-city pairs get none.

    With order id ``i``: shipment ``10 i + 1``; warehouse and carrier are
    entry ``i mod size`` of their masters (by code), the destination entry
    ``i mod size`` of the delivery cities (by city); created ``2 + i mod 6``
    and shipped ``3 + i mod 5`` hours after the order; distance
    ``80 + i mod 371`` km.  The three lists are master tables of a few
    dozen rows, counted first and joined by computed index.
    """
    wh = _numbered(warehouse_master, "warehouse_code", "_wi")
    ca = _numbered(carrier_master, "carrier_code", "_ci")
    de = _numbered(destination_cities, "city", "_di")
    n_wh, n_ca, n_de = warehouse_master.count(), carrier_master.count(), destination_cities.count()
    o = stg_orders.select("order_id", "order_created_at", "run_date").distinct()
    i = F.col("order_id")
    o = o.select("*", (i % n_wh).alias("_wi"), (i % n_ca).alias("_ci"), (i % n_de).alias("_di"))
    j = (
        o.join(broadcast_if_small(wh.select("_wi", "warehouse_code", "country", "region", "city"), n_wh), "_wi")
        .join(broadcast_if_small(ca.select("_ci", "carrier_code"), n_ca), "_ci")
        .join(
            broadcast_if_small(
                de.select("_di", F.col("city").alias("_dcity"), F.col("region").alias("_dregion"),
                          F.col("country").alias("_dcountry")),
                n_de,
            ),
            "_di",
        )
    )
    j = j.where(~((F.col("country") == F.col("_dcountry")) & (F.col("city") == F.col("_dcity"))))
    return j.select(
        (F.lit(10) * i + 1).alias("shipment_id"),
        "carrier_code",
        "warehouse_code",
        F.col("country").alias("origin_country"),
        F.col("region").alias("origin_region"),
        F.col("city").alias("origin_city"),
        F.col("_dcountry").alias("dest_country"),
        F.col("_dregion").alias("dest_region"),
        F.col("_dcity").alias("dest_city"),
        (F.lit(80) + i % 371).cast("decimal(8,2)").alias("distance_km"),
        _hours(F.col("order_created_at"), (F.lit(2) + i % 6).cast("int")).alias("shipment_created_at"),
        _hours(F.col("order_created_at"), (F.lit(3) + i % 5).cast("int")).alias("actual_ship_at"),
        "run_date",
    )


def gen_shipment_lines(stg_order_lines: DataFrame, stg_shipments: DataFrame) -> DataFrame:
    """Ship the full staged quantity of each distinct line whose order's shipment is staged that day."""
    lines = stg_order_lines.distinct().select("order_id", "line_number", "ordered_qty", "run_date")
    lines = lines.withColumn("shipment_id", F.lit(10) * F.col("order_id") + 1)
    ships = stg_shipments.select("shipment_id", "run_date")
    shipped = lines.join(ships, ["shipment_id", "run_date"], "left_semi")
    return shipped.select("shipment_id", "order_id", "line_number", F.col("ordered_qty").alias("shipped_qty"), "run_date")


def gen_tracking_events(stg_shipments: DataFrame) -> DataFrame:
    """Five milestone events per distinct staged shipment row with a ship time.

    Ingestion is stamped at the event time; the drop is the shipment row's.
    """
    rows = stg_shipments.where(F.col("actual_ship_at").isNotNull()).distinct()
    ev = rows.select("shipment_id", "run_date", F.explode(_milestone_rows(F.col("actual_ship_at"), F.col("shipment_id"))).alias("m"))
    return ev.select(
        "shipment_id",
        "m.event_type",
        "m.event_time",
        "m.event_city",
        "m.event_country",
        F.col("m.event_time").alias("ingested_at"),
        "run_date",
    )


MILESTONE_COLUMNS = ["shipment_id", "event_type", "event_time", "ingested_at", "event_city", "event_country"]


def backfill_milestones(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Standard milestones each shipped shipment lacks (exact type match); only the added rows.

    Milestones are ingested five minutes after they happen, DELIVERED at its
    event time.  Stored events are first reduced to one row per shipment that
    tells which milestones it has -- a map-side aggregation that collapses a very
    long history -- so shipments are joined before they are made into events.
    """
    shipped = shipments.where(F.col("actual_ship_at").isNotNull())
    types = [event_type for event_type, _, _ in MILESTONES]
    present = events.where(F.col("event_type").isin(types)).groupBy("shipment_id").agg(
        *[F.bool_or(F.col("event_type") == t).alias(f"_{t}") for t in types]
    )
    stored = F.array(*[F.coalesce(F.col(f"_{t}"), F.lit(False)) for t in types])
    lacking = F.filter(_milestone_rows(F.col("actual_ship_at"), F.col("shipment_id")), lambda m, i: ~F.get(stored, i))
    missing = shipped.join(present, "shipment_id", "left").select("shipment_id", F.explode(lacking).alias("m")).select("shipment_id", "m.*")
    lag = F.when(F.col("event_type") == "DELIVERED", F.col("event_time")).otherwise(
        F.timestamp_add("MINUTE", F.lit(BACKFILL_INGEST_LAG_MINUTES), F.col("event_time"))
    )
    return missing.withColumn("ingested_at", lag).select(*MILESTONE_COLUMNS)
