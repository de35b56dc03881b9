"""Datasets behind the delivery-performance dashboard panels.

Each panel reduces the order-line status to one row per order line and
group, then recomputes rates from counts (never averages of rates).  Windows
(ranks) only ever run over the small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import OTIF_TARGET, avg2, band, lane_label, lookup, rate
from otiflake.operators.loads import LANE_KEY, LINE_KEY


def executive_scorecard(
    status: DataFrame,
    shipment_lines: DataFrame,
    shipments: DataFrame,
    otif_target: float = OTIF_TARGET,
    late_target: int = 125,
) -> DataFrame:
    """One row: OTIF rate, distinct orders, average delivery days, late lines, target flags.

    Delivery days run from the earliest ship date of a line's shipments to
    its first delivery date, averaged over delivered lines that have both.
    """
    first_ship = (
        shipment_lines.select("shipment_id", *LINE_KEY)
        .join(shipments.select("shipment_id", "actual_ship_at"), "shipment_id", "inner")
        .groupBy(*LINE_KEY)
        .agg(F.min(F.to_date("actual_ship_at")).alias("_first_ship"))
    )
    s = status.join(first_ship, LINE_KEY, "left")
    delivered = F.to_date("actual_delivery_at")
    days = F.when(F.col("actual_delivery_at").isNotNull(), F.datediff(delivered, F.col("_first_ship")))
    g = s.agg(
        F.sum("is_otif").cast("long").alias("_otif"),
        F.count("*").alias("_lines"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_delivered"),
        F.count_if(delivered > F.col("promised_delivery_date")).alias("late_lines"),
    )
    otif = rate("_otif", "_lines")
    return g.select(
        otif.alias("otif_rate"),
        "total_orders",
        avg2("_days", "_delivered").alias("avg_delivery_days"),
        "late_lines",
        F.coalesce(otif >= F.lit(otif_target), F.lit(False)).alias("meets_otif_target"),
        (F.col("late_lines") <= F.lit(late_target)).alias("meets_late_target"),
    )


def otif_trend(status: DataFrame, target: float = OTIF_TARGET) -> DataFrame:
    """Daily OTIF rate per promised delivery date against the target, with a colour band."""
    g = (
        status.where(F.col("promised_delivery_date").isNotNull())
        .groupBy("promised_delivery_date")
        .agg(F.count("*").alias("order_lines"), F.sum("is_otif").cast("long").alias("otif_lines"))
    )
    r = rate("otif_lines", "order_lines")
    return g.select(
        "promised_delivery_date", "order_lines", "otif_lines", r.alias("otif_rate"),
        F.lit(float(target)).alias("target"), band(r, target).alias("band"),
    )


def _lines_per_group(status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, group: list[str]) -> DataFrame:
    """Shipped lines counted once per group: one row per (group, line) with its OTIF flag."""
    sl = shipment_lines.select("shipment_id", *LINE_KEY).join(shipments, "shipment_id", "inner")
    rows = sl.join(status.select(*LINE_KEY, "is_otif"), LINE_KEY, "inner")
    return rows.groupBy(*group, *LINE_KEY).agg(F.max("is_otif").alias("is_otif"))


def carrier_ranking(
    status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, carriers: DataFrame, target: float = OTIF_TARGET
) -> DataFrame:
    """Carriers by OTIF rate (each line once per carrier) with rank (ties share) and band."""
    ship = shipments.select("shipment_id", "carrier_code").join(
        lookup(carriers, "carrier_code", "carrier_name"), "carrier_code", "inner"
    )
    per_line = _lines_per_group(status, shipment_lines, ship, ["carrier_name"])
    g = per_line.groupBy("carrier_name").agg(
        F.count("*").alias("order_lines"), F.sum("is_otif").cast("long").alias("otif_lines")
    )
    g = g.withColumn("otif_rate", rate("otif_lines", "order_lines"))
    ranked = g.withColumn("rank", F.rank().over(Window.orderBy(F.col("otif_rate").desc())))
    return ranked.select(
        "carrier_name", "order_lines", "otif_lines", "otif_rate",
        F.col("rank").cast("int").alias("rank"), band("otif_rate", target).alias("band"),
    )


def worst_lanes(status: DataFrame, shipment_lines: DataFrame, shipments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lanes with the lowest OTIF rate, each line once per lane (a top-k report)."""
    ship = shipments.select("shipment_id", *LANE_KEY)
    per_line = _lines_per_group(status, shipment_lines, ship, LANE_KEY)
    g = per_line.groupBy(*LANE_KEY).agg(
        F.count("*").alias("order_lines"), F.sum("is_otif").cast("long").alias("otif_lines")
    )
    out = g.select(
        "origin_country", "dest_country", lane_label("origin_city", "dest_city").alias("lane_name"),
        "order_lines", "otif_lines", rate("otif_lines", "order_lines").alias("otif_rate"),
    )
    return out.orderBy("otif_rate", "lane_name", "origin_country", "dest_country").limit(k)


def _with_order(status: DataFrame, orders: DataFrame, cols: list[str]) -> DataFrame:
    return status.join(orders.select("order_id", *cols), "order_id", "inner")


def geo_performance(status: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """OTIF by customer country and region (NULLs form groups); unknown orders drop out.

    Lines are summed up per customer before they meet the customers.
    """
    per_customer = _with_order(status, orders, ["customer_code"]).groupBy("customer_code").agg(
        F.count("*").alias("lines"), F.sum("is_otif").alias("otif")
    )
    places = customers.select("customer_code", "country", "region")
    g = per_customer.join(places, "customer_code", "left").groupBy("country", "region").agg(
        F.sum("lines").alias("order_lines"), F.sum("otif").alias("otif_lines")
    )
    return g.withColumn("otif_rate", rate("otif_lines", "order_lines"))


def service_level_split(status: DataFrame, orders: DataFrame) -> DataFrame:
    """OTIF, on-time and in-full rates per service level; unknown orders drop out."""
    s = _with_order(status, orders, ["service_level_code"])
    g = s.groupBy("service_level_code").agg(
        F.count("*").alias("order_lines"),
        F.sum("is_otif").cast("long").alias("otif_lines"),
        F.sum("is_on_time").cast("long").alias("_on_time"),
        F.sum("is_in_full").cast("long").alias("_in_full"),
    )
    return g.select(
        "service_level_code", "order_lines", "otif_lines",
        rate("otif_lines", "order_lines").alias("otif_rate"),
        rate("_on_time", "order_lines").alias("on_time_rate"),
        rate("_in_full", "order_lines").alias("in_full_rate"),
    )


def drill_down(
    detail: DataFrame,
    carrier_name: str | None = None,
    lane_name: str | None = None,
    customer_country: str | None = None,
    service_level_code: str | None = None,
    promised_from: str | None = None,
    promised_to: str | None = None,
) -> DataFrame:
    """The delivery rows behind a dashboard selection; absent filters select everything.

    Filters compare exactly and are plain predicates, so Spark pushes them
    as far down the detail's plan as its joins allow.
    """
    cond = F.lit(True)
    for col, val in [
        ("carrier_name", carrier_name),
        ("lane_name", lane_name),
        ("customer_country", customer_country),
        ("service_level_code", service_level_code),
    ]:
        if val is not None:
            cond = cond & (F.col(col) == F.lit(val))
    if promised_from is not None:
        cond = cond & (F.col("promised_delivery_date") >= F.lit(promised_from).cast("date"))
    if promised_to is not None:
        cond = cond & (F.col("promised_delivery_date") <= F.lit(promised_to).cast("date"))
    return detail.where(cond).select(
        "order_id", "line_number", "shipment_id", "carrier_name", "lane_name", "customer_country",
        "service_level_code", "promised_delivery_date", "delivery_status", "lateness_bucket",
    )
