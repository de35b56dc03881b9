"""Verification reports and approximate summaries.

Row counts and milestone completeness verify a load; the sketches answer
"how many customers" and "how long in transit" per group with bounded error
and bounded memory per group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import hours_between, rate
from otiflake.operators.loads import LINE_KEY


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows (repeats included)."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def events_by_type(events: DataFrame) -> DataFrame:
    """Stored events per exact event type, ordered by type (code-point order)."""
    return events.groupBy("event_type").agg(F.count("*").alias("event_count")).orderBy("event_type")


def approx_daily_customers(
    order_lines: DataFrame, promises: DataFrame, orders: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct customers with a promised line of a known order, per promised date.

    Uses a HyperLogLog sketch per date (``hll_sketch_agg``): partial sketches
    merge map-side, so a date holding a third of all lines costs one small
    sketch per task, not a set of its customers.  With ``lg_config_k = 14``
    the relative error is about 0.8% and small counts are exact.
    """
    lines = order_lines.select(*LINE_KEY).join(promises.select(*LINE_KEY, "promised_delivery_date"), LINE_KEY, "inner")
    rows = lines.join(orders.select("order_id", "customer_code"), "order_id", "inner")
    g = rows.groupBy("promised_delivery_date").agg(F.hll_sketch_agg("customer_code", lg_config_k).alias("_sketch"))
    return g.select("promised_delivery_date", F.hll_sketch_estimate("_sketch").cast("long").alias("approx_customers"))


def transit_time_quantiles(shipments: DataFrame, deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ship-to-first-delivery hours per carrier and lane.

    ``percentile_approx`` returns observed values with rank error at most
    ``1/accuracy`` of the group size; its summaries merge map-side.
    """
    j = shipments.where(F.col("actual_ship_at").isNotNull()).join(deliveries, "shipment_id", "inner")
    j = j.withColumn("transit_hours", hours_between("actual_ship_at", "delivered_at"))
    g = j.groupBy("carrier_code", "origin_city", "dest_city").agg(
        F.count("*").alias("shipments"),
        F.percentile_approx("transit_hours", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "carrier_code", "origin_city", "dest_city", "shipments",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
    )


def carrier_lateness_profile(rows: DataFrame) -> DataFrame:
    """Per carrier and lateness bucket: delivered lines and their share of the carrier's deliveries.

    Built on the delivery rows; a line counts once per carrier even when two
    of its shipments travelled with that carrier.  The share is rounded
    half-up to 4 places; the window runs over the aggregated result only.
    """
    delivered = rows.where(F.col("shipment_id").isNotNull() & F.col("actual_delivery_at").isNotNull())
    per_line = delivered.select("carrier_code", *LINE_KEY, "lateness_bucket").distinct()
    g = per_line.groupBy("carrier_code", "lateness_bucket").agg(F.count("*").alias("delivered_lines"))
    total = F.sum("delivered_lines").over(Window.partitionBy("carrier_code"))
    return g.withColumn("share", rate(F.col("delivered_lines"), total))


# Lag buckets, in days from the event's date to its ingestion date.
INGEST_LAG_BUCKETS = [("before event", None, -1), ("same day", 0, 0), ("1-2 days", 1, 2),
                      ("3-15 days", 3, 15), ("16+ days", 16, None)]


def event_ingest_lag(stg_tracking_events: DataFrame) -> DataFrame:
    """Per drop and lag bucket: staged events by days between the event and its ingestion.

    Shows how far back a drop reaches, which is what the load's look-back
    window must cover; "before event" counts scans stamped after ingestion.
    """
    lag = F.datediff(F.to_date("ingested_at"), F.to_date("event_time"))
    bucket = None
    for label, lo, hi in INGEST_LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    tagged = stg_tracking_events.select("run_date", bucket.alias("lag_bucket"))
    return tagged.groupBy("run_date", "lag_bucket").agg(F.count("*").alias("events"))
