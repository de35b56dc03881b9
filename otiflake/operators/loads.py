"""Incremental loads of staging drops into dimensions and facts, set-based.

Every load here is defined as "apply each drop in ascending ``run_date`` to
the table": upserts let the latest applicable drop win, inserts-only let the
earliest win.  Folding day by day would need one Spark job per drop; instead
each load is one grouped aggregation on the business key that picks the
winning drop directly, so a whole history of drops costs one shuffle on the
key no matter how many days it spans.  Loading a single drop on top of
existing tables is the same computation with the stored rows as the oldest
drop (see :mod:`otiflake.plans.warehouse`).

All functions take and return lazy DataFrames in business-key form: facts are
keyed by order id, (order id, line number), shipment id, and so on.  Surrogate
ids are assigned only when a warehouse is persisted
(:func:`otiflake.operators.keys.assign_keys`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import avg2

LINE_KEY = ["order_id", "line_number"]
LANE_KEY = ["origin_country", "origin_city", "dest_country", "dest_city"]
EVENT_KEY = ["shipment_id", "event_type", "event_time"]


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = ("run_date",),
) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the greatest ``order``.

    Implemented as ``max(struct(order..., values...))``, a hash aggregate with
    map-side partial aggregation, so a key repeated across many drops is
    reduced before the shuffle.  Rows that tie on ``order`` but differ in
    their values resolve to the greatest values (NULL lowest), which keeps the
    result independent of partitioning.
    """
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *values]])).alias("_w")
    return df.groupBy(*key).agg(packed).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in values]
    )


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def _code_dimension(
    master: DataFrame,
    staged_codes: DataFrame,
    code: str,
    name: str,
    attributes: Sequence[str],
    preserve_names: bool = False,
) -> DataFrame:
    """Master rows upserted with every staged code; staged codes are named by the code.

    A code new to the master is inserted with NULL attributes.  Unless
    ``preserve_names`` is set, the load overwrites the name of every staged
    code with the code itself, as the daily load always did.
    """
    staged = staged_codes.where(F.col(code).isNotNull()).select(code).distinct()
    staged = staged.withColumn("_staged", F.lit(True))
    m = master.select(code, name, *attributes)
    joined = m.join(staged, code, "full")
    if preserve_names:
        name_col = F.coalesce(F.col(name), F.col(code))
    else:
        name_col = F.when(F.col("_staged"), F.col(code)).otherwise(F.col(name))
    return joined.select(code, name_col.alias(name), *attributes)


def load_customers(customer_master: DataFrame, stg_orders: DataFrame, preserve_names: bool = False) -> DataFrame:
    """Customer dimension: the master plus every staged non-NULL code (exact text)."""
    return _code_dimension(
        customer_master,
        stg_orders.select("customer_code"),
        "customer_code",
        "customer_name",
        ["customer_segment", "country", "region"],
        preserve_names,
    )


def load_products(product_master: DataFrame, stg_order_lines: DataFrame, preserve_names: bool = False) -> DataFrame:
    """Product dimension: the master plus every staged non-NULL SKU (exact text)."""
    return _code_dimension(
        product_master,
        stg_order_lines.select("sku"),
        "sku",
        "product_name",
        ["product_category", "uom"],
        preserve_names,
    )


def load_warehouses(warehouse_master: DataFrame, stg_shipments: DataFrame, preserve_names: bool = False) -> DataFrame:
    """Warehouse dimension: the master plus every staged warehouse code."""
    return _code_dimension(
        warehouse_master,
        stg_shipments.select("warehouse_code"),
        "warehouse_code",
        "warehouse_name",
        ["country", "region", "city"],
        preserve_names,
    )


def load_carriers(carrier_master: DataFrame, stg_shipments: DataFrame, preserve_names: bool = False) -> DataFrame:
    """Carrier dimension: the master plus every staged carrier code."""
    return _code_dimension(
        carrier_master,
        stg_shipments.select("carrier_code"),
        "carrier_code",
        "carrier_name",
        ["carrier_type"],
        preserve_names,
    )


def service_levels(service_level_master: DataFrame) -> DataFrame:
    """Service-level dimension: seeded from the master only, never from drops."""
    return service_level_master.select("service_level_code", "service_level_name", "promised_days")


def staged_lanes(stg_shipments: DataFrame) -> DataFrame:
    """Per lane key, the regions and distance of the last drop's highest shipment id."""
    return latest_per_key(
        stg_shipments,
        LANE_KEY,
        ["origin_region", "dest_region", "distance_km"],
        order=("run_date", "shipment_id"),
    )


def load_lanes(lane_network: DataFrame, stg_shipments: DataFrame) -> DataFrame:
    """Lane dimension: the seeded network with staged lanes inserted or overwritten.

    A staged lane overwrites both regions and the distance, NULLs included;
    a lane never staged keeps its seeded values.
    """
    staged = staged_lanes(stg_shipments).withColumn("_staged", F.lit(True))
    seeded = lane_network.select(*LANE_KEY, "origin_region", "dest_region", "distance_km")
    s = staged.alias("s")
    n = seeded.alias("n")
    joined = n.join(s, LANE_KEY, "full")

    def pick(c: str) -> Column:
        return F.when(F.col("s._staged"), F.col(f"s.{c}")).otherwise(F.col(f"n.{c}")).alias(c)

    return joined.select(
        "origin_country",
        pick("origin_region"),
        "origin_city",
        "dest_country",
        pick("dest_region"),
        "dest_city",
        pick("distance_km"),
    )


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

ORDER_VALUES = ["customer_code", "service_level_code", "order_created_at", "order_status"]
LINE_VALUES = ["sku", "ordered_qty", "line_status", "order_line_created_at"]
PROMISE_VALUES = ["promised_ship_date", "promised_delivery_date", "promise_updated_at"]
SHIPMENT_VALUES = [
    "carrier_code",
    "warehouse_code",
    "origin_country",
    "origin_city",
    "dest_country",
    "dest_city",
    "shipment_created_at",
    "actual_ship_at",
]


def loadable_orders(stg_orders: DataFrame, service_level_master: DataFrame) -> DataFrame:
    """Staged order rows whose customer is named and whose service level is a master code."""
    codes = service_level_master.select("service_level_code").distinct()
    return stg_orders.where(F.col("customer_code").isNotNull()).join(codes, "service_level_code", "left_semi")


def load_orders(stg_orders: DataFrame, service_level_master: DataFrame) -> DataFrame:
    """Orders fact: per order id the values of its latest loadable drop.

    A row with a NULL customer or a service level unknown to the master is
    dropped for that drop only (see :func:`dropped_lookup_rows`).
    """
    latest = latest_per_key(loadable_orders(stg_orders, service_level_master), ["order_id"], ORDER_VALUES)
    return latest.withColumn("created_date", F.to_date("order_created_at"))


def loadable_lines(stg_order_lines: DataFrame) -> DataFrame:
    """Staged order-line rows that can load: those naming a SKU."""
    return stg_order_lines.where(F.col("sku").isNotNull())


def load_order_lines(stg_order_lines: DataFrame) -> DataFrame:
    """Order-lines fact: per (order, line number) the values of its latest loadable drop."""
    latest = latest_per_key(loadable_lines(stg_order_lines), LINE_KEY, LINE_VALUES)
    return latest.withColumn("created_date", F.to_date("order_line_created_at"))


def first_line_drops(stg_order_lines: DataFrame) -> DataFrame:
    """Per order line, the first drop in which it was staged as loadable."""
    return loadable_lines(stg_order_lines).groupBy(*LINE_KEY).agg(F.min("run_date").alias("line_first_run"))


def applicable(child: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """Child rows whose order line was loadable in the same or an earlier drop.

    Promises and shipment lines resolve their order line when they load; a
    row for a line not yet known is silently dropped for that drop.
    """
    first = first_line_drops(stg_order_lines)
    return child.join(first, LINE_KEY, "inner").where(F.col("run_date") >= F.col("line_first_run")).drop(
        "line_first_run"
    )


def load_promises(stg_promises: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """Promises fact: one active promise per line, the latest applied drop winning.

    The promise's own ``promise_updated_at`` plays no part, so an older
    promise loaded later replaces a newer one (see :func:`promise_reversions`).
    """
    return latest_per_key(applicable(stg_promises, stg_order_lines), LINE_KEY, PROMISE_VALUES)


def load_shipments(stg_shipments: DataFrame) -> DataFrame:
    """Shipments fact: per shipment id every column from its latest drop.

    A re-sent shipment with a NULL ship time erases the stored one.
    """
    latest = latest_per_key(stg_shipments, ["shipment_id"], SHIPMENT_VALUES)
    return latest.withColumn("created_date", F.to_date("shipment_created_at"))


def load_shipment_lines(stg_shipment_lines: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """Shipment-lines fact: per (shipment, order, line) the latest applied quantity.

    Quantities are replaced, not added.  The join to the line's first drop
    shuffles on (order, line); the following aggregation is keyed by a
    superset of those columns, so Spark reuses that partitioning.
    """
    applied = applicable(stg_shipment_lines, stg_order_lines)
    return latest_per_key(applied, ["order_id", "line_number", "shipment_id"], ["shipped_qty"]).select(
        "shipment_id", "order_id", "line_number", "shipped_qty"
    )


def classify_events(stg_tracking_events: DataFrame, reprocess_days: int = 3, key: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Tag each staged event with what the insert-only load does with it.

    ``load_outcome`` is ``too_old`` (dated before ``run_date - R + 1``),
    ``future`` (dated after ``run_date``), ``already_stored`` (its key was
    stored by an earlier drop) or ``loaded``.  The earliest drop holding an
    in-window row of a key stores all of its in-window rows for that key.
    ``key`` may name further columns that follow from the event key, by which the
    rows are dealt already.
    """
    ev_date = F.to_date("event_time")
    lo = F.date_sub(F.col("run_date"), reprocess_days - 1)
    in_window = (ev_date >= lo) & (ev_date <= F.col("run_date"))
    tagged = stg_tracking_events.withColumn("_in_window", in_window)
    first = F.min(F.when(F.col("_in_window"), F.col("run_date"))).over(Window.partitionBy(*key))
    outcome = (
        F.when(ev_date < lo, "too_old")
        .when(ev_date > F.col("run_date"), "future")
        .when(F.col("run_date") > F.col("_first_run"), "already_stored")
        .otherwise("loaded")
    )
    return (
        tagged.withColumn("_first_run", first)
        .withColumn("load_outcome", outcome)
        .drop("_in_window", "_first_run")
    )


def events_in_window(stg_tracking_events: DataFrame, reprocess_days: int = 3) -> DataFrame:
    """The staged events dated inside their drop's look-back window."""
    dated = F.to_date("event_time")
    outside = (dated < F.date_sub("run_date", reprocess_days - 1)) | (dated > F.col("run_date"))
    return stg_tracking_events.where(~F.coalesce(outside, F.lit(False)))


def new_events(stg_tracking_events: DataFrame, reprocess_days: int = 3) -> DataFrame:
    """The staged events that load; those outside their drop's window are left out before any are compared."""
    return classify_events(events_in_window(stg_tracking_events, reprocess_days), reprocess_days).where("load_outcome = 'loaded'")


def first_events_by_date(events: DataFrame, reprocess_days: int = 3) -> DataFrame:
    """The events in their window that load, gathered by ``event_date`` as they are stored.

    Equal events have equal dates, so one shuffle serves both the comparison and the
    storage by date.  Each date is dealt in several parts, more of them where the
    session sets more parts for shuffles.
    """
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*EVENT_KEY), F.lit(1 + parts // 32))
    dealt = events.select("*", F.to_date("event_time").alias("event_date"), part.alias("_part")).repartition(parts, "event_date", "_part")
    return classify_events(dealt, reprocess_days, ["event_date", "_part", *EVENT_KEY]).where("load_outcome = 'loaded'").drop("_part")


def load_tracking_events(stg_tracking_events: DataFrame, reprocess_days: int = 3) -> DataFrame:
    """Tracking-events fact: insert-only on (shipment, type, time) within the look-back window.

    Re-sent events never change a stored row; repeats inside the first drop
    stay, since a drop is not deduplicated.  ``reprocess_days <= 0`` loads
    nothing.
    """
    if reprocess_days <= 0:
        return stg_tracking_events.where(F.lit(False)).select(
            "shipment_id", "event_type", "event_time", "event_city", "event_country", "ingested_at",
            F.to_date("event_time").alias("event_date"),
        )
    # As many parts as the session sets for shuffles: event keys pack so well that parts merged by size fill a task's memory.
    parts = int(stg_tracking_events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return new_events(stg_tracking_events.repartition(parts, *EVENT_KEY), reprocess_days).select(
        "shipment_id",
        "event_type",
        "event_time",
        "event_city",
        "event_country",
        "ingested_at",
        F.to_date("event_time").alias("event_date"),
    )


def rejected_event_counts(stg_tracking_events: DataFrame, reprocess_days: int = 3) -> DataFrame:
    """Per drop: events rejected as too old, future-dated or already stored, and loaded."""
    c = classify_events(stg_tracking_events, reprocess_days)
    oc = F.col("load_outcome")
    return c.groupBy("run_date").agg(
        F.count_if(oc == "too_old").alias("too_old"),
        F.count_if(oc == "future").alias("future"),
        F.count_if(oc == "already_stored").alias("already_stored"),
        F.count_if(oc == "loaded").alias("loaded"),
    )


def dropped_lookup_rows(
    stg_orders: DataFrame,
    stg_order_lines: DataFrame,
    stg_promises: DataFrame,
    stg_shipment_lines: DataFrame,
    service_level_master: DataFrame,
) -> DataFrame:
    """Per drop and staging table, rows the load dropped because a lookup failed.

    Orders need a customer and an exact master service level, lines a SKU,
    and promises and shipment lines an order line loadable by that drop.
    Only positive counts are reported; repeated rows each count.
    """
    codes = service_level_master.select(F.col("service_level_code").alias("_code"), F.lit(True).alias("_known"))
    orders = (
        stg_orders.join(codes, stg_orders["service_level_code"] == codes["_code"], "left")
        .where(F.col("customer_code").isNull() | F.col("_known").isNull())
        .groupBy("run_date")
        .agg(F.count("*").alias("dropped_rows"))
        .withColumn("table_name", F.lit("stg_orders"))
    )
    lines = (
        stg_order_lines.where(F.col("sku").isNull())
        .groupBy("run_date")
        .agg(F.count("*").alias("dropped_rows"))
        .withColumn("table_name", F.lit("stg_order_lines"))
    )
    first = first_line_drops(stg_order_lines)

    def unresolved(child: DataFrame, name: str) -> DataFrame:
        j = child.join(first, LINE_KEY, "left")
        miss = F.col("line_first_run").isNull() | (F.col("run_date") < F.col("line_first_run"))
        return (
            j.where(miss)
            .groupBy("run_date")
            .agg(F.count("*").alias("dropped_rows"))
            .withColumn("table_name", F.lit(name))
        )

    parts = [orders, lines, unresolved(stg_promises, "stg_promises"), unresolved(stg_shipment_lines, "stg_shipment_lines")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_date", "table_name", "dropped_rows").where(F.col("dropped_rows") > 0)


def promise_reversions(stg_promises: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """Order lines whose active promise was replaced by one with an older update time.

    Applied promises are reduced to one per (line, drop) with the same tie
    rule as the load, then each is compared with the previous applied drop of
    the same line (a window partitioned by the line key).
    """
    applied = applicable(stg_promises, stg_order_lines)
    per_drop = latest_per_key(applied, [*LINE_KEY, "run_date"], ["promise_updated_at", "promised_delivery_date"])
    w = Window.partitionBy(*LINE_KEY).orderBy("run_date")
    prev = per_drop.select(
        *LINE_KEY,
        "run_date",
        F.lag("promise_updated_at").over(w).alias("previous_updated_at"),
        F.col("promise_updated_at").alias("new_updated_at"),
        F.lag("promised_delivery_date").over(w).alias("previous_delivery_date"),
        F.col("promised_delivery_date").alias("new_delivery_date"),
    )
    return prev.where(F.col("new_updated_at") < F.col("previous_updated_at"))


def lane_conflicts(stg_shipments: DataFrame) -> DataFrame:
    """Lanes for which one drop carries conflicting regions or distances.

    NULL counts as a value; ``variants`` is the number of distinct
    (origin region, destination region, distance) triples in that drop.
    """
    triple = F.struct("origin_region", "dest_region", "distance_km")
    g = stg_shipments.groupBy("run_date", *LANE_KEY).agg(
        F.count_distinct(triple).alias("variants"),
        F.count_distinct("shipment_id").alias("shipments"),
    )
    return g.where(F.col("variants") > 1)


def promise_drift(stg_promises: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """Per final promised delivery date: lines whose promise moved later or earlier, and by how much.

    Applied promises are reduced to one per (line, drop) with the load's tie
    rule; a line's first and final promises are those of its earliest and
    latest drops.  ``avg_days_moved`` is the mean of final minus first
    promised date over moved lines, rounded half-up to 2 places.
    """
    per_drop = latest_per_key(applicable(stg_promises, stg_order_lines), [*LINE_KEY, "run_date"], ["promised_delivery_date"])
    per_line = per_drop.groupBy(*LINE_KEY).agg(
        F.min(F.struct("run_date", "promised_delivery_date")).alias("_first"),
        F.max(F.struct("run_date", "promised_delivery_date")).alias("_last"),
    )
    moved = F.datediff(F.col("_last.promised_delivery_date"), F.col("_first.promised_delivery_date"))
    g = per_line.groupBy(F.col("_last.promised_delivery_date").alias("promised_delivery_date")).agg(
        F.count("*").alias("order_lines"),
        F.count_if(moved > 0).alias("moved_later"),
        F.count_if(moved < 0).alias("moved_earlier"),
        F.sum(F.when(moved != 0, moved)).alias("_moved_days"),
        F.count(F.when(moved != 0, moved)).alias("_moved_lines"),
    )
    return g.select(
        "promised_delivery_date", "order_lines", "moved_later", "moved_earlier",
        avg2("_moved_days", "_moved_lines").alias("avg_days_moved"),
    )
