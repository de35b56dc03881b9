"""How each drop changed the daily OTIF figures reported before it.

Every order line gets a timeline: what each drop said about its quantity, its
promise, its shipped quantities and its deliveries.  Running values along the
timeline give the line's promised date and OTIF flag after every drop, and only
the drops that change them count, as minus one on the old date and plus one on
the new.  All drops are handled in one pass, whose cost is that of the staged
rows and not of a daily report for every drop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import flag, in_calendar
from otiflake.operators.kpi import DELIVERED
from otiflake.operators.loads import EVENT_KEY, LINE_KEY, applicable, latest_per_key, loadable_lines

SHIPMENT_LINE_KEY = [*LINE_KEY, "shipment_id"]


def line_timeline(
    stg_order_lines: DataFrame, stg_promises: DataFrame, stg_shipment_lines: DataFrame, stg_tracking_events: DataFrame,
    reprocess_days: int = 3,
) -> DataFrame:
    """Promised date and OTIF flag of every order line after each drop that touched it."""
    per_line_drop = [*LINE_KEY, "run_date"]
    ordered = latest_per_key(loadable_lines(stg_order_lines), per_line_drop, ["sku", "ordered_qty"])
    promised = latest_per_key(applicable(stg_promises, stg_order_lines), per_line_drop, ["promised_ship_date", "promised_delivery_date"])
    promised = promised.select(*per_line_drop, F.struct("promised_delivery_date").alias("promise"))

    # A re-sent quantity replaces the one before it, so the line's total moves by the difference.
    shipped = latest_per_key(applicable(stg_shipment_lines, stg_order_lines), [*SHIPMENT_LINE_KEY, "run_date"], ["shipped_qty"])
    resends = Window.partitionBy(*SHIPMENT_LINE_KEY).orderBy("run_date")
    known = F.col("shipped_qty").isNotNull().cast("int")
    quantities = shipped.select(
        *per_line_drop,
        (F.coalesce("shipped_qty", F.lit(0)) - F.coalesce(F.lag("shipped_qty").over(resends), F.lit(0))).cast("long").alias("more_qty"),
        (known - F.coalesce(F.lag(known).over(resends), F.lit(0))).alias("more_known"),
    )

    # A delivery counts for a line once both the event and the shipment line are loaded.
    dated = F.to_date("event_time")
    in_window = (dated >= F.date_sub("run_date", reprocess_days - 1)) & (dated <= F.col("run_date"))
    delivered = (
        stg_tracking_events.where((F.col("event_type") == DELIVERED) & in_window)
        .groupBy(*EVENT_KEY).agg(F.min("run_date").alias("event_run"))
        .select("shipment_id", "event_time", "event_run")
    )
    linked = shipped.groupBy(*SHIPMENT_LINE_KEY).agg(F.min("run_date").alias("link_run"))
    deliveries = linked.join(delivered, "shipment_id").select(
        *LINE_KEY, F.greatest("link_run", "event_run").alias("run_date"), F.col("event_time").alias("delivered_at")
    )

    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [ordered, promised, quantities, deliveries])
    per_drop = facts.groupBy(*per_line_drop).agg(
        F.max("ordered_qty").alias("ordered_qty"), F.max("promise").alias("promise"), F.sum("more_qty").alias("more_qty"),
        F.sum("more_known").alias("more_known"), F.min("delivered_at").alias("delivered_at"),
    )
    so_far = Window.partitionBy(*LINE_KEY).orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = lambda c: F.last(c, ignorenulls=True).over(so_far)
    due = last("promise")["promised_delivery_date"]
    in_full = (F.sum("more_known").over(so_far) > 0) & (F.sum("more_qty").over(so_far) >= last("ordered_qty"))
    on_time = F.to_date(F.min("delivered_at").over(so_far)) <= due
    return per_drop.select(*per_line_drop, due.alias("promised_delivery_date"), flag(in_full & on_time).alias("is_otif"))


def daily_changes(timeline: DataFrame) -> DataFrame:
    """Per drop and promised date: how its order lines and OTIF lines changed; dates that stay the same give no row."""
    drops = Window.partitionBy(*LINE_KEY).orderBy("run_date")
    state = F.struct("promised_delivery_date", "is_otif")
    moves = timeline.select("run_date", state.alias("now"), F.lag(state).over(drops).alias("before"))
    moves = moves.where(~F.col("now").eqNullSafe(F.col("before")))

    def counted(side: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{side}.promised_delivery_date").alias("day"), F.lit(sign).alias("lines"), (F.lit(sign) * F.col(f"{side}.is_otif")).alias("otif")
        )

    moves = moves.select("run_date", F.inline(F.array(counted("now", 1), counted("before", -1)))).where(in_calendar("day"))
    changed = moves.groupBy("run_date", F.col("day").alias("promised_delivery_date")).agg(
        F.sum("lines").cast("long").alias("order_lines_change"), F.sum("otif").cast("long").alias("otif_lines_change")
    )
    return changed.where("order_lines_change <> 0 or otif_lines_change <> 0")


def otif_restatements(
    stg_order_lines: DataFrame, stg_promises: DataFrame, stg_shipment_lines: DataFrame, stg_tracking_events: DataFrame,
    reprocess_days: int = 3, since: str | None = None, stored: DataFrame | None = None,
) -> DataFrame:
    """Per drop and promised date whose figures it changed: the new figures and the change.

    A date that loses its last line gets a row with zeros.  Per promised date the
    changes add up to the daily OTIF report over all drops.  With ``since``, only
    drops from that day on are reported: then ``stored`` gives the daily figures
    before them, and only the order lines that these drops touch are worked through.
    """
    staged = [stg_order_lines, stg_promises, stg_shipment_lines, stg_tracking_events]
    if since is not None:
        staged = _touched(*staged, F.lit(since).cast("date"))
    changed = daily_changes(line_timeline(*staged, reprocess_days))
    so_far = Window.partitionBy("promised_delivery_date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = [F.sum(f"{c}_change").over(so_far).alias(c) for c in ("order_lines", "otif_lines")]
    if since is not None:
        base = stored.select("promised_delivery_date", F.col("order_lines").alias("_lines"), F.col("otif_lines").alias("_otif"))
        changed = changed.where(F.col("run_date") >= F.lit(since).cast("date")).join(base, "promised_delivery_date", "left")
        figures = [(f + F.coalesce(b, F.lit(0))).alias(c) for f, b, c in zip(figures, ("_lines", "_otif"), ("order_lines", "otif_lines"))]
    return changed.select("run_date", "promised_delivery_date", *figures, "order_lines_change", "otif_lines_change")


def _touched(lines: DataFrame, promises: DataFrame, shipment_lines: DataFrame, events: DataFrame, since: Column) -> list[DataFrame]:
    """The staged rows of every order line that drops from ``since`` on say anything about."""
    recent = lambda df: df.where(F.col("run_date") >= since)
    moved = shipment_lines.join(recent(events).select("shipment_id").distinct(), "shipment_id", "left_semi")
    keys = reduce(DataFrame.unionByName, [df.select(*LINE_KEY) for df in (recent(lines), recent(promises), recent(shipment_lines), moved)]).distinct()
    lines, promises, shipment_lines = (df.join(keys, LINE_KEY, "left_semi") for df in (lines, promises, shipment_lines))
    return [lines, promises, shipment_lines, events.join(shipment_lines.select("shipment_id").distinct(), "shipment_id", "left_semi")]
