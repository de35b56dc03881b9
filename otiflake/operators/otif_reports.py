"""Reports that explain OTIF results: backlog, failure drivers, differences between reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import CALENDAR_END, CALENDAR_START, in_calendar, lane_label, rate
from otiflake.operators.loads import LINE_KEY


def overdue_backlog(status: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Per calendar day: lines overdue at its end, newly overdue, delivered late, and the oldest delay.

    A line is overdue from its promised date until the day before its first
    delivery.  Lines are counted by (promised, delivered) date first; the sweep over
    the days then handles one row a date, whatever the number of lines.
    ``run_dates`` spans the days to report, gaps included.
    """
    dates = status.where(F.col("promised_delivery_date").isNotNull()).groupBy(
        F.col("promised_delivery_date").alias("due"), F.to_date("actual_delivery_at").alias("delivered")
    ).agg(F.count("*").alias("lines"))
    overdue = dates.where("delivered is null or delivered > due")
    span = run_dates.agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day")).where("first_day is not null")
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))

    zero = F.lit(0).cast("long")
    steps = (
        overdue.select(F.col("due").alias("day"), F.col("lines").alias("newly"), zero.alias("late"))
        .unionByName(overdue.where("delivered is not null").select(F.col("delivered").alias("day"), zero.alias("newly"), F.col("lines").alias("late")))
        .unionByName(days.select("day", zero.alias("newly"), zero.alias("late")))
        .groupBy("day").agg(F.sum("newly").alias("newly_overdue"), F.sum("late").alias("delivered_late"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.withColumn("overdue_lines", F.sum(F.col("newly_overdue") - F.col("delivered_late")).over(so_far))

    # A promised date is the oldest one open on the days that no earlier date's delays reach.
    never = F.lit("9999-12-31").cast("date")
    reach = overdue.groupBy("due").agg(F.max(F.coalesce("delivered", never)).alias("until"))
    earlier = Window.orderBy("due").rowsBetween(Window.unboundedPreceding, -1)
    reach = reach.withColumn("begins", F.greatest("due", F.max("until").over(earlier))).crossJoin(span)
    open_days = reach.select(
        "due", F.greatest("begins", "first_day").alias("begins"), F.least(F.date_sub("until", 1), F.col("last_day")).alias("ends")
    ).where("begins <= ends")
    oldest = open_days.select("due", F.explode(F.sequence("begins", "ends")).alias("day"))
    return days.join(totals, "day").join(oldest, "day", "left").select(
        F.col("day").alias("calendar_date"), "overdue_lines", "newly_overdue", "delivered_late",
        F.datediff("day", "due").alias("oldest_days"),
    )


def _excess(missed: Column, lines: Column, all_missed: Column, all_lines: Column) -> Column:
    """``missed - lines * all_missed / all_lines``, rounded to 2 places in exact arithmetic, halves away from zero."""
    wide = lambda c: c.cast("decimal(18,0)")
    over = wide(missed) * wide(all_lines) - wide(lines) * wide(all_missed)
    hundredths = F.call_function("div", F.abs(over) * 200 + all_lines, all_lines * 2)
    return F.signum(over) * hundredths / F.lit(100.0)


def otif_failure_drivers(
    status: DataFrame, order_lines: DataFrame, orders: DataFrame, shipment_lines: DataFrame, shipments: DataFrame,
    products: DataFrame, customers: DataFrame,
) -> DataFrame:
    """Missed lines per member of six dimensions, and how far they exceed the average.

    A line counts once under each distinct carrier, warehouse and lane of its known
    shipments, and once under its service level, product category and customer
    segment; a line without any counts under the NULL member.  Lines are summed up
    by SKU and customer code before these get their category and segment, so no row
    of a line is shuffled by such a code.
    """
    ship = shipments.select("shipment_id", "carrier_code", "warehouse_code", lane_label("origin_city", "dest_city").alias("lane"))
    ways = shipment_lines.select("shipment_id", *LINE_KEY).join(ship, "shipment_id").groupBy(*LINE_KEY).agg(
        *[F.collect_set(c).alias(c) for c in ("carrier_code", "warehouse_code", "lane")]
    )
    lines = (
        status.select(*LINE_KEY, (1 - F.col("is_otif")).alias("missed"))
        .join(order_lines.select(*LINE_KEY, "sku"), LINE_KEY)
        .join(ways, LINE_KEY, "left")
        .join(orders.select("order_id", "customer_code", "service_level_code"), "order_id", "left")
    )
    one = lambda name, c: F.array(F.struct(F.lit(name).alias("dimension"), F.col(c).alias("code")))
    each = lambda name, c: F.when(
        F.size(F.coalesce(c, F.array())) > 0, F.transform(c, lambda m: F.struct(F.lit(name).alias("dimension"), m.alias("code")))
    ).otherwise(F.array(F.struct(F.lit(name).alias("dimension"), F.lit(None).cast("string").alias("code"))))
    members = F.concat(
        each("carrier", "carrier_code"), each("warehouse", "warehouse_code"), each("lane", "lane"),
        one("service_level", "service_level_code"), one("product_category", "sku"), one("customer_segment", "customer_code"),
    )
    by_code = lines.select("missed", F.inline(members)).groupBy("dimension", "code").agg(
        F.count("*").alias("lines"), F.sum("missed").alias("missed")
    )
    named = products.select(F.lit("product_category").alias("dimension"), F.col("sku").alias("code"), F.col("product_category").alias("name")).unionByName(
        customers.select(F.lit("customer_segment").alias("dimension"), F.col("customer_code").alias("code"), F.col("customer_segment").alias("name"))
    )
    member = F.when(F.col("dimension").isin("product_category", "customer_segment"), F.col("name")).otherwise(F.col("code"))
    totals = by_code.join(named, ["dimension", "code"], "left").groupBy("dimension", member.alias("member")).agg(
        F.sum("lines").alias("order_lines"), F.sum("missed").cast("long").alias("missed_lines")
    )
    # Each line has exactly one service level, so that dimension's sums are those of all lines.
    overall = lambda c: F.sum(F.when(F.col("dimension") == "service_level", F.col(c))).over(Window.partitionBy())
    compared = totals.select(
        "dimension", "member", "order_lines", "missed_lines", rate("missed_lines", "order_lines").alias("miss_rate"),
        _excess(F.col("missed_lines"), F.col("order_lines"), overall("missed_lines"), overall("order_lines")).alias("excess_missed"),
    )
    worst_first = Window.partitionBy("dimension").orderBy(F.col("excess_missed").desc())
    return compared.withColumn("driver_rank", F.rank().over(worst_first))


def reconcile_daily_figures(
    daily: DataFrame, mart: DataFrame, status: DataFrame, order_lines: DataFrame, orders: DataFrame,
    start: str = CALENDAR_START, end: str = CALENDAR_END,
) -> DataFrame:
    """Per promised date: why the daily mart counts other rows than the daily OTIF report.

    The mart leaves out lines whose order is unknown or that were created outside
    the calendar, and repeats a line for every further shipment:
    ``mart_rows = report_lines - left_out_lines + repeated_rows``.
    """
    lines = (
        status.where(F.col("promised_delivery_date").isNotNull())
        .select(*LINE_KEY, "promised_delivery_date", "is_otif")
        .join(order_lines.select(*LINE_KEY, "created_date"), LINE_KEY)
        .join(orders.select("order_id", F.lit(True).alias("order_known")), "order_id", "left")
    )
    stays = F.coalesce(F.col("order_known") & in_calendar("created_date", start, end), F.lit(False))
    kept = lines.groupBy("promised_delivery_date").agg(
        F.count_if(stays).alias("kept_lines"), F.count_if(stays & (F.col("is_otif") == 1)).alias("kept_otif")
    )
    rows = mart.select(F.col("calendar_date").alias("promised_delivery_date"), "total_order_lines", F.col("otif_rate").alias("mart_otif_rate"))
    mart_rows = F.coalesce("total_order_lines", F.lit(0))
    return daily.join(kept, "promised_delivery_date").join(rows, "promised_delivery_date", "left").select(
        "promised_delivery_date",
        F.col("order_lines").alias("report_lines"),
        (F.col("order_lines") - F.col("kept_lines")).alias("left_out_lines"),
        (mart_rows - F.col("kept_lines")).alias("repeated_rows"),
        mart_rows.alias("mart_rows"),
        F.col("otif_rate").alias("report_otif_rate"),
        "mart_otif_rate",
        rate("kept_otif", "kept_lines").alias("mart_otif_rate_once"),
    )


def otif_with_derived_deliveries(recorded: DataFrame, completed: DataFrame) -> DataFrame:
    """Two daily OTIF results side by side: from recorded events alone, and with derived milestones added."""
    return recorded.select(
        "promised_delivery_date", "order_lines",
        F.col("otif_lines").alias("recorded_otif_lines"), F.col("otif_rate").alias("recorded_otif_rate"),
    ).join(
        completed.select(
            "promised_delivery_date", F.col("otif_lines").alias("backfilled_otif_lines"), F.col("otif_rate").alias("backfilled_otif_rate")
        ),
        "promised_delivery_date",
    )
