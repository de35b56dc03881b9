"""Jobs over a persisted warehouse.

Each takes the folder of the input tables and, where it makes sense, the ``root``
of a warehouse to go on with; without one it starts a new warehouse in the
session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.functions import CALENDAR_END, CALENDAR_START
from otiflake.operators import generate, kpi, marts, quarantine, restatements, validate
from otiflake.operators.history import order_history as history_of_orders
from otiflake.operators.keys import assign_keys, upsert
from otiflake.operators.loads import dropped_lookup_rows
from otiflake.operators.otif_reports import otif_with_derived_deliveries
from otiflake.plans import warehouse as loads
from otiflake.session import work_dir
from otiflake.sources import daily_otif
from otiflake.sources.schemas import AUDIT, DIMENSIONS, STAGING, STAR
from otiflake.sources.store import Warehouse
from otiflake.sources.tables import Inputs, read_feed

REPROCESS_DAYS = 3
CALENDAR = (CALENDAR_START, CALENDAR_END)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _seeded(spark: SparkSession, inputs: Inputs, purpose: str, root: str | None = None) -> Warehouse:
    """The warehouse under ``root``, or a new one with seeded dimensions and empty facts."""
    wh = Warehouse(spark, root or work_dir(spark, purpose))
    wh.create()
    if wh.current("dim_date").isEmpty():
        loads.seed(wh, inputs, CALENDAR)
    return wh


def _with_all_drops(spark: SparkSession, inputs: Inputs, purpose: str) -> Warehouse:
    wh = _seeded(spark, inputs, purpose)
    loads.load_history(wh, inputs, staged_days(inputs)[1], REPROCESS_DAYS)
    return wh


def staged_days(inputs: Inputs) -> tuple[dt.date, dt.date]:
    """First and last run_date found in any of the six staging tables."""
    days = reduce(DataFrame.unionByName, [df.select("run_date") for df in inputs.staging().values()])
    return tuple(days.agg(F.min("run_date"), F.max("run_date")).first())


def main_order_drop(inputs: Inputs) -> dt.date:
    """The run_date with the most staged orders, the latest if tied: the default of single-day jobs."""
    days = inputs.stg_orders.groupBy("run_date").count()
    return days.orderBy(F.col("count").desc(), F.col("run_date").desc()).first().run_date


def _day(inputs: Inputs, run_date: str | None) -> dt.date:
    return dt.date.fromisoformat(run_date) if run_date else main_order_drop(inputs)


def create_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None, reset: bool = False) -> DataFrame:
    """Create the empty tables of a warehouse and list them, with the rows that wait in the input folder.

    ``reset`` empties the 13 star tables of an existing warehouse; staged drops and
    audit logs stay.
    """
    inputs = Inputs.read(spark, tables_dir)
    wh = Warehouse(spark, root or work_dir(spark, "warehouse"))
    wh.create(reset)
    count = F.count("*").alias("row_count")

    def listed(name: str, kind: str, rows: DataFrame, columns: int, waiting: DataFrame) -> DataFrame:
        return rows.agg(count).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), F.lit(columns).alias("columns"), "row_count").crossJoin(
            waiting.agg(F.count("*").alias("waiting_rows"))
        )

    nothing = spark.createDataFrame([], "x int")
    rows = [listed(n, "dimension" if n in DIMENSIONS else "fact", wh.current(n), len(s), nothing) for n, s in STAR.items()]
    rows += [listed(n, "staging", wh.staged(n), len(s), getattr(inputs, n)) for n, s in STAGING.items()]
    rows += [listed(n, "audit", log, len(AUDIT[n]), nothing) for n, log in zip(AUDIT, (wh.run_log(), wh.table_log()))]
    return reduce(DataFrame.unionByName, rows)


def stage_daily_drop(spark: SparkSession, tables_dir: str, run_date: str | None = None, root: str | None = None) -> DataFrame:
    """Store one day's drop of the six staging tables in place of its earlier copy, and count its rows."""
    inputs = Inputs.read(spark, tables_dir)
    day = _day(inputs, run_date)
    wh = Warehouse(spark, root or work_dir(spark, "staging"))
    wh.create()
    for name, df in inputs.staging().items():
        wh.stage(name, df, day)
    return reduce(DataFrame.unionByName, [
        wh.staged(name).where(F.col("run_date") == F.lit(day)).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in STAGING
    ])


def validate_staging_batch(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Constraint violations of one drop."""
    inputs = Inputs.read(spark, tables_dir)
    return validate.validate_staging_batch(inputs, _day(inputs, run_date).isoformat(), REPROCESS_DAYS)


def _master_written(spark: SparkSession, tables_dir: str, table: str, root: str | None) -> DataFrame:
    wh = Warehouse(spark, root or work_dir(spark, table))
    wh.create(tables=[table])
    loads.refresh_master_data(wh, Inputs.read(spark, tables_dir), [table])
    return loads.stored(wh, table)


def seed_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the customer master over a warehouse's customer dimension; codes it holds keep their ids."""
    return _master_written(spark, tables_dir, "dim_customer", root)


def seed_products(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the product master over a warehouse's product dimension; SKUs it holds keep their ids."""
    return _master_written(spark, tables_dir, "dim_product", root)


def _drops_written(spark: SparkSession, inputs: Inputs, table: str, root: str | None, needed: str | None = None) -> Warehouse:
    """Apply every drop to one table, in the warehouse under ``root`` or a new one; ``needed`` is a dimension the load looks up."""
    tables = [t for t in (table, needed) if t]
    wh = Warehouse(spark, root or work_dir(spark, table))
    wh.create(tables=tables)
    empty = [t for t in tables if t in DIMENSIONS and wh.current(t).isEmpty()]
    if empty:
        loads.seed(wh, inputs, CALENDAR, empty)
    loads.load_history(wh, inputs, staged_days(inputs)[1], REPROCESS_DAYS, [table])
    return wh


def load_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every staged customer code to the customer dimension, named by the code; known codes keep their ids."""
    return loads.stored(_drops_written(spark, Inputs.read(spark, tables_dir), "dim_customer", root), "dim_customer")


def load_products(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every staged SKU to the product dimension, named by the SKU; known SKUs keep their ids."""
    return loads.stored(_drops_written(spark, Inputs.read(spark, tables_dir), "dim_product", root), "dim_product")


def load_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the orders fact from every drop, and the rows each drop lost to a failed lookup to ``dropped_orders``."""
    i = Inputs.read(spark, tables_dir)
    wh = _drops_written(spark, i, "fact_orders", root, "dim_service_level")
    dropped = dropped_lookup_rows(i.stg_orders, i.stg_order_lines, i.stg_promises, i.stg_shipment_lines, i.service_level_master)
    _stored(spark, dropped.where("table_name = 'stg_orders'").select("run_date", "dropped_rows"), wh.path("dropped_orders"))
    return loads.stored(wh, "fact_orders")


def load_order_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the order-lines fact from every drop; a line that changes keeps its id."""
    return loads.stored(_drops_written(spark, Inputs.read(spark, tables_dir), "fact_order_lines", root), "fact_order_lines")


def load_tracking_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append the new events of every drop, as far as they lie in its look-back window, to the events fact."""
    return loads.stored(_drops_written(spark, Inputs.read(spark, tables_dir), "fact_tracking_events", root), "fact_tracking_events")


def daily_load(spark: SparkSession, tables_dir: str, run_date: str | None = None, root: str | None = None) -> DataFrame:
    """Load one day's drop into a warehouse; without a ``root``, into one that holds every earlier drop."""
    inputs = Inputs.read(spark, tables_dir)
    day = _day(inputs, run_date)
    wh = _seeded(spark, inputs, "daily-load", root)
    if not root:
        loads.load_history(wh, inputs, day - dt.timedelta(days=1), REPROCESS_DAYS)
    return loads.daily_load(wh, inputs, day, REPROCESS_DAYS)


def _range_loaded(spark: SparkSession, inputs: Inputs, start: str | None, end: str | None, reprocess_days: int, root: str | None = None) -> Warehouse:
    first, last = staged_days(inputs)
    first, last = (dt.date.fromisoformat(given) if given else day for given, day in ((start, first), (end, last)))
    wh = _seeded(spark, inputs, "load-range", root)
    loads.load_days(wh, inputs, first, last, reprocess_days)
    return wh


def load_range(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
    reprocess_days: int = REPROCESS_DAYS, root: str | None = None,
) -> DataFrame:
    """Load the second feed day by day, up to the first day that fails; (run_date, status) of every day attempted.

    Given the ``root`` of a warehouse where an earlier run stopped, loading goes on
    after its last finished day, and the days of both runs are returned.
    """
    wh = _range_loaded(spark, read_feed(spark, tables_dir), start, end, reprocess_days, root)
    last = loads.run_audit(wh).groupBy("run_date").agg(F.max(F.struct("run_id", "status")).alias("run"))
    return last.select("run_date", "run.status")


def restart_load_range(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Go on with a range load that ended early, and return the days of both runs.

    Without the ``root`` that the earlier run left, one is made first by loading only
    the first half of the days.
    """
    if not root:
        root = work_dir(spark, "restart")
        first, last = staged_days(read_feed(spark, tables_dir))
        load_range(spark, tables_dir, end=(first + (last - first) / 2).isoformat(), root=root)
    return load_range(spark, tables_dir, root=root)


def run_audit(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, reprocess_days: int = REPROCESS_DAYS
) -> DataFrame:
    """The log of load runs after loading every staged day in order."""
    return loads.run_audit(_range_loaded(spark, Inputs.read(spark, tables_dir), start, end, reprocess_days))


def table_audit(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, reprocess_days: int = REPROCESS_DAYS
) -> DataFrame:
    """Rows each successful run added and changed, after loading every staged day in order."""
    return loads.table_audit(_range_loaded(spark, Inputs.read(spark, tables_dir), start, end, reprocess_days))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids after seeding the master and loading every order drop in order."""
    inputs = Inputs.read(spark, tables_dir)
    seeded = assign_keys(inputs.customer_master.select("customer_code"), ["customer_code"], "customer_id", 0)
    first = inputs.stg_orders.where(F.col("customer_code").isNotNull()).groupBy("customer_code").agg(F.min("run_date").alias("_first_run"))
    return upsert(seeded, first, ["customer_code"], [], "customer_id", ["_first_run", "customer_code"]).select("customer_code", "customer_id")


def daily_otif_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every drop into a warehouse, then store and return the daily OTIF report."""
    wh = _with_all_drops(spark, Inputs.read(spark, tables_dir), "otif")
    daily_otif.write_dates(kpi.daily_otif(marts.line_status(loads.stored_facts(wh))), wh.path("daily_otif"))
    return daily_otif.read(spark, wh.path("daily_otif"))


def otif_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each drop changed the daily OTIF figures; the stored daily table is brought up to date with them."""
    i, folder = Inputs.read(spark, tables_dir), work_dir(spark, "restatements")
    found = restatements.otif_restatements(i.stg_order_lines, i.stg_promises, i.stg_shipment_lines, i.stg_tracking_events, REPROCESS_DAYS)
    found = _stored(spark, found, f"{folder}/restatements")
    daily_otif.write_restatements(found, f"{folder}/daily_otif")
    return found


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every order with the drops between which it held, stored as a table."""
    i = Inputs.read(spark, tables_dir)
    return _stored(spark, history_of_orders(i.stg_orders, i.service_level_master), work_dir(spark, "order-history"))


def quarantine_and_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all drops without failing: store the rows set aside and the facts, and count the former."""
    folder = work_dir(spark, "quarantine")
    rows = quarantine.sort_out(Inputs.read(spark, tables_dir), REPROCESS_DAYS)
    aside = loads.together({n: lambda n=n, df=df: _stored(spark, quarantine.quarantined(df), f"{folder}/quarantine/{n}") for n, df in rows.items()})
    facts = quarantine.released_facts(rows, REPROCESS_DAYS)
    loads.together({n: lambda n=n, df=df: df.write.parquet(f"{folder}/{n}") for n, df in facts.items()})
    return quarantine.quarantine_counts(aside)


def refresh_master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the dimensions of a loaded warehouse from master data; each code's name before and after."""
    inputs = Inputs.read(spark, tables_dir)
    wh = _seeded(spark, inputs, "refresh")
    tables = [t for t in STAR if t not in ("fact_promises", "fact_shipment_lines", "fact_tracking_events")]
    loads.load_history(wh, inputs, staged_days(inputs)[1], REPROCESS_DAYS, tables)

    def names(column: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            wh.current(table).select(F.lit(table[4:]).alias("dimension"), F.col(code).alias("code"), F.col(name).alias(column))
            for table, (_, code, name, _, _) in loads.CODE_DIMENSIONS.items()
        ])

    before = _stored(spark, names("previous_name"), wh.path("names_before_refresh"))
    loads.refresh_master_data(wh, inputs)
    return names("name").join(before, ["dimension", "code"], "left").select("dimension", "code", "previous_name", "name")


def backfill_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the milestones that shipped shipments lack to a warehouse's events, and return the added rows."""
    wh = _with_all_drops(spark, Inputs.read(spark, tables_dir), "backfill")
    last_load = wh.next_run_id() - 1
    loads.append_milestones(wh)
    return wh.rows("fact_tracking_events").where(F.col("run_id") > last_load).select(*generate.MILESTONE_COLUMNS)


def otif_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OTIF from recorded deliveries alone, and with the derived ones added to the stored events."""
    wh = _with_all_drops(spark, Inputs.read(spark, tables_dir), "backfill")
    daily = lambda: kpi.daily_otif(marts.line_status(loads.stored_facts(wh)))
    recorded = _stored(spark, daily(), wh.path("recorded_otif"))
    loads.append_milestones(wh)
    return otif_with_derived_deliveries(recorded, daily())
