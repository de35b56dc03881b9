"""Loads into a persisted warehouse: daily, over ranges, and of curated data.

:func:`apply_drops` works out what any number of drops change, all days in one
pass, and writes those rows under the run of their day.  Around it,
:func:`load_days` validates the days before anything is written, stops at the
first bad one, and goes on after the last loaded day when it is called again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.operators import dims, generate, loads
from otiflake.operators.facts import Facts
from otiflake.operators.history import changes
from otiflake.operators.keys import BUCKET, assign_keys, deal_by_range, max_id, number_histories
from otiflake.operators.loads import EVENT_KEY, LANE_KEY, LINE_KEY, latest_per_key
from otiflake.operators.validate import blocking, column_report
from otiflake.sources.schemas import FACT_ORDER, STAGING, STAR, STAR_KEYS
from otiflake.sources.store import EVENTS, SEED_RUN, Warehouse
from otiflake.sources.tables import Inputs

BEFORE_ALL = dt.date(1900, 1, 1)
LANE_VALUES = ["origin_region", "dest_region", "distance_km"]
# Dimensions of codes: staging table, code, name, surrogate id, master table.
CODE_DIMENSIONS = {
    "dim_customer": ("stg_orders", "customer_code", "customer_name", "customer_id", "customer_master"),
    "dim_product": ("stg_order_lines", "sku", "product_name", "product_id", "product_master"),
    "dim_warehouse": ("stg_shipments", "warehouse_code", "warehouse_name", "warehouse_id", "warehouse_master"),
    "dim_carrier": ("stg_shipments", "carrier_code", "carrier_name", "carrier_id", "carrier_master"),
}


SURROGATE_IDS = [*[id_col for _, _, _, id_col, _ in CODE_DIMENSIONS.values()], "service_level_id", "lane_id", "order_line_id"]
# Facts that carry the day their row was created, and the time it is taken from.
CREATED = {"fact_orders": "order_created_at", "fact_order_lines": "order_line_created_at", "fact_shipments": "shipment_created_at"}


def together(tasks: dict) -> dict:
    """Run independent steps side by side, each of them a few Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        running = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: job.result() for name, job in running.items()}


def numbered(rows: DataFrame, wh: Warehouse, table: str, id_col: str) -> DataFrame:
    """Changed rows with their surrogate ids: stored keys keep theirs, inserted keys get the next ones.

    The rows are worked out once and kept, since every step here reads them again.
    """
    key, rows = STAR_KEYS[table], rows.drop(id_col).checkpoint()
    fresh = assign_keys(rows.where("inserted"), ["run_date", *key], id_col, max_id(wh.all_rows(table), id_col))
    updated = rows.where("not inserted")
    ids = wh.current(table, updated).select(*key, id_col).unionByName(fresh.select(*key, id_col))
    return fresh.dropna(subset=key).unionByName(updated.join(ids, key))


def seed(wh: Warehouse, inputs: Inputs, calendar: tuple[str, str], tables: Collection[str] = tuple(STAR)) -> None:
    """Fill the dimensions among ``tables`` from master data and the calendar; the facts stay empty."""
    frames = {table: (getattr(inputs, master), id_col) for table, (_, _, _, id_col, master) in CODE_DIMENSIONS.items()}
    frames["dim_service_level"] = inputs.service_level_master, "service_level_id"
    frames["dim_lane"] = dims.build_lane_network(inputs.warehouse_master, inputs.destination_cities), "lane_id"

    def write(table: str, rows: DataFrame) -> None:
        loaded = rows.select("*", F.lit(True).alias("inserted"), F.lit(BEFORE_ALL).alias("run_date"))
        loaded.select(*STAR[table].names, "inserted", "run_date").write.mode("overwrite").parquet(wh.path(table, f"run_id={SEED_RUN}"))

    tasks = {t: lambda t=t, df=df, i=i: write(t, assign_keys(df, STAR_KEYS[t], i)) for t, (df, i) in frames.items()}
    tasks["dim_date"] = lambda: write("dim_date", dims.build_dim_date(wh.spark, *calendar))
    together({t: task for t, task in tasks.items() if t in tables})


def first_known(stored: DataFrame, staged: DataFrame, key: list[str]) -> DataFrame:
    """Per key the first day it is known: long ago if stored, else its first drop."""
    known = stored.select(*key, F.lit(BEFORE_ALL).alias("run_date")).unionByName(staged.select(*key, "run_date"))
    return known.groupBy(*key).agg(F.min("run_date").alias("known_from"))


def _code_changes(wh: Warehouse, table: str, stg: Inputs, preserve_names: bool) -> DataFrame:
    """New codes, and stored codes whose name is not yet the code itself."""
    staging, code, name, id_col, _ = CODE_DIMENSIONS[table]
    first = getattr(stg, staging).where(F.col(code).isNotNull()).groupBy(code).agg(F.min("run_date").alias("run_date"))
    rows = first.join(wh.current(table), code, "left").withColumn("inserted", F.col(id_col).isNull())
    renamed = F.lit(False) if preserve_names else F.col(name) != F.col(code)
    return numbered(rows.where(F.col("inserted") | renamed).withColumn(name, F.col(code)), wh, table, id_col)


def _new_events(wh: Warehouse, staged: DataFrame, reprocess_days: int) -> DataFrame:
    """The staged events that are new, gathered by date."""
    fresh = loads.events_in_window(staged, max(reprocess_days, 1))
    if reprocess_days <= 0:
        fresh = fresh.limit(0)
    if wh.holds(EVENTS):
        # Equal events have equal dates, so only the stored events of the staged dates are read.
        dates = fresh.agg(F.min(F.to_date("event_time")), F.max(F.to_date("event_time"))).first()
        stored = wh.rows(EVENTS).where(F.col("event_date").between(*[F.lit(d).cast("date") for d in dates]))
        fresh = fresh.join(stored.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    return loads.first_events_by_date(fresh, max(reprocess_days, 1)).withColumn("inserted", F.lit(True))


def apply_drops(
    wh: Warehouse, stg: Inputs, run_id: Column, reprocess_days: int = 3, preserve_names: bool = False, tables: Collection[str] = tuple(STAR),
    runs: int = 1,
) -> None:
    """Write what the staged drops in ``stg`` change, in every star table or those named.

    ``run_id`` gives the run of a ``run_date``, one of ``runs``.  Rows apply as in the set-based
    loads: upserts keep the latest drop of a key, promises and shipment lines need
    their order line by then, events are only added.  Foreign keys are not checked.
    """
    lines_in = loads.loadable_lines(stg.stg_order_lines)

    def of_known_lines(child: DataFrame) -> DataFrame:
        known = first_known(wh.current("fact_order_lines", child), lines_in, LINE_KEY)
        return child.join(known, LINE_KEY).where("run_date >= known_from")

    def upserted(table: str, staged: DataFrame, order: tuple[str, ...] = ("run_date",), values: list[str] | None = None) -> DataFrame:
        key = STAR_KEYS[table]
        values = values or [c for c in STAR[table].names if c not in key and c != "order_line_id"]
        if wh.holds(table):
            per_drop = latest_per_key(staged, [*key, "run_date"], values, order)
            return changes(per_drop, key, values, wh.current(table, per_drop))
        # Facts of an empty table, dealt by their key once, stay where they are for both steps.
        staged = staged.repartition(*key) if table in CREATED else staged
        return changes(latest_per_key(staged, [*key, "run_date"], values, order), key, values)

    def order_lines() -> DataFrame:
        if wh.holds("fact_order_lines"):
            return numbered(upserted("fact_order_lines", lines_in), wh, "fact_order_lines", "order_line_id")
        values = [c for c in STAR["fact_order_lines"].names if c not in (*LINE_KEY, "order_line_id")]
        key = [BUCKET, *LINE_KEY]
        per_drop = latest_per_key(deal_by_range(lines_in.dropna(subset=LINE_KEY), "order_id"), [*key, "run_date"], values)
        base = max_id(wh.all_rows("fact_order_lines"), "order_line_id")
        return number_histories(changes(per_drop, key, values), LINE_KEY, "order_line_id", base)

    changed = {
        **{t: lambda t=t: _code_changes(wh, t, stg, preserve_names) for t in CODE_DIMENSIONS},
        "dim_lane": lambda: numbered(upserted("dim_lane", stg.stg_shipments, ("shipment_id",), LANE_VALUES), wh, "dim_lane", "lane_id"),
        "fact_orders": lambda: upserted("fact_orders", loads.loadable_orders(stg.stg_orders, wh.current("dim_service_level"))),
        "fact_order_lines": order_lines,
        "fact_promises": lambda: upserted("fact_promises", of_known_lines(stg.stg_promises)),
        "fact_shipments": lambda: upserted("fact_shipments", stg.stg_shipments),
        "fact_shipment_lines": lambda: upserted("fact_shipment_lines", of_known_lines(stg.stg_shipment_lines)),
        EVENTS: lambda: _new_events(wh, stg.stg_tracking_events, reprocess_days),
    }

    def write(table: str) -> None:
        rows = changed[table]().withColumn("run_id", run_id.cast("long"))
        wh.append(table, rows.hint("rebalance", "run_id") if runs > 1 and table != EVENTS else rows)

    together({t: lambda t=t: write(t) for t in changed if t in tables})


def drops_between(inputs: Inputs, first: dt.date, last: dt.date) -> Inputs:
    days = F.col("run_date").between(F.lit(first), F.lit(last))
    return inputs.with_staging(**{name: df.where(days) for name, df in inputs.staging().items()})


def problems(wh: Warehouse, stg: Inputs, reprocess_days: int = 3) -> dict[dt.date, list[str]]:
    """What keeps each of the staged days from loading: one short text for each broken rule.

    Besides the rules on columns, an order line needs a loaded order, and a shipment
    line or an event in its window a loaded shipment, from the warehouse or from a
    drop up to its own.  Only these days' drops are read, never earlier ones.
    """
    dated = F.to_date("event_time")
    events = stg.stg_tracking_events.where(dated.between(F.date_sub("run_date", reprocess_days - 1), F.col("run_date")))
    orders_in = loads.loadable_orders(stg.stg_orders, wh.current("dim_service_level"))
    shipments = stg.stg_shipment_lines.select("shipment_id").unionByName(events.select("shipment_id"))
    orders = first_known(wh.current("fact_orders", stg.stg_order_lines), orders_in, ["order_id"])
    shipments = first_known(wh.current("fact_shipments", shipments), stg.stg_shipments, ["shipment_id"])

    def orphans(name: str, child: DataFrame, parents: DataFrame, rule: str) -> DataFrame:
        counted = child.groupBy(parents.columns[0], "run_date").agg(F.count("*").alias("rows"))
        lost = counted.join(parents, parents.columns[0], "left").where("known_from is null or known_from > run_date")
        return lost.groupBy("run_date").agg(F.sum("rows").alias("violations")).select(
            "run_date", F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    broken = reduce(DataFrame.unionByName, [
        blocking(column_report(stg)),
        orphans("stg_order_lines", stg.stg_order_lines, orders, "orphan_order"),
        orphans("stg_shipment_lines", stg.stg_shipment_lines, shipments, "orphan_shipment"),
        orphans("stg_tracking_events", events, shipments, "orphan_shipment"),
    ])
    found: dict[dt.date, list[str]] = {}
    for r in broken.orderBy("run_date", "table_name", "rule").collect():
        found.setdefault(r.run_date, []).append(f"{r.table_name}.{r.rule}: {r.violations} rows")
    return found


def _log_tables(wh: Warehouse, runs: dict[dt.date, int]) -> None:
    """Log each run's inserted and updated rows of the six facts; they count once the run is logged as successful."""
    spark = wh.spark
    every = spark.createDataFrame([(i, d, t) for d, i in runs.items() for t in FACT_ORDER], "run_id long, run_date date, table_name string")
    of_runs = F.col("run_id").between(min(runs.values()), max(runs.values()))
    counts = reduce(DataFrame.unionByName, [
        wh.all_rows(t).where(of_runs).groupBy("run_id", F.lit(t).alias("table_name")).agg(
            F.count_if("inserted").alias("inserted_rows"), F.count_if(~F.col("inserted")).alias("updated_rows")
        ) for t in FACT_ORDER
    ])
    rows = every.join(counts, ["run_id", "table_name"], "left").fillna(0)
    rows.select("run_id", "run_date", "table_name", "inserted_rows", "updated_rows").coalesce(1).write.mode("append").parquet(wh.path("etl_table_audit"))


def _run(wh: Warehouse, days: list[dt.date], reprocess_days: int, work) -> None:
    """Log a run for each day, do the work on them, and log how they ended."""
    started, first = dt.datetime.now(), wh.next_run_id()
    runs = {day: first + i for i, day in enumerate(days)}

    def log(status: str, end: dt.datetime | None = None, error: str | None = None) -> None:
        wh.log_runs([(i, day, reprocess_days, started, end, status, error) for day, i in runs.items()])

    log("STARTED")
    try:
        work(runs)
    except Exception as error:
        log("FAILED", dt.datetime.now(), str(error) or repr(error))
        raise
    log("SUCCESS", dt.datetime.now())


class InvalidDrop(ValueError):
    """A drop breaks a constraint of the warehouse."""


def close_stopped_runs(wh: Warehouse) -> None:
    """Log runs that a stopped process left open as failed; none of their rows count."""
    now = dt.datetime.now()
    open_runs = run_audit(wh).where("status = 'STARTED'").select("run_id", "run_date", "reprocess_days").collect()
    if open_runs:
        wh.log_runs([(r.run_id, r.run_date, r.reprocess_days, now, now, "FAILED", "stopped before it ended") for r in open_runs])


def load_days(wh: Warehouse, inputs: Inputs, start: dt.date, end: dt.date, reprocess_days: int = 3,
              chunk_days: int | None = None, repeat: bool = False) -> None:
    """Load the days from ``start`` to ``end`` in order, up to the first that fails validation.

    Days the warehouse holds already are skipped unless ``repeat`` is set.  Days are
    loaded ``chunk_days`` at a time (default: all); each chunk becomes visible as a
    whole, with a run for each of its days.
    """
    close_stopped_runs(wh)
    last = wh.last_loaded_day()
    if last and not repeat:
        start = max(start, last + dt.timedelta(days=1))
    while start <= end:
        stop = min(end, start + dt.timedelta(days=chunk_days - 1)) if chunk_days else end
        stg = drops_between(inputs, start, stop)
        found = problems(wh, stg, reprocess_days)
        bad = min(found, default=None)
        days = [start + dt.timedelta(days=i) for i in range((stop - start).days + 1)]
        good = [d for d in days if bad is None or d < bad]

        def load(runs: dict[dt.date, int]) -> None:
            run_id = F.lit(runs[good[0]]) + F.datediff("run_date", F.lit(good[0]))
            apply_drops(wh, drops_between(inputs, good[0], good[-1]), run_id, reprocess_days, runs=len(good))
            _log_tables(wh, runs)

        if good:
            _run(wh, good, reprocess_days, load)
        if bad is not None:
            def refuse(_: dict) -> None:
                raise InvalidDrop("; ".join(found[bad]))
            try:
                _run(wh, [bad], reprocess_days, refuse)
            except InvalidDrop:
                return
        start = stop + dt.timedelta(days=1)


def load_history(wh: Warehouse, inputs: Inputs, until: dt.date, reprocess_days: int = 3, tables: Collection[str] = tuple(STAR)) -> None:
    """Load every drop up to ``until`` into ``tables`` as one run, without validation."""
    stg = drops_between(inputs, BEFORE_ALL, until)
    _run(wh, [until], reprocess_days, lambda runs: apply_drops(wh, stg, F.lit(runs[until]), reprocess_days, tables=tables))


def daily_load(wh: Warehouse, inputs: Inputs, day: dt.date, reprocess_days: int = 3) -> DataFrame:
    """Load one day, even if it is loaded already; (table_name, status, inserted_rows, updated_rows).

    ``inserted_rows`` counts business keys, so events repeated in the drop count once.
    """
    load_days(wh, inputs, day, day, reprocess_days, repeat=True)
    run = run_audit(wh).orderBy(F.col("run_id").desc()).first()
    counts = wh.table_log().where(F.col("run_id") == run.run_id).select("table_name", "inserted_rows", "updated_rows")
    keys = wh.all_rows(EVENTS).where(F.col("run_id") == run.run_id).select(*EVENT_KEY).distinct()
    keys = keys.agg(F.lit(EVENTS).alias("table_name"), F.count("*").alias("new_keys"))
    tables = wh.spark.createDataFrame([(t,) for t in FACT_ORDER], "table_name string")
    return tables.join(counts, "table_name", "left").join(keys, "table_name", "left").select(
        "table_name", F.lit(run.status).alias("status"),
        F.coalesce("new_keys", "inserted_rows", F.lit(0)).alias("inserted_rows"), F.coalesce("updated_rows", F.lit(0)).alias("updated_rows"),
    )


def run_audit(wh: Warehouse) -> DataFrame:
    """One row per load run: how it ended, or STARTED while it runs."""
    ended = F.col("finished_at").isNotNull()
    last = wh.run_log().where("status <> 'RESET'").groupBy("run_id").agg(
        F.max(F.struct(ended.alias("finished"), "status", "error_message", "run_date", "reprocess_days")).alias("last")
    )
    return last.select("run_id", "last.run_date", "last.reprocess_days", "last.status", "last.finished", "last.error_message")


def table_audit(wh: Warehouse) -> DataFrame:
    """Inserted and updated rows of each fact per successful run, and the older combined figure."""
    done = wh.run_log().where("status = 'SUCCESS'").select("run_id")
    combined = F.col("inserted_rows") + 2 * F.col("updated_rows")
    return wh.table_log().join(done, "run_id", "left_semi").select(
        "run_date", "table_name", "inserted_rows", "updated_rows", combined.alias("legacy_affected_rows")
    )


def refresh_master_data(wh: Warehouse, inputs: Inputs, tables: Collection[str] = tuple(CODE_DIMENSIONS)) -> None:
    """Give the codes of up to four dimensions the names and attributes of current master data.

    Codes keep their ids, codes that the masters lack keep their values, and new
    master codes are added.  Only rows that differ are written, so a second refresh
    of the same masters writes none.
    """
    day = wh.last_loaded_day() or BEFORE_ALL

    def refreshed(table: str) -> DataFrame:
        _, code, name, id_col, master = CODE_DIMENSIONS[table]
        values = [c for c in STAR[table].names if c not in (code, id_col)]
        curated = getattr(inputs, master).select(code, *values, F.lit(day).alias("run_date"))
        return numbered(changes(curated, [code], values, wh.current(table)), wh, table, id_col)

    def work(runs: dict[dt.date, int]) -> None:
        together({t: lambda t=t: wh.append(t, refreshed(t).withColumn("run_id", F.lit(runs[day]).cast("long"))) for t in tables})

    _run(wh, [day], 0, work)


def append_milestones(wh: Warehouse) -> None:
    """Add the standard milestones that shipped shipments lack to the stored events; a second call adds none."""
    day = wh.last_loaded_day() or BEFORE_ALL

    def work(runs: dict[dt.date, int]) -> None:
        added = generate.backfill_milestones(wh.current("fact_shipments"), wh.current(EVENTS))
        wh.append(EVENTS, added.select(
            "*", F.to_date("event_time").alias("event_date"), F.lit(True).alias("inserted"), F.lit(day).alias("run_date"),
            F.lit(runs[day]).cast("long").alias("run_id"),
        ).hint("rebalance", "event_date"))

    _run(wh, [day], 0, work)


def stored(wh: Warehouse, table: str) -> DataFrame:
    """A current table as the analyses take it: by its business key, without surrogate ids."""
    rows = wh.current(table).drop(*SURROGATE_IDS)
    return rows.withColumn("created_date", F.to_date(CREATED[table])) if table in CREATED else rows


def stored_facts(wh: Warehouse) -> Facts:
    """The warehouse's current tables as the bundle that the analyses take."""
    return Facts(
        orders=stored(wh, "fact_orders"), order_lines=stored(wh, "fact_order_lines"), promises=stored(wh, "fact_promises"),
        shipments=stored(wh, "fact_shipments"), shipment_lines=stored(wh, "fact_shipment_lines"), events=stored(wh, EVENTS),
        customers=stored(wh, "dim_customer"), products=stored(wh, "dim_product"), carriers=stored(wh, "dim_carrier"),
        warehouses=stored(wh, "dim_warehouse"), lanes=stored(wh, "dim_lane"), service_levels=stored(wh, "dim_service_level"),
    )
