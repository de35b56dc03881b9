"""Loading without failing: bad rows are set aside, early rows wait for their parents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.operators import loads
from otiflake.operators.loads import LINE_KEY, latest_per_key
from otiflake.sources.schemas import STAGING, STAGING_NULLABLE, TEXT_LIMITS
from otiflake.sources.tables import Inputs


def _sound(name: str) -> Column:
    """True where a staged row has all required values and no overlong text."""
    columns = [c for c in STAGING[name].names if c != "run_date"]
    rules = [F.col(c).isNotNull() for c in columns if c not in STAGING_NULLABLE]
    rules += [F.coalesce(F.char_length(F.col(c)) <= TEXT_LIMITS[c], F.lit(True)) for c in columns if c in TEXT_LIMITS]
    return reduce(lambda a, b: a & b, rules)


def _first_load(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    return rows.where("sound").groupBy(*key).agg(F.min("run_date").alias(name))


def sort_out(inputs: Inputs, reprocess_days: int = 3) -> dict[str, DataFrame]:
    """Every staged row with ``reason`` and ``release_date``, by staging table.

    ``reason`` is NULL for a row that loads with its own drop, ``invalid`` for one
    that never loads, and ``missing_parent`` for one whose parents were not all
    loaded by then; ``release_date`` is the day they were, if ever.  Events dated
    outside their drop's look-back window are left out.
    """
    staged = {name: df.withColumn("sound", _sound(name)) for name, df in inputs.staging().items()}
    levels = inputs.service_level_master.select("service_level_code", F.lit(True).alias("_level")).distinct()
    orders = staged["stg_orders"].join(levels, "service_level_code", "left")
    staged["stg_orders"] = orders.withColumn("sound", F.col("sound") & F.col("_level").isNotNull()).drop("_level")
    dated = F.to_date("event_time")
    outside = (dated < F.date_sub("run_date", reprocess_days - 1)) | (dated > F.col("run_date"))
    staged["stg_tracking_events"] = staged["stg_tracking_events"].where(~F.coalesce(outside, F.lit(False)))

    order_loaded = _first_load(staged["stg_orders"], ["order_id"], "order_loaded")
    shipment_loaded = _first_load(staged["stg_shipments"], ["shipment_id"], "shipment_loaded")
    line_loaded = (
        _first_load(staged["stg_order_lines"], LINE_KEY, "first_valid")
        .join(order_loaded, "order_id")
        .select(*LINE_KEY, F.greatest("first_valid", "order_loaded").alias("line_loaded"))
    )
    # A shipment's events can be a large part of all events, so they meet its first day drop by drop.
    in_drop = staged["stg_tracking_events"].select("shipment_id", "run_date").distinct().join(shipment_loaded, "shipment_id")
    parents = {
        "stg_orders": [],
        "stg_order_lines": [(order_loaded, ["order_id"])],
        "stg_promises": [(line_loaded, LINE_KEY)],
        "stg_shipments": [],
        "stg_shipment_lines": [(line_loaded, LINE_KEY), (shipment_loaded, ["shipment_id"])],
        "stg_tracking_events": [(in_drop, ["shipment_id", "run_date"])],
    }
    out = {}
    for name, rows in staged.items():
        days = []
        for loaded, key in parents[name]:
            rows = rows.join(loaded, key, "left")
            days.append(F.col(loaded.columns[-1]))
        complete = reduce(lambda a, b: a & b, [d.isNotNull() for d in days], F.lit(True))
        ready = F.when(complete, F.greatest(F.col("run_date"), F.col("run_date"), *days))
        late = F.coalesce(ready > F.col("run_date"), F.lit(True))
        reason = F.when(~F.col("sound"), "invalid").when(late, "missing_parent")
        out[name] = rows.select(
            *STAGING[name].names, reason.alias("reason"), F.when(F.col("sound") & late, ready).alias("release_date")
        )
    return out


def quarantined(rows: DataFrame) -> DataFrame:
    """The rows set aside, for good or until their release."""
    return rows.where(F.col("reason").isNotNull())


def released_facts(sorted_out: dict[str, DataFrame], reprocess_days: int = 3) -> dict[str, DataFrame]:
    """The six facts from all rows that loaded, at once or on their release.

    Rows apply by the day they were staged and not by that of their release, so a
    released row never replaces a later state of its key.
    """
    ok = F.col("reason").isNull() | F.col("release_date").isNotNull()
    rows = {name: df.where(ok).drop("reason", "release_date") for name, df in sorted_out.items()}
    created = lambda df, at: df.withColumn("created_date", F.to_date(at))
    return {
        "fact_orders": created(latest_per_key(rows["stg_orders"], ["order_id"], loads.ORDER_VALUES), "order_created_at"),
        "fact_order_lines": created(latest_per_key(rows["stg_order_lines"], LINE_KEY, loads.LINE_VALUES), "order_line_created_at"),
        "fact_promises": latest_per_key(rows["stg_promises"], LINE_KEY, loads.PROMISE_VALUES),
        "fact_shipments": loads.load_shipments(rows["stg_shipments"]),
        "fact_shipment_lines": latest_per_key(rows["stg_shipment_lines"], ["shipment_id", *LINE_KEY], ["shipped_qty"]),
        "fact_tracking_events": loads.load_tracking_events(rows["stg_tracking_events"], reprocess_days),
    }


def quarantine_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Quarantined rows per drop, table, reason and release date."""
    parts = [
        df.groupBy("run_date", "reason", "release_date").agg(F.count("*").alias("quarantined_rows")).select(
            "run_date", F.lit(name).alias("table_name"), "reason", "release_date", "quarantined_rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
