"""Streaming front ends of the loads.

Producers write each drop as ``run_date`` partitions of the staging tables.  A
file stream picks up new files, and each micro-batch is applied with the rules
of the batch loads, so a stream that has seen every drop leaves the batch result.
The stream's checkpoint records which files each batch read.  A batch replayed
after a failure changes nothing that it has already stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.functions import lookup
from otiflake.operators import kpi, loads, marts
from otiflake.operators.facts import Facts
from otiflake.operators.loads import EVENT_KEY, LINE_KEY
from otiflake.plans import warehouse
from otiflake.sources import daily_otif
from otiflake.sources.schemas import STAGING
from otiflake.sources.store import Warehouse
from otiflake.sources.tables import Inputs

EVENT_COLUMNS = ["shipment_id", "event_type", "event_time", "event_city", "event_country", "ingested_at", "event_date"]
STORED_EVENTS_SCHEMA = "shipment_id long, event_type string, event_time timestamp_ntz, event_city string, " \
    "event_country string, ingested_at timestamp_ntz, run_date date, event_date date, batch long"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def apply_event_batch(batch: DataFrame, batch_id: int, events_root: str, rejected_root: str, reprocess_days: int) -> None:
    """Insert the new in-window events of one micro-batch; count the rest per drop.

    Stored events of earlier batches are read only for the event dates the
    batch's windows can reach (partition pruning on ``event_date``).
    """
    spark = batch.sparkSession
    batch = batch.persist()
    bounds = batch.agg(F.min("run_date"), F.max("run_date")).first()
    if bounds[0] is None:
        batch.unpersist()
        return
    lo = bounds[0] - dt.timedelta(days=max(reprocess_days, 1) - 1)
    stored = (
        _read_or_empty(spark, events_root, STORED_EVENTS_SCHEMA)
        .where((F.col("batch") != F.lit(batch_id)) & F.col("event_date").between(F.lit(lo), F.lit(bounds[1])))
        .select(*EVENT_KEY)
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    tagged = loads.classify_events(batch, reprocess_days).join(stored, EVENT_KEY, "left")
    outcome = F.when(F.col("_stored") & (F.col("load_outcome") == "loaded"), "already_stored").otherwise(F.col("load_outcome"))
    tagged = tagged.withColumn("load_outcome", outcome).persist()
    new = tagged.where(F.col("load_outcome") == "loaded").select(*EVENT_COLUMNS[:-1], "run_date", F.to_date("event_time").alias("event_date"))
    new.write.mode("overwrite").partitionBy("event_date").parquet(f"{events_root}/batch={batch_id}")
    outcomes = ["too_old", "future", "already_stored", "loaded"]
    counts = tagged.groupBy("run_date").agg(*[F.count_if(F.col("load_outcome") == o).alias(o) for o in outcomes])
    counts.coalesce(1).write.mode("overwrite").parquet(f"{rejected_root}/batch={batch_id}")
    tagged.unpersist()
    batch.unpersist()


def stream_tracking_events(
    spark: SparkSession, staging_root: str, events_root: str, rejected_root: str, checkpoint: str, reprocess_days: int = 3
):
    """Run the event ingest stream over everything staged so far, then stop.

    Each run takes all new files as one batch, since the insert-only rule needs
    them in ``run_date`` order and a file source keeps to no such order.
    """
    source = spark.readStream.schema(STAGING["stg_tracking_events"]).parquet(f"{staging_root}/stg_tracking_events")
    return _run_once(source, lambda df, i: apply_event_batch(df, i, events_root, rejected_root, reprocess_days), checkpoint)


def _run_once(source: DataFrame, apply_batch, checkpoint: str):
    query = source.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stored_events(spark: SparkSession, events_root: str) -> DataFrame:
    """The events fact written by the stream."""
    return _read_or_empty(spark, events_root, STORED_EVENTS_SCHEMA).select(*EVENT_COLUMNS)


def facts_for_lines(facts: Facts, lines: DataFrame) -> Facts:
    """The facts that decide the status of the given order lines, and nothing else."""
    keys = lines.select(*LINE_KEY).distinct()
    ship_lines = facts.shipment_lines.join(keys, LINE_KEY, "left_semi")
    return Facts(**{
        **facts.tables(),
        "order_lines": facts.order_lines.join(keys, LINE_KEY, "left_semi"),
        "promises": facts.promises.join(keys, LINE_KEY, "left_semi"),
        "shipment_lines": ship_lines,
        "events": facts.events.join(ship_lines.select("shipment_id").distinct(), "shipment_id", "left_semi"),
    })


def update_daily_otif(wh: Warehouse, drops: Inputs, path: str) -> None:
    """Recompute the daily OTIF of every date that the order lines in ``drops`` are or ever were promised for."""
    facts = warehouse.stored_facts(wh)
    moved = drops.stg_shipments.select("shipment_id").unionByName(drops.stg_tracking_events.select("shipment_id")).distinct()
    lines = [drops.stg_order_lines, drops.stg_promises, drops.stg_shipment_lines, facts.shipment_lines.join(moved, "shipment_id", "left_semi")]
    touched = reduce(DataFrame.unionByName, [df.select(*LINE_KEY) for df in lines]).distinct()
    dates = wh.rows("fact_promises").join(touched, LINE_KEY, "left_semi").select("promised_delivery_date").distinct().persist()
    due = facts.promises.join(lookup(dates, "promised_delivery_date"), "promised_delivery_date", "left_semi")
    figures = kpi.daily_otif(marts.line_status(facts_for_lines(facts, due)))
    daily_otif.write_dates(dates.join(figures, "promised_delivery_date", "left").fillna(0, ["order_lines", "otif_lines"]), path)
    dates.unpersist()


def stream_daily_otif(spark: SparkSession, wh: Warehouse, path: str, checkpoint: str, reprocess_days: int = 3):
    """Load everything staged so far into the warehouse, keep the daily OTIF table current, then stop.

    The six staging tables form one stream, so a batch holds whole drops; a row
    leaves the columns of the other tables empty.
    """
    tables = [
        spark.readStream.schema(schema).parquet(wh.path("staging", name)).withColumn("table_name", F.lit(name))
        for name, schema in STAGING.items()
    ]

    def apply_batch(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        last = batch.agg(F.max("run_date")).first()[0]
        if last is not None:
            drops = Inputs(**{n: batch.where(F.col("table_name") == n).select(*s.names) for n, s in STAGING.items()})
            warehouse.load_history(wh, drops, last, reprocess_days)
            update_daily_otif(wh, drops, path)
        batch.unpersist()

    return _run_once(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables), apply_batch, checkpoint)
