"""Streaming jobs: drops arrive over time, a restartable stream keeps the result current.

Each job stages the input drops in two deliveries (the earlier half of the
days, then the rest) and runs its stream after each with the same checkpoint.
The second run picks up only the new files; the result equals the batch result.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.functions import CALENDAR_END, CALENDAR_START
from otiflake.plans import warehouse
from otiflake.plans.warehouse_jobs import staged_days
from otiflake.session import work_dir
from otiflake.sources import daily_otif
from otiflake.sources.store import Warehouse
from otiflake.sources.tables import Inputs
from otiflake.streaming import ingest

REPROCESS_DAYS = 3


def _deliveries(inputs: Inputs) -> Iterator[dict[str, DataFrame]]:
    first, last = staged_days(inputs)
    early = F.col("run_date") <= F.lit(first + (last - first) / 2)
    for part in (early, ~early):
        yield {name: df.where(part) for name, df in inputs.staging().items()}


def stream_tracking_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking events ingested as a stream, insert-only within the look-back window."""
    wh = Warehouse(spark, work_dir(spark, "event-stream"))
    for delivery in _deliveries(Inputs.read(spark, tables_dir)):
        wh.stage("stg_tracking_events", delivery["stg_tracking_events"])
        ingest.stream_tracking_events(
            spark, wh.path("staging"), wh.path("events"), wh.path("rejected"), wh.path("checkpoints", "events"), REPROCESS_DAYS
        )
    return ingest.stored_events(spark, wh.path("events"))


def streaming_daily_otif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OTIF kept current by a stream over all six staging tables."""
    inputs = Inputs.read(spark, tables_dir)
    wh = Warehouse(spark, work_dir(spark, "otif-stream"))
    wh.create()
    warehouse.seed(wh, inputs, (CALENDAR_START, CALENDAR_END))
    for delivery in _deliveries(inputs):
        for name, df in delivery.items():
            wh.stage(name, df)
        ingest.stream_daily_otif(spark, wh, wh.path("daily_otif"), wh.path("checkpoints", "otif"), REPROCESS_DAYS)
    return daily_otif.read(spark, wh.path("daily_otif"))
