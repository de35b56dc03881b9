"""Streaming batches are idempotent: a replayed batch replaces its own output."""

import datetime as dt
import os

from pyspark.sql import functions as F

from otiflake.operators import loads
from otiflake.sources.tables import Inputs
from otiflake.streaming import ingest
from tests.helpers import canonical


def test_replayed_event_batch_is_not_duplicated(spark, small_dir, tmp_path):
    events = Inputs.read(spark, small_dir).stg_tracking_events
    mid = dt.date(2025, 10, 15)
    first = events.where(F.col("run_date") <= F.lit(mid))
    second = events.where(F.col("run_date") > F.lit(mid))
    stored_root, rejected_root = os.path.join(tmp_path, "events"), os.path.join(tmp_path, "rejected")
    ingest.apply_event_batch(first, 0, stored_root, rejected_root, 3)
    ingest.apply_event_batch(second, 1, stored_root, rejected_root, 3)
    ingest.apply_event_batch(second, 1, stored_root, rejected_root, 3)
    got = canonical(ingest.stored_events(spark, stored_root).collect())
    expected = canonical(loads.load_tracking_events(events, 3).collect())
    assert got == expected
    counts = spark.read.parquet(rejected_root).agg(
        F.sum("too_old"), F.sum("future"), F.sum("already_stored"), F.sum("loaded")
    ).first()
    assert sum(counts) == events.count()
    assert counts[3] == len(expected)


def test_loaded_events_keep_as_many_parts_as_shuffles_have(spark, small_dir):
    loaded = loads.load_tracking_events(Inputs.read(spark, small_dir).stg_tracking_events)
    assert loaded.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
