"""A warehouse folder of plain Parquet tables.

    staging/<table>/run_date=YYYY-MM-DD/   a day's drop, as it came
    <star table>/run_id=N/                 the rows that load run N added or changed,
                                           events further by event_date=YYYY-MM-DD/
    etl_run_audit/, etl_table_audit/       what each run did

A run writes its rows first and logs SUCCESS last.  Readers take the rows of
successful runs only, and of each key the latest, so a run that stops half-way
changes nothing.  Nothing stored is ever rewritten but a day's staged drop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from otiflake.operators.loads import latest_per_key
from otiflake.sources.schemas import AUDIT, STAGING, STAR, STAR_KEYS

# What every star row carries besides its own columns.
LOAD_COLUMNS = [("inserted", T.BooleanType()), ("run_date", T.DateType()), ("run_id", T.LongType())]
EVENTS = "fact_tracking_events"
SEED_RUN = 0


class Warehouse:
    """Reads and appends to the tables under ``root``; one load at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, schema: T.StructType, *parts: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(*parts))

    def create(self, reset: bool = False, tables: Collection[str] = (*STAR, *STAGING)) -> None:
        """Create all missing audit tables and ``tables``, empty; with ``reset``, empty the star tables and keep the rest."""
        for name, schema in STAR.items():
            if name not in tables:
                continue
            rows = self.spark.createDataFrame([], T.StructType([*schema.fields, *[T.StructField(*c) for c in LOAD_COLUMNS]]))
            rows.write.mode("overwrite" if reset else "ignore").partitionBy("run_id").parquet(self.path(name))
        for name, schema in STAGING.items():
            if name not in tables:
                continue
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("run_date").parquet(self.path("staging", name))
        for name, schema in AUDIT.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
        if reset:
            now = dt.datetime.now()
            self.log_runs([(self.next_run_id(), now.date(), 0, now, now, "RESET", None)])

    # Staging ---------------------------------------------------------------------

    def stage(self, name: str, df: DataFrame, day: dt.date | None = None) -> None:
        """Store a day's drop in place of its earlier copy, or every day found in ``df``."""
        df = df.select(*STAGING[name].names)
        if day is None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(self.path("staging", name))
        else:
            df = df.where(F.col("run_date") == F.lit(day)).drop("run_date")
            df.write.mode("overwrite").parquet(self.path("staging", name, f"run_date={day}"))

    def staged(self, name: str) -> DataFrame:
        return self._read(STAGING[name], "staging", name).select(*STAGING[name].names)

    # Star tables -----------------------------------------------------------------

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows that carry the load columns.

        Every task writes a file for each run it has rows of, and of events for each
        date, so rows of many runs or dates should come gathered by them.
        """
        rows = rows.select(*STAR[table].names, *[c for c, _ in LOAD_COLUMNS])
        parts = ["run_id", "event_date"] if table == EVENTS else ["run_id"]
        rows.write.mode("append").partitionBy(*parts).parquet(self.path(table))

    def all_rows(self, table: str) -> DataFrame:
        """Every row in a table's folder, those of unfinished runs included."""
        return self._read(T.StructType([*STAR[table].fields, *[T.StructField(*c) for c in LOAD_COLUMNS]]), table)

    def rows(self, table: str) -> DataFrame:
        """All versions of a table's rows from successful runs."""
        done = self.run_log().where("status = 'SUCCESS'").select("run_id").union(self.spark.range(SEED_RUN, SEED_RUN + 1).toDF("run_id"))
        return self.all_rows(table).join(done, "run_id", "left_semi")

    def holds(self, table: str) -> bool:
        """Whether a table has any row, so that loads into an empty one need not look for earlier rows."""
        return not self.rows(table).isEmpty()

    def current(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """A table as the last successful run left it, or only the rows of the given keys."""
        rows = self.rows(table)
        if table not in STAR_KEYS:
            return rows.select(*STAR[table].names)
        key = STAR_KEYS[table]
        if keys is not None and self.holds(table):
            rows = rows.join(keys.select(*key).distinct(), key, "left_semi")
        values = [c for c in STAR[table].names if c not in key]
        return latest_per_key(rows, key, values, order=("run_id", "run_date")).select(*STAR[table].names)

    # Audit -----------------------------------------------------------------------

    def run_log(self) -> DataFrame:
        """The log's rows: a run is logged when it starts and again when it ends."""
        return self._read(AUDIT["etl_run_audit"], "etl_run_audit")

    def table_log(self) -> DataFrame:
        return self._read(AUDIT["etl_table_audit"], "etl_table_audit")

    def next_run_id(self) -> int:
        return (self.run_log().agg(F.max("run_id")).first()[0] or SEED_RUN) + 1

    def log_runs(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, AUDIT["etl_run_audit"]).coalesce(1).write.mode("append").parquet(self.path("etl_run_audit"))

    def last_loaded_day(self) -> dt.date | None:
        """The latest day loaded since the warehouse was created or reset."""
        log = self.run_log()
        since = log.where("status = 'RESET'").agg(F.coalesce(F.max("run_id"), F.lit(SEED_RUN))).first()[0]
        return log.where((F.col("status") == "SUCCESS") & (F.col("run_id") > since)).agg(F.max("run_date")).first()[0]
