"""Readers for staging drops and master data, always with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.sources.schemas import FEED_ORDERS, MASTER, STAGING


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one staging or master table under ``tables_dir`` with its declared schema.

    A table is either ``<name>.parquet`` or a folder ``<name>/`` (for staging,
    usually partitioned by ``run_date``).
    """
    schema = STAGING.get(name) or MASTER.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    try:
        return spark.read.schema(schema).parquet(f"{tables_dir}/{name}.parquet")
    except AnalysisException:
        return spark.read.schema(schema).parquet(f"{tables_dir}/{name}")


def read_feed(spark: SparkSession, tables_dir: str) -> Inputs:
    """The second feed's drops as staging tables, with the same master data.

    It sends each order as one message with its lines and promises; the other three
    tables have the columns of the staging tables.
    """
    orders = spark.read.schema(FEED_ORDERS).parquet(f"{tables_dir}/feed_orders.parquet")
    unpack = lambda c, name: orders.select("order_id", "run_date", F.inline(c)).select(*STAGING[name].names)
    flat = {
        name: spark.read.schema(STAGING[name]).parquet(f"{tables_dir}/{name.replace('stg_', 'feed_')}.parquet")
        for name in ("stg_shipments", "stg_shipment_lines", "stg_tracking_events")
    }
    return Inputs.read(spark, tables_dir).with_staging(
        stg_orders=orders.select(*STAGING["stg_orders"].names),
        stg_order_lines=unpack("lines", "stg_order_lines"),
        stg_promises=unpack("promises", "stg_promises"),
        **flat,
    )


class Inputs:
    """Handles on every input table of the warehouse, opened on first use.

    Opening a parquet table lists its files, so jobs that touch only a few
    tables never pay for the others.  ``with_staging`` returns a copy with
    some staging tables replaced (for example restricted to some drops).
    """

    NAMES = [*STAGING, *MASTER]

    def __init__(self, spark: SparkSession | None = None, tables_dir: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise KeyError(f"unknown tables {sorted(unknown)}")
        self._spark = spark
        self._dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(spark, tables_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self._spark is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = read_table(self._spark, self._dir, name)
        return frames[name]

    def staging(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STAGING}

    def with_staging(self, **frames: DataFrame) -> "Inputs":
        copy = Inputs(self._spark, self._dir, **self._frames)
        copy._frames.update(frames)
        return copy
