"""The stored daily OTIF table: one partition for each promised delivery date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.functions import rate

SCHEMA = "order_lines long, otif_lines long, promised_delivery_date date"


def write_dates(figures: DataFrame, path: str) -> None:
    """Replace the figures of the dates in ``figures`` and leave every other date as it is.

    A date without lines is kept with zeros, which readers leave out.
    """
    rows = figures.select("order_lines", "otif_lines", "promised_delivery_date").repartition("promised_delivery_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("promised_delivery_date").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The daily OTIF report as stored; empty before anything is."""
    try:
        stored = spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException:
        stored = spark.createDataFrame([], SCHEMA)
    return stored.where("order_lines > 0").select(
        "promised_delivery_date", "order_lines", "otif_lines", rate("otif_lines", "order_lines").alias("otif_rate")
    )


def write_restatements(restated: DataFrame, path: str) -> None:
    """Bring the stored table up to date with the last figures of every restated date."""
    last = restated.groupBy("promised_delivery_date").agg(F.max(F.struct("run_date", "order_lines", "otif_lines")).alias("last"))
    write_dates(last.select("promised_delivery_date", "last.order_lines", "last.otif_lines"), path)
