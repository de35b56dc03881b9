"""Matching of staged codes to master codes that only look different."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from otiflake.sources.tables import Inputs


def plain_code(code: str) -> str:
    """A code without outer spaces, accents and upper case."""
    parts = unicodedata.normalize("NFD", code.strip(" "))
    return "".join(c for c in parts if unicodedata.category(c) != "Mn").lower()


@F.pandas_udf(StringType())
def plain_codes(codes: pd.Series) -> pd.Series:
    return codes.map(plain_code, na_action="ignore")


def reconcile_codes(inputs: Inputs) -> DataFrame:
    """Every staged code that is in no master as it is spelled, with the master code it means.

    Codes mean the same if they agree without outer spaces, accents and case.
    ``master_code`` is NULL unless exactly one master code does.  Staged rows are
    counted by code before anything else, so only distinct codes are compared.
    """
    pairs = [
        ("customer", inputs.stg_orders, "customer_code", inputs.customer_master),
        ("service_level", inputs.stg_orders, "service_level_code", inputs.service_level_master),
        ("product", inputs.stg_order_lines, "sku", inputs.product_master),
        ("carrier", inputs.stg_shipments, "carrier_code", inputs.carrier_master),
        ("warehouse", inputs.stg_shipments, "warehouse_code", inputs.warehouse_master),
    ]
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    staged = union([
        df.where(F.col(c).isNotNull()).groupBy(F.lit(name).alias("dimension"), F.col(c).alias("staged_code")).agg(F.count("*").alias("staged_rows"))
        for name, df, c, _ in pairs
    ])
    master = union([df.select(F.lit(name).alias("dimension"), F.col(c).alias("code")).where("code is not null").distinct() for name, _, c, df in pairs])
    unknown = staged.join(master.withColumnRenamed("code", "staged_code"), ["dimension", "staged_code"], "left_anti")
    alike = master.groupBy("dimension", plain_codes("code").alias("plain")).agg(F.count("*").alias("candidates"), F.min("code").alias("code"))
    return unknown.withColumn("plain", plain_codes("staged_code")).join(alike, ["dimension", "plain"], "left").select(
        "dimension", "staged_code", "staged_rows",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("code")).alias("master_code"),
    )
