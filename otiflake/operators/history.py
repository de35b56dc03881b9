"""What each drop changed: versions of stored rows and of order histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otiflake.operators.loads import ORDER_VALUES, latest_per_key, loadable_orders


def changes(per_drop: DataFrame, key: Sequence[str], values: Sequence[str], stored: DataFrame | None = None) -> DataFrame:
    """The rows of ``per_drop`` that give their key new values.

    ``per_drop`` holds one row for each key and ``run_date``; ``stored`` holds the
    state before them.  A drop that repeats a key's state gives no row, one that
    returns to an earlier state does.  ``inserted`` marks a key's first row.
    """
    rows = per_drop.select(*key, "run_date", *values)
    if stored is not None:
        rows = rows.unionByName(stored.select(*key, F.lit(None).cast("date").alias("run_date"), *values))
    state = F.struct(*values)
    before = F.lag(state).over(Window.partitionBy(*key).orderBy(F.col("run_date").asc_nulls_first()))
    compared = rows.select("*", before.isNull().alias("inserted"), state.eqNullSafe(before).alias("_same"))
    return compared.where(F.col("run_date").isNotNull() & ~F.col("_same")).drop("_same")


def order_history(stg_orders: DataFrame, service_level_master: DataFrame) -> DataFrame:
    """Every state of every order with the drops between which it held.

    ``valid_from`` is the drop that began the version, ``valid_to`` the one that
    ended it (NULL for the current one).  The versions valid on a day are the
    orders fact of that day.
    """
    per_drop = latest_per_key(loadable_orders(stg_orders, service_level_master), ["order_id", "run_date"], ORDER_VALUES)
    versions = Window.partitionBy("order_id").orderBy("run_date")
    return changes(per_drop, ["order_id"], ORDER_VALUES).select(
        "order_id",
        F.row_number().over(versions).alias("version"),
        *ORDER_VALUES,
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(versions).alias("valid_to"),
    )


def orders_as_of(history: DataFrame, day: str) -> DataFrame:
    """The orders fact as it stood after the drop of ``day``."""
    on = F.lit(day).cast("date")
    held = (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on))
    return history.where(held).select("order_id", *ORDER_VALUES)
