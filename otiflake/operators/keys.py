"""Surrogate keys, keyed upserts and change classification.

Surrogate ids are dense numbers ``base + 1, base + 2, ...`` in a declared
order of the new business keys, so a key added by a later drop always gets
a higher id than every key before it, and the ids do not depend on how the
data happens to be partitioned.  A global ``row_number()`` would pull every
new key into one task; instead new keys are range-partitioned and sorted,
pinned with a reliable checkpoint (so a recomputed partition holds the same
rows), and each partition adds the row counts of the partitions before it --
a table with one row per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otiflake.functions import broadcast_if_small

_POS_BITS = 33
BUCKET, BUCKETS = "_bucket", 1024


def assign_keys(new_rows: DataFrame, order_by: Sequence[str], id_col: str, base_id: int = 0) -> DataFrame:
    """Number ``new_rows`` from ``base_id + 1`` in ``order_by`` order into ``id_col``.

    Rows equal in every ``order_by`` column get distinct, consecutive ids in
    an unspecified order among themselves.
    """
    spark = new_rows.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = new_rows.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _POS_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    )
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(broadcast_if_small(offsets, parts), "_pid")
    ident = (F.lit(int(base_id)) + F.col("_off") + F.col("_pos") + 1).cast("long")
    return numbered.withColumn(id_col, ident).drop("_mid", "_pid", "_pos", "_off")


def deal_by_range(rows: DataFrame, column: str) -> DataFrame:
    """Deal rows by ranges of a numeric column that hold about as many rows each, with the number of their range."""
    bounds = rows.agg(F.percentile_approx(column, [i / BUCKETS for i in range(1, BUCKETS)])).first()[0] or [0]
    splits = [-math.inf, *sorted({float(b) for b in bounds}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=BUCKET).transform(rows).repartition(BUCKET)


def number_histories(rows: DataFrame, key: Sequence[str], id_col: str, base_id: int = 0) -> DataFrame:
    """Give all rows of a key one id: keys are numbered from ``base_id + 1`` by the drop that inserted them, then by key.

    ``rows`` holds what each drop changed, with one ``inserted`` row for each key, dealt
    by ranges of the first key column (:func:`deal_by_range`).  Every step keeps to
    these ranges, so rows stay where they are.
    """
    fresh = F.col("inserted")
    counts = rows.where(fresh).groupBy(BUCKET, "run_date").agg(F.count("*").alias("_n"))
    before = Window.orderBy("run_date", BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(BUCKET, "run_date", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.row_number().over(Window.partitionBy(BUCKET, "run_date", "inserted").orderBy(*key))
    # One offset for each drop and range, however many rows there are.
    placed = rows.withColumn("_place", place).join(F.broadcast(offsets), [BUCKET, "run_date"], "left")
    own = F.when(fresh, F.lit(int(base_id)) + F.col("_off") + F.col("_place")).cast("long")
    return placed.withColumn(id_col, F.max(own).over(Window.partitionBy(BUCKET, *key))).drop(BUCKET, "_place", "_off")


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id of a table, 0 when empty (a single scalar to the driver)."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v or 0)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    id_col: str | None = None,
    new_id_order: Sequence[str] | None = None,
    base_id: int | None = None,
) -> DataFrame:
    """Insert new keys and overwrite the listed columns of matched keys; never delete.

    ``incoming`` holds one row per key.  A matched key takes the incoming
    values even where they are NULL.  Existing ids never change; new keys
    get ids above every existing one in ``new_id_order`` (columns of
    ``incoming``, default the key), numbered after ``base_id`` (default: the
    largest id of ``existing``; pass it when ``existing`` is only part of a
    table).  Output columns: the id (if any), the key and the values.
    """
    extra = [c for c in (new_id_order or []) if c not in key and c not in values]
    e = existing.select(*key, *([id_col] if id_col else []), *values).withColumn("_old", F.lit(True)).alias("e")
    i = incoming.select(*key, *values, *extra).withColumn("_new", F.lit(True)).alias("i")
    j = e.join(i, list(key), "full")
    merged = [F.when(F.col("i._new"), F.col(f"i.{v}")).otherwise(F.col(f"e.{v}")).alias(v) for v in values]
    if not id_col:
        return j.select(*key, *merged)
    out = j.select(*key, F.col(f"e.{id_col}").alias(id_col), *merged, *[F.col(f"i.{c}").alias(c) for c in extra])
    kept = out.where(F.col(id_col).isNotNull())
    base = max_id(existing, id_col) if base_id is None else base_id
    fresh = assign_keys(out.where(F.col(id_col).isNull()).drop(id_col), list(new_id_order or key), id_col, base)
    cols = [id_col, *key, *values]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def change_log(
    existing: DataFrame, staged: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per drop: keys inserted and keys whose stored values changed, as a sequential load sees them.

    ``staged`` holds the rows each drop would apply (``run_date`` included).
    Each drop is reduced to one row per key with the same tie rule as the
    load, then compared with the key's previous state -- the stored row or
    an earlier drop -- by a window partitioned by the key.
    """
    from otiflake.operators.loads import latest_per_key

    per_drop = latest_per_key(staged, [*key, "run_date"], values)
    before = existing.select(*key, *values).withColumn("run_date", F.lit(None).cast("date"))
    u = before.unionByName(per_drop)
    w = Window.partitionBy(*key).orderBy(F.col("run_date").asc_nulls_first())
    prev_exists = F.lag(F.lit(1)).over(w)
    changed = F.lit(False)
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.lag(F.col(v)).over(w))
    tagged = u.select("run_date", prev_exists.isNull().alias("_ins"), changed.alias("_chg"))
    return (
        tagged.where(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count_if(F.col("_ins")).alias("inserted_rows"),
            F.count_if(~F.col("_ins") & F.col("_chg")).alias("updated_rows"),
        )
    )
