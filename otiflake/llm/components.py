"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otiflake.llm.shared import pin


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it is connected to.

    ``links`` has two columns of one type, each row an undirected link; rows
    with a null and links of a node with itself say nothing.  Returns
    ``node, component`` for every node but the smallest of its component.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then its smaller neighbours do.  Links
    never multiply, and the number of steps grows with the logarithm of the
    longest path.
    """
    a, b = links.columns
    down = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}").distinct()
    down = pin(down, "components")
    while not _settled(down):
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # (u, v) with v > u: v moves from u to u's smallest neighbour, or stays with u.
        large = down.select(F.col("v").alias("u"), F.col("u").alias("v")).join(pin(least, "components-least"), "u")
        large = pin(large.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components-large")
        least = pin(large.groupBy("u").agg(F.min("v").alias("m")), "components-least")
        # (u, v) with v < u: v and u both move to u's smallest neighbour.
        moved = large.join(least, "u")
        small = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").unionByName(least.toDF("u", "v")).distinct()
        down = pin(small, "components")
    return down.toDF("node", "component")


def _settled(down: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = down.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("below"))
    ends = ends.unionByName(down.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("below")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("below").alias("below")).where("up > 1 or up + below > 1").isEmpty()
