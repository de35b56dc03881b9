"""Sharding of documents by a weighted hash tree of regions, racks and shards.

From the root down, every child of a node draws a number for the document's id,
an exponential one with the child's weight as its rate, and the smallest wins.
A child is so chosen in proportion to its weight, and a changed weight changes
no other child's draw: documents move only into or out of the subtrees whose
weights changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from otiflake.llm.shared import work_folder

# A node maps names to nodes; a node of shards maps their numbers to weights.
Tree = Mapping[str, "Tree"] | Mapping[int, float]
# Documents in a shard's file.
FILE_ROWS = 20_000


def even_tree(shards: int, rack_shards: int = 4, region_racks: int = 2) -> dict:
    """Regions of racks of equally weighted shards, numbered from 0."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // rack_shards
        tree.setdefault(f"region {rack // region_racks}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard in a region of its own: no other subtree's weight changes, so only this shard gains."""
    return {**tree, f"region of shard {shard}": {f"rack of shard {shard}": {shard: weight}}}


def weight_of(node: Tree | float) -> float:
    return sum(weight_of(child) for child in node.values()) if isinstance(node, Mapping) else node


def shards_of(node: Tree) -> list[int]:
    return [s for name, child in node.items() for s in (shards_of(child) if isinstance(child, Mapping) else [name])]


def place(key: Column, node: Tree, path: str = "") -> Column:
    """The shard that a key reaches by the draws on its way down the tree."""
    children = [(name, child) for name, child in node.items() if weight_of(child) > 0]

    def drawn(name: str | int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / 2.0**53
        return -F.log(uniform) / weight

    draws = [F.struct(drawn(name, weight_of(child)), F.lit(i).alias("child")) for i, (name, child) in enumerate(children)]
    chosen = F.least(*draws)["child"] if len(draws) > 1 else F.lit(0)
    ends = [place(key, child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(name) for name, child in children]
    found = ends[-1]
    for i in range(len(ends) - 2, -1, -1):
        found = F.when(chosen == i, ends[i]).otherwise(found)
    return found


def write_shards(docs: DataFrame, tree: Tree, path: str, larger: Tree | None = None) -> DataFrame:
    """Write every document to the folder of its shard and return where it stands there.

    Adds ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``, the row's
    number within its shard from 0 in the order of its files, and with a ``larger``
    tree ``grown_shard``, the shard it would have there.  Existing columns of these
    names are replaced.

    A document's place depends on its ``doc_id`` alone.  Rows that repeat an id share
    a shard, as do all rows without one; files take a shard's rows in turn, so that
    even those don't gather in one task.  A null text has no bytes.  All rows and all
    other columns are kept as they are.
    """
    docs = docs.drop("size", "shard", "slot", "grown_shard")
    added = {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1, "shard": place(F.col("doc_id"), tree).cast("int")}
    if larger:
        added["grown_shard"] = place(F.col("doc_id"), larger).cast("int")
    shards = len(shards_of(tree))
    files = -(-docs.count() // (shards * FILE_ROWS)) or 1
    turn = F.monotonically_increasing_id() % files
    placed = docs.withColumns(added).withColumn("_file", turn).repartition(shards * files, "shard", "_file").drop("_file")
    placed.write.partitionBy("shard").parquet(path)

    stored = docs.sparkSession.read.schema(placed.schema).parquet(path)
    stored = stored.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    sizes = stored.groupBy("shard", "_path").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_path", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    found = stored.join(offsets, ["shard", "_path"]).withColumn("slot", F.col("_before") + F.col("_row"))
    return found.select(*docs.columns, *added, "slot")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents dealt to equally weighted shards, stored in the shared folder, with the shard each has when one is added."""
    tree = even_tree(shards)
    return write_shards(docs, tree, work_folder(docs.sparkSession, "shards"), grown(tree, shards))
