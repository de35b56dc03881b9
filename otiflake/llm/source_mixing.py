"""Mixing of sources to target weights by proportionate fair scheduling.

Each source's documents form blocks.  With target weight ``w``, a source's
``i``-th block (from 0) is released at slot ``i / w`` and due at slot
``(i + 1) / w``; running the released block with the earliest deadline keeps
every source within one block of its exact share at every point.  The blocks grow
with the corpus, so that their number, and with it the schedule, stays bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from otiflake.llm.shared import pin

# Blocks that a corpus is cut into, besides the last one of each source.
BLOCKS = 100_000
# Documents that are numbered together in one task.
BUCKET_DOCS = 2_000


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> list[tuple[int, int, int]]:
    """The (source, block, slot) of all blocks by earliest deadline, from each source's weight and number of blocks.

    A slot is left empty when no block is released, as sources have run out.
    """
    total = sum(map(Fraction, weights))
    slots_a_block = [total / Fraction(w) for w in weights]
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    order, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * slots_a_block[source] // 1), source, block))
        _, source, block = heapq.heappop(ready)
        order.append((source, block, slot))
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * slots_a_block[source] // 1, source, block + 1))
        slot += 1
    return order


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5) -> DataFrame:
    """Give every row of ``docs`` its place in an order that mixes sources by weight.

    Adds ``block`` (the row's block within its source), ``slot`` (when that
    block's turn comes) and ``place`` within the block.  Reading in the order
    of ``slot, place`` meets each source to within one block of its weight
    until a source runs out; no row is dropped or repeated.  ``weights`` maps
    sources to relative weights above 0, and a source without one gets the smallest;
    by default a source's weight is its row count to the ``power``.  Up to
    ``BLOCKS`` rows, each row is a block.

    Sources smaller than a block can't be further than that from their share.  They
    take turns together, with their summed weight, so any number of them will do.

    A null ``source`` is the source ``""``.  Rows are ordered within a source
    by a hash of ``doc_id``, so repeated rows stand side by side.  Existing
    columns of the three names are replaced.
    """
    docs, spark = docs.drop("block", "slot", "place"), docs.sparkSession
    name = F.coalesce(F.col("source").cast("string"), F.lit(""))
    sizes = docs.groupBy(name.alias("name")).agg(F.count("*").alias("rows"))
    if weights:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, given double")
        sizes = sizes.join(given, "name", "left").withColumn("weight", F.coalesce("given", F.lit(float(min(weights.values())))))
    else:
        sizes = sizes.withColumn("weight", F.pow("rows", F.lit(power)))
    sizes = pin(sizes.select("name", "rows", "weight"), "mixing-sources")
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    block_docs = max(1, -(-total // BLOCKS))

    # At most BLOCKS sources fill a block; the others are one group, the last.
    large = sizes.where(F.col("rows") >= block_docs).orderBy("name").collect()
    small = sizes.where(F.col("rows") < block_docs).agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    groups = [(r.rows, r.weight) for r in large] + ([(small.rows, small.weight)] if small.rows else [])
    turns = schedule([w for _, w in groups], [-(-n // block_docs) for n, _ in groups])
    turns = spark.createDataFrame(turns, "_group int, block long, slot long")
    named = spark.createDataFrame([(r.name, i, -(-r.rows // BUCKET_DOCS)) for i, r in enumerate(large)], "_name string, _group int, _buckets long")

    # Numbers within a group: the documents of earlier buckets, then the place in the bucket.
    dealt = docs.join(F.broadcast(named), name == F.col("_name"), "left").drop("_name").withColumns({
        "_group": F.coalesce("_group", F.lit(len(large))), "_order": F.xxhash64("doc_id"),
        "_bucket": F.pmod(F.xxhash64("doc_id"), F.coalesce("_buckets", F.lit(-(-(small.rows or 1) // BUCKET_DOCS)))),
    }).drop("_buckets")
    counts = dealt.groupBy("_group", "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = pin(counts.select("_group", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")), "mixing-buckets")
    within = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy("_order")) - 1
    number = F.col("_before") + F.col("_within")
    placed = dealt.withColumn("_within", within).join(counts, ["_group", "_bucket"])
    placed = placed.withColumns({"block": F.floor(number / block_docs), "place": number % block_docs})
    return placed.join(F.broadcast(turns), ["_group", "block"]).select(*docs.columns, "block", "slot", "place")
