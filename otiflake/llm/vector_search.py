"""Exact nearest vectors by inner product, as a Voronoi join.

A bounded number of pivot vectors divides the data into cells.  For a query
``q`` and a cell with pivot ``p`` and radius ``r``, every score lies within
``q.p - |q| r`` and ``q.p + |q| r``.  The cells' counts and lower bounds give
each query a score that its result must reach; it is copied only to the cells
whose upper bound reaches it and solved there by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from otiflake.llm.shared import pin

PIVOTS = 48
# Largest numbers of vectors and of queries that meet in one task.
CELL_ROWS, QUERY_ROWS = 20_000, 2_000
# Inner products of integers up to here are exact in doubles.
EXACT = 2**53


def _prepared(vectors: DataFrame, scale: int) -> DataFrame:
    """One integer vector for each id, all of one length."""
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(v.isNotNull() & F.col("vec_id").isNotNull() & (F.size(v) > 0) & sound)
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    usable = pin(usable.select("vec_id", whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    lengths = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("v") == (lengths.n if lengths else 0))


def _assign(pivots: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.v.to_numpy()).astype(float)
            apart = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
            cell = apart.argmin(1)
            radius = np.linalg.norm(x - pivots[cell], axis=1)
            yield batch.assign(cell=cell, radius=radius)

    return run


def _route(pivots: np.ndarray, cells: np.ndarray, counts: np.ndarray, radii: np.ndarray, k: int):
    """Copies each query to the cells that can hold one of its ``k`` best."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = np.stack(batch.v.to_numpy()).astype(float)
            middle = q @ pivots[cells].T
            # The slack covers the rounding of doubles.
            reach = np.linalg.norm(q, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
            order = np.argsort(reach - middle, axis=1)
            # One vector more than k, since the query itself may be among them.
            enough = np.cumsum(counts[order], axis=1) > k
            last = np.where(enough.any(1), enough.argmax(1), 0)
            lower = np.take_along_axis(middle - reach, order, 1)[np.arange(len(q)), last]
            least = np.where(enough.any(1), lower, -np.inf)
            row, cell = np.nonzero(middle + reach >= least[:, None])
            yield pd.DataFrame({"query_id": batch.vec_id.to_numpy()[row], "v": batch.v.to_numpy()[row], "cell": cells[cell]})

    return run


def _solve(k: int):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(data):
            data = data.sort_values("vec_id")
            ids, x, q = data.vec_id.to_numpy(), np.stack(data.v.to_numpy()), np.stack(queries.v.to_numpy())
            small = float(np.abs(x).max()) * float(np.abs(q).max()) * x.shape[1] < EXACT
            scores = (q.astype(float) @ x.T.astype(float)).astype(np.int64) if small else q @ x.T
            for query, s in zip(queries.query_id, scores):
                other = ids != query
                mine, s = ids[other], s[other]
                if len(s) > k:
                    cut = np.partition(s, -k)[-k]
                    above = np.flatnonzero(s > cut)
                    at = np.append(above, np.flatnonzero(s == cut)[: k - len(above)])
                    mine, s = mine[at], s[at]
                out.append(pd.DataFrame({"query_id": query, "vec_id": mine, "score": s}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding``; ``is_query`` picks
    the queries by ``vec_id``.  Components become ``floor(scale * x)``.  Returns
    ``query_id, rank, vec_id, score``; equal scores rank by the smaller
    ``vec_id``; a query is not its own result.

    Vectors that are null, empty, of another length than most, or hold a null
    or non-finite component take no part, nor do rows without an id.  Rows
    that repeat an id count once (of several vectors, the smallest).
    """
    spark = vectors.sparkSession
    data = _prepared(vectors, scale)
    drawn = data.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(np.array([r.v for r in drawn], float), axis=0)
    data = pin(data.mapInPandas(_assign(pivots), "vec_id long, v array<long>, cell int, radius double"), "vector-cells")
    summary = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("r")).orderBy("cell").collect()
    cells, counts, radii = (np.array([row[i] for row in summary]) for i in range(3))
    route = _route(pivots, cells, counts, radii, k)
    queries = pin(data.where(is_query).select("vec_id", "v").mapInPandas(route, "query_id long, v array<long>, cell int"), "vector-queries")
    # A cell's vectors and queries are dealt into blocks, and every block of one meets every block of the other.
    asked = {row.cell: row["count"] for row in queries.groupBy("cell").count().collect()}
    blocks = [(int(c), -(-int(n) // CELL_ROWS), -(-asked.get(int(c), 0) // QUERY_ROWS)) for c, n in zip(cells, counts)]
    blocks = F.broadcast(spark.createDataFrame(blocks, "cell int, parts int, turns int"))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    data = data.join(blocks, "cell").where("turns > 0").withColumn("part", deal("vec_id", "parts")).withColumn("turn", every("turns"))
    queries = queries.join(blocks, "cell").withColumn("turn", deal("query_id", "turns")).withColumn("part", every("parts"))
    key = ["cell", "part", "turn"]
    pairs = queries.select(*key, "query_id", "v").groupBy(*key).cogroup(data.select(*key, "vec_id", "v").groupBy(*key))
    found = pairs.applyInPandas(_solve(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
