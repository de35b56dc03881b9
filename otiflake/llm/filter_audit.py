"""What document filters remove, and how much of it other filters would remove too.

Documents that fail the same filters in the same part of the corpus form one
cell, so the corpus shrinks to at most 32 cells a part.  A walk over all subsets
of filters toggles one filter at a time (Gray code).  Each cell counts the active
filters it fails, and joins or leaves the survivors when that count leaves or
reaches zero.  Every figure for any order of the filters is a difference between
the survivors of two subsets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from otiflake.llm.shared import pin

FILTERS = "ABCDE"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
COUNTS = ["n", "good", "toxic"]
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits from the lowest.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 3% of
    the characters are capitals A-Z; D: holds one of ``#$%&*|``.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    failed = [
        len(words) < 200,
        2 * len(set(words)) < len(words),
        100 * (len(raw) - len(raw.translate(None, UPPER))) > 3 * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    ]
    return sum(fails << i for i, fails in enumerate(failed))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part (``lang``) and set of failed filters.

    Filter E fails on every text that a document with a smaller id has too.  Of each
    text, only the document with the smallest id passes it, so counting these apart
    takes no join of documents with their copies.
    """
    text = F.coalesce("text", F.lit(""))
    mask = F.pandas_udf(lambda texts: texts.map(text_failures).astype("int32"), IntegerType())
    seen = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.sha2(text, 256).alias("same"), mask(text).alias("mask"))
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    counts = [F.count("*").alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in COUNTS[1:]]]
    rows = pin(seen.join(known, "doc_id", "left").groupBy("doc_id", "same", "mask", "part").agg(*counts), "filter-failures")

    by_doc = rows.groupBy("doc_id", "same", "mask").agg(F.collect_list(F.struct("part", *COUNTS)).alias("rows"))
    firsts = by_doc.groupBy("same", "mask").agg(F.min(F.struct("doc_id", "rows")).alias("first")).select("mask", F.inline("first.rows"))
    repeats = F.col("mask").bitwiseOR(1 << FILTERS.index("E")).alias("mask")
    moved = firsts.select(repeats, "part", *[(-F.col(c)).alias(c) for c in COUNTS])
    cells = rows.select(repeats, "part", *COUNTS).unionByName(firsts).unionByName(moved)
    return cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For every subset of filters, as bits, the summed ``counts`` of the cells that fail none of them."""
    alive = counts.sum(0)
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0] = alive
    failing = np.zeros(len(masks), np.int64)
    active = 0
    for i in range(1, 1 << filters):
        toggled = i & -i
        active ^= toggled
        hit = (masks & toggled) > 0
        before = failing.copy()
        failing[hit] += 1 if active & toggled else -1
        alive = alive - counts[(before == 0) & (failing > 0)].sum(0) + counts[(before > 0) & (failing == 0)].sum(0)
        states[active] = alive
    return states


def _audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    states = survivors(cells["mask"].to_numpy(), cells[COUNTS].to_numpy(), len(FILTERS))
    everything = len(states) - 1
    rows, removed_by = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            removed, good, toxic = states[active] - states[active | bit]
            active |= bit
            failing = states[0][0] - states[bit][0]
            alone = states[everything ^ bit][0] - states[everything][0]
            removed_by[name] += removed
            rows.append(("".join(order), step, states[active][0], removed, failing - removed, alone, good, toxic))
    table = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    table["shapley"] = [removed_by[order[step - 1]] for order, step in zip(table["filter_order"], table["step"])]
    return table.assign(part=cells["part"].iloc[0])[[c.split()[0] for c in AUDIT_SCHEMA.split(", ")]]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of five filters in each of their 120 orders, for every ``lang`` of ``docs``.

    Each row is one step of one order: documents ``kept`` after it, ``removed`` by
    it, failing its filter but gone before (``redundant``), and failing no other
    filter (``unique_fails``); ``good_lost`` and ``toxic_lost`` are removed documents
    with these labels; ``shapley`` is what the filter removes, summed over all orders.

    A null text is an empty one and a null ``lang`` the part ``""``.  Rows that repeat
    an id don't count as copies of each other; rows without an id are one such group,
    before all others.  A document without labels is neither good nor toxic; of
    repeated labels, any 1 counts.  Empty ``docs`` give no rows.  Other columns are ignored.
    """
    return failure_cells(docs, labels).groupBy("part").applyInPandas(_audit_part, AUDIT_SCHEMA)
