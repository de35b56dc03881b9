"""Removal of boilerplate lines: lines that many sites share.

HyperLogLog sketches of the sites that hold a line merge by aggregation, so a
line on every page costs no more than a rare one.  Lines whose estimate lies
near the threshold get an exact count of their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.llm.shared import let, pin

SKETCH_LG = 12
# Relative error that an estimate may have: five standard errors of the sketch.
NEAR = 5 * 1.04 / 2 ** (SKETCH_LG / 2)
BLANK = " \t\x0b\f\r"


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(BLANK))


def boilerplate_lines(docs: DataFrame, min_sites: int = 10, min_chars: int = 20, site: str = "source") -> DataFrame:
    """Hashes of the lines that at least ``min_sites`` sites hold, with their number of sites.

    Lines under ``min_chars`` characters say too little to be boilerplate.
    ``n_sites`` is an estimate unless it is close to ``min_sites``.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(_trimmed(line)) >= min_chars)
    keys = F.array_distinct(F.transform(lines, lambda line: F.xxhash64(_trimmed(line))))
    held = docs.where(F.col(site).isNotNull()).select(F.explode(keys).alias("line"), F.xxhash64(site).alias("site"))
    # A line on enough sites is in as many documents; most lines are in one and need no sketch.
    frequent = pin(held.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line"), "frequent-lines")
    # Stored, so that the join can split a line that very many documents hold.
    seen = pin(held.join(frequent, "line", "left_semi"), "frequent-line-sites")
    spread = seen.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG))).alias("n_sites"))
    spread = pin(spread.where(F.col("n_sites") >= min_sites * (1 - NEAR)), "line-spread")
    unsure = spread.where(F.col("n_sites") <= min_sites * (1 + NEAR)).select("line")
    exact = seen.join(unsure, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    sites = F.coalesce("exact", "n_sites")
    return spread.join(exact, "line", "left").select("line", sites.alias("n_sites")).where(F.col("n_sites") >= min_sites)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, min_chars: int = 20, max_removed: float = 0.5, site: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_removed`` lines counted.

    A document that would lose more than ``max_removed`` of its characters may
    be a copy of other documents rather than a page with boilerplate.  It loses
    only lines that ``min_sites`` sites hold on pages that keep more; lines that
    spread through copies stay, for near-duplicate removal to judge.  Rows without a site don't
    count towards a line's spread but are cleaned.  A null text stays null.
    White space around lines is ignored in comparisons and kept in texts.
    Every row is returned; an existing ``n_removed`` is replaced.
    """
    known = boilerplate_lines(docs, min_sites, min_chars, site).select("line")
    key = F.struct("doc_id", F.xxhash64("text").alias("text"), F.length("text").alias("n"), F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"))
    lines = docs.select(key.alias("_doc"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.length(_trimmed(F.col("line"))) >= min_chars).select("_doc", "at", F.length("line").alias("n"), F.xxhash64(_trimmed(F.col("line"))).alias("line"))
    hits = lines.join(known, "line", "left_semi").groupBy("_doc").agg(F.collect_set(F.struct("at", "n", "line")).alias("_hits"))
    lost = F.aggregate("_hits", F.lit(0), lambda n, hit: n + hit["n"] + 1)
    found = F.transform("_hits", lambda hit: F.struct(hit["at"].alias("at"), hit["line"].alias("line")))
    hits = hits.select("_doc.*", found.alias("_hits"), (lost > F.col("_doc.n") * max_removed).alias("mostly"))
    hits = pin(hits, "boilerplate-documents")
    # Of documents that are mostly shared lines, those lines that ordinary pages spread too.
    doubtful = hits.where("mostly").select("doc_id", "text", "site", F.inline("_hits"))
    ordinary = hits.where("not mostly and site is not null").select("site", F.explode(F.array_distinct("_hits.line")).alias("line")).distinct()
    spread = ordinary.join(doubtful.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites)
    sure = doubtful.join(pin(spread.select("line"), "ordinary-boilerplate"), "line", "left_semi").groupBy("doc_id", "text", "site").agg(F.collect_set("at").alias("_taken"))
    hits = hits.where("not mostly").select("doc_id", "text", "site", F.col("_hits.at").alias("_taken")).unionByName(sure)
    hits = hits.groupBy("doc_id", "text").agg(F.first("_taken").alias("_taken"))
    hits = pin(hits.toDF("_id", "_text", "_taken"), "boilerplate-found")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    found = docs.join(hits.hint("shuffle_hash"), same, "left")
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_taken")
    cleaned = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(left(lines), lambda at: F.get(lines, at)), "\n"))
    taken = F.col("_taken").isNotNull()
    removed = F.when(taken, F.size("_taken")).otherwise(0)
    columns = [F.when(taken, cleaned).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"]
    return found.select(*columns, removed.alias("n_removed"))
