"""Groups of near-duplicate documents by MinHash.

Every document's set of word shingles is reduced to a signature by
one-permutation hashing: one hash function deals the shingles to bins and
each bin keeps its smallest value; empty bins borrow from a random other bin
(optimal densification).  Bands of the signature are bucket keys.  A bucket
never emits all its pairs: its members are compared with a few centres
only, the bucket's best-connected member and random ones, which joins most
groups.  What this missed is then found exactly: two sets that overlap enough
share one of their rarest shingles, so the members of buckets that still hold
several groups are joined on those.  Each link is confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.llm.components import connected_components
from otiflake.llm.shared import mix, pin, run_hashes, word_hashes, words_of

BANDS, BAND_ROWS = 30, 5
BINS = BANDS * BAND_ROWS
# Random centres of a bucket.
CENTERS = 2
# Standard deviations by which a signature may understate a pair's similarity
# before the pair is given up unread: about one in a billion pairs.
SLACK = 6.0
# Counters that shingles are hashed to when their frequency is estimated.
COUNTERS = 1 << 20
# A bucket member as others see it.
MEMBER = "struct(rep, n)"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles."""
    runs = np.sort(run_hashes(word_hashes(words_of(text)), words))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


@lru_cache
def _layout() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bound of each bin, the order in which each empty bin asks others, band multipliers."""
    random = np.random.default_rng(7)
    edges = np.array([(i << 64) // BINS + (i > 0) for i in range(BINS)], np.uint64)
    donors = np.stack([random.permutation(BINS) for _ in range(BINS)])
    return edges, donors, random.integers(1, 1 << 63, BINS, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest shingle hash of each bin, empty bins filled from random full ones."""
    edges, donors, _ = _layout()
    at = np.searchsorted(shingles, edges)
    full = at < np.append(at[1:], len(shingles))
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    if len(empty):
        source[empty] = donors[empty, full[donors[empty]].argmax(axis=1)]
    return shingles[at[source]]


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One bucket key a band; the band's place is part of its key."""
    keys = (mix(sig) * _layout()[2]).reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)


def _features(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                s = shingle_set(text, words)
                if len(s):
                    sig = signature(s)
                    rows.append((len(s), xxhash.xxh128_digest(s.tobytes()), band_keys(sig), sig.astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            found = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "sketch"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    return run


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of signature bins in which two sketches agree."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, BINS) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def _sets(words: int):
    return lambda texts: texts.map(lambda text: shingle_set(text, words).tobytes())


def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Sizes of the intersections of stored shingle sets."""
    pairs = ((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b))
    return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs], dtype="int64")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(COUNTERS)).astype(np.int64)


def _count_shingles(words: int):
    """Number of texts that add to each counter, summed within a batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = np.concatenate([_counter(shingle_set(text, words)) for text in batch.text] or [np.array([], np.int64)])
            counters, n = np.unique(held, return_counts=True)
            yield pd.DataFrame({"counter": counters, "n": n})

    return run


def rarest_shingles(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, rarest first, and how many of them suffice against larger sets.

    Sets that overlap by ``percent`` share one of these shingles, and it is
    among the sufficient ones of the smaller set.  This holds for any order
    that all sets have in common, so ``frequency`` may be an estimate.
    """
    n = len(shingles)
    order = np.lexsort((shingles, frequency[_counter(shingles)]))
    return shingles[order[: n + 1 + -percent * n // 100]], n + 1 + -2 * percent * n // (100 + percent)


def _rarest(words: int, frequency: np.ndarray, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.text]
            rare = [rarest_shingles(s, frequency, percent) for s in sets]
            yield pd.DataFrame({"rep": batch.doc_id, "n": [len(s) for s in sets], "rare": [r.view(np.int64) for r, _ in rare], "enough": [k for _, k in rare]})

    return run


def _rare_pairs(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of documents of different ``groups`` that can overlap by ``percent``, by their rarest shingles.

    A shingle that a template gives to many documents is among the rarest of
    few of them.  Two members of the group that holds a shingle most often
    never meet through it.
    """
    texts = texts.join(groups.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    counts = texts.select("text").mapInPandas(_count_shingles(words), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counts.counter.to_numpy(np.int64)] = counts.n.to_numpy(np.int64)
    id_type = groups.schema["rep"].dataType.simpleString()
    rare = texts.select("doc_id", "text").mapInPandas(_rarest(words, frequency, percent), f"rep {id_type}, n long, rare array<long>, enough long")
    rare = rare.join(groups, "rep").select("rep", "group", "n", "enough", F.posexplode("rare").alias("at", "shingle"))
    rare = pin(rare.withColumn("short", F.col("at") < F.col("enough")).drop("enough"), "near-duplicate-rare")
    held = rare.groupBy("shingle", "group").agg(F.count("*").alias("size"), F.max("short").alias("short"))
    main = held.groupBy("shingle").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count("*").alias("groups"), F.max("short").alias("met"))
    rare = rare.join(pin(main.where("groups > 1 and met").select("shingle", "main"), "near-duplicate-rare-groups"), "shingle")
    rare = pin(rare.withColumn("outside", F.col("group") != F.col("main")).drop("main"), "near-duplicate-rare-shared")
    # Outsiders of a shingle's main group meet everyone, its members only outsiders.
    smaller = rare.where("short").select("shingle", "outside", "rep", "group", "n", "at")
    everyone = rare.select("shingle", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("outside"), *[F.col(c).alias(f"center_{c}") for c in ("rep", "group", "n", "at")])
    # Sets that overlap enough have this many shingles in common, none of them before the first shared one.
    common = F.col("n") + F.col("center_n")
    possible = lambda n, at: (F.col(n) - F.col(at)) * (100 + percent) >= common * percent
    ordered = (F.col("n") < F.col("center_n")) | ((F.col("n") == F.col("center_n")) & (F.col("rep") != F.col("center_rep")))
    met = smaller.join(everyone, ["shingle", "outside"]).where(ordered & (F.col("group") != F.col("center_group")) & possible("n", "at") & possible("center_n", "center_at"))
    return met.select("rep", "group", F.col("center_rep").alias("center"), "center_group").distinct()


def _pairs(members: DataFrame, centers: list[Column], percent: int) -> tuple[DataFrame, DataFrame]:
    """The centres of each bucket, and distinct pairs of a member and a centre.

    Pairs whose set sizes alone rule out a link are left out.  A member meets
    each centre once, however many buckets they share.
    """
    stars = members.groupBy("bucket").agg(F.max("size").alias("size"), F.array_compact(F.array_distinct(F.array(*centers))).alias("centers"))
    stars = pin(stars, "near-duplicate-centers")
    fits = lambda c: (c["rep"] != F.col("rep")) & (F.least(c["n"], "n") * 100 >= F.greatest(c["n"], "n") * percent)
    met = members.join(stars.drop("size"), "bucket").select("rep", F.filter("centers", fits).alias("centers"))
    met = met.groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_list("centers"))).alias("centers"))
    pairs = met.select("rep", F.explode("centers").alias("c")).select("rep", F.col("c.rep").alias("center"))
    return stars, pairs.select("rep", F.col("rep").alias("group"), "center", F.col("center").alias("center_group"))


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, each with its ``group``."""
    group = members.select("rep").distinct().join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    group = pin(group.select("rep", F.coalesce("component", "rep").alias("group")), "near-duplicate-groups")
    now = members.select("rep", "bucket").join(group, "rep")
    several = now.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return pin(now.join(several.select("bucket"), "bucket", "left_semi").select("rep", "group").distinct(), "near-duplicate-open")


def _rank() -> Column:
    """Orders bucket members by the number of documents they meet, ties by a hash."""
    return F.col("reach") * F.lit(1 << 16) + F.pmod(F.xxhash64("rep"), F.lit(1 << 16))


def _merged(labels: DataFrame, found: DataFrame) -> DataFrame:
    """Labels after links between groups, which are named by their smallest member."""
    joined = pin(connected_components(found), "near-duplicate-joined")
    moved = labels.join(joined.toDF("component", "target"), "component", "left")
    return pin(moved.select("node", F.coalesce("target", "component").alias("component")).unionByName(joined), "near-duplicate-labels")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    similarity is intersection over union of the distinct runs of
    ``shingle_words`` words (a shorter text is one run).  Returns one row per
    distinct ``doc_id``: ``n_shingles``, ``component_id`` (smallest id that
    links reach, itself included), ``kept`` (true for that smallest id) and
    ``n_rows`` (rows that carried the id).

    Null or word-less texts have no shingles and link with nothing.  Rows that
    repeat an id are one document, linked by any of its texts.  Rows without
    an id form one row with a null id, never linked and always kept.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>, sketch binary"
    features = pin(docs.select("doc_id", "text").mapInPandas(_features(shingle_words), schema), "near-duplicate-features")
    usable = features.where("doc_id is not null and n_shingles > 0")

    # Equal sets are one class; only its smallest id takes part in the search.
    classes = pin(usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "near-duplicate-classes")
    reps = usable.join(classes.withColumnRenamed("rep", "doc_id"), ["set_key", "doc_id"], "left_semi")
    buckets = reps.select(F.col("doc_id").alias("rep"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = pin(buckets.join(shared, "bucket"), "near-duplicate-members")
    reach = members.groupBy("rep").agg(F.sum("size").alias("reach"))
    members = pin(members.join(reach, "rep"), "near-duplicate-buckets")

    sketches = reps.select(F.col("doc_id").alias("rep"), "sketch")
    sim = percent / 100
    least = sim - SLACK * (sim * (1 - sim) / BINS) ** 0.5
    agreement, overlap, sets_of = F.pandas_udf(_agreement, "double"), F.pandas_udf(_overlap, "long"), F.pandas_udf(_sets(shingle_words), "binary")
    copies = usable.join(classes.where("copies > 1"), "set_key").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    # The texts that may be compared, stored once.
    ids = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = pin(docs.select("doc_id", "text").join(ids.hint("shuffle_hash"), "doc_id", "left_semi"), "near-duplicate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links between the groups of those pairs that overlap enough."""
        likely = (
            pairs.join(sketches, "rep")
            .join(sketches.toDF("center", "center_sketch"), "center")
            .where(agreement("sketch", "center_sketch") >= least)
            .drop("sketch", "center_sketch")
        )
        likely = pin(likely, "near-duplicate-pairs")
        ids = likely.select(F.explode(F.array("center", "rep")).alias("doc_id")).distinct()
        sets = texts.join(ids, "doc_id", "left_semi").select("doc_id", sets_of("text").alias("shingles"))
        sets = pin(sets, "near-duplicate-sets")
        checked = (
            likely.join(sets.toDF("rep", "shingles"), "rep")
            .join(sets.toDF("center", "center_shingles"), "center")
            .withColumn("shared", overlap("center_shingles", "shingles"))
            .withColumn("union", (F.length("shingles") + F.length("center_shingles")) / 8 - F.col("shared"))
            .where(F.col("shared") * 100 >= F.col("union") * percent)
            .select(F.col("group").alias("a"), F.col("center_group").alias("b"))
        )
        return pin(checked.distinct(), "near-duplicate-links")

    stars, pairs = _pairs(members, [F.max_by(F.expr(MEMBER), _rank()), *[F.min_by(F.expr(MEMBER), F.xxhash64("rep", F.lit(seed))) for seed in range(CENTERS)]], percent)
    # Where all but one member were centres, every pair has been compared.
    members = members.join(stars.where("size(centers) < size - 1").select("bucket"), "bucket", "left_semi")
    labels = connected_components(copies.where("a <> b").unionByName(confirmed(pairs)))
    found = confirmed(pin(_rare_pairs(texts, _open_members(members, labels), shingle_words, percent), "near-duplicate-rare-pairs"))
    if not found.isEmpty():
        labels = _merged(labels, found)

    per_doc = features.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
    component = F.coalesce("component", "doc_id")
    return per_doc.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"), "n_rows"
    )
