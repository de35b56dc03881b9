"""Sharding, clustering and the filter audit against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from otiflake.llm import queries, sharding
from otiflake.llm.centroid_clustering import Simplex, cluster_vectors
from otiflake.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string"


def shard_counts(spark, tree, n=20000):
    rows = spark.range(n).select("id", sharding.place(F.col("id"), tree).alias("shard")).collect()
    return {r.id: r.shard for r in rows}


def test_shards_follow_weights_and_only_changed_subtrees_move(spark):
    tree = {"east": {"a": {0: 1.0, 1: 3.0}, "b": {2: 4.0}}, "west": {"c": {3: 2.0, 4: 0.0, 5: 2.0}}}
    before = shard_counts(spark, tree)
    share = Counter(before.values())
    assert all(abs(share[s] / 20000 - w / 12) < 0.015 for s, w in {0: 1, 1: 3, 2: 4, 3: 2, 4: 0, 5: 2}.items())
    after = shard_counts(spark, {**tree, "east": {**tree["east"], "b": {2: 8.0}}})
    moves = {(before[i], after[i]) for i in before if before[i] != after[i]}
    # Only the region and rack with the larger shard gain; nothing moves within the other region.
    assert all(to in (0, 1, 2) for _, to in moves) and {(0, 2), (1, 2), (3, 2), (5, 2)} <= moves and (0, 1) not in moves
    larger = shard_counts(spark, sharding.grown(tree, 6, 2.0))
    assert {to for i, to in larger.items() if to != before[i]} == {6} and 0.1 < Counter(larger.values())[6] / 20000 < 0.18


@pytest.mark.parametrize("file_rows", [7, 20000])
def test_shards_hold_every_row_once_in_gapless_slots(spark, tmp_path, monkeypatch, file_rows):
    monkeypatch.setattr(sharding, "FILE_ROWS", file_rows)
    texts = [None, "", "é" * 10, "word " * 20000] + [f"text {i % 50}" for i in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y")] * 60 + [(7, "again", "z")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    tree = sharding.even_tree(5)
    got = sharding.write_shards(docs, tree, str(tmp_path / "shards"), sharding.grown(tree, 5)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in rows)
    assert all(r.size == len((r.text or "").encode()) + 1 and r.grown_shard in (r.shard, 5) for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    stored = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    assert Counter(map(tuple, stored)) == Counter((r.doc_id, r.shard) for r in got)


def k_means(rows, clusters, rounds):
    """The rule of the clusters, restated with whole distance tables."""
    ids, x = [i for i, _ in rows], np.array([v for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:clusters]].copy()
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centroids) ** 2).sum(2)
        cluster = apart.argmin(1)
        if turn < rounds:
            for c in set(cluster.tolist()):
                members = x[cluster == c]
                centroids[c] = members.sum(0) // len(members)
    return {i: (int(c), int(apart[n, c])) for n, (i, c) in enumerate(zip(ids, cluster))}, centroids


@pytest.mark.parametrize("shape", ["groups", "flat", "same", "few"])
def test_clusters_match_brute_force(spark, shape):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 6)) + 3 * draw.integers(0, 5, (400, 1))
    x = {"groups": x, "flat": x * [1, 1, 0, 0, 0, 0], "same": np.ones((50, 6)), "few": x[:3]}[shape]
    odd = [(1000, None), (1001, [float("nan")] * 6), (1002, [1.0, None] * 3), (1003, [1.0] * 5), (1004, [float("inf")] * 6)]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(i, v, "clash") for i, v in odd]
    got = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string"), clusters=8, rounds=4, length=6).collect()
    expected, centroids = k_means([(i, np.floor(v * 1024).astype(int)) for i, v in enumerate(x)], 8, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected and len(got) == len(x)
    total = Counter()
    for c, d in expected.values():
        total[c] += d
    assert all((r.cluster_inertia, r.inertia) == (total[r.cluster], sum(total.values())) for r in got)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    assert all(r.centroid_sha256 == digest(r.cluster) for r in got)


def test_apexes_bound_distances():
    x = np.random.default_rng(5).integers(-3000, 3000, (60, 20))
    apexes = Simplex(x[:30]).apexes(x)
    apart = ((x[:, None] - x) ** 2).sum(2)
    lower = ((apexes[:, None] - apexes) ** 2).sum(2)
    assert apexes.shape[1] > 5 and (lower <= apart + 1).all() and (apart <= lower + 4 * np.outer(apexes[:, -1], apexes[:, -1]) + 1).all()


def test_filter_effects_match_filtering_in_every_order(spark):
    draw = random.Random(6)
    words = lambda n, kinds: " ".join(draw.choice(["w", "Ab", "ABC#", "x$"][:kinds]) + str(draw.randrange(400)) for _ in range(n))
    texts = [None, "", "", "A" * 50] + [words(draw.choice([20, 250, 900]), draw.choice([1, 1, 2, 4])) for _ in range(60)]
    texts += [draw.choice(texts) for _ in range(60)]
    langs = [draw.choice(["en", "de", None]) for _ in texts]
    labels = [(i, draw.randrange(2), draw.randrange(2)) for i in range(0, len(texts), 2)]
    docs = spark.createDataFrame([(i, t, g, "clash") for i, (t, g) in enumerate(zip(texts, langs))], DOCS + ", part string")
    got = audit_filters(docs, spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")).collect()

    def fails(i):
        text = texts[i] or ""
        w = text.split()
        capitals = sum("A" <= c <= "Z" for c in text)
        rules = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * capitals > 3 * len(text), "D": bool(set(text) & set("#$%&*|"))}
        return {f for f, bad in rules.items() if bad} | ({"E"} if any((texts[j] or "") == text for j in range(i)) else set())

    failed, good, toxic = [fails(i) for i in range(len(texts))], {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    expected, removed_by = {}, Counter()
    for part in ("en", "de", ""):
        for order in permutations("ABCDE"):
            left = [i for i, g in enumerate(langs) if (g or "") == part]
            everyone = list(left)
            for step, f in enumerate(order, 1):
                out = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                removed_by[part, f] += len(out)
                alone = sum(failed[i] == {f} for i in everyone)
                redundant = sum(f in failed[i] for i in everyone) - len(out)
                expected[part, "".join(order), step] = (len(left), len(out), redundant, alone, len(good & set(out)), len(toxic & set(out)))
    assert len(got) == 1800 == len(expected)
    for r in got:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]


def test_copies_are_judged_by_id_and_not_by_row(spark):
    text = "word " * 3
    docs = spark.createDataFrame([(2, text, "en"), (1, text, "en"), (1, text, "de"), (3, text, "en")], DOCS)
    got = audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' and step = 1").collect()
    assert {r.part: (r.kept, r.removed) for r in got} == {"en": (1, 2), "de": (1, 0)}


@pytest.mark.parametrize("name", ["document_shards", "filter_effects", "embedding_clusters"])
def test_queries_take_empty_tables(spark, tmp_path, name):
    for table, columns in {"documents": DOCS, "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>"}.items():
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
