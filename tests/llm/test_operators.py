"""Each training-data operator on small rows, against brute force or a plain statement of its rule."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from otiflake.llm import queries, source_mixing
from otiflake.llm.components import connected_components
from otiflake.llm.language_id import identify_language, learn_dictionaries
from otiflake.llm.line_dedup import remove_boilerplate
from otiflake.llm.near_duplicates import near_duplicates, shingle_set
from otiflake.llm.private_data import pattern_spans, private_spans, sanitise
from otiflake.llm.quality_rules import quality_rules
from otiflake.llm.source_mixing import mix_sources, schedule
from otiflake.llm.tokens import decode_tokens, encode_documents
from otiflake.llm.url_filter import filter_urls, with_domain
from otiflake.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed, n, words=3000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(words)}" for _ in range(n)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(1, x) for x in range(2, 9)] + [(9, 8), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 20 for i in range(21, 41)}, **{i: 1 for i in range(2, 10)}}


def test_near_duplicates_match_brute_force(spark):
    rows, texts = [], {}
    for family in range(12):
        base = prose(family, 120)
        for copy in range(6):
            words, draw = list(base), random.Random(100 * family + copy)
            for _ in range(copy):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            texts[family * 10 + copy + 1] = " ".join(words)
    texts |= {200: None, 201: "", 202: "One two", 203: "one TWO", 204: "one three"}
    rows = [(i, t, 1) for i, t in texts.items()] + [(200, None, 2), (1, texts[1], 2), (None, texts[1], 3)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int"), 3, 85).collect()
    sets = {i: set(shingle_set(t, 3).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in range(len(texts)):
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert [r.kept for r in got if r.doc_id is None] == [True]


def test_near_duplicates_within_a_common_template(spark):
    # Each document shares 90% of its shingles with all others, and 93% with its partner only.
    template = [f"t{i}" for i in range(902)]
    text = lambda i: " ".join(template + [f"p{i // 2}-{k}" for k in range(30)] + [f"own{i}-{k}" for k in range(68)])
    found = near_duplicates(spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string"), 3, 86).collect()
    sets = [set(shingle_set(text(i), 3).tolist()) for i in range(3)]
    assert 100 * len(sets[0] & sets[1]) >= 86 * len(sets[0] | sets[1]) and 100 * len(sets[0] & sets[2]) < 86 * len(sets[0] | sets[2])
    assert [r for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_pattern_spans_agree_with_plain_patterns():
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice("aB1203.4@-_% +(5)9") for _ in range(draw.randrange(40)))
        plain = [(k, *m.span()) for k, p in kinds.items() for m in re.finditer(p, text) if k == "email" or all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[0] in kinds] == plain
    # Made-up numbers: a card that passes the check digit, one that fails, a phone number.
    assert pattern_spans("4111 1111 1111 1111, 4111111111111112, +1 (555) 555-0100") == [("card", 0, 19), ("phone", 39, 56)]


def test_terms_that_reveal_an_entity_are_private(spark):
    # Invented people: the nickname occurs only beside the address it gives away.
    rows = [(i, f"write to ann@mail.example about number {i} says zorblax", "x") for i in range(5)]
    rows += [(i, f"write to nobody about number {i} says who", "x") for i in range(5, 200)] + [(300, None, "x"), (300, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_spans(docs).collect()}
    text = rows[0][1]
    assert spans[0] == [("email", 9, 25), ("term", text.index("zorblax"), len(text))]
    assert spans[7] == spans[300] == []
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0] == "write to [email] about number 0 says " and clean[7] == rows[7][1] and clean[300] is None


def test_terms_that_reveal_entities_of_one_text_each(spark):
    # Invented people, each in one text; the firm's nickname gives their mail domain away, also without an address.
    rows = [(i, f"ask person{i}@acme.example about number {i} at Wobblecorp, she says") for i in range(6)]
    rows += [(i, f"nobody asks about number {i} at home, she says") for i in range(10, 200)] + [(300, "Wobblecorp, she says"), (301, "person7@other.example says unique{i}")]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    at = rows[0][1].index("Wobble")
    assert spans[0] == [("email", 4, 24), ("term", 0, 3), ("term", at, at + 11)] and spans[300] == [("term", 0, 11)]
    assert spans[50] == [] and [s[0] for s in spans[301]] == ["email"]


def test_tokens_equal_the_library_and_decode(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    draw = random.Random(5)
    letters = "aabcdeéèßİΣς'’ <|>\n\t\xa0́012한中🙂 tthein'sreve.,-"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += ["", None, "it's<|endoftext|>A", "word " * 5000, "a" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    for row in decode_tokens(encode_documents(docs, file), file).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.tokens, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_url_rules_and_host_reputation(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x"), ("block", "com", "/de/")]
    urls = ["http://A.org/xy?q", "https://b.a.org/x", "http://a.org/y", "http://aa.org/x", "http://a.org", "x.com/de/", None, "http://s.com/de/1", "http://s.com?/de/"]
    rows = [(i, u, False) for i, u in enumerate(urls)] + [(100 + i, "http://spam.net/p", True) for i in range(40)] + [(200 + i, "http://fine.net/p", False) for i in range(40)]
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, verdict boolean"), rules, F.col("verdict")).collect()}
    assert [found[i].rule for i in range(9)] == ["a.org/x", "a.org/x", "org/", "org/", None, None, None, "com/de/", None]
    assert (found[0].host, found[0].path, found[8].path, found[5].host, found[6].host) == ("a.org", "/xy", "", "", "")
    assert (found[100].verdict, found[200].verdict, found[7].verdict, found[8].verdict) == ("block", "allow", "block", "allow")


def test_hosts_under_a_shared_suffix_are_not_one_domain(spark):
    suffixes = spark.createDataFrame([("co.uk",), ("k.co.uk",), ("de",)], "suffix string")
    hosts = ["a.b.co.uk", "b.co.uk", "co.uk", "uk", "x.y.k.co.uk", "m.n.de", "w.v.com", ""]
    found = with_domain(spark.createDataFrame([(h,) for h in hosts], "host string"), suffixes).collect()
    domains = ["b.co.uk", "b.co.uk", "co.uk", "uk", "y.k.co.uk", "n.de", "v.com", ""]
    assert {r.host: r.domain for r in found} == dict(zip(hosts, domains)) and len(found) == len(hosts)
    # A bad shop with many hosts under co.uk makes its next host suspect, and no other shop's.
    rows = [(100 * h + i, f"http://h{h}.bad.co.uk/", True) for h in range(20) for i in range(8)] + [(9000 + i, f"http://s{i % 60}.co.uk/", False) for i in range(600)]
    rows += [(1, "http://new.bad.co.uk/", None), (2, "http://new.co.uk/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    judged = {r.page_id: r.verdict for r in filter_urls(pages, [], F.col("bad"), suffixes=suffixes).collect()}
    assert (judged[1], judged[2], judged[100], judged[9000]) == ("block", "allow", "block", "allow")
    assert filter_urls(pages.limit(0), [], F.col("bad"), suffixes=suffixes).collect() == []


def test_quality_counts_and_outliers(spark):
    rows = [(i, " ".join(prose(i, 200)) + "\nend\n end\nend\n\n", "en", "a") for i in range(120)]
    rows += [(500, " ".join(w + "###" for w in prose(1, 200)), "en", "a"), (501, "a b c d " * 30, "en", "a"), (502, None, None, None), (502, None, None, None), (503, "", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("clash"))
    for row in quality_rules(docs).collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id) or ""
        words = text.split()
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == (1 if row.doc_id < 500 else 0) and row.n_symbols == text.count("#")
        assert row.base_failed == (row.doc_id > 500) and row.kept == (row.doc_id < 500)


def test_small_groups_are_judged_by_wider_ones(spark):
    rows = [(i, " ".join(prose(i, 200)), "en", f"s{i % 30}") for i in range(120)]
    rows += [(200 + i, " ".join(prose(i, 200)), f"l{i}", "a") for i in range(5)]
    odd = " ".join(w + "###" for w in prose(1, 200))
    rows += [(500, odd, "en", "s1"), (501, odd, "l1", "a"), (502, odd, "new", None)]
    assert {r.doc_id for r in quality_rules(spark.createDataFrame(rows, DOCS)).collect() if not r.kept} == {500, 501, 502}


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "All rights are reserved by the site"
    rows = [(i, "\n".join([f"own line number {i} of this page", f"more text {i} that is its own", notice]), "en", f"s{i % 12}") for i in range(24)]
    rows += [(100 + i, "a page that was copied as a whole\nwith both of its lines", "en", f"s{i}") for i in range(12)]
    rows += [(200, None, "en", "s1"), (201, notice + "\nanother line that is long enough to stay", "en", None)]
    rows += [(300, notice + "\nshort page", "en", "s3")]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows) and found[3].text == rows[3][1].removesuffix("\n" + notice) and found[3].n_removed == 1
    assert found[105].text == rows[24][1] and found[200].text is None and notice not in found[201].text
    assert found[300].text == "short page"


def test_boilerplate_matches_brute_force(spark):
    draw, rows = random.Random(4), []
    common = [f"this line number {i} stands on many sites" for i in range(40)] + ["short"]
    for i in range(300):
        lines = [f"{k} own words of document {i} which are long enough to keep the rest" for k in range(12)]
        for line in draw.sample(common, 4) * (1 + i % 2):
            lines.insert(draw.randrange(len(lines)), draw.choice(["", " ", "\t"]) + line)
        rows.append((i, "\n".join(lines), "en", f"s{draw.randrange(13)}"))
    rows += [rows[5], (None, rows[6][1], "en", None)]
    sites = {line: {r[3] for r in rows if r[3] and line in map(str.strip, r[1].split("\n"))} for line in common[:-1]}
    gone = {line for line, found in sites.items() if len(found) >= 12}
    assert 0 < len(gone) < 40
    clean = lambda text: "\n".join(line for line in text.split("\n") if line.strip() not in gone)
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n_removed": F.lit("clash"), "line": F.lit(1), "n": F.lit(2)})
    got = sorted((r.doc_id is None, r.doc_id or 0, r.text, r.n_removed) for r in remove_boilerplate(docs, min_sites=12).collect())
    assert got == sorted((i is None, i or 0, clean(t), t.count("\n") - clean(t).count("\n")) for i, t, _, _ in rows)


def edited(words, draw, share):
    return [f"x{draw.randrange(10**9)}" if draw.random() < share else w for w in words]


def test_nearest_vectors_match_brute_force(spark):
    random_vectors = np.random.default_rng(1).normal(size=(900, 8))
    random_vectors[300:600] = random_vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 8), (1002, [1.0, None] * 4), (None, [9.0] * 8), (1100, [1.0] * 3), (5, rows[5][1])]
    got = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(random_vectors * 1024).astype(int)
    for query in range(0, 900, 100):
        scores = whole @ whole[query]
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-scores[i], i))[:10]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == [(i, scores[i]) for i in best]
    assert {r.query_id for r in got} == set(range(0, 900, 100))


@pytest.mark.parametrize("weights", [[0.9, 0.1], [0.0001, 0.9999], [5, 3.3, 1, 0.001], [2**0.5, 3**0.5, 1 / 3, 0.1, 0.1]])
def test_mixing_stays_within_one_block_of_the_weights(weights):
    slots, total, done = 100_000, sum(weights), Counter()
    order = schedule(weights, [slots] * len(weights))[:slots]
    for at, (source, block, slot) in enumerate(order):
        assert slot == at and block == done[source]
        done[source] += 1
        if at % 97 == 0:
            assert all(abs(done[s] - (at + 1) * w / total) < 1 for s, w in enumerate(weights))


def test_mixing_keeps_every_row_and_follows_the_weights(spark, monkeypatch):
    rows = [(i, None, "en", "a" if i % 3 else None) for i in range(3000)] + [(7, None, "en", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("slot", F.lit("clash"))
    placed = [(r.slot, r.place, r.source) for r in mix_sources(docs, {"a": 0.7, "": 0.3}).collect()]
    assert len(placed) == 3001 == len(set(placed))
    assert Counter(source for slot, _, source in placed if slot < 1000) == {"a": 700, None: 300}
    # Many sources smaller than a block take turns as one group.
    monkeypatch.setattr(source_mixing, "BLOCKS", 100)
    rows = [(i, None, "en", f"s{i}" if i % 2 else "a") for i in range(2000)]
    placed = [(r.slot, r.place, r.source) for r in mix_sources(spark.createDataFrame(rows, DOCS), {"a": 500, "s1": 1}).collect()]
    assert len(set(placed)) == 2000 and max(place for _, place, _ in placed) == 19
    assert abs(sum(source == "a" for slot, _, source in placed if slot < 60) - 400) <= 20


def test_corpus_keeps_the_mixed_order_in_many_files(spark, tmp_path):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 20)), "en", "a" if i % 4 else "b") for i in range(400)], DOCS)
    docs = corpus_pipeline.mix_by_source(spark, docs, "")
    docs.repartition(5, "doc_id").write.parquet(str(tmp_path / "mixed"))
    rows = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect()
    assert [r.doc_id for r in rows] == [r.doc_id for r in docs.collect()] and len(rows) == 400
    assert [(r.slot, r.place) for r in rows] == sorted({(r.slot, r.place) for r in rows})


def test_corpus_from_documents_to_tokens(spark, tmp_path):
    notice = "\nAll rights are reserved by the site"
    rows = [(i, " ".join(prose(i, 120)) + notice, "en", f"s{i % 12}") for i in range(60)]
    rows += [(100, rows[7][1], "en", "s3"), (101, "too short", "en", "s1"), (102, None, "en", None), (None, " ".join(prose(900, 90)), None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("clash") for c in ("kept", "tokens", "slot", "n_removed", "component_id")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(60)) and len(found) == 61
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {i: text.removesuffix(notice) for i, text, _, _ in rows if text}
    assert all(r.text == texts[r.doc_id] and r.tokens == library.encode(r.text, add_special_tokens=False).ids for r in found)
    assert len({(r.slot, r.place) for r in found}) == 61
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []


def test_language_of_held_out_texts(spark):
    tongues = {"xx": ["lorum", "ipsen", "dolar", "sitta"], "yy": ["krazh", "vokt", "shtuv", "grozk"]}
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.sample(tongues[t], 2)) for _ in range(30)), t, "s") for i, t in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows, DOCS)
    learned = learn_dictionaries(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 --", "xx", "s"), (902, "", "xx", "s")], DOCS)
    found = identify_language(docs.where("doc_id >= 60").unionByName(odd), learned).collect()
    assert all((r.lang_pred, r.accepted) == ((r.lang, True) if r.doc_id < 900 else ("und", False)) and 0 <= r.score <= 1 for r in found)


def test_token_digest_of_a_sample(spark, small_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in queries.token_digests(spark, small_dir).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
