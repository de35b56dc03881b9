"""Personal data in documents, and the terms that would still give it away.

Patterns find e-mail addresses, network addresses, payment cards and phone
numbers.  Removing them is not enough where other terms point to the same
entity, so the corpus tells how much each term reveals: the pointwise mutual
information of term and entity, as a share of the entity's own information
content.  Most entities are in one text only, so they are also counted together
with those they share a mail domain or a number's first digits with.  Terms above
a threshold are private too, in every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otiflake.llm.shared import pin, word_hashes, words_of

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every network address and card number lies within one such run.
NUMBERS = re.compile(r"[0-9][0-9.\x20-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Revealing terms that are looked for in one pass over the texts.
SENT_TERMS = 500_000
Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1, start):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield "email", start, found.end()
        end = found.end() if found else at + 1
        at = text.find("@", end)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = sum(int(d) if i % 2 == 0 else (2 * int(d) - 1) % 9 + 1 if d != "0" else 0 for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Personal data that has a fixed form, by kind and then place."""
    found = list(_emails(text))
    runs = [m.span() for m in NUMBERS.finditer(text)]
    for run in runs:
        for m in IP.finditer(text, *run):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
    for run in runs:
        for m in CARD.finditer(text, *run):
            if 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def owners(kind: str, value: str) -> list[str]:
    """The entity itself, and whom it belongs to: a mail domain, a network, a card issuer or a number range."""
    value = value.lower() if kind == "email" else value
    wider = {"email": lambda: value.partition("@")[2], "ip": lambda: ".".join(value.split(".")[:2]), "card": lambda: _digits(value)[:6], "phone": lambda: _digits(value)[:6]}
    return [f"{kind}:{value}", f"{kind} of:{wider[kind]()}"]


def _text_key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _terms(text: str, spans: list[Span]) -> tuple[np.ndarray, list[Span]]:
    """Hashes and places of the words that lie outside the spans."""
    words, ends = [], sorted((a, b) for _, a, b in spans)
    at = 0
    for m in WORD.finditer(text):
        while at < len(ends) and ends[at][1] <= m.start():
            at += 1
        if at == len(ends) or ends[at][0] >= m.end():
            words.append(("term", *m.span()))
    return word_hashes([text[a:b].encode("utf-8", "replace").lower() for _, a, b in words]), words


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of each text; where there are any, also its distinct entities with their owners, and its distinct other words."""
    for batch in batches:
        rows = []
        for text in batch.text:
            text = text or ""
            spans = pattern_spans(text)
            entities = sorted({_text_key(e) for k, a, b in spans for e in owners(k, text[a:b])})
            terms = np.unique(_terms(text, spans)[0]) if spans else np.array([], np.uint64)
            rows.append((_text_key(text), [{"kind": k, "start": a, "end": b} for k, a, b in spans], entities, terms.view(np.int64)))
        found = pd.DataFrame(rows, columns=["text_key", "spans", "entities", "terms"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of texts that hold each word, added up within a batch."""
    for batch in batches:
        seen = [np.unique(word_hashes(words_of(text))) for text in batch.text]
        terms, counts = np.unique(np.concatenate(seen) if seen else np.array([], np.uint64), return_counts=True)
        yield pd.DataFrame({"term": terms.view(np.int64), "n": counts})


def revealing_terms(docs: DataFrame, found: DataFrame, min_disclosure: float, min_texts: int) -> DataFrame:
    """Hashes of the words that give an entity, or whom it belongs to, away: ``term``.

    A term reveals only what most of its texts hold, so it must be in texts with
    personal data often enough for the rarest entity that counts.  Only terms that
    are get paired with the entities of their texts.
    """
    n_docs = found.count()
    texts = found.where(F.size("entities") > 0).groupBy("text_key").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms"))
    texts = pin(texts, "private-texts")
    held = docs.select("text").mapInPandas(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    beside = texts.select("copies", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("copies").alias("n_beside"), F.count("*").alias("texts"))
    least_share = (min_texts / max(n_docs, min_texts)) ** (1 - min_disclosure)
    telling = beside.where(F.col("texts") >= min_texts).join(held, "term").where(F.col("n_beside") >= F.col("n_term") * least_share)
    telling = pin(telling.select("term", "n_term"), "private-telling")

    entities = texts.select("text_key", "copies", F.explode("entities").alias("entity"))
    recurring = entities.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count("*").alias("texts")).where(F.col("texts") >= min_texts).drop("texts")
    entities = entities.join(pin(recurring, "private-entities"), "entity")
    terms = texts.select("text_key", F.explode("terms").alias("term")).join(telling, "term")
    together = entities.join(terms, "text_key").groupBy("entity", "term").agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("texts"), F.first("n_entity").alias("n_entity"), F.first("n_term").alias("n_term")
    )
    content = -F.log(F.col("n_entity") / n_docs)
    gain = F.log(F.col("n_both") * n_docs / (F.col("n_term") * F.col("n_entity")))
    return together.where((F.col("texts") >= min_texts) & (content > 0) & (gain >= content * min_disclosure)).select("term").distinct()


def _mark(terms: np.ndarray):
    """The places of the given words in texts that hold any, once per batch and text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text.dropna().unique():
                if np.isin(word_hashes(words_of(text)), terms).any():
                    hashes, words = _terms(text, pattern_spans(text))
                    hits = [{"kind": k, "start": a, "end": b} for (k, a, b), hit in zip(words, np.isin(hashes, terms)) if hit]
                    if hits:
                        rows.append((_text_key(text), hits))
            yield pd.DataFrame(rows, columns=["text_key", "extra"])

    return run


def private_spans(docs: DataFrame, min_disclosure: float = 0.9, min_texts: int = 3) -> DataFrame:
    """Everything private in each ``text`` of ``docs``: one row with ``spans`` for each row.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, an array
    of ``kind, start, end`` in code points, ends exclusive, by kind (email, ip,
    card, phone, term) and start.  A ``term`` is a word that reveals an entity, or
    whom it belongs to, by at least ``min_disclosure`` of what there is to know, and
    that stands beside it in ``min_texts`` different texts or more: fewer say
    nothing about the term.  It is private wherever it occurs.

    Null and empty texts have no spans.  Repeated rows get the same spans each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind:string,start:int,end:int>>"
    schema = f"doc_id {id_type}, text_key long, spans {span}, entities array<long>, terms array<long>"
    found = pin(docs.select("doc_id", "text").mapInPandas(_find, schema), "private-found")
    revealing = pin(revealing_terms(docs, found, min_disclosure, min_texts), "private-terms")
    # Terms are looked for in blocks, each small enough to be sent to every task.
    blocks = -(-revealing.count() // SENT_TERMS)
    marked = []
    for block in range(blocks):
        terms = revealing.where(F.pmod("term", F.lit(blocks)) == block).toPandas()["term"].to_numpy().view(np.uint64)
        marked.append(docs.select("text").mapInPandas(_mark(np.sort(terms)), f"text_key long, extra {span}").dropDuplicates(["text_key"]))
    if not marked:
        return found.select("doc_id", "text_key", "spans")
    extra = reduce(DataFrame.unionByName, marked).groupBy("text_key").agg(F.array_sort(F.flatten(F.collect_list("extra"))).alias("extra"))
    spans = F.concat("spans", F.coalesce("extra", F.array().cast(span)))
    return found.select("doc_id", "text_key", "spans").join(pin(extra, "private-extra"), "text_key", "left").select("doc_id", "text_key", spans.alias("spans"))


def redact(text: str | None, spans: list[dict]) -> str | None:
    """A text with its private spans generalised to their kind, such as ``[email]``; revealing terms are removed."""
    out, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            out += [text[end : span["start"]], "" if span["kind"] == "term" else f"[{span['kind']}]"]
        end = max(end, span["end"])
    return text if text is None else "".join(out) + text[end:]


def sanitise(docs: DataFrame, min_disclosure: float = 0.9, min_texts: int = 3) -> DataFrame:
    """``docs`` with everything private taken out of ``text``; other columns and null texts stay as they are."""
    found = private_spans(docs, min_disclosure, min_texts).where(F.size("spans") > 0).groupBy("doc_id", "text_key").agg(F.first("spans").alias("_spans"))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans")

    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: xxhash.xxh64_intdigest((t or "").encode("utf-8", "replace")) - (1 << 63))

    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if s is None else redact(text, s) for text, s in zip(texts, spans)], dtype=object)

    keyed = docs.withColumn("_text_key", F.pandas_udf(keys, "long")("text"))
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    cleaned = joined.withColumn("text", F.pandas_udf(clean, "string")("text", "_spans"))
    return cleaned.select(*docs.columns)
