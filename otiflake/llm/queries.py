"""The training-data operators applied to the tables of a folder.

Every function takes (spark, tables_dir) and returns one operator's result
over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.llm.centroid_clustering import cluster_vectors
from otiflake.llm.filter_audit import audit_filters
from otiflake.llm.language_id import identify_language, learn_dictionaries
from otiflake.llm.line_dedup import remove_boilerplate
from otiflake.llm.near_duplicates import near_duplicates
from otiflake.llm.private_data import KINDS, private_spans
from otiflake.llm.quality_rules import quality_rules
from otiflake.llm.shared import table
from otiflake.llm.sharding import shard_documents
from otiflake.llm.source_mixing import mix_sources
from otiflake.llm.tokens import decode_tokens, encode_documents
from otiflake.llm.url_filter import filter_urls, junk_page
from otiflake.llm.vector_search import nearest_vectors


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped where 85% of their three-word shingles agree."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and SHA-256 of every document's token ids and of the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    return decode_tokens(encoded, file).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(table(spark, tables_dir, "documents"), carry=["doc_id"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    dictionaries = learn_dictionaries(docs.where(~held_out).select("doc_id", "text", "lang"))
    judged = identify_language(docs.select("doc_id", "text"), dictionaries)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every vector whose id is divisible by 100."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that ten or more sources share taken out."""
    return remove_boilerplate(table(spark, tables_dir, "documents"), min_sites=10)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in an order that mixes the sources."""
    return mix_sources(table(spark, tables_dir, "documents").select("doc_id", "source"))


URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]

# Suffixes of two labels under which domains are registered, of the larger country domains.
SHARED_SUFFIXES = [
    "ac.jp", "ac.uk", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.hk",
    "com.mx", "com.sg", "com.tr", "com.tw", "com.ua", "edu.au", "edu.cn", "gov.au", "gov.uk", "ne.jp", "net.au", "net.cn", "or.jp", "org.au", "org.uk",
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict; pages count as bad when their visible text is junk."""
    pages = table(spark, tables_dir, "pages")
    suffixes = spark.range(1).select(F.explode(F.array(*map(F.lit, SHARED_SUFFIXES))).alias("suffix"))
    return filter_urls(pages, URL_RULES, bad=junk_page(F.col("html")), suffixes=suffixes).select("page_id", "host", "path", "rule", "verdict")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in every document."""
    found = private_spans(table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.array_remove("spans.kind", k)) for k in KINDS]
    counts = [(F.size("spans") - rest).cast("long").alias(f"n_{k}") for k, rest in zip(KINDS, counts)]
    fixed = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; ids alone decide, so a further shard takes rows only into itself."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = shard_documents(table(spark, tables_dir, "documents").select("doc_id", "text", crc.alias("text_crc32")), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding after ten rounds with eight centroids."""
    return cluster_vectors(table(spark, tables_dir, "embeddings"), clusters=8, rounds=10)


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order they can run in."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
