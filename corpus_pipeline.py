"""From raw documents to token ids in mixed order: the stages of a training corpus.

Each stage takes (spark, docs, tables_dir) and returns the rows it keeps with
their decisions applied.  ``run`` stores every stage's result in the shared
checkpoint folder and feeds it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.llm.line_dedup import remove_boilerplate
from otiflake.llm.near_duplicates import near_duplicates
from otiflake.llm.quality_rules import quality_rules
from otiflake.llm.shared import pin, table
from otiflake.llm.source_mixing import mix_sources
from otiflake.llm.tokens import encode_documents


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't."""
    judged = quality_rules(docs.select("text", "lang", "source", F.struct("*").alias("document")), carry=["document"])
    return judged.where("kept").select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share; ``n_chars`` follows the text.  Null texts stay null."""
    cleaned = remove_boilerplate(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat an id, the smallest row stays.  Rows without an id all stay.
    Null texts are like no other text.
    """
    groups = pin(near_duplicates(docs).where("doc_id is not null and (not kept or n_rows > 1)"), "duplicate-documents")
    rest = docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("kept").select("doc_id")
    if repeated.isEmpty():
        return rest
    rows = docs.join(repeated, "doc_id", "left_semi").select("doc_id", F.struct(*docs.columns).alias("document"))
    return rest.unionByName(rows.groupBy("doc_id").agg(F.min("document").alias("document")).select("document.*"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its ``slot`` and ``place`` in an order that mixes the sources by their weights.

    Texts play no part; a null source is a source of its own.
    """
    mixed = mix_sources(docs.select("doc_id", "source", F.struct("*").alias("document")))
    return mixed.orderBy("slot", "place").select(*[f"document.{c}" for c in docs.columns if c not in ("slot", "place")], "slot", "place")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its token ids in ``tokens`` (none for a null text), in mixed order.

    Stored rows are not read back in the order of their files, so they are sorted anew.
    """
    return encode_documents(docs.orderBy("slot", "place"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; ``slot, place`` is the order to read them in."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs.orderBy("slot", "place")
