"""Language identification by compression.

A text compresses best against examples of its own language.  Each language
gets a raw-content dictionary of labelled excerpts; every piece of a text is
compressed with each dictionary and the language with the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 5
# Long texts are compressed in pieces, so that the dictionary and not the
# text's own beginning is what each part is measured against.
PIECE_BYTES = 8192


def learn_dictionaries(labelled: DataFrame, excerpts: int = 128, excerpt_chars: int = 1000) -> dict[str, bytes]:
    """One dictionary for each ``lang``, from at most ``excerpts`` texts of ``excerpt_chars`` each.

    The texts are a random choice by a hash of ``doc_id``, so the result does
    not depend on how the rows are stored.  Rows with a null id, text or
    language are left out.  What reaches the driver is bounded by the number
    of languages, not by the corpus.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    draw = F.xxhash64("doc_id", F.lit(1))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(excerpts)).alias("slot")
    drawn = usable.groupBy("lang", slot).agg(F.min(draw).alias("draw")).select("lang", "draw")
    chosen = usable.select("lang", draw.alias("draw"), F.substring(F.lower("text"), 1, excerpt_chars).alias("excerpt"))
    rows = chosen.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("excerpt").alias("excerpt")).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(rows):
        found.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(texts).encode("utf-8", "replace") for lang, texts in found.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to the rows of ``docs``, from ``text`` alone.

    ``score`` (0 to 1) is the share by which the winner compresses better than
    the runner-up, or 1 with a single language; ``accepted`` is false where it
    is below ``min_margin``.  A null text, one without a letter, and any text
    where no language was learned give ``und`` with score 0, not accepted.
    Existing columns of these three names are replaced.  Equal sizes go to the language that sorts first.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang in sorted(dictionaries):
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)

        def judge(text: str | None) -> tuple[str, float]:
            if not compressors or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            data = text.lower().encode("utf-8", "replace")
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors.items())
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for texts in batches:
            yield pd.DataFrame([judge(text) for text in texts], columns=["lang", "score"])

    found = F.pandas_udf(run, "lang string, score double")("text")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    accepted = F.col("_found.score") >= min_margin
    return docs.withColumn("_found", found).select(
        *kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"), accepted.alias("accepted")
    )
