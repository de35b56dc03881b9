"""What several training-data operators need: table access, pinned tables, word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from otiflake.session import checkpoint_root

MIX = np.uint64(0x9E3779B97F4A7C15)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table of a folder that Spark can read."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor costs a re-read,
    not a recomputation, and adaptive execution can split skewed joins on it.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, split at ASCII white space, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words.

    A shorter text counts as one run; a text without words has none.
    """
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    runs = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        runs = mix(runs + hashes[i : len(hashes) - length + 1 + i])
    return runs
