"""Byte-pair encoding of documents that shares work between words with equal beginnings.

The last token of a prefix's encoding fixes the whole encoding: it is the one
token that ends the prefix and stays apart from the last token before it.
The distinct words of a batch are visited in sorted order, which walks their
trie depth first, so the state of a shared prefix is computed once.  Text is
normalised and split by the tokenizer's own rules.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

NEVER = 1 << 30
# Distinct words that a task remembers between batches.
WORDS_KEPT = 1_000_000
# Texts that are encoded and handed back at the same time.
TEXTS_AT_ONCE = 500
# Characters from which a word counts as long.
LONG_WORD = 200


class TrieEncoder:
    """Encodes with a tokenizer file of kind BPE that marks word ends with a suffix."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.end = model["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.made = {a + b: (rank, (a, b)) for (a, b), rank in reversed(self.ranks.items())}
        self.edges: tuple[dict, dict] = ({}, {})
        self.longest = max(map(len, self.ids))
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.special_ids = special
        # The library only normalises and splits, so it gets no vocabulary to hold.
        rules = Tokenizer.from_str(json.dumps(model | {"model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {token: (i,) for token, i in special.items()}
        self.known: dict[str, tuple[int, ...]] = {}
        splits = [x for x in model["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        self.ascii_words = regex.compile(splits[0]["pattern"]["Regex"]).findall

    def edge(self, token: str, side: int) -> list[tuple[str, int, int]]:
        """The symbols that stand at one end of a token while it is merged, each with
        the rank that makes it and the rank that uses it up (side 0: left end, 1: right end)."""
        found = self.edges[side].get(token)
        if found is None:
            found, used = [], NEVER
            while token in self.made:
                rank, parts = self.made[token]
                found.append((token, rank, used))
                token, used = parts[side], rank
            found.append((token, -1, used))
            self.edges[side][found[0][0]] = found
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether encoding the joined text of two tokens gives these two tokens again.

        It does unless two symbols at their border exist at the same time and
        have a merge rule whose turn comes before either is used up.
        """
        found = self.apart.get((left, right))
        if found is None:
            found = True
            for a, a_made, a_used in self.edge(left, 1):
                for b, b_made, b_used in self.edge(right, 0):
                    rank = self.ranks.get((a, b))
                    if rank is not None and a_made < rank < a_used and b_made < rank <= b_used:
                        found = False
            self.apart[left, right] = found
        return found

    def last_token(self, word: str, end: int, last: list[str | None], suffix: str = "") -> str:
        """The last token of the encoding of ``word[:end]``.

        ``last`` has those of shorter prefixes; it is filled in where one is first needed.
        """
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token not in self.ids:
                continue
            if start and last[start] is None:
                last[start] = self.last_token(word, start, last)
            if not start or self.stay_apart(last[start], token):
                return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode_words(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of each word, visiting the words' trie depth first."""
        out, path, last = {}, "", [None]
        for word in sorted(words):
            same = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                same += 1
            last[same + 1 :] = [None] * (len(word) - same)
            # In a long word, prefixes are taken in order, so that none waits for many others.
            for end in range(1, len(word) if len(word) > LONG_WORD else 0):
                last[end] = last[end] or self.last_token(word, end, last)
            path, token, end, ids = word, self.last_token(word, len(word), last, self.end), len(word), []
            while True:
                ids.append(self.ids[token])
                end -= len(token.removesuffix(self.end) if len(ids) == 1 else token)
                if not end:
                    break
                token = last[end]
            out[word] = tuple(ids[::-1])
        return out

    def words_in(self, text: str) -> list[str]:
        """The words of a text without special tokens, as the tokenizer's rules write them."""
        if text.isascii() and text.isprintable():
            return self.ascii_words(text.lower())
        return [word for word, _ in self.split(self.normalize(text))]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text without blanks and remember them."""
        parts = {}
        for chunk in chunks:
            if self.special and "<|" in chunk:
                found = [[p] if p in self.special_ids else self.words_in(p) for p in self.special.split(chunk)]
                parts[chunk] = list(chain.from_iterable(found))
            else:
                parts[chunk] = self.words_in(chunk)
        new = {word for found in parts.values() for word in found if word not in self.words}
        self.words |= self.encode_words(new)
        for chunk, found in parts.items():
            ids = [self.words[word] for word in found]
            self.known[chunk] = ids[0] if len(ids) == 1 else tuple(chain.from_iterable(ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; its chunks between blanks are encoded on their own."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        chunks = set().union(*split)
        if len(self.known) + len(chunks) > WORDS_KEPT:
            self.known.clear()
            self.apart.clear()
            self.words = {token: (i,) for token, i in self.special_ids.items()}
        self.learn({chunk for chunk in chunks if chunk not in self.known})
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, chunks)), np.int32) for chunks in split]


@lru_cache(maxsize=2)
def _encoder(spec: str) -> TrieEncoder:
    return TrieEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``tokens array<int>``, the byte-pair encoding of each whole ``text``.

    The tokenizer file is read once, by the driver, and travels with the tasks.
    Special tokens are recognised in texts but never added.  A null or empty
    text has no tokens.  An existing column ``tokens`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(spec)
        for texts in batches:
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.Series(encoder.encode(texts[i : i + TEXTS_AT_ONCE].fillna("").tolist()), dtype=object)

    return docs.withColumn("tokens", F.pandas_udf(encode, "array<int>")("text"))


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``tokens`` spell; no tokens spell an empty text.

    The tokens' pieces are separated by blanks, as the tokenizer's missing decoder leaves them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)
    piece_of = {i: piece for piece, i in model["model"]["vocab"].items()} | {t["id"]: t["content"] for t in model["added_tokens"]}
    # One constant of the plan: Spark splits it once, before the query runs.
    pieces = F.split(F.lit("\n".join(piece_of.get(i, "") for i in range(max(piece_of) + 1))), "\n")
    spelled = F.array_join(F.transform("tokens", lambda token: F.element_at(pieces, token + 1)), " ")
    return encoded.withColumn("decoded", F.coalesce(spelled, F.lit("")))
