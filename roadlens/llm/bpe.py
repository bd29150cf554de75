"""Byte-pair encoding of texts with a public vocabulary file, and back.

A word starts as a doubly linked list of byte symbols.  A priority queue holds
the rank of every adjacent pair that the vocabulary can merge; the best one is
taken, the list relinked and the new neighbours queued.  Queue entries whose
symbols have changed meanwhile are skipped.  Tokens are packed as little-endian
unsigned 32-bit integers, the form in which training jobs read them.

A NULL text encodes to no tokens.  Rows stay where they are.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CACHED_WORDS = 200_000
_CACHED_CHARS = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it has
    one, else the next free character from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


class WordTokens(dict):
    """Packed tokens of a word, kept for the words that recur."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        tokens = self.encode(word)
        if len(word) <= _CACHED_CHARS:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


class Vocabulary:
    """A vocabulary file whose words end in a suffix and are lower-cased."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], [x["type"] for x in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] or not split["invert"]:
            raise ValueError("only lower-casing BPE vocabularies without a decoder are supported")
        ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.bytes = byte_symbols()
        self.ids = ids
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.word_pattern = regex.compile(split["pattern"]["Regex"])
        self.strings = {i: s for s, i in (ids | special).items()}
        self.words = WordTokens(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        """Merge the word's symbols, lowest rank first, leftmost of equals."""
        chars = [self.bytes[b] for b in word.encode("utf-8", "replace")]
        chars[-1] += self.suffix
        symbols: list[int | None] = [self.ids[c] for c in chars]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        after[-1] = -1
        merges = self.merges
        queue = [
            (found[0], i, symbols[i], symbols[i + 1])
            for i in range(n - 1)
            if (found := merges.get((symbols[i], symbols[i + 1])))
        ]
        heapify(queue)
        while queue:
            _, i, left, right = heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merges[left, right][1], None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := merges.get((symbols[a], symbols[b]))):
                    heappush(queue, (found[0], a, symbols[a], symbols[b]))
        return np.array([s for s in symbols if s is not None], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.special[part])
            elif part:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.words.__getitem__, self.word_pattern.findall(plain))
        return b"".join(out)

    def decode(self, tokens: bytes | None) -> str:
        """The vocabulary strings of the tokens, joined by blanks."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(tokens or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition in a vocabulary file; the folder defaults to the one
    that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with the packed ``tokens`` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_vocabulary(shared.value).encode)

    return docs.withColumn("tokens", tokens(F.col(text)))


def decode(docs: DataFrame, definition: str, tokens: str = "tokens") -> DataFrame:
    """``docs`` with the ``decoded`` text of their packed tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(_vocabulary(shared.value).decode)

    return docs.withColumn("decoded", decoded(F.col(tokens)))


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with the packed ``tokens`` of each whole text and what they
    are ``decoded`` to; each text is encoded once for both."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("tokens binary, decoded string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        vocabulary = _vocabulary(shared.value)
        tokens = texts.map(vocabulary.encode)
        return pd.DataFrame({"tokens": tokens, "decoded": tokens.map(vocabulary.decode)})

    both = docs.withColumn("__coded", coded(F.col(text)))
    return both.withColumns({"tokens": F.col("__coded.tokens"), "decoded": F.col("__coded.decoded")}).drop("__coded")
