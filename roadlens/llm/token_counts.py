"""How many tokens each text has, without producing any.

A word starts as one symbol for each of its bytes, in a doubly linked list.  A
heap holds the adjacent pairs that the vocabulary can merge; the pair of lowest
rank, the leftmost of equals, is merged again and again until none is left.
Every merge makes one symbol of two, so the count is the number of bytes less
the number of merges.  Counts of recurring words are kept, so a batch of texts
merges each of its common words once.

Defined cases: NULL, empty and blank texts have no tokens; the strings of
special tokens count as one each; repeated rows are counted one by one; an empty
table gives an empty result; an input column named ``n_bytes`` or ``n_tokens``
is replaced.  A text of any length is counted whole.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.bpe import byte_symbols

#: Words whose counts a task keeps at most, and the longest of them.
KEPT_WORDS = 500_000
KEPT_CHARS = 64


class TokenCounter:
    """Counts by the merges of a vocabulary file for lower-case words."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        normalizers = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        if spec["model"]["type"] != "BPE" or normalizers != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("token counts need a byte-pair vocabulary for lower-case words")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        self.find_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.kept: dict[str, int] = {}

    def in_word(self, word: str) -> int:
        """Bytes of the word less its merges."""
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.word_end
        end = len(symbols)
        following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks, merges = self.ranks, 0
        pairs = enumerate(zip(symbols, symbols[1:]))
        heap = [(ranks[pair], at, pair) for at, pair in pairs if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = following[left]
            if right >= end or (symbols[left], symbols[right]) != pair:
                continue  # a neighbour has taken part in another merge
            merges += 1
            symbols[left], symbols[right] = pair[0] + pair[1], ""
            following[left] = after = following[right]
            if after < end:
                preceding[after] = left
            for a, b in ((preceding[left], left), (left, after)):
                if a >= 0 and b < end and (found := ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (found, a, (symbols[a], symbols[b])))
        return end - merges

    def in_text(self, text: str | None) -> int:
        """Tokens of the whole text."""
        if not text:
            return 0
        count, parts = 0, [text]
        if self.special:
            parts = self.special.split(text)
            count = len(parts) - 1
        kept = self.kept
        for part in parts:
            # The general lower-casing of a capital sigma depends on its place in the word.
            for word in self.find_words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()):
                known = kept.get(word)
                if known is None:
                    known = self.in_word(word)
                    if len(word) <= KEPT_CHARS:
                        if len(kept) >= KEPT_WORDS:
                            kept.clear()
                        kept[word] = known
                count += known
        return count


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with the bytes (``n_bytes``) and tokens (``n_tokens``) of each
    whole text.  ``definition`` is the content of a vocabulary file."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(shared.value).in_text).astype("int64")

    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": size, "n_tokens": count(F.col(text))})
