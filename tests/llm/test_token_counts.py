import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlens.llm import bpe, token_counts
from tests.llm.conftest import TEXT_ROWS

TEXTS = [
    "", " ", "It's we'll ' 's 12345 ½ ΟΔΟΣ İstanbul ǅ", "a<|endoftext|>b <|startoftext|> <|endoftext|>", "é  \x85\x1c x\x00y",
    "ab" * 100_000, "a b\n" * 50_000, "日本語のテキスト 👩‍👩‍👧 ﬁ ß",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(bpe.read_vocabulary())


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_as_many_tokens_as_the_public_library(library, counter, text):
    assert counter.in_text(text) == len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=("Cs", "Cn")), max_size=60))
def test_any_text(library, counter, text):
    assert counter.in_text(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_tables(documents):
    docs = documents([*TEXT_ROWS, (4, "one")]).withColumnRenamed("n_words", "n_tokens")
    out = token_counts.token_counts(docs, bpe.read_vocabulary()).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in out[:5]] == [(1, 0, 0), (2, 0, 0), (3, 6, 0), (4, 3, 1), (4, 3, 1)]
    assert token_counts.token_counts(documents([]), bpe.read_vocabulary()).count() == 0
