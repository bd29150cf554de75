import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlens.llm import bpe
from tests.llm.conftest import TEXT_ROWS


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_vocabulary())


TEXTS = [
    "", " ", "It's we'll ' 's 12345 ½ ΟΔΟΣ İstanbul ǅ", "a<|endoftext|>b <|startoftext|> <|endoftext|", "é  \x85\x1c x\x00y",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "日本語のテキスト 👩‍👩‍👧 ﬁ ß",
]


@pytest.mark.parametrize("text", TEXTS)
def test_same_tokens_as_the_public_library(library, vocabulary, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == expected
    assert vocabulary.decode(vocabulary.encode(text)) == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=("Cs", "Cn")), max_size=60))
def test_any_text(library, vocabulary, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == expected


def test_tables(documents):
    definition = bpe.read_vocabulary()
    out = bpe.decode(bpe.encode(documents(TEXT_ROWS), definition), definition).collect()
    assert [(r.doc_id, len(r.tokens), r.decoded) for r in out[:4]] == [(1, 0, ""), (2, 0, ""), (3, 0, ""), (4, 4, "one</w>")]
    assert bpe.encode(documents([]), definition).count() == 0
