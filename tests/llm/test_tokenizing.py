import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskledger.llm import tokenizing
from riskledger.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Encoder
from tests.llm.support import generate_sentences

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　 '.,!9aZsté日😀“\x00\x7f",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
)


@cache
def definition(file=DEFAULT_TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file)).to_str()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(definition())


def encode(encoder, texts):
    sliced = pa.array(["not part of it", *texts], pa.large_string())[1:]
    ids, offsets = encoder.encode(sliced, end_id=7)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]]


@given(st.lists(TEXT_STRATEGY, max_size=8))
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_full_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    small_cache_encoder = Encoder(definition())
    for text in (generate_sentences(seed, 5) for seed in range(6)):
        assert encode(small_cache_encoder, [text]) == [[*plain_ids(text), 7]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = definition("word_bpe_49k.json")
    text = "Mixed CASE,  and\nspaces"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert encode(Encoder(tokenizer_json), [text, None]) == [[*expected, 7], [7]]
