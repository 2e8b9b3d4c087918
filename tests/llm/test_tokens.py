"""Test that word-by-word encoding produces the same token IDs as full-text encoding."""

import itertools
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callfirst.llm.tokens import Encoder, resolve_vocabulary_path
from tests.llm.corpus import plain_ids, generate_text
from tests.support import read_rows

# Synthetic fragments that exercise different branches of the pre-tokenization regex.
FRAGMENTS = [
    *"aZ1.' \n\t\x1c\x00\x7fé漢🙂€\x85\xa0   　́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_vocabulary_path())


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_arbitrary_texts_match_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts, end_id=7) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_sample_corpus_matches_reference_tokenizer(encoder, sample_dir):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_word_cache_eviction_does_not_change_output(encoder, monkeypatch):
    monkeypatch.setattr("callfirst.llm.tokens.REMEMBERED_WORDS", 50)
    for seed in range(5):
        assert encode_texts(encoder, [generate_text(seed, 40)]) == [
            plain_ids(generate_text(seed, 40))
        ]


def test_special_token_is_encoded_as_id_or_literal_text(encoder):
    assert encode_texts(encoder, ["a <|endoftext|>b"]) == [
        plain_ids("a <|endoftext|>b")
    ]
    assert (
        50256
        not in encode_texts(
            Encoder(resolve_vocabulary_path(), literal_specials=True),
            ["a <|endoftext|>b"],
        )[0]
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Hello,  World's end"
    assert encode_texts(Encoder(path), [text]) == [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    ]
