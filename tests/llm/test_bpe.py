"""Tests for the vectorized BPE encoder, using tiktoken as the reference."""

from __future__ import annotations

from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpus
from wattshed.llm import bpe, words
from wattshed.llm.ragged import RaggedArray

EDGE_CASE_TEXT = st.text("ab st'1.é漢😀 \n\t\r\x00\x1c\x85   　", max_size=60)


def encode(encoder: words.WordEncoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(RaggedArray.of_bytes(texts)).to_lists().to_pylist()


@settings(deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, texts):
    ids = encode(words.WordEncoder(vocabulary.encode_words), texts)
    assert ids == [brute_force.rank_encoding().encode_ordinary(text) for text in texts]
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_handles_merge_ties_and_unreachable_tokens_at_and_above_bucket_widths(seed):
    rng = Random(seed)
    merged_tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        30,
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    lengths = [
        width + offset
        for width in (1, 2, *bpe.BUCKET_WIDTHS, 5000)
        for offset in (0, 1)
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ab")
    ]
    texts += [token.decode() for token in merged_tokens]
    expected = brute_force.build_encoding(ranks).encode_ordinary_batch(texts)
    assert (
        encode(words.WordEncoder(bpe.Vocabulary(ranks).encode_words), texts) == expected
    )


def test_full_word_cache_does_not_affect_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 500)
    encoder = words.WordEncoder(vocabulary.encode_words)
    for text in map(corpus.prose, [0, 1, 0, 2]):
        assert encode(encoder, [text]) == [
            brute_force.rank_encoding().encode_ordinary(text)
        ]


def test_unknown_ids_decode_to_the_replacement_character(vocabulary):
    ids = pa.array([[0, None, -1, 10**9], None, []], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [("!" + "�" * 3).encode(), b"", b""]
