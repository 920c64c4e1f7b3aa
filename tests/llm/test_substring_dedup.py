"""Tests for suffix arrays, minimizer keys and substring deduplication."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpus
from tests.support import assert_rows
from wattshed.llm import minimizers, substring_dedup
from wattshed.llm.ragged import RaggedArray
from wattshed.llm.suffix_array import compute_lcp_array, build_suffix_array

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 128, 255]), min_size=1, max_size=80
).map(bytes)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(text=SMALL_ALPHABET_BYTES, depth=st.sampled_from([1, 3, 8, 9, 100]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(("window", "choices"), [(1, 1), (5, 3), (12, 1), (20, 9)])
def test_each_window_has_one_key_shared_by_identical_windows(
    monkeypatch, window, choices
):
    monkeypatch.setattr(minimizers, "_SLICE", 37)
    rng = Random(0)
    fragments = [
        "",
        "a" * 25,
        "abc" * 9,
        *("".join(rng.choices("abcd", k=15)) for _ in range(3)),
    ]
    texts = RaggedArray.of_bytes(
        ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(60)]
    )
    runs = minimizers.find_minimizer_runs(texts, window, choices)
    key_by_content = {}
    starts = []
    for key, run_start, run_length, may_repeat in zip(*runs):
        windows = [
            texts.values[start : start + window].tobytes()
            for start in range(run_start, run_start + run_length)
        ]
        assert all(
            key_by_content.setdefault(content, key) == key for content in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        starts += range(run_start, run_start + run_length)
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert starts == [
        start for begin, end in bounds for start in range(begin, end - window + 1)
    ]


def test_rebatching_never_splits_a_key_across_blocks(monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 25)
    segments = pa.record_batch(
        {"key": [1, 1, 1, 1, 2, 3, 3, 4, 5, 5], "text": [b"x" * 10] * 10}
    )
    blocks = substring_dedup._rebatch_by_key(
        segments[start : start + 3] for start in range(0, 10, 3)
    )
    assert [block["key"].to_pylist() for block in blocks] == [
        [1, 1, 1, 1],
        [2],
        [3, 3, 4],
        [5, 5],
    ]


def test_deduplication_matches_brute_force_with_skewed_boilerplate_keys(spark):
    rng = Random(1)

    def make_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    rows = [
        (n % 290, f"{make_noise()} the same old line {make_noise()}")
        for n in range(300)
    ]
    rows += [
        (-1, "a" * 24),
        (-2, "a" * 23),
        (300, "a" * 25),
        (301, "b" * 25),
        (None, "xy" * 40),
        rows[0],
    ]
    docs_df = spark.createDataFrame(corpus.documents(rows)).repartition(3)
    deduped_df = substring_dedup.remove_repeated_substrings(
        docs_df, window=24, group_bytes=200
    )
    assert_rows(deduped_df, brute_force.remove_duplicate_substrings(rows, 24))
