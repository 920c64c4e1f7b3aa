"""Tests for SimHash fingerprints, anchor edges and near-duplicate removal."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm import brute_force, corpus
from tests.support import assert_rows, make_df, collect_rows
from wattshed.llm import simhash


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_bit_counts_do_not_overflow_with_many_shingles():
    assert simhash.fingerprint(b"a " * 200_000, 3) == to_signed_int64(
        brute_force.fingerprint("a a a")
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_anchor_edge_components_match_brute_force(spark, distance):
    rng, hashes = Random(distance), set()
    for value in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(5):
            hashes.add(value)
            bits = [0, 63, *rng.sample(range(1, 63), 6)]
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
    hashes_df = make_df(
        spark, "fingerprint bigint", [(to_signed_int64(value),) for value in hashes]
    )
    edges = {
        frozenset(node % 2**64 for node in edge)
        for edge in collect_rows(simhash.build_anchor_edges(hashes_df, distance))
    }
    expected = brute_force.components(
        hashes, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert (
        brute_force.components(hashes, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_rejects_max_distance_above_broadcast_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_anchor_edges(make_df(spark, "fingerprint bigint", []), 4)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text, other_text, null_id_text = (corpus.prose(seed, 600) for seed in (10, 11, 12))
    expected_rows = [(2, text), (2, other_text), (None, null_id_text), (4, None)]
    duplicate_rows = [
        (None, text),
        (2, text),
        (3, text + " More."),
        (None, null_id_text),
        (5, ""),
        (6, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(
        spark.createDataFrame(corpus.documents(duplicate_rows + expected_rows))
    )
    assert deduped_df.columns == corpus.DOCUMENTS_SCHEMA.names
    assert_rows(deduped_df, collect_rows(corpus.documents(expected_rows)))
