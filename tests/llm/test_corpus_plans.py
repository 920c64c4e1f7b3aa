"""Tests for each corpus plan and the full pipeline on the sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import brute_force, corpus
from tests.support import assert_rows, running_together
from wattshed.llm import plans

# Plan name -> (columns checked against the brute-force reference, remaining columns).
EXPECTED_COLUMNS = {
    "simhash_components": ("fingerprint string, component_id int64", ""),
    "quality_verdicts": (
        "n_words int64, word_chars int64, n_symbols int64, n_dup_lines int64, n_repeat_words int64, base_failed bool",
        "kept bool, probability double",
    ),
    "bpe_round_trip": ("n_tokens int64, ids_sha256 string, decoded_sha256 string", ""),
    "cross_entropy_scores": (
        "n_tokens int64, target_entropy double, background_entropy double, score double",
        "",
    ),
    "repeated_substrings": (
        "n_bytes int64, n_removed int64, n_spans int64, kept_sha256 string",
        "",
    ),
    "line_quality_scores": ("", "held_out bool, score double, predicted int32"),
    "token_record_round_trip": ("start int64, n_tokens int64, ids_crc32 int64", ""),
    "secret_findings": (
        "n_assign int64, n_access int64, n_hex int64, base_sha256 string",
        "spans string",
    ),
    "benchmark_contamination": (
        "n_words int64, n_hit int64, n_items int64, items_sha256 string, contaminated bool",
        "",
    ),
    "token_counts_after_redaction": (
        "n_tokens int64, n_tokens_redacted int64",
        "n_recounted int64",
    ),
}
DATASET_FIXTURES = ["odd_corpus", "empty_corpus", "small_dir"]


@pytest.fixture(scope="module")
def result(spark, request) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a function that looks up a result by plan name and dataset fixture name."""
    plans_by_name = {"pipeline": corpus_pipeline.run} | {
        name: getattr(plans, name) for name in EXPECTED_COLUMNS
    }
    jobs = {
        (name, tables): (plans_by_name[name], request.getfixturevalue(tables))
        for name in plans_by_name
        for tables in DATASET_FIXTURES
    }
    with running_together(spark, jobs) as futures:
        yield lambda name, tables="odd_corpus": futures[name, tables].result()


def column_by_doc_id(table: pa.Table, column: str) -> dict:
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_plan_matches_brute_force(result, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual = result(name, tables)
    reference_cols, other_cols = (
        [column for column in spec.split(", ") if column]
        for spec in EXPECTED_COLUMNS[name]
    )
    assert [f"{field.name} {field.type}" for field in actual.schema] == [
        "doc_id int64",
        *reference_cols,
        *other_cols,
    ]
    docs = brute_force.read(data_dir, "documents", "doc_id", "text")
    expected = (
        getattr(brute_force, name)(docs, data_dir)
        if reference_cols
        else [(doc_id,) for doc_id, _ in docs]
    )
    assert_rows(actual.select(range(1 + len(reference_cols))), expected)
    assert not any(
        column.null_count for column in actual.columns[1 + len(reference_cols) :]
    )


def test_quality_rules_keep_prose_and_reject_junk_without_labels(result, small_dir):
    kept = column_by_doc_id(result("quality_verdicts"), "kept")
    assert all(kept[doc_id] for doc_id in [9, 23, 26, *corpus.CLEAN_IDS])
    assert not any(kept[doc_id] for doc_id in [*range(1, 9), *corpus.JUNK_IDS])

    sample = result("quality_verdicts", "small_dir")
    kept, base_failed = column_by_doc_id(sample, "kept"), column_by_doc_id(
        sample, "base_failed"
    )
    labels = brute_force.read(small_dir, "labels", "doc_id", "quality")
    assert all(
        kept[doc_id] == (quality == 1)
        for doc_id, quality in labels
        if not base_failed[doc_id]
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "small_dir"])
def test_classifier_predictions_match_held_out_labels(result, request, tables):
    scores = result("line_quality_scores", tables)
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())
    held_out = column_by_doc_id(scores, "held_out")
    predicted = column_by_doc_id(scores, "predicted")
    labels = brute_force.read(
        request.getfixturevalue(tables), "labels", "doc_id", "quality"
    )
    correct = [
        predicted[doc_id] == quality
        for doc_id, quality in labels
        if held_out.get(doc_id) and quality is not None
    ]
    assert len(correct) >= 10 and all(correct)


def test_neural_detector_flags_only_the_key_missed_by_patterns(result):
    for tables, expected in {"odd_corpus": {25}, "small_dir": set()}.items():
        spans_by_doc_id = column_by_doc_id(result("secret_findings", tables), "spans")
        assert {
            doc_id for doc_id, spans in spans_by_doc_id.items() if "model" in spans
        } == expected


def test_only_text_around_secrets_is_retokenized(result):
    recounted_chars = column_by_doc_id(
        result("token_counts_after_redaction"), "n_recounted"
    )
    ids_with_secrets = {
        doc_id
        for doc_id, text in corpus.TEXTS
        if brute_force.find_pattern_secrets(text)
    } | {25}
    assert {
        doc_id for doc_id, n_chars in recounted_chars.items() if n_chars
    } == ids_with_secrets
    assert recounted_chars[23] < len(dict(corpus.TEXTS)[23]) / 4


def test_redacted_token_count_matches_pipeline_for_model_detected_key(result):
    counts = result("token_counts_after_redaction")
    before, after = (
        column_by_doc_id(counts, column)[25]
        for column in ("n_tokens", "n_tokens_redacted")
    )
    assert before > after == column_by_doc_id(result("pipeline"), "n_tokens")[25]


def test_pipeline_applies_every_stage(result):
    encoded = result("pipeline")
    expected_ids = [
        None,
        None,
        9,
        -10,
        2**62,
        13,
        13,
        17,
        18,
        21,
        23,
        25,
        26,
        *corpus.CLEAN_IDS,
    ]
    assert_rows(encoded.select(["doc_id"]), [(doc_id,) for doc_id in expected_ids])
    texts = {
        doc_id: brute_force.rank_encoding().decode(ids)
        for doc_id, ids in column_by_doc_id(encoded, "ids").items()
    }
    assert texts[23] == brute_force.redacted(dict(corpus.TEXTS)[23])
    assert texts[25] == f"{corpus.prose(27)} [SECRET] {corpus.prose(28)}"
    assert all(
        texts[doc_id] == dict(corpus.TEXTS)[doc_id]
        for doc_id in [9, 26, *corpus.CLEAN_IDS]
    )


def test_pipeline_matches_brute_force_stages(result, small_dir):
    kept = column_by_doc_id(result("quality_verdicts", "small_dir"), "kept")
    docs = [
        document
        for document in brute_force.read(small_dir, "documents", "doc_id", "text")
        if kept[document[0]]
    ]
    docs = [
        doc
        for doc, row in zip(docs, brute_force.simhash_components(docs))
        if row[0] == row[2]
    ]
    docs = [
        doc
        for doc, row in zip(docs, brute_force.benchmark_contamination(docs, small_dir))
        if not row[-1]
    ]
    expected = brute_force.bpe_round_trip(
        [(doc_id, brute_force.redacted(text)) for doc_id, text in docs]
    )
    encoded = result("pipeline", "small_dir").select(
        ["doc_id", "n_tokens", "decoded_sha256"]
    )
    assert_rows(
        encoded,
        [
            (doc_id, n_tokens, decoded_sha256)
            for doc_id, n_tokens, _, decoded_sha256 in expected
        ],
    )


def test_pipeline_handles_empty_corpus(result):
    assert result("pipeline", "empty_corpus").num_rows == 0
