"""Tests for the character CNN, its decision threshold and secret redaction. All credentials here are fake."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force, corpus
from tests.support import assert_rows, collect_rows
from wattshed.llm import char_cnn, plans, secret_scan
from wattshed.llm.char_cnn import Candidate, SecretDetector
from wattshed.llm.optimizer import sigmoid
from wattshed.llm.secret_examples import generate_synthetic_findings

FAKE_API_KEY = "x9Qm2LrT7vZk0aPw3NcYb8HsJd5Ue1RfGi4O"


def findings(count: int, seed: int) -> tuple[tuple[Candidate, ...], np.ndarray]:
    candidates, labels = zip(*generate_synthetic_findings(count, seed))
    return candidates, np.array(labels)


@pytest.fixture(scope="module")
def detector() -> SecretDetector:
    return SecretDetector.fit(*findings(6000, seed=0), min_recall=0.99)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.CharCnn(rng)
    for name, values in vars(network).items():
        setattr(network, name, values.astype(np.float64))
    tiles = char_cnn.encode_tiles(
        [Candidate("key: ", FAKE_API_KEY, " é"), Candidate("", "v1.2.3-beta", "")]
    )
    labels = np.array([1, 0])

    def compute_loss() -> float:
        log_odds = network.log_odds(tiles)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for parameter, gradient in zip(
        network.parameters, network.gradients(tiles.values, labels)
    ):
        step = 1e-7 * rng.normal(size=parameter.shape)
        baseline_loss = compute_loss()
        parameter += step
        assert compute_loss() - baseline_loss == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )
        parameter -= step


def test_recall_and_false_positive_rate_on_held_out_findings(detector):
    candidates, labels = findings(4000, seed=1)
    probabilities = detector.probabilities(candidates)
    predictions = probabilities >= detector.threshold
    assert predictions[labels].mean() >= 0.985 and predictions[~labels].mean() <= 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.01


def test_scan_ignores_common_technical_terms(detector):
    terms = "getElementById XMLHttpRequest JavaScript PostgreSQL x86_64-linux-gnu COVID-19 sha256sum ISO8859-1 Win32Api"
    texts = pa.array(
        [f"Most of them now rely on {term} for this work." for term in terms.split()]
    )
    assert secret_scan.scan(texts, detector) == [[]] * len(texts)


def test_short_random_string_is_flagged_only_in_credential_context(detector):
    texts = pa.array(
        [
            "To get in, the password is k3Xq9ZpL0w7 for now.",
            "The clip with the code k3Xq9ZpL0w7 is new.",
        ]
    )
    assert [len(secrets) for secrets in secret_scan.scan(texts, detector)] == [1, 0]


@pytest.mark.parametrize(
    ("before", "value", "after"),
    # These passwords are fake test data.
    [
        ("postgres://admin:", "supersecretpass", "@db"),
        ("url=mysql://root:", "p@ss?w&rd", "@db/shop"),
        ("pwd=", "correcthorsebatterystaple", ";"),
        ("user=ann;pwd=", "hunter2", ";database=shop"),
        ("password=", "P@ssw0rd!", ""),
        ("password = '", "correct horse battery staple", "'"),
        ("the password is ", "correcthorsebatterystaple", " for now"),
        ("pwd=", f"{FAKE_API_KEY}@{FAKE_API_KEY}", ";"),
    ],
)
def test_value_in_credential_context_is_detected_as_one_full_span(
    detector, before, value, after
):
    (secrets,) = secret_scan.scan(pa.array([before + value + after]), detector)
    assert [secret[:3] for secret in secrets] == [
        ("model", len(before), len(before + value))
    ]


def test_scan_ignores_benign_values_and_credential_keywords_in_prose(detector):
    texts = [
        "The password is required.",
        "Note: at 12:30, add the secret ingredient.",
        "name=internationalisation;",
    ]
    assert secret_scan.scan(pa.array(texts), detector) == [[]] * len(texts)


def test_recall_and_false_positive_rate_on_full_text_scan(detector):
    candidates, labels = findings(4000, seed=1)
    detections = secret_scan.scan(
        pa.array(["".join(candidate) for candidate in candidates]), detector
    )
    coverage = [
        np.mean(
            [
                any(span.start <= len(prefix) + offset < span.end for span in secrets)
                for offset in range(len(value))
            ]
        )
        for (prefix, value, _), secrets in zip(candidates, detections)
    ]
    assert (
        np.equal(coverage, 1)[labels].mean() >= 0.985
        and np.greater(coverage, 0)[~labels].mean() <= 0.02
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_log_odds = rng.normal(0, 2, 20_000)
    slope, intercept = char_cnn.fit_calibration(
        4 * true_log_odds + 2, rng.random(20_000) < sigmoid(true_log_odds)
    )
    assert (slope, intercept) == pytest.approx((0.25, -0.5), abs=0.05)


def test_threshold_is_lowered_to_meet_target_recall():
    positive_scores = np.linspace(0.001, 0.999, 999)
    thresholds = [
        char_cnn.recall_threshold(positive_scores, recall)
        for recall in (0.1, 0.875, 1.0)
    ]
    assert thresholds == pytest.approx([0.5, 0.125, 0.0])


def test_fit_rejects_single_class_training_data():
    candidates, labels = findings(100, seed=0)
    with pytest.raises(ValueError, match="too few"):
        SecretDetector.fit(candidates, labels | True, min_recall=0.9)


def test_scan_detects_key_at_end_of_long_token(detector):
    path = "/".join(Random(0).choices(["static", "images", "banner_2", "home"], k=5000))
    _, (secret,) = secret_scan.scan(
        pa.array(["", f"see {path}/{FAKE_API_KEY}{FAKE_API_KEY[::-1]} there"]), detector
    )
    assert secret[:3] == ("model", 4, 4 + len(path) + 1 + 2 * len(FAKE_API_KEY))


def test_assignment_span_covers_keyword_through_end_of_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("password=abcdefgh", (1, 0, 0), ["assign:0:17"]),
        (f"é😀 API_KEY' : '{'ab12' * 8}'", (1, 0, 1), ["assign:3:47", "hex:15:47"]),
        (
            f"{'f' * 32} token=AKIA{'MADEUP' * 2}",
            (1, 1, 1),
            ["hex:0:32", "assign:33:55", "access:39:55"],
        ),
        ("password = 'abcdefg'", (0, 0, 0), []),
        (None, (0, 0, 0), []),
    ]
    texts = [text for text, _, _ in cases]
    pq.write_table(
        corpus.documents(list(enumerate(texts))), tmp_path / "documents.parquet"
    )
    rows = sorted(plans.secret_findings(spark, str(tmp_path)).collect())
    for row, (_, counts, spans) in zip(rows, cases, strict=True):
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("model")
        ] == spans
        assert row[1:5] == (*counts, brute_force.sha256(spans))


def test_spans_are_sorted_by_start_offset_then_kind(spark, tmp_path):
    # This credential is fake test data. The model's span also starts at the keyword, and extends past the @.
    text = f"key: token={FAKE_API_KEY}@{FAKE_API_KEY}"
    pq.write_table(corpus.documents([(1, text)]), tmp_path / "documents.parquet")
    assert (
        plans.secret_findings(spark, str(tmp_path)).first().spans
        == "assign:5:47,model:5:84"
    )


def test_redaction_changes_only_secrets_and_preserves_rows_and_columns(spark, detector):
    clean_rows = [
        (1, None),
        (None, ""),
        *[(2, "Version 10.2.33-beta, 2024-01-30.")] * 2,
    ]
    secret_rows = [
        (None, f"é😀 token = '{'ab12' * 10}', then {FAKE_API_KEY}."),
        (3, f"secret={'0' * 32}-{'1' * 32}-x"),
    ]
    redacted_rows = [
        (None, "é😀 token = '[SECRET]', then [SECRET]."),
        (3, "secret=[SECRET]"),
    ]
    redacted_df = secret_scan.redact_secrets(
        spark.createDataFrame(corpus.documents(clean_rows + secret_rows)), detector
    )
    assert redacted_df.columns == corpus.DOCUMENTS_SCHEMA.names
    assert_rows(redacted_df, collect_rows(corpus.documents(clean_rows + redacted_rows)))
