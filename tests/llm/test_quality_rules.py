"""Tests for the quality rules and the label model that estimates their accuracy."""

from __future__ import annotations

import re

import numpy as np

from tests.llm import corpus
from tests.support import assert_rows, physical_plan, collect_rows
from wattshed.llm import quality_rules


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    good_acc = np.array([0.99, 0.95, 0.9, 0.6, 0.98])
    bad_acc = np.array([0.9, 0.5, 0.8, 0.6, 0.3])
    is_good = rng.random((200_000, 1)) < 0.75
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good, good_acc, bad_acc)
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = quality_rules.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert abs(model.good_share - 0.75) < 0.01
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], [good_acc, bad_acc], atol=0.02
    )


def test_random_rule_does_not_reject_good_documents(spark):
    noise_rule = quality_rules.Rule(
        "noise", good="word_chars % 2 = 0", bad="word_chars % 2 = 1"
    )
    good_rows = [
        (None, corpus.prose(0)),
        *[(1, corpus.prose(1))] * 2,
        *((n, corpus.prose(n)) for n in range(2, 40)),
    ]
    bad_rows = [
        (None, None),
        (1, ""),
        *((n, corpus.symbol_junk(n)) for n in range(35, 45)),
    ]
    docs_df = spark.createDataFrame(corpus.documents(good_rows + bad_rows))
    filtered_df = quality_rules.drop_low_quality(
        docs_df, [*quality_rules.RULES, noise_rule]
    )
    assert filtered_df.columns == corpus.DOCUMENTS_SCHEMA.names
    assert_rows(filtered_df, collect_rows(corpus.documents(good_rows)))


def test_label_model_classifies_clean_corpus_as_all_good():
    patterns = np.ones((3, 8), int)
    patterns[1, 3], patterns[2, 5] = quality_rules.ABSTAIN, quality_rules.BAD
    model = quality_rules.fit_label_model(
        patterns, np.array([9_000_000, 900_000, 100_000])
    )
    good_weights, bad_weights = model.weights
    assert (
        model.prior_log_odds
        + (patterns == 1) @ good_weights
        + (patterns == -1) @ bad_weights
        > 0
    ).all()


def test_quality_metrics_plan_has_no_shuffle_python_udf_or_repeated_split(
    spark, odd_corpus
):
    plan = physical_plan(
        quality_rules.compute_quality_metrics(
            spark.read.parquet(f"{odd_corpus}/documents.parquet")
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("sort_array(") == plan.count(r"\S+, 0)") == 1
