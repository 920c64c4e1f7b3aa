"""Tests for the target and background language models across n-gram frequency thresholds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, corpus
from tests.support import assert_rows, collect_rows
from wattshed.llm import lm_scoring

TARGET_DOCS = [(n, corpus.prose(n, 300)) for n in range(40)]
BACKGROUND_DOCS = [
    (n, (corpus.prose, corpus.menu_junk)[n % 2](n)) for n in range(40, 140)
]
HELD_OUT_DOCS = [
    (n, (corpus.prose, corpus.menu_junk)[n % 2](n)) for n in range(140, 160)
]


@pytest.fixture(scope="module")
def models(spark) -> lm_scoring.ModelPair:
    target, background = (
        spark.createDataFrame(corpus.documents(texts))
        for texts in (TARGET_DOCS, BACKGROUND_DOCS)
    )
    return lm_scoring.fit_model_pair(target, background, common_one_in=500)


@pytest.mark.parametrize("name", lm_scoring.MODELS)
def test_probabilities_in_each_context_sum_to_one(models, name):
    texts = {
        "target": [text for _, text in TARGET_DOCS],
        "background": [text for _, text in BACKGROUND_DOCS],
    }
    model_events, all_events = (
        lm_scoring.token_events(pa.array(batch), models.common_words)[0].tolist()
        for batch in (texts[name], [*texts["target"], *texts["background"], "unheard"])
    )
    counts = Counter(word for word, _ in model_events)
    log_weights = dict(models.events.select("event", name).collect())
    unigram_probs = {
        word: (counts[word] + 1) / models.totals[name] for word, _ in all_events
    }
    bigrams = {
        bigram: (all_events[i - 1][0], word)
        for i, (word, bigram) in enumerate(all_events)
    }
    assert (
        sum(unigram_probs.values()) == pytest.approx(1)
        and log_weights.keys() <= unigram_probs.keys() | bigrams.keys()
    )

    masses = dict.fromkeys(unigram_probs, 1.0)
    for bigram, (context, next_word) in bigrams.items():
        masses[context] += unigram_probs[next_word] * np.expm1(
            log_weights.get(bigram, 0)
        )
    assert np.allclose(
        [
            mass * np.exp(log_weights.get(word, 0)) / (counts[word] + 1)
            for word, mass in masses.items()
        ],
        1,
    )


def test_bigram_join_matches_brute_force_and_ranks_held_out_prose_above_junk(
    spark, models
):
    docs = spark.createDataFrame(corpus.documents(HELD_OUT_DOCS))
    scores = lm_scoring.cross_entropy_difference(
        docs, models, frequent_one_in=300
    ).toArrow()
    assert_rows(
        scores,
        brute_force.compute_cross_entropies(
            HELD_OUT_DOCS, TARGET_DOCS, BACKGROUND_DOCS
        ),
    )
    prose_scores, junk_scores = (
        [row[-1] for row in collect_rows(scores) if row[0] % 2 == parity]
        for parity in range(2)
    )
    assert max(prose_scores) < min(junk_scores)


@pytest.mark.parametrize("common_one_in", [1, 500, 2**40])
def test_rare_word_order_affects_score_at_any_common_word_threshold(
    spark, common_one_in
):
    texts = [(1, "okapi quagga zebra"), (2, "zebra quagga okapi")]
    target_docs = TARGET_DOCS + 3 * texts[:1]
    target, background, docs = (
        spark.createDataFrame(corpus.documents(rows))
        for rows in (target_docs, BACKGROUND_DOCS, texts)
    )
    scores = lm_scoring.cross_entropy_difference(
        docs, lm_scoring.fit_model_pair(target, background, common_one_in)
    )
    scores = scores.orderBy("doc_id").toArrow()
    original_score, reversed_score = scores["score"].to_pylist()
    assert original_score < reversed_score - 1
    assert_rows(
        scores, brute_force.compute_cross_entropies(texts, target_docs, BACKGROUND_DOCS)
    )
