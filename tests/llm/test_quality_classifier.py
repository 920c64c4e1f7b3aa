"""Tests for the conditional random field (CRF) and the quality scores derived from it."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import make_df
from wattshed.llm import quality_classifier
from wattshed.llm.chain_crf import ChainCrf, forward_backward
from wattshed.llm.ragged import RaggedArray, lengths_to_offsets


@pytest.mark.parametrize("stickiness", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_exhaustive_enumeration(stickiness):
    chains = RaggedArray(
        np.random.default_rng(0).normal(0, 2, 12),
        lengths_to_offsets(np.array([1, 0, 7, 4, 0])),
    )
    marginals, agreement_probs = (
        RaggedArray(values, chains.offsets)
        for values in forward_backward(chains, stickiness)
    )
    for row in (0, 2, 3):
        labellings = np.array(list(product([0, 1], repeat=len(chains[row]))))
        agreements = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ chains[row] + stickiness * agreements.sum(axis=1))
        assert np.allclose(marginals[row], weights @ labellings / weights.sum())
        assert np.allclose(
            agreement_probs[row][:-1], weights @ agreements / weights.sum()
        )


def test_training_uses_adjacent_features_and_labels():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(4000) < 0.1) % 2
    next_label_signal = np.roll(2 * labels - 1, -1) + rng.normal(0, 1, len(labels))
    chains = RaggedArray(next_label_signal[:, None], np.arange(0, 4001, 20))
    crf = ChainCrf.fit(chains, labels)
    assert (
        crf.weights[0, 0] > 1.2
        and abs(crf.weights[2, 0]) < 0.3
        and crf.stickiness > 1.5
    )
    assert ((crf.marginals(chains) > 0.5) == labels).mean() > 0.9


def test_mixed_document_score_matches_high_quality_text_fraction(spark):
    texts = [(n, corpus.prose(n) if n % 3 else corpus.menu_junk(n)) for n in range(90)]
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(None, 1), (1, 7), *((n, int(n % 3 > 0)) for n in range(90))],
    )
    model = quality_classifier.fit_quality_model(
        spark.createDataFrame(corpus.documents(texts)), labels, 60
    )
    prose = corpus.prose(100, 300)
    junk = corpus.menu_junk(101)
    docs = spark.createDataFrame(
        corpus.documents(
            [(1, f"{prose}\n\n{junk}"), (2, None), (3, "Line.\n" * 20_000)]
        )
    )
    mixed_doc, empty_doc, long_doc = (
        quality_classifier.score_quality(docs, model).orderBy("doc_id").collect()
    )
    assert [round(score) for score in mixed_doc.line_scores] == [1] * 10 + [0] * 4
    assert mixed_doc.score == pytest.approx(len(prose) / len(prose + junk), abs=0.05)
    assert (empty_doc.score, empty_doc.line_scores) == (model.good_share, [])
    assert len(long_doc.line_scores) == 20_000
