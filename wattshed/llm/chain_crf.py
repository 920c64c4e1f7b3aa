"""Linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the emission scores at positions labelled 1, plus a transition
weight (``stickiness``) for each adjacent pair with the same label. With binary labels, each
forward-backward message is a single log-odds value, so inference is vectorized over all sequences in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattshed.llm.optimizer import Adam, sigmoid
from wattshed.llm.ragged import RaggedArray

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.05

# Precision of the Gaussian prior on every parameter (L2 regularisation strength).
_PRIOR_STRENGTH = 1.0


def _forward(emissions: RaggedArray, transition_weight: float) -> np.ndarray:
    """Return the log odds at each position, given the emissions up to and including it."""
    log_odds = emissions.values.copy()
    lengths = emissions.lengths
    positions = emissions.offsets[:-1] + 1
    ends = emissions.offsets[1:]
    for _ in range(1, lengths.max(initial=0)):
        positions, ends = positions[positions < ends], ends[positions < ends]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(
            previous + transition_weight, 0
        ) - np.logaddexp(previous, transition_weight)
        positions += 1
    return log_odds


def forward_backward(
    emissions: RaggedArray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each position, the probability of label 1 and the probability that the next label is the same.

    The second value is undefined at the last position of a sequence.
    """
    reversed_emissions = RaggedArray(
        emissions.values[::-1], emissions.offsets[-1] - emissions.offsets[::-1]
    )
    forward = _forward(emissions, transition_weight)
    backward = _forward(reversed_emissions, transition_weight)[::-1]
    next_backward = np.roll(backward, -1)
    same_label_log_odds = (
        transition_weight
        + np.logaddexp(forward + next_backward, 0)
        - np.logaddexp(forward, next_backward)
    )
    return sigmoid(forward + backward - emissions.values), sigmoid(same_label_log_odds)


def _neighbour_indices(sequences: RaggedArray) -> np.ndarray:
    """Return the previous, current and next index for each position, clipped to the bounds of its sequence."""
    sequence_ids = sequences.owners
    indices = np.arange(len(sequence_ids)) + np.array([[-1], [0], [1]])
    return np.clip(
        indices,
        sequences.offsets[sequence_ids],
        sequences.offsets[sequence_ids + 1] - 1,
    )


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF. ``weights`` has one row each for the features of the previous, current and next position."""

    weights: np.ndarray
    bias: np.ndarray
    stickiness: np.ndarray

    def _evidence(self, features: RaggedArray, neighbours: np.ndarray) -> RaggedArray:
        window_scores = np.take_along_axis(
            self.weights @ features.values.T, neighbours, axis=1
        )
        return RaggedArray(window_scores.sum(axis=0) + self.bias, features.offsets)

    def marginals(self, features: RaggedArray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position in sequences of feature vectors."""
        return forward_backward(
            self._evidence(features, _neighbour_indices(features)), self.stickiness
        )[0]

    @classmethod
    def fit(cls, features: RaggedArray, labels: np.ndarray) -> ChainCrf:
        """Fit by maximising the L2-regularised likelihood. With no training data, every marginal is 0.5."""
        model = cls(np.zeros((3, features.values.shape[1])), np.zeros(()), np.zeros(()))
        parameters = [model.weights, model.bias, model.stickiness]
        optimizer = Adam(parameters, _LEARNING_RATE)
        neighbours = _neighbour_indices(features)
        has_next = neighbours[2] > neighbours[1]
        n_same_label = np.count_nonzero((labels == labels[neighbours[2]])[has_next])
        window_features = features.values[neighbours]
        for _ in range(_TRAINING_STEPS):
            marginals, same_label_probs = forward_backward(
                model._evidence(features, neighbours), model.stickiness
            )
            errors = marginals - labels
            gradients = [
                errors @ window_features,
                errors.sum(),
                same_label_probs[has_next].sum() - n_same_label,
            ]
            optimizer.step(
                [
                    gradient + _PRIOR_STRENGTH * value
                    for gradient, value in zip(gradients, parameters)
                ]
            )
        return model
