"""Character-level CNN that classifies a string in context, with a calibrated decision threshold.

Each string is split into fixed-width tiles with left and right context, and its score is the maximum over
its tiles. Characters are embedded and convolved. Each filter is then max- and mean-pooled over the left
context, the tile and the right context, and a linear layer produces the log odds.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattshed.llm.optimizer import Adam, sigmoid
from wattshed.llm.ragged import RaggedArray, lengths_to_offsets

CONTEXT, TILE = 24, 48
EMBEDDING, KERNEL, FILTERS = 12, 5, 32

_ALPHABET_SIZE = 128
_REGIONS = [
    slice(*bounds)
    for bounds in pairwise([0, CONTEXT, CONTEXT + TILE, 2 * CONTEXT + TILE])
]
_STEPS, _BATCH, _RATE = 600, 48, 0.01
_TILE_BATCH_SIZE = 256

# Filters are too narrow to capture string length, so the padding value encodes how many of these thresholds exceed it.
_LENGTH_CLASSES = (6, 8, 20)


class Candidate(NamedTuple):
    """A non-empty string with its left and right context."""

    before: str
    value: str
    after: str


def encode_tiles(candidates: Sequence[Candidate]) -> RaggedArray:
    """Encode each candidate's tiles as character codes. Codes 0 to 3 are padding, and non-ASCII maps to 127."""
    margin, rows = CONTEXT + KERNEL // 2, []
    for before, value, after in candidates:
        # Lowercase the left context so that keywords such as PWD, Pwd and pwd are equivalent.
        padded = (
            before.lower()[-CONTEXT:].rjust(CONTEXT, "\0") + value + after[:CONTEXT]
        )
        for start in range(0, len(value), TILE):
            # Overlap the last tile with the previous one so the tail of a long string doesn't look like a short string.
            start = max(min(start, len(value) - TILE), 0)
            tile = value[start : start + TILE]
            end = CONTEXT + start + len(tile)
            left = padded[start : start + CONTEXT]
            right = padded[end : end + CONTEXT]
            pad_char = chr(sum(len(tile) < length for length in _LENGTH_CLASSES))
            rows.append(
                left.rjust(margin, "\0")
                + tile.ljust(TILE, pad_char)
                + right.ljust(margin, "\0")
            )
    codes = np.minimum(
        np.frombuffer("".join(rows).encode("utf-32-le"), "<u4"), _ALPHABET_SIZE - 1
    ).astype(np.uint8)
    tile_counts = np.array(
        [-(-len(candidate.value) // TILE) for candidate in candidates], np.int64
    )
    return RaggedArray(
        codes.reshape(-1, TILE + 2 * margin), lengths_to_offsets(tile_counts)
    )


class CharCnn:
    """Character-level CNN with forward and backward passes over a matrix of tiles."""

    def __init__(self, rng: np.random.Generator):
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embedding = sample_normal(0.3, _ALPHABET_SIZE, EMBEDDING)
        # Initialise embeddings similarly within a character class, which is most of what a small sample would have to teach.
        for char_class in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
        ):
            self.embedding[list(char_class.encode())] += sample_normal(0.7, EMBEDDING)
        self.kernels = sample_normal(
            (KERNEL * EMBEDDING) ** -0.5, KERNEL * EMBEDDING, FILTERS
        )
        self.kernel_bias = np.zeros(FILTERS, np.float32)
        self.output = sample_normal(0.05, len(_REGIONS), 2, FILTERS)
        self.output_bias = np.zeros((), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.embedding,
            self.kernels,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the embedded windows, activations, pooled features and log odds."""
        windows = self.embedding[sliding_window_view(codes, KERNEL, axis=1)].reshape(
            len(codes), -1, len(self.kernels)
        )
        activations = np.maximum(windows @ self.kernels + self.kernel_bias, 0)
        pooled = np.array(
            [
                [
                    activations[:, region].max(axis=1),
                    activations[:, region].mean(axis=1),
                ]
                for region in _REGIONS
            ]
        )
        return (
            windows,
            activations,
            pooled,
            np.einsum("rpnf,rpf->n", pooled, self.output) + self.output_bias,
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each of ``parameters``."""
        windows, activations, pooled, log_odds = self._forward(codes)
        errors = ((sigmoid(log_odds) - labels) / len(codes)).astype(activations.dtype)
        grad_activations = np.empty_like(activations)
        for region, (max_weights, mean_weights) in zip(_REGIONS, self.output):
            size = region.stop - region.start
            is_max = np.arange(size)[:, None] == activations[:, region].argmax(
                axis=1, keepdims=True
            )
            grad_activations[:, region] = is_max * max_weights + mean_weights / size
        grad_activations *= errors[:, None, None] * (activations > 0)

        grad_windows = (grad_activations @ self.kernels.T).reshape(
            len(codes), -1, KERNEL, EMBEDDING
        )
        grad_chars = np.zeros((*codes.shape, EMBEDDING), activations.dtype)
        for shift in range(KERNEL):
            grad_chars[:, shift : shift + grad_windows.shape[1]] += grad_windows[
                :, :, shift
            ]
        grad_embedding = [
            np.bincount(codes.ravel(), grad, _ALPHABET_SIZE)
            for grad in grad_chars.reshape(-1, EMBEDDING).T
        ]
        return [
            np.column_stack(grad_embedding),
            (windows.transpose(0, 2, 1) @ grad_activations).sum(axis=0),
            grad_activations.sum(axis=(0, 1)),
            np.einsum("rpnf,n->rpf", pooled, errors),
            errors.sum(),
        ]

    def log_odds(self, tiles: RaggedArray) -> np.ndarray:
        """Return the maximum log odds over each candidate's tiles."""
        tile_scores = np.empty(len(tiles.values))
        for start in range(0, len(tile_scores), _TILE_BATCH_SIZE):
            tile_scores[start : start + _TILE_BATCH_SIZE] = self._forward(
                tiles.values[start : start + _TILE_BATCH_SIZE]
            )[-1]
        return np.maximum.reduceat(tile_scores, tiles.offsets[:-1])


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map log odds to calibrated probabilities (Platt, 1999)."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    coefficients = np.array([1.0, 0.0])
    optimizer = Adam([coefficients], _RATE)
    for _ in range(_STEPS):
        optimizer.step([(sigmoid(inputs @ coefficients) - targets) @ inputs])
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(positive_probabilities: np.ndarray, min_recall: float) -> float:
    """Return a decision threshold of 0.5, lowered as needed for an expected recall of at least ``min_recall``.

    An unseen positive scores below the k-th lowest of n known positives with probability k / (n + 1).
    If there are too few positives to guarantee the recall, the threshold is zero.
    """
    thresholds = np.concatenate([[0.0], np.sort(positive_probabilities), [1.0]])
    return min(
        float(thresholds[int((1 - min_recall) * (len(positive_probabilities) + 1))]),
        0.5,
    )


@dataclass(frozen=True)
class SecretDetector:
    """A trained network with its calibration parameters and decision threshold."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the calibrated probability that each candidate is positive."""
        return sigmoid(
            self.slope * self.network.log_odds(encode_tiles(candidates))
            + self.intercept
        )

    @classmethod
    def fit(
        cls,
        candidates: Sequence[Candidate],
        labels: np.ndarray,
        min_recall: float,
        seed: int = 0,
    ) -> SecretDetector:
        """Train on about 75% of the values, then calibrate and select the threshold on the holdout set."""
        is_holdout = np.array(
            [zlib.crc32(candidate.value.encode()) % 4 == 0 for candidate in candidates],
            bool,
        )
        if len(set(labels[is_holdout])) < 2 or len(set(labels[~is_holdout])) < 2:
            raise ValueError(
                "there are too few positive or negative examples to both train and calibrate"
            )
        rng = np.random.default_rng(seed)
        tiles = encode_tiles(candidates)
        network = CharCnn(rng)
        train_tiles = tiles.take(np.flatnonzero(~is_holdout))
        tile_labels = np.repeat(labels[~is_holdout], train_tiles.lengths)
        optimizer = Adam(network.parameters, _RATE)
        running_means = [np.zeros_like(parameter) for parameter in network.parameters]
        for step, batch_indices in enumerate(
            rng.integers(len(tile_labels), size=(_STEPS, _BATCH)), 1
        ):
            optimizer.step(
                network.gradients(
                    train_tiles.values[batch_indices], tile_labels[batch_indices]
                )
            )
            # Average the parameters over the last quarter of the steps to reduce minibatch noise (Polyak, 1992).
            for mean, parameter in zip(running_means, network.parameters):
                mean += (parameter - mean) / max(step - 3 * _STEPS // 4, 1)
        for mean, parameter in zip(running_means, network.parameters):
            parameter[...] = mean

        log_odds = network.log_odds(tiles.take(np.flatnonzero(is_holdout)))
        holdout_labels = labels[is_holdout]
        slope, intercept = fit_calibration(log_odds, holdout_labels)
        threshold = recall_threshold(
            sigmoid(slope * log_odds[holdout_labels] + intercept), min_recall
        )
        return cls(network, slope, intercept, threshold)
