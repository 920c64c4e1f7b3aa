"""Minimizer keys for matching identical byte windows, using far fewer keys than windows.

A window's key is the minimum hash of the k-grams inside it (Schleimer et al., "Winnowing",
2003). It depends only on the window's contents, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from wattshed.llm.ragged import RaggedArray, run_starts

# Windows are processed in slices that fit the CPU cache. Positions in a slice are packed into a hash's low bits.
_SLICE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Periodic text repeats one key indefinitely, so its runs are split at this many windows.
_MAX_RUN_LENGTH = 512


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same key. ``recurs`` flags runs whose minimizer occurs more than once."""

    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    recurs: np.ndarray


def _sliding_reduce(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``span`` to ``target_span`` positions by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    product ^= product >> np.uint64(29)
    return product


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` consecutive bytes."""
    span = min(size, 8)
    words = np.ndarray(
        len(data) - span + 1, "<u8", np.pad(data, (0, 8)), strides=1
    ) & np.uint64(256**span - 1)
    return _mix_bits(
        _sliding_reduce(
            _mix_bits(words), span, size, lambda left, right: _mix_bits(left) + right
        )
    )


def _slice_runs(
    texts: RaggedArray, offset: int, window: int, choices: int, boundaries: np.ndarray
) -> MinimizerRuns:
    hashes = _rolling_hashes(
        texts.values[offset : offset + _SLICE + window - 1], window - choices + 1
    )
    minimizers = _sliding_reduce(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
        1,
        choices,
        np.minimum,
    )
    first, last = np.searchsorted(boundaries, [offset, offset + len(minimizers)])
    starts = np.sort(
        np.concatenate([run_starts(minimizers), boundaries[first:last] - offset])
    )
    lengths = np.diff(starts, append=len(minimizers))
    rows = texts.row_at(offset + starts)
    is_valid = (lengths > 0) & (offset + starts + window <= texts.offsets[rows + 1])
    starts = starts[is_valid]
    lengths = lengths[is_valid]
    rows = rows[is_valid]
    keys = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
    group_starts = run_starts(keys, rows, starts // _MAX_RUN_LENGTH)
    merged = RaggedArray(lengths, np.append(group_starts, len(keys)))
    return MinimizerRuns(
        keys[group_starts],
        offset + starts[group_starts],
        merged.sums(),
        merged.lengths > 1,
    )


def find_minimizer_runs(texts: RaggedArray, window: int, choices: int) -> MinimizerRuns:
    """Group all windows of ``window`` bytes within each text into runs. Starts are offsets into ``texts.values``.

    The key is selected from ``choices`` k-grams of ``window - choices + 1`` bytes. Fewer choices give
    shorter runs and more selective keys; with one choice, the key is the hash of the whole window.
    """
    boundaries = np.sort(np.concatenate([texts.offsets, texts.offsets - window + 1]))
    slice_offsets = range(0, len(texts.values) - window + 1, _SLICE)
    empty_runs = MinimizerRuns(*np.empty((3, 0), np.int64), np.empty(0, bool))
    slices = [
        empty_runs,
        *(
            _slice_runs(texts, offset, window, choices, boundaries)
            for offset in slice_offsets
        ),
    ]
    return MinimizerRuns(*map(np.concatenate, zip(*slices)))
