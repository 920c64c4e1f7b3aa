"""Depth-limited suffix array construction using two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor, about half) are sorted directly. They go at the end
of each first-byte bucket. The remaining L-type suffixes are placed by induced sorting: each is greater than its
successor, so one left-to-right scan reaches the successor first and writes the suffix to its bucket's next free slot.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattshed.llm.ragged import lengths_to_offsets, concat_ranges


def _is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes.

    The type of a run of equal bytes depends on the byte after it. The end of the data sorts before every byte.
    """
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes.

    Presorting on the first eight bytes as integers leaves little work for the merge sort of the full prefixes.
    """
    padded = np.pad(data, (0, depth + 8))
    presort_keys, prefixes = (
        np.ndarray(len(data), dtype, padded, strides=1)
        for dtype in (">u8", f"S{depth}")
    )
    presorted = suffixes[np.argsort(presort_keys[suffixes].astype(np.uint64))]
    return presorted[np.argsort(prefixes[presorted], kind="stable")]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes (zero-padded)."""
    is_s_type = _is_s_type_suffix(data)
    s_suffixes = _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    next_free = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # A run of this byte adds more suffixes to the bucket currently being scanned.
        while scan_start < (scan_end := next_free[byte]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth`` (0 for the first)."""
    prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[suffixes]
    mismatches = np.ones((len(suffixes), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return np.minimum(
        mismatches.argmax(axis=1),
        len(data) - np.maximum(suffixes, np.roll(suffixes, 1)),
    )
