"""Exact deduplication of long substrings across a corpus, using many small suffix arrays.

A single suffix array would be eight times the size of the corpus. Instead:

1. Each byte window gets a key shared by all identical windows (see ``minimizers``). Only keys are shuffled,
   and a window is a *candidate* (the ``suspects`` column) if its key repeats. All other windows are unique.
2. Candidate text is split into *segments* with one key each. Identical segments are reduced to the earliest
   before the shuffle, so duplicates add no cost. Keys that are still skewed, such as boilerplate in many
   different contexts, are split again with more selective keys until their groups are small.
3. Whole groups are packed into blocks. Each block's suffix array and longest common prefix (LCP) array
   identify the sets of identical windows and the *first* occurrence of each.
4. Candidates that are not first occurrences are duplicates, and the bytes they cover are removed.

Hashes only determine how windows are partitioned. The suffix array compares actual bytes, so a hash
collision costs time but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, derive_columns, map_batches, map_partitions
from wattshed.llm.documents import DOC_KEY_FIELD, stored, select_keyed_texts
from wattshed.llm.minimizers import find_minimizer_runs
from wattshed.llm.ragged import RaggedArray, lengths_to_offsets, run_starts
from wattshed.llm.suffix_array import compute_lcp_array, build_suffix_array
from wattshed.operators.joins import lookup_join
from wattshed.session import get_shuffle_partitions

# Keys with more distinct text than this are treated as skewed and split again.
GROUP_BYTES = 256 * 2**10

# Target text size per suffix array. Groups are never split across blocks.
BLOCK_BYTES = 128 * 2**10

_WINDOWS_SCHEMA = f"{DOC_KEY_FIELD}, start int, count int"
_PASSAGES_SCHEMA = f"{DOC_KEY_FIELD}, start int, text binary"


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    boundaries = np.concatenate([starts, ends])
    order = np.argsort(boundaries, kind="stable")
    coverage = lengths_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(coverage > 0, np.diff(boundaries[order], prepend=0, append=size))


def _mask_to_spans(
    mask: np.ndarray, data: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, row-relative start and length of each maximal run of true values within a row."""
    starts = np.union1d(run_starts(mask), data.offsets)
    starts, lengths = starts[:-1], np.diff(starts)
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    rows = data.row_at(starts)
    return rows, starts - data.offsets[rows], lengths


def _windows_to_mask(windows: pa.ListArray, data: RaggedArray) -> np.ndarray:
    """Convert each row's list of (``start``, ``count``) ranges to a boolean mask over ``data.values``."""
    rows = np.repeat(
        np.arange(len(data)), windows.value_lengths().fill_null(0).to_numpy()
    )
    starts, counts = (field.to_numpy() for field in windows.flatten().flatten())
    return _ranges_to_mask(
        len(data.values),
        data.offsets[rows] + starts,
        data.offsets[rows] + starts + counts,
    )


def _emit_candidate_keys(batch: pa.RecordBatch, window: int, choices: int) -> Columns:
    """Emit one run per distinct key to avoid hot keys, plus null-keyed candidates found within the batch."""
    data = RaggedArray.of_bytes(batch["text"])
    runs = find_minimizer_runs(data, window, choices)
    _, first_indices, inverse, counts = np.unique(
        runs.keys, return_index=True, return_inverse=True, return_counts=True
    )
    first_indices = np.sort(first_indices)
    is_repeated = runs.recurs | (counts[inverse] > 1)
    candidate_mask = _ranges_to_mask(
        len(data.values),
        runs.starts[is_repeated],
        runs.starts[is_repeated] + runs.lengths[is_repeated],
    )
    candidate_rows, candidate_starts, candidate_counts = _mask_to_spans(
        candidate_mask, data
    )
    rows = data.row_at(runs.starts[first_indices])
    return {
        "key": pa.concat_arrays(
            [
                pa.array(runs.keys[first_indices]),
                pa.nulls(len(candidate_rows), pa.int64()),
            ]
        ),
        "doc": batch["doc"].take(np.concatenate([rows, candidate_rows])),
        "start": np.concatenate(
            [runs.starts[first_indices] - data.offsets[rows], candidate_starts]
        ),
        "count": np.concatenate([runs.lengths[first_indices], candidate_counts]),
    }


def _group_by_document(windows: DataFrame, name: str) -> DataFrame:
    return stored(
        windows.groupBy("doc").agg(
            F.collect_set(F.struct("start", "count")).alias(name)
        )
    )


def _find_candidate_windows(corpus: DataFrame, window: int, choices: int) -> DataFrame:
    runs = map_batches(
        corpus,
        partial(_emit_candidate_keys, window=window, choices=choices),
        f"key bigint, {_WINDOWS_SCHEMA}",
    )
    salted_runs = runs.withColumns(
        {"sure": F.isnull("key"), "key": F.coalesce("key", F.xxhash64("doc", "start"))}
    )
    is_shared_key = F.count("*").over(Window.partitionBy("key")) > 1
    return _group_by_document(
        salted_runs.withColumn("shared", is_shared_key).filter("sure OR shared"),
        "suspects",
    )


def _extract_candidate_passages(batch: pa.RecordBatch, window: int) -> Columns:
    data = RaggedArray.of_bytes(batch["text"])
    rows, starts, counts = _mask_to_spans(
        _windows_to_mask(batch["suspects"], data), data
    )
    passages = data.slices(data.offsets[rows] + starts, counts + window - 1)
    return {
        "doc": batch["doc"].take(rows),
        "start": starts,
        "text": passages.to_binary(),
    }


def _split_into_segments(
    passages: pa.RecordBatch, window: int, choices: int
) -> Columns:
    """Split passages into segments, one per run of windows that share a minimizer."""
    data = RaggedArray.of_bytes(passages["text"])
    runs = find_minimizer_runs(data, window, choices)
    rows = data.row_at(runs.starts)
    content = data.values.tobytes()
    ends = runs.starts + runs.lengths + window - 1
    return {
        "key": runs.keys,
        "doc": passages["doc"].take(rows),
        "start": passages["start"].to_numpy()[rows] + runs.starts - data.offsets[rows],
        "text": [
            content[start:end]
            for start, end in zip(runs.starts.tolist(), ends.tolist())
        ],
    }


def _iter_bounded_groups(
    passages: DataFrame, window: int, choices: int, group_bytes: int
) -> Iterator[DataFrame]:
    """Yield deduplicated segments, splitting skewed keys into smaller groups. Identical windows always share a key."""
    while True:
        segments = map_batches(
            passages,
            partial(_split_into_segments, window=window, choices=choices),
            f"key bigint, {_PASSAGES_SCHEMA}",
        )
        earliest = segments.groupBy("key", "text").agg(
            F.min(F.struct("doc", "start")).alias("at")
        )
        distinct = stored(
            earliest.select("key", "at.*", "text", F.length("text").alias("size"))
        )
        group_sizes = distinct.groupBy("key").agg(F.sum("size").alias("crowd"))
        if (
            choices == 1
            or (
                skewed_keys := stored(group_sizes.filter(F.col("crowd") > group_bytes))
            ).isEmpty()
        ):
            yield distinct
            return
        flagged_segments = lookup_join(distinct, skewed_keys, ["key"], how="left")
        yield flagged_segments.filter("crowd IS NULL").drop("crowd")
        passages = flagged_segments.filter("crowd IS NOT NULL")
        choices = max(choices // 4, 1)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments into blocks aligned to key boundaries. The input must be sorted by key."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = run_starts(buffer["key"].to_numpy())
        block_starts = group_starts[
            run_starts(
                RaggedArray.of_bytes(buffer["text"]).offsets[group_starts]
                // BLOCK_BYTES
            )
        ]
        yield from (
            buffer[start:end] for start, end in zip(block_starts, block_starts[1:])
        )
        buffer = buffer[block_starts[-1] :]
    if buffer is not None:
        yield buffer


def _rank_documents(docs: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each document, matching Spark's sort order for ``doc``."""
    ids, digests = docs.flatten()
    fields = [
        pc.is_valid(ids).to_numpy(zero_copy_only=False),
        ids.fill_null(0).to_numpy(),
        digests.to_numpy(),
    ]
    order = np.lexsort(fields[::-1])
    group_starts = run_starts(*(field[order] for field in fields))
    return np.searchsorted(group_starts, np.argsort(order), "right")


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for block in _rebatch_by_key(batches):
        data = RaggedArray.of_bytes(block["text"])
        suffixes = build_suffix_array(data.values, window)
        rows = data.owners[suffixes]
        is_full_window = suffixes + window <= data.offsets[rows + 1]
        suffixes = suffixes[is_full_window]
        rows = rows[is_full_window]

        group_starts = np.flatnonzero(
            compute_lcp_array(data.values, suffixes, window) < window
        )
        segment_positions = (_rank_documents(block["doc"]) << 32) + block[
            "start"
        ].to_numpy()
        positions = segment_positions[rows] + suffixes - data.offsets[rows]
        first_positions = np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )
        is_first = np.zeros(len(data.values), bool)
        is_first[suffixes[positions == first_positions]] = True
        rows, starts, counts = _mask_to_spans(is_first, data)
        yield {
            "doc": block["doc"].take(rows),
            "start": block["start"].to_numpy()[rows] + starts,
            "count": counts,
        }


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> Columns:
    data = RaggedArray.of_bytes(batch["text"])
    rows, starts, counts = _mask_to_spans(
        _windows_to_mask(batch["suspects"], data)
        & ~_windows_to_mask(batch["firsts"], data),
        data,
    )
    flat_starts = data.offsets[rows] + starts
    duplicate_mask = _ranges_to_mask(
        len(data.values), flat_starts, flat_starts + counts + window - 1
    )
    rows, starts, lengths = _mask_to_spans(duplicate_mask, data)
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    n_removed = RaggedArray.of_owned(lengths, rows, len(data)).sums()
    return {
        "n_bytes": data.lengths,
        "removed": RaggedArray.of_owned(spans, rows, len(data)).to_lists(),
        "kept": RaggedArray(
            data.values[~duplicate_mask], lengths_to_offsets(data.lengths - n_removed)
        ).to_binary(),
    }


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte spans (end-exclusive) and ``kept`` bytes.

    A byte is removed if it is part of a UTF-8 sequence of ``window`` bytes that also starts earlier in the
    input: in a document with a smaller id, or earlier in the same document, including overlaps. Matches never
    cross documents, so a text shorter than the window is unchanged. Removal may split a multi-byte character.

    Null ids sort first, and texts with the same id are ordered by hash. Duplicate rows count as one document,
    so they are not deduplicated against each other and all are returned. Null text is treated as empty,
    other columns are ignored, and empty input produces empty output. ``docs`` is scanned three times, so it
    should be materialized.
    """
    if window < 1:
        raise ValueError(f"the window must have at least one byte, not {window}")
    corpus = select_keyed_texts(docs)
    choices = max(window * 2 // 3, 1)
    candidates = _find_candidate_windows(corpus, window, choices)
    candidate_docs = corpus.join(candidates.hint("merge"), "doc")
    # Materialize the passages to release the shuffled texts before shuffling the segments, which overlap 4x.
    passages = stored(
        map_batches(
            candidate_docs,
            partial(_extract_candidate_passages, window=window),
            _PASSAGES_SCHEMA,
        )
    )
    groups = reduce(
        DataFrame.unionByName,
        _iter_bounded_groups(passages, window, choices, group_bytes),
    )
    sorted_segments = groups.repartition(
        get_shuffle_partitions(docs.sparkSession), "key"
    ).sortWithinPartitions("key")
    first_occurrences = _group_by_document(
        map_partitions(
            sorted_segments,
            partial(_find_first_occurrences, window=window),
            _WINDOWS_SCHEMA,
        ),
        "firsts",
    )
    annotated_docs = corpus.join(
        candidates.join(first_occurrences.hint("merge"), "doc", "left").hint("merge"),
        "doc",
        "left",
    )
    return derive_columns(
        annotated_docs.select("doc.doc_id", "text", "suspects", "firsts"),
        partial(_remove_duplicate_spans, window=window),
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
        keep=["doc_id"],
    )
