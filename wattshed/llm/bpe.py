"""Byte-level BPE tokenizer that loads a rank file and vectorizes merges over thousands of pieces in NumPy.

The pieces in a batch are bucketed by length and padded into matrices. At each step, every row merges its
leftmost lowest-rank pair, the matrix shrinks by one column, and only the two pairs adjacent to each merge
are looked up again in an open-addressing hash table. Rows are removed once they have no merges left.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import derive_columns
from wattshed.llm.documents import sanitized_text
from wattshed.llm.ragged import RaggedArray, lengths_to_offsets
from wattshed.llm.words import WordEncoder

# Pre-tokenization pattern for the rank files: contractions, letters, numbers, other symbols, whitespace.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in the width, so the rare piece too long for any bucket falls back to a heap.
BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)

NO_MERGE = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeRankTable:
    """Linear-probing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(2**self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(2**self._bits, NO_MERGE, np.int32)
        keys = pending = np.fromiter(merges, np.int64)
        while len(pending):
            slots = self._slots(pending)
            self._keys[slots] = pending
            pending = pending[self._keys[slots] != pending]
        self._ranks[self._slots(keys)] = list(merges.values())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if the key is absent."""
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
        return slots

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if it cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._slots(keys.ravel())].reshape(keys.shape)


class Vocabulary:
    """BPE vocabulary in which a token's rank is also its id. Must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._padding = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self._padding + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeRankTable(ranks)

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one base64 token and its rank per line. Executors don't need the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def _merge_in_matrix(self, pieces: RaggedArray, width: int) -> RaggedArray:
        """Apply merges to pieces of at most ``width`` bytes. The last column is always padding and never merges."""
        ids = np.full((len(pieces), width + 1), self._padding, np.int32)
        result = ids.copy()
        ids[np.arange(width + 1) < pieces.lengths[:, None]] = self._byte_ids[
            pieces.values
        ]
        ranks = self._pairs.rank(ids, np.roll(ids, -1, axis=1))
        active_rows = np.arange(len(pieces))
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            done = merged_ids == NO_MERGE
            result[active_rows[done], : width + 1] = ids[done]

            keep_mask = ~done[:, None] & (np.arange(width + 1) != merge_pos[:, None])
            ids = ids[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            active_rows = active_rows[~done]
            merge_pos = merge_pos[~done]
            merged_ids = merged_ids[~done]
            width = width - 1
            row = np.arange(len(active_rows))
            ids[row, merge_pos] = merged_ids
            ranks[row, merge_pos] = self._pairs.rank(
                merged_ids, ids[row, merge_pos + 1]
            )
            ranks[row, merge_pos - 1] = self._pairs.rank(
                ids[row, merge_pos - 1], merged_ids
            )
        is_token = result != self._padding
        return RaggedArray(result[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def _merge_in_heap(self, piece: bytes) -> RaggedArray:
        """Apply merges in the same order as ``_merge_in_matrix``, in O(n log n). ``ends`` is 0 where no token starts."""
        ends = array("i", range(1, len(piece) + 1))
        prev_starts = array("i", range(-1, len(piece)))

        def get_merge_key(start: int) -> int | None:
            """Pack the rank and position of the pair at ``start`` into a heap key, or return None if it can't merge."""
            if start < 0 or not 0 < ends[start] < len(piece):
                return None
            rank = self._ranks.get(piece[start : ends[ends[start]]])
            return None if rank is None else rank << 32 | start

        heap = sorted(
            key for key in map(get_merge_key, range(len(piece))) if key is not None
        )
        while heap:
            key = heapq.heappop(heap)
            if key == get_merge_key(start := key & 0xFFFFFFFF):
                middle, end = ends[start], ends[ends[start]]
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                for adjacent_key in {
                    get_merge_key(prev_starts[start]),
                    get_merge_key(start),
                } - {None}:
                    heapq.heappush(heap, adjacent_key)
        ids = [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]
        return RaggedArray(np.array(ids, np.int32), np.array([0, len(ids)]))

    def encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        """Return the token ids of each piece. A piece in the vocabulary maps directly to its id, bypassing merges."""
        exact_ids = (
            pc.index_in(pieces.to_binary(), self._tokens).fill_null(-1).to_numpy()
        )
        buckets = np.where(
            exact_ids < 0, np.searchsorted(BUCKET_WIDTHS, pieces.lengths), -1
        )
        matched_ids = exact_ids[exact_ids >= 0]
        parts = [RaggedArray(matched_ids, np.arange(len(matched_ids) + 1))]
        for bucket, width in enumerate(BUCKET_WIDTHS):
            parts.append(
                self._merge_in_matrix(
                    pieces.take(np.flatnonzero(buckets == bucket)), width
                )
            )
        parts += [
            self._merge_in_heap(pieces[row].tobytes())
            for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS))
        ]
        return RaggedArray.stack(parts).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def encode_words(self, words: list[str]) -> RaggedArray:
        """Return the token ids of each string, encoding each ``PRETOKENIZE_PATTERN`` match independently."""
        pieces = [PRETOKENIZE_PATTERN.findall(word, concurrent=False) for word in words]
        offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        return self.encode_pieces(
            RaggedArray.of_bytes(list(chain.from_iterable(pieces)))
        ).joined(offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists are treated as empty; null or unknown ids become U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < self._padding), flat_ids, self._padding
            )
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return (
            RaggedArray.of_bytes(tokens.fill_null("�".encode()))
            .joined(offsets)
            .to_binary()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's text and return ``doc_id`` and token ``ids``, without a shuffle.

    Null or empty text yields no ids. Special tokens are not recognised and are encoded as ordinary text.
    Rank ties go to the leftmost pair, regardless of piece length. All rows are returned, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields empty output.
    """
    encoder = WordEncoder(vocabulary.encode_words)
    return derive_columns(
        docs.select("doc_id", sanitized_text()),
        lambda batch: {
            "ids": encoder.encode(RaggedArray.of_bytes(batch["text"])).to_lists()
        },
        "ids array<int>",
        keep=["doc_id"],
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` bytes, which may not be valid UTF-8."""
    return derive_columns(
        encoded_df.select(
            "doc_id", "ids", (4 * F.array_size("ids").cast("bigint")).alias("size")
        ),
        lambda batch: {"decoded": vocabulary.decode(batch["ids"])},
        "decoded binary",
        keep=["doc_id", "ids"],
        sized_by="size",
    )
