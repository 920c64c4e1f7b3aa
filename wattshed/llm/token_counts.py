"""Exact token counts, updated incrementally after edits without re-tokenising the whole document.

Each document has a segment tree. A leaf stores the character and token counts of a few consecutive
pre-tokens, and each internal node stores the sums of its two children. Leaves end where whitespace
begins, a boundary that no pre-token crosses (see ``words``). A boundary depends only on the character on
each side of it, so an edit affects only the leaves containing its span or an adjacent character. These
leaves are found by descending the tree and re-tokenised, and their ancestors' sums are then updated.

The tree is serialised to a binary column, so it can be stored with the text and reused by a later job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, derive_columns
from wattshed.llm.bpe import Vocabulary
from wattshed.llm.documents import sanitized_text
from wattshed.llm.edits import Edit, merge_overlapping_edits, edited
from wattshed.llm.ragged import RaggedArray
from wattshed.llm.words import WordEncoder, split_words

# Initial and maximum words per leaf. Leaves are added when an edit would exceed the maximum.
LEAF_WORDS = 16
MAX_LEAF_WORDS = 64

CHARACTERS, TOKENS = range(2)


def _aggregate_leaf_counts(word_lengths: np.ndarray, words_per_leaf: int) -> np.ndarray:
    return np.add.reduceat(
        word_lengths, np.arange(0, len(word_lengths), words_per_leaf)
    )


class CountTree:
    """Segment tree of (characters, tokens) counts. Node 1 is the root; ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> CountTree:
        """Build a tree from ``leaves``, padded with empty leaves to a power of two."""
        tree = cls(np.zeros((2 << max(len(leaves) - 1, 0).bit_length(), 2), "<i4"))
        tree._assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTree:
        """Deserialise a tree into a mutable copy."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def total(self) -> np.ndarray:
        """The character and token counts of the whole text."""
        return self.nodes[1]

    def _assign(self, first_leaf: int, leaves: np.ndarray) -> None:
        nodes = self.nodes
        start = len(nodes) // 2 + first_leaf
        end = start + len(leaves)
        nodes[start:end] = leaves
        while start > 1:
            start, end = start // 2, (end + 1) // 2
            nodes[start:end] = (
                nodes[2 * start : 2 * end : 2] + nodes[2 * start + 1 : 2 * end : 2]
            )

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end offset of the leaf containing the character nearest to ``position``."""
        char_counts = self.nodes[:, CHARACTERS]
        n_leaves = len(self.nodes) // 2
        node, start = 1, 0
        while node < n_leaves:
            node *= 2
            if char_counts[node + 1] and max(position, 0) >= start + char_counts[node]:
                node, start = node + 1, start + int(char_counts[node])
        return node - n_leaves, start, start + int(char_counts[node])

    def replace(self, first: int, last: int, word_lengths: np.ndarray) -> None:
        """Distribute ``word_lengths`` over the leaves ``first`` to ``last``. Only later leaves can be reindexed."""
        n_slots = last - first + 1
        if len(word_lengths) <= n_slots * MAX_LEAF_WORDS:
            leaves = _aggregate_leaf_counts(
                word_lengths, max(-(-len(word_lengths) // n_slots), 1)
            )
            self._assign(first, np.pad(leaves, ((0, n_slots - len(leaves)), (0, 0))))
        else:
            leaves = self.nodes[len(self.nodes) // 2 :]
            tail = leaves[last + 1 :]
            parts = [
                leaves[:first],
                _aggregate_leaf_counts(word_lengths, LEAF_WORDS),
                tail[tail[:, CHARACTERS] > 0],
            ]
            self.nodes = CountTree.over(np.concatenate(parts)).nodes


@dataclass
class _EditRegion:
    """The leaves ``first`` to ``last``, the text span they cover, and the edits that affect them."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def _find_edit_regions(tree: CountTree, edits: list[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        (first, start, _), (last, _, end) = tree.locate(edit.start - 1), tree.locate(
            edit.end
        )
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, last, start, end, []))
        regions[-1].last, regions[-1].end = last, end
        regions[-1].edits.append(edit)
    return regions


def _compute_word_lengths(texts: RaggedArray, encoder: WordEncoder) -> RaggedArray:
    """Return the (characters, tokens) counts of each word, grouped by text."""
    words, text_offsets = split_words(texts)
    char_counts = pc.utf8_length(words.to_binary().view(pa.large_string())).to_numpy()
    return RaggedArray(
        np.column_stack([char_counts, encoder.count(words)]), text_offsets
    )


def _count(batch: pa.RecordBatch, encoder: WordEncoder) -> Columns:
    word_lengths = _compute_word_lengths(RaggedArray.of_bytes(batch["text"]), encoder)
    trees = [
        CountTree.over(_aggregate_leaf_counts(word_lengths[row], LEAF_WORDS))
        for row in range(len(word_lengths))
    ]
    return {
        "n_tokens": [tree.total[TOKENS] for tree in trees],
        "tree": [tree.nodes.tobytes() for tree in trees],
    }


def _recount_tokens(batch: pa.RecordBatch, encoder: WordEncoder) -> Columns:
    columns = {name: batch[name].to_pylist() for name in ("text", "n_tokens")} | {
        "n_recounted": [0] * len(batch)
    }
    columns["tree"], edits_by_row = (
        field.to_pylist() for field in batch["tree"].flatten()
    )
    trees, dirty_regions, region_texts = {}, [], []
    for row, raw_edits in enumerate(edits_by_row):
        if raw_edits:
            text, trees[row] = columns["text"][row], CountTree.from_bytes(
                columns["tree"][row]
            )
            if trees[row].total[CHARACTERS] != len(text):
                raise ValueError("a text has changed since its tokens were counted")
            edits = merge_overlapping_edits(
                (Edit(**edit) for edit in raw_edits), len(text)
            )
            columns["text"][row] = edited(text, edits)
            for region in reversed(_find_edit_regions(trees[row], edits)):
                dirty_regions.append((row, region))
                region_texts.append(
                    edited(text, region.edits, region.start, region.end)
                )

    word_lengths = _compute_word_lengths(RaggedArray.of_bytes(region_texts), encoder)
    for region_index, (row, region) in enumerate(dirty_regions):
        trees[row].replace(region.first, region.last, word_lengths[region_index])
        columns["n_recounted"][row] += len(region_texts[region_index])
    for row, tree in trees.items():
        columns["n_tokens"][row], columns["tree"][row] = (
            int(tree.total[TOKENS]),
            tree.nodes.tobytes(),
        )
    return columns


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``tree`` columns for each text, replacing any existing columns with those names.

    Null text becomes an empty string with zero tokens, and long text is not truncated. Rows are processed
    independently with no shuffle, so null ids and duplicates are preserved. Empty input gives empty output.
    """
    sanitized_df = docs.drop("n_tokens", "tree").withColumn("text", sanitized_text())
    count_batch = partial(_count, encoder=WordEncoder(vocabulary.encode_words))
    return derive_columns(
        sanitized_df,
        count_batch,
        "n_tokens bigint, tree binary",
        keep=sanitized_df.columns,
    )


def apply_edits(
    counted_df: DataFrame, edits: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Edit the output of ``count_tokens`` or an earlier call, updating ``text``, ``n_tokens`` and ``tree``.

    ``edits`` is an array of structs with ``start``, ``end`` and ``replacement``. Positions are code point
    offsets into the current text; see ``edits.merge_overlapping_edits`` for overlapping or out-of-range
    edits. A null replacement deletes the span, and an edit with a null position is ignored.
    ``n_recounted`` is the number of characters that were re-tokenised.
    """
    valid_edits = F.transform(
        F.filter(
            edits, lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
        ),
        lambda edit: F.struct(
            edit["start"].alias("start"),
            edit["end"].alias("end"),
            F.coalesce(F.make_valid_utf8(edit["replacement"]), F.lit("")).alias(
                "replacement"
            ),
        ),
    )
    # Nest the edits in the tree column, which is overwritten anyway, to avoid a temporary column name.
    input_df = counted_df.withColumn(
        "tree", F.struct("tree", valid_edits.alias("edits"))
    ).drop("n_recounted")
    recount_batch = partial(
        _recount_tokens, encoder=WordEncoder(vocabulary.encode_words)
    )
    passthrough_columns = input_df.drop("text", "n_tokens", "tree").columns
    return derive_columns(
        input_df,
        recount_batch,
        "text string, n_tokens bigint, tree binary, n_recounted bigint",
        keep=passthrough_columns,
    )
