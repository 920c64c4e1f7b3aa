"""Tests that incrementally updated token counts match a full recount."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm import brute_force, corpus
from tests.support import assert_rows, make_df
from wattshed.llm import token_counts
from wattshed.llm.edits import Edit, merge_overlapping_edits, edited
from wattshed.workspace import materialize

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "s",
    "ll",
    " ",
    " ",
    " ",
    "\n",
    " ",
    "1",
    ".",
    "é",
    "😀",
]


def n_tokens(text: str) -> int:
    return len(brute_force.rank_encoding().encode_ordinary(text))


def test_invalid_and_overlapping_edits_are_clipped_and_merged():
    edits = [
        Edit(8, 99, "z"),
        Edit(-5, 1, "A"),
        Edit(3, 6, "x"),
        Edit(4, 7, "y"),
        Edit(2, 0, "+"),
    ]
    assert edited("abcdefghij", merge_overlapping_edits(edits, 10)) == "Ab+cxhz"


def test_counts_stay_exact_across_batches_of_random_edits(spark, vocabulary):
    rng = Random(0)

    def make_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    def make_edit(text_length: int) -> Edit:
        start = rng.randint(-1, text_length + 1)
        return Edit(
            start,
            start + rng.choice([0, 0, 1, 1, 2, 3, 400]),
            make_text(rng.choice([0, 1, 1, 2, 3, 900])),
        )

    texts = {doc_id: make_text(rng.choice([0, 5, 1500])) for doc_id in range(200)}
    counts_df = token_counts.count_tokens(
        make_df(spark, "doc_id bigint, text string", texts.items()), vocabulary
    )
    for _ in range(3):
        edits = {
            doc_id: [make_edit(len(text)) for _ in range(rng.choice([0, 1, 12]))]
            for doc_id, text in texts.items()
        }
        texts = {
            doc_id: edited(text, merge_overlapping_edits(edits[doc_id], len(text)))
            for doc_id, text in texts.items()
        }
        joined_df = counts_df.join(
            make_df(spark, f"doc_id bigint, edits {EDITS_TYPE}", edits.items()),
            "doc_id",
        )
        counts_df = materialize(
            token_counts.apply_edits(joined_df, F.col("edits"), vocabulary).drop(
                "edits"
            )
        )
        expected = [(doc_id, text, n_tokens(text)) for doc_id, text in texts.items()]
        assert_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_recounts_incrementally_and_preserves_other_columns(
    spark, vocabulary
):
    long_text = corpus.prose(0, 50_000)
    counts_df = token_counts.count_tokens(
        spark.createDataFrame(corpus.documents([(1, long_text), (None, None)])),
        vocabulary,
    )
    edits = F.expr(
        "if(doc_id = 1, array((9000, 9003, NULL), (NULL, 5, 'x'), NULL), NULL)"
    ).cast(EDITS_TYPE)
    empty_row, edited_row = (
        token_counts.apply_edits(counts_df, edits, vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        edited_row.n_tokens == n_tokens(long_text[:9000] + long_text[9003:])
        and 0 < edited_row.n_recounted < 400
    )
    assert (empty_row.text, empty_row.n_tokens, empty_row.n_recounted) == ("", 0, 0)
    assert empty_row.words == edited_row["odd.name`"] == "extra"


def test_apply_edits_rejects_stale_count_tree(spark, vocabulary):
    counts_df = token_counts.count_tokens(
        make_df(spark, "text string", [("one two",)]), vocabulary
    )
    edits = F.expr("array((0, 1, 'x'))").cast(EDITS_TYPE)
    with pytest.raises(PythonException, match="has changed"):
        token_counts.apply_edits(
            counts_df.withColumn("text", F.lit("one")), edits, vocabulary
        ).collect()
