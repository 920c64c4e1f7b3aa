"""Tests for span-level and document-level benchmark decontamination."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import assert_rows, make_df, physical_plan, collect_rows
from wattshed.llm import decontamination
from wattshed.operators import joins

CLEAN_DOCS = [(1, None), (None, ""), *[(2, "one two four three; ÉCOLE")] * 2]
CONTAMINATED_DOCS = [
    *[(2, "- Start: One, TWO\nthree four... end!")] * 2,
    (None, "école"),
    (3, "x " * 255 + "two three four"),
]
DECONTAMINATED_DOCS = [*[(2, "- Start: end!")] * 2, (None, ""), (3, "x " * 255)]


@pytest.fixture
def inputs(spark):
    benchmark = make_df(
        spark,
        "item_id string, text string",
        [("a", "one two three four"), ("b", "école"), ("c", None)],
    )
    return (
        spark.createDataFrame(corpus.documents(CLEAN_DOCS + CONTAMINATED_DOCS)),
        benchmark,
    )


def test_drops_contaminated_documents_when_benchmark_exceeds_broadcast_limit(
    inputs, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    clean_df = decontamination.drop_contaminated(*inputs, window_words=3)
    assert clean_df.columns == corpus.DOCUMENTS_SCHEMA.names
    assert_rows(clean_df, collect_rows(corpus.documents(CLEAN_DOCS)))


def test_avoids_shuffling_texts_when_few_documents_are_contaminated(inputs):
    clean_df = decontamination.drop_contaminated(*inputs, window_words=3)
    assert "hashpartitioning" not in physical_plan(clean_df)
    assert_rows(clean_df, collect_rows(corpus.documents(CLEAN_DOCS)))


def test_skewed_duplicate_rows_are_salted_across_partitions(
    spark, inputs, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    set_conf("spark.sql.shuffle.partitions", "12")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = spark.range(3000, numPartitions=16)
    docs = ids_df.selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id = 1, 'one two three', 'clean') AS text",
    )
    clean_df = decontamination.drop_contaminated(docs, inputs[1], window_words=3)
    partition_sizes = [
        count for _, count in clean_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2999 and max(partition_sizes) < 3000 / 5


def test_removes_only_contaminated_spans(inputs):
    clean_df = decontamination.remove_contaminated_spans(*inputs, window_words=3)
    assert clean_df.columns == corpus.DOCUMENTS_SCHEMA.names
    expected = [
        (doc_id, text, len(text or ""))
        for doc_id, text in CLEAN_DOCS + DECONTAMINATED_DOCS
    ]
    assert_rows(clean_df.selectExpr("doc_id", "text", "nvl(n_chars, 0)"), expected)


def test_scan_tokenizes_once_without_shuffles_or_python_udfs(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    plan = physical_plan(decontamination._document_windows(docs, [10]))
    assert plan.count("regexp_extract_all(") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )
