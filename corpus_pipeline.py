"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All but the last preserve the columns of ``docs``. The first stage
drops null and empty texts and the second drops duplicate rows; see each operator's docstring for how it
handles them when its stage runs standalone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import configure
from wattshed.llm import bpe, decontamination, quality_rules, secret_scan, simhash
from wattshed.llm.documents import stored
from wattshed.llm.plans import RANK_FILE, read_corpus_table
from wattshed.llm.words import get_tokenizer_path
from wattshed.workspace import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by the quality rules."""
    configure(spark)
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of SimHashes within Hamming distance 2."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(configure(spark), sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    configure(spark)
    return secret_scan.redact_secrets(
        docs, secret_scan.fit_detector(secret_scan.bootstrap_findings(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded text's SHA-256."""
    configure(spark)
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(RANK_FILE))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet on shared storage.

    A stage's output is released once the next one is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
