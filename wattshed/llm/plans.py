"""Pipelines that apply each corpus operator to a directory of tables and return a compact per-document report.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text), each as ``<name>.parquet``. Large outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm import (
    bpe,
    decontamination,
    lm_scoring,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    token_records,
)
from wattshed.llm.words import get_tokenizer_path
from wattshed.operators.joins import lookup_join
from wattshed.session import configure
from wattshed.workspace import Workspace

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Documents are split into this many folds, one of which is held out from quality classifier training.
FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(items: Column) -> Column:
    """Return the SHA-256 of an array's elements, cast to strings and joined with commas."""
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components = simhash.find_near_duplicates(
        read_corpus_table(configure(spark), data_dir), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules' weighted vote."""
    return quality_rules.evaluate_quality(
        read_corpus_table(configure(spark), data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(RANK_FILE))
    encoded = bpe.encode(read_corpus_table(configure(spark), data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between a model of good, non-toxic text and a full-corpus model."""
    docs = read_corpus_table(configure(spark), data_dir).select("doc_id", "text")
    target_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    target = lookup_join(docs, target_labels.select("doc_id").distinct(), ["doc_id"])
    return lm_scoring.cross_entropy_difference(
        docs, lm_scoring.fit_model_pair(target, docs)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte windows seen earlier in the corpus, and report bytes removed and a digest of the remainder."""
    docs = read_corpus_table(configure(spark), data_dir)
    return substring_dedup.remove_repeated_substrings(docs, window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document. A fifth of the ids are held out for evaluation."""
    docs = read_corpus_table(configure(spark), data_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True)
    )
    model = quality_classifier.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and report each offset, length and checksum."""
    docs = read_corpus_table(configure(spark), data_dir)
    path = Workspace(spark).path("tokens")
    tokenizer = token_records.ByteLevelTokenizer.load(
        get_tokenizer_path(TOKENIZER_FILE)
    )
    token_records.write_records(docs, path, tokenizer, end_id=0)
    return token_records.read_records(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, and all spans including model detections.

    A span covers the full match, so an assignment's span includes its keyword. Spans are sorted by start, then kind.
    """
    docs = read_corpus_table(configure(spark), data_dir)
    findings = secret_scan.find_secrets(
        docs, secret_scan.fit_detector(secret_scan.bootstrap_findings(docs))
    )

    def to_full_match(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), secret["kind"])
        return F.struct(
            secret["match_start"].alias("start"),
            rank,
            secret["kind"].alias("kind"),
            secret["end"].alias("end"),
        )

    def format_spans(*kinds: str) -> Column:
        matches = F.filter("matches", lambda match: match["kind"].isin(*kinds))
        return F.transform(
            matches,
            lambda match: F.concat_ws(":", match["kind"], match["start"], match["end"]),
        )

    pattern_kinds = [kind for kind, _, _ in secret_scan.PATTERNS]
    return findings.withColumn(
        "matches", F.sort_array(F.transform("secrets", to_full_match))
    ).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _digest(format_spans(*pattern_kinds)).alias("base_sha256"),
        F.array_join(format_spans(*secret_scan.KINDS), ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_corpus_table(configure(spark), data_dir, name)
        for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts before and after secret redaction, and how much was re-encoded."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(RANK_FILE))
    docs = read_corpus_table(configure(spark), data_dir)
    scanned = secret_scan.find_secrets(
        docs, secret_scan.fit_detector(secret_scan.bootstrap_findings(docs))
    )
    with_counts = token_counts.count_tokens(scanned, vocabulary).withColumn(
        "before", F.col("n_tokens")
    )
    return token_counts.apply_edits(
        with_counts, secret_scan.redaction_edits(F.col("secrets")), vocabulary
    ).select(
        "doc_id",
        F.col("before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_redacted"),
        "n_recounted",
    )
