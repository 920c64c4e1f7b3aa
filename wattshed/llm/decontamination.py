"""Detect and remove benchmark contamination in a training corpus using only built-in Spark functions.

Hashes of the benchmark's word windows (n-grams) are broadcast and semi-joined with every document window,
so the corpus is filtered without a shuffle. Only hash matches are then verified word for word. If the
hash set is too large to broadcast, it is split into shards and the corpus is scanned once per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching
ignores differences in ASCII case, spacing and punctuation.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.documents import (
    document_key,
    unwrap_with_text,
    stored,
    sanitized_text,
    exclude_documents,
    wrap_rows,
)
from wattshed.operators.joins import lookup_join

WINDOW_WORDS = 10

# Maximum number of hashes broadcast per scan (32 MB).
BROADCAST_HASHES = 4 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Split texts into overlapping blocks of words so the query plan never copies a long text once per window.
_BLOCK_WORDS = 256


def _normalised_words() -> Column:
    lowercased = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct word ``window`` and the ``item_ids`` containing it. Shorter items form one window."""
    items_df = benchmark.select("item_id", _normalised_words())
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    return (
        items_df.select("item_id", windows.alias("window"))
        .filter(F.size("window") > 0)
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each ``doc`` into one ``window`` per width and zero-based word offset ``start``."""
    words_df = docs.select(document_key(), _normalised_words())
    block_offsets = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(_BLOCK_WORDS)
    )
    blocks = F.transform(
        block_offsets,
        lambda offset: F.slice("words", offset + 1, _BLOCK_WORDS + max(widths) - 1),
    )
    window_offsets = F.sequence(
        F.lit(0), F.least(F.size("block"), F.lit(_BLOCK_WORDS)) - 1
    )
    return (
        words_df.select("doc", F.posexplode(blocks).alias("number", "block"))
        .filter(F.size("block") > 0)
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("place", F.explode(window_offsets))
        .select(
            "doc",
            (F.col("number") * _BLOCK_WORDS + F.col("place")).alias("start"),
            F.slice("block", F.col("place") + 1, F.col("width")).alias("window"),
        )
    )


def _match_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each contaminated ``doc`` with its sorted matched word positions (``hit_words``) and ``item_ids``."""
    benchmark_windows_df = stored(_benchmark_windows(benchmark, window_words))
    n_windows, widths = benchmark_windows_df.agg(
        F.count("*"), F.collect_set(F.size("window"))
    ).first()
    doc_windows_df = _document_windows(docs, sorted(widths) or [window_words])
    hashes_df = benchmark_windows_df.select(F.xxhash64("window").alias("hash"))
    n_shards = max(math.ceil(n_windows / BROADCAST_HASHES), 1)
    shard_dfs = (
        F.broadcast(hashes_df.filter(F.pmod("hash", F.lit(n_shards)) == shard))
        for shard in range(n_shards)
    )
    candidate_dfs = [
        stored(
            doc_windows_df.join(df, F.xxhash64("window") == F.col("hash"), "left_semi")
        )
        for df in shard_dfs
    ]
    verified_df = lookup_join(
        reduce(DataFrame.unionByName, candidate_dfs), benchmark_windows_df, ["window"]
    )

    def collect_sorted_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    return verified_df.groupBy("doc").agg(
        collect_sorted_union(positions).alias("hit_words"),
        collect_sorted_union("item_ids").alias("item_ids"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` per row. Both arrays are sorted, and empty if clean.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word matches if it lies within an occurrence
    of ``window_words`` consecutive words of an item, or of an entire shorter item. Items with no words never
    match, items with a null id match but are not listed, and rows that share an id count as one item.
    Null text has no words, and long texts are checked in full. All rows are returned, including duplicates
    and rows with a null id. Other columns are ignored, empty input yields empty output, and an empty
    benchmark matches nothing.
    """
    matches_df = _match_benchmark_windows(docs, benchmark, window_words)
    word_counts_df = docs.select(
        document_key(),
        F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words"),
    )
    return word_counts_df.join(matches_df.hint("merge"), "doc", "left").select(
        "doc.doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    return exclude_documents(
        docs, _match_benchmark_windows(docs, benchmark, window_words)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with matched words and their trailing separators removed. Clean rows are unchanged."""
    matches_df = stored(
        _match_benchmark_windows(docs, benchmark, window_words).select(
            "doc", "hit_words"
        )
    )
    text = F.when(F.col("hit_words").isNotNull(), F.make_valid_utf8("row.text"))
    joined_df = lookup_join(wrap_rows(docs), matches_df, ["doc"], how="left")
    joined_df = joined_df.withColumn(
        "pieces",
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("pieces") - 1), "hit_words"
    )
    clean_text = F.array_join(
        F.transform(clean_positions, lambda position: F.get("pieces", position)), ""
    )
    return unwrap_with_text(
        joined_df, F.concat(F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), clean_text)
    )
