"""Score documents by the cross-entropy difference of two language models (Moore and Lewis, 2010).

One bigram model is trained on target-domain text and one on the whole corpus. They share the same
vocabulary, order and smoothing, so a token's two losses differ only because the corpora do. The lower a
document's mean difference, the more it resembles the target corpus rather than the background corpus.

The vocabulary covers every word in both corpora, and each word is predicted from the previous word. Bigrams
use absolute discounting and back off to add-one smoothed unigram counts.

A token's log probability therefore decomposes into a constant, a context term, a unigram term and a term for
an observed bigram. Every token serves as a context once, so a word's two terms are stored as their sum. Words
and bigrams are both *events*, encoded as 64-bit integers, and an event's contribution to the log probability
is its *bonus*. The bonus table grows with the corpus, so it stays in a DataFrame. Bonuses of frequent events,
whose number is bounded, are sent to every task and the rest are joined, so the join has no hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, derive_columns, map_batches
from wattshed.llm.documents import stored, sanitized_text
from wattshed.llm.ragged import RaggedArray, run_starts
from wattshed.session import get_shuffle_partitions
from wattshed.workspace import release_materialized

MODELS = ("target", "background")

# Token id for the start or end of a text. Common words take the following ids; other words use a negative hash.
BOUNDARY_ID = 0

DISCOUNT = 0.7

# Rarer bigrams are treated as unseen, so a document gets no bigram bonus just for being in the training data.
MIN_COUNT = 2

# A word is common, and an event frequent, if its relative frequency exceeds 1/N, so fewer than N qualify.
# These thresholds only determine what is sent to every task and what goes through a shuffle join.
COMMON_ONE_IN = 2**18
FREQUENT_ONE_IN = 2**21

# Approximate maximum number of bigrams per aggregation bucket, which bounds task memory.
_PAIRS_PER_BUCKET = 2**20

# Buckets are hash-partitioned, so several small buckets per task balance the load better than one.
_BUCKETS_PER_TASK = 4

# Infrequent events are joined one shard at a time, so only one shard's shuffle files are on disk at once.
_INFREQUENT_SHARD_COLUMNS = tuple(f"infrequent_{shard}" for shard in range(4))

_PUNCTUATION = ".,;:?\"'()"


@dataclass(frozen=True)
class ModelPair:
    """The fitted target and background language models.

    ``events`` has one row per observed ``event``, with its ``count`` and a bonus for each model.
    ``common_words`` holds sorted hashes, and ``totals`` holds each model's sum of smoothed word counts.
    """

    common_words: np.ndarray
    totals: dict[str, int]
    n_events: int
    events: DataFrame


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, lowercased and stripped of surrounding punctuation, and each word's row index."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(word_lists.flatten(), _PUNCTUATION)
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), word_lists.value_parent_indices().to_numpy()[is_word]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return distinct token hashes, each token's context and outcome index into them, and token counts per text."""
    words, row_indices = _tokenize(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ) | np.uint64(2**63)
    indices = RaggedArray.of_owned(
        encoded.indices.to_numpy().astype(np.int64) + 1, row_indices, len(texts)
    )
    context_idx, outcome_idx = (
        np.insert(indices.values, bounds, 0)
        for bounds in (indices.offsets[:-1], indices.offsets[1:])
    )
    return (
        np.insert(hashes.view(np.int64), 0, BOUNDARY_ID),
        context_idx,
        outcome_idx,
        indices.lengths + 1,
    )


def _to_word_ids(hashes: np.ndarray, common_words: np.ndarray) -> np.ndarray:
    indices = pc.index_in(hashes, pa.array(common_words)).fill_null(-1).to_numpy()
    return np.where(indices < 0, hashes, BOUNDARY_ID + 1 + indices)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijection on 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ values >> np.uint64(31)


def _hash_bigrams(contexts: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    return _splitmix64(
        _splitmix64(contexts.view(np.uint64)) ^ outcomes.view(np.uint64)
    ).view(np.int64)


def token_events(
    texts: pa.Array, common_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the event ids of each token's word and of the bigram it ends, plus token counts per text."""
    hashes, context_idx, outcome_idx, n_tokens = _tokens(texts)
    ids = _to_word_ids(hashes, common_words)
    return (
        np.column_stack(
            [ids[outcome_idx], _hash_bigrams(ids[context_idx], ids[outcome_idx])]
        ),
        n_tokens,
    )


def _sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column by ``key``, treating missing columns as zero."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).fillna(0)
    return combined.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != key)
    )


def _count_words(batch: pa.RecordBatch, model: str) -> Columns:
    hashes, _, outcome_idx, _ = _tokens(batch["text"])
    return {"word": hashes, model: np.bincount(outcome_idx)}


def _count_bigrams(
    batch: pa.RecordBatch, model: str, common_words: np.ndarray, n_buckets: int
) -> Columns:
    """Return one row per bucket, with a compressed matrix of its bigram contexts, outcomes and counts."""
    hashes, context_idx, outcome_idx, _ = _tokens(batch["text"])
    ids = _to_word_ids(hashes, common_words)
    packed_idx, counts = np.unique(context_idx << 32 | outcome_idx, return_counts=True)
    bigrams = np.stack([ids[packed_idx >> 32], ids[packed_idx & 0xFFFFFFFF], counts])
    buckets = (_hash_bigrams(*bigrams[:2]) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    codec = pa.Codec("zstd")
    parts = np.split(bigrams.take(order, axis=1), starts[1:], axis=1)
    return {
        "bucket": buckets[order[starts]].astype(np.int64),
        "model": [model] * len(parts),
        "n_bytes": [part.nbytes for part in parts],
        "pairs": [codec.compress(part.tobytes(), asbytes=True) for part in parts],
    }


def _merge_bigram_counts(bucket: pa.Table) -> pa.Table:
    decompressed = map(
        pa.Codec("zstd").decompress,
        bucket["pairs"].to_pylist(),
        bucket["n_bytes"].to_pylist(),
    )
    parts = [np.frombuffer(part, np.int64).reshape(3, -1) for part in decompressed]
    (contexts, outcomes, counts), lengths = np.hstack(parts), [
        part.shape[1] for part in parts
    ]
    order = np.argsort(_hash_bigrams(contexts, outcomes))
    starts = run_starts(contexts[order], outcomes[order])
    columns = {"context": contexts[order[starts]], "outcome": outcomes[order[starts]]}
    for model in MODELS:
        model_counts = counts * np.repeat(
            pc.equal(bucket["model"], model).to_numpy(), lengths
        )
        columns[model] = np.add.reduceat(model_counts[order], starts)
    return pa.table(columns).filter(
        np.maximum(*(columns[model] for model in MODELS)) >= MIN_COUNT
    )


def _build_bigram_counts(
    corpora: dict[str, DataFrame], common_words: np.ndarray, n_tokens: int
) -> DataFrame:
    """Return ``context``, ``outcome`` and both counts for each bigram that reaches ``MIN_COUNT`` in either corpus."""
    n_partitions = get_shuffle_partitions(corpora["target"].sparkSession)
    n_buckets = max(
        math.ceil(n_tokens / _PAIRS_PER_BUCKET), n_partitions * _BUCKETS_PER_TASK
    )
    count_batch = partial(
        _count_bigrams, common_words=common_words, n_buckets=n_buckets
    )
    target_counts, background_counts = (
        map_batches(
            corpus,
            partial(count_batch, model=model),
            "bucket bigint, model string, n_bytes bigint, pairs binary",
        )
        for model, corpus in corpora.items()
    )
    buckets = target_counts.union(background_counts).groupBy("bucket")
    return buckets.applyInArrow(
        _merge_bigram_counts,
        "context bigint, outcome bigint, target bigint, background bigint",
    )


def _discounted_count(model: str) -> Column:
    return F.when(F.col(model) >= MIN_COUNT, F.col(model) - DISCOUNT).otherwise(0.0)


def _word_terms(
    word_counts: DataFrame, bigrams: DataFrame, common_words: np.ndarray
) -> DataFrame:
    """Return each word's id and, per model, its count and backoff mass (count minus discounted bigram counts)."""

    def assign_word_ids(batch: pa.RecordBatch) -> Columns:
        return {"word": _to_word_ids(batch["word"].to_numpy(), common_words)}

    words = derive_columns(
        word_counts, assign_word_ids, "word bigint", keep=list(MODELS), sized_by=None
    )
    deductions = bigrams.select(
        F.col("context").alias("word"),
        *((-_discounted_count(m)).alias(f"{m}_spare") for m in MODELS),
    )
    return _sum_by_key(
        "word",
        words.withColumns({f"{m}_spare": F.col(m).cast("double") for m in MODELS}),
        deductions,
    )


def _join_word_terms(
    bigrams: DataFrame, words: DataFrame, join_key: str, *terms: Column | str
) -> DataFrame:
    """Join word terms on ``join_key``. Common words are broadcast, so the sort-merge join has no hot keys."""
    lookup = words.select(F.col("word").alias(join_key), *terms)
    is_common = F.col(join_key) >= BOUNDARY_ID
    broadcast_joined = bigrams.filter(is_common).join(
        F.broadcast(lookup.filter(is_common)), join_key
    )
    return broadcast_joined.unionByName(
        bigrams.filter(~is_common).join(
            lookup.filter(~is_common).hint("merge"), join_key
        )
    )


def _encode_bigram_events(batch: pa.RecordBatch) -> Columns:
    return {
        "event": _hash_bigrams(batch["context"].to_numpy(), batch["outcome"].to_numpy())
    }


def _compute_event_bonuses(
    words: DataFrame, bigrams: DataFrame, totals: dict[str, int]
) -> DataFrame:
    def word_bonus(model: str) -> Column:
        backoff = F.when(
            F.col(model) > 0, F.col(f"{model}_spare") / F.col(model)
        ).otherwise(1.0)
        return F.log((F.col(model) + 1) * backoff).alias(model)

    def bigram_bonus(model: str) -> Column:
        return F.log1p(
            F.coalesce(
                F.try_divide(_discounted_count(model), backoff_counts[model]),
                F.lit(0.0),
            )
        ).alias(model)

    backoff_counts = {
        model: F.col(f"{model}_spare") * F.col(f"{model}_unigram") for model in MODELS
    }
    unigram_probs = (
        ((F.col(model) + 1) / totals[model]).alias(f"{model}_unigram")
        for model in MODELS
    )
    count = (F.col("target") + F.col("background")).alias("count")
    bigrams = _join_word_terms(
        bigrams, words, "context", *(f"{model}_spare" for model in MODELS)
    )
    bigrams = _join_word_terms(bigrams, words, "outcome", *unigram_probs).select(
        "context", "outcome", count, *map(bigram_bonus, MODELS)
    )
    bigram_events = derive_columns(
        bigrams,
        _encode_bigram_events,
        "event bigint",
        keep=["count", *MODELS],
        sized_by=None,
    )
    return words.select(
        F.col("word").alias("event"), count, *map(word_bonus, MODELS)
    ).unionByName(bigram_events)


def fit_model_pair(
    target: DataFrame, background: DataFrame, common_one_in: int = COMMON_ONE_IN
) -> ModelPair:
    """Fit each model on every word and bigram in its corpus, including duplicate rows.

    A word is common if its relative frequency across both corpora exceeds ``1 / common_one_in``. This only
    affects how the work is distributed, not the scores. An empty corpus produces a uniform model.
    """
    corpora = dict(
        zip(
            MODELS,
            (target.select(sanitized_text()), background.select(sanitized_text())),
        )
    )
    partial_counts = (
        map_batches(
            corpora[m], partial(_count_words, model=m), f"word bigint, {m} bigint"
        )
        for m in MODELS
    )
    word_counts = stored(_sum_by_key("word", *partial_counts))
    is_word = F.col("word") != BOUNDARY_ID
    n_words, *n_tokens = (
        word_counts.agg(F.count_if(is_word), *map(F.sum, MODELS)).fillna(0).first()
    )
    # The two extra outcomes are the boundary token and an out-of-vocabulary word.
    totals = {
        model: token_count + n_words + 2 for model, token_count in zip(MODELS, n_tokens)
    }
    is_common = is_word & (
        F.col("target") + F.col("background") > sum(n_tokens) / common_one_in
    )
    common_words = np.sort(
        word_counts.filter(is_common).select("word").toArrow()["word"].to_numpy()
    )

    bigrams = stored(_build_bigram_counts(corpora, common_words, sum(n_tokens)))
    words = stored(_word_terms(word_counts, bigrams, common_words))
    events = stored(_compute_event_bonuses(words, bigrams, totals))
    release_materialized(word_counts, bigrams, words)
    return ModelPair(common_words, totals, 2 * sum(n_tokens), events)


def _compute_partial_losses(
    batch: pa.RecordBatch,
    common_words: np.ndarray,
    totals: dict[str, int],
    frequent: pa.Table,
) -> Columns:
    event_ids, n_tokens = token_events(batch["text"], common_words)
    events = event_ids.ravel()
    row_indices = np.repeat(np.arange(len(batch)), 2 * n_tokens)
    frequent_idx = pc.index_in(events, frequent["event"])
    columns = {"n_tokens": n_tokens}
    for model in MODELS:
        bonuses = frequent[model].take(frequent_idx).fill_null(0).to_numpy()
        columns[f"{model}_loss"] = n_tokens * math.log(totals[model]) - np.bincount(
            row_indices, bonuses
        )
    unmatched_idx = np.flatnonzero(
        frequent_idx.is_null().to_numpy(zero_copy_only=False)
    )
    shards = events[unmatched_idx] % len(_INFREQUENT_SHARD_COLUMNS)
    for shard, name in enumerate(_INFREQUENT_SHARD_COLUMNS):
        event_idx = unmatched_idx[shards == shard]
        columns[name] = RaggedArray.of_owned(
            events[event_idx], row_indices[event_idx], len(batch)
        ).to_lists()
    return columns


def _sum_infrequent_bonuses(
    partial_losses: DataFrame, infrequent: DataFrame, shard: int
) -> DataFrame:
    row_events = partial_losses.select(
        "row", F.explode(_INFREQUENT_SHARD_COLUMNS[shard]).alias("event")
    )
    shard_bonuses = infrequent.filter(
        F.pmod("event", F.lit(len(_INFREQUENT_SHARD_COLUMNS))) == shard
    )
    return _sum_by_key(
        "row",
        row_events.join(shard_bonuses.hint("merge"), "event").select("row", *MODELS),
    )


def cross_entropy_difference(
    docs: DataFrame, models: ModelPair, frequent_one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Score each document by its target cross-entropy minus its background cross-entropy.

    Returns ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``score``. Entropies are
    in nats per token, and a lower score is closer to the target. The end of a text counts as a token, so null
    or empty text has one token. Long texts are not truncated. Every row is returned, including duplicates and
    rows with a null id, and other columns are ignored. ``frequent_one_in`` only affects how the work is
    distributed, not the scores.
    """
    is_frequent = F.col("count") > models.n_events / frequent_one_in
    frequent = (
        models.events.filter(is_frequent).drop("count").toArrow().combine_chunks()
    )
    partial_losses = derive_columns(
        docs.select("doc_id", sanitized_text()),
        partial(
            _compute_partial_losses,
            common_words=models.common_words,
            totals=models.totals,
            frequent=frequent,
        ),
        "n_tokens bigint, target_loss double, background_loss double"
        + "".join(f", {name} array<bigint>" for name in _INFREQUENT_SHARD_COLUMNS),
        keep=["doc_id"],
    )
    partial_losses = stored(
        partial_losses.withColumn("row", F.monotonically_increasing_id())
    )
    infrequent = models.events.filter(~is_frequent)
    bonuses = _sum_by_key(
        "row",
        *(
            stored(_sum_infrequent_bonuses(partial_losses, infrequent, shard))
            for shard in range(len(_INFREQUENT_SHARD_COLUMNS))
        ),
    )
    target, background = (
        (F.col(f"{name}_loss") - F.coalesce(name, F.lit(0))) / F.col("n_tokens")
        for name in MODELS
    )
    return partial_losses.join(bonuses.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        target.alias("target_entropy"),
        background.alias("background_entropy"),
        (target - background).alias("score"),
    )
