"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule checks one text ratio and votes good, votes bad or abstains. No labels are needed:
expectation-maximisation uses the agreement between rules to estimate each rule's accuracy on good and on
bad documents (Dawid and Skene, 1979), and a document is classified by its posterior probability of being good.
A single unreliable rule therefore can't reject a document, as it could if every rule had to pass.

The estimate covers every document but needs only the count of each vote pattern, and there are
at most ``3 ** len(rules)`` patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.documents import stored, select_keyed_texts, exclude_documents

GOOD, BAD, ABSTAIN = 1, -1, 0

# Prior accuracy and its pseudo-count, used to initialise and smooth every estimate.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 5.0

_MAX_STEPS = 1000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the columns of ``compute_quality_metrics``. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote as a column, abstaining on text with no words."""
        vote_expr = (
            F.when(F.col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
        )
        return vote_expr.otherwise(ABSTAIN)


RULES = (
    Rule(
        "symbols", good="n_symbols <= 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    Rule(
        "plain_characters",
        good="n_alphanumerics >= 0.9 * word_chars",
        bad="n_alphanumerics < 0.75 * word_chars",
    ),
    Rule(
        "real_words",
        good="n_symbol_words <= 0.05 * n_words",
        bad="n_symbol_words > 0.2 * n_words",
    ),
    Rule(
        "word_length",
        good="word_chars / n_words BETWEEN 4 AND 7",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    Rule(
        "capitals",
        good="n_capitals <= 0.2 * word_chars",
        bad="n_capitals > 0.4 * word_chars",
    ),
    Rule(
        "repeated_lines",
        good="n_dup_lines <= 0.1 * n_lines",
        bad="n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        good="n_repeat_words <= 0.2 * n_words",
        bad="n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "sentence_ends",
        good="n_closed_lines >= 0.8 * n_lines",
        bad="n_closed_lines < 0.4 * n_lines",
    ),
)


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams (``a``, ``b``, ``c``) with their position ``at``, sorted so duplicates are adjacent."""
    count = F.size(words) - 2
    shifted = [
        F.slice(words, start, count).alias(name) for start, name in enumerate("abc", 1)
    ]
    return F.when(
        count > 1,
        F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("at"))),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        matches_previous, matches_next = (
            (other["c"] == trigram["c"])
            & (other["b"] == trigram["b"])
            & (other["a"] == trigram["a"])
            for other in (F.get(trigrams, index - 1), F.get(trigrams, index + 1))
        )
        return matches_previous | matches_next

    covered_positions = F.transform(
        F.filter(trigrams, is_repeated)["at"],
        lambda pos: F.array(pos, pos + 1, pos + 2),
    )
    return F.coalesce(
        F.array_size(F.array_distinct(F.flatten(covered_positions))), F.lit(0)
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the quality rules, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by any trigram that occurs more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = select_keyed_texts(docs).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(r"\S+"), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    tokenized = tokenized.withColumns(
        {"windows": _sorted_trigrams(words), "joined": F.array_join(words, "")}
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length("joined"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(
            F.filter(lines, lambda line: line.rlike("[.!?…。\"”')]\\s*+$"))
        ),
        "n_alphanumerics": F.length(
            F.regexp_replace("joined", r"[^\p{L}\p{M}\p{N}]+", "")
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_symbol_words": F.regexp_count(
            text, F.lit(r"\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)")
        ),
    }
    return tokenized.select(
        "doc", *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds weights of each rule's good and bad votes. Rules worse than chance get zero weight."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return np.maximum(good_weights, 0), np.minimum(bad_weights, 0)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds)
        for i, (good_weight, bad_weight) in enumerate(
            np.transpose(self.weights).tolist()
        ):
            log_odds += (
                F.when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model from distinct vote patterns and their document counts."""

    def smoothed_rate(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (successes + PRIOR_ACCURACY * PRIOR_VOTES) / (total + PRIOR_VOTES)

    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    has_vote = patterns != ABSTAIN
    # Each kind of low-quality text triggers only a few rules, so a majority vote would label it good.
    # Instead, every bad vote after the first lowers the initial probability.
    p_good = (1 - PRIOR_ACCURACY) ** np.maximum(voted_bad.sum(axis=1) - 1, 0)
    for _ in range(_MAX_STEPS):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            smoothed_rate(good_counts.sum(), counts.sum()),
            smoothed_rate(good_counts @ voted_good, good_counts @ has_vote),
            smoothed_rate(bad_counts @ voted_bad, bad_counts @ has_vote),
        )
        good_weights, bad_weights = model.weights
        prev_p_good = p_good
        p_good = 1 / (
            1
            + np.exp(
                -model.prior_log_odds
                - voted_good @ good_weights
                - voted_bad @ bad_weights
            )
        )
        if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
            break
    return model


def _compute_verdicts(
    docs: DataFrame, rules: Sequence[Rule], min_words: int, min_probability: float
) -> DataFrame:
    with_votes = stored(compute_quality_metrics(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    model = fit_label_model(patterns, np.array([count for _, count in pattern_counts]))
    base_failed = (F.col("n_words") < min_words) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    scored = with_votes.withColumns(
        {"base_failed": base_failed, "probability": model.posterior(F.col("votes"))}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, counts from ``compute_quality_metrics``, rule ``votes`` and filter result.

    ``base_failed`` flags text with fewer than ``min_words`` words (null or empty text has none) or with more
    than half of its words in repeated phrases. Any other text is ``kept`` if its ``probability`` of being good
    is at least ``min_probability``, with no maximum length. Every row is counted and returned, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    return (
        _compute_verdicts(docs, rules, min_words, min_probability)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return exclude_documents(
        docs,
        _compute_verdicts(docs, rules, min_words, min_probability).filter(
            ~F.col("kept")
        ),
    )
