"""Detect and redact credentials in text.

Three regex patterns match secrets with high-confidence formats. Any other token that contains digits or
mixed case is a candidate, as is any value after an assignment or credential keyword, or in a URL's userinfo,
regardless of length or characters. A character-level CNN scores each candidate in context. The model only
adds findings and never overrides a pattern match. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, derive_columns, map_batches
from wattshed.llm.char_cnn import CONTEXT, Candidate, SecretDetector
from wattshed.llm.documents import unwrap_with_text, sanitized_text
from wattshed.llm.edits import Edit, merge_overlapping_edits, edited
from wattshed.llm.secret_examples import generate_synthetic_findings

# (kind, regex, minimum secret length). The last capture group of each regex is the secret.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
KINDS = (*(kind for kind, _, _ in PATTERNS), "model")

PLACEHOLDER = "[SECRET]"

SECRETS_FIELD = "secrets array<struct<kind: string, start: int, end: int, probability: double, match_start: int>>"
FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

_TOKEN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.~!#$%^*-]{6,}[A-Za-z0-9+/_-]={0,2}")
_DIGIT_OR_MIXED_CASE = re.compile(r"[0-9]|[a-z][A-Z]")

_ASSIGNMENT = r"(?:=>|:=|[:=])[ \t]*"
_KEYWORD = (
    r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?|bearer|basic)"
)

# A quoted value ends at its closing quote. An unquoted one ends at whitespace or the next field, minus trailing punctuation.
_QUOTED_VALUE = "|".join(
    rf"{quote}((?:\\.|[^{quote}\\\n])++){quote}" for quote in "\"'`"
)
_UNQUOTED_VALUE = r"""["']?+((?:(?![;&,?]\w+=)\S)+(?<![.,;:"']))"""

# Lookaheads leave the value unconsumed so it can be searched for nested matches. That would take quadratic time on
# chains like a=b=c and on punctuation-only runs, so both are consumed, the latter without capturing a value.
_VALUE = rf"""(?:(?={_QUOTED_VALUE})|(?<=[ \t])(?={_UNQUOTED_VALUE})|{_UNQUOTED_VALUE}|[.,;:"']+)"""

# Capture the password up to the last @, or else the username, which may be a token. A port and path is not a password.
_USER_INFO = r"""(?:[^\s/:]*:(?![0-9]+/)((?:(?!://|["'],)\S)+)|([^\s/:@]+))@"""

# (prefix regex, value regex) pairs. Whichever capture group matches holds the value.
_PREFIXED_VALUE_PATTERNS = (
    (_ASSIGNMENT, rf"(?:(?<=:)//{_USER_INFO}|(?!(?<=:)//){_VALUE})"),
    (rf"""{_KEYWORD}["']?[ \t]*{_ASSIGNMENT}""", _VALUE),
    (rf"{_KEYWORD}[ \t]+(?:(?i:is|was)[ \t]+)?", rf"(?!{_ASSIGNMENT}){_VALUE}"),
    ("://", _USER_INFO),
)

# Numbers, dates and IP addresses; hostnames; and usernames of the form word.number.
_BENIGN_VALUE = re.compile(
    r"[0-9./-]{,24}|([a-z]+[0-9]*\.)+[a-z]{2,4}|[a-z]+\.[0-9]{1,4}", re.IGNORECASE
)

_CANDIDATE_BATCH_SIZE = 4096


class Secret(NamedTuple):
    """A detected secret as an end-exclusive span of code points. Pattern matches have probability 1.

    ``match_start`` is the start of the full match: the keyword for an assignment, otherwise ``start``.
    """

    kind: str
    start: int
    end: int
    probability: float
    match_start: int


def _filter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts that match ``pattern``. Prefiltering is much faster in Arrow than in Python."""
    return (
        (row, texts[row].as_py())
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist()
    )


def _find_pattern_secrets(texts: pa.Array) -> list[list[Secret]]:
    findings = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in PATTERNS:
        for row, text in _filter_matching_texts(texts, pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.re.groups)
                if end - start >= min_length:
                    findings[row].append(Secret(kind, start, end, 1.0, match.start()))
    return findings


def _build_redactions(secrets: list[Secret], text_length: int) -> list[Edit]:
    return merge_overlapping_edits(
        (Edit(secret.start, secret.end, PLACEHOLDER) for secret in secrets), text_length
    )


def _extract_candidate(text: str, start: int, end: int) -> Candidate:
    return Candidate(
        text[max(start - CONTEXT, 0) : start],
        text[start:end],
        text[end : end + CONTEXT],
    )


def _token_spans(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    for row, text in _filter_matching_texts(texts, _DIGIT_OR_MIXED_CASE.pattern):
        yield from (
            (row, *token.span())
            for token in _TOKEN.finditer(text)
            if _DIGIT_OR_MIXED_CASE.search(token[0])
        )


def _value_spans(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    for prefix_pattern, value_pattern in _PREFIXED_VALUE_PATTERNS:
        for row, text in _filter_matching_texts(texts, prefix_pattern):
            matches = re.finditer(prefix_pattern + value_pattern, text, re.ASCII)
            yield from (
                (row, *match.span(match.lastindex))
                for match in matches
                if match.lastindex
            )


def _iter_candidates(
    texts: pa.Array,
    known_secrets: list[list[Secret]],
    spans: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, Candidate]]:
    """Yield (row index, start, candidate) in sorted order for each span not already covered by ``known_secrets``."""
    for row, row_spans in groupby(sorted(set(spans)), key=lambda span: span[0]):
        text = texts[row].as_py()
        redactions = _build_redactions(known_secrets[row], len(text))
        for _, start, end in row_spans:
            index = bisect_right(redactions, start, key=lambda edit: edit.start)
            if not index or redactions[index - 1].end < end:
                yield row, start, _extract_candidate(text, start, end)


def _add_finding(secrets: list[Secret], finding: Secret) -> None:
    """Append a finding, or merge it into the last one if they overlap and are of the same kind."""
    if (
        secrets
        and (last := secrets[-1]).kind == finding.kind
        and finding.start < last.end
    ):
        secrets[-1] = last._replace(
            end=max(last.end, finding.end),
            probability=max(last.probability, finding.probability),
        )
    else:
        secrets.append(finding)


def scan(texts: pa.Array, detector: SecretDetector | None) -> list[list[Secret]]:
    """Return the secrets in each text, sorted by start offset and then by ``KINDS`` order."""
    pattern_secrets = _find_pattern_secrets(texts)
    findings = [list(secrets) for secrets in pattern_secrets]
    spans = chain(_token_spans(texts), _value_spans(texts)) if detector else ()
    for candidate_batch in batched(
        _iter_candidates(texts, pattern_secrets, spans), _CANDIDATE_BATCH_SIZE
    ):
        probabilities = detector.probabilities(
            [candidate for _, _, candidate in candidate_batch]
        ).tolist()
        for (row, start, candidate), probability in zip(candidate_batch, probabilities):
            if probability >= detector.threshold:
                _add_finding(
                    findings[row],
                    Secret(
                        "model", start, start + len(candidate.value), probability, start
                    ),
                )
    return [
        sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))
        for secrets in findings
    ]


def _label_by_patterns(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"]
    pattern_secrets = _find_pattern_secrets(texts)
    candidates = _iter_candidates(texts, pattern_secrets, _token_spans(texts))
    rows = [
        (*candidate, False)
        for _, _, candidate in candidates
        if _BENIGN_VALUE.fullmatch(candidate.value)
    ]
    for row, secrets in enumerate(pattern_secrets):
        text = texts[row].as_py() if secrets else ""
        rows += [
            (*_extract_candidate(text, secret.start, secret.end), True)
            for secret in secrets
        ]
    return _finding_columns(rows)


def _finding_columns(rows: list[tuple]) -> dict[str, list]:
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate([*Candidate._fields, "is_secret"])
    }


def bootstrap_findings(
    docs: DataFrame, n_synthetic: int = 6000, max_from_corpus: int = 2000
) -> DataFrame:
    """Build a labelled training set for a corpus with no reviewed findings.

    Up to ``max_from_corpus`` examples come from the corpus, with pattern matches labelled as secrets and
    numbers and hostnames as benign. Synthetic examples cover the formats that the patterns miss.
    """
    corpus_findings = map_batches(
        docs.select(sanitized_text()), _label_by_patterns, FINDINGS_SCHEMA
    )
    synthetic = _finding_columns(
        [
            (*candidate, label)
            for candidate, label in generate_synthetic_findings(n_synthetic)
        ]
    )
    return _sample(corpus_findings, max_from_corpus).unionByName(
        docs.sparkSession.createDataFrame(pa.table(synthetic), FINDINGS_SCHEMA)
    )


def _sample(findings: DataFrame, size: int) -> DataFrame:
    return (
        findings.distinct().orderBy(F.xxhash64(*findings.columns), "value").limit(size)
    )


def fit_detector(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = 20_000,
    max_length: int = 1024,
) -> SecretDetector:
    """Train a detector on findings with the columns ``before``, ``value``, ``after`` and ``is_secret``.

    Up to ``max_findings`` distinct rows are sampled by hash from those with a label and a non-empty value of
    at most ``max_length`` characters. The threshold is chosen to achieve ``min_recall`` on similar secrets.
    """
    before, after = (F.coalesce(name, F.lit("")) for name in ("before", "after"))
    valid_findings = findings.filter(
        F.length("value").between(1, max_length) & F.col("is_secret").isNotNull()
    ).select(
        F.right(before, F.lit(CONTEXT)).alias("before"),
        "value",
        F.left(after, F.lit(CONTEXT)).alias("after"),
        "is_secret",
    )
    rows = _sample(valid_findings, max_findings).collect()
    return SecretDetector.fit(
        [Candidate(*row[:3]) for row in rows],
        np.array([row.is_secret for row in rows]),
        min_recall,
    )


def find_secrets(docs: DataFrame, detector: SecretDetector | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``secrets`` (spans with a ``kind`` and a ``probability``).

    Spans are zero-based, end-exclusive code point offsets. Only spans of different kinds can overlap.
    Without a ``detector``, only the regex patterns are used. Null text is returned as an empty string,
    and long texts and tokens are not truncated. Every row is returned, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces empty output.

    ``start`` is the offset of the secret itself, where redaction begins. ``match_start`` is the offset of
    the full match, which for the ``assign`` kind begins at the keyword.
    """
    texts = docs.select("doc_id", sanitized_text())
    return derive_columns(
        texts,
        lambda batch: {"secrets": scan(batch["text"], detector)},
        SECRETS_FIELD,
        ["doc_id", "text"],
    )


def redaction_edits(secrets: Column) -> Column:
    """Build edits that replace each secret with a placeholder."""
    return F.transform(
        secrets, lambda secret: secret.withField("replacement", F.lit(PLACEHOLDER))
    )


def _redact_batch(batch: pa.RecordBatch, detector: SecretDetector | None) -> Columns:
    redacted_texts = [None] * len(batch)
    for row, secrets in enumerate(scan(batch["text"], detector)):
        if secrets:
            text = batch["text"][row].as_py()
            redacted_texts[row] = edited(text, _build_redactions(secrets, len(text)))
    return {"redacted": redacted_texts}


def redact_secrets(
    docs: DataFrame, detector: SecretDetector | None = None
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a placeholder. Rows without secrets are unchanged."""
    rows = docs.select(F.struct("*").alias("row"), sanitized_text())
    return unwrap_with_text(
        derive_columns(
            rows, partial(_redact_batch, detector=detector), "redacted string", ["row"]
        ),
        F.col("redacted"),
    )
