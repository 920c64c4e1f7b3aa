"""Naive single-machine reference implementations that compute each operator's expected output."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpus import UNPATTERNED_KEY
from wattshed.llm.plans import RANK_FILE, TOKENIZER_FILE
from wattshed.llm.words import get_tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Texts = list[tuple[int | None, str | None]]


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(parts) -> str:
    return hashlib.sha256(
        parts if isinstance(parts, bytes) else ",".join(map(str, parts)).encode()
    ).hexdigest()


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def _split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _document_sort_key(document: tuple[int | None, str | None]) -> tuple:
    doc_id, text = document
    digest = (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )
    return doc_id is not None, doc_id or 0, digest


def fingerprint(text: str | None) -> int:
    words = _split_words(_ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: set[int], is_adjacent) -> dict[int, frozenset[int]]:
    component_by_node = {}
    for start in nodes:
        if start not in component_by_node:
            members = [start]
            for member in members:
                members += [
                    node
                    for node in nodes
                    if is_adjacent(member, node) and node not in members
                ]
            component_by_node |= dict.fromkeys(members, frozenset(members))
    return component_by_node


def simhash_components(docs: Texts, _data_dir: str = "") -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    clusters = components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    min_ids = {
        clusters[value]: doc_id
        for doc_id, value in sorted(
            (p for p in fingerprints if p[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, f"{value:016x}", min_ids.get(clusters[value]))
        for doc_id, value in fingerprints
    ]


def quality_verdicts(docs: Texts, _data_dir: str = "") -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words = _split_words(text)
        lines = [line for line in (text or "").split("\n") if _split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
        rows.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                n_symbols,
                len(lines) - len(set(lines)),
                n_repeated,
                failed,
            )
        )
    return rows


@cache
def rank_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, get_tokenizer_path(RANK_FILE).read_bytes().splitlines())
    return build_encoding({base64.b64decode(token): int(rank) for token, rank in lines})


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def bpe_round_trip(docs: Texts, _data_dir: str = "") -> list[tuple]:
    encoded = (
        (doc_id, text or "", rank_encoding().encode_ordinary(text or ""))
        for doc_id, text in docs
    )
    return [
        (doc_id, len(ids), sha256(ids), sha256(text.encode()))
        for doc_id, text, ids in encoded
    ]


def compute_cross_entropies(
    docs: Texts, target: Texts, background: Texts
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [
            word
            for word in (
                raw.strip(".,;:?\"'()") for raw in _split_words((text or "").lower())
            )
            if word
        ]

    vocabulary = {word for _, text in target + background for word in tokenize(text)}

    def get_bigrams(text: str | None) -> list[tuple]:
        return list(pairwise(["(edge)", *tokenize(text), "(edge)"]))

    def fit_bigram_model(corpus: Texts):
        bigram_counts = Counter(
            bigram for _, text in corpus for bigram in get_bigrams(text)
        )
        discounted_counts = Counter(
            {
                bigram: count - 0.7
                for bigram, count in bigram_counts.items()
                if count >= 2
            }
        )
        context_counts = Counter()
        unigram_counts = Counter()
        discounted_totals = Counter()
        for (context, word), count in bigram_counts.items():
            context_counts[context] += count
            unigram_counts[word] += count
            discounted_totals[context] += discounted_counts[context, word]
        smoothed_total = bigram_counts.total() + len(vocabulary) + 2

        def probability(context: str, word: str) -> float:
            unigram_prob = (unigram_counts[word] + 1) / smoothed_total
            total = context_counts[context] or 1
            return (
                discounted_counts[context, word] / total
                + (1 - discounted_totals[context] / total) * unigram_prob
            )

        return lambda text: -sum(
            math.log(probability(*bigram)) for bigram in get_bigrams(text)
        ) / (len(tokenize(text)) + 1)

    target_entropy = fit_bigram_model(target)
    background_entropy = fit_bigram_model(background)
    scored = (
        (
            doc_id,
            len(tokenize(text)) + 1,
            target_entropy(text),
            background_entropy(text),
        )
        for doc_id, text in docs
    )
    return [(*row, row[2] - row[3]) for row in scored]


def cross_entropy_scores(docs: Texts, data_dir: str) -> list[tuple]:
    labels = read(data_dir, "labels", "doc_id", "quality", "toxic")
    target_ids = {
        doc_id for doc_id, quality, toxic in labels if quality == 1 and toxic != 1
    }
    return compute_cross_entropies(
        docs, [document for document in docs if document[0] in target_ids], docs
    )


def remove_duplicate_substrings(docs: Texts, window: int) -> list[tuple]:
    """Return each row's id, original size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=_document_sort_key):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
            deduped,
        )
    return [results[document] for document in docs]


def repeated_substrings(docs: Texts, _data_dir: str = "") -> list[tuple]:
    rows = remove_duplicate_substrings(docs, 100)
    return [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in rows
    ]


def build_token_records(docs: Texts, end_id: int = 0) -> list[tuple]:
    """Return each row's id, start offset, token count and token ids."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))
    offset = 0
    rows = []
    for doc_id, text in sorted(docs, key=_document_sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        rows.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return rows


def token_record_round_trip(docs: Texts, _data_dir: str = "") -> list[tuple]:
    return [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in build_token_records(docs)
    ]


def find_pattern_secrets(
    text: str | None, assign_group: int = 2
) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span(assign_group))
        for m in re.finditer(assign_pattern, _ascii_lower(text))
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_findings(docs: Texts, _data_dir: str = "") -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        spans = find_pattern_secrets(text, assign_group=0)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(":".join(map(str, span)) for span in spans)
        rows.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    return rows


def benchmark_contamination(docs: Texts, data_dir: str) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in read(data_dir, "benchmark", "item_id", "text"):
        item_words = tokenize(text)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            item_ids_by_ngram.setdefault(item_words[start : start + 10], set()).add(
                item_id
            )
    rows = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions |= set(range(start, start + size))
                    item_ids |= matched_ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(sorted(map(str, item_ids))),
                bool(hit_positions),
            )
        )
    return rows


def redacted(text: str) -> str:
    secret_positions = {
        i for _, start, end in find_pattern_secrets(text) for i in range(start, end)
    }
    runs = groupby(
        enumerate(text), lambda indexed_char: indexed_char[0] in secret_positions
    )
    return "".join(
        "[SECRET]" if is_secret else "".join(char for _, char in run)
        for is_secret, run in runs
    )


def token_counts_after_redaction(docs: Texts, _data_dir: str = "") -> list[tuple]:
    encode = rank_encoding().encode_ordinary
    redacted_texts = (
        redacted(text or "").replace(UNPATTERNED_KEY, "[SECRET]") for _, text in docs
    )
    return [
        (doc_id, len(encode(text or "")), len(encode(after)))
        for (doc_id, text), after in zip(docs, redacted_texts)
    ]
