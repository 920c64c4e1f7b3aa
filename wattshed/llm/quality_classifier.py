"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Line features capture character distribution, shape and repetition, and each line is classified jointly
with its neighbours. A document's score is the length-weighted mean of its lines' marginal probabilities
of being good, which is the expected fraction of good text in the document.

Labels are provided per document and inherited by its lines. For training, the lines of the sampled
documents are concatenated and split into short chains, so the model also sees transitions between labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, derive_columns
from wattshed.llm.chain_crf import ChainCrf
from wattshed.llm.documents import sanitized_text
from wattshed.llm.ragged import RaggedArray, lengths_to_offsets

# Byte classes whose proportions are used as line features. All other bytes, such as non-ASCII, form one more class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*^~",
    "+/<=>@[\\]_`{|}",
)
N_FEATURES = len(BYTE_CLASSES) + 7

_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_CHAIN_LINES = 16


def _is_duplicate_in_group(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that occur more than once in their group."""
    key_indices = (
        pa.array(groups * (codes.max(initial=0) + 1) + codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(key_indices)[key_indices] > 1


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def extract_line_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the feature vectors of each text's non-blank lines, and the length of each such line in bytes."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)
    doc_indices = line_lists.value_parent_indices().to_numpy()[is_non_blank]

    line_bytes = RaggedArray.of_bytes(lines)
    n_classes = len(BYTE_CLASSES) + 1
    lengths = line_bytes.lengths
    class_bins = (
        np.repeat(np.arange(len(lines)) * n_classes, lengths)
        + _BYTE_TO_CLASS[line_bytes.values]
    )
    class_ratios = (
        np.bincount(class_bins, minlength=len(lines) * n_classes).reshape(-1, n_classes)
        / lengths[:, None]
    )

    words = pc.ascii_split_whitespace(lines)
    n_words = words.value_lengths().to_numpy()
    line_indices = words.value_parent_indices().to_numpy()
    codes = _dictionary_encode(words.flatten())
    next_codes = np.roll(codes, -1) + 1
    next_codes[lengths_to_offsets(n_words)[1:] - 1] = 0
    is_repeated_bigram = _is_duplicate_in_group(
        doc_indices[line_indices], codes * (len(codes) + 1) + next_codes
    )

    features = np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log(lengths),
            np.log(lengths / n_words),
            np.isin(line_bytes.values[line_bytes.offsets[1:] - 1], list(b".!?\"')")),
            _is_duplicate_in_group(doc_indices, _dictionary_encode(lines)),
            np.bincount(line_indices, next_codes == codes + 1) / n_words,
            np.bincount(line_indices, is_repeated_bigram) / n_words,
        ]
    )
    return RaggedArray.of_owned(features, doc_indices, len(texts)), lengths


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, its feature scaling parameters, and the default score for blank text."""

    crf: ChainCrf
    centre: np.ndarray
    spread: np.ndarray
    good_share: float

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        features, lengths = extract_line_features(batch["text"])
        marginals = self.crf.marginals(
            RaggedArray((features.values - self.centre) / self.spread, features.offsets)
        )
        good_bytes, total_bytes = (
            np.bincount(features.owners, weights, len(batch))
            for weights in (lengths * marginals, lengths)
        )
        return {
            "score": np.divide(
                good_bytes,
                total_bytes,
                out=np.full(len(batch), self.good_share),
                where=total_bytes > 0,
            ),
            "line_scores": RaggedArray(marginals, features.offsets).to_lists(),
        }


def _sample_training_lines(batch: pa.RecordBatch, max_lines: int) -> Columns:
    """Return feature vectors for up to ``max_lines`` evenly spaced lines of each text."""
    features, _ = extract_line_features(batch["text"])
    strides = np.maximum(-(-features.lengths // max_lines), 1)
    return {
        "features": [
            features[row][::stride].tobytes() for row, stride in enumerate(strides)
        ]
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines_per_doc: int = 32,
) -> QualityModel:
    """Fit a quality model from ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    Training uses at most ``max_documents`` labelled rows, sampled by a hash of their id, and at most
    ``max_lines_per_doc`` lines from each. Other label values and null ids are ignored, and conflicting
    labels for an id resolve to the lowest. Features are derived only from the document text.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    deduped_labels = matched_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurized = derive_columns(
        sample.withColumn("order", F.xxhash64("doc_id", "text")),
        partial(_sample_training_lines, max_lines=max_lines_per_doc),
        "features binary",
        keep=["order", "quality"],
    )
    rows = featurized.orderBy("order").limit(max_documents).collect()

    features = np.frombuffer(b"".join(row.features for row in rows)).reshape(
        -1, N_FEATURES
    )
    n_lines = np.array(
        [len(row.features) // (N_FEATURES * features.itemsize) for row in rows],
        np.int64,
    )
    doc_labels = np.array([row.quality for row in rows])
    mean, std = (
        (features.mean(axis=0), features.std(axis=0))
        if len(features)
        else np.zeros((2, N_FEATURES))
    )
    # Floor the standard deviation so features that are nearly constant in the sample aren't amplified at inference.
    std = np.maximum(std, 0.05)
    chains = RaggedArray(
        (features - mean) / std,
        np.append(np.arange(0, len(features), _CHAIN_LINES), len(features)),
    )
    crf = ChainCrf.fit(chains, np.repeat(doc_labels, n_lines))
    return QualityModel(crf, mean, std, (doc_labels.sum() + 1) / (len(doc_labels) + 2))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, its ``score`` from 0 to 1, and ``line_scores`` for its non-blank lines.

    Null or blank text is scored as the smoothed fraction of good training documents. Long texts are not
    truncated. Every row is returned, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output. No shuffle is required.
    """
    return derive_columns(
        docs.select("doc_id", sanitized_text()),
        model,
        "score double, line_scores array<double>",
        ["doc_id"],
    )
