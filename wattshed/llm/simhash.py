"""SimHash near-duplicate detection, using the anchor points of a covering code for neighbour search.

Anchors are the 64-bit words whose set bit positions XOR to zero: a Hamming code on bits 1 to 63, with
bit 0 unconstrained. The covering radius is 1, so each fingerprint has a *home* anchor at most one bit
away. Any value within Hamming distance ``d`` of a fingerprint is within ``1 + d`` of its home anchor, so
replicating each fingerprint to all anchors in that radius finds every matching pair (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Each anchor's bucket holds at most 64 distinct fingerprints, which bounds skew for any corpus. The trade-off is
a fixed fan-out: about 340 rows of 16 bytes per distinct fingerprint at distance 2, and 5,300 at distance 3.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, derive_columns
from wattshed.llm.documents import stored, select_keyed_texts, wrap_rows
from wattshed.operators.graphs import connected_components
from wattshed.operators.joins import lookup_join
from wattshed.session import get_shuffle_partitions

BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1

# The broadcast table of bit-flip masks is 5 MB at this distance and grows 15x with each additional bit.
MAX_DISTANCE = 3

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(hash_batch, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    return {
        "fingerprint": [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast("binary").to_pylist()
        ]
    }


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome of a 64-bit word: the XOR of its set bit positions."""
    masks = [
        sum(1 << bit for bit in range(BITS) if bit >> parity_bit & 1) - 2**BITS
        for parity_bit in range(6)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**parity_bit
        for parity_bit, mask in enumerate(masks)
    )


def _flips_to_anchors(spark: SparkSession, radius: int) -> DataFrame:
    """Map each of the 64 syndromes to all XOR masks that produce an anchor by flipping at most ``radius`` bits."""
    masks_by_syndrome = [[] for _ in range(BITS)]
    for n_flips in range(radius + 1):
        for bits in combinations(range(BITS), n_flips):
            masks_by_syndrome[reduce(xor, bits, 0)].append(
                sum(1 << bit for bit in bits)
            )
    signed_masks = [
        np.array(masks, np.uint64).view(np.int64) for masks in masks_by_syndrome
    ]
    return spark.createDataFrame(
        pa.table({"syndrome": np.arange(BITS, dtype=np.int32), "flips": signed_masks})
    )


def build_anchor_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build (``high``, ``low``) edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each pair
    would match at both of its home anchors, so the probe to the lower one is skipped.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    spark = fingerprints.sparkSession
    fingerprint_col = F.col("fingerprint")
    anchored = fingerprints.select(
        fingerprint_col, _syndrome(fingerprint_col).alias("syndrome")
    )
    anchored = anchored.withColumn(
        "home", F.expr("fingerprint ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    )
    buckets = anchored.groupBy(F.col("home").alias("anchor")).agg(
        F.collect_list(fingerprint_col).alias("residents")
    )
    probes = (
        anchored.repartition(get_shuffle_partitions(spark), fingerprint_col)
        .join(
            F.broadcast(_flips_to_anchors(spark, COVERING_RADIUS + max_distance)),
            "syndrome",
        )
        .select(fingerprint_col, "home", F.explode("flips").alias("flip"))
        .withColumn("anchor", fingerprint_col.bitwiseXOR(F.col("flip")))
        .filter("anchor >= home")
    )
    neighbours = F.filter(
        "residents",
        lambda candidate: F.bit_count(candidate.bitwiseXOR(fingerprint_col))
        <= max_distance,
    )
    if max_distance >= 2 * COVERING_RADIUS:
        # All fingerprints in a bucket are within max_distance of each other, so an edge to one of them is enough.
        neighbours = F.slice(F.sort_array(neighbours), 1, 1)
    pairs = probes.join(buckets.hint("shuffle_hash"), "anchor").select(
        fingerprint_col, F.explode(neighbours).alias("other")
    )
    return pairs.filter("other != fingerprint").select(
        F.greatest(fingerprint_col, "other").alias("high"),
        F.least(fingerprint_col, "other").alias("low"),
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster ``label`` of each distinct ``fingerprint``, and the ``first`` document of each cluster."""
    nulls_last_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    components = connected_components(
        stored(build_anchor_edges(distinct, max_distance)), fits=False
    )
    labelled = stored(
        distinct.join(
            components.withColumnRenamed("id", "fingerprint").hint("merge"),
            "fingerprint",
            "left",
        ).select(
            "fingerprint", "first", F.coalesce("lowest", "fingerprint").alias("label")
        )
    )
    return labelled.drop("first"), labelled.groupBy("label").agg(
        F.min("first")["doc"].alias("first")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return derive_columns(
        select_keyed_texts(docs),
        partial(_fingerprint_batch, shingle_words=shingle_words),
        "fingerprint bigint",
        ["doc"],
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest id in the connected component, or null if all its ids are null. Texts with no words share
    fingerprint zero and so count as duplicates. A bit set in exactly half of the shingle hashes is left unset.
    Long texts are not truncated. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = stored(_fingerprint_documents(docs, shingle_words))
    labelled, representatives = _cluster_fingerprints(fingerprints, max_distance)
    clusters = lookup_join(labelled, representatives, ["label"], fits=False)
    return lookup_join(fingerprints, clusters, ["fingerprint"], fits=False).select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, choosing the smallest non-null id if there is one.

    All columns are preserved. Ties between duplicate rows are broken arbitrarily, and texts with no words
    are also deduplicated to one row.
    """
    _, representatives = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    representative_keys = representatives.select(F.col("first").alias("doc")).hint(
        "merge"
    )
    return (
        wrap_rows(docs)
        .dropDuplicates(["doc"])
        .join(representative_keys, "doc", "left_semi")
        .select("row.*")
    )
