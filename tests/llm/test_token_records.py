"""Tests for the token record format, its checksums and its index. All file corruption here is simulated."""

from __future__ import annotations

import struct
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm import brute_force, corpus
from tests.support import assert_rows, collect_rows
from wattshed.llm import token_records
from wattshed.llm.crc32c import crc32c
from wattshed.llm.plans import TOKENIZER_FILE
from wattshed.llm.ragged import RaggedArray
from wattshed.llm.words import get_tokenizer_path


def bitwise_crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def masked_crc_bytes(data: bytes) -> bytes:
    checksum = bitwise_crc32c(data)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + masked_crc_bytes(length) + payload + masked_crc_bytes(payload)


def test_crc32c_matches_known_vectors_and_bitwise_reference():
    payloads = [
        b"123456789",
        bytes(32),
        *(Random(size).randbytes(size) for size in [*range(70), 4099]),
    ]
    checksums = crc32c(RaggedArray.of_bytes(payloads)).tolist()
    assert checksums[:2] == [0xE3069283, 0x8A9136AA]
    assert checksums == [bitwise_crc32c(data) for data in payloads]


def test_detects_bit_flip_or_truncation_at_any_offset():
    serialized = record(b"abcd") + record(b"")
    sizes = np.array([20, 16])
    assert token_records.deserialize_records(
        serialized, sizes
    ).to_binary().to_pylist() == [b"abcd", b""]
    for i in range(len(serialized)):
        for corrupted in (
            serialized[:i],
            serialized[:i] + bytes([serialized[i] ^ 1]) + serialized[i + 1 :],
        ):
            with pytest.raises(token_records.CorruptRecordError):
                token_records.deserialize_records(corrupted, sizes)


def test_rejects_tokenizer_that_alters_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        token_records.ByteLevelTokenizer.load(get_tokenizer_path("word_bpe_49k.json"))


def test_shards_stay_ordered_after_task_retries_and_support_shuffled_reads(
    spark, tmp_path, set_conf
):
    class FailOnceTokenizer(token_records.ByteLevelTokenizer):
        def __call__(self, words):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError(
                    "a made-up failure, after the task has opened its file"
                )
            return token_records.ByteLevelTokenizer.__call__(self, words)

    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "2")
    rows = [
        (None, "first"),
        (7, None),
        (7, None),
        *((-n * 7 % 31, corpus.prose(n, 20)) for n in range(30)),
    ]
    docs_df = spark.createDataFrame(corpus.documents(rows))
    path = tmp_path / "it's 100% tokens"
    tokenizer = FailOnceTokenizer.load(get_tokenizer_path(TOKENIZER_FILE))
    token_records.write_records(docs_df, str(path), tokenizer, end_id=70_000)

    expected = brute_force.build_token_records(rows, end_id=70_000)
    first_shard, second_shard = sorted(path.glob("records/*.rec"))
    payloads = (struct.pack(f"<{len(ids)}I", *ids) for *_, ids in expected)
    assert first_shard.read_bytes() + second_shard.read_bytes() == b"".join(
        map(record, payloads)
    )
    first_read, second_read = (
        token_records.read_records(spark, str(path), shuffle_seed=1).toArrow()
        for _ in range(2)
    )
    assert_rows(first_read, expected)
    assert collect_rows(second_read) == collect_rows(first_read) != expected
    with pytest.raises(FileExistsError):
        token_records.write_records(docs_df, str(path), tokenizer)
