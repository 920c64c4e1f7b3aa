"""Token ids stored as length-delimited binary records, with an index for random access.

Dataset directory layout::

    records/part-00000.rec   one record per document, sorted by doc_id within and across files
    index/                   Parquet: doc_id, shard, offset, size, ids_before (within the shard)
    manifest.json            the token id dtype and each shard's starting token offset; written last

Records use TFRecord framing: the payload length (uint64), the masked CRC-32C of the length, the payload,
and the masked CRC-32C of the payload, all little-endian. The payload is the document's token ids, stored
as uint16 if the vocabulary fits and as uint32 otherwise.

Each task writes its shard to a unique temporary file and then renames it. Retries are idempotent: a retried
task gets the same rows in the same order and overwrites the shard with identical bytes. Executors access
the directory through PyArrow, which supports shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattshed.files import StoragePath
from wattshed.llm.batches import Columns, derive_columns, map_partitions
from wattshed.llm.crc32c import masked_crc32c
from wattshed.llm.documents import select_keyed_texts
from wattshed.llm.ragged import RaggedArray, lengths_to_offsets, run_starts
from wattshed.llm.words import WordEncoder

INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, size bigint, ids_before bigint"

_HEADER = struct.Struct("<QI")
_FOOTER = struct.Struct("<I")
_WORDS_PER_CALL = 256


class CorruptRecordError(OSError):
    """Raised when a record is truncated or fails length or checksum validation."""


class ByteLevelTokenizer:
    """Callable wrapper that maps words to token ids using a byte-level BPE from the tokenizers library."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        consumes_whitespace = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or consumes_whitespace
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that leaves its text and white space unchanged"
            )
        self._definition = definition
        self.last_id = max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in config["added_tokens"]),
            ]
        )

    @classmethod
    def load(cls, path: str | Path) -> ByteLevelTokenizer:
        """Load a tokenizer from a JSON file. Executors don't need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. The vocabulary encodes each byte as one character."""
        sizes = np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.last_id + 1)
            ]
        )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def __call__(self, words: list[str]) -> RaggedArray:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        encoded_chunks = (
            encode([chunk])[0].ids for chunk in batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.int32)
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                RaggedArray.of_bytes(words).offsets,
            ),
        )


def serialize_records(payloads: RaggedArray) -> bytes:
    """Frame each payload as a record and concatenate the records."""
    lengths = payloads.lengths
    length_crcs = masked_crc32c(
        RaggedArray(
            lengths.astype("<u8").view(np.uint8), 8 * np.arange(len(lengths) + 1)
        )
    )
    return b"".join(
        part
        for row, (length, length_crc, payload_crc) in enumerate(
            zip(lengths, length_crcs, masked_crc32c(payloads))
        )
        for part in (
            _HEADER.pack(length, length_crc),
            payloads[row],
            _FOOTER.pack(payload_crc),
        )
    )


def deserialize_records(records: bytes, sizes: np.ndarray) -> RaggedArray:
    """Extract the payloads from consecutive records of the given sizes, validating lengths and checksums."""
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    payloads = RaggedArray.of_bytes(
        [records[start + _HEADER.size : end - _FOOTER.size] for start, end in bounds]
    )
    if serialize_records(payloads) != records or len(records) != sizes.sum():
        raise CorruptRecordError("a record is cut short or fails its checksums")
    return payloads


def _resolve_shard_path(root: str, shard: int) -> tuple[FileSystem, str]:
    scheme, _, location = root.partition(":")
    fs, base_path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return fs, f"{base_path}/records/part-{shard:05d}.rec"


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    root: str,
    encoder: WordEncoder,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[Columns]:
    """Write one partition's records to a shard and yield their index rows."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    fs, path = _resolve_shard_path(root, shard)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    n_ids = 0
    with fs.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], batches):
            ids = encoder.encode(RaggedArray.of_bytes(batch["text"]))
            terminated_ids = np.insert(
                ids.values.astype(id_type), ids.offsets[1:], end_id
            )
            token_offsets = lengths_to_offsets(ids.lengths + 1)
            payloads = RaggedArray(
                terminated_ids.view(np.uint8), token_offsets * id_type.itemsize
            )
            sizes = _HEADER.size + payloads.lengths + _FOOTER.size
            yield {
                "doc_id": batch["doc_id"],
                "shard": [shard] * len(batch),
                "offset": stream.tell() + lengths_to_offsets(sizes)[:-1],
                "size": sizes,
                "ids_before": n_ids + token_offsets[:-1],
            }
            stream.write(serialize_records(payloads))
            n_ids += len(terminated_ids)
    fs.move(temp_path, path)


def write_records(
    docs: DataFrame, path: str, tokenizer: ByteLevelTokenizer, end_id: int = 0
) -> None:
    """Tokenise each document, append ``end_id``, and write a dataset to ``path``, which must not exist.

    Records are sorted by ``doc_id`` ascending, nulls first, with ties broken by a hash of the text.
    Duplicate rows are preserved. Null or empty text produces only ``end_id``, and long text is never split
    across records. Other columns are ignored, and empty input produces a dataset with no records.
    """
    root = StoragePath(docs.sparkSession, path).qualified()
    if root.exists():
        raise FileExistsError(path)
    (root / "records").make_folder()
    id_type = np.dtype("<u2" if max(tokenizer.last_id, end_id) < 2**16 else "<u4")
    # The input partition id is the last sort key, so even heavily duplicated rows can be split across partitions.
    sort_keys = ["doc_id", "digest", "origin"]
    keyed_df = select_keyed_texts(docs).select(
        "doc.*", "text", F.spark_partition_id().alias("origin")
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write = partial(
        _write_shard,
        root=str(root),
        encoder=WordEncoder(tokenizer),
        end_id=end_id,
        id_type=id_type,
    )
    map_partitions(sorted_df, write, INDEX_SCHEMA).write.parquet(str(root / "index"))

    payload_bytes = F.sum(F.col("size") - _HEADER.size - _FOOTER.size)
    shard_sizes = dict(
        sorted(_read_index(root).groupBy("shard").agg(payload_bytes).collect())
    )
    starts = accumulate(
        (size // id_type.itemsize for size in shard_sizes.values()), initial=0
    )
    (root / "manifest.json").write_text(
        json.dumps({"id_type": id_type.str, "starts": dict(zip(shard_sizes, starts))})
    )


def _read_index(root: StoragePath) -> DataFrame:
    return root.spark.read.schema(INDEX_SCHEMA).parquet(str(root / "index"))


def _read_indexed_records(
    batch: pa.RecordBatch, root: str, manifest: dict, packed: bool
) -> Columns:
    """Read the records for a batch of index rows, coalescing contiguous records into a single read."""
    shards, offsets, sizes = (
        batch[name].to_numpy() for name in ("shard", "offset", "size")
    )
    buffer_offsets = lengths_to_offsets(sizes)
    chunks = []
    for start, end in pairwise(
        [*run_starts(shards, offsets - buffer_offsets[:-1]), len(batch)]
    ):
        fs, path = _resolve_shard_path(root, shards[start])
        with fs.open_input_file(path) as file:
            chunks.append(
                file.read_at(
                    buffer_offsets[end] - buffer_offsets[start], offsets[start]
                )
            )
    payloads = deserialize_records(b"".join(chunks), sizes)
    id_type = np.dtype(manifest["id_type"])
    ids = RaggedArray(
        payloads.values.view(id_type).astype("<i4"),
        payloads.offsets // id_type.itemsize,
    )
    return {
        "start": batch["ids_before"].to_numpy()
        + [manifest["starts"][str(shard)] for shard in shards],
        "n_tokens": ids.lengths,
        "ids": ids.to_binary() if packed else ids.to_lists(),
    }


def read_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    If ``shuffle_seed`` is set, records are returned in a reproducible random order; only the index is
    shuffled. If ``packed`` is true, ids are returned as little-endian 32-bit binary instead of an array.
    The read fails if a record is corrupt or the dataset was only partially written.
    """
    root = StoragePath(spark, path).qualified()
    manifest = json.loads((root / "manifest.json").read_text())
    index_df = _read_index(root)
    if shuffle_seed is not None:
        index_df = index_df.orderBy(F.xxhash64(F.lit(shuffle_seed), "shard", "offset"))
    read = partial(
        _read_indexed_records, root=str(root), manifest=manifest, packed=packed
    )
    derived_schema = (
        f"start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return derive_columns(
        index_df, read, derived_schema, keep=["doc_id"], sized_by="size"
    )
