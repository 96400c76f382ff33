"""Read and write a tokenized corpus as compact binary shards, where the most frequent tokens take one data byte.

Directory layout (all numbers are little-endian):

* ``ranking.u32``: the token ids in the corpus, by descending frequency. Shards store indices into this list.
* ``*.svb``: the shards, whose names sort in document order. A shard is a sequence of frames. Each frame has
  a header (magic, document count, data size, CRC-32 of the body), an index entry per document (id, non-null
  flag, token count), and then the Stream VByte control bytes and data bytes of the documents' tokens.
* ``manifest``: a Parquet table of the shards and their starting token offsets. It is written last, and any
  shard that it does not list is an orphan from a failed task.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tallymart.llm import stream_vbyte
from tallymart.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_column_slices,
)
from tallymart.llm.frames import store
from tallymart.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    Vocabulary,
    broadcast_tokenizer,
)
from tallymart.session import new_scratch_path
from tallymart.sources.files import Folder

SHARD_BYTES = 256 * 2**20

_CACHE_BYTES = 160 * 2**20
_MANIFEST_SCHEMA = "shard string, start long"
_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIQI")
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write each document's untruncated token ids, followed by ``eos_id``, in ascending ``doc_id`` order.

    ``output_dir`` must be new, and on a file system that pyarrow can open on every executor. Null text is treated
    as empty and produces only the EOS id. Duplicate rows are kept; ties on ``doc_id`` are broken by text hash,
    and null ids sort last. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, output_dir)
    if target.find("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    location = target.location
    staging_location = Folder(spark, new_scratch_path(spark, "drafts")).location
    counts = store(
        _write_staging_shards(
            docs, staging_location, tokenizer_path, eos_id, shard_bytes
        ),
        "token-counts",
    )
    # Safe to collect: the row count is bounded by the vocabulary size.
    frequencies = dict(counts.groupBy("id").sum("count").collect())
    ranking = np.array(
        sorted(frequencies, key=lambda token: (-frequencies[token], token)),
        TOKEN_ID_DTYPE,
    )
    with _open_output_stream(location, "ranking.u32") as file:
        file.write(ranking.tobytes())

    def reencode_shards(batches: Batches) -> Iterator[list]:
        id_to_rank = np.zeros(ranking.max(initial=0) + 1, TOKEN_ID_DTYPE)
        id_to_rank[ranking] = np.arange(len(ranking))
        for staging_shard, start in _iter_manifest_entries(batches):
            name = _attempt_file_name(staging_shard.rpartition("-")[0])
            with _open_output_stream(location, name) as shard:
                for index, ids in _read_frames(staging_location, staging_shard):
                    shard.write(_encode_frame(index, id_to_rank.take(ids)))
            yield [[name], [start]]

    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes = counts.groupBy("shard").agg(F.sum("count").alias("n_tokens"))
    offsets = store(
        shard_sizes.select("shard", start_offset.alias("start")), "draft-shards"
    )
    map_batches(
        _repartition_shards(offsets), reencode_shards, _MANIFEST_SCHEMA
    ).write.parquet(f"{location}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``ids``."""
    location = Folder(spark, input_dir).location

    def read_shards(batches: Batches) -> Iterator[list]:
        with _open(location, "ranking.u32") as file:
            ranking = np.frombuffer(file.read(), TOKEN_ID_DTYPE)
        for shard, start in _iter_manifest_entries(batches):
            for index, ranks in _read_frames(location, shard):
                sizes = index["n_tokens"].astype(np.int64)
                ends = np.cumsum(sizes)
                packed = [
                    ids.tobytes() for ids in np.split(ranking.take(ranks), ends[:-1])
                ]
                yield [
                    pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                    start + ends - sizes,
                    sizes,
                    packed,
                ]
                start += len(ranks)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    return map_batches(
        _repartition_shards(manifest),
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _CachingEncoder:
    """Encoder that calls the tokenizers library only on cache misses, several times faster than encoding every word."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        self._known = ChunkCache(_CACHE_BYTES)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return self._known.join(
            self.vocabulary.chunks(texts), self.vocabulary.encode_each
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _write_staging_shards(
    docs: DataFrame, location: str, tokenizer_path: str, eos_id: int, shard_bytes: int
) -> DataFrame:
    """Write shards of raw token ids, since ranks aren't known yet, and return the counts per shard and token id."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Batches) -> Iterator[list]:
        encoder = _get_worker_encoder(tokenizer.value)
        slices = iter_column_slices(batches)
        eos = eos_id.to_bytes(4, "little")
        for shard_number, first_slice in enumerate(slices):
            name = _attempt_file_name(
                f"{TaskContext.get().partitionId():08}-{shard_number:05}"
            )
            counts = np.zeros(
                max(encoder.vocabulary.library.get_vocab_size(), eos_id + 1), np.int64
            )
            with _open_output_stream(location, name) as shard:
                for doc_ids, texts in chain([first_slice], slices):
                    encoded = encoder.encode(texts)
                    index = [
                        (doc_id or 0, doc_id is not None, len(ids) // 4 + 1)
                        for doc_id, ids in zip(doc_ids, encoded)
                    ]
                    ids = np.frombuffer(eos.join(encoded) + eos, TOKEN_ID_DTYPE)
                    shard.write(_encode_frame(np.array(index, _INDEX_ENTRY), ids))
                    counts += np.bincount(ids, minlength=len(counts))
                    if shard.tell() >= shard_bytes:
                        break
            seen_ids = np.flatnonzero(counts)
            yield [[name] * len(seen_ids), seen_ids, counts[seen_ids]]

    sorted_docs = select_id_and_text(docs).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    return map_batches(
        sorted_docs, write_partition, "shard string, id long, count long"
    )


def _encode_frame(index: np.ndarray, values: np.ndarray) -> bytes:
    control, data = stream_vbyte.pack(values)
    body = index.tobytes() + control + data
    return _HEADER.pack(_MAGIC, len(index), len(data), zlib.crc32(body)) + body


def _read_frames(location: str, shard: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index and decoded values of each frame in a shard."""
    with _open(location, shard) as file:
        while header := file.read(_HEADER.size):
            magic, num_docs, data_size, checksum = _HEADER.unpack(header)
            if magic != _MAGIC:
                raise ValueError(f"{shard} is damaged: a frame has no header")
            index = np.frombuffer(
                file.read(num_docs * _INDEX_ENTRY.itemsize), _INDEX_ENTRY
            )
            num_tokens = int(index["n_tokens"].sum())
            control, data = file.read(-(-num_tokens // 4)), file.read(data_size)
            if zlib.crc32(index.tobytes() + control + data) != checksum:
                raise ValueError(f"{shard} is damaged: a frame has the wrong checksum")
            yield index, stream_vbyte.unpack(control, data, num_tokens)


def _repartition_shards(shards: DataFrame) -> DataFrame:
    """Use one partition per shard: the shard list is tiny, but each row is a full task's worth of work."""
    return shards.repartitionByRange(max(1, shards.count()), "shard")


def _iter_manifest_entries(batches: Batches) -> Iterator[tuple[str, int]]:
    return (
        (row["shard"], row["start"]) for batch in batches for row in batch.to_pylist()
    )


def _attempt_file_name(prefix: str) -> str:
    """Return a file name unique to this task attempt, so a retry never collides with a partially written file."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}.svb"


def _open_output_stream(location: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}")


def _open(location: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_input_stream(f"{path}/{name}")


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path of a Hadoop location, which isn't percent-encoded and uses s3a for S3."""
    return FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )
