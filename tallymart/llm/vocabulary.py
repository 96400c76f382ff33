"""Load BPE tokenizer files and split texts into chunks that can be tokenized independently."""

import json
import os
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Packed token ids are always stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

# Default memory budget per cache in a Python worker, and the overhead per entry excluding its text.
CACHE_BYTES = 40 * 2**20
_ENTRY_BYTES = 120
_CHUNKS_PER_CALL = 2**14
_CHUNK_LIST_TYPE = pa.list_(pa.binary())

# Pre-tokenization pattern for tokenizers that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD = regex.compile(_WORD_PATTERN)
_BEFORE_SPACE = re.compile(rb"(?<=[!-~])(?= )")

# Byte-level BPE alphabet: visible Latin-1 bytes map to themselves, and the rest to consecutive code points from 256.
BYTE_TO_CODEPOINT = dict(
    zip(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
        range(256, 512),
    )
)
_BYTE_TO_UTF16 = np.array(
    [BYTE_TO_CODEPOINT.get(byte, byte) for byte in range(256)], "<u2"
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a tokenizer file and broadcast its contents, so executors don't need access to the file."""
    definition = Path(path).read_text(encoding="utf-8")
    Vocabulary(definition)
    return spark.sparkContext.broadcast(definition)


class Vocabulary:
    """A byte-level BPE tokenizer that either preserves whitespace, or drops it and uses an end-of-word suffix.

    Chunking is only safe if no pre-token can span a chunk boundary, so any other configuration is rejected.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._normalizer, self._splitter = (
            self.library.normalizer,
            self.library.pre_tokenizer,
        )
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.keeps_spaces = _preserves_whitespace(config)
        self._is_split_alike = cache(self._probe)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    def chunks(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Split each text on whitespace into chunks whose concatenated tokens equal those of the full text."""
        if self.keeps_spaces:
            return pa.array(map(_BEFORE_SPACE.split, texts), _CHUNK_LIST_TYPE)
        return pc.ascii_split_whitespace(pa.array(texts, pa.string())).cast(
            _CHUNK_LIST_TYPE
        )

    def split_special(self, text: bytes) -> list[bytes]:
        """Split on special tokens, returning ordinary text at even indices and special tokens at odd indices."""
        return self._special.split(text)

    def packed_ids(self, text: bytes) -> bytes:
        (encoding,) = self.library.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def encode_each(
        self, chunks: Sequence[bytes], encode: Callable[[bytes], bytes] | None = None
    ) -> list[bytes]:
        """Return the packed token ids of each chunk, using the tokenizers library by default.

        Call overhead exceeds the cost of encoding a word, so all chunks are encoded in one call, joined by a
        separator token that never merges.
        """
        encode = encode or self.packed_ids
        separator = next(iter(self.special_ids), None) if self.keeps_spaces else b"0"
        if separator is None:
            return list(map(encode, chunks))
        packed = encode(separator.join(chunks) + separator)
        ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
        separator_counts = [chunk.count(separator) + 1 for chunk in chunks]
        ends = 4 * np.flatnonzero(ids == ids[-1])[np.cumsum(separator_counts) - 1]
        return [
            packed[prev_end + 4 : end]
            for prev_end, end in pairwise([-4, *ends.tolist()])
        ]

    def words(self, text: bytes) -> list[str]:
        """Normalize ordinary text and split it into pre-tokens in the byte-level BPE alphabet."""
        normalized = (
            self._normalizer.normalize_str(text.decode())
            if self._normalizer is not None
            else text.decode()
        )
        if not self.keeps_spaces and all(map(self._is_split_alike, set(normalized))):
            return _split_words(normalized)
        return self._split_by_library(normalized)

    def _split_by_library(self, normalized: str) -> list[str]:
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _probe(self, character: str) -> bool:
        """Check whether the regex and the tokenizers library pre-tokenize a character the same way.

        The library is ten times slower, but takes precedence where its Unicode tables classify a character differently.
        """
        sample = " ".join(prefix + character for prefix in "a1!")
        return _split_words(sample) == self._split_by_library(sample)


class ChunkCache(dict):
    """Cache of results keyed by text chunk, limited to roughly ``capacity`` bytes.

    Frequent chunks tend to be inserted early, so the newer half is evicted when the cache is full.
    """

    def __init__(self, capacity: int | None = None):
        self._capacity = capacity or CACHE_BYTES
        self._bytes = 0

    def learn(
        self, chunks: Collection[bytes], compute: Callable[[Sequence[bytes]], Iterable]
    ) -> None:
        """Ensure the given distinct chunks are cached, computing the misses in large batches."""
        if self._bytes > self._capacity:
            while self._bytes > self._capacity // 2:
                self._bytes -= _ENTRY_BYTES + 3 * len(self.popitem()[0])
        misses = [chunk for chunk in chunks if chunk not in self]
        for start in range(0, len(misses), _CHUNKS_PER_CALL):
            batch = misses[start : start + _CHUNKS_PER_CALL]
            self.update(zip(batch, compute(batch), strict=True))
        self._bytes += _ENTRY_BYTES * len(misses) + 3 * sum(map(len, misses))

    def join(
        self, texts: pa.ListArray, compute: Callable[[Sequence[bytes]], Iterable]
    ) -> list[bytes]:
        """Concatenate the per-chunk results of each chunked text. Each distinct chunk is handled in Python once."""
        dict_encoded = texts.values.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.learn(distinct_chunks, compute)
        results = pa.array(
            list(map(self.__getitem__, distinct_chunks)), pa.binary()
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, results), b""
        ).to_pylist()


def _split_words(normalized: str) -> list[str]:
    utf8_bytes = np.frombuffer(" ".join(_WORD.findall(normalized)).encode(), np.uint8)
    byte_level_text = _BYTE_TO_UTF16.take(utf8_bytes).tobytes().decode("utf-16-le")
    return byte_level_text.split(chr(BYTE_TO_CODEPOINT[32])) if byte_level_text else []


def _preserves_whitespace(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(
            re.fullmatch(r"<[^\s\d<>]+>", token["content"])
            for token in config["added_tokens"]
        )
        and steps[-1].get("type") == "ByteLevel"
        and not steps[-1]["add_prefix_space"]
    )
    if (
        is_plain_bpe
        and len(steps) == 1
        and steps[0].get("use_regex", True)
        and not config["normalizer"]
    ):
        return True
    uses_word_pattern = steps[0].get("pattern") == {"Regex": _WORD_PATTERN}
    if (
        is_plain_bpe
        and uses_word_pattern
        and normalizers == ["NFC", "Replace", "Lowercase"]
    ):
        return False
    raise ValueError(
        "Only byte-level BPE tokenizers with one of the two usual split patterns are supported"
    )
