"""BPE encoding and decoding of a corpus, without a shuffle.

For each slice of texts, a task collects the distinct uncached words and encodes them in a single trie
traversal. Text is normalized by the tokenizers library, and the output matches that library's.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallymart.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_column_slices,
)
from tallymart.llm.bpe_trie import MergeTable, build_trie
from tallymart.llm.vocabulary import (
    BYTE_TO_CODEPOINT,
    TOKEN_ID_DTYPE,
    ChunkCache,
    Vocabulary,
    broadcast_tokenizer,
)


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed token ``ids`` for each text, without adding or truncating tokens.

    ``with_decoded`` adds the output of ``decode`` in the same pass. Null text is treated as empty and has no tokens.
    Each input row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Batches) -> Iterator[list]:
        codec = BpeEncoder(tokenizer.value)
        for doc_ids, texts in iter_column_slices(batches):
            encoded = codec.encode(texts)
            decoded = [codec.decode(encoded)] if with_decoded else []
            yield [doc_ids, [len(ids) // 4 for ids in encoded], encoded, *decoded]

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_id_and_text(docs), encode_partition, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from packed ``ids``, keeping special tokens. Null decodes as empty."""
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches) -> Iterator[list]:
        codec = BpeEncoder(tokenizer.value)
        for doc_ids, ids in iter_column_slices(batches):
            yield [doc_ids, codec.decode(ids)]

    input_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(input_df, decode_partition, "doc_id long, decoded string")


class BpeEncoder:
    """BPE encoder and decoder for one tokenizer definition. Caches encoded text chunks and words."""

    def __init__(self, tokenizer_json: str):
        self._vocabulary = Vocabulary(tokenizer_json)
        self._chunks = ChunkCache()
        self._words = ChunkCache()

        config = json.loads(tokenizer_json)
        model = config["model"]
        word_suffix = model["end_of_word_suffix"] or ""
        symbols = (
            token
            for token in model["vocab"]
            if len(token.removesuffix(word_suffix)) == 1
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(symbols, merges, word_suffix)

        token_to_id = model["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._packed = {
            token: token_id.to_bytes(4, "little")
            for token, token_id in token_to_id.items()
        }
        self._spellings, self._separator = _spellings(
            sorted(token_to_id, key=token_to_id.get), config["decoder"]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        chunked = self._vocabulary.chunks(texts)
        return self._chunks.join(
            chunked,
            lambda uncached: self._vocabulary.encode_each(uncached, self._encode_text),
        )

    def decode(self, encoded: Sequence[bytes]) -> list[str]:
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        token_bytes = self._spellings.take(
            np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
        )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes), self._separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_text(self, text: bytes) -> bytes:
        parts = self._vocabulary.split_special(text)
        words = pa.array(
            [self._vocabulary.words(part) for part in parts[0::2]],
            pa.list_(pa.string()),
        )
        parts[0::2] = self._words.join(words, self._encode_words)
        parts[1::2] = [
            self._packed[special_token.decode()] for special_token in parts[1::2]
        ]
        return b"".join(parts)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        encoded = self._merges.encode(build_trie(words))
        ids_by_word = {
            word: b"".join(map(self._packed.__getitem__, tokens))
            for word, tokens in encoded
        }
        return [ids_by_word[word] for word in words]


def _spellings(tokens: Sequence[str], decoder: dict | None) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token id, and the separator to insert between tokens."""
    if decoder is None:
        return pa.array([token.encode() for token in tokens]), b" "
    if decoder["type"] != "ByteLevel":
        raise ValueError(f"The decoder {decoder['type']} is not supported")
    codepoint_to_byte = {
        codepoint: byte for byte, codepoint in BYTE_TO_CODEPOINT.items()
    }
    return (
        pa.array(
            [token.translate(codepoint_to_byte).encode("latin-1") for token in tokens]
        ),
        b"",
    )
