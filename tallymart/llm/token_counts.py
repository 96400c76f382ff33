"""Compute exact token counts with a two-tier lookup inside each task, without shuffling pre-tokens.

The first tier is a broadcast hash table of token counts for frequent pre-tokens, queried for a whole slice of
texts at once. Misses are encoded by the tokenizers library and cached on the worker.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallymart.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_column_slices,
)
from tallymart.llm.vocabulary import ChunkCache, Vocabulary, broadcast_tokenizer

TABLE_ENTRIES = 2**17
SAMPLE_BYTES = 32 * 2**20

_SAMPLE_TASKS = 4
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_UNSEEN, _LETTER, _DIGIT, _MARK, _SPACE = range(5)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each text, without truncation.

    Requires a byte-level BPE tokenizer that preserves whitespace. The lookup table holds the ``table_entries``
    most frequent pre-tokens from a sample of about ``sample_bytes``, at 34 bytes per entry. Both settings affect
    only performance: counts always match the tokenizers library. Null text is treated as empty and counts as 0.
    Each input row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    if not Vocabulary(tokenizer.value).keeps_spaces:
        raise ValueError(
            "Counting needs a tokenizer that keeps white space; bpe.encode counts for the others"
        )
    frequent_pretokens = _sample_frequent_pretokens(
        texts, tokenizer, table_entries, sample_bytes
    )
    table = spark.sparkContext.broadcast(TokenCountTable(frequent_pretokens))

    def count_partition_tokens(batches: Batches) -> Iterator[list]:
        counter = _get_worker_counter(tokenizer.value)
        for doc_ids, batch_texts in iter_column_slices(batches):
            yield [
                doc_ids,
                list(map(len, batch_texts)),
                counter.count(batch_texts, table.value),
            ]

    return map_batches(
        texts, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCountTable:
    """Linear-probing hash table of token counts for short pre-tokens. Stores full keys to avoid false positives."""

    def __init__(self, token_counts: Mapping[bytes, int]):
        self._bits = max(1, (2 * len(token_counts) - 1).bit_length())
        self._low, self._high = np.zeros((2, 2**self._bits), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)
        low, high = _pack_pretoken_keys(
            b"".join(token_counts), np.cumsum([0, *map(len, token_counts)])
        )
        for index, (slot, token_count) in enumerate(
            zip(self._slots(low, high).tolist(), token_counts.values())
        ):
            while self._lengths[slot]:
                slot = (slot + 1) % len(self._lengths)
            self._low[slot], self._high[slot], self._lengths[slot] = (
                low[index],
                high[index],
                token_count,
            )

    def look_up(self, text: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token delimited by ``bounds``, or 0 on a miss."""
        low, high = _pack_pretoken_keys(text, bounds)
        token_counts = np.zeros(len(low), np.int64)
        pending = np.arange(len(low))
        slots = self._slots(low, high)
        while len(pending):
            slot_counts = self._lengths[slots]
            is_hit = (self._low[slots] == low) & (self._high[slots] == high)
            token_counts[pending] = slot_counts * is_hit
            collisions = np.flatnonzero(~is_hit & (slot_counts > 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return token_counts

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        return (
            (low ^ high * golden_ratio) * golden_ratio >> np.uint64(64 - self._bits)
        ).view(np.int64)


class TokenCounter:
    """Splits texts into pre-tokens by character class and sums their token counts."""

    def __init__(self, definition: str):
        self._vocabulary = Vocabulary(definition)
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self.cache = ChunkCache()

    def count(self, texts: Sequence[bytes], table: TokenCountTable) -> np.ndarray:
        non_special_parts = [
            self._vocabulary.split_special(text)[::2] for text in texts
        ]
        joined, bounds = self.cut(
            [part for parts in non_special_parts for part in parts]
        )
        token_counts = table.look_up(joined, bounds)
        misses = np.flatnonzero(token_counts == 0)
        spans = zip(bounds[misses].tolist(), bounds[misses + 1].tolist())
        token_counts[misses] = self.lengths([joined[start:end] for start, end in spans])
        text_bounds = np.searchsorted(
            bounds,
            np.cumsum([0, *(sum(map(len, parts)) for parts in non_special_parts)]),
        )
        special_token_counts = [len(parts) - 1 for parts in non_special_parts]
        return (
            np.diff(np.concatenate([[0], np.cumsum(token_counts)])[text_bounds])
            + special_token_counts
        )

    def lengths(self, pretokens: Sequence[bytes]) -> list[int]:
        self.cache.learn(
            set(pretokens),
            lambda misses: (
                len(ids) // 4 for ids in self._vocabulary.encode_each(misses)
            ),
        )
        return [self.cache[pretoken] for pretoken in pretokens]

    def cut(self, texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
        """Return the concatenated texts and the byte offsets of their pre-token boundaries.

        An apostrophe stays attached to the letters after it, so the tokenizers library handles contractions.
        """
        joined = b"".join(texts)
        code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        is_space = classes == _SPACE
        # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
        precedes_word = is_space[:-1] & ~is_space[1:]
        joins_next = precedes_word & (code_points[:-1] == ord(" ")) | (
            code_points[:-1] == ord("'")
        ) & (classes[1:] == _LETTER)
        offsets = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) & 0xC0 != 0x80)
        is_boundary = np.zeros(len(offsets), bool)
        is_boundary[np.searchsorted(offsets, np.cumsum([0, *map(len, texts)]))] = True
        is_boundary[:-2] |= precedes_word & ~is_boundary[1:-1]
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & ~joins_next
        return joined, offsets.take(np.flatnonzero(is_boundary))

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer for new ones since its Unicode tables may differ from Python's."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        probes = {"a": _LETTER, "1": _DIGIT, "!": _MARK}
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            matches = (
                char_class
                for probe, char_class in probes.items()
                if self._is_one_pretoken(probe + chr(code_point))
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points)

    def _is_one_pretoken(self, text: str) -> bool:
        return len(self._vocabulary.words(text.encode())) == 1


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _sample_frequent_pretokens(
    texts: DataFrame, tokenizer: Broadcast, top_k: int, sample_bytes: int
) -> dict[bytes, int]:
    """Return token counts for the most frequent pre-tokens in a sample.

    A fixed number of tasks each send at most ``top_k`` candidates to the driver.
    """

    def find_top_pretokens(batches: Batches) -> Iterator[list]:
        counter = _get_worker_counter(tokenizer.value)
        frequencies = Counter()
        for _, batch_texts in iter_column_slices(batches):
            joined, bounds = counter.cut(batch_texts)
            frequencies.update(
                joined[start:end]
                for start, end in pairwise(bounds.tolist())
                if end - start <= _KEY_BYTES
            )
        top_pretokens = dict(frequencies.most_common(top_k))
        yield [
            list(top_pretokens),
            counter.lengths(list(top_pretokens)),
            list(top_pretokens.values()),
        ]

    (total_bytes,) = texts.agg(F.sum(length("text"))).first()
    sample = texts.sample(
        fraction=min(1.0, sample_bytes / (total_bytes or 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    partial_counts = map_batches(
        sample, find_top_pretokens, "pretoken binary, length int, seen long"
    ).toArrow()
    totals = partial_counts.group_by(["pretoken", "length"]).aggregate(
        [("seen", "sum")]
    )
    top_pretokens = totals.sort_by([("seen_sum", "descending")])[:top_k]
    return dict(
        zip(top_pretokens["pretoken"].to_pylist(), top_pretokens["length"].to_pylist())
    )


def _pack_pretoken_keys(
    text: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and its size into two 64-bit words.

    Longer pre-tokens get a sentinel size that matches no table entry.
    """
    words = np.ndarray(len(text) + 9, "<u8", text + bytes(16), strides=1)
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    low = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return low, high << np.uint64(8) | sizes.astype(np.uint64)
