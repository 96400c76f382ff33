"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): locality-sensitive hashing for edit distance."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Rank long texts with a few hash functions at a time so that the rank matrix fits in the CPU cache.
_RANK_BATCH_SIZE = 2**16


def hash_words(text: bytes) -> np.ndarray:
    """Hash the lowercased words, split on whitespace and ASCII punctuation. A text with no words is hashed whole."""
    words = text.decode().lower().encode().translate(_PUNCTUATION_AS_SPACE).split() or [
        text
    ]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class OrderMinHash:
    """Each of ``sketches`` hash functions selects the ``samples`` lowest-ranked k-mers of ``k`` words, in text order.

    With the defaults, long texts with randomly distributed edits share a sketch about 90% of the time at edit
    similarity 0.8, and almost always at 0.9.
    """

    k: int = 5
    samples: int = 2
    sketches: int = 64

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return one sketch value per hash function. A text shorter than ``k`` words is treated as a single k-mer."""
        kmer_size = min(self.k, len(word_hashes))
        kmers = _combine_hashes(
            [
                word_hashes[offset : len(word_hashes) - kmer_size + 1 + offset]
                for offset in range(kmer_size)
            ]
        )
        indexed_kmers = hash_with_occurrence_index(kmers)
        batch_size = max(1, _RANK_BATCH_SIZE // len(kmers))
        positions = np.hstack(
            [
                self._least(indexed_kmers, slice(start, start + batch_size))
                for start in range(0, self.sketches, batch_size)
            ]
        )
        return _combine_hashes(
            [
                np.arange(self.sketches, dtype=np.uint64),
                *kmers[np.sort(positions, axis=0)],
            ]
        ).view(np.int64)

    def _least(self, indexed_kmers: np.ndarray, hash_slice: slice) -> np.ndarray:
        """Return the positions of the lowest-ranked k-mers, with one column per hash function."""
        masks, multipliers = self._hash_functions[:, hash_slice]
        ranks = (indexed_kmers ^ masks) * multipliers
        hash_indices = np.arange(len(ranks))
        positions = []
        for _ in range(min(self.samples, len(indexed_kmers))):
            positions.append(ranks.argmin(axis=1))
            ranks[hash_indices, positions[-1]] = 2**32 - 1
        return np.array(positions)

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        odd_constants = [
            xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(2 * self.sketches)
        ]
        return np.array(odd_constants, np.uint32).reshape(2, self.sketches, 1)


class TwoScaleMinHash(OrderMinHash):
    """Concatenates the k-mer sketches with an equal number of word bigram sketches.

    One edit changes up to ``k`` k-mers, so short texts or evenly spaced edits may leave no k-mers in common.
    At similarity 0.8, at least half of the bigrams are unchanged regardless of where the edits fall.
    """

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return both sketches. The bigram half is bit-inverted to avoid duplicate values for one- or two-word texts."""
        return np.concatenate(
            [super().sketch(word_hashes), ~self._word_pairs.sketch(word_hashes)]
        )

    @cached_property
    def _word_pairs(self) -> OrderMinHash:
        return _LengthAdaptiveMinHash(k=2, samples=4, sketches=self.sketches)


class _LengthAdaptiveMinHash(OrderMinHash):
    """Takes two samples for up to 16 k-mers, plus one each time the k-mer count doubles, capped at ``samples``.

    Length thresholds are staggered across hash functions, so most use the same sample count for similar lengths.
    """

    def _least(self, indexed_kmers: np.ndarray, hash_slice: slice) -> np.ndarray:
        positions = super()._least(indexed_kmers, hash_slice)
        sample_limits = (
            2
            + max(0, np.log2(len(indexed_kmers) / 16))
            + np.arange(self.sketches)[hash_slice] / self.sketches
        )
        return np.where(
            np.arange(1, len(positions) + 1)[:, None] <= sample_limits,
            positions,
            positions[0],
        )


def hash_with_occurrence_index(items: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each item combined with its occurrence index, turning a multiset into a set."""
    order = np.argsort(items, kind="stable")
    sorted_items = items[order]
    positions = np.arange(len(items))
    group_starts = positions.copy()
    group_starts[1:] *= sorted_items[1:] != sorted_items[:-1]
    occurrence_indices = np.empty(len(items), np.uint64)
    occurrence_indices[order] = positions - np.maximum.accumulate(group_starts)
    return (_combine_hashes([items, occurrence_indices]) >> np.uint64(32)).astype(
        np.uint32
    )


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine several arrays elementwise into an order-dependent hash."""
    combined = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        combined = (combined ^ combined >> np.uint64(29) ^ array) * _GOLDEN_RATIO_64
    return combined
