"""Batch byte-pair encoding of words using a prefix trie.

A token sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023). A
prefix's encoding is therefore determined by its last token: the unique suffix that can follow the last token of
the remainder. That state depends only on the prefix, so all words in its subtree share it.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

# A trie flattened in depth-first order. Each entry is (length of the prefix shared with the previous word, word).
Trie = list[tuple[int, str]]

# Maximum number of entries in the token pair validity cache (about 10 MB).
KNOWN_PAIRS = 2**18

_NO_MERGE_RANK = sys.maxsize


def build_trie(words: Iterable[str]) -> Trie:
    """Build a trie by inserting words in sorted order, so each only needs comparing with the previous word."""
    trie, prev_word = [], ""
    for word in sorted(words):
        depth = 0
        for char, prev_char in zip(word, prev_word):
            if char != prev_char:
                break
            depth += 1
        trie.append((depth, prev_word := word))
    return trie


class _Token:
    """A token, the merge that produces it, and a cache of which tokens can follow it."""

    __slots__ = ("text", "length", "rank", "left", "right", "merges", "may_precede")

    def __init__(
        self,
        text: str,
        rank: int = -1,
        left: "_Token | None" = None,
        right: "_Token | None" = None,
    ):
        self.text = text
        self.rank = rank
        self.left = left
        self.right = right
        self.length = left.length + right.length if left else 1
        self.merges: dict[_Token, int] = {}
        self.may_precede: dict[_Token, bool] = {}


class MergeTable:
    """The merge rules of a BPE model, in priority order. ``word_suffix`` marks the last token of a word."""

    def __init__(
        self,
        symbols: Iterable[str],
        merges: Iterable[Sequence[str]],
        word_suffix: str = "",
    ):
        tokens = {symbol: _Token(symbol) for symbol in symbols}
        for rank, (left_text, right_text) in enumerate(merges):
            left = tokens.get(left_text)
            right = tokens.get(right_text)
            if left and right and _is_valid_token_pair(left, right):
                left.merges[right] = rank
                tokens[left_text + right_text] = _Token(
                    left_text + right_text, rank, left, right
                )
        # Index word-internal and word-final tokens by the symbols they cover.
        self._inner = {
            text: token for text, token in tokens.items() if len(text) == token.length
        }
        self._final = {
            text[: token.length]: token
            for text, token in tokens.items()
            if text[token.length :] == word_suffix
        }
        # Only one length can match, so try the most likely ones first.
        self._lengths = [
            3,
            2,
            4,
            1,
            *range(5, max(token.length for token in tokens.values()) + 1),
        ]
        self._known_pairs = 0

    def encode(self, trie: Trie) -> Iterator[tuple[str, list[str]]]:
        """Yield each word in the trie with its tokens. The stack holds the last token of each of its prefixes."""
        stack: list[_Token | None] = [None]
        next_state = self._next_state
        inner_tokens = self._inner
        final_tokens = self._final
        for depth, word in trie:
            del stack[depth + 1 :]
            for end in range(len(stack), len(word)):
                stack.append(next_state(word, end, stack, inner_tokens))
            token = next_state(word, len(word), stack, final_tokens)
            start = len(word)
            token_texts = []
            while token:
                token_texts.append(token.text)
                start -= token.length
                token = stack[start]
            token_texts.reverse()
            yield word, token_texts

    def _next_state(
        self,
        word: str,
        end: int,
        stack: Sequence[_Token | None],
        tokens: dict[str, _Token],
    ) -> _Token:
        """Return the last token of ``word[:end]``, given the last tokens of all shorter prefixes."""
        for length in self._lengths:
            start = end - length
            if start >= 0 and (token := tokens.get(word[start:end])) is not None:
                if start == 0:
                    return token
                is_valid = stack[start].may_precede.get(token)
                if (
                    is_valid
                    or is_valid is None
                    and self._learn_pair(stack[start], token)
                ):
                    return token
        raise ValueError(f"The vocabulary lacks the symbol {word[end - 1]!r}")

    def _learn_pair(self, left: _Token, right: _Token) -> bool:
        if self._known_pairs >= KNOWN_PAIRS:
            self._known_pairs = 0
            for token in self._inner.values():
                token.may_precede.clear()
        self._known_pairs += 1
        is_valid = left.may_precede[right] = _is_valid_token_pair(left, right)
        return is_valid


def _is_valid_token_pair(left: _Token, right: _Token) -> bool:
    """Check that no merge across the token boundary takes priority, by undoing both tokens' merges in reverse."""
    rank_limit = _NO_MERGE_RANK
    while left.merges.get(right, _NO_MERGE_RANK) >= rank_limit:
        if left.rank > right.rank:
            left, rank_limit = left.right, left.rank
        elif right.rank >= 0:
            # When ranks tie, the leftmost merge applies first.
            right, rank_limit = right.left, right.rank + 1
        else:
            return True
    return False
