"""A suffix array over word IDs, with vectorized construction and search."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array: ``order`` holds the start positions of the sorted suffixes of ``tokens``."""

    tokens: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "SuffixArray":
        """Build the array by prefix doubling. Tokens must be non-negative and the last one unique.

        The first pass packs as many tokens as fit into a sort key. Later passes re-sort only ties.
        """
        size = len(tokens)
        token_bits = int(tokens.max()).bit_length() or 1
        keys = np.zeros(size, np.int64)
        depth = min(63 // token_bits, size)
        for offset in range(depth):
            keys <<= token_bits
            keys[: size - offset] |= tokens[offset:]
        order = np.arange(size)
        ranks = np.empty(size, np.int64)
        tied = np.arange(size)
        while len(tied):
            sort_indices = np.argsort(keys)
            suffixes = order[tied][sort_indices]
            keys = keys[sort_indices]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            order[tied] = suffixes
            ranks[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
            tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
            keys = ranks[order[tied]] * size + ranks[order[tied] + depth]
            depth *= 2
        return cls(tokens, order)

    def search(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` matching each prefix ``pattern[start : start + length]``.

        All ranges are narrowed together, one token at a time. The pattern must not contain the
        sentinel (the last element of ``tokens``).
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = pattern[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for lower bounds in ranges whose suffixes share a ``depth``-token prefix."""
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            mid = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low
