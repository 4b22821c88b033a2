"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax.

Words are binned by frequency into nested classes (Goodman 2001), and a small softmax predicts each
class given its parent. The logits are the unigram logits plus one hashed weight row per context
feature (Mikolov et al. 2011). With zero weights, the model reduces to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import zstandard

# Context word offsets for each feature: bigram, trigram and two skip-bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
BRANCHES = 8
LEVELS = 4

_BATCH_TOKENS = 2048
# The per-row step size is 1 / (prior precision + curvature * visits), a diagonal Newton step.
_PRIOR_PRECISION = 16.0
_CURVATURE = 0.25
_MAX_LOGIT = 40.0
_CACHE_LINE_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordClasses:
    """A tree of word classes in which the children of node ``n`` start at ``n * BRANCHES + 1``."""

    leaves: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray) -> "WordClasses":
        """Split the words into contiguous classes of roughly equal mass at each level."""
        probs = np.zeros(sum(BRANCHES**level for level in range(LEVELS + 1)))
        nodes = np.zeros(len(masses), np.int64)
        prefix_mass = np.cumsum(masses) - masses
        for _ in range(LEVELS):
            totals = np.bincount(nodes, masses)[nodes]
            quantiles = (
                prefix_mass - prefix_mass[np.searchsorted(nodes, nodes)]
            ) / totals
            nodes = (
                nodes * BRANCHES
                + 1
                + np.minimum(quantiles * BRANCHES, BRANCHES - 1).astype(int)
            )
            probs += np.bincount(nodes, masses / totals, len(probs))
        with np.errstate(divide="ignore"):
            log_probs = np.log(probs[1:]).reshape(-1, BRANCHES)
        return cls(nodes.astype(np.int16), log_probs.astype(np.float32))

    def choices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and branch of each non-trivial decision on the words' paths."""
        paths = self._ways.take(self.leaves.take(words), axis=0).ravel()
        (decision_idx,) = np.nonzero(paths >= 0)
        return decision_idx // LEVELS, paths.take(decision_idx)

    @cached_property
    def _ways(self) -> np.ndarray:
        """The branches on the path to each leaf. A node's sole branch (probability 1) is -1."""
        branches = [np.arange(-1, self.log_shares.size)]
        for _ in range(LEVELS - 1):
            branches.append(branches[-1] // BRANCHES - 1)
        paths = np.column_stack(branches)
        is_branching = np.isfinite(self.log_shares).sum(axis=1) > 1
        return np.where(is_branching[paths // BRANCHES], paths, -1)


@dataclass(frozen=True)
class BranchDecisions:
    """A batch of decisions: word index, branch, weight rows per feature, logits, target index."""

    owners: np.ndarray
    branches: np.ndarray
    rows: np.ndarray
    logits: np.ndarray
    taken: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A model with one hash table of weight rows per feature and a training visit count per row."""

    classes: WordClasses
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, table_bits: int) -> "MaxEnt":
        shape = (len(FEATURES), 1 << table_bits)
        weights = np.zeros((*shape, BRANCHES), np.float32)
        return cls(WordClasses.of(masses), weights, np.zeros(shape, np.float32))

    def copy(self) -> "MaxEnt":
        return replace(
            self, weights=_align_to_cache_line(self.weights), visits=self.visits.copy()
        )

    def __reduce__(self) -> tuple:
        """Downcast and compress when pickling, as executors keep each round's model on disk."""
        tables = self.weights.astype(np.float16), self.visits
        return _deserialize_model, (
            self.classes,
            *(zstandard.compress(table.tobytes()) for table in tables),
        )

    def log_gains(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return ``ln(model probability / unigram probability)`` for each word."""
        gains = np.zeros(len(words))
        for batch in self._batches(words, bounds):
            logits = batch.logits.take(batch.taken) - self.classes.log_shares.take(
                batch.branches
            )
            gain = logits - np.log(_row_sums(np.exp(batch.logits, out=batch.logits)))
            np.add.at(gains, batch.owners, gain.astype(np.float64))
        return gains

    def learn(self, words: np.ndarray, bounds: np.ndarray) -> None:
        """Take one gradient step on the log-likelihood for each mini-batch of words."""
        # Scatter-adds dominate the cost, so use a complex view to update two weights per add.
        weight_pairs = self.weights.view(np.complex64)
        for batch in self._batches(words, bounds):
            gradient = np.exp(batch.logits, out=batch.logits)
            gradient *= _repeat_across_branches(-1 / _row_sums(gradient))
            gradient.ravel()[batch.taken] += 1
            gradient_pairs = gradient.view(np.complex64).T.copy().view(np.float32)
            for table, visits, rows in zip(weight_pairs, self.visits, batch.rows):
                np.add.at(visits, rows, np.float32(1))
                step_sizes = 1 / (_PRIOR_PRECISION + _CURVATURE * visits.take(rows))
                for column, deltas in zip(
                    table.T, (gradient_pairs * step_sizes.repeat(2)).view(np.complex64)
                ):
                    np.add.at(column, rows, deltas)

    def _batches(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[BranchDecisions]:
        """Yield decisions per mini-batch. Weight rows are indexed by context hash plus node."""
        contexts = _context_hashes(words, bounds)
        for start in range(0, len(words), _BATCH_TOKENS):
            word_idx, branches = self.classes.choices(
                words[start : start + _BATCH_TOKENS]
            )
            word_idx = word_idx + start
            nodes = branches // BRANCHES
            rows = (contexts.take(word_idx, axis=1) + nodes) & (
                self.visits.shape[1] - 1
            )
            logits = self.classes.log_shares.take(nodes, axis=0)
            for table, feature_rows in zip(self.weights, rows):
                logits += table.take(feature_rows, axis=0)
            if logits.max(initial=0) > _MAX_LOGIT:
                logits = np.minimum(logits, _MAX_LOGIT)
            target_idx = branches + (np.arange(len(nodes)) - nodes) * BRANCHES
            yield BranchDecisions(word_idx, branches, rows, logits, target_idx)


def _deserialize_model(classes: WordClasses, weights: bytes, visits: bytes) -> MaxEnt:
    shape = (len(FEATURES), -1)
    rows = np.frombuffer(zstandard.decompress(weights), np.float16).reshape(
        *shape, BRANCHES
    )
    counts = np.frombuffer(zstandard.decompress(visits), np.float32).reshape(shape)
    return MaxEnt(classes, _align_to_cache_line(rows), counts.copy())


def _align_to_cache_line(weights: np.ndarray) -> np.ndarray:
    """Return a float32 copy aligned so that no row straddles two cache lines."""
    buffer = np.empty(weights.size + _CACHE_LINE_BYTES, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    aligned = buffer[offset : offset + weights.size].reshape(weights.shape)
    aligned[...] = weights
    return aligned


def _context_hashes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each word's context per feature, using a padding token before the start of a text."""
    positions = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    symbols = words.astype(np.uint64) + 2
    hashes = np.empty((len(FEATURES), len(words)), np.uint32)
    for feature, distances in enumerate(FEATURES):
        hash_state = np.zeros(len(words), np.uint64)
        for distance in distances:
            context_symbols = np.where(
                positions >= distance, np.roll(symbols, distance), 1
            )
            hash_state = (
                (hash_state >> 29) ^ hash_state ^ context_symbols
            ) * _HASH_MULTIPLIER
        hashes[feature] = hash_state >> 32
    return hashes


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix product, several times faster than ``sum`` on a short axis."""
    return values @ np.ones(BRANCHES, np.float32)


def _repeat_across_branches(values: np.ndarray) -> np.ndarray:
    """Repeat each value to fill a row, which is faster than broadcasting on a short axis."""
    return values.repeat(BRANCHES).reshape(-1, BRANCHES)
