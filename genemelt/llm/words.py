"""Vectorized word splitting for batches of UTF-8 texts, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` has ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class_table: bytes = NON_SPACE, lower: bool = True
    ) -> "Words":
        """Split texts into runs of the same nonzero byte class. ``lower`` lowercases ASCII only."""
        text_bytes = texts.to_pylist()
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        data = b"".join(text_bytes).lower() if lower else b"".join(text_bytes)
        byte_classes = np.frombuffer(data.translate(byte_class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(run_offsets), pa.py_buffer(data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
        word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != 0)
        dict_encoded = runs.take(word_runs).dictionary_encode()
        bounds = np.searchsorted(run_offsets[word_runs], text_offsets)
        return cls(dict_encoded.dictionary, dict_encoded.indices.to_numpy(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)

    def with_ends(self) -> "Words":
        """Terminate each text with an empty sentinel word, added as the last vocabulary entry."""
        return Words(
            pa.concat_arrays([self.vocabulary, pa.array([b""], pa.large_binary())]),
            np.insert(self.ids, self.bounds[1:], len(self.vocabulary)),
            self.bounds + np.arange(len(self.bounds)),
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
