"""Text quality classifier: a small MLP over pooled random-indexing word vectors.

Every word has a fixed sparse random *index vector*. Its *word vector* is the sum of the index
vectors of its neighbours throughout the corpus, so words in similar contexts get similar vectors
(Sahlgren 2005). Runs of letters, of digits and of punctuation each count as words. They are hashed
into a fixed number of slots, which bounds the model size regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.llm.batches import map_texts, sum_partition_arrays
from genemelt.llm.network import MLPClassifier, fit_mlp
from genemelt.llm.words import Words, build_byte_class_table
from genemelt.operators.blocks import as_arrow
from genemelt.sources.scratch import checkpoint

WORD_BYTE_CLASSES = build_byte_class_table(
    rb"[A-Za-z\x80-\xFF]", rb"[0-9]", rb"[^\x20\x09-\x0D]"
)

_CONTEXT_OFFSETS = (-1, 1)
_NONZEROS = 4


@dataclass(frozen=True)
class QualityModel:
    """Unit word vectors indexed by hash slot, and the MLP that classifies their pooled features."""

    vectors: np.ndarray
    network: MLPClassifier

    def score(self, text: str | Column = "text") -> Column:
        """Return the calibrated probability that a text is high quality, using only its full text.

        A null or empty text has all-zero features and is scored like any other.
        """
        return map_texts(
            lambda texts: pa.array(
                self.network.probabilities(pool_word_vectors(texts, self.vectors))
            ),
            pa.float64(),
            text,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    slots: int = 1 << 15,
    dimensions: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the classifier on the labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1. The classifier is fitted on the client, on at
    most ``max_examples`` labelled documents, sampled by id hash. Null ids, invalid labels and ids
    with conflicting labels are ignored, and examples are deduplicated by id. Unless both classes
    are present, all texts get the same score.
    """
    vectors = train_word_vectors(docs, slots, dimensions, seed)
    features = map_texts(
        lambda texts: as_arrow(pool_word_vectors(texts, vectors)),
        pa.list_(pa.float32()),
    )
    examples = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(_sample_labeled_examples(docs, labels, max_examples, seed)),
            "doc_id",
        )
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = examples["features"].combine_chunks().flatten().to_numpy()
    feature_matrix = feature_matrix.reshape(len(examples), _pooled_width(dimensions))
    return QualityModel(
        vectors, fit_mlp(feature_matrix, examples["label"].to_numpy(), seed=seed)
    )


def train_word_vectors(
    docs: DataFrame, slots: int, dimensions: int, seed: int = 0
) -> np.ndarray:
    """Return a unit vector per hash slot, or a zero vector for a slot with no context words.

    The sums use integer arithmetic, so the result does not depend on partitioning.
    """

    def sum_context_vectors(batches: Iterator[pa.Array]) -> np.ndarray:
        rng = np.random.default_rng(seed)
        shape = (len(_CONTEXT_OFFSETS), _NONZEROS, slots)
        nonzero_dims = rng.integers(dimensions, size=shape)
        signs = rng.choice([-1, 1], shape)
        sums = np.zeros(slots * dimensions, np.int64)
        for texts in batches:
            words = Words.of(texts, WORD_BYTE_CLASSES, lower=False)
            slot_ids = _hash_to_slots(words, slots)
            text_indices = words.owners
            for offset, offset_dims, offset_signs in zip(
                _CONTEXT_OFFSETS, nonzero_dims, signs
            ):
                distance = abs(offset)
                target_indices = np.flatnonzero(
                    text_indices[distance:] == text_indices[:-distance]
                ) + (distance if offset < 0 else 0)
                row_starts = slot_ids[target_indices] * dimensions
                context_slots = slot_ids[target_indices + offset]
                for dim, sign in zip(offset_dims, offset_signs):
                    np.add.at(
                        sums, row_starts + dim[context_slots], sign[context_slots]
                    )
        return sums

    sums = sum_partition_arrays(
        docs,
        sum_context_vectors,
        (slots, dimensions),
        _serialize_counts,
        _deserialize_counts,
    )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into one feature row.

    The features are the vectors' mean and standard deviation, the mean absolute difference between
    consecutive vectors, and the logarithms of the total and distinct word counts.
    """
    words = Words.of(texts, WORD_BYTE_CLASSES, lower=False)
    slot_ids = _hash_to_slots(words, len(vectors))
    dimensions = vectors.shape[1]
    features = np.zeros((len(texts), _pooled_width(dimensions)), np.float32)
    for row, (start, stop) in zip(features, pairwise(words.bounds.tolist())):
        if start < stop:
            text_slots = slot_ids[start:stop]
            mean, mean_square, mean_abs_diff = _compute_vector_moments(
                text_slots, vectors
            )
            std = np.sqrt(np.maximum(mean_square - mean**2, 0))
            num_distinct = 1 + np.count_nonzero(np.diff(np.sort(text_slots)))
            row[:] = np.concatenate(
                [mean, std, mean_abs_diff, np.log([len(text_slots), num_distinct])]
            )
    return features


def _compute_vector_moments(
    slot_ids: np.ndarray, vectors: np.ndarray, batch_size: int = 1 << 14
) -> np.ndarray:
    """Compute the mean, mean square and mean absolute first difference, batched to bound memory."""
    sums = np.zeros((3, vectors.shape[1]))
    for start in range(0, len(slot_ids), batch_size):
        batch_with_next = vectors.take(slot_ids[start : start + batch_size + 1], axis=0)
        batch = batch_with_next[:batch_size]
        abs_diffs = np.abs(batch_with_next[1:] - batch_with_next[:-1])
        sums += (
            np.einsum("ij->j", batch),
            np.einsum("ij,ij->j", batch, batch),
            np.einsum("ij->j", abs_diffs),
        )
    return sums / [[len(slot_ids)], [len(slot_ids)], [max(len(slot_ids) - 1, 1)]]


def _serialize_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.tobytes(), 1)


def _deserialize_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def _pooled_width(dimensions: int) -> int:
    return 3 * dimensions + 2


def _hash_to_slots(words: Words, slots: int) -> np.ndarray:
    return (words.hashes() % slots)[words.ids]


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` rows of ``doc_id, label`` for documents present in ``docs``."""
    quality = F.col("quality").cast("int")
    valid_labels_df = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("label"), F.max(quality).alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_df = valid_labels_df.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(limit)
    return checkpoint(sampled_df.select("doc_id", "label"))
