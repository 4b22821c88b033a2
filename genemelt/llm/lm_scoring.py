"""Text scoring with a maximum-entropy language model trained on the corpus with Spark.

Texts are tokenized into words (A-Z lowercased) plus an end-of-text token; a null text has only the
end token. Tokens are identified by a 64-bit hash. The model is a distribution over the training
vocabulary plus one unknown token. The most frequent tokens and the weights, which are sized by the
training token count, are shipped to the tasks. Counts for all other tokens stay in a DataFrame
that is joined at scoring time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genemelt.llm.batches import (
    map_texts,
    sum_partition_arrays,
    iter_partition_text_batches,
)
from genemelt.llm.columns import encode_utf8
from genemelt.llm.maxent import BRANCHES, MaxEnt
from genemelt.llm.words import Words
from genemelt.operators.joins import join_salted
from genemelt.operators.partitioning import get_parallelism
from genemelt.sources.scratch import checkpoint, checkpoint_with_metrics

PSEUDO_COUNT = 0.1

_MAX_BUFFERED_COUNTS = 1_500_000
# Each training task returns a full weight table, so it should process many tokens per weight row.
_TOKENS_PER_WEIGHT_ROW = 8
_MIN_TRAINING_TASKS = 4
_MIN_TABLE_BITS = 17
_TOKENS_FOR_MIN_TABLE = 1 << 22
_WEIGHT_UPDATE_DTYPE = np.dtype(
    [("mean", np.float16, BRANCHES), ("visits", np.float32)]
)
_PARTIAL_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "log_counts": pa.float64(),
        "log_gain": pa.float64(),
        "rare": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class FrequentTokens:
    """Tokens ranked by descending count. All other tokens are *rare* and share one final rank."""

    sorted_hashes: np.ndarray
    their_ranks: np.ndarray
    distinct_counts: np.ndarray
    tokens_per_count: np.ndarray

    @classmethod
    def of(cls, token_counts: pa.Table) -> "FrequentTokens":
        ranked = token_counts.sort_by([("count", "descending"), ("token", "ascending")])
        hashes = ranked["token"].to_numpy()
        order = np.argsort(hashes).astype(np.int32)
        distinct_counts, tokens_per_count = np.unique(
            ranked["count"].to_numpy(), return_counts=True
        )
        return cls(hashes[order], order, distinct_counts, tokens_per_count)

    @property
    def counts(self) -> np.ndarray:
        """Token counts, indexed by rank."""
        return np.repeat(self.distinct_counts, self.tokens_per_count)[::-1]

    @cached_property
    def log_counts(self) -> np.ndarray:
        """Smoothed log10 counts, indexed by rank, with 0 for the rare rank."""
        return np.append(np.log10(self.counts + PSEUDO_COUNT), 0)

    @property
    def rare_rank(self) -> int:
        return len(self.sorted_hashes)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        if not self.rare_rank:
            return np.zeros(len(hashes), np.int32)
        # Look up hashes in sorted order for better cache locality.
        order = np.argsort(hashes)
        idx = np.empty(len(hashes), np.int64)
        idx[order] = np.searchsorted(self.sorted_hashes[:-1], hashes[order])
        return np.where(
            self.sorted_hashes[idx] == hashes, self.their_ranks[idx], self.rare_rank
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by ``train_language_model``."""

    frequent: FrequentTokens
    rare_counts: DataFrame
    context: MaxEnt
    train_tokens: int
    vocabulary_size: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each ``(doc_id, text)`` row.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (log10 probability under the smoothed unigram model), ``score`` (log10 probability under the
        full model) and ``perplexity``. A model trained on an empty corpus scores every text as 0.
        """
        frequent = self.frequent
        context_model = self.context
        partial_scores = map_texts(
            lambda texts: _compute_partial_scores(texts, frequent, context_model),
            _PARTIAL_SCORES_TYPE,
        )
        row_id = F.monotonically_increasing_id().alias("row")
        partially_scored = docs.select("doc_id", partial_scores.alias("sums"))
        doc_scores = checkpoint(partially_scored.select(row_id, "doc_id", "sums.*"))
        rare_tokens = doc_scores.select("row", F.explode("rare").alias("token"))
        known_rare = (
            join_salted(rare_tokens, self.rare_counts, ["token"], "inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("rare_log_counts"),
            )
        )
        n_unknown = F.size("rare") - F.coalesce("rare_known", F.lit(0))
        base_score = (
            F.col("log_counts")
            + F.coalesce("rare_log_counts", F.lit(0.0))
            + n_unknown * math.log10(PSEUDO_COUNT)
            - F.col("n_tokens")
            * math.log10(_smoothed_token_total(self.train_tokens, self.vocabulary_size))
        )
        score = base_score + F.col("log_gain")
        return doc_scores.join(known_rare, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def train_language_model(
    docs: DataFrame,
    max_frequent_tokens: int = 1 << 19,
    table_bits: int | None = None,
    rounds: int = 3,
) -> LanguageModel:
    """Train a language model for one epoch on the ``text`` column.

    The texts are split by hash across ``rounds`` rounds. In each round, the tasks take gradient
    steps from the same initial weights, and their updates are averaged per weight row (iterative
    parameter mixing). The weights therefore depend slightly on the partitioning. At most
    ``max_frequent_tokens`` tokens are assigned to classes individually; rare tokens share one class
    and split its probability by count. Each feature has ``2 ** table_bits`` weight rows; by
    default, ``choose_table_bits`` derives ``table_bits`` from the token count.
    """
    counts, metrics = checkpoint_with_metrics(
        docs.select(encode_utf8("text"))
        .mapInArrow(_count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=F.count("*"),
    )
    n_tokens = metrics["tokens"] or 0
    vocab_size = metrics["distinct"]
    is_rare = F.col("count") <= _find_rare_count_threshold(counts, max_frequent_tokens)
    frequent = FrequentTokens.of(counts.where(~is_rare).toArrow())
    masses = frequent.counts + PSEUDO_COUNT
    rare_mass = max(
        _smoothed_token_total(n_tokens, vocab_size) - masses.sum(), PSEUDO_COUNT
    )
    table_bits = choose_table_bits(n_tokens) if table_bits is None else table_bits
    context_model = MaxEnt.untrained(np.append(masses, rare_mass), table_bits)

    target_tasks = (
        n_tokens // (rounds * _TOKENS_PER_WEIGHT_ROW * context_model.visits.size)
        if rounds
        else 0
    )
    num_tasks = max(
        _MIN_TRAINING_TASKS, min(target_tasks, get_parallelism(docs.sparkSession))
    )
    for round_idx in range(rounds):
        round_docs = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx)
        context_model = _train_round(
            round_docs.coalesce(num_tasks), frequent, context_model
        )
    return LanguageModel(
        frequent, counts.where(is_rare), context_model, n_tokens, vocab_size
    )


def choose_table_bits(n_tokens: int) -> int:
    """Double the weight rows for every 4x in tokens, so each row also gets more training data."""
    return _MIN_TABLE_BITS + round(
        math.log2(max(n_tokens / _TOKENS_FOR_MIN_TABLE, 1)) / 2
    )


def _smoothed_token_total(n_tokens: int, vocab_size: int) -> float:
    return n_tokens + PSEUDO_COUNT * (vocab_size + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's tokens, pre-aggregating in a bounded buffer before the shuffle."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        hashes, counts = map(np.concatenate, zip(*partial_counts))
        tokens, inverse = np.unique(hashes, return_inverse=True)
        sums = np.bincount(inverse, counts).astype(np.int64)
        return pa.table({"token": tokens, "count": sums}).to_batches(1 << 16)

    buffer = []
    for texts in iter_partition_text_batches(batches):
        words = Words.of(texts).with_ends()
        buffer.append((words.hashes(), np.bincount(words.ids)))
        if sum(len(hashes) for hashes, _ in buffer) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _find_rare_count_threshold(counts: DataFrame, max_frequent_tokens: int) -> int:
    """Return the smallest count exceeded by at most ``max_frequent_tokens`` tokens.

    The threshold is at least 1, so tokens seen only once are always rare.
    """
    histogram = counts.groupBy(F.col("count").alias("times")).count()
    top = histogram.orderBy(F.desc("times")).limit(max_frequent_tokens + 1).toArrow()
    exceeds_limit = np.cumsum(top["count"].to_numpy()) > max_frequent_tokens
    return int(top["times"].to_numpy()[exceeds_limit].max(initial=1))


def _train_round(
    docs: DataFrame, frequent: FrequentTokens, initial_model: MaxEnt
) -> MaxEnt:
    """Update each weight row by the mean of the per-task deltas, weighted by visit count."""

    def compute_weighted_deltas(text_batches: Iterator[pa.Array]) -> np.ndarray:
        model = initial_model.copy()
        for texts in text_batches:
            words = Words.of(texts).with_ends()
            model.learn(frequent.ranks(words.hashes()).take(words.ids), words.bounds)
        deltas = np.empty((*initial_model.visits.shape, BRANCHES + 1), np.float32)
        deltas[..., -1] = model.visits - initial_model.visits
        np.subtract(model.weights, initial_model.weights, out=deltas[..., :-1])
        deltas[..., :-1] *= deltas[..., -1:]
        return deltas

    shape = (initial_model.visits.size, BRANCHES + 1)
    sums = sum_partition_arrays(
        docs,
        compute_weighted_deltas,
        shape,
        _serialize_weight_updates,
        _deserialize_weight_updates,
    )
    weights, visits = np.split(
        sums.reshape(*initial_model.visits.shape, -1), [BRANCHES], axis=-1
    )
    weights /= np.maximum(visits, 1)
    weights += initial_model.weights
    return replace(
        initial_model, weights=weights, visits=initial_model.visits + visits[..., 0]
    )


def _serialize_weight_updates(rows: np.ndarray) -> bytes:
    """Serialize updates as mean deltas, which fit in float16, unlike their weighted sums."""
    packed = np.empty(len(rows), _WEIGHT_UPDATE_DTYPE)
    packed["mean"], packed["visits"] = (
        rows[:, :-1] / np.maximum(rows[:, -1:], 1),
        rows[:, -1],
    )
    return packed.tobytes()


def _deserialize_weight_updates(data: bytes) -> np.ndarray:
    packed = np.frombuffer(data, _WEIGHT_UPDATE_DTYPE)
    visits = packed["visits"].astype(np.float64)[:, None]
    return np.hstack([packed["mean"] * visits, visits])


def _compute_partial_scores(
    texts: pa.Array, frequent: FrequentTokens, context_model: MaxEnt
) -> pa.Array:
    """Compute each text's score terms that need no join, and list the rare tokens to look up."""
    words = Words.of(texts).with_ends()
    hashes, starts = words.hashes(), words.bounds[:-1]
    ranks = frequent.ranks(hashes).take(words.ids)
    log_gains = context_model.log_gains(ranks, words.bounds) / math.log(10)
    rare_idx = np.flatnonzero(ranks == frequent.rare_rank)
    columns = [
        words.lengths,
        np.add.reduceat(frequent.log_counts.take(ranks), starts),
        np.add.reduceat(log_gains, starts),
        pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, words.bounds), hashes[words.ids[rare_idx]]
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PARTIAL_SCORES_TYPE))
