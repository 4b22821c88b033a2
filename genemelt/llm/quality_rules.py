"""Rules that reject text which is too short, too repetitive, or too random to be prose.

The compression ratio of prose lies within a narrow band. Repetitive text falls below it and noise
above it. The band varies with language and with length (longer texts compress better), so it is
fitted to the corpus.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genemelt.functions.names import unused_column_name
from genemelt.llm.batches import map_texts
from genemelt.llm.columns import with_struct_fields
from genemelt.llm.compression_bands import Limits, fit_bands
from genemelt.sources.scratch import checkpoint

SYMBOLS = b"#*$%&|<>"

# (text size in bytes, min ratio, max ratio) for prose, as compressed size over raw size at
# zstandard level 3. These outer bands allow for scripts with two or three bytes per character.
PROSE_BANDS = (
    (16, 0.80, 2.00),
    (64, 0.50, 1.30),
    (256, 0.38, 1.05),
    (1024, 0.28, 0.78),
    (4096, 0.22, 0.68),
    (16384, 0.17, 0.62),
    (262144, 0.10, 0.57),
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    dict.fromkeys((*_COUNT_FIELDS, "n_bytes", "width"), pa.int64())
    | {"compression_ratio": pa.float64(), "chunk_ratios": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A compression ratio must lie within ``bands``, and within ``max_deviations`` robust standard
    deviations of the corpus median for texts of similar length and script.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: Limits = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 25
    max_deviations: float = 4.0


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), keep_text: bool = True
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each full ``text``, without shuffling text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one) and ``n_repeat_words`` (words covered by a repeated n-gram) are counts.
    ``base_failed`` flags texts with too few words (including null or empty texts) or too many
    repeated words. Any other text is ``kept`` if its ``compression_ratio`` is within its band and
    the share of outlier chunks (``n_odd_chunks`` of ``n_chunks``) is within the limit. ``reason``
    names the first rule that failed.

    The bands are fitted to all distinct texts that pass the base rules, most of which must be
    prose. Fitting takes an extra pass. If ``keep_text`` is false, the metrics are checkpointed and
    computed only once.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        return pa.array(
            [
                _compute_text_metrics(text, rules, compressor)
                for text in texts.to_pylist()
            ],
            _METRICS_TYPE,
        )

    temp_cols = [
        unused_column_name(docs.columns, name)
        for name in ("measures", "band", "chunk_band")
    ]
    metrics, band, chunk_band = map(F.col, temp_cols)
    metrics_df = docs.withColumn(
        temp_cols[0], map_texts(compute_metrics, _METRICS_TYPE)
    )
    metrics_df = metrics_df.withColumn(
        temp_cols[0], metrics.withField("digest", F.xxhash64("text"))
    )
    if not keep_text:
        metrics_df = checkpoint(metrics_df.drop("text"))

    too_few_words, too_many_repeats = _evaluate_base_rules(metrics, rules)
    passing_df = (
        metrics_df.where(~too_few_words & ~too_many_repeats)
        .select(f"{temp_cols[0]}.*")
        .drop(*_COUNT_FIELDS)
    )
    bands = fit_bands(
        passing_df.distinct(), rules.bands, rules.chunk_bytes, rules.max_deviations
    )
    with_bands_df = metrics_df.withColumns(
        {
            temp_cols[1]: bands.of(metrics["n_bytes"], metrics["width"]),
            temp_cols[2]: bands.of(
                F.lit(rules.chunk_bytes), metrics["width"], chunks=True
            ),
        }
    )
    return with_struct_fields(
        with_bands_df, _build_verdict(metrics, band, chunk_band, rules)
    ).drop(*temp_cols)


def _compute_text_metrics(
    text: bytes, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> dict:
    def compute_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data)

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_bytes = b"".join(words)
    num_chars = len(word_bytes.translate(None, _CONTINUATION_BYTES))
    return {
        "n_words": len(words),
        "word_chars": num_chars,
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "n_bytes": len(text),
        "width": round(len(word_bytes) / num_chars) if num_chars else 1,
        "compression_ratio": compute_ratio(text) if text else None,
        "chunk_ratios": list(
            map(compute_ratio, _split_chunks(text, rules.chunk_bytes))
        ),
    }


def _evaluate_base_rules(metrics: Column, rules: QualityRules) -> tuple[Column, Column]:
    """Return boolean columns that flag too few words and too many repeated words."""
    num_words = metrics["n_words"]
    num_repeated = metrics["n_repeat_words"]
    return (
        num_words < rules.min_words,
        100 * num_repeated > rules.max_repeat_percent * num_words,
    )


def _build_verdict(
    metrics: Column, band: Column, chunk_band: Column, rules: QualityRules
) -> Column:
    ratio = metrics["compression_ratio"]
    chunk_ratios = metrics["chunk_ratios"]
    outliers = F.filter(
        chunk_ratios,
        lambda chunk_ratio: ~chunk_ratio.between(chunk_band["low"], chunk_band["high"]),
    )
    too_few_words, too_many_repeats = _evaluate_base_rules(metrics, rules)
    reason = (
        F.when(too_few_words, "few_words")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < band["low"], "repetitive")
        .when(ratio > band["high"], "incompressible")
        .when(
            100 * F.size(outliers) > rules.max_odd_chunk_percent * F.size(chunk_ratios),
            "odd_chunks",
        )
    )
    fields = {name: metrics[name] for name in _COUNT_FIELDS} | {
        "base_failed": too_few_words | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
        "compression_ratio": ratio,
        "n_chunks": F.size(chunk_ratios).cast("long"),
        "n_odd_chunks": F.size(outliers).cast("long"),
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _split_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text into chunks of exactly ``size`` bytes; the last may overlap the previous one.

    Return an empty list if the text is shorter than ``size``.
    """
    starts = range(0, len(text), size) if len(text) >= size else ()
    return [text[min(start, len(text) - size) : start + size] for start in starts]


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by an n-gram that occurs more than once.

    Only n-grams with a duplicate hash are compared word by word, to limit memory use on long texts.
    """
    hashes = np.fromiter(
        map(hash, zip(*(words[i:] for i in range(ngram_size)))), np.int64
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[i : i + ngram_size]) for i in candidates)
    starts = [i for i in candidates if counts[tuple(words[i : i + ngram_size])] > 1]
    return int(np.minimum(np.diff([*starts, len(words)]), ngram_size).sum())
