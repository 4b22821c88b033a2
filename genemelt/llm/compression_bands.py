"""Fit the expected range of compression ratios in a corpus, by text length and script.

Spark aggregates the ratios into a histogram whose size is independent of the number of texts. A
band is the median ratio of a length bucket, plus or minus a multiple of its spread. Scripts compress
differently depending on their bytes per letter (*width*), so bands are fitted separately per width.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of (text length in bytes, min ratio, max ratio), interpolated on a log scale.
type Limits = tuple[tuple[int, float, float], ...]

MIN_TEXTS = 30

_BUCKETS_PER_DOUBLING = 2
_FADE_DOUBLINGS = 2
_RATIO_STEPS = 2000
_CHUNK_BUCKET = -1
# A text's weight is split across its chunks. Integer weights make the sums order-independent.
_TEXT_WEIGHT = 1 << 20
_IQR_PER_SD = 1.349
# Minimum lower and upper spreads, as fractions of the median. Accents, numbers and addresses give
# prose a long upper tail that the quartiles do not capture.
_MIN_SPREADS = np.array([0.015, 0.035])
# Shorter prose is often stored uncompressed, so its ratio cannot distinguish it from noise.
_MIN_COMPRESSIBLE_BYTES = 128


@dataclass(frozen=True)
class Bands:
    """Default ``outer`` limits for prose, and tighter ``fitted`` ones keyed by (width, is_chunk).

    Fitted limits are rows of (log2 length, low, high). Low and high are fractions of the outer
    upper limit, which removes most of the length trend within a bucket.
    """

    outer: Limits
    fitted: dict[tuple[int, bool], np.ndarray]

    def limits(
        self, lengths: np.ndarray, widths: np.ndarray, chunks: bool = False
    ) -> np.ndarray:
        """Return the min and max ratios, blending into ``outer`` outside the fitted lengths."""
        log_lengths = np.log2(np.maximum(lengths, 1))
        outer_lengths, *outer_ratios = zip(*self.outer)
        limits = np.array(
            [
                np.interp(log_lengths, np.log2(outer_lengths), limit)
                for limit in outer_ratios
            ]
        )
        for width in np.unique(widths):
            if (fitted := self.fitted.get((width, chunks))) is None:
                continue
            (knots, *fractions), width_mask = fitted.T, widths == width
            x, outer_limits = log_lengths[width_mask], limits[:, width_mask]
            fitted_limits = np.clip(
                [
                    np.interp(x, knots, fraction) * outer_limits[1]
                    for fraction in fractions
                ],
                *outer_limits,
            )
            fitted_limits[1] = np.where(
                lengths[width_mask] < _MIN_COMPRESSIBLE_BYTES,
                outer_limits[1],
                fitted_limits[1],
            )
            blend_weight = np.minimum(
                abs(x - np.clip(x, knots[0], knots[-1])) / _FADE_DOUBLINGS, 1
            )
            limits[:, width_mask] = fitted_limits + blend_weight * (
                outer_limits - fitted_limits
            )
        return limits

    def of(self, length: Column, width: Column, chunks: bool = False) -> Column:
        """Return ``limits`` as a struct column with ``low`` and ``high`` fields."""

        def compute_limits(lengths: pa.Array, widths: pa.Array) -> pa.Array:
            limits = self.limits(lengths.to_numpy(), widths.to_numpy(), chunks)
            return pa.StructArray.from_arrays(list(limits), ["low", "high"])

        return F.arrow_udf(
            compute_limits, "low double, high double"
        ).asNondeterministic()(length, width)


def fit_bands(
    texts_df: DataFrame, outer: Limits, chunk_bytes: int, num_deviations: float
) -> Bands:
    """Fit bands to all rows whose compression ratio is within the ``outer`` limits.

    ``texts_df`` must have ``n_bytes, width, compression_ratio, chunk_ratios``. Buckets with fewer
    than ``MIN_TEXTS`` texts have no reliable spread and are interpolated from their neighbours.
    """
    band = F.col("band")
    ratio = F.col("compression_ratio")
    default_bands = Bands(outer, {})
    inliers_df = texts_df.withColumn(
        "band", default_bands.of(F.col("n_bytes"), F.col("width"))
    ).where(ratio.between(band["low"], band["high"]))
    max_chunk_ratio = default_bands.limits(np.array([chunk_bytes]), np.ones(1))[
        1
    ].item()

    def build_entry(bucket: Column, fraction: Column, num_parts: Column) -> Column:
        step = F.round(fraction * _RATIO_STEPS)
        weight = F.ceil(_TEXT_WEIGHT / num_parts)
        return F.struct(
            bucket.alias("bucket"), step.alias("step"), weight.alias("weight")
        )

    bucket = F.floor(F.log2("n_bytes") * _BUCKETS_PER_DOUBLING).cast("int")
    text_entry = build_entry(bucket, ratio / band["high"], F.lit(1))
    chunk_entries = F.transform(
        "chunk_ratios",
        lambda chunk_ratio: build_entry(
            F.lit(_CHUNK_BUCKET), chunk_ratio / max_chunk_ratio, F.size("chunk_ratios")
        ),
    )
    entries_df = inliers_df.select(
        "width", F.inline(F.concat(F.array(text_entry), chunk_entries))
    )
    histogram_df = entries_df.groupBy("width", "bucket", "step").agg(
        F.sum("weight").alias("weight")
    )
    histogram_pdf = histogram_df.toArrow().to_pandas().sort_values("step")
    bucket_weights = histogram_pdf.groupby(["width", "bucket"]).weight.transform("sum")
    histogram_pdf = histogram_pdf[bucket_weights >= MIN_TEXTS * _TEXT_WEIGHT]
    groups = histogram_pdf.groupby(
        [histogram_pdf.width, histogram_pdf.bucket == _CHUNK_BUCKET]
    )
    return Bands(
        outer,
        {key: _fit_knots(group, chunk_bytes, num_deviations) for key, group in groups},
    )


def _fit_knots(
    histogram_pdf: pd.DataFrame, chunk_bytes: int, num_deviations: float
) -> np.ndarray:
    """Fit limits for each bucket, widening them where a small sample makes the spread uncertain."""
    bucket_stats = []
    for bucket, group in histogram_pdf.groupby("bucket"):
        fractions = group.step.to_numpy() / _RATIO_STEPS
        q1, median, q3 = np.quantile(
            fractions,
            [0.25, 0.5, 0.75],
            weights=group.weight.to_numpy(),
            method="inverted_cdf",
        )
        spread = (q3 - q1) / _IQR_PER_SD
        uncertainty_factor = 1 + 2 / np.sqrt(group.weight.sum() / _TEXT_WEIGHT)
        midpoint = (bucket + 0.5) / _BUCKETS_PER_DOUBLING
        log_length = np.log2(chunk_bytes) if bucket == _CHUNK_BUCKET else midpoint
        bucket_stats.append((log_length, median, spread, uncertainty_factor))
    log_lengths, medians, spreads, uncertainty_factors = np.transpose(bucket_stats)
    medians = _median_filter(medians)
    spreads = np.maximum(spreads, _median_filter(spreads))
    lower_margins, upper_margins = (
        num_deviations
        * uncertainty_factors
        * np.maximum(spreads, np.outer(_MIN_SPREADS, medians))
    )
    return np.column_stack(
        [log_lengths, medians - lower_margins, medians + upper_margins]
    )


def _median_filter(values: np.ndarray) -> np.ndarray:
    """Apply a three-point median filter to smooth out buckets dominated by near-duplicates."""
    padded = np.pad(values, 1, "edge")
    return np.median([padded[:-2], values, padded[2:]], axis=0)
