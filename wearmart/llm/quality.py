"""Filter out text whose compression ratio is too low or too high for prose.

Repetitive text compresses far better than prose with Zstandard, and encoded or random data far
worse. Short texts compress worse than long ones, so the accepted range depends on the length.
Fixed-size chunks are also checked, since the two defects can cancel out over a whole document. The
lower bounds can be calibrated to a corpus at the cost of one extra scan. No text is shuffled.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from statistics import median

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, when

from wearmart.llm.batches import map_rows
from wearmart.llm.corpus import pack_rows, unpack_rows, utf8_bytes

# (text length in bytes, min compression ratio, max compression ratio). The bounds leave a margin
# around prose in alphabetic scripts and are interpolated between lengths.
PROSE_BANDS = (
    (16, 0.60, 2.00),
    (64, 0.45, 1.30),
    (256, 0.35, 1.05),
    (512, 0.32, 0.88),
    (1024, 0.28, 0.78),
    (4096, 0.24, 0.72),
    (16384, 0.20, 0.64),
    (65536, 0.17, 0.58),
)

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 5
_COMPRESSION_LEVEL = 3

# Calibration bins lengths in steps of 0.5 on a log2 scale, starting at 256 bytes, and rounds ratios
# to thousandths. A bin needs _MIN_DOCUMENTS documents to use its own quartiles, and is smoothed
# with _NEIGHBOURS bins on either side.
_LENGTH_CLASSES = range(16, 63)
_RATIO_STEPS = 1000
_MIN_DOCUMENTS = 30
_NEIGHBOURS = 2

# Minimum interquartile range relative to the fitted curve, since small samples can agree by chance.
_MIN_SPREAD = 0.02

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIO_COLUMNS = (
    "compression_ratio",
    "least_ratio",
    "greatest_ratio",
    "odd_chunk_share",
)
_METRICS_SCHEMA = ", ".join(
    [*(f"{n} long" for n in _COUNT_COLUMNS), *(f"{n} double" for n in _RATIO_COLUMNS)]
)

_quantile = partial(np.quantile, method="inverted_cdf")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base word rules and for document and chunk compression ratios."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3


def calibrate_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), iqr_multiplier: float = 2.0
) -> QualityRules:
    """Return the rules with each length's lower bound raised to the corpus's outlier threshold.

    The threshold is ``iqr_multiplier`` interquartile ranges below the first quartile. Sparse or
    empty length bins fall back to a curve fitted across all lengths. Each bound's offset from that
    curve is the median over neighbouring bins, so a large group of duplicates cannot determine it.
    Writing systems compress differently, so calibrate each one separately.
    """
    profiler = _TextProfiler(rules)
    length = F.length(utf8_bytes("text"))
    binned = docs.filter(length >= 2 ** (_LENGTH_CLASSES.start / 2)).select(
        F.round(2 * log2(length)).alias("length_class"),
        F.round(
            _RATIO_STEPS * map_rows(profiler.ratio, "double", utf8_bytes("text"))
        ).alias("ratio"),
    )
    histogram = np.array(binned.groupBy(binned.columns).count().collect()).reshape(
        -1, 3
    )
    if not len(histogram):
        return rules
    fitted_bound = _fit_lower_limit_curve(histogram, profiler, iqr_multiplier)

    def estimate_lower_bound(length_bin: int) -> float:
        _, ratios, counts = histogram[histogram[:, 0] == length_bin].T
        if counts.sum() < _MIN_DOCUMENTS:
            return fitted_bound(length_bin)
        q1, q3 = _quantile(ratios, [0.25, 0.75], weights=counts)
        return float(q1 - iqr_multiplier * (q3 - q1)) / _RATIO_STEPS

    bands = [band for band in rules.bands if band[0] < 2 ** (_LENGTH_CLASSES.start / 2)]
    for bin_id in _LENGTH_CLASSES:
        min_ratio, max_ratio = profiler.band(size := round(2 ** (bin_id / 2)))
        nearby_bins = range(bin_id - _NEIGHBOURS, bin_id + _NEIGHBOURS + 1)
        offset = median(estimate_lower_bound(b) - fitted_bound(b) for b in nearby_bins)
        bands.append((size, max(min_ratio, fitted_bound(bin_id) + offset), max_ratio))
    return replace(rules, bands=tuple(bands))


def assess_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Add quality metrics, ``base_failed``, ``kept`` and a rejection ``reason`` to each document.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a five-word window that occurs more than once;
    - ``compression_ratio``, and ``odd_chunk_share``, the fraction of chunks outside their bounds.

    If no rules are given, they are calibrated on ``docs``. Null or empty text has zero counts and
    a null ratio, and is rejected as too short. IDs are ignored, and identical texts get identical
    results.
    """
    rules = rules or calibrate_rules(docs)
    profiled = pack_rows(
        docs,
        measures=map_rows(
            _TextProfiler(rules).measure, _METRICS_SCHEMA, utf8_bytes("text")
        ),
    )
    metrics = col("measures")
    too_short = metrics.n_words < rules.min_words
    too_many_repeats = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(metrics.compression_ratio < metrics.least_ratio, "repetitive")
        .when(metrics.compression_ratio > metrics.greatest_ratio, "incompressible")
        .when(metrics.odd_chunk_share > rules.max_odd_chunk_share, "odd_chunks")
    )
    return unpack_rows(
        profiled,
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=too_short | too_many_repeats,
        kept=reason.isNull(),
        reason=reason,
        compression_ratio=metrics.compression_ratio,
        odd_chunk_share=metrics.odd_chunk_share,
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return unpack_rows(
        assess_quality(pack_rows(docs, text=col("text")), rules).filter("kept")
    )


class _TextProfiler:
    """Computes text quality metrics within a task, reusing one compressor."""

    def __init__(self, rules: QualityRules) -> None:
        lengths, self._least, self._greatest = np.array(sorted(rules.bands)).T
        self._log_lengths = np.log(lengths)
        self._chunk_bytes = rules.chunk_bytes
        self._chunk_band = self.band(rules.chunk_bytes)

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_content_size=False)

    def measure(self, text: bytes) -> tuple:
        """Return the counts and ratios in ``_METRICS_SCHEMA`` order."""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts = (
            len(words),
            len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_words_in_repeats(words),
        )
        if not text:
            return (*counts, None, None, None, 0.0)
        return (
            *counts,
            self.ratio(text),
            *self.band(len(text)),
            self._odd_chunk_share(text),
        )

    def ratio(self, text: bytes) -> float:
        """Return compressed size divided by uncompressed size. The text must not be empty."""
        return len(self._compressor.compress(text)) / len(text)

    def band(self, length: int) -> tuple[float, float]:
        """Return the minimum and maximum accepted compression ratios for a text length."""
        log_length = np.log(length)
        knots = self._log_lengths
        return np.interp(log_length, knots, self._least), np.interp(
            log_length, knots, self._greatest
        )

    def _odd_chunk_share(self, text: bytes) -> float:
        """Return the fraction of chunks whose compression ratio is out of bounds.

        The last chunk is aligned to the end of the text, so all chunks share one size and range.
        """
        size, (min_ratio, max_ratio) = self._chunk_bytes, self._chunk_band
        if len(text) <= size:
            return 0.0
        starts = [*range(0, len(text) - size, size), len(text) - size]
        ratios = (self.ratio(text[start : start + size]) for start in starts)
        return sum(not min_ratio <= ratio <= max_ratio for ratio in ratios) / len(
            starts
        )


def _fit_lower_limit_curve(
    histogram: np.ndarray, profiler: _TextProfiler, iqr_multiplier: float
) -> Callable[[int], float]:
    """Fit the lower bound as a function of length bin, given (length bin, ratio, count) rows.

    The expected ratio is linear in 1 / sqrt(length), so it levels off for long texts. Its slope is
    the median pairwise slope between bins (Theil-Sen), capped at the slope of the upper bound.
    Bins are weighted by their number of distinct ratios, so duplicates add no weight.
    """

    def inv_sqrt_length(length_bin: np.ndarray | int) -> np.ndarray:
        return 2 ** (-np.maximum(length_bin, _LENGTH_CLASSES.start) / 4)

    ratios = histogram[:, 1] / _RATIO_STEPS
    counts = histogram[:, 2]
    bins, bin_index, distinct_counts = np.unique(
        histogram[:, 0], return_inverse=True, return_counts=True
    )
    bin_weights = np.minimum(distinct_counts, _MIN_DOCUMENTS)
    x = inv_sqrt_length(bins)
    weights = counts * (bin_weights / np.bincount(bin_index, counts))[bin_index]
    bin_masks = (bin_index == index for index in range(len(bins)))
    medians = np.array(
        [_quantile(ratios[mask], 0.5, weights=counts[mask]) for mask in bin_masks]
    )

    first_bin = _LENGTH_CLASSES[0]
    last_bin = _LENGTH_CLASSES[-1]
    first_upper, last_upper = (
        profiler.band(2 ** (bin_id / 2))[1] for bin_id in (first_bin, last_bin)
    )
    slope, max_slope = 0.0, (first_upper - last_upper) / inv_sqrt_length(first_bin)
    if len(bins) > 1:
        i, j = np.triu_indices(len(bins), 1)
        slopes = (medians[i] - medians[j]) / (x[i] - x[j])
        slope = np.clip(
            _quantile(slopes, 0.5, weights=bin_weights[i] * bin_weights[j]),
            0,
            max_slope,
        )
    intercept = _quantile(medians - slope * x, 0.5, weights=bin_weights)

    def predict_ratio(length_bin: np.ndarray | int) -> np.ndarray:
        return np.maximum(
            intercept + slope * inv_sqrt_length(length_bin), 1 / _RATIO_STEPS
        )

    q1, q3 = _quantile(
        ratios / predict_ratio(bins)[bin_index], [0.25, 0.75], weights=weights
    )
    scale = q1 - iqr_multiplier * max(q3 - q1, _MIN_SPREAD)
    return lambda length_bin: float(scale * predict_ratio(length_bin))


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(_WINDOW_WORDS)), strict=False)
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams))
    return np.count_nonzero(np.convolve(counts > 1, np.ones(_WINDOW_WORDS, bool)))
