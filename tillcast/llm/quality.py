"""Quality filtering with adaptive thresholds per language and source.

Long words are normal in some languages and symbols in some sources, so no single cutoff works. Each signal's distribution
is sketched per language and source, and a document is rejected if any signal is outside its group's Tukey fences.
Unlike a fixed percentile, these fences reject nothing from an entirely clean group, and they are robust as long as
less than a quarter of a group has the same defect.

Signals are ratios of counts, compared on a square-root scale where any count has a standard deviation of about 0.5.
The sketches use the Anscombe transform, which adds 3/8 to the count. Even a group with no symbols therefore has a
nonzero interquartile range (IQR) reflecting the uncertainty due to its text lengths, so fences need no fixed margin.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import quantile_sketch
from tillcast.llm.corpus import unique_column_name
from tillcast.llm.quality_signals import text_counts
from tillcast.operators.lookups import broadcast_if_small
from tillcast.workspace import materialize

GROUP = ("lang", "source")

# Base rules: always reject documents with fewer words, or with a higher percentage of words in repeated passages.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Noise tolerance: a count's square root must be beyond a fence by more than this (two standard deviations).
CHANCE = 1.0


class Signal(NamedTuple):
    """A quality signal defined as the ratio of two counts, ``part / whole``."""

    part: str
    whole: str
    low_is_bad: bool = False

    def root(self, counts: Column, added: float = 0.0, shift: float = 0.0) -> Column:
        """Return the adjusted square root of the ratio: ``(sqrt(part + added) + shift) / sqrt(whole)``."""
        return F.try_divide(
            F.sqrt(counts[self.part] + added) + shift, F.sqrt(counts[self.whole])
        )


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", low_is_bad=True),
    "symbol_share": Signal("n_symbols", "word_chars"),
    "capital_share": Signal("n_capitals", "word_chars"),
    "dup_line_share": Signal("n_dup_lines", "n_lines"),
    "stutter_share": Signal("n_stutters", "n_words"),
}


@dataclass(frozen=True)
class QualitySettings:
    """Settings for fitting thresholds. Each fence is ``reach`` times the IQR beyond the nearer quartile.

    Each group's sketch is smoothed with its language's sketch as a prior weighted as ``prior_docs`` documents, and each
    language's with the corpus's. Every document affects its group's fences, and smaller groups rely more on the prior.
    """

    reach: float = 3.0
    prior_docs: float = 15.0


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", *GROUP, text_counts(docs.sparkSession).alias("counts"))
    )


def _build_sketches(doc_counts: DataFrame) -> DataFrame:
    sqrt_ratios = F.array(
        *[signal.root(F.col("counts"), added=3 / 8) for signal in SIGNALS.values()]
    )
    signals = F.explode(F.map_from_arrays(F.lit(list(SIGNALS)), sqrt_ratios)).alias(
        "signal", "value"
    )
    values = doc_counts.filter(~_fails_base_rules(F.col("counts"))).select(
        *GROUP, signals
    )
    return quantile_sketch.sketch(values, F.col("value"), [*GROUP, "signal"])


def signal_sketches(docs: DataFrame) -> DataFrame:
    """Build a storable, mergeable sketch per ``lang, source, signal`` from documents that pass the base rules."""
    return _build_sketches(_compute_text_counts(docs))


def fit_thresholds(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Fit ``lang, source, signal, low, high`` ratio thresholds from one or more unioned :func:`signal_sketches` results."""
    group_keys = [*GROUP, "signal"]
    lang_keys = ["lang", "signal"]
    by_group = materialize(quantile_sketch.merge(sketches, group_keys))
    overall = quantile_sketch.merge(by_group, ["signal"])
    by_lang = quantile_sketch.merge(by_group, lang_keys)
    prior = quantile_sketch.blend(
        by_lang, lang_keys, overall, ["signal"], settings.prior_docs
    )
    smoothed = quantile_sketch.blend(
        by_group, group_keys, prior, lang_keys, settings.prior_docs
    )
    quartiles = quantile_sketch.quantiles(
        smoothed, group_keys, {"lower": 0.25, "upper": 0.75}
    )

    margin = settings.reach * (F.col("upper") - F.col("lower"))
    has_lower_bound = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.low_is_bad]
    )
    low = F.when(has_lower_bound, F.greatest(F.col("lower") - margin, F.lit(0)))
    high = F.col("upper") + margin
    return quartiles.select(*group_keys, (low**2).alias("low"), (high**2).alias("high"))


def _with_fences(rows: DataFrame, thresholds: DataFrame, name: str) -> DataFrame:
    """Join each row to its group's signal-to-fence map. In a shuffle join, adaptive execution splits skewed groups."""
    fences = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    )
    group_col = unique_column_name(rows, "group")
    group_fences = broadcast_if_small(
        thresholds.groupBy(F.struct(*GROUP).alias(group_col)).agg(fences.alias(name))
    )
    return rows.join(group_fences, F.struct(*GROUP) == F.col(group_col), "left").drop(
        group_col
    )


def _find_outliers(counts: Column, fences: Column) -> Column:
    def is_outlier(signal: Signal, fence: Column) -> Column:
        lower_bound, upper_bound = (
            signal.root(counts, shift=shift) for shift in (-CHANCE, CHANCE)
        )
        return (upper_bound < F.sqrt(fence["low"])) | (
            lower_bound > F.sqrt(fence["high"])
        )

    return F.array_compact(
        F.array(
            *[
                F.when(is_outlier(signal, fences[name]), name)
                for name, signal in SIGNALS.items()
            ]
        )
    )


def _passes_quality_checks(counts: Column, fences: Column) -> Column:
    return ~_fails_base_rules(counts) & (F.size(_find_outliers(counts, fences)) == 0)


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed`` and ``kept`` flags, and ``outliers`` (signal names).

    A null language or source forms its own group. Null and empty texts fail the base rules. Duplicate rows each count
    and get the same result. A value exactly on a fence is kept, and empty input yields no rows. Texts are read once.
    """
    doc_counts = _compute_text_counts(docs)
    counts = F.col("counts")
    fences = F.col("fences")
    return _with_fences(
        doc_counts, fit_thresholds(_build_sketches(doc_counts), settings), "fences"
    ).select(
        "doc_id",
        "counts.*",
        _fails_base_rules(counts).alias("base_failed"),
        _passes_quality_checks(counts, fences).alias("kept"),
        _find_outliers(counts, fences).alias("outliers"),
    )


def drop_poor(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with columns unchanged. Texts are read twice to avoid a shuffle.

    With precomputed ``thresholds``, texts are read once, and groups without thresholds are subject only to the base rules.
    """
    thresholds = (
        fit_thresholds(signal_sketches(docs)) if thresholds is None else thresholds
    )
    counts_col = unique_column_name(docs, "counts")
    fences_col = unique_column_name(docs, "fences")
    joined = _with_fences(
        docs.withColumn(counts_col, text_counts(docs.sparkSession)),
        thresholds,
        fences_col,
    )
    return joined.filter(
        _passes_quality_checks(F.col(counts_col), F.col(fences_col))
    ).drop(counts_col, fences_col)
