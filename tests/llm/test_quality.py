"""Test quality signals against a Python reference, sketches against exact quantiles, and thresholds on synthetic outliers."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    rows_equal,
    split_words,
)
from tillcast.llm import jobs, quality, quantile_sketch
from tillcast.llm.corpus import read_labels
from tillcast.llm.quality_signals import COUNT_FIELDS, count_block
from tillcast.session import create_small_dataframe
from tillcast.workspace import materialize


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols, capitals = (
        len(re.findall(pattern, chars)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    adjacent_repeats = sum(
        word == next_word for word, next_word in zip(words, words[1:])
    )
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(chars),
        symbols,
        dup_lines,
        len(repeated_positions),
        len(lines),
        capitals,
        adjacent_repeats,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a b c d ", "É#", "B", "\n", "\r", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    assert [
        tuple(row.values()) for row in count_block(pa.array(texts)).to_pylist()
    ] == list(map(plain_counts, texts))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_evaluated_and_filter_matches_verdicts(spread_out, rows):
    docs = documents(spread_out, rows)
    verdicts = quality.evaluate_quality(docs).collect()
    assert rows_equal(
        [row[: 1 + len(COUNT_FIELDS)] for row in verdicts],
        [(row[0], *plain_counts(row[1])) for row in rows],
    )
    assert all(row.kept != row.base_failed == (row.n_words < 20) for row in verdicts)
    retained_ids = {row.doc_id for row in verdicts if row.kept}
    assert rows_equal(
        quality.drop_poor(docs).collect(),
        [row for row in docs.collect() if row.doc_id in retained_ids],
    )


def test_outliers_are_detected_per_group(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", " * ")

    def make_long_word_text(seed):
        return prose(
            seed, syllables=("kalomin", "nesutar", "rivedop", "dopakal", "minesut")
        )

    groups = [
        (prose, "en", "news"),
        (prose, "en", "blogs"),
        (make_symbol_heavy_text, "de", "lists"),
        (make_long_word_text, "fi", None),
    ]
    rows = [
        (100 * i + n, make_text(n), lang, source)
        for i, (make_text, lang, source) in enumerate(groups)
        for n in range(60)
    ]
    outlier_texts = {
        "symbol_share": make_symbol_heavy_text(1),
        "word_length": make_long_word_text(1),
        "capital_share": prose(1).upper(),
        "stutter_share": " ".join(word for word in prose(1).split() for _ in range(3)),
        "dup_line_share": "".join(
            f"{word}\nbuy now\n" * 2 for word in prose(1).split()
        ),
    }
    rows += [
        (-1 - i, text, "en", "news") for i, text in enumerate(outlier_texts.values())
    ]
    rows += [
        (-10, make_symbol_heavy_text(2), "en", "tiny"),
        (-11, make_symbol_heavy_text(2), "de", "tiny"),
    ]
    rejected = collect_by_key(
        quality.evaluate_quality(documents(spark, rows)).filter("NOT kept"),
        "doc_id",
        "outliers",
    )
    assert set(rejected) == {-1, -2, -3, -4, -5, -10}
    assert all(signal in rejected[-1 - i] for i, signal in enumerate(outlier_texts))


def reference_verdicts(rows):
    """Return ``(base_failed, kept)`` by document ID, using weighted quartiles of the quantized per-document signals."""
    counts = {row[0]: dict(zip(COUNT_FIELDS, plain_counts(row[1]))) for row in rows}
    base_failed = {
        doc_id: c["n_words"] < 20 or 100 * c["n_repeat_words"] > 30 * c["n_words"]
        for doc_id, c in counts.items()
    }
    ids, _, langs, sources = map(
        np.array, zip(*[row for row in rows if not base_failed[row[0]]])
    )
    gamma = 1.01 / 0.99
    passed = {doc_id: not base_failed[doc_id] for doc_id in counts}
    for numerator, denominator, reject_low in quality.SIGNALS.values():
        numerators, denominators = (
            np.array([counts[doc_id][name] for doc_id in ids])
            for name in (numerator, denominator)
        )
        values = (
            2
            * gamma
            ** np.ceil(
                np.log((numerators + 3 / 8) / denominators) / 2 / math.log(gamma)
            )
            / (gamma + 1)
        )
        for doc_id, lang, source, sqrt_count, scale in zip(
            ids, langs, sources, numerators**0.5, denominators**0.5
        ):
            prior = (langs == lang) + 15 / len(ids)
            weights = ((langs == lang) & (sources == source)) + 15 * prior / prior.sum()
            q1, q3 = np.quantile(
                values, [0.25, 0.75], weights=weights, method="inverted_cdf"
            )
            is_low = reject_low and (sqrt_count + 1) / scale < q1 - 3 * (q3 - q1)
            passed[doc_id] &= not (
                is_low or (sqrt_count - 1) / scale > q3 + 3 * (q3 - q1)
            )
    return {doc_id: (base_failed[doc_id], passed[doc_id]) for doc_id in counts}


def test_verdicts_match_reference_across_quality_levels(spread_out):
    texts = [prose(n, 20 + 7 * n % 200) for n in range(173)]
    texts += [prose(n, 90).replace(" ", " # ", n) for n in range(14)]
    texts += [
        f"{prose(n, 15)} {prose(99 + n, 66 + n)} {prose(n, 15)}" for n in range(1, 9)
    ]
    rows = [
        (n, text, ["en", "de"][n % 2], ["news", "news", "forum"][n % 3])
        for n, text in enumerate(texts)
    ]
    actual = collect_by_key(
        quality.evaluate_quality(documents(spread_out, rows)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == reference_verdicts(rows)
    assert (
        {actual[n][1] for n in range(173, 187)}
        == {actual[n][0] for n in range(187, 195)}
        == {True, False}
    )


def test_thresholds_are_per_group_and_stable_with_one_extra_document(spark):
    rows = [(n, prose(n, 40 + n % 60), "en", "news") for n in range(300)]
    rows += [
        (n, prose(n, 900 + 30 * n, ("kal", "omi", "nes", "uta")), "en", "essays")
        for n in range(30)
    ]
    rows += [
        (n, prose(n).replace(" ", " * "), "en", f"{size} lists")
        for size in (49, 50)
        for n in range(size)
    ]
    docs = documents(spark, rows)
    upper_bounds = defaultdict(dict)
    thresholds = materialize(quality.fit_thresholds(quality.signal_sketches(docs)))
    for row in thresholds.collect():
        upper_bounds[row.source][row.signal] = row.high
    assert upper_bounds["49 lists"] == pytest.approx(upper_bounds["50 lists"], rel=0.15)
    assert all(
        upper_bounds["essays"][signal] != upper_bounds["news"][signal]
        for signal in quality.SIGNALS
    )
    assert quality.drop_poor(docs, thresholds).count() == len(rows)


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.zeros(150), np.random.default_rng(0).lognormal(0, 3, 850))
    df = create_small_dataframe(spark, enumerate(values), "id int, value double")
    partial_sketches = quantile_sketch.sketch(
        df.withColumn("id", F.col("id") % 7), F.col("value"), ["id"]
    )
    merged = quantile_sketch.merge(partial_sketches, [])
    assert rows_equal(
        merged.collect(), quantile_sketch.sketch(df, F.col("value"), []).collect()
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    actual = quantile_sketch.quantiles(merged, [], probabilities).first()
    assert tuple(actual) == pytest.approx(
        (1000, *exact), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_sample_verdicts_match_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = read_labels(spark, data_dir)
    verdicts = (
        jobs.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = collect_by_key(
        verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")),
        "quality",
        "kept",
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02
