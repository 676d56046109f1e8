"""A linear toxicity classifier on character n-grams, each scaled by its naive Bayes log-count ratio.

The ratio measures how much more frequent an n-gram is in toxic than in non-toxic documents. Scaling by it lets a
regularised logistic regression pick up discriminative n-grams early (Wang and Manning, "Baselines and Bigrams", 2012).
Character n-grams generalise to inflected and misspelled words and are language-agnostic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, logistic
from tillcast.llm.corpus import text_or_empty
from tillcast.session import distribute_package
from tillcast.workspace import materialize

logger = logging.getLogger(__name__)

# N-grams are hashed into 2^18 features to bound the model size.
HASH_BITS = logistic.COLUMN_BITS

# An n-gram's feature value is the log of its rate per thousand characters. Adding 200 characters to each text's length
# keeps the rates of very short texts bounded.
_PER_CHARACTERS, _ADDED_CHARACTERS = 1000, 200

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each character produces several n-grams, so blocks are smaller than in other modules.
_BLOCK_BYTES = 1 << 16

# Each training task processes the n-grams of about this many bytes of text, and shuffles one megabyte per pass.
_TASK_BYTES, _MAX_TASKS = 3 << 20, 128


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``examples_per_class`` caps the training sample, and ``lengths`` lists the n-gram sizes.

    ``smoothing`` is a pseudocount added to each n-gram's document frequencies, and ``l2`` the penalty on the summed loss.
    Each ratio is weighted by the posterior probability that its n-gram is discriminative, given prior odds
    ``telling_odds``. Otherwise noise from a text's thousands of uninformative n-grams would outweigh the few useful ones.
    """

    lengths: tuple[int, ...] = (4, 5, 6)
    examples_per_class: int = 10_000
    smoothing: float = 2.0
    telling_odds: float = 0.02
    l2: float = 10.0
    iterations: int = 60
    tolerance: float = 1e-3


def _count_ngrams(
    texts: pa.Array, lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as parallel arrays of row index, hash and rate.

    Texts are lowercased, whitespace is collapsed to single spaces, and a space is added at both ends.
    """
    padded = [
        f" {' '.join(text.lower().split())} " for text in arrays.as_strings(texts)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_lengths = np.array([len(text) for text in padded])
    row_bits = (
        arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(text_lengths)).astype(
            np.uint64
        )
        << HASH_BITS
    )
    hashes = np.ones(len(code_points), np.uint64)
    keys = []
    for length in range(1, max(lengths) + 1):
        end_chars = code_points[length - 1 :]
        hashes = (hashes[: len(end_chars)] + end_chars) * _HASH_MULTIPLIER
        if length in lengths:
            keys.append(
                (row_bits[: len(end_chars)] | hashes >> 64 - HASH_BITS)[
                    row_bits[: len(end_chars)] == row_bits[length - 1 :]
                ]
            )
    keys = np.concatenate(keys).astype(np.min_scalar_type(len(padded) << HASH_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    rows = (keys >> HASH_BITS).astype(np.intp)
    return (
        rows,
        keys & (1 << HASH_BITS) - 1,
        counts * (_PER_CHARACTERS / (text_lengths + _ADDED_CHARACTERS))[rows],
    )


@dataclass(frozen=True)
class NgramFeatures:
    """The n-gram lengths and the log-count ratio of each hashed feature."""

    lengths: tuple[int, ...]
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert texts to a sparse CSR matrix: row offsets, column indices and scaled values."""
        rows, hashes, rates = _count_ngrams(texts, self.lengths)
        columns = hashes.astype(np.int32)
        return (
            rows.searchsorted(np.arange(len(texts) + 1)),
            columns,
            np.log1p(rates) * self.ratios[columns],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier whose size is independent of the training data."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, assuming equal class priors."""
        offsets, columns, values = self.features.of(texts)
        log_odds = self.bias + arrays.sum_segments(
            values * self.weights[columns], offsets
        )
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 when the score is at least 0.5. Requires no shuffle.

        The score depends only on the text, so duplicates score the same. A null or empty text is scored on the bias only.
        """
        scores = arrays.map_text_blocks(
            docs.sparkSession, self.probabilities, "double", _BLOCK_BYTES
        )
        return docs.withColumn("score", scores).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(
            arrays.map_text_blocks(
                docs.sparkSession, self.probabilities, "double", _BLOCK_BYTES
            )
            < threshold
        )


def _sample_examples(
    docs: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample the documents with the lowest id hashes in each class, and return their distinct ``text, toxic`` pairs."""
    matched_labels_df = (
        labels_df.select("doc_id", "toxic")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    harmless_df, toxic_df = (
        matched_labels_df.filter(F.col("toxic").cast("int") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(harmless_df.union(toxic_df)), "doc_id"
    )
    examples_df = materialize(
        texts_df.select("text", F.col("toxic").cast("int")).distinct()
    )
    return examples_df.coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def _count_document_frequencies(
    lengths: tuple[int, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for block in arrays.text_blocks(batch["text"], _BLOCK_BYTES):
            rows, hashes, _ = _count_ngrams(batch["text"][block], lengths)
            labels = batch["toxic"][block].to_numpy()[rows]
            np.add.at(
                counts.ravel(), labels << HASH_BITS | hashes.astype(int), np.int32(1)
            )
    seen_hashes = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "hash": seen_hashes,
            "harmless": counts[0, seen_hashes],
            "toxic": counts[1, seen_hashes],
        }
    )


def _fit_ngram_features(
    examples_df: DataFrame, settings: ToxicitySettings
) -> NgramFeatures:
    """Compute each hash's log-count ratio from its per-class document frequencies. Unseen hashes get a ratio of 0."""
    count_partition = partial(_count_document_frequencies, settings.lengths)
    class_cols = ("harmless", "toxic")
    partial_counts_df = examples_df.mapInArrow(
        count_partition, "hash bigint, harmless int, toxic int"
    )
    totals = (
        partial_counts_df.groupBy("hash")
        .agg(*[F.sum(name).alias(name) for name in class_cols])
        .toArrow()
    )
    counts = np.zeros((2, 1 << HASH_BITS))
    counts[:, totals["hash"].to_numpy()] = [
        totals[name].to_numpy() for name in class_cols
    ]
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    harmless_freq, toxic_freq = counts / class_fractions + settings.smoothing
    log_likelihood_ratio = (
        counts
        * np.log(counts.clip(min=1) / counts.sum(axis=0).clip(min=1) / class_fractions)
    ).sum(axis=0)
    return NgramFeatures(
        settings.lengths,
        np.log(toxic_freq / harmless_freq)
        / (1 + np.exp(-log_likelihood_ratio) / settings.telling_odds),
    )


def _to_sparse_features(lengths: tuple[int, ...], texts: pa.Array) -> pa.Array:
    rows, hashes, rates = _count_ngrams(texts, lengths)
    return logistic.pack_sparse_rows(
        rows.searchsorted(np.arange(len(texts) + 1)), hashes, np.log1p(rates)
    )


def train(
    docs: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the documents labelled ``toxic`` 0 or 1 in ``labels_df``, using balanced class weights.

    Null labels, null ids and labels without a matching document are ignored. With only one class or no n-grams, the
    model predicts a constant: the fraction of toxic examples, smoothed by a 10% prior with a pseudocount of 0.5.
    """
    distribute_package(docs.sparkSession)
    examples_df = _sample_examples(docs, labels_df, settings.examples_per_class)
    class_counts = [F.count_if(F.col("toxic") == label) for label in (0, 1)]
    num_harmless, num_toxic, total_bytes = examples_df.agg(
        *class_counts, F.sum(F.octet_length("text"))
    ).first()
    features = _fit_ngram_features(examples_df, settings)
    if not (num_harmless and num_toxic and features.ratios.any()):
        logger.warning(
            "%d harmless and %d toxic examples teach nothing, so all texts get one score",
            num_harmless,
            num_toxic,
        )
        prior_log_odds = float(np.log((num_toxic + 0.05) / (num_harmless + 0.45)))
        return ToxicityModel(features, np.zeros(len(features.ratios)), prior_log_odds)

    entries = arrays.map_text_blocks(
        docs.sparkSession,
        partial(_to_sparse_features, settings.lengths),
        "binary",
        _BLOCK_BYTES,
    )
    train_df = examples_df.repartition(
        min(total_bytes // _TASK_BYTES + 1, _MAX_TASKS)
    ).select(
        F.col("toxic").alias("label"),
        F.when(F.col("toxic") == 1, num_harmless / num_toxic)
        .otherwise(1.0)
        .alias("weight"),
        entries.alias("entries"),
    )
    solver_settings = logistic.SolverSettings(
        settings.l2, settings.iterations, settings.tolerance
    )
    return ToxicityModel(
        features, *logistic.fit(train_df, features.ratios, solver_settings)
    )
