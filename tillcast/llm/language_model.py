"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    p(word | context) = weight * count(context, word) / count(context) + (1 - weight) * p(word | shorter context)

The base case is the uniform distribution over the vocabulary plus one unknown token. Frequent contexts give more
reliable estimates than rare ones, so each order has one weight per context-count bucket. The weights are fitted by
expectation-maximisation (EM) on a "deleted" split of the training documents, whose counts are excluded during fitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, ngram_counts
from tillcast.llm.corpus import text_or_empty
from tillcast.llm.ngram_counts import DocumentRole, compress_integers, unpack
from tillcast.operators.lookups import union_with_tag
from tillcast.workspace import materialize

# Contexts are bucketed by the bit length of their count, so bucket 0 holds unseen contexts.
BUCKETS = 64

_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class InterpolationSettings:
    """Deleted interpolation settings. One in ``deleted_one_in`` training documents is used to fit the weights.

    Fitting stops when a pass improves the per-token log-likelihood by less than ``tolerance``, or after ``max_passes``.
    """

    order: int = 3
    deleted_one_in: int = 10
    tolerance: float = 2e-4
    max_passes: int = 50
    block_bytes: int = ngram_counts.BLOCK_BYTES


class _CorpusSize(NamedTuple):
    documents: int
    tokens: int


def _estimate_ngrams(
    block: dict, replies: pa.Table, count_column: str, corpus_size: _CorpusSize
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-token n-gram counts, maximum-likelihood estimates and context buckets for each order.

    Every word has a successor, so a context's count equals the lower-order n-gram count at the previous token.
    """
    offsets = ngram_counts.document_offsets(block)
    orders = replies["order"].to_numpy()
    context_counts = corpus_size.tokens
    buckets = np.full(offsets[-1], corpus_size.tokens > 0, np.uint8)
    for order in range(1, orders.max() + 1):
        counts = ngram_counts.lookup_ngram_counts(
            block, replies.filter(orders == order), order, count_column
        )
        yield counts, counts / np.maximum(context_counts, 1), buckets
        context_counts = ngram_counts.lag_within_document(
            counts, offsets, corpus_size.documents
        )
        buckets = np.frexp(context_counts)[1].astype(np.uint8)


def _apply_per_block(
    blocks: DataFrame, replies: DataFrame, func: partial, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_replies: func(block.to_pylist()[0], block_replies), schema
    )


def _compute_fit_statistics(
    retained: _CorpusSize, block: dict, replies: pa.Table
) -> pa.Table:
    _, estimates, buckets = zip(*_estimate_ngrams(block, replies, "retained", retained))
    estimate_bits = np.concatenate(estimates, dtype=np.float32).view(np.uint32)
    return pa.table(
        {
            "estimates": [compress_integers(estimate_bits)],
            "buckets": [compress_integers(np.concatenate(buckets))],
        }
    )


def _compute_expected_counts(
    weights: np.ndarray, uniform: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """E-step: for each weight, compute the expected number of tokens that reach its order and are drawn from it."""
    reached, drawn, log_likelihood = np.zeros((3, *weights.shape))
    for row in (row for batch in batches for row in batch.to_pylist()):
        estimates = (
            unpack(row["estimates"])
            .astype(np.uint32)
            .view(np.float32)
            .reshape(len(weights), -1)
        )
        buckets = unpack(row["buckets"]).reshape(len(weights), -1).astype(np.intp)
        interpolated, posteriors = uniform, []
        for weight, estimate in zip(
            np.take_along_axis(weights, buckets, axis=1), estimates
        ):
            interpolated = (weighted_estimate := weight * estimate) + (
                1 - weight
            ) * interpolated
            posteriors.append(weighted_estimate / interpolated)
        log_likelihood[0, 0] += np.log(interpolated).sum()
        reach_probs = np.ones(len(interpolated))
        for order in reversed(range(len(weights))):
            reached[order] += np.bincount(buckets[order], reach_probs, BUCKETS)
            drawn[order] += np.bincount(
                buckets[order], draw_probs := reach_probs * posteriors[order], BUCKETS
            )
            reach_probs -= draw_probs
    sums = {"reached": reached, "drawn": drawn, "likelihood": log_likelihood}
    yield pa.record_batch(
        {
            "cell": np.arange(weights.size),
            **{name: values.ravel() for name, values in sums.items()},
        }
    )


def _fit_weights(
    fit_stats: DataFrame,
    num_tokens: int,
    uniform: float,
    settings: InterpolationSettings,
) -> np.ndarray:
    """Fit the interpolation weights by order and bucket. Weights of seen contexts default to 0.5 if there is no data.

    Each bucket is smoothed with one pseudo-count at its order's pooled weight, so empty buckets get that weight.
    """
    is_seen = np.arange(BUCKETS) > 0
    weights, log_likelihood = np.tile(is_seen / 2, (settings.order, 1)), -np.inf
    for _ in range(settings.max_passes if num_tokens else 0):
        schema = "cell bigint, reached double, drawn double, likelihood double"
        sums = fit_stats.mapInArrow(
            partial(_compute_expected_counts, weights, uniform), schema
        ).groupBy("cell")
        sums = (
            sums.sum("reached", "drawn", "likelihood")
            .toArrow()
            .sort_by("cell")
            .columns[1:]
        )
        reached, drawn, log_likelihoods = (
            column.to_numpy().reshape(weights.shape) for column in sums
        )
        pooled_weights = (drawn.sum(axis=1, keepdims=True) + 0.5) / (
            reached[:, 1:].sum(axis=1, keepdims=True) + 1
        )
        weights = (drawn + pooled_weights) / (reached + 1) * is_seen
        improvement = log_likelihoods.sum() - log_likelihood
        log_likelihood = log_likelihoods.sum()
        if improvement < settings.tolerance * num_tokens:
            break
    return weights


def _scores(
    learned: _CorpusSize,
    vocabulary: int,
    weights: np.ndarray,
    block: dict,
    replies: pa.Table,
) -> pa.Table:
    offsets = ngram_counts.document_offsets(block)
    interpolated = 1 / (vocabulary + 1)
    for order, (counts, estimates, buckets) in enumerate(
        _estimate_ngrams(block, replies, "learned", learned)
    ):
        interpolated = (weight := weights[order][buckets]) * estimates + (
            1 - weight
        ) * interpolated
        if order == 0:
            known_counts = arrays.sum_segments(counts > 0, offsets)
            base_scores = arrays.sum_segments(
                np.log10((counts + 0.5) / (learned.tokens + 0.5 * (vocabulary + 1))),
                offsets,
            )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": np.full(
                len(known_counts), block["role"] == DocumentRole.SCORED_ONLY
            ),
            "n_tokens": np.diff(offsets),
            "n_known": known_counts,
            "base_score": base_scores,
            "score": arrays.sum_segments(np.log10(interpolated), offsets),
        }
    )


class ScoredCorpus(NamedTuple):
    """Document scores and the fitted weight matrix (one row per order, one column per bucket)."""

    scores: DataFrame
    weights: np.ndarray


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    settings: InterpolationSettings = InterpolationSettings(),
) -> ScoredCorpus:
    """Train on all n-grams of the rows that are not ``held_out``, then score every row.

    ``score`` is the log10 probability of the text. ``base_score`` is the same under a unigram baseline with add-0.5
    smoothing. ``n_known`` counts how many of the text's ``n_tokens`` occur in the training data, which has
    ``train_tokens`` tokens. A null or empty text consists of only the end token. Duplicate rows and rows with a null id
    are each counted and scored, and a null ``held_out`` is treated as false. With no training data, every token maps to
    the unknown token and all scores are 0. Other columns are ignored.
    """
    # Split by text hash so that exact duplicates cannot leak across splits and inflate the higher-order weights.
    is_deleted = (
        F.pmod(F.xxhash64(text_or_empty()), F.lit(settings.deleted_one_in)) == 0
    )
    role = (
        F.when(held_out, DocumentRole.SCORED_ONLY.value)
        .when(is_deleted, DocumentRole.DELETED.value)
        .otherwise(DocumentRole.RETAINED.value)
    )
    tagged_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        role.alias("role"),
    )
    blocks = ngram_counts.build_token_blocks(tagged_docs, settings.block_bytes)

    sizes_by_role = np.zeros((len(DocumentRole), 2), np.int64)
    for role, *size in (
        blocks.groupBy("role").agg(F.sum(F.size("doc_ids")), F.sum("tokens")).collect()
    ):
        sizes_by_role[role] = size
    retained_size, train_size, total_size = (
        _CorpusSize(*size) for size in sizes_by_role.cumsum(axis=0).tolist()
    )
    counts = {
        n: ngram_counts.count_corpus_ngrams(blocks, n, total_size.tokens)
        for n in range(1, settings.order + 1)
    }
    replies = union_with_tag(counts, "order")
    vocab_size = counts[1].agg(F.sum("distinct")).first()[0] or 0

    deleted_split = (
        blocks.filter(F.col("role") == DocumentRole.DELETED.value),
        replies.filter(F.length("retained") > 0),
    )
    fit_stats = materialize(
        _apply_per_block(
            *deleted_split,
            partial(_compute_fit_statistics, retained_size),
            "estimates binary, buckets binary",
        )
    )
    fit_stats = fit_stats.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    weights = _fit_weights(
        fit_stats,
        train_size.tokens - retained_size.tokens,
        1 / (vocab_size + 1),
        settings,
    )
    scores = _apply_per_block(
        blocks,
        replies,
        partial(_scores, train_size, vocab_size, weights),
        _SCORES_SCHEMA,
    )
    columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_size.tokens).cast("bigint").alias("train_tokens"),
    ]
    return ScoredCorpus(scores.select(*columns, "base_score", "score"), weights)
