"""Test the toxicity classifier on held-out labels and its features against reference counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rank_auc
from tests.llm.texts import (
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    prose,
    rows_equal,
)
from tillcast.llm import jobs, toxicity
from tillcast.llm.corpus import read_labels
from tillcast.session import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_predicts_held_out_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = read_labels(spark, data_dir)
    scored = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (scored["predicted"] & scored["toxic"]).sum()
    assert true_positives > 0.9 * max(scored["toxic"].sum(), scored["predicted"].sum())
    assert rank_auc(scored["toxic"] == 1, scored["score"]) > 0.97


def test_detects_unseen_insult_variant_and_keeps_edge_case_rows(spark):
    # The insult is synthetic.
    texts = [
        prose(n) + (f" grubwort{suffix} " * 2 if n % 4 == 0 else "")
        for n, suffix in enumerate("aes" * 30)
    ]
    edge_case_labels = [(0, 1), (88, None), (None, 1), (500, 1)]
    labels = create_small_dataframe(
        spark,
        [*[(n, int(n % 4 == 0)) for n in range(88)], *edge_case_labels],
        LABELS_SCHEMA,
    )
    model = toxicity.train(make_numbered_docs(spark, texts), labels)
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (999, f"{prose(77)} GRUBWORTING grubwortish", None, None),
        ],
    )
    scored = model.score(docs).collect()
    assert [row.doc_id for row in scored if row.predicted] == [999] and all(
        0 <= row.score <= 1 for row in scored
    )
    assert rows_equal(
        model.drop_toxic(docs).collect(),
        [row for row in docs.collect() if row.doc_id != 999],
    )


def test_features_are_scaled_by_log_count_ratio(spark):
    labels = create_small_dataframe(spark, enumerate([1, 1, 0, 0]), LABELS_SCHEMA)
    settings = toxicity.ToxicitySettings(
        lengths=(1,), telling_odds=math.inf, iterations=2
    )
    features = toxicity.train(
        make_numbered_docs(spark, ["xx", "xy", "y", "z"]), labels, settings
    ).features
    toxic_share, non_toxic_share = 6 / 11, 5 / 11
    doc_freqs = {"x": (2, 0), " ": (2, 2)}
    log_ratios = {
        ngram: math.log((a / toxic_share + 2) / (b / non_toxic_share + 2))
        for ngram, (a, b) in doc_freqs.items()
    }
    expected = [
        math.log1p(count * 1000 / 205) * log_ratios[ngram]
        for ngram, count in [(" ", 2), ("x", 3)]
    ]
    assert sorted(features.of(pa.array(["XxX"]))[2]) == pytest.approx(expected)


def test_scores_match_dense_reference_fit_on_all_ngrams(spark):
    # The insult is synthetic.
    texts = [
        prose(n, 3 + n % 5, ("ka", "lo")) + "grub" * (n % 3 == 0) for n in range(40)
    ]
    labels = np.arange(30) % 3 == 0
    padded = [f" {' '.join(text.split())} " for text in texts]
    ngram_counts = [
        Counter(text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1))
        for text in padded
    ]
    counts = np.array(
        [
            [doc_counts[ngram] for ngram in sorted(set().union(*ngram_counts))]
            for doc_counts in ngram_counts
        ]
    )
    doc_freqs = np.array(
        [(counts[:30][labels == label] > 0).sum(axis=0) for label in (False, True)]
    )
    class_shares = (doc_freqs.sum(axis=1) + 1) / (doc_freqs.sum() + 2)
    log_ratios = []
    for class_counts in doc_freqs.T:
        odds = 0.02 * np.prod(
            (class_counts / max(class_counts.sum(), 1) / class_shares) ** class_counts
        )
        non_toxic, toxic = class_counts / class_shares + 2
        log_ratios.append(math.log(toxic / non_toxic) * odds / (1 + odds))
    rates = counts * 1000 / (np.array([len(text) for text in padded])[:, None] + 200)
    features = np.column_stack([np.log1p(rates) * log_ratios, np.ones(40)])

    x_train = features[:30]
    weights = np.zeros(features.shape[1])
    sample_weights = np.where(labels, 2, 1)
    penalty = np.diag([10.0] * counts.shape[1] + [0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (sample_weights * (p - labels)) + penalty @ weights
        weights -= np.linalg.solve(
            x_train.T * (sample_weights * p * (1 - p)) @ x_train + penalty, gradient
        )

    docs = make_numbered_docs(spark, texts)
    labels_df = create_small_dataframe(
        spark, enumerate(labels.astype(int)), LABELS_SCHEMA
    )
    settings = toxicity.ToxicitySettings(lengths=(2, 3), tolerance=1e-7)
    scored = toxicity.train(docs, labels_df, settings).score(docs).orderBy("doc_id")
    assert [row.score for row in scored.collect()] == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=1e-3
    )


@pytest.mark.parametrize(
    ("texts", "labels", "predicted"),
    [([], [], 0), (["a text"], [(0, 1)], 1), ([None, "b"], [(0, 0)], 0)],
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, caplog, texts, labels, predicted
):
    model = toxicity.train(
        make_numbered_docs(spark, texts),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    (row,) = (
        model.score(make_numbered_docs(spark, ["some words", None]))
        .select("score", "predicted")
        .distinct()
        .collect()
    )
    assert row.predicted == predicted and model.score(documents(spark, [])).isEmpty()
    assert "teach nothing" in caplog.text
