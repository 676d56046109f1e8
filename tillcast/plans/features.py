"""Jobs that prepare model input: feature tables, category encodings, median imputation, vectors and folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.defaults import ENSEMBLE_SEEDS, FOLDS, SPEND_THRESHOLD, TARGET_MONTH
from tillcast.feature_store import FeatureStore
from tillcast.functions.amounts import Amount
from tillcast.operators import features, preprocess
from tillcast.operators.correlations import rank_correlations
from tillcast.operators.folds import stratified_folds as assign_folds
from tillcast.operators.history import Split
from tillcast.operators.labels import spend_label
from tillcast.operators.lookups import union_with_tag
from tillcast.operators.subsets import TREE_INPUTS, subset_vectors
from tillcast.session import run_concurrently
from tillcast.sources.tables import ORDER_LINES
from tillcast.workspace import resolve_job_folder, materialize


def features_month_ahead(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Build labelled training and scoring rows, one month apart, with 24 features over the full history."""
    return features.features_expanding(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    ).rows


def features_year_over_year(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Build labelled training and scoring rows, one year apart, with 24 features over 12 months and nulls imputed."""
    return features.features_year_over_year(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    ).rows


def features_monthly_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Build labelled training and scoring rows, one year apart, with 21 order-line statistics for each of 12 months."""
    return features.features_panel(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    ).rows


def feature_store_build(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store order lines by month and customer, build and persist all three feature sets, and profile every feature.

    The order lines are not rewritten if the store already contains the same data.
    """
    store_dir = resolve_job_folder(spark, "feature-store", store_dir)
    FeatureStore(spark, store_dir).log.store(ORDER_LINES.read(spark, data_dir), buckets)
    return feature_store_refresh(
        spark, store_dir, target_month=target_month, threshold=threshold
    )


def feature_store_refresh(
    spark: SparkSession,
    store_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Build and profile a month's feature sets from the order lines in ``store_dir`` instead of a data directory."""
    store = FeatureStore(spark, store_dir)
    store.build(target_month, threshold)
    return store.profile(target_month)


def category_codes(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return the shared segment and cohort encodings, with counts that identify categories unseen in training."""
    split = Split.month_ahead(target_month)
    features_df = features.raw_features(
        ORDER_LINES.read(spark, data_dir), split, features.CATEGORY_FEATURES
    )
    count_exprs = [
        F.count_if(F.col("year_month") == snapshot.year_month).alias(
            f"{role}_customers"
        )
        for role, snapshot in split._asdict().items()
    ]
    return preprocess.category_vocabulary(
        features_df, features.CATEGORY_FEATURES, *count_exprs
    )


def median_impute(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Return last month's mean total, price and quantity per customer, imputing nulls with exact training medians."""
    split = Split.year_over_year(target_month)
    means = materialize(
        features.last_month_means(ORDER_LINES.read(spark, data_dir), split)
    )
    return preprocess.median_impute(
        means, features.LAST_MONTH_MEANS, F.col("year_month") == split.train.year_month
    )


def feature_subset_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Assemble training and scoring feature vectors for the seven predefined feature subsets."""
    order_lines = ORDER_LINES.read(spark, data_dir)

    def build_vectors(model: str) -> DataFrame:
        feature_set, subsets = TREE_INPUTS[model](order_lines, target_month, threshold)
        return subset_vectors(feature_set.rows, subsets)

    return union_with_tag(
        dict(zip(TREE_INPUTS, run_concurrently(spark, build_vectors, TREE_INPUTS))),
        "model_name",
    )


def feature_rank_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Compute training-set rank correlations to find tree features that are redundant or correlated with the label."""
    order_lines = ORDER_LINES.read(spark, data_dir)

    def compute_correlations(model: str) -> DataFrame:
        feature_set, _ = TREE_INPUTS[model](order_lines, target_month, threshold)
        return rank_correlations(feature_set.train, ["label", *feature_set.names])

    return union_with_tag(
        dict(
            zip(TREE_INPUTS, run_concurrently(spark, compute_correlations, TREE_INPUTS))
        ),
        "model_name",
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    folds: int = FOLDS,
    seeds: Sequence[int] = ENSEMBLE_SEEDS,
) -> DataFrame:
    """Assign the year-over-year training customers to deterministic stratified folds for each seed."""
    labels = spend_label(
        ORDER_LINES.read(spark, data_dir),
        [Split.year_over_year(target_month).train],
        threshold,
    )
    return assign_folds(labels, folds, seeds)
