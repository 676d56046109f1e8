"""Jobs that evaluate saved and logged predictions against actual customer spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.defaults import (
    DECISION_THRESHOLD,
    LAST_SCORED_MONTH,
    MODELS,
    NETWORK_PATIENCE,
    SPEND_THRESHOLD,
)
from tillcast.functions.amounts import Amount
from tillcast.functions.months import month_key
from tillcast.operators import metrics
from tillcast.operators.history import Snapshot
from tillcast.operators.labels import with_outcomes
from tillcast.operators.lookups import join_features
from tillcast.operators.scores import (
    BLEND_DECIMALS,
    SCORE_FILE_KEYS,
    align_scores,
    latest_scores,
    logged_predictions,
    power_blend,
)
from tillcast.operators.spend import first_last_purchase
from tillcast.sources.tables import EPOCH_SCORES, FOLD_SCORES, ORDER_LINES, SAVED_SCORES


def _read_latest_scores(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    saved_scores = SAVED_SCORES.read(spark, data_dir)
    return latest_scores(
        saved_scores.filter(F.col("target_month") == month) if month else saved_scores
    )


def _with_labels(predictions: DataFrame, data_dir: str, threshold: Amount) -> DataFrame:
    return with_outcomes(
        predictions, ORDER_LINES.read(predictions.sparkSession, data_dir), threshold
    )


def classification_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Amount = SPEND_THRESHOLD,
    decision: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1, accuracy and exact AUC for each saved model and month."""
    labelled_scores = _with_labels(
        _read_latest_scores(spark, data_dir), data_dir, threshold
    )
    metrics_df = metrics.classification_metrics(
        labelled_scores, SCORE_FILE_KEYS, decision
    )
    return metrics_df.select(
        *SCORE_FILE_KEYS,
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
        "accuracy",
        "auc",
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Compute each saved model's ROC and precision-recall curves, flagging the decision threshold with the best F1."""
    return metrics.threshold_curve(
        _with_labels(_read_latest_scores(spark, data_dir), data_dir, threshold),
        SCORE_FILE_KEYS,
    )


def score_decile_lift(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Compute each model's lift and actual high spenders captured per score decile, for campaign sizing."""
    return metrics.decile_lift(
        _with_labels(_read_latest_scores(spark, data_dir), data_dir, threshold),
        SCORE_FILE_KEYS,
    )


def auc_by_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = LAST_SCORED_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Compute each saved model's AUC by acquisition cohort. Customers without history are grouped under ``none``."""
    purchase_dates = first_last_purchase(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month)
    )
    scores = join_features(
        _with_labels(
            _read_latest_scores(spark, data_dir, target_month), data_dir, threshold
        ),
        purchase_dates,
    )
    scores = scores.withColumn(
        "cohort", F.coalesce(month_key("first_purchase"), F.lit("none"))
    )
    metrics_df = metrics.classification_metrics(
        scores, ["model_name", "cohort"]
    ).withColumnRenamed("row_count", "customers")
    return metrics_df.select(
        "model_name", "cohort", "customers", "positives", "mean_probability", "auc"
    )


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = LAST_SCORED_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
) -> DataFrame:
    """Compute AUC for a grid of 52 blends of the three models, including each model alone and the standard blend."""
    aligned = align_scores(
        _read_latest_scores(spark, data_dir, target_month),
        keys=["customer_id", "target_month"],
    )
    return metrics.blend_search(_with_labels(aligned, data_dir, threshold))


def auc_difference_errors(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Compare the saved models and the blend pairwise, returning both AUCs and the standard error of their difference.

    Each month includes the customers scored by any of the three models. A difference of less than about two standard
    errors may be due to chance.
    """
    aligned = align_scores(
        _read_latest_scores(spark, data_dir), keys=["customer_id", "target_month"]
    )
    score_columns = {
        "blend": F.round(power_blend(), BLEND_DECIMALS),
        **{model: F.col(f"p_{model}") for model in MODELS},
    }
    return metrics.auc_differences(
        _with_labels(aligned, data_dir, threshold), score_columns, ["target_month"]
    )


def cv_auc_summary(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Compute per-fold, mean and pooled out-of-fold AUC for each logged ensemble member."""
    validation_df = _with_labels(
        logged_predictions(FOLD_SCORES.read(spark, data_dir), "valid"),
        data_dir,
        threshold,
    )
    return metrics.cv_auc_summary(validation_df, [*SCORE_FILE_KEYS, "variant_no"])


def epoch_metrics(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Compute learning curves from logged network predictions: accuracy and AUC per fold, epoch and row role."""
    group_keys = ["target_month", "fold_no", "epoch_no", "row_role"]
    predictions = _with_labels(
        logged_predictions(EPOCH_SCORES.read(spark, data_dir)), data_dir, threshold
    )
    return metrics.classification_metrics(predictions, group_keys).select(
        *group_keys, "row_count", "positives", "accuracy", "auc"
    )


def early_stopping_choice(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Amount = SPEND_THRESHOLD,
    patience: int = NETWORK_PATIENCE,
) -> DataFrame:
    """Return each logged fold's best epoch by validation AUC and the epoch at which training would have stopped."""
    fold_keys = ["target_month", "fold_no"]
    validation_df = _with_labels(
        logged_predictions(EPOCH_SCORES.read(spark, data_dir), "valid"),
        data_dir,
        threshold,
    )
    best_epochs = metrics.select_best_iteration(
        metrics.roc_auc(validation_df, [*fold_keys, "epoch_no"]),
        fold_keys,
        "epoch_no",
        patience,
    )
    return best_epochs.withColumnsRenamed(
        {"best_step": "best_epoch", "last_step": "last_epoch"}
    )
