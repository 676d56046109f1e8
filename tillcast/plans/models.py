"""Jobs that train, validate and apply the propensity models. Training settings default to the production values."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import publishing
from tillcast.defaults import (
    MONTH_AHEAD,
    NETWORK,
    SAVE_EVERY,
    SPEND_THRESHOLD,
    TARGET_MONTH,
    YEAR_OVER_YEAR,
)
from tillcast.functions.amounts import Amount, fill_zero
from tillcast.functions.months import month_range, shift_month
from tillcast.models import baselines, stages
from tillcast.models.ensemble import CrossValidation, Ensemble
from tillcast.models.network import cross_validate_network
from tillcast.models.progress import CheckpointSettings
from tillcast.models.saved import SavedTrees
from tillcast.models.search import CALM_ROUNDS, QUORUM, search_subsets
from tillcast.models.settings import (
    GbtSettings,
    MlpSettings,
    NetworkSettings,
    TreeSettings,
)
from tillcast.models.trees import cross_validate_trees, feature_importance
from tillcast.models.tuning import tune_trees
from tillcast.operators.features import (
    CATEGORY_FEATURES,
    KEYS,
    YEAR_OVER_YEAR_FEATURES,
    FeatureSet,
    features_expanding,
    features_panel,
    features_year_over_year,
    raw_features,
)
from tillcast.operators.history import Split
from tillcast.operators.lookups import join_features, union_with_tag
from tillcast.operators.metrics import roc_auc
from tillcast.operators.preprocess import training_medians
from tillcast.operators.subsets import TREE_INPUTS, year_over_year_input
from tillcast.propensity import ScoringRun
from tillcast.session import run_concurrently, create_small_dataframe
from tillcast.sources.tables import ORDER_LINES
from tillcast.workspace import resolve_job_folder, materialize

ALL_FEATURES = 0


def propensity_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    network: NetworkSettings = NetworkSettings(),
    save_every: int = SAVE_EVERY,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each roster customer's propensity to exceed the threshold by blending three ensembles (resumable)."""
    folder = resolve_job_folder(spark, "propensity", output_dir)
    return ScoringRun(
        spark, data_dir, folder, target_month, threshold, trees, network, save_every
    ).blended_scores()


def month_ahead_tree_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train trees on five feature subsets of the previous month and publish scores for all customers with history."""
    folder = resolve_job_folder(spark, "month-ahead", output_dir)
    return ScoringRun(
        spark, data_dir, folder, target_month, threshold, trees
    ).model_scores(MONTH_AHEAD)


def year_over_year_tree_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train trees on two feature subsets of the same month last year and publish scores for recent customers."""
    folder = resolve_job_folder(spark, "year-over-year", output_dir)
    return ScoringRun(
        spark, data_dir, folder, target_month, threshold, trees
    ).model_scores(YEAR_OVER_YEAR)


def panel_network_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    network: NetworkSettings = NetworkSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish recent customers' scores from a multi-seed network ensemble on twelve months of order line statistics."""
    folder = resolve_job_folder(spark, "panel-network", output_dir)
    return ScoringRun(
        spark, data_dir, folder, target_month, threshold, network=network
    ).model_scores(NETWORK)


def _fit_all_features(features: FeatureSet, trees: TreeSettings) -> CrossValidation:
    return cross_validate_trees(features.train, {ALL_FEATURES: features.names}, trees)


def tree_out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the month-ahead trees' out-of-fold score for each training customer and write an AUC report."""
    features = features_expanding(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    fitted = _fit_all_features(features, trees)
    publishing.report_auc(
        fitted.auc_report(),
        resolve_job_folder(spark, "tree-validation", output_dir),
        MONTH_AHEAD,
    )
    return fitted.out_of_fold().drop("variant_no")


def categorical_tree_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    feature_names: tuple[str, ...] = (),
    trees: TreeSettings = TreeSettings(categorical=CATEGORY_FEATURES),
    output_dir: str | None = None,
) -> DataFrame:
    """Return out-of-fold and target-month scores from one cross-validation, treating segment and cohort as categorical.

    Trains on ``feature_names`` (default: all month-ahead features). Training rows are scored by the model for their
    ``fold_no``, and target-month rows by the mean of all fold models. Also writes AUC and feature importance reports.
    """
    folder = resolve_job_folder(spark, "categorical-trees", output_dir)
    features = features_expanding(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    fitted = cross_validate_trees(
        features.train, {ALL_FEATURES: feature_names or features.names}, trees
    )
    publishing.report_auc(fitted.auc_report(), folder, MONTH_AHEAD)
    publishing.write_report(
        feature_importance(spark, fitted.ensemble).drop("variant_no"),
        folder,
        "feature_importance",
    )
    columns = [*KEYS, "label", *CATEGORY_FEATURES]
    # Use a sort-merge join: both sides have one row per customer, and a broadcast would collect one to the driver.
    scores = fitted.out_of_fold().drop("variant_no", "label").hint("merge")
    out_of_fold = features.train.select(*columns).join(scores, "customer_id")
    return out_of_fold.unionByName(
        fitted.ensemble.score(features.score, keep=columns), allowMissingColumns=True
    )


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return the split-count feature importance of the month-ahead trees, per fold and on average."""
    features = features_expanding(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    return feature_importance(spark, _fit_all_features(features, trees).ensemble).drop(
        "variant_no"
    )


def _with_preprocessing(ensemble: Ensemble, filled: FeatureSet) -> SavedTrees:
    # Median imputation does not change a column's median, so it can be recomputed from the imputed rows.
    return SavedTrees(
        ensemble, filled.vocabulary, training_medians(filled.train, ensemble.features)
    )


def tree_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return year-over-year validation AUC per boosting round and save each fold's best model under ``model``."""
    features = features_year_over_year(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    fitted = _fit_all_features(features, trees)
    _with_preprocessing(fitted.ensemble, features).save(
        f"{resolve_job_folder(spark, 'stopping-curve', output_dir)}/model"
    )
    return fitted.learning_curves().select(
        "fold_no", (F.col("step_no") + 1).alias("round_no"), "valid_auc", "is_best"
    )


def network_out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    network: NetworkSettings = NetworkSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the network's out-of-fold score for each seed and training customer and write an AUC report."""
    features = features_panel(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    fitted = cross_validate_network(features.train, features.names, network)
    publishing.report_auc(
        fitted.auc_report(),
        resolve_job_folder(spark, "network-validation", output_dir),
        NETWORK,
    )
    return fitted.out_of_fold().withColumnRenamed("variant_no", "seed")


def network_training_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    network: NetworkSettings = NetworkSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the first seed's accuracy and AUC per fold and epoch and save each fold's best state under ``states``."""
    features = features_panel(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    settings = replace(network, seeds=network.seeds[:1])
    state_dir = f"{resolve_job_folder(spark, 'network', output_dir)}/states"
    fitted = cross_validate_network(
        features.train,
        features.names,
        settings,
        track_training=True,
        state_dir=state_dir,
    )
    return (
        fitted.learning_curves()
        .drop("variant_no")
        .withColumnRenamed("step_no", "epoch_no")
    )


class _SimulatedCrash(Exception):
    """Raised to simulate a crash by aborting training immediately, without a final checkpoint."""


def resumed_training_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    network: NetworkSettings = NetworkSettings(),
    save_every: int = SAVE_EVERY,
    break_after: int = 25,
    state_dir: str | None = None,
) -> DataFrame:
    """Test crash recovery by interrupting training, resuming from checkpoints and returning the out-of-fold scores.

    The month-ahead trees and the first seed's networks are interrupted after ``break_after`` steps. Their scores should
    match those of an uninterrupted run. ``resumed_after`` is the number of steps a fold restored from its checkpoint,
    or null if the fold finished before the interruption.
    """
    folder = resolve_job_folder(spark, "recovery-drill", state_dir)
    lines = ORDER_LINES.read(spark, data_dir)

    def simulate_crash(steps: int) -> None:
        if steps >= break_after:
            raise _SimulatedCrash

    def interrupt_and_resume(model: str) -> DataFrame:
        if model == NETWORK:
            features = features_panel(lines, target_month, threshold)
            settings = replace(network, seeds=network.seeds[:1])
            train = partial(
                cross_validate_network, features.train, features.names, settings
            )
        else:
            features = features_expanding(lines, target_month, threshold)
            train = partial(
                cross_validate_trees,
                features.train,
                {ALL_FEATURES: features.names},
                trees,
            )
        with suppress(_SimulatedCrash):
            train(
                recovery=CheckpointSettings(
                    f"{folder}/{model}", save_every, simulate_crash
                )
            )
        fitted = train(recovery=CheckpointSettings(f"{folder}/{model}", save_every))
        resume_rows = [
            (member.fold_no, restored_steps)
            for member, restored_steps in fitted.resumed_after.items()
        ]
        resume_points = F.broadcast(
            create_small_dataframe(spark, resume_rows, "fold_no int, resumed_after int")
        )
        scored = fitted.out_of_fold().join(resume_points, "fold_no", "left")
        return scored.select(
            "customer_id", "label", "fold_no", "resumed_after", "probability"
        )

    models = (MONTH_AHEAD, NETWORK)
    return union_with_tag(
        dict(zip(models, run_concurrently(spark, interrupt_and_resume, models))),
        "model_name",
    )


def tree_settings_search(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    learning_rates: tuple[float, ...] = (0.05, 0.1),
    samplings: tuple[float, ...] = (0.6, 0.8),
    stopping_folds: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Grid-search the year-over-year trees' learning and sampling rates and score the target month with the best model.

    Each training customer gets an out-of-fold score per candidate. Category encodings, medians, bins and early stopping
    are fitted within each fold, which holds out one in ``stopping_folds`` of its training rows. Ties favour the higher
    learning rate, then the higher sampling rate. The ``settings_auc`` report compares the candidates, and the best is
    saved as the next Spark ML ``PipelineModel`` version under ``models``.
    """
    folder = resolve_job_folder(spark, "tuning", output_dir)
    split = Split.year_over_year(target_month)
    names = YEAR_OVER_YEAR_FEATURES
    raw = FeatureSet(
        materialize(
            raw_features(ORDER_LINES.read(spark, data_dir), split, names, threshold)
        ),
        split,
        names,
    )
    estimator = stages.BoostedTreesClassifier.of(trees, stoppingFolds=stopping_folds)
    grid = sorted(set(product(learning_rates, samplings)), reverse=True)
    grid_params = (estimator.learningRate, estimator.rowShare, estimator.featureShare)
    param_maps = [
        dict(zip(grid_params, (rate, fraction, fraction))) for rate, fraction in grid
    ]
    folds = stages.StratifiedFolds(numFolds=trees.folds, seed=trees.seed)
    tuned = tune_trees(
        raw.train,
        stages.preparation(names, CATEGORY_FEATURES),
        estimator,
        param_maps,
        folds,
    )

    grid_rows = [(index, *values) for index, values in enumerate(grid)]
    grid_df = F.broadcast(
        create_small_dataframe(
            spark, grid_rows, "candidate int, learning_rate double, sampling double"
        )
    )
    publishing.write_report(
        tuned.report.join(grid_df, "candidate"), folder, "settings_auc"
    )
    best_model = PipelineModel.load(publishing.save_model(spark, tuned.model, folder))
    scored = best_model.transform(raw.score).withColumn(
        "candidate", F.lit(tuned.winner)
    )
    out_of_fold = tuned.held_out.withColumn("year_month", F.lit(split.train.year_month))
    all_scores = out_of_fold.unionByName(
        scored.select(*out_of_fold.drop("fold_no").columns), allowMissingColumns=True
    )
    columns = (
        "year_month",
        "learning_rate",
        "sampling",
        "customer_id",
        "label",
        "fold_no",
        "probability",
    )
    return all_scores.join(grid_df, "candidate").select(*columns)


def feature_subset_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compare the cross-validated AUC of the seven preset feature subsets with the full feature set (subset 0)."""
    lines = ORDER_LINES.read(spark, data_dir)

    def compare_subsets(model: str) -> DataFrame:
        features, presets = TREE_INPUTS[model](lines, target_month, threshold)
        subsets = {ALL_FEATURES: features.names, **presets}
        feature_counts = [
            (subset_no, len(names)) for subset_no, names in subsets.items()
        ]
        subset_sizes = create_small_dataframe(
            spark, feature_counts, "variant_no int, feature_count int"
        )
        return (
            subset_sizes.join(
                cross_validate_trees(features.train, subsets, trees).auc_report(),
                "variant_no",
                "left",
            )
            .groupBy(F.col("variant_no").alias("subset_no"), "feature_count")
            .agg(
                fill_zero(F.sum("row_count")).alias("customers"),
                fill_zero(F.sum("positives")).alias("positives"),
                F.max("mean_auc").alias("mean_auc"),
                F.max("pooled_auc").alias("pooled_auc"),
            )
        )

    return union_with_tag(
        dict(zip(TREE_INPUTS, run_concurrently(spark, compare_subsets, TREE_INPUTS))),
        "model_name",
    )


def feature_subset_search(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    models: tuple[str, ...] = tuple(TREE_INPUTS),
    generations: int = 2,
    candidates: int = 3,
    quorum: float = QUORUM,
    calm_rounds: int = CALM_ROUNDS,
) -> DataFrame:
    """Search for new feature subsets for the tree ensembles by dropping rarely used features, and rank them by AUC."""
    lines = ORDER_LINES.read(spark, data_dir)

    def run_search(model: str) -> DataFrame:
        features, _ = TREE_INPUTS[model](lines, target_month, threshold)
        return search_subsets(
            features.train,
            features.names,
            trees,
            generations,
            candidates,
            quorum,
            calm_rounds,
        )

    return union_with_tag(
        dict(zip(models, run_concurrently(spark, run_search, models))), "model_name"
    )


def rolling_tree_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: str = TARGET_MONTH,
    months: int = 3,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain the month-ahead trees for each of the last observed months and return out-of-time scores and labels.

    The ``backtest_auc`` report compares each month's out-of-time AUC with its cross-validated AUC, which is optimistic
    because the same folds are also used for early stopping.
    """
    lines = ORDER_LINES.read(spark, data_dir)
    target_months = month_range(shift_month(last_month, 1 - months), last_month)

    def backtest_month(target_month: str) -> tuple[DataFrame, float | None]:
        features = features_expanding(lines, target_month, threshold)
        fitted = _fit_all_features(features, trees)
        return fitted.ensemble.score(
            features.score, keep=["customer_id", "label"]
        ), fitted.mean_auc(ALL_FEATURES)

    monthly_scores, cv_aucs = zip(
        *run_concurrently(spark, backtest_month, target_months)
    )
    scored = materialize(
        union_with_tag(dict(zip(target_months, monthly_scores)), "target_month")
    )
    report = create_small_dataframe(
        spark,
        zip(target_months, cv_aucs),
        "target_month string, cross_validated_auc double",
    )
    out_of_time_auc = roc_auc(scored, ["target_month"]).withColumnRenamed(
        "auc", "out_of_time_auc"
    )
    report = join_features(report, out_of_time_auc, keys=["target_month"])
    publishing.write_report(
        report, resolve_job_folder(spark, "backtest", output_dir), "backtest_auc"
    )
    return scored


def train_saved_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    subset_no: int = 1,
) -> DataFrame:
    """Train year-over-year trees, save them with their preprocessing, and return their scores for the target month."""
    features, subsets = year_over_year_input(
        ORDER_LINES.read(spark, data_dir), target_month, threshold
    )
    ensemble = cross_validate_trees(
        features.train, {subset_no: subsets[subset_no]}, trees
    ).ensemble
    scores = materialize(ensemble.score(features.score))
    _with_preprocessing(ensemble, features).save(model_dir)
    return scores


def apply_saved_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    target_month: str = TARGET_MONTH,
) -> DataFrame:
    """Score customers active in the last twelve months with saved trees, without retraining."""
    snapshot = Split.year_over_year(target_month).score
    model = SavedTrees.load(spark, model_dir)
    return model.score(
        raw_features(
            ORDER_LINES.read(spark, data_dir), [snapshot], YEAR_OVER_YEAR_FEATURES
        )
    )


def score_with_saved_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    trees: TreeSettings = TreeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Train, save and reload trees, returning the original and reloaded scores to verify the save/load round trip."""
    kwargs = {
        "model_dir": f"{resolve_job_folder(spark, 'saved-trees', output_dir)}/model",
        "target_month": target_month,
    }
    original_scores = train_saved_trees(
        spark, data_dir, threshold=threshold, trees=trees, **kwargs
    )
    # Use a sort-merge join: both sides have one row per customer, and a broadcast would collect one to the driver.
    reloaded_scores = apply_saved_trees(spark, data_dir, **kwargs).hint("merge")
    return join_features(
        original_scores.withColumnRenamed("probability", "fresh_probability"),
        reloaded_scores,
    )


def gbt_score(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    gbt: GbtSettings = GbtSettings(),
) -> DataFrame:
    """Return month-ahead scores from a single MLlib GBT model, as a baseline for the tree ensembles."""
    return baselines.gbt_score(
        features_expanding(ORDER_LINES.read(spark, data_dir), target_month, threshold),
        gbt,
    )


def mlp_score(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = TARGET_MONTH,
    threshold: Amount = SPEND_THRESHOLD,
    mlp: MlpSettings = MlpSettings(),
) -> DataFrame:
    """Score recent customers with a single MLlib multilayer perceptron, as a baseline for the network ensemble."""
    return baselines.mlp_score(
        features_panel(ORDER_LINES.read(spark, data_dir), target_month, threshold), mlp
    )
