"""Jobs that turn saved and logged predictions into published scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import publishing
from tillcast.defaults import (
    FOLDS,
    LAST_SCORED_MONTH,
    MODELS,
    NETWORK,
    SPEND_THRESHOLD,
    YEAR_OVER_YEAR,
)
from tillcast.functions.amounts import Amount, fill_zero, threshold_flag
from tillcast.functions.months import shift_month
from tillcast.models.calibration import calibrate
from tillcast.operators import scores
from tillcast.operators.history import Snapshot, filter_to_month
from tillcast.operators.lookups import join_features, union_with_tag
from tillcast.operators.quality import check_roster
from tillcast.operators.ranking import ordinal_rank
from tillcast.operators.spend import first_last_purchase, monthly_spend
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import (
    read_roster,
    read_scores,
    write_roster,
    write_scores,
)
from tillcast.sources.outputs import write_ordered_csv
from tillcast.sources.tables import (
    FOLD_SCORES,
    FULL_ROSTER,
    ORDER_LINES,
    RECENT_ROSTER,
    SAVED_SCORES,
    Table,
)
from tillcast.workspace import resolve_job_folder, materialize


def _read_month_scores(
    spark: SparkSession, data_dir: str, month: str, models: Sequence[str] = MODELS
) -> DataFrame:
    predicate = (F.col("target_month") == month) & F.col("model_name").isin(*models)
    return scores.latest_scores(SAVED_SCORES.read(spark, data_dir).filter(predicate))


def _blend_roster_scores(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    aligned = scores.align_scores(_read_month_scores(spark, data_dir, month))
    roster = scores.fill_roster(FULL_ROSTER.read(spark, data_dir), aligned)
    return roster.select(
        "customer_id",
        F.round(scores.power_blend(), scores.BLEND_DECIMALS).alias("score"),
    )


def blend_saved_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = LAST_SCORED_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a month's saved scores as one file per model, and blend them into the final score file."""
    folder = resolve_job_folder(spark, "blend", output_dir)
    saved_scores = materialize(_read_month_scores(spark, data_dir, target_month))

    def publish_model_scores(model: str) -> None:
        write_scores(
            saved_scores.filter(F.col("model_name") == model),
            publishing.score_folder(folder, model),
        )

    run_concurrently(spark, publish_model_scores, MODELS)
    return publishing.blend_score_files(FULL_ROSTER.read(spark, data_dir), folder)


def calibrated_blend_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = LAST_SCORED_MONTH,
    learned_month: str | None = None,
    threshold: Amount = SPEND_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the roster's blended scores as calibrated probabilities.

    The calibration is fitted on the blended scores and observed labels of ``learned_month``, which defaults to the
    month before the target.
    """
    learned_month = learned_month or shift_month(target_month, -1)
    spend = monthly_spend(
        filter_to_month(ORDER_LINES.read(spark, data_dir), learned_month)
    )
    train_df = join_features(
        _blend_roster_scores(spark, data_dir, learned_month), spend
    )
    train_df = train_df.withColumn(
        "label", threshold_flag(fill_zero("spend"), threshold)
    )
    calibrated = materialize(
        calibrate(train_df, _blend_roster_scores(spark, data_dir, target_month))
    )
    write_scores(
        calibrated,
        publishing.score_folder(
            resolve_job_folder(spark, "calibration", output_dir), "calibrated"
        ),
    )
    return calibrated


def publish_roster_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = LAST_SCORED_MONTH,
    models: Sequence[str] = (YEAR_OVER_YEAR, NETWORK),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish both rosters and each model's scores for recent customers, zero-filled to cover the full roster.

    The result is read back from the published files and includes each customer's row number.
    """
    folder = resolve_job_folder(spark, "roster-scores", output_dir)

    def publish_roster(table: Table) -> DataFrame:
        write_roster(table.read(spark, data_dir), f"{folder}/rosters/{table.name}")
        roster = read_roster(spark, f"{folder}/rosters/{table.name}")
        check_roster(roster, table.name)
        return roster

    full_roster, recent_roster = run_concurrently(
        spark, publish_roster, [FULL_ROSTER, RECENT_ROSTER]
    )
    saved_scores = _read_month_scores(spark, data_dir, target_month, models).join(
        recent_roster, "customer_id", "left_semi"
    )

    def publish_model_scores(model: str) -> DataFrame:
        model_scores = saved_scores.filter(F.col("model_name") == model).select(
            "customer_id", "probability"
        )
        filled = ordinal_rank(
            scores.fill_roster(full_roster, model_scores, "is_scored"),
            ["customer_id"],
            rank="row_no",
        )
        write_scores(filled, publishing.score_folder(folder, model))
        published_scores = read_scores(spark, publishing.score_folder(folder, model))
        return join_features(
            filled.select("customer_id", "row_no", "is_scored"), published_scores
        )

    return union_with_tag(
        dict(zip(models, run_concurrently(spark, publish_model_scores, models))),
        "model_name",
    )


def top_prospects(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: str = LAST_SCORED_MONTH,
    one_in: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the top ``1 / one_in`` of the roster by blended score, in rank order, with their purchase history."""
    top_customers = scores.select_top_fraction(
        _blend_roster_scores(spark, data_dir, target_month), one_in
    )
    purchases = first_last_purchase(
        ORDER_LINES.read(spark, data_dir), Snapshot(target_month)
    )
    columns = [
        "customer_id",
        "prospect_rank",
        "score",
        "last_purchase",
        fill_zero("monetary").alias("monetary"),
    ]
    prospects = materialize(join_features(top_customers, purchases).select(*columns))
    write_ordered_csv(
        prospects,
        f"{resolve_job_folder(spark, 'prospects', output_dir)}/prospects",
        "prospect_rank",
    )
    return prospects


def fold_average_scores(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Average the fold predictions for each customer and ensemble member, flagging missing folds."""
    return scores.fold_average(
        scores.logged_predictions(FOLD_SCORES.read(spark, data_dir), "score"), folds
    )


def variant_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's logged variant predictions into equally weighted ensemble scores for the full roster."""
    ensemble_scores = scores.variant_average(fold_average_scores(spark, data_dir))
    roster_scores = scores.roster_per_file(
        FULL_ROSTER.read(spark, data_dir), ensemble_scores
    )
    return roster_scores.fillna(0, ["variant_count", "probability"])


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer overlap and agreement between the models' saved scores to assess whether blending helps."""
    return scores.model_agreement(
        scores.latest_scores(SAVED_SCORES.read(spark, data_dir))
    )
