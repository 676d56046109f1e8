"""Clean, align, average and blend model scores. Scores are always matched on customer ID, never by row position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import (
    BLEND_POWER,
    BLEND_WEIGHTS,
    DECISION_THRESHOLD,
    FOLDS,
    MODELS,
)
from tillcast.functions.amounts import sum_columns, fill_zero
from tillcast.functions.moments import correlation
from tillcast.operators.lookups import broadcast_if_small
from tillcast.operators.ranking import ordinal_rank
from tillcast.workspace import materialize

SCORE_FILE_KEYS = ("target_month", "model_name")

# Blended scores are rounded to this many decimals before comparison, so floating-point noise never breaks a tie.
BLEND_DECIMALS = 9


def is_valid_probability() -> Column:
    """Check whether ``probability`` is in [0, 1]. Evaluates to false, not null, for null and NaN."""
    return F.col("probability").isNotNull() & F.col("probability").between(0.0, 1.0)


def latest_scores(saved_scores: DataFrame) -> DataFrame:
    """Return the latest valid score per customer, month and model, breaking ties by the highest probability."""
    latest = F.max(F.struct("saved_at", "probability")).alias("latest")
    keys = ["customer_id", *SCORE_FILE_KEYS]
    return (
        saved_scores.filter(is_valid_probability())
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )


def logged_predictions(log: DataFrame, role: str | None = None) -> DataFrame:
    """Return the valid, deduplicated rows of a prediction log, optionally filtered to one ``row_role``."""
    return (
        (log if role is None else log.filter(F.col("row_role") == role))
        .filter(is_valid_probability())
        .distinct()
    )


def align_scores(
    scores: DataFrame,
    models: Sequence[str] = MODELS,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Pivot scores into ``p_<model>`` columns, one row per key scored by any of the models. Missing scores become 0."""
    model_name = F.col("model_name")
    probability = F.col("probability")
    pivot_cols = [
        fill_zero(F.max(F.when(model_name == model, probability))).alias(f"p_{model}")
        for model in models
    ]
    return scores.filter(model_name.isin(*models)).groupBy(*keys).agg(*pivot_cols)


def fill_roster(
    roster: DataFrame, scores: DataFrame, flag_col: str | None = None
) -> DataFrame:
    """Left-join scores onto the roster, filling missing scores with 0. Optional ``flag_col`` marks scored customers."""
    score_cols = [name for name in scores.columns if name != "customer_id"]
    joined = roster.select("customer_id").join(
        scores.withColumn("_scored", F.lit(True)), "customer_id", "left"
    )
    flags = [F.col("_scored").isNotNull().alias(flag_col)] if flag_col else []
    return joined.select(
        "customer_id", *flags, *[fill_zero(name).alias(name) for name in score_cols]
    )


def power_blend(
    weights: Mapping[str, float | Column] = BLEND_WEIGHTS,
    power: float | Column = BLEND_POWER,
) -> Column:
    """Return the weighted sum of each ``p_<model>`` raised to ``power``. This is a ranking score, not a probability."""
    return sum_columns(
        F.pow(f"p_{model}", power) * weight for model, weight in weights.items()
    )


def select_top_fraction(scored: DataFrame, denominator: int = 10) -> DataFrame:
    """Return the top ``1 / denominator`` of customers by ``score``, rounded up, with their ``prospect_rank``."""
    rounded = scored.withColumn("score", F.round("score", BLEND_DECIMALS))
    ranked = ordinal_rank(
        rounded, [F.desc("score"), "customer_id"], rank="prospect_rank"
    )
    return ranked.filter(
        (F.col("prospect_rank") - 1) * denominator < F.col("group_size")
    ).drop("group_size")


def fold_average(predictions: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Average fold predictions per customer and ensemble member. Missing folds are ignored, not treated as 0."""
    return predictions.groupBy("customer_id", *SCORE_FILE_KEYS, "variant_no").agg(
        F.count("*").cast("int").alias("fold_count"),
        F.avg("probability").alias("probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        (F.count_if(F.col("fold_no").between(1, num_folds)) == num_folds).alias(
            "is_complete"
        ),
    )


def variant_average(member_scores: DataFrame) -> DataFrame:
    """Compute the ensemble score per customer, month and model as the unweighted mean of its variants."""
    return member_scores.groupBy("customer_id", *SCORE_FILE_KEYS).agg(
        F.count("*").cast("int").alias("variant_count"),
        F.avg("probability").alias("probability"),
        F.min("probability").alias("lowest_variant"),
        F.max("probability").alias("highest_variant"),
    )


def roster_per_file(roster: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per roster customer for each month and model pair in ``scores``. Missing scores are null.

    Score files are numbered and the numbers are exploded per customer, so the work is bounded by the output size.
    """
    scores = materialize(scores)
    files = materialize(
        ordinal_rank(
            scores.select(*SCORE_FILE_KEYS).distinct(), SCORE_FILE_KEYS, rank="file_no"
        ).drop("group_size")
    )
    file_numbers = F.sequence(F.lit(1).cast("long"), F.lit(max(files.count(), 1)))
    exploded = roster.select("customer_id", F.explode(file_numbers).alias("file_no"))
    expected_keys = exploded.join(broadcast_if_small(files), "file_no")
    return expected_keys.drop("file_no").join(
        scores, ["customer_id", *SCORE_FILE_KEYS], "left"
    )


def model_agreement(
    scores: DataFrame, decision: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute customer overlap and agreement for each pair of models that scored the same month.

    ``scores`` must have one row per customer, month and model, so each customer counts at most once per output row.
    """
    scores = materialize(scores.select("customer_id", *SCORE_FILE_KEYS, "probability"))

    def join_model_pairs(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
        a, b = (
            df.withColumnsRenamed({"model_name": f"model_{side}", value_col: side})
            for side in "ab"
        )
        return a.join(b, keys).filter(F.col("model_a") < F.col("model_b"))

    pair_keys = ["target_month", "model_a", "model_b"]
    a = F.col("a")
    b = F.col("b")
    agreement = (
        join_model_pairs(scores, ["customer_id", "target_month"], "probability")
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("shared_customers"),
            correlation(a, b).alias("correlation"),
            F.avg(F.abs(a - b)).alias("mean_abs_difference"),
            F.avg(((a > decision) != (b > decision)).cast("int")).alias("disagreement"),
        )
    )
    customer_counts = join_model_pairs(
        scores.groupBy(*SCORE_FILE_KEYS).count(), ["target_month"], "count"
    )
    shared_count = fill_zero("shared_customers")
    return customer_counts.join(agreement, pair_keys, "left").select(
        *pair_keys,
        shared_count.alias("shared_customers"),
        (a - shared_count).alias("only_a"),
        (b - shared_count).alias("only_b"),
        "correlation",
        "mean_abs_difference",
        "disagreement",
    )
