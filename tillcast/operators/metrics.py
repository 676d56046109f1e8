"""Model evaluation metrics. Operators take predictions with ``probability`` and a 0/1 ``label``, grouped by ``by``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.defaults import DECISION_THRESHOLD, MODELS
from tillcast.functions.amounts import fill_zero, ratio, integer_divide
from tillcast.operators.lookups import fan_out, with_group_values
from tillcast.operators.ranking import ordinal_rank, running_totals
from tillcast.operators.scores import BLEND_DECIMALS, power_blend
from tillcast.session import create_small_dataframe
from tillcast.workspace import materialize

# A standard error below this is floating-point noise and is reported as 0.
MIN_STANDARD_ERROR = 1e-9


def _count_labels_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives at each distinct probability, below it (``_before``) and overall (``_total``)."""
    score_counts = predictions.groupBy(*by, "probability").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return running_totals(score_counts, ["probability"], ["positives", "negatives"], by)


def auc_from_score_counts() -> Column:
    """Aggregate per-score label counts into AUC, the fraction of correctly ranked positive-negative pairs.

    Ties count as half. Pair counts use decimals, since billions of rows would overflow a 64-bit integer.
    """
    positives = F.col("positives").cast("decimal(18,0)")
    twice_u_statistic = F.sum(
        positives * (2 * F.col("negatives_before") + F.col("negatives"))
    )
    return ratio(twice_u_statistic, F.sum(positives) * (2 * F.sum("negatives")))


def _share(numerator: Column, denominator: Column) -> Column:
    return fill_zero(ratio(numerator, denominator))


def classification_metrics(
    predictions: DataFrame, by: Sequence[str] = (), decision: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each group's size, mean probability, confusion matrix, precision, recall, F1, accuracy and exact AUC.

    A row is predicted positive if its probability is strictly above the ``decision`` threshold. Precision, recall and
    F1 are 0 where undefined; AUC is null unless both classes are present.
    """
    predicted_positive = F.col("probability") > decision
    row_count = F.col("positives") + F.col("negatives")

    def sum_where(col_name: str, condition: Column) -> Column:
        return fill_zero(F.sum(F.when(condition, F.col(col_name))))

    counts = (
        _count_labels_by_score(predictions, by)
        .groupBy(*by)
        .agg(
            fill_zero(F.sum(row_count)).alias("row_count"),
            fill_zero(F.sum("positives")).alias("positives"),
            ratio(F.sum(F.col("probability") * row_count), F.sum(row_count)).alias(
                "mean_probability"
            ),
            sum_where("positives", predicted_positive).alias("tp"),
            sum_where("negatives", predicted_positive).alias("fp"),
            sum_where("positives", ~predicted_positive).alias("fn"),
            sum_where("negatives", ~predicted_positive).alias("tn"),
            auc_from_score_counts().alias("auc"),
        )
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "precision": _share(tp, tp + fp),
            "recall": _share(tp, tp + fn),
            "f1": _share(2 * tp, 2 * tp + fp + fn),
            "accuracy": ratio(tp + tn, "row_count"),
        }
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``row_count``, ``positives`` and exact area under the ROC curve."""
    return classification_metrics(predictions, by).select(
        *by, "row_count", "positives", "auc"
    )


def accuracy(
    predictions: DataFrame, by: Sequence[str] = (), decision: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the fraction of correct predictions per group. Unlike AUC, this needs no sort."""
    is_correct = (F.col("probability") > decision) == (F.col("label") == 1)
    return predictions.groupBy(*by).agg(F.avg(is_correct.cast("int")).alias("accuracy"))


def cv_auc_summary(held_out: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC per ``fold_no``, adding the group's mean fold AUC and pooled out-of-fold AUC to every row."""
    projections = [
        (F.lit(True), {"fold": F.col("fold_no")}),
        (F.lit(True), {"fold": F.lit(None).cast("int")}),
    ]
    aucs = roc_auc(fan_out(held_out, projections), [*by, "fold"])
    is_fold = F.col("fold").isNotNull()
    # Average folds in a fixed order so that ensemble members with equal fold AUCs get bit-identical means.
    window = (
        Window.partitionBy(*by)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return aucs.select(
        *by,
        F.col("fold").alias("fold_no"),
        "row_count",
        "positives",
        F.col("auc").alias("fold_auc"),
        F.avg(F.when(is_fold, F.col("auc"))).over(window).alias("mean_auc"),
        F.max(F.when(~is_fold, F.col("auc"))).over(window).alias("pooled_auc"),
    ).filter(F.col("fold_no").isNotNull())


def placements(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the DeLong ``placement`` value: the fraction of a row's opposite-class pairs that are ranked correctly.

    Ties count as half. Within either class, the mean placement equals the AUC. The value is null if the group has no
    rows of the opposite class.
    """
    by_score = _count_labels_by_score(predictions, by).select(
        *by,
        "probability",
        ratio(
            F.col("negatives_before") + F.col("negatives") / 2, "negatives_total"
        ).alias("_if_positive"),
        (
            1
            - ratio(
                F.col("positives_before") + F.col("positives") / 2, "positives_total"
            )
        ).alias("_if_negative"),
    )
    placement = F.when(F.col("label") == 1, F.col("_if_positive")).otherwise(
        F.col("_if_negative")
    )
    return predictions.join(by_score, [*by, "probability"]).select(
        *predictions.columns, placement.alias("placement")
    )


def auc_differences(
    df: DataFrame, scores: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute both AUCs and the standard error of their difference for each pair of named ``scores``.

    ``df`` has one ``label`` per group and ``customer_id``. Both scores rank the same customers, so their errors are
    correlated; DeLong's method (1988) accounts for this using the variance of per-customer placement differences.
    Placements come from running totals over distinct scores, which avoids a cross join of customers.
    """
    projections = [
        (F.lit(True), {"model": name, "probability": score})
        for name, score in scores.items()
    ]
    predictions = materialize(
        fan_out(df, projections).select(
            *by, "customer_id", "label", "model", "probability"
        )
    )
    pivot_cols = [
        F.max(F.when(F.col("model") == name, F.col("placement"))).alias(name)
        for name in scores
    ]
    by_customer = placements(predictions, [*by, "model"]).groupBy(
        *by, "customer_id", "label"
    )
    pivoted = by_customer.agg(F.struct(*pivot_cols).alias("placements"))
    by_model = F.col("placements")
    pairs = [
        {"model_a": a, "model_b": b, "a": by_model[a], "b": by_model[b]}
        for a, b in combinations(sorted(scores), 2)
    ]

    is_positive = F.col("label") == 1
    is_negative = F.col("label") == 0
    diff = F.col("a") - F.col("b")
    variances = [
        ratio(F.var_samp(F.when(mask, diff)), F.count_if(mask))
        for mask in (is_positive, is_negative)
    ]
    std_error = F.sqrt(variances[0] + variances[1])
    return (
        fan_out(pivoted, [(F.lit(True), pair) for pair in pairs])
        .groupBy(*by, "model_a", "model_b")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(is_negative).alias("negatives"),
            *[
                F.avg(F.when(is_positive, F.col(side))).alias(f"auc_{side}")
                for side in "ab"
            ],
            F.when(std_error < MIN_STANDARD_ERROR, 0.0)
            .otherwise(std_error)
            .alias("std_error"),
        )
    )


def select_best_iteration(
    curve: DataFrame,
    by: Sequence[str],
    step_col: str,
    patience: int,
    ties_improve: bool = True,
) -> DataFrame:
    """Apply early stopping to each ``auc`` learning curve, returning the last step and the best step up to it.

    Training stops after ``patience`` consecutive steps without improvement; any later steps are ignored.
    """
    step_window = Window.partitionBy(*by).orderBy(step_col)
    auc = F.col("auc")
    previous_best = F.max("auc").over(
        step_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_improvement = F.coalesce(
        auc >= previous_best if ties_improve else auc > previous_best, F.lit(True)
    )
    last_improvement = F.max(F.when(F.col("is_gain"), F.col("visit"))).over(step_window)
    stop_position = F.min(F.when(F.col("misses") >= patience, F.col("visit"))).over(
        Window.partitionBy(*by)
    )
    truncated_curve = (
        curve.filter(auc.isNotNull())
        .withColumns(
            {"visit": F.row_number().over(step_window), "is_gain": is_improvement}
        )
        .withColumn("misses", F.col("visit") - last_improvement)
        .withColumn("stop", stop_position)
        .filter(F.col("stop").isNull() | (F.col("visit") <= F.col("stop")))
    )
    return truncated_curve.groupBy(*by).agg(
        F.max(F.when(F.col("is_gain"), F.col(step_col))).alias("best_step"),
        F.max("auc").alias("best_auc"),
        F.max(step_col).alias("last_step"),
        F.max("stop").isNotNull().alias("stopped_early"),
    )


def threshold_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct probability as a threshold.

    Rows strictly above the threshold are predicted positive. ``is_best`` marks each group's highest F1, with ties
    broken by the highest threshold.
    """
    total_positives = F.col("positives_total")
    total_negatives = F.col("negatives_total")
    tp = total_positives - F.col("positives_before") - F.col("positives")
    fp = total_negatives - F.col("negatives_before") - F.col("negatives")
    points = _count_labels_by_score(predictions, by).select(
        *by,
        F.col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        _share(tp, tp + fp).alias("precision"),
        _share(tp, total_positives).alias("recall"),
        _share(fp, total_negatives).alias("false_positive_rate"),
        _share(2 * tp, tp + fp + total_positives).alias("f1"),
    )
    best = points.groupBy(*by).agg(
        F.max(F.struct("f1", "threshold"))["threshold"].alias("best")
    )
    return (
        with_group_values(points, best, by)
        .withColumn("is_best", F.col("threshold") == F.col("best"))
        .drop("best")
    )


def decile_lift(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gains per group and score decile. Decile 1 has the highest scores."""
    projected = predictions.select(*by, "customer_id", "probability", "label")
    ranked = ordinal_rank(projected, [F.desc("probability"), "customer_id"], by)
    decile = (integer_divide((F.col("rank") - 1) * 10, F.col("group_size")) + 1).cast(
        "int"
    )
    deciles = ranked.groupBy(*by, decile.alias("decile")).agg(
        F.count("*").alias("customers"),
        F.sum("label").alias("positives"),
        F.avg("probability").alias("mean_probability"),
    )
    window = Window.partitionBy(*by)
    positive_rate = ratio("positives", "customers")
    total_positives = F.sum("positives").over(window)
    return deciles.withColumns(
        {
            "positive_rate": positive_rate,
            "lift": ratio(
                positive_rate, ratio(total_positives, F.sum("customers").over(window))
            ),
            "captured_share": ratio(
                F.sum("positives").over(window.orderBy("decile")), total_positives
            ),
        }
    )


def blend_search(
    aligned_scores: DataFrame,
    models: Sequence[str] = MODELS,
    weights: Sequence[float] = (0.0, 0.5, 1.0),
    powers: Sequence[float] = (0.5, 1.0),
) -> DataFrame:
    """Grid-search weights and powers in one pass, returning the AUC of each blend of labelled ``p_<model>`` columns."""
    param_cols = ["power", *[f"w_{model}" for model in models]]
    grid = [
        (power, *combo)
        for power in powers
        for combo in product(weights, repeat=len(models))
        if any(combo)
    ]
    schema = ", ".join(["choice int", *[f"{name} double" for name in param_cols]])
    grid_df = create_small_dataframe(
        aligned_scores.sparkSession,
        [(i, *params) for i, params in enumerate(grid)],
        schema,
    )

    exploded = aligned_scores.withColumn(
        "choice", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1)))
    )
    blend = power_blend(
        {model: F.col(f"w_{model}") for model in models}, F.col("power")
    )
    blended = exploded.join(F.broadcast(grid_df), "choice").withColumn(
        "probability", F.round(blend, BLEND_DECIMALS)
    )
    customer_count = fill_zero("row_count").alias("customers")
    return grid_df.join(roc_auc(blended, ["choice"]), "choice", "left").select(
        *param_cols, customer_count, "auc"
    )
