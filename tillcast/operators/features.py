"""The three labelled feature sets used to train the propensity models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import SPEND_THRESHOLD
from tillcast.functions.amounts import (
    Amount,
    sum_columns,
    exceeds,
    net_sum,
    ratio,
    threshold_flag,
)
from tillcast.functions.months import (
    elapsed_days,
    in_month,
    month_diff,
    month_index,
    month_key,
    month_of,
    shift_month,
)
from tillcast.operators import spend
from tillcast.operators.history import (
    Log,
    Snapshot,
    Split,
    any_of,
    apply_per_customer,
    snapshot_lines,
)
from tillcast.operators.lifetime import LIFETIME_FEATURES, customer_lifetime_value
from tillcast.operators.lookups import fan_out
from tillcast.operators.panel import MEASURES as LINE_MEASURES
from tillcast.operators.panel import monthly_panel, monthly_stats, panel_columns
from tillcast.operators.preprocess import (
    fill_medians,
    require_columns,
    training_medians,
    features_with_missing_values,
)
from tillcast.operators.rfm import MEASURES, SCORES, rfm_scores
from tillcast.session import create_small_dataframe
from tillcast.workspace import materialize, materialize_with_metrics

KEYS = ("customer_id", "year_month")
CATEGORY_FEATURES = ("rfm_score", "cohort")
LAST_MONTH_MEANS = tuple(f"{measure}_mean" for measure in LINE_MEASURES)

_VALUE_FEATURES = (*spend.SPEND_STATS, *MEASURES, *SCORES, *LIFETIME_FEATURES)
_TENURE_FEATURES = ("all_mean", "live_mean")
_COHORT_FEATURES = ("cohort", "mean_gap_month")

YEAR_OVER_YEAR_FEATURES = (
    *_VALUE_FEATURES,
    *_TENURE_FEATURES,
    "prior_year_spend",
    "over_rate",
    *_COHORT_FEATURES,
)


def month_ahead_features(target_month: str) -> tuple[str, ...]:
    """Return the month-ahead feature names, including two for the target's calendar month in prior years."""
    seasonal_features = [
        spend.season_column(month)
        for month in spend.same_month_in_prior_years(target_month)
    ]
    return (*_VALUE_FEATURES, *seasonal_features, *_TENURE_FEATURES, *_COHORT_FEATURES)


@dataclass(frozen=True)
class FeatureSet:
    """Rows of ``customer_id, year_month, label`` and the features in ``names``, for both snapshots of a split."""

    rows: DataFrame
    split: Split
    names: tuple[str, ...]
    vocabulary: DataFrame | None = None

    @property
    def is_training(self) -> Column:
        """Whether a row belongs to the training snapshot."""
        return F.col("year_month") == self.split.train.year_month

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(self.is_training)

    @property
    def score(self) -> DataFrame:
        """The scoring rows. Their labels are valid only once the target month has been observed."""
        return self.rows.filter(~self.is_training)


def select_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the keys, the label and the named features, in that order."""
    require_columns(df, names)
    return df.select(*KEYS, "label", *names)


def _aggregate_months_and_orders(
    lines: DataFrame, snapshots: Sequence[Snapshot], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate lines in one scan to a row per customer-month and a row per customer-order (with a null ``month``).

    An order can span months, so order counts cannot be derived from monthly aggregates. Rows are replicated for each
    snapshot that needs them.
    """
    # Grouping sets would give the same result, but Spark would lose the existing partitioning by customer.
    exploded = snapshot_lines(lines, snapshots).withColumn(
        "by_month", F.explode(F.lit([True, False]))
    )
    month = F.when(F.col("by_month"), month_of("order_date"))
    order = F.when(~F.col("by_month"), F.col("order_id"))
    history_flags = [
        F.bool_or(snapshot.covers()).alias(f"in_{i}")
        for i, snapshot in enumerate(snapshots)
    ]
    grouped = exploded.groupBy(
        "customer_id", month.alias("month"), order.alias("order_id")
    )
    rollup = grouped.agg(*spend.line_aggregates(*metrics), *history_flags)
    cases = [
        (
            F.col(f"in_{i}") | snapshot.targets("month"),
            {
                "year_month": snapshot.year_month,
                "cutoff": snapshot.cutoff,
                "in_history": snapshot.covers("month"),
            },
        )
        for i, snapshot in enumerate(snapshots)
    ]
    return fan_out(rollup.withColumn("spend", F.col("total_sum")), cases)


def history_columns(cutoff: Column) -> dict[str, Column]:
    """Return the features derived from a customer's ``total_sum`` and purchase span, shared by batch and streaming."""
    return {
        "recency": elapsed_days(F.col("last_purchase"), cutoff),
        "monetary": F.col("total_sum"),
        "cohort": month_key("first_purchase"),
        **spend.tenure_columns(cutoff, "total_sum"),
    }


def customer_profile(
    lines: DataFrame,
    snapshots: Sequence[Snapshot],
    threshold: Amount = SPEND_THRESHOLD,
    seasons: Sequence[str] = (),
) -> DataFrame:
    """Compute the label and all features that depend only on a single customer's lines.

    Snapshots must have distinct months, and they share one rollup. The target month is used only for the label.
    """
    metrics = (*spend.SPEND_STATS, *spend.PURCHASE_SPAN)
    in_history = F.col("in_history")
    active_month = F.when(in_history, month_index("month"))
    summed_gaps = F.sum(active_month) - F.min(active_month) * F.count(active_month)
    customers = (
        _aggregate_months_and_orders(lines, snapshots, metrics)
        .groupBy(*KEYS)
        .agg(
            F.max("cutoff").alias("cutoff"),
            F.count("order_id").alias("frequency"),
            threshold_flag(net_sum("spend", ~in_history), threshold).alias("label"),
            *spend.merge_partial_aggregates(*metrics, only=in_history),
            *[
                net_sum("spend", in_history & in_month("month", month)).alias(
                    spend.season_column(month)
                )
                for month in seasons
            ],
            net_sum("spend", month_diff("cutoff", "month") == 12).alias(
                "prior_year_spend"
            ),
            F.count_if(in_history & exceeds("spend", threshold)).alias("over_count"),
            ratio(summed_gaps, F.count(active_month)).alias("mean_gap_month"),
        )
        .filter(F.col("first_purchase").isNotNull())
    )
    return customers.withColumns(history_columns(F.col("cutoff"))).withColumn(
        "over_rate", spend.over_rate()
    )


def raw_features(
    log: Log,
    snapshots: Sequence[Snapshot],
    names: Sequence[str],
    threshold: Amount = SPEND_THRESHOLD,
    seasons: Sequence[str] = (),
) -> DataFrame:
    """Return the named features before encoding and imputation. RFM scores and CLTV are computed per snapshot."""
    profile = apply_per_customer(
        log, lambda lines: customer_profile(lines, snapshots, threshold, seasons)
    )
    profile = profile.select(
        *[
            name
            for name in profile.columns
            if name in {*KEYS, "label", *MEASURES, *names}
        ]
    )
    df = select_features(
        customer_lifetime_value(rfm_scores(profile, ["year_month"]), by=["year_month"]),
        names,
    )
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def _encode_and_impute(
    raw: DataFrame, split: Split, names: tuple[str, ...], filled: Sequence[str] = ()
) -> FeatureSet:
    """Ordinal-encode the categorical features and impute the ``filled`` features with training medians.

    There are at most 125 segments and one cohort per month, so the categories can be inlined as literals.
    """
    category_aggs = {
        name: F.sort_array(F.collect_set(name)) for name in CATEGORY_FEATURES
    }
    raw, metrics = materialize_with_metrics(
        raw, incomplete=features_with_missing_values(filled), **category_aggs
    )
    features_to_impute = metrics.pop("incomplete")
    codes = [
        (name, category, code)
        for name, values in metrics.items()
        for code, category in enumerate(values)
    ]
    vocabulary = create_small_dataframe(
        raw.sparkSession, codes, "feature string, category string, code int"
    )
    positions = {
        name: F.array_position(F.lit(values).cast("array<string>"), F.col(name))
        for name, values in metrics.items()
    }
    encoded = raw.withColumns(
        {name: (position - 1).cast("int") for name, position in positions.items()}
    )
    feature_set = FeatureSet(encoded, split, names, vocabulary)
    return replace(
        feature_set,
        rows=fill_medians(
            encoded, training_medians(feature_set.train, features_to_impute)
        ),
    )


def features_expanding(
    log: Log, target_month: str, threshold: Amount = SPEND_THRESHOLD
) -> FeatureSet:
    """Build 24 features over all history, for training on the month before the target. Nulls are not imputed."""
    split = Split.month_ahead(target_month)
    names = month_ahead_features(target_month)
    return _encode_and_impute(
        raw_features(
            log, split, names, threshold, spend.same_month_in_prior_years(target_month)
        ),
        split,
        names,
    )


def features_year_over_year(
    log: Log, target_month: str, threshold: Amount = SPEND_THRESHOLD
) -> FeatureSet:
    """Build 24 features over a twelve-month window, for training on the same month of the prior year.

    Nulls are imputed with training medians.
    """
    split = Split.year_over_year(target_month)
    names = YEAR_OVER_YEAR_FEATURES
    numeric_features = [name for name in names if name not in CATEGORY_FEATURES]
    return _encode_and_impute(
        raw_features(log, split, names, threshold),
        split,
        names,
        filled=numeric_features,
    )


def features_panel(
    log: Log, target_month: str, threshold: Amount = SPEND_THRESHOLD
) -> FeatureSet:
    """Build 252 monthly line statistics, for training on the same month of the prior year."""
    split = Split.year_over_year(target_month)
    panel = apply_per_customer(
        log,
        lambda lines: monthly_panel(lines, [s.year_month for s in split], threshold),
    )
    return FeatureSet(materialize(panel), split, tuple(panel_columns()))


def last_month_means(lines: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return the mean total, price and quantity in each snapshot's last month, for every customer with history.

    The means are null for the many customers inactive in that month; ``missing_count`` counts the null means per row.
    """
    monthly = monthly_stats(
        lines.filter(any_of(snapshot.covers() for snapshot in snapshots))
    )
    cases = [
        (
            s.covers("month"),
            {
                "year_month": s.year_month,
                "is_last": in_month("month", shift_month(s.year_month, -1)),
            },
        )
        for s in snapshots
    ]
    means = [
        F.max(F.when(F.col("is_last"), F.col(name))).alias(name)
        for name in LAST_MONTH_MEANS
    ]
    missing_count = sum_columns(
        F.col(name).isNull().cast("int") for name in LAST_MONTH_MEANS
    )
    return (
        fan_out(monthly, cases)
        .groupBy(*KEYS)
        .agg(*means)
        .withColumn("missing_count", missing_count)
    )
