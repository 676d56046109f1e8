"""The preset feature subsets that the tree ensembles average over."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import MONTH_AHEAD, YEAR_OVER_YEAR
from tillcast.functions.amounts import Amount
from tillcast.operators.features import (
    YEAR_OVER_YEAR_FEATURES,
    FeatureSet,
    features_expanding,
    features_year_over_year,
    month_ahead_features,
)
from tillcast.operators.lifetime import LIFETIME_FEATURES
from tillcast.operators.lookups import fan_out
from tillcast.operators.preprocess import assemble_vector
from tillcast.operators.rfm import SCORES
from tillcast.operators.spend import same_month_in_prior_years, season_column

Subsets = Mapping[int, Sequence[str]]

# This month-ahead subset depends only on each customer's own lines, so a streaming job can update it incrementally.
PER_CUSTOMER_SUBSET = 2


def _build_subsets_excluding(
    feature_names: Sequence[str], exclusions: Sequence[Sequence[str]]
) -> dict[int, tuple[str, ...]]:
    return {
        subset_no: tuple(name for name in feature_names if name not in excluded)
        for subset_no, excluded in enumerate(exclusions, start=1)
    }


def month_ahead_subsets(target_month: str) -> dict[int, tuple[str, ...]]:
    """Return five subsets keyed by number. The fifth repeats the first, doubling its weight in the ensemble."""
    two_years_ago_col = season_column(same_month_in_prior_years(target_month)[0])
    # Features excluded from each subset.
    exclusions = [
        ("total_min", "price_sum", "monetary", "monetary_score"),
        ("monetary", *SCORES, *LIFETIME_FEATURES, "live_mean", "mean_gap_month"),
        ("rfm_score", "purchase_frequency", two_years_ago_col),
        ("total_sum", "rfm_score", "avg_order_value"),
        ("total_min", "price_sum", "monetary", "monetary_score"),
    ]
    return _build_subsets_excluding(month_ahead_features(target_month), exclusions)


def year_over_year_subsets() -> dict[int, tuple[str, ...]]:
    """Return two subsets keyed by number. Both exclude ``cohort``, whose training and scoring values never overlap."""
    # Features excluded from each subset.
    exclusions = [
        ("avg_order_value", "profit_margin", "customer_value", "cohort"),
        ("recency_score", "rfm_score", "avg_order_value", "live_mean", "cohort"),
    ]
    return _build_subsets_excluding(YEAR_OVER_YEAR_FEATURES, exclusions)


def subset_vectors(features_df: DataFrame, subsets: Subsets) -> DataFrame:
    """Return one row per input row and subset, with the subset's columns assembled into a ``features`` vector."""
    cases = [
        (
            F.lit(True),
            {"subset_no": subset_no, "features": assemble_vector(feature_names)},
        )
        for subset_no, feature_names in subsets.items()
    ]
    return fan_out(features_df, cases).select(
        "subset_no", "year_month", "customer_id", "label", "features"
    )


def month_ahead_input(
    lines: DataFrame, target_month: str, threshold: Amount
) -> tuple[FeatureSet, Subsets]:
    """Return the month-ahead feature set and its preset subsets."""
    return features_expanding(lines, target_month, threshold), month_ahead_subsets(
        target_month
    )


def year_over_year_input(
    lines: DataFrame, target_month: str, threshold: Amount
) -> tuple[FeatureSet, Subsets]:
    """Return the year-over-year feature set and its preset subsets."""
    return (
        features_year_over_year(lines, target_month, threshold),
        year_over_year_subsets(),
    )


TREE_INPUTS = {MONTH_AHEAD: month_ahead_input, YEAR_OVER_YEAR: year_over_year_input}
