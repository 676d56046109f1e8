"""Plain SQL for the jobs in :mod:`tillcast.plans.features`."""

from __future__ import annotations

from tillcast.plans.customers_sql import (
    MONTHLY_LINE_STATS,
    SPEND_AGGREGATES,
    high_months,
    tenure,
)
from tillcast.plans.shared_sql import (
    monthly_activity,
    history_lines,
    money,
    rfm_measures,
    rfm_scores,
)

_SHARED_FEATURES = """total_max total_min total_sum price_max price_min price_sum recency frequency monetary recency_score
    frequency_score monetary_score rfm_score avg_order_value purchase_frequency profit_margin customer_value cltv"""
_MONTH_AHEAD_FEATURES = f"{_SHARED_FEATURES} spend_2009_12 spend_2010_12 all_mean live_mean cohort mean_gap_month".split()
_YEAR_OVER_YEAR_FEATURES = f"{_SHARED_FEATURES} all_mean live_mean prior_year_spend over_rate cohort mean_gap_month".split()
_INTEGER_FEATURES = (
    "recency frequency recency_score frequency_score monetary_score".split()
)
_CATEGORY_FEATURES = ["rfm_score", "cohort"]


def _snapshot(month: str, trailing: bool) -> str:
    return f"""
SELECT '{month}' AS year_month, (next_spend > 300)::INT AS label, * FROM {rfm_scores(month, trailing)}
JOIN (
    SELECT customer_id, {SPEND_AGGREGATES},
        {money("sum(total) FILTER (buy_month = DATE '2009-12-01')")} AS spend_2009_12,
        {money("sum(total) FILTER (buy_month = DATE '2010-12-01')")} AS spend_2010_12,
        {money(f"sum(total) FILTER (buy_month = DATE '{month}-01' - INTERVAL 1 YEAR)")} AS prior_year_spend
    FROM {history_lines(month, trailing)} GROUP BY customer_id) USING (customer_id)
JOIN (SELECT customer_id, all_mean, live_mean FROM ({tenure(month, trailing)})) USING (customer_id)
JOIN (
    SELECT customer_id, strftime(cohort, '%Y-%m') AS cohort, avg(gap_month) AS mean_gap_month
    FROM {monthly_activity(history_lines(month, trailing))} GROUP BY 1, 2) USING (customer_id)
LEFT JOIN (SELECT customer_id, over_rate FROM ({high_months(month)})) USING (customer_id)"""


def _both(train_month: str, trailing: bool) -> str:
    return f"({_snapshot(train_month, trailing)} UNION ALL {_snapshot('2011-12', trailing)})"


def _feature(name: str, fill_from: str | None) -> str:
    if name in _CATEGORY_FEATURES:
        return f"(dense_rank() OVER (ORDER BY raw.{name}) - 1)::INT AS {name}"
    if name in _INTEGER_FEATURES:
        return name
    median_expr = (
        f"median(raw.{name}::DOUBLE) FILTER (year_month = '{fill_from}') OVER ()"
        if fill_from
        else "NULL"
    )
    return f"coalesce(raw.{name}::DOUBLE, {median_expr}) AS {name}"


def _feature_table(
    source_sql: str, feature_names: list[str], fill_from: str | None = None
) -> str:
    feature_exprs = ", ".join(_feature(name, fill_from) for name in feature_names)
    return (
        f"SELECT customer_id, year_month, label, {feature_exprs} FROM {source_sql} raw"
    )


def _vectors(
    model: str, feature_names: list[str], subset_no: int, excluded_features: str
) -> str:
    feature_exprs = ", ".join(
        f"{name}::DOUBLE"
        for name in feature_names
        if name not in excluded_features.split()
    )
    return f"""
SELECT '{model}' AS model_name, {subset_no} AS subset_no, year_month, customer_id, label, [{feature_exprs}] AS features
FROM {model}"""


def _panel(month: str) -> str:
    pivot_exprs = ", ".join(
        f"coalesce(max({measure}_{statistic}) FILTER (slot = {slot}), 0)::DOUBLE AS m{slot:02d}_{measure}_{statistic}"
        for slot in range(1, 13)
        for measure in ("total", "price", "quantity")
        for statistic in ("min", "max", "sum", "count", "std", "skew", "mean")
    )
    return f"""
SELECT customer_id, '{month}' AS year_month, (next_spend > 300)::INT AS label, {pivot_exprs}
FROM {rfm_measures(month, True)}
JOIN (SELECT *, 13 - date_diff('month', (year_month || '-01')::DATE, DATE '{month}-01') AS slot FROM stats)
    USING (customer_id)
GROUP BY customer_id, next_spend"""


def _last_month_means(month: str) -> str:
    mean_exprs = ", ".join(
        f"avg({measure}) FILTER (buy_month = DATE '{month}-01' - INTERVAL 1 MONTH) AS {measure}_mean"
        for measure in ("total", "price", "quantity")
    )
    return f"SELECT customer_id, '{month}' AS year_month, {mean_exprs} FROM {history_lines(month, True)} GROUP BY customer_id"


FEATURES_MONTH_AHEAD = _feature_table(_both("2011-11", False), _MONTH_AHEAD_FEATURES)

FEATURES_YEAR_OVER_YEAR = _feature_table(
    _both("2010-12", True), _YEAR_OVER_YEAR_FEATURES, fill_from="2010-12"
)

FEATURES_MONTHLY_PANEL = f"WITH stats AS ({MONTHLY_LINE_STATS}) {_panel('2010-12')} UNION ALL {_panel('2011-12')}"

CATEGORY_CODES = f"""
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
    count(*) FILTER (year_month = '2011-11') AS train_customers,
    count(*) FILTER (year_month = '2011-12') AS score_customers
FROM (
    SELECT year_month, unnest(['rfm_score', 'cohort']) AS feature, unnest([rfm_score, cohort]) AS category
    FROM {_both('2011-11', False)})
GROUP BY feature, category"""

MEDIAN_IMPUTE = f"""
SELECT customer_id, year_month, {_feature('total_mean', '2010-12')}, {_feature('price_mean', '2010-12')},
    {_feature('quantity_mean', '2010-12')},
    (3 - list_count([raw.total_mean, raw.price_mean, raw.quantity_mean]))::INT AS missing_count
FROM ({_last_month_means('2010-12')} UNION ALL {_last_month_means('2011-12')}) raw"""

_SUBSETS = [
    _vectors(
        "month_ahead",
        _MONTH_AHEAD_FEATURES,
        1,
        "total_min price_sum monetary monetary_score",
    ),
    _vectors(
        "month_ahead",
        _MONTH_AHEAD_FEATURES,
        2,
        """monetary recency_score frequency_score monetary_score rfm_score avg_order_value purchase_frequency
        profit_margin customer_value cltv live_mean mean_gap_month""",
    ),
    _vectors(
        "month_ahead",
        _MONTH_AHEAD_FEATURES,
        3,
        "rfm_score purchase_frequency spend_2009_12",
    ),
    _vectors(
        "month_ahead", _MONTH_AHEAD_FEATURES, 4, "total_sum rfm_score avg_order_value"
    ),
    _vectors(
        "month_ahead",
        _MONTH_AHEAD_FEATURES,
        5,
        "total_min price_sum monetary monetary_score",
    ),
    _vectors(
        "year_over_year",
        _YEAR_OVER_YEAR_FEATURES,
        1,
        "avg_order_value profit_margin customer_value cohort",
    ),
    _vectors(
        "year_over_year",
        _YEAR_OVER_YEAR_FEATURES,
        2,
        "recency_score rfm_score avg_order_value live_mean cohort",
    ),
]

FEATURE_SUBSET_VECTORS = f"""
WITH month_ahead AS MATERIALIZED ({FEATURES_MONTH_AHEAD}), year_over_year AS MATERIALIZED ({FEATURES_YEAR_OVER_YEAR})
{' UNION ALL '.join(_SUBSETS)}"""


def _profile(model: str, features_sql: str) -> str:
    return f"""
SELECT '{model}' AS model_name, year_month, feature, count(*) AS customers, count(*) FILTER (label = 1) AS positives,
    count(*) - count(value) AS null_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    median(value) AS median_value
FROM (SELECT year_month, label, COLUMNS(* EXCLUDE (customer_id, year_month, label))::DOUBLE FROM ({features_sql}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (year_month, label))))
GROUP BY year_month, feature"""


FEATURE_STORE_BUILD = " UNION ALL ".join(
    [
        _profile("month_ahead", FEATURES_MONTH_AHEAD),
        _profile("year_over_year", FEATURES_YEAR_OVER_YEAR),
        _profile("network", FEATURES_MONTHLY_PANEL),
    ]
)
