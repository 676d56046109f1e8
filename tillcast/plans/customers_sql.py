"""Reference SQL for the jobs in :mod:`tillcast.plans.customers`."""

from __future__ import annotations

from tillcast.plans.shared_sql import (
    VALID_ORDER_LINES,
    MONTHLY,
    bucket,
    history_lines,
    money,
    quintile_edges,
    rfm_measures,
    rfm_scores,
)

_SNAPSHOTS = [
    ("expanding", "train", "2011-11", "2011-12"),
    ("expanding", "score", "2011-12", "2011-11"),
    ("trailing", "train", "2010-12", "2011-12"),
    ("trailing", "score", "2011-12", "2010-12"),
]

SPEND_AGGREGATES = f"""
    max(total) AS total_max, min(total) AS total_min, {money('sum(total)')} AS total_sum,
    max(price) AS price_max, min(price) AS price_min, {money('sum(price)')} AS price_sum"""


def tenure(month: str, trailing: bool = False) -> str:
    """Return SQL for tenure and mean monthly spend as of ``month``."""
    return f"""
SELECT customer_id, min(order_date) AS first_purchase, max(order_date) AS last_purchase,
    date_diff('month', min(buy_month), max(buy_month))::INT AS live_month,
    date_diff('month', min(buy_month), DATE '{month}-01')::INT AS all_month,
    {money('sum(total)')}::DOUBLE / (live_month + 1) AS live_mean,
    {money('sum(total)')}::DOUBLE / (all_month + 1) AS all_mean
FROM {history_lines(month, trailing)} GROUP BY customer_id"""


def high_months(month: str) -> str:
    """Return SQL for the count and rate of above-threshold months in the 12 months before ``month``."""
    return f"""
SELECT customer_id, (count(*) FILTER (spend > 300))::INT AS over_count,
    date_diff('month', min(buy_month), max(buy_month))::INT AS live_month, over_count / (live_month + 1) AS over_rate
FROM (SELECT customer_id, buy_month, sum(total) AS spend FROM {history_lines(month, True)} GROUP BY ALL)
GROUP BY customer_id"""


def _measure_values(month: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{measure}' AS measure, {measure}::DECIMAL(28,2) AS amount FROM {rfm_measures(month, True)}"
        for measure in ("recency", "frequency", "monetary")
    )


def _line_statistics(measure: str, sum_type: str) -> str:
    return f"""
    min({measure}) AS {measure}_min, max({measure}) AS {measure}_max,
    coalesce(sum({measure}), 0)::{sum_type} AS {measure}_sum, count({measure}) AS {measure}_count,
    stddev_samp({measure}_offset) AS {measure}_std,
    CASE WHEN count({measure}) < 3 THEN NULL WHEN min({measure}) = max({measure}) THEN 0
        ELSE skewness({measure}_offset) END AS {measure}_skew,
    sum({measure})::DOUBLE / count({measure}) AS {measure}_mean"""


TEMPORAL_SPLIT = " UNION ALL ".join(
    f"""
SELECT '{scheme}' AS scheme, '{role}' AS snapshot, '{month}' AS year_month, count(*) AS line_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS order_count, {money('sum(total)')} AS spend,
    min(order_date) AS first_date, max(order_date) AS last_date,
    count(DISTINCT customer_id) FILTER (
        customer_id IN (SELECT customer_id FROM {history_lines(other_month, scheme == 'trailing')})) AS shared_customers
FROM {history_lines(month, scheme == 'trailing')}"""
    for scheme, role, month, other_month in _SNAPSHOTS
)

SPLIT_HISTORIES = " UNION ALL ".join(
    f"""
SELECT customer_id, order_id, order_date, quantity, price, total,
    '{scheme}' AS scheme, '{role}' AS snapshot, '{month}' AS year_month
FROM {history_lines(month, scheme == 'trailing')}"""
    for scheme, role, month, _ in _SNAPSHOTS
)

ELIGIBLE_CUSTOMERS = (
    f"SELECT DISTINCT customer_id FROM {history_lines('2011-12', True)}"
)

MONTHLY_SPEND = f"SELECT customer_id, strftime(buy_month, '%Y-%m') AS year_month, spend FROM {MONTHLY}"

SPEND_LABELS = " UNION ALL ".join(
    f"""
SELECT '{scheme}' AS scheme, '{month}' AS year_month, customer_id, next_spend AS total, (next_spend > 300)::INT AS label
FROM {rfm_measures(month, scheme == 'trailing')}"""
    for scheme, _, month, _ in _SNAPSHOTS
)

SPEND_STATS = f"SELECT customer_id, {SPEND_AGGREGATES} FROM {history_lines('2011-12')} GROUP BY customer_id"

SEASONAL_SPEND = f"""
SELECT customer_id, {money("sum(total) FILTER (buy_month = DATE '2009-12-01')")} AS spend_2009_12,
    {money("sum(total) FILTER (buy_month = DATE '2010-12-01')")} AS spend_2010_12
FROM {history_lines('2011-12')} GROUP BY customer_id"""

PRIOR_YEAR_SPEND = f"""
SELECT customer_id, {money("sum(total) FILTER (buy_month = DATE '2010-12-01')")} AS prior_year_spend
FROM {history_lines('2011-12', True)} GROUP BY customer_id"""

TENURE_MEANS = tenure("2011-12")

OVER_THRESHOLD_RATE = high_months("2011-12")

MONTHLY_LINE_STATS = f"""
SELECT customer_id, strftime(buy_month, '%Y-%m') AS year_month, {_line_statistics('total', 'DECIMAL(28,2)')},
    {_line_statistics('price', 'DECIMAL(28,2)')}, {_line_statistics('quantity', 'BIGINT')}
FROM (
    SELECT *, (total::DECIMAL(28,2) - min(total) OVER own)::DOUBLE AS total_offset,
        (price::DECIMAL(28,2) - min(price) OVER own)::DOUBLE AS price_offset,
        (quantity::HUGEINT - min(quantity) OVER own)::DOUBLE AS quantity_offset
    FROM {VALID_ORDER_LINES} WINDOW own AS (PARTITION BY customer_id, buy_month))
GROUP BY customer_id, buy_month"""

RFM_SCORES = f"""
SELECT customer_id, recency, frequency, monetary, frequency_rank, recency_score, frequency_score, monetary_score,
    rfm_score
FROM {rfm_scores('2011-12')}"""

RFM_QUINTILE_EDGES = f"""
WITH amounts AS ({_measure_values('2011-12')}),
edges AS (SELECT measure, {quintile_edges('amount')} AS e, unnest([1, 2, 3, 4, 5]) AS bucket FROM amounts GROUP BY 1)
SELECT measure, bucket, e[bucket]::DOUBLE AS lower_edge, e[bucket + 1]::DOUBLE AS upper_edge,
    count(*) FILTER ((amount > e[bucket] OR bucket = 1) AND amount <= e[bucket + 1]) AS customers,
    e[bucket] = e[bucket + 1] AS is_collapsed
FROM edges JOIN amounts USING (measure) GROUP BY measure, bucket, e"""

RFM_SEGMENT_SUMMARY = f"""
SELECT rfm_score, count(*) AS customers, count(*) / max(population) AS customer_share, avg(recency) AS mean_recency,
    avg(frequency) AS mean_frequency, {money('sum(monetary)')} AS monetary, {money('sum(s.next_spend)')} AS next_spend,
    count(*) FILTER (s.next_spend > 300) AS positives, positives / customers AS positive_rate
FROM {rfm_scores('2011-12')} s GROUP BY rfm_score"""

RFM_SEGMENT_MIGRATION = f"""
SELECT from_segment, to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share, {money('sum(change)')} AS monetary_change
FROM (
    SELECT coalesce(a.rfm_score, 'none') AS from_segment, coalesce(b.rfm_score, 'none') AS to_segment,
        coalesce(b.monetary, 0) - coalesce(a.monetary, 0) AS change
    FROM {rfm_scores('2010-12', True)} a FULL JOIN {rfm_scores('2011-12', True)} b USING (customer_id))
GROUP BY from_segment, to_segment"""

SNAPSHOT_SHIFT = f"""
WITH train AS ({_measure_values('2010-12')}), score AS ({_measure_values('2011-12')}),
edges AS (SELECT measure, {quintile_edges('amount')} AS e, unnest([1, 2, 3, 4, 5]) AS bucket FROM train GROUP BY 1),
placed AS (
    SELECT measure, bucket, is_train, {bucket('amount', 'e')} = bucket AS inside
    FROM edges JOIN (SELECT *, true AS is_train FROM train UNION ALL SELECT *, false FROM score) USING (measure))
SELECT measure, bucket, count(*) FILTER (inside AND is_train) AS train_customers,
    count(*) FILTER (inside AND NOT is_train) AS score_customers,
    train_customers / count(*) FILTER (is_train) AS train_share,
    score_customers / count(*) FILTER (NOT is_train) AS score_share
FROM placed GROUP BY measure, bucket HAVING NOT bool_and(is_train)"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_id, frequency, monetary, avg_order_value, purchase_frequency, profit_margin, customer_value, churn_rate,
    cltv
FROM {rfm_scores('2011-12')}"""

LIFETIME_VALUE_TIERS = f"""
WITH valued AS (
    SELECT *, CASE WHEN frequency > 0
        THEN 0.05 * monetary::DOUBLE ** 2 / nullif(count(*) FILTER (frequency <= 1) OVER (), 0) END AS cltv
    FROM {rfm_measures('2011-12')}),
edged AS (SELECT *, (SELECT quantile_cont(cltv, [0, 0.2, 0.4, 0.6, 0.8, 1]) FROM valued) AS e FROM valued)
SELECT CASE WHEN cltv IS NULL THEN 0 ELSE {bucket('cltv * (1 - 1e-13)', 'e')} END AS tier, count(*) AS customers,
    {money('sum(monetary)')} AS monetary, min(cltv) AS min_cltv, max(cltv) AS max_cltv,
    sum(cltv) / nullif((SELECT sum(cltv) FROM valued), 0) AS cltv_share, {money('sum(next_spend)')} AS next_spend
FROM edged GROUP BY 1"""

CUSTOMER_SEGMENTS = f"""
SELECT customer_id, recency, frequency, monetary, rfm_score, avg_order_value, cltv FROM {rfm_scores('2011-12')}"""
