"""Plain SQL for the jobs in :mod:`tillcast.plans.trends`. The queries re-aggregate the log for every cutoff."""

from __future__ import annotations

from tillcast.plans.customers_sql import SPEND_AGGREGATES
from tillcast.plans.shared_sql import CUTOFFS, VALID_ORDER_LINES, MONTHLY

_HISTORY_BY_CUTOFF = (
    f"(SELECT * FROM {CUTOFFS} JOIN {VALID_ORDER_LINES} ON order_date < cutoff)"
)

_ELIGIBLE_CUSTOMERS = f"""(
    SELECT e.*, coalesce(spend, 0) AS target_spend
    FROM (SELECT DISTINCT customer_id, cutoff, year_month FROM {_HISTORY_BY_CUTOFF}) e
    LEFT JOIN {MONTHLY} m ON m.customer_id = e.customer_id AND buy_month = cutoff)"""

ROLLING_SNAPSHOTS = f"""
SELECT past.*, (target_spend > 300)::INT AS label
FROM (
    SELECT customer_id, year_month, {SPEND_AGGREGATES},
        date_sub('day', max(order_date), cutoff::TIMESTAMP) AS recency, count(DISTINCT order_id) AS frequency
    FROM {_HISTORY_BY_CUTOFF} GROUP BY customer_id, year_month, cutoff) past
JOIN {_ELIGIBLE_CUSTOMERS} USING (customer_id, year_month)"""

REPEAT_CHURN_TREND = " UNION ALL ".join(
    f"""
SELECT '{scheme}' AS scheme, year_month, count(*) AS customers, count(*) FILTER (orders > 1) AS repeat_customers,
    repeat_customers / customers AS repeat_rate, 1 - repeat_rate AS churn_rate
FROM (SELECT year_month, customer_id, count(DISTINCT order_id) AS orders FROM {_HISTORY_BY_CUTOFF} {window} GROUP BY ALL)
GROUP BY year_month"""
    for scheme, window in (
        ("expanding", ""),
        ("trailing", "WHERE order_date >= cutoff - INTERVAL 12 MONTH"),
    )
)

LABEL_RATE_BY_THRESHOLD = f"""
SELECT year_month, threshold, count(*) AS customers, count(*) FILTER (target_spend > threshold) AS positives,
    count(*) FILTER (target_spend = threshold) AS at_threshold, positives / customers AS positive_rate
FROM (SELECT *, unnest([0, 100, 200, 300, 500, 1000]) AS threshold FROM {_ELIGIBLE_CUSTOMERS})
GROUP BY year_month, threshold"""

SEASONAL_LABEL_PERSISTENCE = f"""
SELECT year_month, lag_months, count(*) FILTER (was_high AND is_high) AS both_high,
    count(*) FILTER (was_high AND NOT is_high) AS earlier_only,
    count(*) FILTER (is_high AND NOT was_high) AS target_only,
    count(*) FILTER (NOT was_high AND NOT is_high) AS neither_high,
    both_high / nullif(both_high + earlier_only, 0) AS persistence
FROM (
    SELECT year_month, lag_months, target_spend > 300 AS is_high, coalesce(spend, 0) > 300 AS was_high
    FROM (SELECT *, unnest(range(1, 13))::INT AS lag_months FROM {_ELIGIBLE_CUSTOMERS} WHERE year_month >= '2010-12') e
    LEFT JOIN {MONTHLY} m ON m.customer_id = e.customer_id AND buy_month = cutoff - to_months(lag_months))
GROUP BY year_month, lag_months"""
