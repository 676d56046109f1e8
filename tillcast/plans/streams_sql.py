"""Reference SQL for the output tables of the jobs in :mod:`tillcast.plans.streams` after all input is processed."""

from __future__ import annotations

from tillcast.plans.shared_sql import (
    ALIGNED_SCORES,
    BLEND,
    LATEST_SCORES,
    VALID_ORDER_LINES,
    monthly_activity,
    join_labels,
    money,
)

STREAM_MONTHLY_SPEND = f"""
SELECT customer_id, strftime(buy_month, '%Y-%m') AS year_month, {money('sum(total) FILTER (on_time)')} AS spend,
    count(*) FILTER (on_time) AS line_count, {money('sum(total) FILTER (NOT on_time)')} AS late_spend,
    count(*) FILTER (NOT on_time) AS late_lines, spend > 300 AS over_threshold
FROM (SELECT *, loaded_at < buy_month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS on_time FROM {VALID_ORDER_LINES}) GROUP BY 1, 2"""

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, min(order_date) AS first_purchase, max(order_date) AS last_purchase,
    date_sub('day', max(order_date), (SELECT max(order_date) FROM {VALID_ORDER_LINES})) AS recency,
    count(DISTINCT order_id) AS frequency, {money('sum(total)')} AS monetary,
    monetary::DOUBLE / nullif(frequency, 0) AS avg_order_value
FROM {VALID_ORDER_LINES} GROUP BY customer_id"""

STREAM_THRESHOLD_ALERTS = f"""
SELECT customer_id, strftime(buy_month, '%Y-%m') AS year_month, min(order_date) AS crossed_at,
    {money('arg_min(running, order_date)')} AS spend_at_crossing, {money('max(whole)')} AS final_spend,
    final_spend > 300 AS still_above
FROM (
    SELECT *, sum(total) OVER (PARTITION BY customer_id, buy_month ORDER BY order_date) AS running,
        sum(total) OVER (PARTITION BY customer_id, buy_month) AS whole
    FROM {VALID_ORDER_LINES})
WHERE running > 300 GROUP BY 1, 2"""

STREAM_COHORT_RETENTION = f"""
SELECT cohort, gap_month, count(*) AS customers, {money('sum(total_month)')} AS spend,
    count(*) / first(count(*)) OVER (PARTITION BY cohort ORDER BY gap_month) AS retention
FROM {monthly_activity(VALID_ORDER_LINES)} GROUP BY cohort, gap_month"""

STREAM_SCORE_BLEND = f"""
SELECT customer_id, target_month, model_count, {BLEND} AS score, updated_at FROM {ALIGNED_SCORES}"""

STREAM_SCORE_CALIBRATION = f"""
SELECT target_month, model_name, least(floor(10 * probability), 9)::INT AS band, count(*) AS customers,
    sum(label)::BIGINT AS positives, avg(probability) AS mean_probability, avg(label) AS positive_rate
FROM {join_labels(LATEST_SCORES)} GROUP BY 1, 2, 3"""
