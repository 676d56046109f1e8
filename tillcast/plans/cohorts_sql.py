"""Reference SQL for the jobs in :mod:`tillcast.plans.cohorts`."""

from __future__ import annotations

from tillcast.plans.shared_sql import MONTHLY, monthly_activity, history_lines, money

_ACTIVITY = monthly_activity(history_lines("2011-12"))


def _pivot_sql(agg_expr: str) -> str:
    pivot_cols = ", ".join(
        f"coalesce({agg_expr} FILTER (gap_month = {gap}), 0) AS gap_{gap:02d}"
        for gap in range(12)
    )
    return f"SELECT cohort, {pivot_cols} FROM {monthly_activity(history_lines('2011-12', True))} GROUP BY cohort"


COHORT_ACTIVITY = f"SELECT * FROM {_ACTIVITY}"

COHORT_FEATURES = f"""
SELECT customer_id, cohort, count(*)::INT AS active_months, avg(gap_month) AS mean_gap_month
FROM {_ACTIVITY} GROUP BY ALL"""

COHORT_CUSTOMER_TABLE = _pivot_sql("count(DISTINCT customer_id)")

COHORT_SPEND_TABLE = _pivot_sql("avg(total_month)")

COHORT_RETENTION = f"""
SELECT cohort, gap_month, count(*) AS customers,
    first(count(*)) OVER (PARTITION BY cohort ORDER BY gap_month) AS cohort_size, customers / cohort_size AS retention
FROM {_ACTIVITY} GROUP BY cohort, gap_month"""

COHORT_RELATIVE_SPEND = f"""
SELECT *, mean_spend / nullif(first(mean_spend) OVER age, 0) AS relative_mean,
    median_spend / nullif(first(median_spend) OVER age, 0) AS relative_median
FROM (
    SELECT cohort, gap_month, sum(total_month)::DOUBLE / count(*) AS mean_spend,
        median(total_month::DOUBLE) AS median_spend
    FROM {_ACTIVITY} GROUP BY ALL)
WINDOW age AS (PARTITION BY cohort ORDER BY gap_month)"""

COHORT_CUMULATIVE_VALUE = f"""
WITH ages AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
        unnest(range(date_diff('month', cohort, DATE '2011-12-01')))::INT AS gap_month
    FROM {_ACTIVITY} GROUP BY cohort)
SELECT cohort, gap_month, cohort_size, {money('sum(total_month)')} AS spend,
    {money('sum(sum(total_month)) OVER (PARTITION BY cohort ORDER BY gap_month)')} AS cumulative_spend,
    0.05 * cumulative_spend::DOUBLE / cohort_size AS margin_per_customer
FROM ages LEFT JOIN {_ACTIVITY} USING (cohort, gap_month) GROUP BY cohort, gap_month, cohort_size"""

CUSTOMER_LIFECYCLE_BY_MONTH = f"""
SELECT strftime(buy_month, '%Y-%m') AS year_month,
    CASE WHEN away IS NULL THEN 'new' WHEN away = 1 THEN 'retained' WHEN away <= 12 THEN 'returned' ELSE 'revived' END
        AS status,
    count(*) AS customers, {money('sum(m.spend)')} AS spend, count(*) FILTER (m.spend > 300) AS high_spenders
FROM (
    SELECT *, date_diff('month', lag(buy_month) OVER (PARTITION BY customer_id ORDER BY buy_month), buy_month) AS away
    FROM {MONTHLY}) m
GROUP BY 1, 2"""
