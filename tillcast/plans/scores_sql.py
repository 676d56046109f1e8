"""Reference SQL for the jobs in :mod:`tillcast.plans.scores`."""

from __future__ import annotations

from tillcast.plans.shared_sql import (
    ALIGNED_SCORES,
    BLEND,
    LATEST_SCORES,
    history_lines,
    valid_predictions,
    money,
)

BLEND_SAVED_SCORES = f"""
SELECT *, {BLEND} AS score FROM (
    SELECT customer_id, coalesce(s.p_month_ahead, 0) AS p_month_ahead,
        coalesce(s.p_year_over_year, 0) AS p_year_over_year, coalesce(s.p_network, 0) AS p_network
    FROM full_roster LEFT JOIN (SELECT * FROM {ALIGNED_SCORES} WHERE target_month = '2011-11') s USING (customer_id))"""

PUBLISH_ROSTER_SCORES = " UNION ALL ".join(
    f"""
SELECT '{model}' AS model_name, customer_id, row_number() OVER (ORDER BY customer_id) AS row_no,
    s.probability IS NOT NULL AS is_scored, coalesce(s.probability, 0) AS probability
FROM full_roster LEFT JOIN (
    SELECT * FROM {LATEST_SCORES} JOIN recent_roster USING (customer_id)
    WHERE target_month = '2011-11' AND model_name = '{model}') s USING (customer_id)"""
    for model in ("year_over_year", "network")
)

TOP_PROSPECTS = f"""
SELECT customer_id, prospect_rank, score, max(order_date) AS last_purchase, {money('sum(total)')} AS monetary
FROM (
    SELECT customer_id, round(b.score, 9) AS score,
        row_number() OVER (ORDER BY round(b.score, 9) DESC, customer_id) AS prospect_rank
    FROM ({BLEND_SAVED_SCORES}) b QUALIFY prospect_rank <= ceil(count(*) OVER () / 10))
LEFT JOIN {history_lines('2011-11')} USING (customer_id) GROUP BY customer_id, prospect_rank, score"""

FOLD_AVERAGE_SCORES = f"""
SELECT customer_id, target_month, model_name, variant_no, count(*)::INT AS fold_count,
    avg(p.probability) AS probability,
    min(p.probability) AS min_probability, max(p.probability) AS max_probability,
    list_has_all(list(fold_no), range(1, 11)) AS is_complete
FROM {valid_predictions('fold_scores', 'score')} p GROUP BY 1, 2, 3, 4"""

VARIANT_ENSEMBLE_SCORES = f"""
WITH variants AS ({FOLD_AVERAGE_SCORES}),
wanted AS (
    SELECT *, unnest((SELECT list(customer_id) FROM full_roster)) AS customer_id
    FROM (SELECT DISTINCT target_month, model_name FROM variants))
SELECT customer_id, target_month, model_name, count(variant_no)::INT AS variant_count,
    coalesce(avg(v.probability), 0) AS probability, min(v.probability) AS lowest_variant,
    max(v.probability) AS highest_variant
FROM wanted LEFT JOIN variants v USING (customer_id, target_month, model_name) GROUP BY 1, 2, 3"""

MODEL_AGREEMENT = f"""
WITH sizes AS (SELECT target_month, model_name, count(*) AS n FROM {LATEST_SCORES} GROUP BY ALL),
shared AS (
    SELECT target_month, a.model_name AS model_a, b.model_name AS model_b, a.probability AS p, b.probability AS q
    FROM {LATEST_SCORES} a JOIN {LATEST_SCORES} b USING (customer_id, target_month))
SELECT target_month, model_a, model_b, count(p) AS shared_customers, n_a - count(p) AS only_a, n_b - count(p) AS only_b,
    CASE WHEN min(p) < max(p) AND min(q) < max(q) THEN corr(p, q) END AS correlation,
    avg(abs(p - q)) AS mean_abs_difference, avg(((p > 0.5) <> (q > 0.5))::INT) AS disagreement
FROM (
    SELECT target_month, a.model_name AS model_a, b.model_name AS model_b, a.n AS n_a, b.n AS n_b
    FROM sizes a JOIN sizes b USING (target_month) WHERE a.model_name < b.model_name)
LEFT JOIN shared USING (target_month, model_a, model_b) GROUP BY target_month, model_a, model_b, n_a, n_b"""
