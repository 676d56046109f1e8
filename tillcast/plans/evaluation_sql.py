"""Plain SQL for the jobs in :mod:`tillcast.plans.evaluation`."""

from __future__ import annotations

from tillcast.plans.shared_sql import (
    ALIGNED_SCORES,
    BLEND,
    LATEST_SCORES,
    evaluation_metrics,
    history_lines,
    join_labels,
    valid_predictions,
)

_LABELLED_SCORES = join_labels(LATEST_SCORES)
_SCORE_FILE_KEYS = "target_month, model_name"
_MEMBER_KEYS = "target_month, model_name, variant_no"
_BLEND_PARAMS = "power, w_month_ahead, w_year_over_year, w_network"
_HELD_OUT = join_labels(valid_predictions("fold_scores", "valid"))

CLASSIFICATION_METRICS = f"""
SELECT {_SCORE_FILE_KEYS}, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    accuracy, auc
FROM {evaluation_metrics(_LABELLED_SCORES, _SCORE_FILE_KEYS)}"""

THRESHOLD_CURVE = f"""
SELECT *, row_number() OVER (PARTITION BY {_SCORE_FILE_KEYS} ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM (
    SELECT {_SCORE_FILE_KEYS}, threshold, tp, fp, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(p, 0), 0) AS recall, coalesce(fp / nullif(g, 0), 0) AS false_positive_rate,
        coalesce(2 * tp / nullif(tp + fp + p, 0), 0) AS f1
    FROM (
        SELECT DISTINCT {_SCORE_FILE_KEYS}, probability AS threshold, sum(label) OVER whole AS p, sum(1 - label) OVER whole AS g,
            (p - sum(label) OVER upto)::BIGINT AS tp, (g - sum(1 - label) OVER upto)::BIGINT AS fp
        FROM {_LABELLED_SCORES} WINDOW whole AS (PARTITION BY {_SCORE_FILE_KEYS}), upto AS (PARTITION BY {_SCORE_FILE_KEYS} ORDER BY probability)))"""

SCORE_DECILE_LIFT = f"""
SELECT {_SCORE_FILE_KEYS}, decile, count(*) AS customers, sum(label)::BIGINT AS positives, avg(probability) AS mean_probability,
    avg(label) AS positive_rate, avg(label) / nullif(max(p / n), 0) AS lift,
    sum(sum(label)) OVER (PARTITION BY {_SCORE_FILE_KEYS} ORDER BY decile) / nullif(max(p), 0) AS captured_share
FROM (
    SELECT *, count(*) OVER whole AS n, sum(label) OVER whole AS p,
        (1 + 10 * (row_number() OVER (whole ORDER BY probability DESC, customer_id) - 1) // n)::INT AS decile
    FROM {_LABELLED_SCORES} WINDOW whole AS (PARTITION BY {_SCORE_FILE_KEYS}))
GROUP BY {_SCORE_FILE_KEYS}, decile"""

AUC_BY_COHORT = f"""
WITH scored AS (
    SELECT model_name, probability, label, coalesce(strftime(joined, '%Y-%m'), 'none') AS cohort FROM {_LABELLED_SCORES}
    LEFT JOIN (SELECT customer_id, min(order_date) AS joined FROM {history_lines('2011-11')} GROUP BY 1) USING (customer_id)
    WHERE target_month = '2011-11')
SELECT model_name, cohort, row_count AS customers, positives, mean_probability, auc
FROM {evaluation_metrics('scored', 'model_name, cohort')}"""

BLEND_WEIGHT_SEARCH = f"""
WITH settings AS (
    SELECT '2011-11' AS target_month, (1 + i // 27) / 2 AS power, (i % 3) / 2 AS w_month_ahead,
        (i // 3 % 3) / 2 AS w_year_over_year, (i // 9 % 3) / 2 AS w_network
    FROM range(54) numbers(i) WHERE i % 27 > 0),
blends AS (
    SELECT {_BLEND_PARAMS}, label, round(w_month_ahead * p_month_ahead ** power
        + w_year_over_year * p_year_over_year ** power + w_network * p_network ** power, 9) AS probability
    FROM settings JOIN {join_labels(ALIGNED_SCORES)} USING (target_month))
SELECT {_BLEND_PARAMS}, coalesce(row_count, 0) AS customers, auc
FROM settings LEFT JOIN {evaluation_metrics('blends', _BLEND_PARAMS)} USING ({_BLEND_PARAMS})"""

AUC_DIFFERENCE_ERRORS = f"""
WITH scored AS (
    SELECT customer_id, target_month, label, unnest(['blend', 'month_ahead', 'network', 'year_over_year']) AS model,
        unnest([round({BLEND}, 9), p_month_ahead, p_network, p_year_over_year]) AS score
    FROM {join_labels(ALIGNED_SCORES)}),
placed AS (
    SELECT *, if(label = 1,
        (sum(1 - label) OVER up_to - sum(1 - label) OVER tied / 2) / nullif(sum(1 - label) OVER whole, 0),
        (sum(label) OVER down_to - sum(label) OVER tied / 2) / nullif(sum(label) OVER whole, 0)) AS placement
    FROM scored
    WINDOW whole AS (PARTITION BY target_month, model), tied AS (PARTITION BY target_month, model, score),
        up_to AS (PARTITION BY target_month, model ORDER BY score),
        down_to AS (PARTITION BY target_month, model ORDER BY score DESC))
SELECT * REPLACE (if(std_error < 1e-9, 0, std_error) AS std_error) FROM (
    SELECT target_month, a.model AS model_a, b.model AS model_b,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        avg(a.placement) FILTER (label = 1) AS auc_a, avg(b.placement) FILTER (label = 1) AS auc_b,
        sqrt(var_samp(a.placement - b.placement) FILTER (label = 1) / positives
            + var_samp(a.placement - b.placement) FILTER (label = 0) / negatives) AS std_error
    FROM placed a JOIN placed b USING (customer_id, target_month, label)
    WHERE a.model < b.model GROUP BY 1, 2, 3)"""

CV_AUC_SUMMARY = f"""
SELECT {_MEMBER_KEYS}, fold_no, folds.row_count, folds.positives, folds.auc AS fold_auc,
    avg(folds.auc) OVER (PARTITION BY {_MEMBER_KEYS}) AS mean_auc, pooled.auc AS pooled_auc
FROM {evaluation_metrics(_HELD_OUT, f'{_MEMBER_KEYS}, fold_no')} folds
JOIN {evaluation_metrics(_HELD_OUT, _MEMBER_KEYS)} pooled USING ({_MEMBER_KEYS})"""

EPOCH_METRICS = f"""
SELECT target_month, fold_no, epoch_no, row_role, row_count, positives, accuracy, auc
FROM {evaluation_metrics(join_labels(valid_predictions('epoch_scores')), 'target_month, fold_no, epoch_no, row_role')}"""

EARLY_STOPPING_CHOICE = f"""
WITH RECURSIVE curve AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY target_month, fold_no ORDER BY epoch_no) AS visit
    FROM ({EPOCH_METRICS}) WHERE row_role = 'valid' AND auc IS NOT NULL),
walk AS (
    SELECT target_month, fold_no, visit, epoch_no AS best_epoch, auc AS best_auc, epoch_no AS last_epoch, 0 AS misses
    FROM curve WHERE visit = 1
    UNION ALL
    SELECT c.target_month, c.fold_no, c.visit, if(auc >= best_auc, epoch_no, best_epoch), greatest(auc, best_auc),
        epoch_no, if(auc >= best_auc, 0, misses + 1)
    FROM walk w JOIN curve c ON c.target_month = w.target_month AND c.fold_no = w.fold_no AND c.visit = w.visit + 1
    WHERE misses < 50)
SELECT target_month, fold_no, best_epoch, best_auc, last_epoch, misses = 50 AS stopped_early FROM walk
QUALIFY visit = max(visit) OVER (PARTITION BY target_month, fold_no)"""
