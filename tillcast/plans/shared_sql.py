"""Shared fragments of the reference SQL (DuckDB dialect) for jobs with exact results, using their default settings.

The SQL favours simplicity over scalability, so that it serves as an independent check on the Spark code.
"""

from __future__ import annotations

VALID_ORDER_LINES = """(
    SELECT *, date_trunc('month', order_date)::DATE AS buy_month FROM order_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"""


def money(expr: str) -> str:
    """Cast an expression to the monetary decimal type, replacing null with 0."""
    return f"coalesce({expr}, 0)::DECIMAL(28,2)"


MONTHLY = f"(SELECT customer_id, buy_month, {money('sum(total)')} AS spend FROM {VALID_ORDER_LINES} GROUP BY ALL)"

CUTOFFS = """(
    SELECT cutoff::DATE AS cutoff, strftime(cutoff, '%Y-%m') AS year_month
    FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2011-12-01', INTERVAL 1 MONTH) months(cutoff))"""

LATEST_SCORES = """(
    SELECT * FROM saved_scores WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, target_month, model_name ORDER BY saved_at DESC, probability DESC) = 1)"""

ALIGNED_SCORES = f"""(
    SELECT customer_id, target_month, count(*)::INT AS model_count, max(saved_at) AS updated_at,
        coalesce(max(probability) FILTER (model_name = 'month_ahead'), 0) AS p_month_ahead,
        coalesce(max(probability) FILTER (model_name = 'year_over_year'), 0) AS p_year_over_year,
        coalesce(max(probability) FILTER (model_name = 'network'), 0) AS p_network
    FROM {LATEST_SCORES} WHERE model_name IN ('month_ahead', 'year_over_year', 'network') GROUP BY ALL)"""

BLEND = "sqrt(p_month_ahead) + (sqrt(p_network) + sqrt(p_year_over_year)) / 2"


def history_lines(month: str, trailing: bool = False) -> str:
    """Select the order lines before ``month``, limited to the previous twelve months if ``trailing`` is set."""
    start_filter = (
        f"AND order_date >= DATE '{month}-01' - INTERVAL 12 MONTH" if trailing else ""
    )
    return f"(SELECT * FROM {VALID_ORDER_LINES} WHERE order_date < DATE '{month}-01' {start_filter})"


def rfm_measures(month: str, trailing: bool = False) -> str:
    """Select recency, frequency and monetary value for each customer with history, plus their spend in ``month``."""
    return f"""(
    SELECT past.*, {money('spend')} AS next_spend FROM (
        SELECT customer_id, date_sub('day', max(order_date), TIMESTAMP '{month}-01') AS recency,
            count(DISTINCT order_id) AS frequency, {money('sum(total)')} AS monetary
        FROM {history_lines(month, trailing)} GROUP BY customer_id) past
    LEFT JOIN (SELECT * FROM {MONTHLY} WHERE buy_month = DATE '{month}-01') USING (customer_id))"""


def quintile_edges(expr: str) -> str:
    """Build an aggregate for the six exact quintile edges. Three decimal places can represent a fifth of a cent."""
    return f"""list_transform(
        quantile_cont(({expr})::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]), lambda edge: edge::DECIMAL(28,3))"""


def bucket(expr: str, edges: str) -> str:
    """Build the bucket number expression: 1 plus the number of inner edges strictly below ``expr``."""
    return f"(1 + len(list_filter({edges}[2:5], lambda edge: edge < {expr})))::INT"


def rfm_scores(month: str, trailing: bool = False) -> str:
    """Extend :func:`rfm_measures` with ranks, scores and customer lifetime value."""
    return f"""(
    SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm_score,
        avg_order_value * purchase_frequency AS customer_value,
        avg_order_value * purchase_frequency / nullif(churn_rate, 0) * profit_margin AS cltv
    FROM (
        SELECT *, 6 - {bucket('recency', 'r')} AS recency_score, {bucket('frequency_rank', 'f')} AS frequency_score,
            {bucket('monetary', 'm')} AS monetary_score, monetary::DOUBLE / nullif(frequency, 0) AS avg_order_value,
            frequency / population AS purchase_frequency, 0.05 * monetary::DOUBLE AS profit_margin
        FROM (
            WITH ranked AS (
                SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
                FROM {rfm_measures(month, trailing)})
            SELECT *, (SELECT {quintile_edges('recency')} FROM ranked) AS r,
                (SELECT {quintile_edges('frequency_rank')} FROM ranked) AS f,
                (SELECT {quintile_edges('monetary')} FROM ranked) AS m,
                count(*) OVER () AS population, 1 - avg((frequency > 1)::INT) OVER () AS churn_rate
            FROM ranked)))"""


def monthly_activity(lines: str) -> str:
    """Select each customer's active months in ``lines``, with their cohort and months since first purchase."""
    return f"""(
    SELECT *, date_diff('month', cohort, buy_month)::INT AS gap_month FROM (
        SELECT customer_id, buy_month, min(buy_month) OVER (PARTITION BY customer_id) AS cohort,
            {money('sum(total)')} AS total_month
        FROM {lines} GROUP BY customer_id, buy_month))"""


def valid_predictions(table: str, role: str | None = None) -> str:
    """Select the deduplicated rows with a valid probability from a prediction log, optionally filtered by role."""
    role_filter = f"AND row_role = '{role}'" if role else ""
    return f"(SELECT DISTINCT * FROM {table} WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) {role_filter})"


def join_labels(predictions: str) -> str:
    """Join predictions to their ground-truth labels."""
    return f"""(
    SELECT p.*, coalesce(spend > 300, false)::INT AS label FROM {predictions} p
    LEFT JOIN {MONTHLY} m ON m.customer_id = p.customer_id AND strftime(buy_month, '%Y-%m') = target_month)"""


def evaluation_metrics(predictions: str, group_by: str) -> str:
    """Select confusion matrix counts, accuracy and rank-sum AUC for each group of labelled predictions."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count, sum(label)::BIGINT AS positives, avg(probability) AS mean_probability,
        count(*) FILTER (label = 1 AND probability > 0.5) AS tp,
        count(*) FILTER (label = 0 AND probability > 0.5) AS fp,
        positives - tp AS fn, row_count - positives - fp AS tn, (tp + tn) / row_count AS accuracy,
        (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * (row_count - positives), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {group_by}, probability) - 1) / 2 AS midrank
        FROM {predictions})
    GROUP BY {group_by})"""
