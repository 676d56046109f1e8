"""Reference SQL for the jobs in :mod:`tillcast.plans.quality`."""

from __future__ import annotations

from tillcast.plans.shared_sql import VALID_ORDER_LINES, MONTHLY, history_lines, money

ORDER_LINE_QUALITY = """
SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS year_month, count(*) AS line_count,
    count(*) FILTER (customer_id IS NULL) AS no_customer, count(*) FILTER (order_id IS NULL) AS no_order_id,
    count(*) FILTER (quantity IS NULL OR price IS NULL OR total IS NULL) AS no_amount,
    count(*) FILTER (total < 0) AS refund_lines,
    count(*) FILTER (total <> quantity::DECIMAL(38,0) * price) AS total_mismatches,
    count(*) - count(DISTINCT (customer_id, order_id, order_date, quantity, price, total, description))
        AS repeated_lines,
    count(*) FILTER (loaded_at > order_date + INTERVAL 168 HOUR) AS late_lines
FROM order_lines GROUP BY 1"""

ORDER_ID_CONFLICTS = """
SELECT translate(trim(order_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS order_key,
    count(DISTINCT order_id) AS spellings, count(DISTINCT customer_id) AS customers,
    count(DISTINCT date_trunc('month', order_date)) AS months, count(*) AS line_count,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1 HAVING spellings > 1 OR customers > 1 OR months > 1"""

LATE_LINE_LABEL_CHANGES = f"""
SELECT customer_id, strftime(own_month, '%Y-%m') AS year_month,
    {money('sum(total) FILTER (buy_month = own_month AND is_early)')} AS early_total,
    {money('sum(total) FILTER (buy_month = own_month)')} AS final_total,
    CASE WHEN bool_or(buy_month < own_month AND is_early) THEN (early_total > 300)::INT END AS early_label,
    CASE WHEN bool_or(buy_month < own_month) THEN (final_total > 300)::INT END AS final_label,
    count(*) FILTER (buy_month = own_month AND NOT is_early) AS late_lines
FROM (
    SELECT *, loaded_at < own_month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS is_early
    FROM (SELECT customer_id, buy_month AS own_month FROM {MONTHLY}) JOIN {VALID_ORDER_LINES} USING (customer_id))
GROUP BY customer_id, own_month HAVING early_label IS DISTINCT FROM final_label"""

ROSTER_RECONCILIATION = " UNION ALL ".join(f"""
SELECT '{roster}' AS roster, customer_id,
    CASE WHEN listed AND eligible THEN 'matched' WHEN listed THEN 'not_eligible' ELSE 'not_listed' END AS status,
    last_purchase
FROM (SELECT customer_id, true AS listed FROM {roster}_roster)
FULL JOIN (SELECT DISTINCT customer_id, true AS eligible FROM {history_lines('2011-12', trailing)}) USING (customer_id)
LEFT JOIN (SELECT customer_id, max(order_date) AS last_purchase FROM {history_lines('2011-12')} GROUP BY 1)
    USING (customer_id)""" for roster, trailing in (("full", False), ("recent", True)))

SCORE_FILE_AUDIT = """
SELECT target_month, model_name, sum(n)::BIGINT AS row_count, sum(n - usable)::BIGINT AS unusable_rows,
    count(*) AS customers, count(*) FILTER (n > 1) AS repeated_customers,
    count(*) FILTER (different > 1) AS conflicting_customers, count(*) FILTER (NOT listed) AS unlisted_customers,
    (SELECT count(*) FROM full_roster) - count(*) FILTER (listed AND usable > 0) AS unscored_customers
FROM (
    SELECT target_month, model_name, customer_id IN (SELECT customer_id FROM full_roster) AS listed, count(*) AS n,
        count(*) FILTER (probability BETWEEN 0 AND 1) AS usable,
        count(DISTINCT probability) FILTER (probability BETWEEN 0 AND 1) AS different
    FROM saved_scores GROUP BY target_month, model_name, customer_id)
GROUP BY target_month, model_name"""

# Within a file, odd-numbered quotes open a field or end an escaped quote (""), and even-numbered quotes close a field
# or start an escaped quote.
CSV_QUOTE_FAULTS = """
WITH lines AS (
    SELECT *, string_split(line_text, '"') AS pieces,
        (sum(len(pieces) - 1) OVER (PARTITION BY file_name ORDER BY line_no) - len(pieces) + 1) % 2 = 0 AS starts_record
    FROM order_csv_lines),
quotes AS (
    SELECT file_name, line_no, before, after, nth = 1 AS is_first,
        sum(length(before) + 1) OVER (PARTITION BY file_name, line_no ORDER BY nth)::BIGINT AS position,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no, nth) % 2 = 1 AS is_odd
    FROM (
        SELECT file_name, line_no, unnest(pieces[:-2]) AS before, unnest(pieces[2:]) AS after,
            unnest(range(1, len(pieces))) AS nth
        FROM lines)),
faults AS (
    SELECT * FROM (
        SELECT file_name, line_no, position, if(is_odd, 'stray', 'trailing') AS fault FROM quotes
        WHERE if(is_odd, before <> '' AND NOT ends_with(before, ','), after <> '' AND NOT starts_with(after, ','))
        UNION ALL
        SELECT file_name, max(line_no) FILTER (opens), arg_max(position, (line_no, position)) FILTER (opens), 'unclosed'
        FROM (SELECT *, is_odd AND (is_first OR before <> '') AS opens FROM quotes)
        GROUP BY file_name HAVING count(*) % 2 = 1)
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fault = 'unclosed', line_no, position) = 1)
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (starts_record AND (l.line_no > f.line_no) IS NOT TRUE) - (fault IS NOT NULL)::INT AS good_records,
    fault, max(l.line_no) FILTER (starts_record AND l.line_no <= f.line_no) AS record_line_no,
    f.line_no AS fault_line_no, position AS fault_position
FROM lines l LEFT JOIN faults f USING (file_name) GROUP BY file_name, fault, f.line_no, position"""
