"""Plain SQL for the jobs in :mod:`tillcast.plans.loads`. Incremental loads are equivalent to a full recomputation."""

from __future__ import annotations

from tillcast.plans.shared_sql import LATEST_SCORES, VALID_ORDER_LINES, money

_FIELD = '("([^"]|"")*"|[^",]*)'
_WHOLE = "-?[0-9]{1,18}"
_AMOUNT = "-?[0-9]{1,16}([.][0-9]{1,2})?"
_COLUMN_FORMATS = {
    "customer_id": (_WHOLE, "BIGINT"),
    "order_id": ("(?s).*", "VARCHAR"),
    "order_date": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "TIMESTAMP",
    ),
    "quantity": (_WHOLE, "BIGINT"),
    "price": (_AMOUNT, "DECIMAL(18,2)"),
    "total": (_AMOUNT, "DECIMAL(18,2)"),
}
_HEADER_IS_VALID = " AND ".join(
    f"len(list_filter(header, lambda name: name = '{name}')) = 1"
    for name in _COLUMN_FORMATS
)
_RAW_COLUMNS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in _COLUMN_FORMATS
)
_MALFORMED_CASES = " ".join(
    f"""WHEN {name} IS NOT NULL AND (NOT regexp_full_match({name}, '{pattern}') OR try_cast({name} AS {sql_type}) IS NULL
        OR '{sql_type}' = 'TIMESTAMP' AND starts_with({name}, '0000')) THEN '{name}'"""
    for name, (pattern, sql_type) in _COLUMN_FORMATS.items()
)

_CLASSIFIED_LINES = f"""(
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD},', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM order_csv_lines),
bound AS (
    SELECT file_name, line_no, line_text, coalesce({_HEADER_IS_VALID}, false) AS has_header,
        coalesce(len(fields) = len(header), false) AS has_shape, {_RAW_COLUMNS}
    FROM split LEFT JOIN (SELECT file_name, fields AS header FROM split WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1),
faults AS (
    SELECT *, CASE {_MALFORMED_CASES} END AS malformed,
        CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN order_date IS NULL THEN 'order_date' END AS absent
    FROM bound)
SELECT *, CASE WHEN NOT has_header THEN 'header' WHEN NOT has_shape THEN 'shape'
        WHEN malformed IS NOT NULL THEN 'value' WHEN absent IS NOT NULL THEN 'missing' END AS reason,
    CASE WHEN has_header AND has_shape THEN coalesce(malformed, absent) END AS column_name
FROM faults)"""

INGEST_ORDER_CSV = f"""
SELECT file_name, line_no, {', '.join(f'try_cast({name} AS {sql_type}) AS {name}' for name, (_, sql_type) in _COLUMN_FORMATS.items())}
FROM {_CLASSIFIED_LINES} WHERE reason IS NULL"""

ORDER_CSV_REJECTS = f"""
SELECT file_name, line_no, line_text, reason, column_name FROM {_CLASSIFIED_LINES} WHERE reason IS NOT NULL"""

ARCHIVE_ORDER_MONTHS = f"""
SELECT strftime(buy_month, '%Y-%m') AS year_month, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_id) AS order_count, {money('sum(total)')} AS spend,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM {VALID_ORDER_LINES} GROUP BY 1"""

MONTHLY_SPEND_UPSERT = f"""
SELECT customer_id, strftime(buy_month, '%Y-%m') AS year_month, {money('sum(total)')} AS spend, count(*) AS line_count,
    min(order_date) AS first_purchase, max(order_date) AS last_purchase, max(loaded_at) AS last_loaded_at
FROM {VALID_ORDER_LINES} GROUP BY 1, 2"""

SCORE_TABLE_UPSERT = f"""
SELECT customer_id, model_name, target_month, saved_at, probability FROM {LATEST_SCORES}
QUALIFY target_month = max(target_month) OVER (PARTITION BY customer_id, model_name)"""
