"""DataFrame transformations for customer analytics.

Order-line inputs have the columns ``customer_id, order_id, order_date, quantity, price, total``. Unless an operator
documents otherwise, lines are not deduplicated, totals are net of refunds, and a sum over no values is 0.

The data can be heavily skewed toward one account, so lines are always aggregated before any join or window. A window
partitioned by customer then has at most one row per calendar month.
"""
