"""Building blocks for the reference SQL that states what each report returns.

Every report module keeps a `*_SQL` constant next to its DataFrame code. The
constants are DuckDB SQL over the raw tables registered as views under their
own names, and the tests compare each report with its SQL. The fragments here
restate the typed tables and exact half-away-from-zero division in SQL.
"""

from __future__ import annotations

# Typed tables as common table expressions over the raw views.
TYPED_CTES = """
o AS (
  SELECT DISTINCT ON (order_id)
    order_id, customer_id, lower(rtrim(order_status)) AS order_status,
    purchase_ts, delivered_ts, estimated_ts, carrier,
    CAST(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delay_days,
    CAST(delivered_ts AS DATE) <= CAST(estimated_ts AS DATE) AS on_time,
    CAST(last_day(CAST(purchase_ts AS DATE)) AS DATE) AS month_end
  FROM shop_orders
),
i AS (SELECT * FROM order_items),
p AS (
  SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments
),
pr AS (SELECT * FROM shop_products),
c AS (
  SELECT customer_id, upper(rtrim(customer_uf)) AS uf, lower(rtrim(customer_city)) AS city
  FROM shop_customers
),
r AS (
  SELECT review_id, order_id,
    CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(review_score) AS INTEGER) END AS score,
    review_score AS score_text
  FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews)
),
rev AS (
  SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(18,2)) AS revenue_brl
  FROM order_items GROUP BY order_id
),
ps AS (
  SELECT order_id,
    arg_min(payment_type, (payment_value IS NULL, -payment_value, payment_sequential, payment_type)) AS primary_payment_type,
    max(payment_installments) AS max_installments
  FROM p GROUP BY order_id
)
"""


def with_typed(body: str) -> str:
    """Prefix a query with the typed-table CTEs; `body` may add more CTEs."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + TYPED_CTES.strip() + ",\n" + body[5:]
    return "WITH " + TYPED_CTES.strip() + "\n" + body


def rdiv(num: str, den: str, *, mult: int = 1, scale: int = 2, num_scale: int = 0,
         den_scale: int = 0, dtype: str = "DECIMAL(5,2)") -> str:
    """SQL for round_half_away_from_zero(mult * num / den, scale), exactly."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    exp = den_scale - num_scale + scale
    top = f"(2 * abs({n}) * {mult * 10 ** max(exp, 0)})"
    bottom = f"(abs({d}) * {10 ** max(-exp, 0)})"
    q = f"(({top} + {bottom}) // (2 * {bottom}))"
    signed = f"(sign({n}) * sign({d}) * {q})"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) / {10 ** scale} AS {dtype}) END"
    )


def tdiv(num: str, den: str, dtype: str = "DECIMAL(4,2)") -> str:
    """SQL for an integer mean truncated toward zero, shown as a decimal."""
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST("
        f"sign({num}) * sign({den}) * (abs(CAST({num} AS HUGEINT)) // abs(CAST({den} AS HUGEINT))) AS {dtype}) END"
    )
