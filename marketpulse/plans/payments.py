"""Payment reports: primary-type shares, installments and state mixes.

Payments are rolled up to one row per order first (primary type of the
largest payment, deepest installment plan), so every report joins orders to
a table at order grain and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import REPORT_YEARS, in_range
from marketpulse.functions.numeric import money_pct, pct, to_money
from marketpulse.operators.views import payment_summary
from marketpulse.plans.reference_sql import rdiv, with_typed
from marketpulse.sources.ingest import Marketplace


def _paid_orders(m: Marketplace, start, end) -> DataFrame:
    where = in_range(F.col("purchase_ts"), start, end) if start is not None else None
    o = m.delivered(where).select("order_id", "customer_id")
    return o.join(payment_summary(m.payments), "order_id")


def payment_order_share(m: Marketplace, start=REPORT_YEARS[0], end=REPORT_YEARS[1]) -> DataFrame:
    """Delivered, paid orders per primary payment type, with their share, largest first."""
    counts = _paid_orders(m, start, end).groupBy("primary_payment_type").agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "primary_payment_type", "orders", pct(F.col("orders"), total).alias("pct_orders")
    ).orderBy(F.col("orders").desc(), F.col("primary_payment_type").asc_nulls_last())


PAYMENT_ORDER_SHARE_SQL = with_typed(f"""
, s AS (
  SELECT ps.primary_payment_type, count(*) AS orders
  FROM o JOIN ps USING (order_id)
  WHERE o.order_status = 'delivered'
    AND o.purchase_ts >= TIMESTAMP '2016-01-01' AND o.purchase_ts < TIMESTAMP '2019-01-01'
  GROUP BY ps.primary_payment_type
)
SELECT primary_payment_type, orders,
       {rdiv('orders', '(SELECT sum(orders) FROM s)', mult=100)} AS pct_orders
FROM s ORDER BY orders DESC, primary_payment_type ASC NULLS LAST
""")


def payment_revenue_share(m: Marketplace, start=REPORT_YEARS[0], end=REPORT_YEARS[1]) -> DataFrame:
    """Whole item revenue of delivered orders credited to their primary payment type."""
    j = _paid_orders(m, start, end).join(m.order_revenue, "order_id")
    sums = j.groupBy("primary_payment_type").agg(to_money(F.sum("revenue_brl")).alias("revenue_brl"))
    total = F.sum("revenue_brl").over(Window.partitionBy())
    return sums.select(
        "primary_payment_type", "revenue_brl", money_pct(F.col("revenue_brl"), total).alias("pct_revenue")
    ).orderBy(F.col("revenue_brl").desc_nulls_last(), F.col("primary_payment_type").asc_nulls_last())


PAYMENT_REVENUE_SHARE_SQL = with_typed(f"""
, s AS (
  SELECT ps.primary_payment_type, CAST(sum(rev.revenue_brl) AS DECIMAL(18,2)) AS revenue_brl
  FROM o JOIN ps USING (order_id) JOIN rev USING (order_id)
  WHERE o.order_status = 'delivered'
    AND o.purchase_ts >= TIMESTAMP '2016-01-01' AND o.purchase_ts < TIMESTAMP '2019-01-01'
  GROUP BY ps.primary_payment_type
)
SELECT primary_payment_type, revenue_brl,
       {rdiv('revenue_brl', '(SELECT sum(revenue_brl) FROM s)', mult=100, num_scale=2, den_scale=2)} AS pct_revenue
FROM s ORDER BY revenue_brl DESC NULLS LAST, primary_payment_type ASC NULLS LAST
""")


def single_installment_share(m: Marketplace, start=REPORT_YEARS[0], end=REPORT_YEARS[1]) -> DataFrame:
    """Share of delivered, paid orders whose deepest plan is one installment."""
    return _paid_orders(m, start, end).agg(
        pct(F.count_if(F.col("max_installments") == 1), F.count(F.lit(1))).alias(
            "pct_orders_single_installment"
        )
    )


SINGLE_INSTALLMENT_SHARE_SQL = with_typed(f"""
, s AS (
  SELECT count(*) FILTER (WHERE ps.max_installments = 1) AS one, count(*) AS n
  FROM o JOIN ps USING (order_id)
  WHERE o.order_status = 'delivered'
    AND o.purchase_ts >= TIMESTAMP '2016-01-01' AND o.purchase_ts < TIMESTAMP '2019-01-01'
)
SELECT {rdiv('one', 'n', mult=100)} AS pct_orders_single_installment FROM s
""")


def installment_mix(m: Marketplace) -> DataFrame:
    """Share of delivered, paid orders by their deepest installment count."""
    counts = _paid_orders(m, None, None).groupBy("max_installments").agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "max_installments", "orders", pct(F.col("orders"), total).alias("pct_orders")
    ).orderBy(F.col("max_installments").asc_nulls_last())


INSTALLMENT_MIX_SQL = with_typed(f"""
, s AS (
  SELECT ps.max_installments, count(*) AS orders
  FROM o JOIN ps USING (order_id) WHERE o.order_status = 'delivered'
  GROUP BY ps.max_installments
)
SELECT max_installments, orders, {rdiv('orders', '(SELECT sum(orders) FROM s)', mult=100)} AS pct_orders
FROM s ORDER BY max_installments ASC NULLS LAST
""")


def payment_share_by_state(m: Marketplace) -> DataFrame:
    """Payment-type share of delivered, paid orders within each customer state.

    Orders are counted per (customer_id, type) before the customer join, so
    a customer with very many orders is one row at the join.
    """
    per_customer = _paid_orders(m, None, None).groupBy("customer_id", "primary_payment_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        per_customer.join(m.customers.select("customer_id", "uf"), "customer_id")
        .groupBy("uf", "primary_payment_type")
        .agg(F.sum("n").alias("orders"))
    )
    state_total = F.sum("orders").over(Window.partitionBy("uf"))
    return counts.select(
        "uf", "primary_payment_type", "orders", pct(F.col("orders"), state_total).alias("pct_orders")
    )


PAYMENT_SHARE_BY_STATE_SQL = with_typed(f"""
, s AS (
  SELECT c.uf, ps.primary_payment_type, count(*) AS orders
  FROM o JOIN ps USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered'
  GROUP BY c.uf, ps.primary_payment_type
)
SELECT uf, primary_payment_type, orders,
       {rdiv('orders', 'sum(orders) OVER (PARTITION BY uf)', mult=100)} AS pct_orders
FROM s
""")


def payment_reconciliation(m: Marketplace) -> DataFrame:
    """Orders whose payments and items don't add up to the same amount, with what is wrong.

    An order that only one of the tables knows counts too. A missing amount makes its sum unknown.
    """
    def total(rows: DataFrame, amount: Column, name: str) -> DataFrame:
        known = F.count(amount) == F.count(F.lit(1))
        return rows.groupBy("order_id").agg(F.lit(True).alias(f"has_{name}"), to_money(F.when(known, F.sum(amount))).alias(f"{name}_brl"))

    due = total(m.items, F.col("price") + F.col("freight_value"), "due")
    paid = total(m.payments, F.col("payment_value"), "paid")
    both = m.orders().select("order_id", "order_status").join(due, "order_id", "full").join(paid, "order_id", "full")
    # Without rows a sum is 0, with an unknown amount NULL.
    sums = {f"{name}_brl": F.when(F.col(f"has_{name}"), F.col(f"{name}_brl")).otherwise(to_money(F.lit(0))) for name in ("due", "paid")}
    difference = F.col("paid_brl") - F.col("due_brl")
    issue = (
        F.when(F.col("has_paid").isNull(), "no payment").when(F.col("has_due").isNull(), "no items")
        .when(difference.isNull(), "unknown").when(difference < 0, "underpaid").otherwise("overpaid"))
    return both.withColumns(sums).filter(difference.isNull() | (difference != 0)).select(
        "order_id", "order_status", "due_brl", "paid_brl", to_money(difference).alias("difference_brl"), issue.alias("issue"))


PAYMENT_RECONCILIATION_SQL = with_typed("""
, due AS (
  SELECT order_id, CASE WHEN count(price + freight_value) = count(*) THEN sum(price + freight_value) END AS due
  FROM order_items GROUP BY order_id
),
paid AS (
  SELECT order_id, CASE WHEN count(payment_value) = count(*) THEN sum(payment_value) END AS paid
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id
),
ids AS (SELECT order_id FROM o UNION SELECT order_id FROM due UNION SELECT order_id FROM paid),
sums AS (
  SELECT i.order_id, o.order_status, d.order_id IS NULL AS no_items, p.order_id IS NULL AS no_payment,
         CASE WHEN d.order_id IS NULL THEN 0 ELSE due END AS due, CASE WHEN p.order_id IS NULL THEN 0 ELSE paid END AS paid
  FROM ids i LEFT JOIN o USING (order_id) LEFT JOIN due d ON d.order_id = i.order_id LEFT JOIN paid p ON p.order_id = i.order_id
)
SELECT order_id, order_status, CAST(due AS DECIMAL(18,2)) AS due_brl, CAST(paid AS DECIMAL(18,2)) AS paid_brl,
       CAST(paid - due AS DECIMAL(18,2)) AS difference_brl,
       CASE WHEN no_payment THEN 'no payment' WHEN no_items THEN 'no items' WHEN paid - due IS NULL THEN 'unknown'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM sums WHERE paid IS DISTINCT FROM due OR paid IS NULL
""")
