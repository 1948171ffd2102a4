"""Regional sales reports: top states, state or city breakdowns and freight share.

Orders are summed per customer before the join to the customer dimension,
so the join input is at most one row per customer and a customer with very
many orders never dominates a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import REPORT_YEARS, in_range
from marketpulse.functions.numeric import money_mean, money_pct, to_money
from marketpulse.operators.views import payment_summary
from marketpulse.plans.reference_sql import rdiv, with_typed
from marketpulse.sources.ingest import Marketplace

# Long display names for the three largest states; other codes show as is.
STATE_NAMES = (
    ("SP", "São Paulo (SP)"),
    ("RJ", "Rio de Janeiro (RJ)"),
    ("MG", "Minas Gerais (MG)"),
)


def state_label(uf: F.Column) -> F.Column:
    """Display name of a state code."""
    expr = None
    for code, name in STATE_NAMES:
        expr = F.when(uf == code, name) if expr is None else expr.when(uf == code, name)
    return expr.otherwise(uf)


def top_states(m: Marketplace, start=REPORT_YEARS[0], end=REPORT_YEARS[1], k: int = 10) -> DataFrame:
    """Top-k states by delivered revenue, with each state's share of all states.

    The share is taken over every state before the cut.
    """
    o = m.delivered(in_range(F.col("purchase_ts"), start, end)).select("order_id", "customer_id")
    per_customer = (
        o.join(m.order_revenue, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue_brl").alias("sales"))
    )
    states = (
        per_customer.join(m.customers.select("customer_id", "uf"), "customer_id")
        .groupBy("uf")
        .agg(to_money(F.sum("sales")).alias("sales_brl"))
    )
    total = F.sum("sales_brl").over(Window.partitionBy())
    return (
        states.select("uf", "sales_brl", money_pct(F.col("sales_brl"), total).alias("pct_of_total"))
        .orderBy(F.col("sales_brl").desc_nulls_last(), F.col("uf").asc_nulls_last())
        .limit(k)
        .select(state_label(F.col("uf")).alias("state"), "sales_brl", "pct_of_total")
    )


TOP_STATES_SQL = with_typed(f"""
, s AS (
  SELECT c.uf, CAST(sum(rev.revenue_brl) AS DECIMAL(18,2)) AS sales_brl
  FROM o JOIN rev USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered'
    AND o.purchase_ts >= TIMESTAMP '2016-01-01' AND o.purchase_ts < TIMESTAMP '2019-01-01'
  GROUP BY c.uf
)
SELECT CASE uf WHEN 'SP' THEN 'São Paulo (SP)' WHEN 'RJ' THEN 'Rio de Janeiro (RJ)'
               WHEN 'MG' THEN 'Minas Gerais (MG)' ELSE uf END AS state,
       sales_brl,
       {rdiv('sales_brl', '(SELECT sum(sales_brl) FROM s)', mult=100, num_scale=2, den_scale=2)} AS pct_of_total
FROM s ORDER BY sales_brl DESC NULLS LAST, uf ASC NULLS LAST
LIMIT 10
""")


def geo_breakdown_category_state(m: Marketplace) -> DataFrame:
    """Delivered item revenue and orders per (category, state), with the state's
    share of the category.

    Item rows are summed per (order, product) first; the product and customer
    dimensions are joined to those sums.
    """
    o = m.delivered().select("order_id", "customer_id")
    rows = (
        m.items.select("order_id", "product_id", "price", "freight_value")
        .join(o, "order_id")
        .groupBy("customer_id", "order_id", "product_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("sales"))
    )
    rows = rows.join(m.products.select("product_id", "product_category_name"), "product_id")
    rows = rows.join(m.customers.select("customer_id", "uf"), "customer_id")
    cells = rows.groupBy("product_category_name", "uf").agg(
        to_money(F.sum("sales")).alias("sales_brl"),
        F.count_distinct("order_id").alias("orders"),
    )
    cat_total = F.sum("sales_brl").over(Window.partitionBy("product_category_name"))
    return cells.select(
        "product_category_name", "uf", "sales_brl", "orders",
        money_pct(F.col("sales_brl"), cat_total).alias("pct_of_category"),
    )


GEO_BREAKDOWN_CATEGORY_STATE_SQL = with_typed(f"""
, s AS (
  SELECT pr.product_category_name, c.uf,
         CAST(sum(i.price + i.freight_value) AS DECIMAL(18,2)) AS sales_brl,
         count(DISTINCT i.order_id) AS orders
  FROM o JOIN i USING (order_id) JOIN pr USING (product_id) JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered'
  GROUP BY pr.product_category_name, c.uf
)
SELECT product_category_name, uf, sales_brl, orders,
       {rdiv('sales_brl', 'sum(sales_brl) OVER (PARTITION BY product_category_name)', mult=100, num_scale=2, den_scale=2)} AS pct_of_category
FROM s
""")


def geo_breakdown_payment_city(m: Marketplace) -> DataFrame:
    """Delivered revenue and orders per (primary payment type, state, city), with
    the city's share of the payment type."""
    o = m.delivered().select("order_id", "customer_id")
    j = o.join(m.order_revenue, "order_id").join(payment_summary(m.payments), "order_id")
    per_customer = j.groupBy("customer_id", "primary_payment_type").agg(
        F.sum("revenue_brl").alias("sales"), F.count(F.lit(1)).alias("n")
    )
    cells = (
        per_customer.join(m.customers.select("customer_id", "uf", "city"), "customer_id")
        .groupBy("primary_payment_type", "uf", "city")
        .agg(to_money(F.sum("sales")).alias("sales_brl"), F.sum("n").alias("orders"))
    )
    type_total = F.sum("sales_brl").over(Window.partitionBy("primary_payment_type"))
    return cells.select(
        "primary_payment_type", "uf", "city", "sales_brl", "orders",
        money_pct(F.col("sales_brl"), type_total).alias("pct_of_type"),
    )


GEO_BREAKDOWN_PAYMENT_CITY_SQL = with_typed(f"""
, s AS (
  SELECT ps.primary_payment_type, c.uf, c.city,
         CAST(sum(rev.revenue_brl) AS DECIMAL(18,2)) AS sales_brl, count(*) AS orders
  FROM o JOIN rev USING (order_id) JOIN ps USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered'
  GROUP BY ps.primary_payment_type, c.uf, c.city
)
SELECT primary_payment_type, uf, city, sales_brl, orders,
       {rdiv('sales_brl', 'sum(sales_brl) OVER (PARTITION BY primary_payment_type)', mult=100, num_scale=2, den_scale=2)} AS pct_of_type
FROM s
""")


def freight_share_by_state(m: Marketplace) -> DataFrame:
    """Freight as a share of delivered revenue per customer state.

    Scope is delivered orders with item rows. revenue_brl sums price plus
    freight over items that have both; freight_brl sums the freight of those
    same items, so the share compares like with like. Items are rolled up per
    order and orders per customer before the customer join, as in the other
    regional reports. Largest revenue first.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_order = m.items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
        F.sum(F.when(both, F.col("freight_value"))).alias("freight"),
    )
    o = m.delivered().select("order_id", "customer_id")
    per_customer = (
        o.join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("freight").alias("freight"),
        )
    )
    states = (
        per_customer.join(m.customers.select("customer_id", "uf"), "customer_id")
        .groupBy("uf")
        .agg(
            F.sum("orders").cast("long").alias("orders"),
            to_money(F.sum("revenue")).alias("revenue_brl"),
            to_money(F.sum("freight")).alias("freight_brl"),
        )
    )
    return states.select(
        "uf",
        "orders",
        "revenue_brl",
        "freight_brl",
        money_pct(F.col("freight_brl"), F.col("revenue_brl")).alias("pct_freight"),
        money_mean(F.col("freight_brl"), F.col("orders")).alias("avg_freight_per_order"),
    ).orderBy(F.col("revenue_brl").desc_nulls_last(), F.col("uf").asc_nulls_last())


FREIGHT_SHARE_BY_STATE_SQL = with_typed(f"""
, f AS (
  SELECT order_id, sum(price + freight_value) AS rev,
         sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN freight_value END) AS fr
  FROM i GROUP BY order_id
),
s AS (
  SELECT c.uf, count(*) AS orders,
         CAST(sum(f.rev) AS DECIMAL(18,2)) AS revenue_brl,
         CAST(sum(f.fr) AS DECIMAL(18,2)) AS freight_brl
  FROM o JOIN f USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered'
  GROUP BY c.uf
)
SELECT uf, orders, revenue_brl, freight_brl,
       {rdiv('freight_brl', 'revenue_brl', mult=100, num_scale=2, den_scale=2)} AS pct_freight,
       {rdiv('freight_brl', 'orders', num_scale=2, dtype='DECIMAL(18,2)')} AS avg_freight_per_order
FROM s ORDER BY revenue_brl DESC NULLS LAST, uf ASC NULLS LAST
""")
