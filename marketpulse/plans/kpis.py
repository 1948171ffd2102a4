"""Dashboard KPIs: on-time rate, delay, order value and sentiment mix.

Each KPI takes `by`, the grouping columns that stand in for dashboard
slicing. Ratios come from summed parts, so any slicing gives true means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.dates import month_end
from marketpulse.functions.numeric import mean_of_counts, money_mean, pct, to_money
from marketpulse.plans.reference_sql import rdiv, with_typed
from marketpulse.sources.ingest import Marketplace


def on_time_rate(m: Marketplace, by=("month_end",)) -> DataFrame:
    """Share of delivered orders delivered on or before the estimated date.

    Only orders with both dates count; dates, not times, are compared.
    """
    o = m.delivered(F.col("delivered_ts").isNotNull() & F.col("estimated_ts").isNotNull())
    o = o.withColumn("month_end", month_end(F.col("purchase_ts")))
    return (
        o.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("on_time").alias("on_time_orders"))
        .select(*by, "orders", "on_time_orders",
                pct(F.col("on_time_orders"), F.col("orders")).alias("pct_on_time"))
        .orderBy(*by)
    )


ON_TIME_RATE_SQL = with_typed(f"""
SELECT month_end, count(*) AS orders, count(*) FILTER (WHERE on_time) AS on_time_orders,
       {rdiv('count(*) FILTER (WHERE on_time)', 'count(*)', mult=100)} AS pct_on_time
FROM o WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL
GROUP BY month_end ORDER BY month_end
""")


def avg_delay_days(m: Marketplace) -> DataFrame:
    """Mean days from purchase to delivery of delivered orders, per customer state.

    Delays are summed per customer before the customer join.
    """
    o = m.delivered(F.col("delivered_ts").isNotNull()).select("customer_id", "delay_days")
    per_customer = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay_days").alias("d")
    )
    return (
        per_customer.join(m.customers.select("customer_id", "uf"), "customer_id")
        .groupBy("uf")
        .agg(F.sum("n").alias("orders"), F.sum("d").alias("d"))
        .select("uf", "orders", mean_of_counts(F.col("d"), F.col("orders"), "decimal(9,2)").alias("avg_delay_days"))
    )


AVG_DELAY_DAYS_SQL = with_typed(f"""
SELECT c.uf, count(*) AS orders,
       {rdiv('sum(o.delay_days)', 'count(*)', dtype='DECIMAL(9,2)')} AS avg_delay_days
FROM o JOIN c USING (customer_id)
WHERE o.order_status = 'delivered' AND o.delivered_ts IS NOT NULL
GROUP BY c.uf
""")


def average_order_value(m: Marketplace) -> DataFrame:
    """Revenue of delivered orders divided by those with revenue, per purchase month."""
    o = m.delivered().select("order_id", month_end(F.col("purchase_ts")).alias("month_end"))
    j = o.join(m.order_revenue, "order_id", "left")
    return (
        j.groupBy("month_end")
        .agg(F.count("revenue_brl").alias("orders_with_revenue"), to_money(F.sum("revenue_brl")).alias("s"))
        .select("month_end", "orders_with_revenue",
                money_mean(F.col("s"), F.col("orders_with_revenue")).alias("aov_brl"))
        .orderBy("month_end")
    )


AVERAGE_ORDER_VALUE_SQL = with_typed(f"""
SELECT o.month_end, count(rev.revenue_brl) AS orders_with_revenue,
       {rdiv('sum(rev.revenue_brl)', 'count(rev.revenue_brl)', num_scale=2, dtype='DECIMAL(18,2)')} AS aov_brl
FROM o LEFT JOIN rev USING (order_id)
WHERE o.order_status = 'delivered'
GROUP BY o.month_end ORDER BY o.month_end
""")


def sentiment_mix(m: Marketplace, sentiment_fact: DataFrame) -> DataFrame:
    """Share of positive, neutral and negative labeled reviews per customer state."""
    label = F.col("sentiment_label")
    per_order = sentiment_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == "positive").alias("pos"),
        F.count_if(label == "neutral").alias("neu"),
        F.count_if(label == "negative").alias("neg"),
    )
    o = m.orders().select("order_id", "customer_id")
    per_customer = per_order.join(o, "order_id").groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "pos", "neu", "neg")]
    )
    states = (
        per_customer.join(m.customers.select("customer_id", "uf"), "customer_id")
        .groupBy("uf")
        .agg(*[F.sum(c).alias(c) for c in ("n", "pos", "neu", "neg")])
    )
    return states.select(
        "uf",
        F.col("n").alias("labeled_reviews"),
        pct(F.col("pos"), F.col("n")).alias("pct_positive"),
        pct(F.col("neu"), F.col("n")).alias("pct_neutral"),
        pct(F.col("neg"), F.col("n")).alias("pct_negative"),
    )
