"""Reports on customers as persons, across all ids that a person has ordered under."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import month_end
from marketpulse.functions.numeric import pct, to_money
from marketpulse.plans.reference_sql import rdiv, with_typed
from marketpulse.sources.ingest import Marketplace


def repeat_customer_rate(m: Marketplace, persons: DataFrame) -> DataFrame:
    """Per month of first purchase, how many customers have two or more delivered orders.

    A customer id without a row in `persons` counts as a person of its own. Orders are
    rolled up per customer id before the join, so a bulk buyer's orders meet as counts.
    """
    per_id = m.delivered().groupBy("customer_id").agg(
        F.min("purchase_ts").alias("first"), F.count(F.lit(1)).alias("orders"))
    known = F.col("person_id").isNotNull()
    per_person = (
        per_id.join(persons, "customer_id", "left")
        .groupBy(known.alias("known"), F.coalesce("person_id", "customer_id").alias("person"))
        .agg(F.min("first").alias("first"), F.sum("orders").alias("orders"))
    )
    return (
        per_person.groupBy(month_end(F.col("first")).alias("month_end"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"))
        .withColumn("pct_repeat", pct(F.col("repeat_customers"), F.col("customers")))
        .orderBy("month_end")
    )


def cohort_retention(m: Marketplace, persons: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since, how many customers bought, and for how much.

    Customers are those of `repeat_customer_rate`. Orders are rolled up per customer id and month before the
    join, and per person and month after it, so a bulk buyer's orders meet as a few rows.
    """
    month = month_end(F.col("purchase_ts"))
    per_id = (
        m.delivered().join(m.order_revenue, "order_id", "left").groupBy("customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue_brl").alias("sales"))
    )
    known = F.col("person_id").isNotNull()
    per_person = (
        per_id.join(persons, "customer_id", "left")
        .groupBy(known.alias("known"), F.coalesce("person_id", "customer_id").alias("person"), "month")
        .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    )
    first = F.min("month").over(Window.partitionBy("known", "person")).alias("cohort_month_end")
    since = (F.year("month") - F.year("cohort_month_end")) * 12 + F.month("month") - F.month("cohort_month_end")
    active = per_person.select("*", first).groupBy("cohort_month_end", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), to_money(F.sum("sales")).alias("sales_brl"))
    # Every customer of a cohort bought in its first month.
    of_cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month_end"))
    return active.withColumn("cohort_customers", of_cohort).select(
        "cohort_month_end", "months_since", "cohort_customers", "active_customers",
        pct(F.col("active_customers"), F.col("cohort_customers")).alias("pct_active"), "orders", "sales_brl",
    ).orderBy("cohort_month_end", "months_since")


REPEAT_CUSTOMER_RATE_SQL = with_typed(f"""
, bought AS (
  SELECT coalesce('p' || person_id, 'c' || customer_id) AS person, order_id, purchase_ts
  FROM o LEFT JOIN customer_persons USING (customer_id) WHERE order_status = 'delivered'
),
buyers AS (
  SELECT last_day(CAST(min(purchase_ts) AS DATE)) AS month_end, count(DISTINCT order_id) > 1 AS again
  FROM bought GROUP BY person
),
months AS (SELECT month_end, count(*) AS customers, count(*) FILTER (WHERE again) AS n FROM buyers GROUP BY month_end)
SELECT month_end, customers, n AS repeat_customers, {rdiv('n', 'customers', mult=100)} AS pct_repeat
FROM months ORDER BY month_end
""")

COHORT_RETENTION_SQL = with_typed(f"""
, revenue AS (SELECT order_id, sum(price + freight_value) AS sales FROM order_items GROUP BY order_id),
bought AS (
  SELECT coalesce('p' || person_id, 'c' || customer_id) AS person, order_id, date_trunc('month', purchase_ts) AS month, sales
  FROM o LEFT JOIN customer_persons USING (customer_id) LEFT JOIN revenue USING (order_id) WHERE order_status = 'delivered'
),
dated AS (SELECT *, min(month) OVER (PARTITION BY person) AS cohort FROM bought),
active AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT person) AS n,
         count(DISTINCT order_id) AS orders, sum(sales) AS sales
  FROM dated GROUP BY ALL
),
sizes AS (SELECT cohort, count(DISTINCT person) AS size FROM dated GROUP BY cohort)
SELECT CAST(last_day(cohort) AS DATE) AS cohort_month_end, CAST(months_since AS INT) AS months_since, size AS cohort_customers,
       n AS active_customers, {rdiv('n', 'size', mult=100)} AS pct_active, orders, CAST(sales AS DECIMAL(18,2)) AS sales_brl
FROM active JOIN sizes USING (cohort) ORDER BY cohort, months_since
""")
