"""Order-grain roll-ups of the child tables.

Each roll-up groups one child table by order_id. Spark aggregates partially
on the map side, so an order with many rows, or a key that holds a large
share of the rows, is reduced before the shuffle. The output is hash
partitioned by order_id, and joins of several roll-ups on order_id reuse that
partitioning without a further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.numeric import to_money


def order_revenue(items: DataFrame) -> DataFrame:
    """revenue_brl per order: price + freight summed over all item rows.

    A row with a NULL price or freight adds nothing; an order whose rows are
    all incomplete has NULL revenue. Orders without items are absent.
    """
    return items.groupBy("order_id").agg(
        to_money(F.sum(F.col("price") + F.col("freight_value"))).alias("revenue_brl")
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """primary_payment_type and max_installments per paid order.

    The primary type belongs to the largest payment; a NULL amount loses to
    any amount, and ties go to the lowest sequence number, then to the first
    type alphabetically.
    """
    rank = F.struct(
        F.col("payment_value").isNull(),
        -F.col("payment_value"),
        F.col("payment_sequential"),
        F.col("payment_type"),
    )
    return payments.groupBy("order_id").agg(
        F.min_by("payment_type", rank).alias("primary_payment_type"),
        F.max("payment_installments").alias("max_installments"),
    )


def item_stats(items: DataFrame) -> DataFrame:
    """Per order: revenue, item rows, and the sum and count of known prices."""
    return items.groupBy("order_id").agg(
        to_money(F.sum(F.col("price") + F.col("freight_value"))).alias("revenue_brl"),
        F.count(F.lit(1)).alias("item_count"),
        to_money(F.sum("price")).alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def item_counts(items: DataFrame) -> DataFrame:
    """Number of item rows per order."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))


# DuckDB SQL over the raw tables that states the two order-grain roll-ups.
ORDER_REVENUE_SQL = """
SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS revenue_brl
FROM order_items GROUP BY order_id
"""

PAYMENT_SUMMARY_SQL = """
SELECT order_id,
  arg_min(payment_type, (payment_value IS NULL, -payment_value, payment_sequential, payment_type)) AS primary_payment_type,
  max(payment_installments) AS max_installments
FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments)
GROUP BY order_id
"""
