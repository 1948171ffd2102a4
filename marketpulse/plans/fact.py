"""The order-grain star-schema fact.

One row per order with its geography, revenue, item and price totals,
primary payment, delivery timing, review scores and sentiment counts. Every
child table is rolled up to order grain before the joins, so items and
reviews never multiply each other. The roll-ups are hash partitioned by
order_id, which lets the chain of order_id joins run without re-shuffling;
only the customer join shuffles the fact by customer_id.

All measures are additive (sums and counts), so any slice of the fact is a
single groupBy, and ratios are taken from summed parts, never from averages
of averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators.views import item_stats, payment_summary
from marketpulse.sources.ingest import Marketplace
from marketpulse.sources.store import publish_table

FACT_COLUMNS = (
    "order_id", "customer_id", "uf", "city", "order_status", "purchase_ts", "carrier",
    "delay_days", "on_time", "revenue_brl", "item_count", "price_sum", "price_count",
    "primary_payment_type", "max_installments", "review_count", "score_sum", "score_count",
    "negative_count", "neutral_count", "positive_count",
)
COUNT_COLUMNS = (
    "review_count", "score_count", "negative_count", "neutral_count", "positive_count",
)


def review_rollup(m: Marketplace) -> DataFrame:
    """Review rows, valid-score sum and count per order."""
    return m.review_scores.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("score").cast("long").alias("score_sum"),
        F.count("score").alias("score_count"),
    )


def sentiment_rollup(sentiment_fact: DataFrame) -> DataFrame:
    """Labeled reviews per order, by label."""
    label = F.col("sentiment_label")
    return sentiment_fact.groupBy("order_id").agg(
        F.count_if(label == "negative").alias("negative_count"),
        F.count_if(label == "neutral").alias("neutral_count"),
        F.count_if(label == "positive").alias("positive_count"),
    )


def order_fact(m: Marketplace, sentiment_fact: DataFrame, geography: bool = True) -> DataFrame:
    """Build the order fact from the typed tables and the sentiment fact.

    Item and payment measures are NULL for an order without such rows;
    review and label counts are 0 for an order without reviews.

    With `geography=False` the customer join is skipped and uf and city are
    NULL. Analyses that never slice by region use this form: the optimizer
    cannot drop a left join to the customer dimension on its own, and that
    join would re-shuffle the whole fact by customer_id.
    """
    orders = m.orders().select(
        "order_id", "customer_id", "order_status", "purchase_ts", "carrier", "delay_days", "on_time"
    )
    fact = (
        orders.join(item_stats(m.items), "order_id", "left")
        .join(payment_summary(m.payments), "order_id", "left")
        .join(review_rollup(m), "order_id", "left")
        .join(sentiment_rollup(sentiment_fact), "order_id", "left")
    )
    if geography:
        fact = fact.join(m.customers.select("customer_id", "uf", "city"), "customer_id", "left")
    else:
        fact = fact.withColumns({"uf": F.lit(None).cast("string"), "city": F.lit(None).cast("string")})
    fact = fact.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in COUNT_COLUMNS})
    return fact.select(*FACT_COLUMNS)


def publish_order_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by purchase month (yyyy-MM) for BI tools and
    return it read back with the fact's columns."""
    publish_table(
        # Each month goes to a few tasks, or every task would write a file for every month.
        fact.withColumn("purchase_month", F.date_format("purchase_ts", "yyyy-MM")).hint("rebalance", "purchase_month"),
        path,
        partition_by=("purchase_month",),
    )
    return spark.read.parquet(path).select(*FACT_COLUMNS)
