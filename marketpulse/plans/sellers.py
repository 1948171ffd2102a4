"""Reports on sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.numeric import double_ratio, to_money
from marketpulse.plans.analyses import is_delivered, labeled, parts


def seller_scorecard(items: DataFrame, sellers: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales, delivery timing and reviews of each seller's delivered orders.

    Items and sales are the seller's own. An order counts once and in full for each of its
    sellers in all other columns. Items without a known seller belong to NULL. Items are summed per order
    and seller before the join with the order fact.
    """
    keys = ["order_id", "order_item_id"]
    own = items.join(sellers.select(*keys, "seller_id"), keys, "left").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("own_sales"))
    sums = own.join(fact.filter(is_delivered()), "order_id").groupBy("seller_id").agg(
        F.sum("items").alias("items"), to_money(F.sum("own_sales")).alias("sales_brl"), *parts())
    return sums.select(
        "seller_id", "items", "sales_brl", "orders", double_ratio(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        double_ratio(F.col("on_time_n") * 100, F.col("timed_n")).alias("pct_on_time"),
        double_ratio(F.col("score_sum"), F.col("score_count")).alias("avg_score"), labeled().alias("labeled_reviews"),
        double_ratio(F.col("neg") * 100, labeled()).alias("pct_negative"))
