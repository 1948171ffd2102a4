"""The core KPIs, and shares of orders and sales, for any slice of the order fact.

All work on sums over the fact, so every slice gives true means and shares. The columns to slice by can be
those of the fact or of `with_periods`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import month_end
from marketpulse.functions.numeric import mean_of_counts, money_mean, money_pct, pct, to_money

PLACES = {"state": ("uf",), "city": ("uf", "city")}


def with_periods(fact: DataFrame) -> DataFrame:
    """`fact` with year, quarter and month_end of the purchase."""
    bought = F.col("purchase_ts")
    return fact.withColumns({"year": F.year(bought), "quarter": F.quarter(bought), "month_end": month_end(bought)})


def core_kpis(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per value of `by`, or one for all: delivery, order value, review score and sentiment.

    Delivery and order value are those of delivered orders, review figures those of all orders. A KPI without
    any order or review to tell it is NULL.
    """
    delivered = F.col("order_status") == "delivered"
    labels = ("positive", "neutral", "negative")
    sums = fact.groupBy(*by).agg(
        F.count_if(delivered).alias("orders"), F.count_if(delivered & F.col("on_time").isNotNull()).alias("dated"),
        F.count_if(delivered & F.col("on_time")).alias("on_time"),
        F.sum(F.when(delivered, F.col("delay_days"))).alias("delay"), F.count(F.when(delivered, F.col("delay_days"))).alias("timed"),
        to_money(F.sum(F.when(delivered, F.col("revenue_brl")))).alias("sales_brl"),
        F.count(F.when(delivered, F.col("revenue_brl"))).alias("sold"),
        F.sum("score_sum").alias("score"), F.sum("score_count").alias("scores"),
        *(F.sum(f"{label}_count").alias(label) for label in labels))
    labeled = F.col("positive") + F.col("neutral") + F.col("negative")
    return sums.select(
        *by, "orders", "sales_brl", money_mean(F.col("sales_brl"), F.col("sold")).alias("aov_brl"),
        pct(F.col("on_time"), F.col("dated")).alias("pct_on_time"),
        mean_of_counts(F.col("delay"), F.col("timed"), "decimal(9,2)").alias("avg_delay_days"),
        mean_of_counts(F.col("score"), F.col("scores"), "decimal(4,2)").alias("avg_review_score"),
        *(pct(F.col(label), labeled).alias(f"pct_{label}") for label in labels))


def shares(fact: DataFrame, of: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Delivered orders and their sales per value of `of`, and its share of each value of `by`, or of all.

    For instance of max_installments by state, or of cities by month. NULL is a value like any other.
    """
    cells = fact.filter("order_status = 'delivered'").groupBy(*by, *of).agg(
        F.count(F.lit(1)).alias("orders"), to_money(F.sum("revenue_brl")).alias("sales_brl"))
    within = Window.partitionBy(*by)
    return cells.select(
        *by, *of, "orders", pct(F.col("orders"), F.sum("orders").over(within)).alias("pct_orders"),
        "sales_brl", money_pct(F.col("sales_brl"), F.sum("sales_brl").over(within)).alias("pct_sales"))


def geo_breakdown(fact: DataFrame, by: str, level: str = "state") -> DataFrame:
    """Sales, orders and shares of each state or city within a period, payment type or installment count."""
    return shares(with_periods(fact), PLACES[level], (by,))
