"""Approximate reports for data too large for exact distinct counts or sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.dates import month_end
from marketpulse.operators.approx import approx_distinct, approx_percentiles
from marketpulse.sources.ingest import Marketplace, order_rows


def approx_distinct_customers_by_month(m: Marketplace) -> DataFrame:
    """Estimated distinct customers and orders per purchase month of delivered orders.

    Orders are not collapsed first: an order's copies hash to the same
    sketch entry, so the sketch counts each order once without a shuffle of
    the rows themselves.
    """
    o = order_rows(m.raw["shop_orders"]).filter(F.col("order_status") == "delivered")
    return (
        o.groupBy(month_end(F.col("purchase_ts")).alias("month_end"))
        .agg(
            approx_distinct("customer_id").alias("customers_estimate"),
            approx_distinct("order_id").alias("orders_estimate"),
        )
        .orderBy("month_end")
    )


def delay_percentiles_by_state(m: Marketplace, quantiles=(0.5, 0.9, 0.95)) -> DataFrame:
    """Median, 90th and 95th percentile delivery delay per customer state."""
    o = m.delivered(F.col("delay_days").isNotNull()).select("customer_id", "delay_days")
    j = o.join(m.customers.select("customer_id", "uf"), "customer_id")
    g = j.groupBy("uf").agg(
        F.count(F.lit(1)).alias("orders"),
        approx_percentiles("delay_days", quantiles).alias("q"),
    )
    return g.select(
        "uf",
        "orders",
        F.col("q")[0].cast("int").alias("p50_delay"),
        F.col("q")[1].cast("int").alias("p90_delay"),
        F.col("q")[2].cast("int").alias("p95_delay"),
    )
