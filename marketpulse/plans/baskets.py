"""Basket-size reports: one-item orders and customers who always buy one item.

Every item row is one item sold, so two rows of the same product in one
order make a two-item basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.numeric import pct
from marketpulse.operators.views import item_counts
from marketpulse.plans.reference_sql import rdiv, with_typed
from marketpulse.sources.ingest import Marketplace


def single_item_orders(m: Marketplace) -> DataFrame:
    """Orders with items, and those with exactly one item row, over all item rows."""
    counts = item_counts(m.items.select("order_id"))
    return counts.agg(
        F.count_if(F.col("item_count") == 1).alias("one_item_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    ).select(
        "one_item_orders",
        "total_orders",
        pct(F.col("one_item_orders"), F.col("total_orders")).alias("pct_orders_one_item"),
    )


SINGLE_ITEM_ORDERS_SQL = with_typed(f"""
, n AS (SELECT order_id, count(*) AS k FROM i GROUP BY order_id),
s AS (SELECT count(*) FILTER (WHERE k = 1) AS one_item_orders, count(*) AS total_orders FROM n)
SELECT one_item_orders, total_orders,
       {rdiv('one_item_orders', 'total_orders', mult=100)} AS pct_orders_one_item
FROM s
""")


def single_item_customers(m: Marketplace) -> DataFrame:
    """Customers whose every delivered order with items has exactly one item row."""
    o = m.delivered().select("order_id", "customer_id")
    per_customer = (
        o.join(item_counts(m.items.select("order_id")), "order_id")
        .groupBy("customer_id")
        .agg(F.bool_and(F.col("item_count") == 1).alias("always_one"))
    )
    return per_customer.agg(
        F.count_if("always_one").alias("customers_always_1_item"),
        F.count(F.lit(1)).alias("customers_total"),
    ).select(
        "customers_always_1_item",
        "customers_total",
        pct(F.col("customers_always_1_item"), F.col("customers_total")).alias(
            "pct_customers_always_1_item"
        ),
    )


SINGLE_ITEM_CUSTOMERS_SQL = with_typed(f"""
, n AS (SELECT order_id, count(*) AS k FROM i GROUP BY order_id),
pc AS (
  SELECT o.customer_id, bool_and(n.k = 1) AS always_one
  FROM o JOIN n USING (order_id) WHERE o.order_status = 'delivered'
  GROUP BY o.customer_id
),
s AS (SELECT count(*) FILTER (WHERE always_one) AS a, count(*) AS t FROM pc)
SELECT a AS customers_always_1_item, t AS customers_total,
       {rdiv('a', 't', mult=100)} AS pct_customers_always_1_item
FROM s
""")


#: Products of an order that are paired in one row; a larger order is paired in blocks.
BLOCK_PRODUCTS = 200


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that an order has items of, with its lift over chance.

    orders_together, orders_a and orders_b count orders, however often one repeats a product. lift is 1 for
    products that meet as often as chance would have it. product_a comes first in code-point order.

    The products of a very large order are dealt into blocks, and each two blocks are paired in a
    group of their own, so no task pairs a whole order. Best-sellers are counted before any join.
    """
    bought = items.select("order_id", "product_id").distinct()
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    n_orders = items.select("order_id").agg(F.count_distinct("order_id")).scalar()

    sizes = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("_products")).filter("_products > 1")
    blocks = F.ceil(F.col("_products") / BLOCK_PRODUCTS).cast("int")
    own = F.pmod(F.xxhash64("product_id"), "_blocks").cast("int")
    dealt = (
        bought.join(sizes, "order_id").withColumn("_blocks", blocks).withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .groupBy("order_id", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
        .agg(F.collect_list(F.struct(F.col("product_id").alias("id"), F.col("_own").alias("block"))).alias("_products"))
    )
    # Products of the same block meet in that block's own group alone.
    pairs = (
        dealt.withColumn("a", F.explode("_products")).withColumn("b", F.explode("_products"))
        .filter("a.id < b.id AND (_i = _j OR a.block <> b.block)")
        .groupBy(F.col("a.id").alias("product_a"), F.col("b.id").alias("product_b")).agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_items)
       / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
