"""Typed marketplace tables built from the raw export.

Each `typed_*` function turns one raw table into its typed, cleaned form:
status and state codes normalized, re-exported copies collapsed, review text
fields parsed. `Marketplace` bundles the six raw tables and hands out typed
views lazily, so a report pulls in only the tables and columns it reads.

Copies of a row are exact, so any row-level filter gives the same result
before or after collapsing them. `Marketplace.orders(where)` therefore
applies the filter first: it reaches the Parquet scan, and the collapse
shuffles only the rows in scope.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.dates import day_count
from marketpulse.functions.text import (
    NA_TOKENS,
    null_if_na_token,
    parse_date,
    parse_int_score,
    parse_timestamp_ntz,
)
from marketpulse.operators.views import order_revenue
from marketpulse.sources import tables as t

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "purchase_ts", "delivered_ts",
    "estimated_ts", "carrier", "delay_days", "on_time",
)
PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
ORDER_KEYS = ("order_id",)
PAYMENT_KEYS = ("order_id", "payment_sequential")
REVIEW_KEYS = ("review_id", "order_id")


def order_rows(raw: DataFrame) -> DataFrame:
    """Typed order rows, copies not yet collapsed.

    Status is lower-cased with trailing spaces removed. delay_days counts
    midnights from purchase to delivery, negative allowed; on_time compares
    the delivery date with the estimated date.
    """
    return raw.select(
        "order_id",
        "customer_id",
        F.lower(F.rtrim("order_status")).alias("order_status"),
        "purchase_ts",
        "delivered_ts",
        "estimated_ts",
        "carrier",
        day_count(F.col("purchase_ts"), F.col("delivered_ts")).alias("delay_days"),
        (F.to_date("delivered_ts") <= F.to_date("estimated_ts")).alias("on_time"),
    )


def typed_orders(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """One typed row per order_id; re-exported copies count once."""
    rows = order_rows(raw)
    if where is not None:
        rows = rows.filter(where)
    return rows.dropDuplicates(list(ORDER_KEYS))


def typed_items(raw: DataFrame) -> DataFrame:
    """Every item row, unchanged, plus item_total = price + freight_value.

    Nothing is collapsed: two rows of one order with the same product are two
    items sold.
    """
    return raw.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value",
        "shipping_limit_ts", (F.col("price") + F.col("freight_value")).alias("item_total"),
    )


def typed_payments(raw: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); copies count once."""
    return raw.select(*PAYMENT_COLUMNS).dropDuplicates(list(PAYMENT_KEYS))


def typed_products(raw: DataFrame) -> DataFrame:
    """Product dimension; a NULL category stays NULL and is a group of its own."""
    return raw.select("product_id", "product_category_name", "product_weight_g")


def typed_customers(raw: DataFrame) -> DataFrame:
    """Customer dimension with upper-case state codes and lower-case city names.

    Only trailing spaces are removed; accents are kept. A city is identified
    by (uf, city), because names repeat across states.
    """
    return raw.select(
        "customer_id",
        F.upper(F.rtrim("customer_uf")).alias("uf"),
        F.lower(F.rtrim("customer_city")).alias("city"),
        F.col("customer_zip_prefix").alias("zip_prefix"),
    )


def review_rows(raw: DataFrame, keep_raw_score: bool = False) -> DataFrame:
    """Typed review rows, copies not yet collapsed.

    review_score is the integer score, NULL when the text is not an integer.
    NA tokens in the title and message become NULL; other text is kept byte
    for byte. With `keep_raw_score`, the original score text is kept as
    `review_score_text`.
    """
    cols = [
        "review_id",
        "order_id",
        parse_int_score(F.col("review_score")).alias("review_score"),
        null_if_na_token(F.col("review_comment_title")).alias("review_comment_title"),
        null_if_na_token(F.col("review_comment_message")).alias("review_comment_message"),
        parse_date(F.col("review_creation_date")).alias("review_creation_date"),
        parse_timestamp_ntz(F.col("review_answer_timestamp")).alias("review_answer_timestamp"),
    ]
    if keep_raw_score:
        cols.append(F.col("review_score").alias("review_score_text"))
    return raw.select(*cols)


def typed_reviews(raw: DataFrame, keep_raw_score: bool = False) -> DataFrame:
    """The rows of `review_rows`, one per (review_id, order_id); copies count once."""
    return review_rows(raw.dropDuplicates(list(REVIEW_KEYS)), keep_raw_score)


def review_scores(raw: DataFrame, collapsed: bool = False) -> DataFrame:
    """Slim review rows for the score reports: keys, integer score, raw text.

    `collapsed` says that `raw` has no copies.
    """
    rows = raw.select("review_id", "order_id", "review_score")
    return (rows if collapsed else rows.dropDuplicates(list(REVIEW_KEYS))).select(
        "review_id",
        "order_id",
        parse_int_score(F.col("review_score")).alias("score"),
        F.col("review_score").alias("score_text"),
    )


@dataclass
class Marketplace:
    """The six raw tables, with typed views built on demand.

    `collapsed` says that the tables have no re-exported copies, so the views need not
    look for them. `revenue` is a stored table of revenue per order, if there is one.
    """

    raw: dict[str, DataFrame]
    collapsed: bool = False
    revenue: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        lazy = getattr(self.raw, "spark", None)
        return lazy if lazy is not None else next(iter(self.raw.values())).sparkSession

    def orders(self, where: Column | None = None) -> DataFrame:
        """Typed orders, one per order_id, optionally filtered before collapsing."""
        if not self.collapsed:
            return typed_orders(self.raw[t.ORDERS], where)
        rows = order_rows(self.raw[t.ORDERS])
        return rows if where is None else rows.filter(where)

    def delivered(self, where: Column | None = None) -> DataFrame:
        """Typed orders whose normalized status is 'delivered'."""
        cond = F.col("order_status") == "delivered"
        return self.orders(cond if where is None else cond & where)

    @property
    def items(self) -> DataFrame:
        return typed_items(self.raw[t.ITEMS])

    @property
    def order_revenue(self) -> DataFrame:
        """Revenue per order, from the stored table if there is one."""
        return order_revenue(self.items) if self.revenue is None else self.revenue

    @property
    def payments(self) -> DataFrame:
        raw = self.raw[t.PAYMENTS]
        return raw.select(*PAYMENT_COLUMNS) if self.collapsed else typed_payments(raw)

    @property
    def products(self) -> DataFrame:
        return typed_products(self.raw[t.PRODUCTS])

    @property
    def customers(self) -> DataFrame:
        return typed_customers(self.raw[t.CUSTOMERS])

    @property
    def reviews(self) -> DataFrame:
        return (review_rows if self.collapsed else typed_reviews)(self.raw[t.REVIEWS])

    @property
    def review_scores(self) -> DataFrame:
        return review_scores(self.raw[t.REVIEWS], self.collapsed)

    @property
    def raw_reviews(self) -> DataFrame:
        return self.raw[t.REVIEWS]


def load_marketplace(spark: SparkSession, root: str) -> Marketplace:
    """Marketplace over the raw Parquet tables stored under `root`."""
    return Marketplace(t.read_tables(spark, root))


def marketplace_from(frames: dict[str, DataFrame]) -> Marketplace:
    """Marketplace over raw DataFrames that the caller has already loaded."""
    missing = [n for n in t.RAW_TABLES if n not in frames]
    if missing:
        raise ValueError(f"missing raw tables: {missing}")
    return Marketplace(dict(frames))


# DuckDB SQL over the raw tables that states each typed table.
TYPED_ORDERS_SQL = """
SELECT DISTINCT ON (order_id)
  order_id, customer_id, lower(rtrim(order_status)) AS order_status,
  purchase_ts, delivered_ts, estimated_ts, carrier,
  CAST(date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delay_days,
  CAST(delivered_ts AS DATE) <= CAST(estimated_ts AS DATE) AS on_time
FROM shop_orders
"""

TYPED_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, price, freight_value, shipping_limit_ts,
       price + freight_value AS item_total
FROM order_items
"""

TYPED_PAYMENTS_SQL = """
SELECT DISTINCT ON (order_id, payment_sequential)
  order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
"""

TYPED_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_weight_g FROM shop_products
"""

TYPED_CUSTOMERS_SQL = """
SELECT customer_id, upper(rtrim(customer_uf)) AS uf, lower(rtrim(customer_city)) AS city,
       customer_zip_prefix AS zip_prefix
FROM shop_customers
"""

_NA_LIST = ", ".join(f"'{token}'" for token in NA_TOKENS)

TYPED_REVIEWS_SQL = f"""
SELECT review_id, order_id,
  CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(review_score) AS INTEGER) END AS review_score,
  CASE WHEN review_comment_title NOT IN ({_NA_LIST}) THEN review_comment_title END AS review_comment_title,
  CASE WHEN review_comment_message NOT IN ({_NA_LIST}) THEN review_comment_message END AS review_comment_message,
  CASE WHEN regexp_full_match(review_creation_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(review_creation_date AS DATE) END AS review_creation_date,
  CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews)
"""
