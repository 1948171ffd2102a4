"""Bring a stored order fact up to date with a newer export, month by month.

Beside the fact lie the reviews that it counts, with their labels, so that none is counted or labeled
twice. Each refresh writes the purchase months that its export touches to a folder of its own, and then a new version of
a small list that names the folder of every month. Readers go by the newest complete list. They find the
whole fact before a refresh or after it, and the files of untouched months are neither read nor written.
"""

from __future__ import annotations

import uuid
from calendar import monthrange
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators.views import item_stats, payment_summary
from marketpulse.plans.fact import COUNT_COLUMNS, FACT_COLUMNS
from marketpulse.plans.sentiment import DEFAULT_MODEL, clean_reviews, label_reviews
from marketpulse.sources.ingest import REVIEW_KEYS, Marketplace
from marketpulse.sources.store import latest_version, publish_and_read, publish_version, remove_own_dir

MONTH = "purchase_month"
#: Stands for the month of reviews whose order hasn't arrived, and of orders without a time of purchase.
NO_MONTH = "none"
ORDERS, REVIEWS = "orders", "reviews"
#: Columns of the fact that come from reviews; the others come from the order's own tables.
REVIEW_MEASURES = ("review_count", "score_sum", "score_count", "negative_count", "neutral_count", "positive_count")
ORDER_FIELDS = tuple(name for name in FACT_COLUMNS if name not in REVIEW_MEASURES)
SCHEMAS = {
    ORDERS: "order_id string, customer_id string, uf string, city string, order_status string, purchase_ts timestamp_ntz, "
            "carrier string, delay_days int, on_time boolean, revenue_brl decimal(18,2), item_count long, price_sum decimal(18,2), "
            "price_count long, primary_payment_type string, max_installments int, review_count long, score_sum long, "
            "score_count long, negative_count long, neutral_count long, positive_count long",
    REVIEWS: "review_id string, order_id string, score int, sentiment_label string",
}
REPORT = "month_end date, orders long, inserted long, updated long, unchanged long"


def _months(spark: SparkSession, base: str) -> dict[str, Row]:
    """Folder and number of orders of every stored month."""
    path = latest_version(spark, f"{base}/months")
    return {row[MONTH]: row for row in spark.read.parquet(path).collect()} if path else {}


def _stored(spark: SparkSession, months: dict[str, Row], table: str, wanted: Iterable[str] | None = None) -> DataFrame:
    """The stored rows of the `wanted` months, or of all; the scan skips the others."""
    folders = defaultdict(list)
    for month in months if wanted is None else months.keys() & set(wanted):
        folders[months[month]["folder"]].append(month)
    schema = f"{SCHEMAS[table]}, {MONTH} string"
    parts = [spark.read.schema(schema).parquet(f"{folder}/{table}").filter(F.col(MONTH).isin(own)) for folder, own in folders.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_order_fact(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete fact under `base`."""
    return _stored(spark, _months(spark, base), ORDERS).select(*FACT_COLUMNS)


def _order_fields(export: Marketplace) -> DataFrame:
    return (
        export.orders().join(item_stats(export.items), "order_id", "left")
        .join(payment_summary(export.payments), "order_id", "left")
        .join(export.customers.select("customer_id", "uf", "city"), "customer_id", "left")
        .select(*ORDER_FIELDS, F.coalesce(F.date_format("purchase_ts", "yyyy-MM"), F.lit(NO_MONTH)).alias(MONTH)))


def _measures(reviews: DataFrame) -> DataFrame:
    def labeled(name: str) -> Column:
        return F.count_if(F.col("sentiment_label") == name).alias(f"{name}_count")

    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("score").alias("score_sum"), F.count("score").alias("score_count"),
        *map(labeled, ("negative", "neutral", "positive")))


def _write_months(rows: DataFrame, path: str) -> None:
    # Each month goes to a few tasks, or every task would write a file for every month.
    rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)


def refresh_order_fact(spark: SparkSession, export: Marketplace, base: str,
                       model_factory: Callable[[], object] = DEFAULT_MODEL, calls=None) -> DataFrame:
    """Merge `export` into the fact stored under `base`, and report per month what changed.

    The export holds new and changed orders with all their items and payments, and new reviews of any order. An order's
    time of purchase never changes. Stored orders that it lacks keep their fields, and stored reviews keep their scores and
    labels. A review whose order is unknown waits for it. The first export makes the fact. One that brings nothing new leaves
    all as it is. Only one refresh may run at a time.

    One row per month: its orders, and how many of them were inserted, updated (any column changed) and unchanged.
    """
    months, run = _months(spark, base), f"{base}/data/{uuid.uuid4().hex}"
    keys = list(REVIEW_KEYS)
    fields = publish_and_read(spark, _order_fields(export), f"{run}/export_orders")
    reviews = export.review_scores.select(*keys, "score")
    # Months of stored orders that only have new reviews: of the other months, this reads ids and times alone.
    others = reviews.select("order_id").distinct().join(fields, "order_id", "left_anti")
    reviewed = _stored(spark, months, ORDERS).select("order_id", MONTH).join(others, "order_id", "left_semi")
    touched = {month for month, in fields.select(MONTH).union(reviewed.select(MONTH)).distinct().collect()} | {NO_MONTH}

    before, counted = (_stored(spark, months, table, touched) for table in (ORDERS, REVIEWS))
    counted = counted.drop(MONTH)
    fresh = reviews.join(counted, keys, "left_anti")
    labels = label_reviews(clean_reviews(export.raw_reviews).join(counted, keys, "left_anti"), model_factory, calls=calls)
    fresh = publish_and_read(
        spark, fresh.join(labels.select(*keys, "sentiment_label"), keys, "left"), f"{run}/export_reviews")

    ledger = counted.unionByName(fresh)
    orders = fields.unionByName(before.select(*ORDER_FIELDS, MONTH).join(fields, "order_id", "left_anti"))
    after = orders.join(_measures(ledger), "order_id", "left").withColumns(
        {name: F.coalesce(name, F.lit(0).cast("long")) for name in COUNT_COLUMNS})
    _write_months(after.select(*FACT_COLUMNS, MONTH), f"{run}/{ORDERS}")
    written = spark.read.schema(f"{SCHEMAS[ORDERS]}, {MONTH} string").parquet(f"{run}/{ORDERS}")

    old = before.select("order_id", F.struct(*FACT_COLUMNS).alias("old"))
    is_new = F.col("old").isNull()
    changes = written.select("order_id", MONTH, F.struct(*FACT_COLUMNS).alias("new")).join(old, "order_id", "left").groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_new).alias("inserted"),
        F.count_if(~is_new & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"))
    changes = {row[MONTH]: row for row in changes.collect()}  # one row per month

    if any(row["inserted"] or row["updated"] for row in changes.values()) or not fresh.isEmpty():
        placed = ledger.join(written.select("order_id", MONTH), "order_id", "left")
        _write_months(placed.withColumn(MONTH, F.coalesce(MONTH, F.lit(NO_MONTH))), f"{run}/{REVIEWS}")
        listed = {month: (month, row["folder"], row["orders"]) for month, row in months.items()}
        listed |= {month: (month, run, changes[month]["orders"] if month in changes else 0) for month in touched}
        rows = spark.createDataFrame(list(listed.values()), f"{MONTH} string, folder string, orders long")
        publish_version(spark, rows.coalesce(1), f"{base}/months")
        for part in ("export_orders", "export_reviews"):
            remove_own_dir(spark, f"{run}/{part}")
    else:
        listed = {month: (month, row["folder"], row["orders"]) for month, row in months.items()}
        remove_own_dir(spark, run)
    report = []
    for month, _, orders_now in listed.values():
        if orders_now:
            row = changes.get(month)
            inserted, updated = (row["inserted"], row["updated"]) if row else (0, 0)
            report.append((_month_end(month), orders_now, inserted, updated, orders_now - inserted - updated))
    return spark.createDataFrame(report, REPORT)


def _month_end(month: str) -> date | None:
    if month == NO_MONTH:
        return None
    year, number = map(int, month.split("-"))
    return date(year, number, monthrange(year, number)[1])
