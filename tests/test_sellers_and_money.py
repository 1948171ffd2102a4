"""Seller scores against sums over single orders, payments against SQL, and the trained sentiment model."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketpulse import entrypoints as jobs
from marketpulse.plans.fact import order_fact
from marketpulse.plans.payments import PAYMENT_RECONCILIATION_SQL
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.plans.trained_sentiment import load_model, train_sentiment_model
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import load_marketplace
from tests.helpers import duck, rows_of, sql_rows


def ratio(top, bottom, times=1):
    return pytest.approx(float(top) * times / bottom) if bottom else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seller_scorecard_equals_sums_over_orders(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    m = load_marketplace(spark, root)
    fact = {o.order_id: o for o in order_fact(m, review_sentiment_fact(m.raw_reviews)).filter("order_status = 'delivered'").collect()}
    known = {(x.order_id, x.order_item_id): x.seller_id for x in t.read_table(spark, root, t.SELLERS).collect()}
    own = defaultdict(list)
    for item in m.items.collect():
        if item.order_id in fact:
            own[known.get((item.order_id, item.order_item_id))].append(item)
    found = {row.seller_id: row for row in jobs.seller_scorecard(spark, root).collect()}
    assert found.keys() == own.keys()
    for seller, items in own.items():
        orders = [fact[x] for x in {item.order_id for item in items}]
        sales = [x.price + x.freight_value for x in items if None not in (x.price, x.freight_value)]
        delays = [o.delay_days for o in orders if o.delay_days is not None]
        on_time = [o.on_time for o in orders if o.on_time is not None]
        labels = sum(o.negative_count + o.neutral_count + o.positive_count for o in orders)
        assert tuple(found[seller])[1:] == (
            len(items), sum(sales) if sales else None, len(orders), ratio(sum(delays), len(delays)),
            ratio(sum(on_time), len(on_time), 100), ratio(sum(o.score_sum or 0 for o in orders), sum(o.score_count for o in orders)),
            labels, ratio(sum(o.negative_count for o in orders), labels, 100))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_reconciliation_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = rows_of(jobs.payment_reconciliation(spark, root))
    assert found and sorted(found, key=repr) == sorted(sql_rows(duck(root), PAYMENT_RECONCILIATION_SQL), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_trained_model_halves_the_wrong_labels(spark, data_dir, scratch_dir, folder):
    raw = t.read_table(spark, f"{data_dir}/{folder}", t.REVIEWS)
    labels = train_sentiment_model(spark, raw, scratch_dir)
    assert labels.filter("sentiment_label IS NULL OR NOT sentiment_score BETWEEN 0 AND 1").isEmpty()
    assert labels.count() == labels.select("review_id", "order_id").distinct().count()
    report = spark.read.parquet(f"{scratch_dir}/report").first()
    assert report.reviews < 300 or report.wrong <= report.yardstick_wrong / 2
    # The stored weights make a model that the sentiment fact takes as its own.
    model = load_model(spark.read.parquet(f"{scratch_dir}/weights"))
    again = review_sentiment_fact(raw, lambda: model).join(labels.withColumnRenamed("sentiment_label", "before"), ["review_id", "order_id"])
    assert again.count() == labels.count() and again.filter("before <> sentiment_label").isEmpty()


def test_trained_model_without_scores(spark, scratch_dir):
    """Made-up reviews: none before May 2018 has a score, so every label is as likely."""
    rows = [("a", "1", None, None, "bom", "2018-01-01", None), ("b", "2", "5", None, "ruim", "2018-06-01", None)]
    labels = train_sentiment_model(spark, spark.createDataFrame(rows, t.RAW_SCHEMAS[t.REVIEWS]), scratch_dir).collect()
    assert [(row.review_id, round(row.sentiment_score, 3)) for row in labels] == [("b", 0.333)]
