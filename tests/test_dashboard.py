"""The KPI cube against sums over single orders, and what a refresh labels anew."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketpulse.plans.dashboard import current_sentiment_fact, kpi_cube, refresh_dashboard, refresh_sentiment_fact
from marketpulse.plans.fact import order_fact
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources.ingest import load_marketplace
from marketpulse.sources.store import latest_version
from tests.helpers import rows_of


def ratio(top, bottom, times=1):
    return round(float(top) * times / bottom, 9) if bottom else None


def plain_cube(orders: list) -> set[tuple]:
    groups = defaultdict(list)
    for o in orders:
        if o.order_status != "delivered":
            continue
        installments = None if o.max_installments is None else str(o.max_installments)
        slices = [("total", None), ("month", f"{o.purchase_ts:%Y-%m}"), ("carrier", o.carrier),
                  ("payment_type", o.primary_payment_type), ("installments", installments)]
        for place in (("all", None, None), ("state", o.uf, None), ("city", o.uf, o.city)):
            for cut in slices:
                groups[place + cut].append(o)
    out = set()
    for key, own in groups.items():
        def known(name):
            return [getattr(o, name) for o in own if getattr(o, name) is not None]

        sales, delays, on_time = known("revenue_brl"), known("delay_days"), known("on_time")
        labels = [sum(getattr(o, f"{x}_count") for o in own) for x in ("negative", "neutral", "positive")]
        out.add((*key, len(own), ratio(len(own), len(groups[key[:3] + ("total", None)]), 100), sum(sales) if sales else None,
                 ratio(sum(sales), len(sales)), ratio(sum(delays), len(delays)), ratio(sum(on_time), len(on_time), 100),
                 ratio(sum(known("score_sum")), sum(o.score_count for o in own)), sum(labels),
                 *(ratio(x, sum(labels), 100) for x in labels)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_equals_sums_over_orders(spark, data_dir, folder):
    m = load_marketplace(spark, f"{data_dir}/{folder}")
    fact = order_fact(m, review_sentiment_fact(m.raw_reviews))
    found = rows_of(kpi_cube(fact))
    assert len(found) == len(set(found)) and set(found) == plain_cube(fact.collect())


def test_refresh_labels_only_new_and_changed_texts(spark, data_dir, scratch_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/order_reviews.parquet")

    def labeled(work) -> int:
        calls = spark.sparkContext.accumulator(0)
        work(calls)
        return calls.value

    whole = review_sentiment_fact(raw).count()
    assert labeled(lambda calls: refresh_sentiment_fact(spark, raw, scratch_dir, calls=calls)) == whole
    assert labeled(lambda calls: refresh_sentiment_fact(spark, raw, scratch_dir, calls=calls)) == 0
    # Two made-up changes: one review gets another text, and all scores change.
    one = review_sentiment_fact(raw).agg(F.min("review_id")).first()[0]
    changed = raw.withColumn("review_score", F.lit("1")).withColumn(
        "review_comment_message", F.when(F.col("review_id") == one, "péssimo, não recomendo").otherwise(F.col("review_comment_message")))
    expected = sorted(rows_of(review_sentiment_fact(changed)), key=repr)
    found = []
    assert labeled(lambda calls: found.extend(rows_of(current_sentiment_fact(spark, changed, scratch_dir, calls=calls)))) == sum(
        row[0] == one for row in expected)
    assert sorted(found, key=repr) == expected


def test_refresh_labels_once_and_keeps_versions(spark, data_dir, scratch_dir):
    m = load_marketplace(spark, f"{data_dir}/sf0.001")
    calls = spark.sparkContext.accumulator(0)
    first = refresh_dashboard(spark, m, scratch_dir, calls=calls)
    assert calls.value == review_sentiment_fact(m.raw_reviews).count()
    version = latest_version(spark, f"{scratch_dir}/kpis")
    second = refresh_dashboard(spark, m, scratch_dir)
    assert latest_version(spark, f"{scratch_dir}/kpis") > version
    assert sorted(rows_of(first), key=repr) == sorted(rows_of(second), key=repr)
