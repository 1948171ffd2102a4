"""Repeat customers against SQL, and category scores against a count in pandas."""

from __future__ import annotations

import math

import pytest

from marketpulse import entrypoints as jobs
from marketpulse.plans.customers import REPEAT_CUSTOMER_RATE_SQL
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources.ingest import load_marketplace
from tests.helpers import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeat_customer_rate_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    con.execute(f"CREATE VIEW customer_persons AS SELECT * FROM read_parquet('{root}/customer_persons.parquet')")
    assert rows_of(jobs.repeat_customer_rate(spark, root)) == sql_rows(con, REPEAT_CUSTOMER_RATE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_review_score_matches_a_recount(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    m = load_marketplace(spark, root)
    delivered = {r.order_id for r in m.delivered().collect()}
    category = {r.product_id: r.product_category_name for r in m.products.collect()}
    orders: dict = {}
    for item in m.items.collect():
        if item.order_id in delivered and item.product_id in category:
            orders.setdefault(category[item.product_id], set()).add(item.order_id)
    scores, labels = {}, {}
    for row in m.review_scores.collect():
        scores.setdefault(row.order_id, []).append(row.score)
    for row in review_sentiment_fact(m.raw_reviews).collect():
        labels.setdefault(row.order_id, []).append(row.sentiment_label)
    rows = {r.product_category_name: r for r in jobs.category_review_score(spark, root).collect()}
    assert rows.keys() == orders.keys()
    for name, own in orders.items():
        all_scores = [s for o in own for s in scores.get(o, [])]
        valid = [s for s in all_scores if s is not None]
        found = [x for o in own for x in labels.get(o, [])]
        row = rows[name]
        assert (row.orders, row.reviews, row.labeled_reviews) == (len(own), len(all_scores), len(found))
        for value, parts in ((row.avg_score, valid), (row.pct_negative, [100 * (x == "negative") for x in found])):
            assert value is None if not parts else math.isclose(value, sum(parts) / len(parts))
