"""Typed tables, order roll-ups, fact reports and the daily score stream return
exactly what their SQL statements return."""

from __future__ import annotations

import pytest

from marketpulse.operators import views
from marketpulse.plans import analyses
from marketpulse.plans.fact import order_fact
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources import ingest
from marketpulse.sources import tables as t
from marketpulse.streaming import jobs as streams
from tests.helpers import duck, rows_of, sql_rows

FOLDERS = ["sf0.01", "odd"]

TYPED = [
    (t.ORDERS, ingest.typed_orders, ingest.TYPED_ORDERS_SQL),
    (t.ITEMS, ingest.typed_items, ingest.TYPED_ITEMS_SQL),
    (t.PAYMENTS, ingest.typed_payments, ingest.TYPED_PAYMENTS_SQL),
    (t.PRODUCTS, ingest.typed_products, ingest.TYPED_PRODUCTS_SQL),
    (t.CUSTOMERS, ingest.typed_customers, ingest.TYPED_CUSTOMERS_SQL),
    (t.REVIEWS, ingest.typed_reviews, ingest.TYPED_REVIEWS_SQL),
    (t.ITEMS, views.order_revenue, views.ORDER_REVENUE_SQL),
    (t.PAYMENTS, lambda raw: views.payment_summary(ingest.typed_payments(raw)), views.PAYMENT_SUMMARY_SQL),
]


def same(got, expected):
    return sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table,build,sql", TYPED, ids=[f"{i}" for i in range(len(TYPED))])
def test_typed_table_matches_sql(spark, data_dir, folder, table, build, sql):
    root = f"{data_dir}/{folder}"
    assert same(rows_of(build(t.read_table(spark, root, table))), sql_rows(duck(root), sql))


FACT_REPORTS = [
    (analyses.monthly_kpi_panel, analyses.MONTHLY_KPI_PANEL_SQL),
    (analyses.carrier_scorecard, analyses.CARRIER_SCORECARD_SQL),
    (analyses.delay_rating_impact, analyses.DELAY_RATING_IMPACT_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report,sql", FACT_REPORTS, ids=[r.__name__ for r, _ in FACT_REPORTS])
def test_fact_report_matches_sql(spark, data_dir, folder, report, sql):
    root = f"{data_dir}/{folder}"
    m = ingest.load_marketplace(spark, root)
    fact = order_fact(m, review_sentiment_fact(m.raw_reviews))
    assert rows_of(report(fact)) == sql_rows(duck(root), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_score_stream_matches_sql(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    streams.stream_daily_review_score(
        spark, t.table_path(root, t.REVIEWS), f"{scratch_dir}/daily", f"{scratch_dir}/checkpoint"
    )
    got = rows_of(streams.daily_score_table(spark, f"{scratch_dir}/daily"))
    assert got == sql_rows(duck(root), streams.DAILY_REVIEW_SCORE_SQL)
