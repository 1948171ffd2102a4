"""KPIs and shares by slice against the reports of single KPIs, and sentiment shares against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from marketpulse.plans import kpis, payments, reviews
from marketpulse.plans.alerts import alert_region_hotspot
from marketpulse.plans.fact import order_fact
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.plans.slices import core_kpis, geo_breakdown, shares, with_periods
from marketpulse.sources.ingest import load_marketplace
from marketpulse.sources.store import publish_and_read


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark, data_dir, tmp_path_factory):
    m = load_marketplace(spark, f"{data_dir}/{request.param}")
    labels = publish_and_read(spark, review_sentiment_fact(m.raw_reviews), str(tmp_path_factory.mktemp("labels")))
    fact = publish_and_read(spark, order_fact(m, labels), str(tmp_path_factory.mktemp("fact")))
    return m, labels, fact


def values(df, *columns: str) -> dict:
    """What `df` has in its last column for each value of the others."""
    return {tuple(row)[:-1]: row[-1] for row in df.select(*columns).collect()}


def test_kpis_equal_the_reports_of_each(shop):
    m, labels, fact = shop
    months = core_kpis(with_periods(fact), ("month_end",)).cache()
    for report, column in ((kpis.on_time_rate(m), "pct_on_time"), (kpis.average_order_value(m), "aov_brl"),
                           (reviews.avg_review_score(m), "avg_review_score")):
        expected = values(report, "month_end", column)
        found = values(months, "month_end", column)
        assert expected and {key: found[key] for key in expected} == expected
        assert all(value is None for key, value in found.items() if key not in expected)
    known = core_kpis(fact.join(m.customers.select("customer_id"), "customer_id", "left_semi"), ("uf",)).cache()
    for report, columns in ((kpis.avg_delay_days(m), ["avg_delay_days"]),
                            (kpis.sentiment_mix(m, labels), ["pct_positive", "pct_neutral", "pct_negative"])):
        for column in columns:
            expected, found = values(report, "uf", column), values(known, "uf", column)
            assert expected and {key: found[key] for key in expected} == expected


def test_sentiment_shares_equal_plain_counts(shop):
    m, labels, fact = shop
    places = {row.order_id: row.uf for row in fact.collect()}
    counts = defaultdict(Counter)
    for row in labels.collect():
        if row.order_id in places:
            counts[places[row.order_id]][row.sentiment_label] += 1
    rows = {row.uf: row for row in core_kpis(fact, ("uf",)).collect()}
    for uf, own in counts.items():
        for label in ("positive", "neutral", "negative"):
            assert float(rows[uf][f"pct_{label}"]) == pytest.approx(100 * own[label] / own.total(), abs=0.00501)
    assert core_kpis(fact).count() == 1


def test_shares_equal_the_reports_of_each(shop):
    m, _, fact = shop
    paid = fact.join(m.payments.select("order_id"), "order_id", "left_semi")
    assert values(shares(paid, ["max_installments"]), "max_installments", "pct_orders") == values(
        payments.installment_mix(m), "max_installments", "pct_orders")
    known = paid.join(m.customers.select("customer_id"), "customer_id", "left_semi")
    columns = ("uf", "primary_payment_type", "pct_orders")
    assert values(shares(known, ["primary_payment_type"], ["uf"]), *columns) == values(payments.payment_share_by_state(m), *columns)


def test_places_within_months_add_up(shop):
    _, _, fact = shop
    rows = geo_breakdown(fact, "month_end", "city").collect()
    assert sum(r.orders for r in rows) == fact.filter("order_status = 'delivered'").count()
    totals = defaultdict(float)
    for row in rows:
        totals[row.month_end] += float(row.pct_orders)
    assert all(abs(total - 100) < 0.01 * len(rows) for total in totals.values())


def test_hotspot_thresholds_can_be_set(shop):
    _, _, fact = shop
    kpi = core_kpis(fact.filter("order_status = 'delivered'"), ("uf", "city"))
    expected = {(r.uf, r.city) for r in kpi.collect()
                if None not in (r.uf, r.city) and r.orders >= 3 and (r.avg_delay_days or 0) > 10.5 and (r.pct_negative or 0) > 20.25}
    found = alert_region_hotspot(fact, "city", min_orders=3, delay=10.5, negative_pct=20.25).filter("flag")
    assert {(r.uf, r.city) for r in found.collect()} == expected and expected
