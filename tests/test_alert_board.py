"""The alert board against sums over single orders."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from marketpulse.plans.alert_board import risk_alert_board
from marketpulse.plans.fact import order_fact
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import load_marketplace


def mean(top, bottom):
    return Fraction(top) / bottom if bottom else None


def plain_board(orders: list, sellers: dict, tail_days=20, tail_pct=15, drop=Fraction(3, 10)) -> dict:
    slices = defaultdict(list)
    for o in orders:
        for key in [("state", o.uf), ("carrier", o.carrier), *(("seller", x) for x in sellers.get(o.order_id, ()))]:
            slices[key].append(o)
    out, parts = {}, {}
    for key, own in slices.items():
        months = defaultdict(list)
        for o in own:
            months[o.purchase_ts.year, o.purchase_ts.month].append(o)
        for (year, month), rows in months.items():
            done = [o for o in rows if o.order_status == "delivered"]
            days = [o.delay_days for o in done if o.delay_days is not None]
            tail = mean(100 * sum(d >= tail_days for d in days), len(days))
            start = dt.datetime(year, month, 1)
            base = [o for o in own if start - dt.timedelta(days=30) <= o.purchase_ts < start]
            score, before = (mean(sum(o.score_sum or 0 for o in x), sum(o.score_count for o in x)) for x in (rows, base))
            price = mean(sum(Fraction(o.price_sum or 0) for o in done), sum(o.price_count or 0 for o in done))
            negative = mean(100 * sum(o.negative_count for o in done),
                            sum(o.negative_count + o.neutral_count + o.positive_count for o in done))
            parts[key, year * 12 + month] = price, negative
            out[*key, dt.date(year, month, calendar.monthrange(year, month)[1])] = [
                tail, tail is not None and tail > tail_pct, score, before,
                None not in (score, before) and before - score >= drop, price, negative, (key, year * 12 + month)]
    for row in out.values():
        key, month = row.pop()
        now, last = parts[key, month], parts.get((key, month - 1), (None, None))
        row.append(None not in now + last and now[0] > last[0] and now[1] > last[1])
    return out


@pytest.mark.parametrize("folder, options", [
    ("sf0.001", {}), ("odd", {}), ("odd", {"tail_days": 10, "tail_pct": 30, "drop": 0.5})])
def test_board_equals_sums_over_orders(spark, data_dir, folder, options):
    root = f"{data_dir}/{folder}"
    m, links = load_marketplace(spark, root), t.read_table(spark, root, t.SELLERS)
    fact = order_fact(m, review_sentiment_fact(m.raw_reviews))
    known, sellers = {(x.order_id, x.order_item_id): x.seller_id for x in links.collect()}, defaultdict(set)
    for item in m.items.collect():
        sellers[item.order_id].add(known.get((item.order_id, item.order_item_id)))
    expected = plain_board(fact.collect(), sellers, **{**options, **({"drop": Fraction(1, 2)} if "drop" in options else {})})
    found = {tuple(row)[:3]: tuple(row)[3:] for row in risk_alert_board(m, fact, links, **options).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert [x if x is None or isinstance(x, bool) else pytest.approx(float(x)) for x in values] == list(found[key]), key


def test_slices_can_be_chosen(spark, data_dir):
    m = load_marketplace(spark, f"{data_dir}/sf0.001")
    fact = order_fact(m, review_sentiment_fact(m.raw_reviews))
    found = risk_alert_board(m, fact, None, dimensions=["carrier"]).select("dimension").distinct().collect()
    assert [row.dimension for row in found] == ["carrier"]
