"""Hand-checked results on an eight-order marketplace.

The rows are made up for the test. They cover both edges of the reporting
window, calendar-day delay counting, delivery on the estimated day, the
19/20-day edge, a delivered order without a delivery date, a canceled order,
an order without items or payments, a NULL category and a tie in the top
categories, split and tied payments, two reviews on one order, and dirty
review fields.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketpulse.plans import baskets, geo, kpis, payments, reviews
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources.ingest import marketplace_from
from marketpulse.sources.tables import RAW_SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


ORDERS = [
    ("o1", "c1", "delivered", "2016-09-30 23:59:59", "2016-10-05 00:00:01", "2016-10-10 00:00:00", "k1"),
    ("o2", "c1", "delivered", "2016-10-01 00:00:00", "2016-10-05 23:00:00", "2016-10-05 00:00:00", "k1"),
    ("o3", "c2", "delivered", "2017-03-31 12:00:00", "2017-04-20 09:00:00", "2017-04-15 00:00:00", "k2"),
    ("o4", "c3", "delivered", "2017-04-01 08:00:00", "2017-04-20 10:00:00", "2017-04-25 00:00:00", "k2"),
    ("o5", "c3", "delivered", "2018-08-31 23:59:59", None, "2018-09-15 00:00:00", "k1"),
    ("o6", "c4", "delivered", "2018-09-01 00:00:00", "2018-09-11 12:00:00", "2018-09-20 00:00:00", "k1"),
    ("o7", "c2", "canceled", "2017-04-15 10:00:00", None, "2017-05-01 00:00:00", None),
    ("o8", "c4", "delivered", "2018-01-10 10:00:00", "2018-02-09 10:00:00", "2018-01-30 00:00:00", "k2"),
]
ITEMS = [
    ("o1", "p1", "10.00", "1.00"), ("o2", "p1", "100.00", "4.00"), ("o3", "p2", "200.00", "20.00"),
    ("o3", "p3", "50.00", "5.00"), ("o4", "p4", "300.00", "0.00"), ("o4", "p1", "50.00", "5.00"),
    ("o5", "p2", "400.00", "16.00"), ("o6", "p3", "70.00", "8.00"), ("o7", "p1", "999.00", "1.00"),
]
PAYMENTS = [
    ("o1", 1, "boleto", 1, "11.00"), ("o2", 1, "credit_card", 3, "104.00"), ("o3", 1, "voucher", 1, "75.00"),
    ("o3", 2, "credit_card", 6, "200.00"), ("o4", 1, "credit_card", 1, "355.00"),
    ("o5", 1, "debit_card", 1, "208.00"), ("o5", 2, "voucher", 1, "208.00"),
    ("o6", 1, "credit_card", 0, "78.00"), ("o7", 1, "boleto", 1, "1000.00"),
]
PRODUCTS = [("p1", "beauty", None), ("p2", "furniture", None), ("p3", "toys", None), ("p4", None, None)]
CUSTOMERS = [("c1", "SP", "campinas", "13000"), ("c2", "RJ", "niteroi", "24000"),
             ("c3", "MG", "uberaba", "38000"), ("c4", "BA", "salvador", "40000")]
REVIEWS = [
    ("r1", "o1", "5", None, "  ótimo produto ", "2016-10-06", "2016-10-07 10:00:00"),
    ("r2", "o2", "4", None, None, "2016-10-06", "2016-10-07 11:00:00"),
    ("r3", "o3", "1", None, "péssimo, atrasou", "2017-04-21", "2017-04-22 09:00:00"),
    ("r4", "o3", "2", None, "   ", "2017-04-23", "2017-04-24 09:00:00"),
    ("r5", "o4", "5", None, "chegou", "2017-04-21", "2017-04-22 12:00:00"),
    ("r6", "o7", "2", None, "ruim", "2017-05-02", "2017-05-03 08:00:00"),
    ("r7", "o5", "x", None, "NA", "2018-09-16", "2018-09-17 08:00:00"),
    ("r8", "o6", "4", None, "bom", "2018-09-12", "2018-09-13 08:00:00"),
    ("r9", "o8", "2", None, 'não recebi\n"ainda"', "2018-02-01", "2018-02-02 08:00:00"),
]


@pytest.fixture(scope="module")
def m(spark):
    orders = [(a, b, c, ts(d), ts(e), ts(f), g) for a, b, c, d, e, f, g in ORDERS]
    items = [(o, i + 1, p, D(pr), D(fr), None) for i, (o, p, pr, fr) in enumerate(ITEMS)]
    pays = [(o, s, t, n, D(v)) for o, s, t, n, v in PAYMENTS]
    frames = {
        "shop_orders": spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]),
        "order_items": spark.createDataFrame(items, RAW_SCHEMAS["order_items"]),
        "order_payments": spark.createDataFrame(pays, RAW_SCHEMAS["order_payments"]),
        "shop_products": spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["shop_products"]),
        "shop_customers": spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["shop_customers"]),
        "order_reviews": spark.createDataFrame(REVIEWS, RAW_SCHEMAS["order_reviews"]),
    }
    return marketplace_from(frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payment_order_share(m):
    assert rows(payments.payment_order_share(m)) == [
        ("credit_card", 4, D("66.67")), ("boleto", 1, D("16.67")), ("debit_card", 1, D("16.67")),
    ]


def test_payment_revenue_share(m):
    assert rows(payments.payment_revenue_share(m)) == [
        ("credit_card", D("812.00"), D("65.54")), ("debit_card", D("416.00"), D("33.58")),
        ("boleto", D("11.00"), D("0.89")),
    ]


def test_single_installment_share(m):
    assert rows(payments.single_installment_share(m)) == [(D("50.00"),)]


def test_top_states(m):
    assert rows(geo.top_states(m)) == [
        ("Minas Gerais (MG)", D("771.00"), D("62.23")), ("Rio de Janeiro (RJ)", D("275.00"), D("22.20")),
        ("São Paulo (SP)", D("115.00"), D("9.28")), ("BA", D("78.00"), D("6.30")),
    ]


def test_single_item_orders(m):
    assert rows(baskets.single_item_orders(m)) == [(5, 7, D("71.43"))]


def test_single_item_customers(m):
    assert rows(baskets.single_item_customers(m)) == [(2, 4, D("50.00"))]


def test_worst_review_month(m):
    assert rows(reviews.worst_review_month(m)) == [(dt.date(2018, 8, 31), None)]


def test_monthly_review_score(m):
    assert rows(reviews.monthly_review_score(m)) == [
        (dt.date(2016, 9, 30), D("5.00")), (dt.date(2016, 10, 31), D("4.00")),
        (dt.date(2017, 3, 31), D("1.00")), (dt.date(2017, 4, 30), D("3.00")),
        (dt.date(2018, 1, 31), D("2.00")), (dt.date(2018, 8, 31), None),
        (dt.date(2018, 9, 30), D("4.00")),
    ]


def test_monthly_review_score_true_mean(m):
    got = dict(rows(reviews.monthly_review_score(m, integer_avg=False)))
    assert got[dt.date(2017, 3, 31)] == D("1.50")
    assert got[dt.date(2017, 4, 30)] == D("3.50")


def test_score_by_delay_bin(m):
    assert rows(reviews.score_by_delay_bin(m)) == [
        ("0-4", D("4.00"), 1), ("5-9", D("5.00"), 1), ("10-14", D("4.00"), 1),
        ("15-19", D("5.00"), 1), ("20+", D("1.00"), 3),
    ]
    assert rows(reviews.score_by_delay_bin(m, integer_avg=False))[-1] == ("20+", D("1.67"), 3)


def test_delay_score_correlation(m):
    (n, mean_delay, mean_score, r), = rows(reviews.delay_score_correlation(m))
    assert n == 7
    assert round(mean_delay, 6) == 15.428571
    assert round(mean_score, 6) == 3.285714
    assert round(r, 6) == -0.647396


def test_on_time_rate(m):
    got = rows(kpis.on_time_rate(m))
    assert sum(r[1] for r in got) == 6 and sum(r[2] for r in got) == 4


def test_avg_delay_days(m):
    assert sorted(rows(kpis.avg_delay_days(m))) == [
        ("BA", 2, D("20.00")), ("MG", 1, D("19.00")), ("RJ", 1, D("20.00")), ("SP", 2, D("4.50")),
    ]


def test_avg_review_score(m):
    got = {r[0]: (r[1], r[2]) for r in rows(reviews.avg_review_score(m))}
    assert got[dt.date(2017, 4, 30)] == (2, D("3.50"))
    assert got[dt.date(2018, 8, 31)] == (0, None)
    assert sum(v[0] for v in got.values()) == 8


def test_average_order_value(m):
    got = {r[0]: (r[1], r[2]) for r in rows(kpis.average_order_value(m))}
    assert got[dt.date(2018, 1, 31)] == (0, None)
    assert sum(v[0] for v in got.values()) == 6
    assert got[dt.date(2018, 8, 31)] == (1, D("416.00"))
