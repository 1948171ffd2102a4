"""Freight share per state on a few hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marketpulse.plans.geo import freight_share_by_state
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import Marketplace


def test_hand_computed_states(spark):
    ts = dt.datetime(2018, 3, 1, 10, 0, 0)
    orders = [
        ("o1", "c1", "delivered", ts, ts, ts, "x"),
        ("o1", "c1", "delivered", ts, ts, ts, "x"),      # copy, counts once
        ("o2", "c2", "delivered ", ts, ts, ts, "x"),     # status with a trailing space
        ("o3", "c3", "canceled", ts, None, ts, "x"),     # out of scope
        ("o4", "c4", "delivered", ts, ts, ts, "x"),      # customer unknown
        ("o5", "c1", "delivered", ts, ts, ts, "x"),      # no item rows
    ]
    items = [
        ("o1", 1, "p1", D("80.00"), D("20.00"), ts),
        ("o1", 2, "p2", D("10.00"), None, ts),           # no freight: left out of both sums
        ("o2", 1, "p1", D("45.00"), D("5.00"), ts),
        ("o3", 1, "p1", D("99.00"), D("1.00"), ts),
        ("o4", 1, "p1", D("10.00"), D("10.00"), ts),
    ]
    customers = [("c1", "sp ", "a", "1"), ("c2", "SP", "b", "2"), ("c3", "RJ", "c", "3")]
    spark_df = spark.createDataFrame
    m = Marketplace({
        t.ORDERS: spark_df(orders, t.RAW_SCHEMAS[t.ORDERS]),
        t.ITEMS: spark_df(items, t.RAW_SCHEMAS[t.ITEMS]),
        t.CUSTOMERS: spark_df(customers, t.RAW_SCHEMAS[t.CUSTOMERS]),
    })
    got = [tuple(r) for r in freight_share_by_state(m).collect()]
    # SP: orders o1 and o2; revenue 100 + 50; freight 20 + 5.
    assert got == [("SP", 2, D("150.00"), D("25.00"), D("16.67"), D("12.50"))]
