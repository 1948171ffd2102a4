"""Review response time on a few hand-made review rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketpulse.plans.reviews import review_response_time
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import Marketplace


def reviews(spark, rows):
    full = [(rid, oid, "5", None, None, created, answered) for rid, oid, created, answered in rows]
    return Marketplace({t.REVIEWS: spark.createDataFrame(full, t.RAW_SCHEMAS[t.REVIEWS])})


def test_hand_computed_months(spark):
    m = reviews(spark, [
        ("r1", "o1", "2018-01-10", "2018-01-11 12:00:00"),   # 36 h
        ("r1", "o1", "2018-01-10", "2018-01-11 12:00:00"),   # copy, counts once
        ("r2", "o2", "2018-01-20", "2018-01-23 00:00:00"),   # 72 h
        ("r3", "o3", "2018-01-31", None),                    # unanswered
        ("r4", "o4", "2018-02-01", "2018-02-01 06:30:00"),   # 6.5 h
        ("r5", "o5", "2018-02-03", "not a time"),            # unanswered
        ("r6", "o6", "2018-02-05", "2018-02-04 23:00:00"),   # answered before creation: -1 h
        ("r7", "o7", "2018-13-40", "2018-02-04 23:00:00"),   # no month, left out
        ("r8", "o8", "garbage", None),                       # no month, left out
    ])
    got = [tuple(r) for r in review_response_time(m).collect()]
    assert got == [
        (dt.date(2018, 1, 31), 3, 2, Decimal("54.00"), Decimal("33.33")),
        (dt.date(2018, 2, 28), 3, 2, Decimal("2.75"), Decimal("66.67")),
    ]


def test_hour_limit_is_a_parameter(spark):
    m = reviews(spark, [
        ("r1", "o1", "2018-03-01", "2018-03-02 00:00:00"),   # exactly 24 h
        ("r2", "o2", "2018-03-01", "2018-03-02 00:00:01"),
    ])
    df = review_response_time(m, within_hours=24)
    assert df.columns[-1] == "pct_answered_within_24h"
    assert df.collect()[0][-1] == Decimal("50.00")
