"""A fact that grows export by export against one built at once."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketpulse.plans.fact import order_fact
from marketpulse.plans.fact_refresh import SCHEMAS, read_order_fact, refresh_order_fact
from marketpulse.plans.sentiment import review_sentiment_fact
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import Marketplace, load_marketplace
from tests.helpers import rows_of


def whole(m: Marketplace) -> list:
    return sorted(rows_of(order_fact(m, review_sentiment_fact(m.raw_reviews))), key=repr)


def part(m: Marketplace, orders, reviews) -> Marketplace:
    raw = {name: m.raw[name] for name in t.RAW_TABLES}
    return Marketplace({**raw, t.ORDERS: raw[t.ORDERS].filter(orders), t.REVIEWS: raw[t.REVIEWS].filter(reviews)})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_fact_equals_one_built_at_once(spark, data_dir, scratch_dir, folder):
    m = load_marketplace(spark, f"{data_dir}/{folder}")
    # Half of all reviews come later, wherever their orders are, and some come before their order.
    early = F.crc32(F.col("review_id").cast("binary")) % 2 == 0
    bought = F.col("purchase_ts") < F.lit("2018-03-10").cast("timestamp_ntz")
    first = part(m, bought, early)
    first.raw[t.ORDERS] = first.raw[t.ORDERS].withColumn("carrier", F.when(F.col("order_id") > "8", F.col("carrier")))
    calls = spark.sparkContext.accumulator(0)
    refresh_order_fact(spark, first, scratch_dir, calls=calls)
    old = {row[0]: row for row in rows_of(read_order_fact(spark, scratch_dir))}
    assert sorted(old.values(), key=repr) == whole(first)

    newer = part(m, ~bought | (F.col("order_id") <= "8"), ~early)
    report = refresh_order_fact(spark, newer, scratch_dir, calls=calls)
    fact = read_order_fact(spark, scratch_dir)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fact.schema).replace("bigint", "long") == SCHEMAS["orders"]
    found = rows_of(fact)
    assert sorted(found, key=repr) == whole(m)
    assert calls.value == review_sentiment_fact(m.raw_reviews).count()

    expected = {}
    for row in found:
        kind = "inserted" if row[0] not in old else "unchanged" if old[row[0]] == row else "updated"
        expected.setdefault(f"{row[5]:%Y-%m}", Counter())[kind] += 1
    rows = report.collect()
    assert {f"{r.month_end:%Y-%m}": {k: r[k] for k in ("inserted", "updated", "unchanged") if r[k]} for r in rows} == expected
    assert all(r.orders == r.inserted + r.updated + r.unchanged for r in rows)

    files = sorted(Path(scratch_dir).rglob("*.parquet"))
    again = refresh_order_fact(spark, newer, scratch_dir, calls=calls).collect()
    assert sum(r.inserted + r.updated for r in again) == 0 and sum(r.orders for r in again) == len(found)
    assert sorted(Path(scratch_dir).rglob("*.parquet")) == files


def test_untouched_months_are_neither_read_nor_written(spark, data_dir, scratch_dir):
    m = load_marketplace(spark, f"{data_dir}/sf0.001")
    refresh_order_fact(spark, m, scratch_dir)
    before = {x: x.stat().st_mtime_ns for x in Path(scratch_dir).rglob("*.parquet")}
    month = F.date_format("purchase_ts", "yyyy-MM") == "2018-02"
    changed = part(m, month, F.lit(False))
    changed.raw[t.ORDERS] = changed.raw[t.ORDERS].withColumn("carrier", F.lit("another"))
    report = refresh_order_fact(spark, changed, scratch_dir).filter("updated > 0").collect()
    assert [(str(r.month_end), r.updated) for r in report] == [("2018-02-28", m.orders(month).count())]
    new = [x for x in Path(scratch_dir).rglob("*.parquet") if x not in before]
    assert {x.parent.name for x in new if "purchase_month" in x.parent.name} <= {"purchase_month=2018-02", "purchase_month=none"}
    assert all(x.stat().st_mtime_ns == time for x, time in before.items())
