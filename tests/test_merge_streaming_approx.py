"""Keyed merges, streaming restarts and approximate statistics."""

from __future__ import annotations

import math
import threading
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F
from marketpulse.plans.alerts import alert_delay_tail
from marketpulse.plans.approximate import approx_distinct_customers_by_month, delay_percentiles_by_state
from marketpulse.sources.ingest import ORDER_COLUMNS, load_marketplace, typed_orders, typed_reviews
from marketpulse.sources.store import publish_version, read_latest
from marketpulse.sources.tables import ORDERS, REVIEWS, read_table
from marketpulse.streaming import jobs as streams


def _split(spark, df, folder, parts):
    """Write a table as `parts` files in its row order, oldest first."""
    pdf = df.toPandas()
    size = math.ceil(len(pdf) / parts)
    for i in range(parts):
        chunk = spark.createDataFrame(pdf.iloc[i * size:(i + 1) * size], df.schema)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")
    return folder


def test_streaming_orders_restart(spark, data_dir, scratch_dir):
    raw = read_table(spark, f"{data_dir}/odd", ORDERS)
    src = f"{scratch_dir}/src"
    pdf = raw.toPandas()
    half = len(pdf) // 2
    spark.createDataFrame(pdf.iloc[:half], raw.schema).coalesce(1).write.parquet(f"{src}/a")
    ck, out = f"{scratch_dir}/ck", f"{scratch_dir}/out"
    glob = f"{src}/*"
    streams.stream_orders(spark, glob, out, ck)
    spark.createDataFrame(pdf.iloc[half:], raw.schema).coalesce(1).write.parquet(f"{src}/b")
    streams.stream_orders(spark, glob, out, ck)
    got = spark.read.parquet(out).select(*ORDER_COLUMNS)
    assert got.count() == got.select("order_id").distinct().count()
    assert sorted(got.collect()) == sorted(typed_orders(raw).collect())


def test_streaming_delay_tail_matches_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, ORDERS)
    src = f"{scratch_dir}/src"
    pdf = raw.toPandas()
    third = len(pdf) // 3
    for i in range(3):
        spark.createDataFrame(pdf.iloc[i * third:(i + 1) * third if i < 2 else None], raw.schema) \
            .coalesce(1).write.parquet(f"{src}/{i}")
        streams.stream_delay_tail_alert(spark, f"{src}/*", f"{scratch_dir}/alert", f"{scratch_dir}/ck")
    got = streams.delay_tail_table(spark, f"{scratch_dir}/alert").collect()
    assert got == alert_delay_tail(load_marketplace(spark, root)).collect()


def test_streaming_daily_score_matches_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, REVIEWS)
    streams.stream_daily_review_score(spark, f"{root}/order_reviews.parquet", f"{scratch_dir}/d", f"{scratch_dir}/ck")
    got = {r.day: (r.reviews, r.scores, r.avg_score) for r in streams.daily_score_table(spark, f"{scratch_dir}/d").collect()}
    pdf = raw.toPandas().drop_duplicates(["review_id", "order_id"])
    pdf["day"] = pd.to_datetime(pdf["review_creation_date"], format="%Y-%m-%d", errors="coerce").dt.date
    pdf = pdf[pdf["day"].notna()]
    s = pdf["review_score"].str.strip()
    pdf["score"] = pd.to_numeric(s.where(s.str.fullmatch(r"[+-]?[0-9]+", na=False)), errors="coerce")
    exp = {d: (len(g), int(g["score"].count()), g["score"].mean() if g["score"].count() else None)
           for d, g in pdf.groupby("day")}
    assert got.keys() == exp.keys()
    for d, (n, k, a) in exp.items():
        assert got[d][:2] == (n, k)
        assert (got[d][2] is None and a is None) or abs(got[d][2] - a) < 1e-9


def test_complaint_cases_open_whichever_side_comes_first(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    orders, reviews = (read_table(spark, root, name).toPandas() for name in (ORDERS, REVIEWS))
    schemas = {name: read_table(spark, root, name).schema for name in (ORDERS, REVIEWS)}

    def cases(steps, name):
        """The final table if the two exports arrive in `steps`; the query stops and restarts after each."""
        base = f"{scratch_dir}/{name}"
        for number, (table, rows) in enumerate(steps):
            for each in (ORDERS, REVIEWS):
                part = rows if each == table else rows.iloc[:0].reindex(columns=schemas[each].names)
                spark.createDataFrame(part, schemas[each]).coalesce(1).write.parquet(f"{base}/{each}/{number}")
            streams.stream_complaint_cases(spark, f"{base}/{ORDERS}/*", f"{base}/{REVIEWS}/*", f"{base}/out", f"{base}/ck")
        return sorted(spark.read.parquet(f"{base}/out").select(*streams.CASE_COLUMNS).collect(), key=repr)

    half, middle = len(orders) // 2, len(reviews) // 2
    one = cases([(ORDERS, orders), (REVIEWS, reviews)], "orders_first")
    # Here every order comes after its reviews or between them, and one part comes twice.
    other = cases([(REVIEWS, reviews.iloc[middle:]), (ORDERS, orders.iloc[half:]), (ORDERS, orders.iloc[:half]),
                   (REVIEWS, reviews)], "mixed")
    kept = typed_reviews(read_table(spark, root, REVIEWS)).filter("review_score IN (1, 2)")
    expected = kept.join(typed_orders(read_table(spark, root, ORDERS)), "order_id").select(*streams.CASE_COLUMNS)
    assert one == other == sorted(expected.collect(), key=repr) and one


def test_approx_distinct_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    m = load_marketplace(spark, root)
    got = {r.month_end: (r.customers_estimate, r.orders_estimate) for r in approx_distinct_customers_by_month(m).collect()}
    o = m.delivered().select(F.last_day(F.to_date("purchase_ts")).alias("m"), "customer_id", "order_id")
    exact = {r.m: (r.c, r.o) for r in o.groupBy("m").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("order_id").alias("o")).collect()}
    assert got.keys() == exact.keys()
    for k, (c, n) in exact.items():
        for est, true in ((got[k][0], c), (got[k][1], n)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.02 * true


def test_percentile_ranks_within_one_percent(spark, data_dir):
    m = load_marketplace(spark, f"{data_dir}/sf0.1")
    got = {r.uf: r for r in delay_percentiles_by_state(m).collect()}
    o = m.delivered(F.col("delay_days").isNotNull()).join(m.customers, "customer_id").select("uf", "delay_days").toPandas()
    for uf, g in o.groupby(o["uf"].fillna("<null>")):
        row = got[None if uf == "<null>" else uf]
        values = sorted(g["delay_days"])
        n = len(values)
        assert row.orders == n
        for q, v in ((0.5, row.p50_delay), (0.9, row.p90_delay), (0.95, row.p95_delay)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_readers_never_miss_a_stored_table(spark, scratch_dir):
    """A reader that opens the newest version between and during writes finds one whole table each time."""
    publish_version(spark, spark.range(100), scratch_dir)
    stop, sizes = threading.Event(), []

    def read():
        while not stop.is_set():
            sizes.append(read_latest(spark, scratch_dir).count())

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(2, 8):
        publish_version(spark, spark.range(100 * n).repartition(5), scratch_dir)
    stop.set()
    reader.join()
    assert sizes == sorted(sizes) and {size % 100 for size in sizes} == {0} and len(set(sizes)) > 1
    # What a stopped writer left behind doesn't count.
    Path(scratch_dir, "version=9").mkdir()
    assert read_latest(spark, scratch_dir).count() == 700
