"""Retention, product pairs, complaint words and late-delivery risk against SQL and plain versions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketpulse import entrypoints as jobs
from marketpulse.plans import baskets
from marketpulse.plans.complaints import complaint_terms
from marketpulse.plans.customers import COHORT_RETENTION_SQL
from marketpulse.plans.late_risk import late_delivery_risk, purchase_features
from marketpulse.sources.ingest import load_marketplace, typed_reviews
from tests.helpers import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_retention_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    con.execute(f"CREATE VIEW customer_persons AS SELECT * FROM read_parquet('{root}/customer_persons.parquet')")
    rows = rows_of(jobs.cohort_retention(spark, root))
    assert rows == sql_rows(con, COHORT_RETENTION_SQL)
    assert sum(row[5] for row in rows) == load_marketplace(spark, root).delivered().count()


@pytest.mark.parametrize("folder, block", [("sf0.01", 200), ("odd", 200), ("odd", 1)])
def test_product_pairs_match_sql(spark, data_dir, monkeypatch, folder, block):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", block)
    root = f"{data_dir}/{folder}"
    found = sorted(rows_of(jobs.products_bought_together(spark, root)))
    assert found == sorted(sql_rows(duck(root), baskets.PRODUCTS_BOUGHT_TOGETHER_SQL))


def test_huge_order_is_paired_in_blocks(spark):
    """One made-up order holds 900 products, and half of all orders the same best-seller."""
    rows = [("huge", f"p{i:04}") for i in range(900)] * 2 + [(f"o{i}", f"p{j:04}") for i in range(3000) for j in {0, i % 2, i % 7}]
    pairs = baskets.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert pairs.count() == 900 * 899 // 2
    best = pairs.filter("product_a = 'p0000' AND product_b = 'p0001'").first()
    together = sum(1 in {0, i % 2, i % 7} for i in range(3000)) + 1
    assert (best.orders_together, best.orders_a, best.orders_b) == (together, 3001, together)
    assert math.isclose(best.lift, together * 3001 / (3001 * together))


def plain_terms(reviews: list) -> dict:
    low, high, sizes = Counter(), Counter(), Counter()
    for row in reviews:
        if row.review_score in (1, 2, 4, 5):
            words = set(regex.findall(r"\p{L}+", (row.review_comment_message or "").lower()))
            (low if row.review_score < 3 else high).update(words)
            sizes[row.review_score < 3] += bool(words)
    return {w: (low[w], high[w], (low[w] + .5) / (sizes[True] - low[w] + .5) / ((high[w] + .5) / (sizes[False] - high[w] + .5)))
            for w in low | high}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complaint_terms_equal_a_plain_count(spark, data_dir, folder):
    reviews = typed_reviews(spark.read.parquet(f"{data_dir}/{folder}/order_reviews.parquet"))
    expected = plain_terms(reviews.collect())
    found = {row.word: tuple(row)[1:] for row in complaint_terms(reviews).collect()}
    assert found.keys() == expected.keys()
    for word, (low, high, odds) in expected.items():
        assert found[word][:2] == (low, high) and math.isclose(found[word][2], odds)


def test_repeated_words_and_case_change_nothing(spark):
    """Reviews made up for the test."""
    rows = [(1, "Ruim, RUIM ruim!"), (5, "Não é ruim; ótimo2ótimo"), (4, None), (3, "nada"), (2, "123 ...")]
    found = complaint_terms(spark.createDataFrame(rows, "review_score int, review_comment_message string")).collect()
    assert {row.word: (row.low_reviews, row.high_reviews) for row in found} == {
        "ruim": (1, 1), "não": (0, 1), "é": (0, 1), "ótimo": (0, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_late_risk_beats_the_share_of_late_orders(spark, data_dir, scratch_dir, folder):
    m = load_marketplace(spark, f"{data_dir}/{folder}")
    scores = late_delivery_risk(spark, m, scratch_dir)
    rows = scores.collect()
    assert len(rows) == m.orders().filter("purchase_ts >= '2018-06-01'").count() == len({row.order_id for row in rows})
    assert all(0 <= row.late_probability <= 1 for row in rows)
    report = spark.read.parquet(f"{scratch_dir}/report").first()
    assert report.model_error <= report.yardstick_error + 0.01
    assert report.orders < 1000 or report.model_error <= 0.97 * report.yardstick_error
    again = PipelineModel.load(f"{scratch_dir}/model").transform(purchase_features(m)).select("order_id", "probability")
    known = {row.order_id: row.probability[1] for row in again.collect()}
    assert all(math.isclose(row.late_probability, known[row.order_id]) for row in rows)


def test_late_risk_uses_nothing_that_happens_after_the_purchase(spark, data_dir, scratch_dir):
    m = load_marketplace(spark, f"{data_dir}/sf0.001")
    inputs = [x for x in purchase_features(m).columns if x != "late"]
    before = sorted(rows_of(purchase_features(m).select(*inputs)))
    orders = spark.read.parquet(f"{data_dir}/sf0.001/shop_orders.parquet")
    m.raw["shop_orders"] = orders.withColumns({"order_status": F.lit("shipped"), "delivered_ts": F.lit(None).cast("timestamp_ntz")})
    assert sorted(rows_of(purchase_features(m).select(*inputs))) == before
    assert {row.late_probability for row in late_delivery_risk(spark, m, scratch_dir).collect()} == {0.5}
