"""Runnable jobs: each function takes a session and the folder that holds the
raw tables (`<root>/<table>.parquet`) and returns the job's result.

Jobs that store tables write them under a fresh run folder inside the
cluster's shared checkpoint folder (`spark.checkpoint.dir`) and return the
stored table read back. Sentiment-dependent jobs label reviews with the
built-in lexicon model; pass another model factory to the plan functions to
use a real classifier.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators.integrity import integrity_report
from marketpulse.operators.views import order_revenue as _order_revenue
from marketpulse.operators.views import payment_summary
from marketpulse.plans import (
    alert_board, alerts, analyses, approximate, baskets, categories, complaints, customers, dashboard, geo, kpis, landing,
    late_risk, payments, reviews, routes, sales, score_drivers as drivers, sellers, slices,
    trained_sentiment,
)
from marketpulse.plans import sentiment as sent
from marketpulse.plans.bundle import run_report_bundle
from marketpulse.plans.fact import FACT_COLUMNS, order_fact as _order_fact, publish_order_fact
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import (
    ORDER_COLUMNS,
    load_marketplace,
    typed_customers,
    typed_items,
    typed_orders,
    typed_payments,
    typed_products,
    typed_reviews,
)
from marketpulse.sources.store import latest_version, new_run_dir, publish_and_read, read_latest, shared_dir
from marketpulse.streaming import jobs as streams

#: Calls to hosted text models that the translated labeling makes in a second, over all tasks.
REQUESTS_PER_SECOND = 2000.0


def _m(spark: SparkSession, root: str):
    return load_marketplace(spark, root)


def _facts_dir(spark: SparkSession, root: str) -> str:
    """Where the stored facts of the tables in `root` lie."""
    return f"{shared_dir(spark)}/marketpulse/facts/{sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment fact. The first report stores it; later ones label only reviews that changed since."""
    raw, base = t.read_table(spark, root, t.REVIEWS), f"{_facts_dir(spark, root)}/sentiment"
    if latest_version(spark, base) is None:
        dashboard.refresh_sentiment_fact(spark, raw, base)
    return dashboard.current_sentiment_fact(spark, raw, base)


def _fact(spark: SparkSession, root: str, geography: bool = True) -> DataFrame:
    return _order_fact(_m(spark, root), _labels(spark, root), geography)


# Ingest: typed tables, written under the run folder.

def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders with normalized status, one row per order, written once."""
    df = typed_orders(t.read_table(spark, root, t.ORDERS))
    return publish_and_read(spark, df, f"{new_run_dir(spark, 'ingest_orders')}/orders")


def ingest_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed item rows, every row kept, written once."""
    df = typed_items(t.read_table(spark, root, t.ITEMS))
    return publish_and_read(spark, df, f"{new_run_dir(spark, 'ingest_order_items')}/order_items")


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments, one row per (order_id, payment_sequential), written once."""
    df = typed_payments(t.read_table(spark, root, t.PAYMENTS))
    return publish_and_read(spark, df, f"{new_run_dir(spark, 'ingest_payments')}/payments")


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension, written once."""
    df = typed_products(t.read_table(spark, root, t.PRODUCTS))
    return publish_and_read(spark, df, f"{new_run_dir(spark, 'ingest_products')}/products")


def ingest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with normalized state and city, written once."""
    df = typed_customers(t.read_table(spark, root, t.CUSTOMERS))
    return publish_and_read(spark, df, f"{new_run_dir(spark, 'ingest_customers')}/customers")


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed reviews, one row per (review_id, order_id), written once."""
    df = typed_reviews(t.read_table(spark, root, t.REVIEWS))
    return publish_and_read(spark, df, f"{new_run_dir(spark, 'ingest_reviews')}/reviews")


# Order-grain views and data checks.

def order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order over all item rows."""
    return _order_revenue(t.read_table(spark, root, t.ITEMS))


def order_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Primary payment type and deepest installment plan per paid order."""
    return payment_summary(typed_payments(t.read_table(spark, root, t.PAYMENTS)))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and keys per child-to-parent relationship, with quarantine tables."""
    run = new_run_dir(spark, "referential_integrity")
    report = integrity_report(spark, _m(spark, root), f"{run}/quarantine")
    return publish_and_read(spark, report, f"{run}/report")


# Sales, payment, basket and review reports.

def delivered_coverage(spark, root):
    """Coverage of the reporting window."""
    return sales.delivered_coverage(_m(spark, root))


def total_sales(spark, root):
    """Delivered revenue in the reporting window, BRL and USD."""
    return sales.total_sales(_m(spark, root))


def yearly_snapshot(spark, root):
    """Per-year sales, customers, orders and top categories."""
    return sales.yearly_snapshot(_m(spark, root))


def quarterly_revenue(spark, root):
    """Delivered revenue and orders per calendar quarter."""
    return sales.quarterly_revenue(_m(spark, root))


def period_growth(spark, root):
    """2017 against January-August 2018 revenue."""
    return sales.period_growth(_m(spark, root))


def categories_above_average(spark, root):
    """Top categories above the mean category revenue."""
    return sales.categories_above_average(_m(spark, root))


def top_products_by_revenue(spark, root):
    """Twenty products with the highest delivered revenue."""
    return sales.top_products_by_revenue(_m(spark, root))


def payment_order_share(spark, root):
    """Orders per primary payment type."""
    return payments.payment_order_share(_m(spark, root))


def payment_revenue_share(spark, root):
    """Revenue credited to each primary payment type."""
    return payments.payment_revenue_share(_m(spark, root))


def single_installment_share(spark, root):
    """Share of paid delivered orders in one installment."""
    return payments.single_installment_share(_m(spark, root))


def installment_mix(spark, root):
    """Orders by deepest installment count."""
    return payments.installment_mix(_m(spark, root))


def payment_share_by_state(spark, root):
    """Payment-type share within each state."""
    return payments.payment_share_by_state(_m(spark, root))


def single_item_orders(spark, root):
    """Orders with exactly one item row."""
    return baskets.single_item_orders(_m(spark, root))


def single_item_customers(spark, root):
    """Customers whose every delivered order has one item."""
    return baskets.single_item_customers(_m(spark, root))


def top_states(spark, root):
    """Top ten states by delivered revenue."""
    return geo.top_states(_m(spark, root))


def geo_breakdown_category_state(spark, root):
    """Revenue per category and state."""
    return geo.geo_breakdown_category_state(_m(spark, root))


def geo_breakdown_payment_city(spark, root):
    """Revenue per payment type and city."""
    return geo.geo_breakdown_payment_city(_m(spark, root))


def freight_share_by_state(spark, root):
    """Freight share of delivered revenue per state."""
    return geo.freight_share_by_state(_m(spark, root))


def monthly_review_score(spark, root):
    """Truncated integer mean score per purchase month."""
    return reviews.monthly_review_score(_m(spark, root))


def worst_review_month(spark, root):
    """Month with the lowest mean score."""
    return reviews.worst_review_month(_m(spark, root))


def avg_review_score(spark, root):
    """True mean score per purchase month."""
    return reviews.avg_review_score(_m(spark, root))


def score_by_delay_bin(spark, root):
    """Mean score per delivery-delay bin."""
    return reviews.score_by_delay_bin(_m(spark, root))


def review_response_time(spark, root):
    """Hours from review creation to the shop's answer, per month."""
    return reviews.review_response_time(_m(spark, root))


def delay_score_correlation(spark, root):
    """Pearson correlation of delay and score."""
    return reviews.delay_score_correlation(_m(spark, root))


# KPIs.

def on_time_rate(spark, root):
    """On-time delivery share per purchase month."""
    return kpis.on_time_rate(_m(spark, root))


def avg_delay_days(spark, root):
    """Mean delivery delay per state."""
    return kpis.avg_delay_days(_m(spark, root))


def average_order_value(spark, root):
    """Average order value per purchase month."""
    return kpis.average_order_value(_m(spark, root))


def sentiment_mix(spark, root):
    """Label shares per state."""
    m = _m(spark, root)
    return kpis.sentiment_mix(m, _labels(spark, root))


def category_review_score(spark, root):
    """Review score and negative share per product category."""
    m = _m(spark, root)
    return categories.category_review_score(m, _fact(spark, root, geography=False))


def repeat_customer_rate(spark, root):
    """Share of persons who buy again, per month of first purchase."""
    return customers.repeat_customer_rate(_m(spark, root), t.read_table(spark, root, t.PERSONS))


# Sentiment.

def review_sentiment_fact(spark, root, out=None):
    """Label commented reviews, store the fact, its CSV export and label counts.

    With the same folder `out` as a run that was stopped, it goes on from there.
    """
    out = out or new_run_dir(spark, "review_sentiment")
    paths = sent.publish_review_sentiment(spark, t.read_table(spark, root, t.REVIEWS), out)
    return spark.read.parquet(paths["fact"]).select(*sent.FACT_COLUMNS)


def translated_review_sentiment(spark, root, requests_per_second=REQUESTS_PER_SECOND):
    """Translate, then label by prompt; store the labels, CSV, counts and fallbacks.

    All tasks together make at most `requests_per_second` calls.
    """
    out = new_run_dir(spark, "translated_sentiment")
    paths = sent.publish_translated_sentiment(
        spark, t.read_table(spark, root, t.REVIEWS), out, requests_per_second=requests_per_second)
    return spark.read.parquet(paths["labels"]).select(*sent.TRANSLATED_COLUMNS)


def sentiment_label_counts(spark, root):
    """Reviews per sentiment label with the total."""
    return sent.sentiment_label_counts(_labels(spark, root))


# Star schema and analyses.

def order_fact(spark, root):
    """Build the order fact and store it partitioned by purchase month."""
    path = f"{new_run_dir(spark, 'order_fact')}/order_fact"
    return publish_order_fact(spark, _fact(spark, root), path).select(*FACT_COLUMNS)


def sentiment_by_delivery(spark, root):
    """Delivery and sentiment by state, carrier and month."""
    return analyses.sentiment_by_delivery(_fact(spark, root))


def sentiment_by_payment_type(spark, root):
    """Review measures per payment type."""
    return analyses.sentiment_by_payment_type(_fact(spark, root, geography=False))


def sentiment_by_installments(spark, root):
    """Review measures per installment band."""
    return analyses.sentiment_by_installments(_fact(spark, root, geography=False))


def delay_rating_impact(spark, root):
    """Score below and above 20 days of delay."""
    return analyses.delay_rating_impact(_fact(spark, root, geography=False))


def regional_risk_rank_states(spark, root):
    """States ranked by delay and negative share."""
    return analyses.regional_risk_rank(_fact(spark, root), "state")


def regional_risk_rank_cities(spark, root):
    """Cities ranked by delay and negative share."""
    return analyses.regional_risk_rank(_fact(spark, root), "city")


def price_score_trend(spark, root):
    """Mean price beside score and negative share per month."""
    return analyses.price_score_trend(_fact(spark, root, geography=False))


def monthly_kpi_panel(spark, root):
    """Core KPIs per purchase month."""
    return analyses.monthly_kpi_panel(_fact(spark, root, geography=False))


def state_scorecard(spark, root):
    """One row per state with sales, timing and sentiment."""
    return analyses.state_scorecard(_fact(spark, root))


def carrier_scorecard(spark, root):
    """One row per carrier with timing and score."""
    return analyses.carrier_scorecard(_fact(spark, root, geography=False))


def sentiment_by_delay_bin(spark, root):
    """Score and text sentiment per delay bin."""
    return analyses.sentiment_by_delay_bin(_fact(spark, root, geography=False))


# Alerts.

def alert_delay_tail(spark, root):
    """Months with a heavy long-delay tail."""
    return alerts.alert_delay_tail(_m(spark, root))


def alert_score_drop(spark, root):
    """Days whose recent score fell below the baseline."""
    return alerts.alert_score_drop(_m(spark, root))


def alert_price_sentiment(spark, root):
    """Months where price and negative share both rose."""
    return alerts.alert_price_sentiment(_fact(spark, root, geography=False))


def alert_region_hotspot_states(spark, root):
    """States above the overall delay and negative share."""
    return alerts.alert_region_hotspot(_fact(spark, root), "state")


def alert_region_hotspot_cities(spark, root):
    """Cities above the overall delay and negative share."""
    return alerts.alert_region_hotspot(_fact(spark, root), "city")


# Approximate reports.

def approx_distinct_customers_by_month(spark, root):
    """Estimated distinct customers and orders per month."""
    return approximate.approx_distinct_customers_by_month(_m(spark, root))


def delay_percentiles_by_state(spark, root):
    """Approximate delay percentiles per state."""
    return approximate.delay_percentiles_by_state(_m(spark, root))


# Bundle.

def report_bundle(spark, root):
    """Run the sixteen reports in one job, store each, and list what was stored."""
    return run_report_bundle(spark, _m(spark, root), new_run_dir(spark, "report_bundle"))


# Streaming.

def streaming_order_dedup(spark, root):
    """Stream the order export into the typed order table and return it."""
    run = new_run_dir(spark, "streaming_orders")
    streams.stream_orders(spark, t.table_path(root, t.ORDERS), f"{run}/orders", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/orders").select(*ORDER_COLUMNS)


def streaming_review_sentiment(spark, root):
    """Stream reviews through the model into the sentiment fact and return it."""
    run = new_run_dir(spark, "streaming_sentiment")
    streams.stream_review_sentiment(spark, t.table_path(root, t.REVIEWS), f"{run}/fact", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/fact").select(*sent.FACT_COLUMNS)


def streaming_sentiment_counts(spark, root):
    """Stream labeled reviews into running label counts and return them."""
    run = new_run_dir(spark, "streaming_counts")
    streams.stream_review_sentiment(spark, t.table_path(root, t.REVIEWS), f"{run}/fact", f"{run}/ck_fact")
    streams.stream_sentiment_counts(spark, f"{run}/fact", f"{run}/counts", f"{run}/ck_counts")
    return read_latest(spark, f"{run}/counts").select("sentiment_label", "reviews")


def streaming_daily_review_score(spark, root):
    """Stream reviews into the running daily score table and return it."""
    run = new_run_dir(spark, "streaming_daily_score")
    streams.stream_daily_review_score(spark, t.table_path(root, t.REVIEWS), f"{run}/daily", f"{run}/checkpoint")
    return streams.daily_score_table(spark, f"{run}/daily")


def streaming_delay_tail_alert(spark, root):
    """Stream orders into the running delay-tail alert and return it."""
    run = new_run_dir(spark, "streaming_delay_tail")
    streams.stream_delay_tail_alert(spark, t.table_path(root, t.ORDERS), f"{run}/alert", f"{run}/checkpoint")
    return streams.delay_tail_table(spark, f"{run}/alert")


# Dashboard, landing and customer insight.

def dashboard_refresh(spark, root):
    """The core KPIs by place and slice, from facts that are stored anew."""
    return dashboard.refresh_dashboard(spark, _m(spark, root), _facts_dir(spark, root))


def load_csv_exports(spark, root):
    """The profile of the SQL views over the tables' CSV exports, which are written first."""
    run = new_run_dir(spark, "csv_exports")
    landing.export_tables(spark, root, run)
    return landing.profile(landing.publish_views(spark, run))


def risk_alert_board(spark, root):
    """The monthly alerts of every customer state, carrier and seller."""
    return alert_board.risk_alert_board(_m(spark, root), _fact(spark, root), t.read_table(spark, root, t.SELLERS))


def late_delivery_risk(spark, root):
    """How likely each order since June 2018 is late, learned from those before."""
    return late_risk.late_delivery_risk(spark, _m(spark, root), new_run_dir(spark, "late_delivery_risk"))


def products_bought_together(spark, root):
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(t.read_table(spark, root, t.ITEMS))


def cohort_retention(spark, root):
    """What each month's new customers buy in every later month."""
    return customers.cohort_retention(_m(spark, root), t.read_table(spark, root, t.PERSONS))


def complaint_terms(spark, root):
    """How much more often each word is in low-scored reviews than in high-scored ones."""
    return complaints.complaint_terms(typed_reviews(t.read_table(spark, root, t.REVIEWS)))


def seller_scorecard(spark, root):
    """Sales, delivery timing and reviews per seller."""
    return sellers.seller_scorecard(
        t.read_table(spark, root, t.ITEMS), t.read_table(spark, root, t.SELLERS), _fact(spark, root, geography=False))


def payment_reconciliation(spark, root):
    """Orders whose payments don't match the price of their items."""
    return payments.payment_reconciliation(_m(spark, root))


def train_sentiment_model(spark, root):
    """Labels of the reviews since May 2018 from a model of the scored ones before."""
    return trained_sentiment.train_sentiment_model(
        spark, t.read_table(spark, root, t.REVIEWS), new_run_dir(spark, "train_sentiment_model"))


def score_drivers(spark, root):
    """How much each input moves the review score when the others stay equal."""
    return drivers.score_drivers(_m(spark, root))


def sentiment_route_comparison(spark, root, requests_per_second=REQUESTS_PER_SECOND):
    """Labels of the original texts beside those of translations, per star score."""
    return routes.sentiment_route_comparison(
        spark, t.read_table(spark, root, t.REVIEWS), _labels(spark, root), f"{_facts_dir(spark, root)}/routes",
        requests_per_second=requests_per_second)


def streaming_complaint_cases(spark, root):
    """Stream orders and reviews into the table of support cases and return it."""
    run = new_run_dir(spark, "streaming_cases")
    streams.stream_complaint_cases(
        spark, t.table_path(root, t.ORDERS), t.table_path(root, t.REVIEWS), f"{run}/cases", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/cases").select(*streams.CASE_COLUMNS)


def geo_breakdown_installments_state(spark, root):
    """Sales, orders and shares of each state within each installment count."""
    return slices.geo_breakdown(_fact(spark, root), "max_installments")


def geo_breakdown_month_city(spark, root):
    """Sales, orders and shares of each city within each purchase month."""
    return slices.geo_breakdown(_fact(spark, root), "month_end", "city")
