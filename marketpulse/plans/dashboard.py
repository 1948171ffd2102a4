"""The dashboard's refresh: stored facts, and every core KPI by place and slice.

The sentiment fact is kept in versions. Each label is stored with a digest of the text
that it belongs to, so a review whose text changed is never served from an old
version. A refresh labels only new and changed texts, and reports that read the
stored fact label nothing unless reviews have changed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.numeric import double_ratio, to_money
from marketpulse.plans.fact import FACT_COLUMNS as ORDER_FACT_COLUMNS
from marketpulse.plans.fact import order_fact
from marketpulse.plans.sentiment import DEFAULT_MODEL, FACT_COLUMNS, INPUT_COLUMNS, MODEL_COLUMNS, clean_reviews, label_reviews
from marketpulse.sources.ingest import REVIEW_KEYS, Marketplace
from marketpulse.sources.store import latest_version, publish_version

#: Columns that a place can be cut by, beside its total.
SLICES = ("month", "carrier", "payment_type", "installments")
#: What a place consists of at each level.
PLACES = {"all": (), "state": ("uf",), "city": ("uf", "city")}


def current_sentiment_fact(spark: SparkSession, raw: DataFrame, base: str,
                           model_factory: Callable[[], object] = DEFAULT_MODEL, calls=None) -> DataFrame:
    """The sentiment fact of the reviews in `raw`, with the labels stored under `base` where the text is the same.

    Only reviews without such a label go to the model. `base` may be empty.
    """
    cleaned = clean_reviews(raw)
    path = latest_version(spark, base)
    if path is None:
        return label_reviews(cleaned, model_factory, calls=calls)
    keys = [*REVIEW_KEYS, "text_digest"]
    stored = spark.read.parquet(path).select(*keys, *MODEL_COLUMNS, F.lit(True).alias("_stored"))
    both = cleaned.withColumn("text_digest", _digest()).join(stored, keys, "left")
    fresh = both.filter("_stored IS NULL").select(*INPUT_COLUMNS)
    return both.filter("_stored").select(*FACT_COLUMNS).unionByName(label_reviews(fresh, model_factory, calls=calls))


def refresh_sentiment_fact(spark: SparkSession, raw: DataFrame, base: str,
                           model_factory: Callable[[], object] = DEFAULT_MODEL, calls=None) -> DataFrame:
    """Store a new version of the sentiment fact under `base`, and return it."""
    fact = current_sentiment_fact(spark, raw, base, model_factory, calls)
    return publish_version(spark, fact.withColumn("text_digest", _digest()), base).select(*FACT_COLUMNS)


def refresh_order_fact(spark: SparkSession, m: Marketplace, sentiment_fact: DataFrame, base: str) -> DataFrame:
    """Store a new version of the order fact under `base`, partitioned by month of purchase, and return it."""
    month = F.date_format("purchase_ts", "yyyy-MM")
    # Each month goes to a few tasks, or every task would write a file for every month.
    fact = order_fact(m, sentiment_fact).withColumn("purchase_month", month).hint("rebalance", "purchase_month")
    return publish_version(spark, fact, base, ("purchase_month",)).select(*ORDER_FACT_COLUMNS)


def _digest() -> Column:
    return F.sha2("review_comment_message", 256)


def kpi_cube(fact: DataFrame) -> DataFrame:
    """The core KPIs of delivered orders for all places, as a total and by each slice.

    Orders are summed at the finest grain first, so the grouping sets work on few rows.
    """
    dims = {
        "uf": F.col("uf"), "city": F.col("city"), "month": F.date_format("purchase_ts", "yyyy-MM"), "carrier": F.col("carrier"),
        "payment_type": F.col("primary_payment_type"), "installments": F.col("max_installments").cast("string"),
    }
    measures = {
        "orders": F.count(F.lit(1)), "sales": F.sum("revenue_brl"), "sales_n": F.count("revenue_brl"),
        "delay": F.sum("delay_days"), "delay_n": F.count("delay_days"),
        "on_time": F.count_if("on_time"), "on_time_n": F.count("on_time"),
        "score": F.sum("score_sum"), "score_n": F.sum("score_count"),
        **{name: F.sum(f"{name}_count") for name in ("negative", "neutral", "positive")},
    }
    finest = fact.filter("order_status = 'delivered'").groupBy(*(col.alias(name) for name, col in dims.items())).agg(
        *(value.alias(name) for name, value in measures.items()))
    sets = [[*place, *cut] for place in PLACES.values() for cut in [(), *((name,) for name in SLICES)]]
    cube = finest.groupingSets([[F.col(name) for name in names] for names in sets], *dims).agg(
        *(F.sum(name).alias(name) for name in measures), *(F.grouping(name).alias(f"no_{name}") for name in dims))

    cut, value = F.lit("total"), F.lit(None).cast("string")
    for name in SLICES:
        used = F.col(f"no_{name}") == 0
        cut, value = F.when(used, name).otherwise(cut), F.when(used, F.col(name)).otherwise(value)
    level = F.when(F.col("no_uf") == 1, "all").when(F.col("no_city") == 1, "state").otherwise("city")
    rows = cube.select(level.alias("place_level"), "uf", "city", cut.alias("slice"), value.alias("slice_value"), *measures)
    of_place = F.sum(F.when(F.col("slice") == "total", F.col("orders"))).over(Window.partitionBy("place_level", "uf", "city"))
    labeled = F.col("negative") + F.col("neutral") + F.col("positive")

    def share(part: str, whole: Column) -> Column:
        return double_ratio(F.col(part) * 100, whole)

    return rows.select(
        "place_level", "uf", "city", "slice", "slice_value", "orders", share("orders", of_place).alias("pct_of_orders"),
        to_money(F.col("sales")).alias("sales_brl"), double_ratio(F.col("sales"), F.col("sales_n")).alias("aov_brl"),
        double_ratio(F.col("delay"), F.col("delay_n")).alias("avg_delay_days"), share("on_time", F.col("on_time_n")).alias("pct_on_time"),
        double_ratio(F.col("score"), F.col("score_n")).alias("avg_score"), labeled.alias("labeled_reviews"),
        *(share(name, labeled).alias(f"pct_{name}") for name in ("negative", "neutral", "positive")))


def refresh_dashboard(spark: SparkSession, m: Marketplace, base: str,
                      model_factory: Callable[[], object] = DEFAULT_MODEL, calls=None) -> DataFrame:
    """Refresh `sentiment`, `orders` and `kpis` under `base`, and return the KPIs."""
    labels = refresh_sentiment_fact(spark, m.raw_reviews, f"{base}/sentiment", model_factory, calls)
    fact = refresh_order_fact(spark, m, labels, f"{base}/orders")
    return publish_version(spark, kpi_cube(fact), f"{base}/kpis")
