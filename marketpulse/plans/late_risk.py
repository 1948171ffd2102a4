"""How likely an order is to arrive after its promised date, estimated when it is bought.

A logistic regression learns from past orders what is known at purchase: how many days were promised,
the carrier, the customer's state, and the number, price and freight of the items. Nothing
that happens later is an input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.dates import day_count, ts_literal
from marketpulse.sources.ingest import Marketplace
from marketpulse.sources.store import publish_and_read

#: Orders bought before this day are learned from, those since are scored.
SCORED_FROM = "2018-06-01"
#: Slots that values are hashed to. There are some fifty carriers, states and other values.
FEATURES = 1024
#: How many orders the pull towards the same chance for all weighs as much as. It keeps a small table from being
#: learned by heart, and hardly matters in a large one.
PRIOR_ORDERS = 50
TEXTS, NUMBERS = ("carrier", "uf", "promised_weeks"), ("promised_days", "items", "price", "freight")


def purchase_features(m: Marketplace) -> DataFrame:
    """Per order what is known when it is bought, and `late`, 1 or 0, or NULL while nobody can tell.

    A missing number counts as 0 and a missing text as a value of its own.
    """
    items = m.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    promised = day_count(F.col("purchase_ts"), F.col("estimated_ts"))
    rows = m.orders().join(items, "order_id", "left").join(m.customers.select("customer_id", "uf"), "customer_id", "left")
    rows = rows.withColumn("promised_days", promised).withColumn(
        "promised_weeks", F.least(F.floor(F.col("promised_days") / 7), F.lit(12)).cast("string"))
    return rows.select(
        "order_id", "purchase_ts", (~F.col("on_time")).cast("double").alias("late"),
        *(F.coalesce(name, F.lit("missing")).alias(name) for name in TEXTS),
        # Logarithms, so that one huge order doesn't outweigh all others.
        *(F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(name) for name in NUMBERS))


def fit_late_model(features: DataFrame) -> PipelineModel | None:
    """A model of `late`, or None if all known orders were late or all on time, or none is known."""
    known = features.filter("late IS NOT NULL")
    orders, late = known.agg(F.count(F.lit(1)), F.sum("late")).first()
    if not late or late == orders:
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=[*TEXTS, *NUMBERS], outputCol="features", numFeatures=FEATURES),
        LogisticRegression(labelCol="late", regParam=PRIOR_ORDERS / orders),
    ]).fit(known)


def score_orders(model: PipelineModel | None, features: DataFrame, otherwise: float) -> DataFrame:
    """order_id and late_probability of every order; without a model all get `otherwise`."""
    if model is None:
        return features.select("order_id", F.lit(float(otherwise)).alias("late_probability"))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(features).select("order_id", chance.alias("late_probability"))


def late_delivery_risk(spark: SparkSession, m: Marketplace, out_dir: str, scored_from: str = SCORED_FROM) -> DataFrame:
    """Score all orders bought since `scored_from` with a model of those before.

    Stores under `out_dir`: `model`, for later scoring with PipelineModel.load; `scores`; and `report`, the mean squared
    error of the scores beside that of always answering the late share of the past.
    """
    features = publish_and_read(spark, purchase_features(m), f"{out_dir}/features")
    past, recent = (features.filter(x) for x in (
        F.col("purchase_ts") < ts_literal(scored_from), F.col("purchase_ts") >= ts_literal(scored_from)))
    share = past.agg(F.avg("late")).first()[0]
    share = 0.5 if share is None else share
    model = fit_late_model(past)
    if model is not None:
        model.write().save(f"{out_dir}/model")
    scores = publish_and_read(spark, score_orders(model, recent, share), f"{out_dir}/scores")

    def error(answer) -> F.Column:
        return F.avg(F.pow(answer - F.col("late"), 2))

    scores.join(recent.filter("late IS NOT NULL"), "order_id").agg(
        F.count(F.lit(1)).alias("orders"), error(F.col("late_probability")).alias("model_error"),
        error(F.lit(share)).alias("yardstick_error")).write.parquet(f"{out_dir}/report")
    return scores
