"""Two routes to a review's sentiment, side by side: its own words, or a translation by a hosted model.

If both give the same labels, the hosted model isn't worth its price. Each distinct message goes to the
hosted models once, however many reviews have it, and finished replies are kept for later runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators.models import GlossaryTranslator, LexiconPromptClassifier
from marketpulse.plans.sentiment import drop_blank_reviews, publish_translated_sentiment
from marketpulse.sources.ingest import REVIEW_KEYS, review_scores

LABELS = ("negative", "neutral", "positive")


def translated_messages(spark: SparkSession, raw: DataFrame, replies_dir: str, translator_factory: Callable[[], object],
                        classifier_factory: Callable[[], object], requests_per_second: float | None) -> DataFrame:
    """Digest, label and fallback flag of each distinct message in `raw`, from replies kept in `replies_dir`."""
    messages = drop_blank_reviews(raw).select("review_comment_message").distinct().select(
        F.sha2("review_comment_message", 256).alias("review_id"), F.lit("").alias("order_id"), "review_comment_message")
    paths = publish_translated_sentiment(
        spark, messages, replies_dir, translator_factory, classifier_factory, requests_per_second=requests_per_second)
    return spark.read.parquet(paths["labels"]).select(
        F.col("review_id").alias("digest"), F.col("sentiment_label").alias("translated"),
        (F.col("translation_fallback") | F.col("classification_fallback")).alias("fallback"))


def sentiment_route_comparison(spark: SparkSession, raw: DataFrame, direct: DataFrame, replies_dir: str,
                               translator_factory: Callable[[], object] = GlossaryTranslator,
                               classifier_factory: Callable[[], object] = LexiconPromptClassifier,
                               requests_per_second: float | None = None) -> DataFrame:
    """Per route and star score: the labels, how many both routes agree on, and how many replies failed.

    `direct` is the sentiment fact of the reviews in `raw`. A review whose score isn't a whole number counts
    under NULL. Only one run at a time may use `replies_dir`.
    """
    keys = list(REVIEW_KEYS)
    replies = translated_messages(spark, raw, replies_dir, translator_factory, classifier_factory, requests_per_second)
    reviews = (
        drop_blank_reviews(raw).withColumn("digest", F.sha2("review_comment_message", 256))
        .join(direct.select(*keys, F.col("sentiment_label").alias("direct")), keys)
        .join(review_scores(raw).select(*keys, F.col("score").alias("review_score")), keys))
    # Counted by message first, so a message that many reviews share is joined once for each score.
    counts = reviews.groupBy("digest", "direct", "review_score").agg(F.count(F.lit(1)).alias("n")).join(replies, "digest")
    routes = F.array(
        F.struct(F.lit("direct").alias("route"), F.col("direct").alias("label"), F.lit(False).alias("fallback")),
        F.struct(F.lit("translated").alias("route"), F.col("translated").alias("label"), F.col("fallback")))
    rows = counts.withColumn("same", F.col("direct") == F.col("translated")).select(
        "review_score", "n", "same", F.inline(routes))

    def reviews_if(condition: F.Column, name: str) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    return rows.groupBy("route", "review_score").agg(
        F.sum("n").alias("reviews"), *(reviews_if(F.col("label") == label, label) for label in LABELS),
        reviews_if(F.col("same"), "same_label"), reviews_if(F.col("fallback"), "fallbacks"))
