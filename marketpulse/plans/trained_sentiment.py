"""A sentiment model trained on the shop's own scored reviews.

Spark counts the words of all scored reviews and fits a weight for each word and label. The fitted weights are
a small table, stored for later runs. Loaded from there, they make a model that the sentiment fact takes
like any other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators.models import LABELS
from marketpulse.plans.sentiment import clean_reviews, label_reviews
from marketpulse.sources.ingest import REVIEW_KEYS, typed_reviews
from marketpulse.sources.store import publish_and_read

#: Reviews created before this day are learned from, all others are labeled.
LABELED_FROM = "2018-05-01"
#: The most frequent words and word pairs, which get weights. This bounds the stored table.
VOCABULARY = 20_000
#: How many reviews the pull of all weights towards zero weighs as much as.
PRIOR_REVIEWS = 5

#: Times that the fit goes over all reviews at most; the labels hardly change after the first twenty.
PASSES = 30

_LETTERS = re.compile(r"[^\W\d_]+")


class WordWeightsModel:
    """Labels a text by the weights of its distinct words and pairs of neighbouring words."""

    def __init__(self, weights: dict[str | None, tuple[float, ...]]):
        self.weights = dict(weights)
        self.start = self.weights.pop(None)

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        return [self._one(text) for text in texts]

    def _one(self, text: str) -> tuple[str, float]:
        words = _LETTERS.findall(text.lower())
        terms = sorted({*words, *map(" ".join, zip(words, words[1:]))} & self.weights.keys())
        sums = [math.fsum(column) for column in zip(self.start, *(self.weights[term] for term in terms))]
        best = max(sums)
        return LABELS[sums.index(best)], 1 / sum(math.exp(x - best) for x in sums)


def score_label(score: F.Column) -> F.Column:
    """The position in LABELS of what a score from 1 to 5 means; NULL for anything else."""
    names = ("negative", "negative", "neutral", "positive", "positive")
    return F.get(F.array(*(F.lit(float(LABELS.index(name))) for name in names)), F.when(score.between(1, 5), score - 1))


def fit_weights(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """A row of `term` and `weights`, one for each of LABELS, for each term; the row without a term is where all texts start.

    `reviews` has review_comment_message and label, a position in LABELS. Without words to learn from, only the
    labels' frequencies count; without reviews, all labels are as likely.
    """
    words = F.filter(F.split(F.lower("review_comment_message"), r"[^\p{L}]+"), lambda w: w != "")
    pairs = F.transform(F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                        lambda word, i: F.concat_ws(" ", F.get("words", i), word))
    rows = reviews.withColumn("words", words).select("label", F.array_distinct(F.concat("words", pairs)).alias("terms"))
    counts = dict(rows.groupBy("label").count().collect())
    total, start = sum(counts.values()), [math.log(counts.get(float(i), 0) + 1) for i in range(len(LABELS))]
    found = []
    if len(counts) > 1 and not rows.filter(F.size("terms") > 0).isEmpty():
        counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=VOCABULARY, binary=True).fit(rows)
        model = LogisticRegression(
            family="multinomial", regParam=PRIOR_REVIEWS / total, maxIter=PASSES, tol=1e-4).fit(counter.transform(rows))
        matrix, known = model.coefficientMatrix.toArray(), model.numClasses
        # A label that no review has gets no weights, and a start that it can't win from.
        start = [float(x) for x in model.interceptVector] + [-1e3] * (len(LABELS) - known)
        found = [(term, [float(x) for x in matrix[:, i]] + [0.0] * (len(LABELS) - known)) for i, term in enumerate(counter.vocabulary)]
    return spark.createDataFrame([(None, start), *found], "term string, weights array<double>")


def load_model(weights: DataFrame) -> WordWeightsModel:
    """The model of a stored table of weights, which has VOCABULARY rows and one more at most."""
    return WordWeightsModel({row.term: tuple(row.weights) for row in weights.collect()})


def train_sentiment_model(spark: SparkSession, raw: DataFrame, out_dir: str, labeled_from: str = LABELED_FROM) -> DataFrame:
    """Learn from the commented reviews before `labeled_from`, and label all others with the stored model.

    Stores under `out_dir`: `weights`, the model; `labels`; and `report`, the share of wrong labels of the reviews
    with a score, beside that of always giving the most frequent label of the past.
    """
    typed = typed_reviews(raw).select(*REVIEW_KEYS, score_label(F.col("review_score")).alias("label"),
                                      F.col("review_creation_date").alias("day"))
    # Stored, as the fit reads the reviews several times.
    reviews = publish_and_read(spark, clean_reviews(raw).join(typed, list(REVIEW_KEYS)), f"{out_dir}/reviews")
    past = F.coalesce(F.col("day") < F.lit(labeled_from).cast("date"), F.lit(False))
    learned = reviews.filter(past & F.col("label").isNotNull())
    weights = publish_and_read(spark, fit_weights(spark, learned), f"{out_dir}/weights")
    model = load_model(weights)
    labels = publish_and_read(
        spark, label_reviews(reviews.filter(~past), lambda: model).select(*REVIEW_KEYS, "sentiment_label", "sentiment_score"),
        f"{out_dir}/labels")

    usual = learned.groupBy("label").count().orderBy(F.desc("count"), "label").select("label").first()
    names = F.array(*map(F.lit, LABELS))
    labels.join(typed.filter("label IS NOT NULL"), list(REVIEW_KEYS)).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg((F.get(names, F.col("label").cast("int")) != F.col("sentiment_label")).cast("int")).alias("wrong"),
        F.avg((F.col("label") != F.lit(usual.label if usual else None)).cast("int")).alias("yardstick_wrong"),
    ).write.parquet(f"{out_dir}/report")
    return labels
