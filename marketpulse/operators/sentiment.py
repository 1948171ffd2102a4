"""Model inference over review text as Spark jobs.

Each step is one `mapInPandas` over Arrow batches: the texts of a batch are
cut into slices of `batch_size` and handed to the model, and the results are
appended as columns, so every row keeps its keys and its output stays aligned
with it. The plan has one Python node per step, and no text passes through
the driver. Models come from picklable factories and are built on the
executors (see `marketpulse.operators.models`).

Remote calls can be repeated when a task is retried, so jobs that call a
hosted model should write their result once and read it back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions.text import UNICODE_WHITESPACE
from marketpulse.operators.models import LABELS, RateLimiter, build_cached
from marketpulse.sources.shipping import ship_package

POLARITY = (("negative", -1), ("neutral", 0), ("positive", 1))


def sentiment_polarity(label: Column) -> Column:
    """-1, 0 or 1 for negative, neutral or positive; NULL for anything else."""
    expr = None
    for name, value in POLARITY:
        expr = F.when(label == name, value) if expr is None else expr.when(label == name, value)
    return expr.cast("int")


def _with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


def score_sentiment(
    df: DataFrame,
    model_factory: Callable[[], object],
    *,
    text_col: str = "review_comment_message",
    batch_size: int = 256,
    label_col: str = "sentiment_label",
    score_col: str = "sentiment_score",
    calls=None,
) -> DataFrame:
    """Append the model's label and confidence for `text_col`.

    The model sees `batch_size` texts per call. `calls`, an accumulator, is
    increased by the number of texts scored, which lets callers check that
    nothing is scored twice.
    """
    out_schema = _with_fields(
        df.schema,
        T.StructField(label_col, T.StringType(), True),
        T.StructField(score_col, T.DoubleType(), True),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = build_cached(model_factory)
        for pdf in batches:
            texts = pdf[text_col].tolist()
            labels: list = []
            scores: list = []
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                for label, score in model.predict(chunk):
                    labels.append(label)
                    scores.append(float(score))
            if calls is not None:
                calls.add(len(texts))
            pdf = pdf.copy()
            pdf[label_col] = labels
            pdf[score_col] = scores
            yield pdf

    ship_package(df.sparkSession)
    return df.mapInPandas(run, out_schema)


def translate_and_classify(
    df: DataFrame,
    translator_factory: Callable[[], object],
    classifier_factory: Callable[[], object],
    *,
    text_col: str = "review_comment_message",
    requests_per_second: float | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Translate each text, then classify the translation, in one Python step.

    Adds `translation` (the stripped translation, or the original text when
    the call failed), `reply` (the classifier's raw answer, NULL on failure)
    and the flags `translation_failed` and `classification_failed`.

    `requests_per_second` bounds the calls of the whole job. With `tasks`
    partitions running at once, each task makes at most its share of them.
    """
    out_schema = _with_fields(
        df.schema,
        T.StructField("translation", T.StringType(), True),
        T.StructField("reply", T.StringType(), True),
        T.StructField("translation_failed", T.BooleanType(), False),
        T.StructField("classification_failed", T.BooleanType(), False),
    )
    share = None
    if requests_per_second:
        # Two calls per review; each task gets an equal part of the budget.
        share = requests_per_second / max(1, tasks or 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        translator = build_cached(translator_factory)
        classifier = build_cached(classifier_factory)
        limiter = RateLimiter(share)
        for pdf in batches:
            translations, replies, t_failed, c_failed = [], [], [], []
            for text in pdf[text_col].tolist():
                limiter.wait()
                try:
                    english = translator.translate(text).strip(UNICODE_WHITESPACE)
                    t_failed.append(False)
                except Exception:
                    english = text
                    t_failed.append(True)
                translations.append(english)
                limiter.wait()
                try:
                    replies.append(classifier.classify(english))
                    c_failed.append(False)
                except Exception:
                    replies.append(None)
                    c_failed.append(True)
            pdf = pdf.copy()
            pdf["translation"] = translations
            pdf["reply"] = replies
            pdf["translation_failed"] = t_failed
            pdf["classification_failed"] = c_failed
            yield pdf

    ship_package(df.sparkSession)
    return df.mapInPandas(run, out_schema)


def valid_label(reply: Column) -> Column:
    """The reply stripped and lower-cased when it is exactly one label, else NULL."""
    cleaned = F.lower(F.btrim(reply, F.lit(UNICODE_WHITESPACE)))
    return F.when(cleaned.isin(*LABELS), cleaned)


def reply_label(reply: Column) -> Column:
    """The label that the reply gives, or neutral if it gives none."""
    return F.coalesce(valid_label(reply), F.lit("neutral"))
