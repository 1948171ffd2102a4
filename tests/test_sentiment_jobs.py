"""Sentiment jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketpulse.plans import sentiment as sent
from marketpulse.sources.tables import REVIEWS, read_table

LABEL_VALUE = {"negative": -1, "neutral": 0, "positive": 1}


def raw_reviews(spark, data_dir, folder="odd"):
    return read_table(spark, f"{data_dir}/{folder}", REVIEWS)


def test_stopped_translation_makes_no_finished_call_again(spark, data_dir, scratch_dir, monkeypatch):
    raw, parts, answer = raw_reviews(spark, data_dir), [], sent.translated_review_sentiment

    def stopping(part, *args, **options):
        parts.append(part)
        # The first call only asks for the columns.
        return answer(part, *args, **options) if len(parts) < 4 else answer(part, *args, **options).withColumn(
            "sentiment_label", F.raise_error(F.lit("stopped")).cast("string"))

    monkeypatch.setattr(sent, "translated_review_sentiment", stopping)
    with pytest.raises(Exception, match="stopped"):
        sent.publish_translated_sentiment(spark, raw, scratch_dir, chunks=4)
    done = {tuple(row) for row in spark.read.parquet(f"{scratch_dir}/replies").select("review_id", "order_id").collect()}
    asked = []

    def counting(part, *args, **options):
        asked.append(part.select("review_id", "order_id").collect())
        return answer(part, *args, **options)

    monkeypatch.setattr(sent, "translated_review_sentiment", counting)
    # One made-up change: the text of a review that has a reply already.
    changed = min(done)
    newer = raw.withColumn("review_comment_message", F.when(
        (F.col("review_id") == changed[0]) & (F.col("order_id") == changed[1]), "muito bom").otherwise(F.col("review_comment_message")))
    paths = sent.publish_translated_sentiment(spark, newer, scratch_dir, chunks=4)
    again = {tuple(row) for part in asked[1:] for row in part}
    assert done and again & done == {changed}
    expected = answer(newer, with_status=True)
    assert sorted(spark.read.parquet(paths["labels"]).select(*expected.columns).collect()) == sorted(expected.collect())
