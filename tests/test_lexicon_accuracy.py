"""The default word-list model agrees with the star score on held-out reviews.

The word lists are fixed in the library and never fit to these tables, so
every review here is held out. Reviews with one or two stars count as
negative and four or five as positive; three-star reviews are left out.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketpulse.plans import sentiment as sent
from marketpulse.sources import tables as t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lexicon_beats_the_majority_label(spark, data_dir, folder):
    raw = t.read_table(spark, f"{data_dir}/{folder}", t.REVIEWS)
    fact = sent.review_sentiment_fact(raw)
    star = F.when(F.col("review_score") <= 2, "negative").when(F.col("review_score") >= 4, "positive")
    pdf = fact.select(star.alias("star"), "sentiment_label").filter(F.col("star").isNotNull()).toPandas()
    assert len(pdf) > 500
    accuracy = (pdf["star"] == pdf["sentiment_label"]).mean()
    majority = pdf["star"].value_counts(normalize=True).max()
    assert accuracy >= majority + 0.15
    polar = pdf[pdf["sentiment_label"] != "neutral"]
    assert (polar["star"] == polar["sentiment_label"]).mean() >= 0.9
