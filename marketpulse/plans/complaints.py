"""Which words mark bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per word, how many low (1, 2) and high (4, 5) reviews have it, and its odds in low ones over those in high ones.

    Words are runs of Unicode letters in the lower-cased message. A review counts once for
    each word, however often it repeats it. Half a review is added to every count, so rare words
    don't get extreme odds.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("review_comment_message"), r"[^\p{L}]+"), lambda w: w != ""))
    scored = reviews.filter("review_score IN (1, 2, 4, 5)").select((F.col("review_score") < 3).alias("low"), words.alias("words"))
    counts = F.count_if("low"), F.count_if(~F.col("low"))
    with_words = scored.filter(F.size("words") > 0)
    all_low, all_high = (with_words.agg(count).scalar() for count in counts)

    def odds(part: str, whole) -> F.Column:
        return (F.col(part) + 0.5) / (whole - F.col(part) + 0.5)

    per_word = with_words.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        counts[0].alias("low_reviews"), counts[1].alias("high_reviews"))
    return per_word.withColumn("odds_ratio", odds("low_reviews", all_low) / odds("high_reviews", all_high))
