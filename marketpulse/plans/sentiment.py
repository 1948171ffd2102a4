"""Review-sentiment jobs: the review-level sentiment fact, the
translate-then-classify variant, label counts and incremental upkeep.

The sentiment fact holds one row per commented review: the stripped text, the
numeric score, the raw date texts and the model's label, confidence and
polarity. Building it scores each review once. Publishing keeps the labels in
chunks, each committed on its own, so a stopped run resumes and scores only
texts without a label. The upsert scores only new reviews and reviews whose
text changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.text import (
    is_commented,
    parse_date,
    parse_decimal_score,
    strip_unicode,
)
from marketpulse.operators.merge import BUCKET, key_bucket, merge_into, path_exists, touched_buckets
from marketpulse.operators.models import GlossaryTranslator, LexiconPromptClassifier, LexiconSentimentModel
from marketpulse.operators.sentiment import (
    reply_label,
    score_sentiment,
    sentiment_polarity,
    translate_and_classify,
    valid_label,
)
from marketpulse.sources.csv import write_csv
from marketpulse.sources.ingest import REVIEW_KEYS
from marketpulse.sources.store import checkpointed, publish_and_read, remove_own_dir

FACT_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_message", "review_creation_date",
    "review_answer_timestamp", "sentiment_label", "sentiment_score", "sentiment",
)
INPUT_COLUMNS = FACT_COLUMNS[:6]
MODEL_COLUMNS = FACT_COLUMNS[6:]
TRANSLATED_COLUMNS = ("review_id", "order_id", "review_comment_message", "sentiment_label", "sentiment")

DEFAULT_MODEL = LexiconSentimentModel


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Commented reviews ready for the model, one row per (review_id, order_id).

    Keeps reviews whose message is not NULL, not an NA token and not blank,
    strips the text of Unicode white space and parses the score as a number.
    The date columns stay as exported text.
    """
    msg = F.col("review_comment_message")
    return (
        raw.select(*INPUT_COLUMNS)
        .filter(is_commented(msg))
        .dropDuplicates(list(REVIEW_KEYS))
        .select(
            "review_id",
            "order_id",
            parse_decimal_score(F.col("review_score")).alias("review_score"),
            strip_unicode(msg).alias("review_comment_message"),
            "review_creation_date",
            "review_answer_timestamp",
        )
    )


def label_reviews(cleaned: DataFrame, model_factory: Callable[[], object] = DEFAULT_MODEL,
                  batch_size: int = 256, calls=None) -> DataFrame:
    """Score cleaned reviews and add the polarity; the nine fact columns."""
    scored = score_sentiment(cleaned, model_factory, batch_size=batch_size, calls=calls)
    return scored.withColumn("sentiment", sentiment_polarity(F.col("sentiment_label"))).select(
        *FACT_COLUMNS
    )


def review_sentiment_fact(raw: DataFrame, model_factory: Callable[[], object] = DEFAULT_MODEL,
                          batch_size: int = 256, calls=None) -> DataFrame:
    """The review-level sentiment fact over raw reviews, as a lazy DataFrame."""
    return label_reviews(clean_reviews(raw), model_factory, batch_size, calls)


def sentiment_label_counts(fact: DataFrame) -> DataFrame:
    """Reviews per label, largest first, beside the total number of reviews."""
    counts = fact.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.select(
        "sentiment_label",
        "reviews",
        F.sum("reviews").over(Window.partitionBy()).cast("long").alias("total_reviews"),
    ).orderBy(F.col("reviews").desc(), F.col("sentiment_label").asc_nulls_last())


def publish_review_sentiment(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    model_factory: Callable[[], object] = DEFAULT_MODEL,
    *,
    batch_size: int = 256,
    chunks: int = 8,
    calls=None,
) -> dict[str, str]:
    """Build, store and export the sentiment fact under `out_dir`.

    Writes `fact` (Parquet), `fact_csv` (CSV with a header, text intact) and
    `label_counts`, all for the reviews in `raw`. The model's answers are kept in
    `labels`, by review and a digest of its text, and appended in `chunks` commits.
    A rerun after a stop, or with a newer export, scores only reviews and texts
    that have no label yet.
    """
    fact_path, labels_path = f"{out_dir}/fact", f"{out_dir}/labels"
    keys, digest = [*REVIEW_KEYS, "text_digest"], F.sha2("review_comment_message", 256)
    cleaned = clean_reviews(raw)

    def labels(part: DataFrame) -> DataFrame:
        labeled = label_reviews(part, model_factory, batch_size, calls)
        return labeled.withColumn("text_digest", digest).select(*keys, *MODEL_COLUMNS)

    schema, unlabeled = labels(cleaned).schema, cleaned
    if path_exists(spark, labels_path):
        # The declared schema makes a folder that a first, stopped commit left empty count as no rows.
        done = spark.read.schema(schema).parquet(labels_path).select(*keys)
        unlabeled = cleaned.withColumn("text_digest", digest).join(done, keys, "left_anti").drop("text_digest")
    # The reviews still to score are staged once, partitioned by chunk, so
    # each chunk's commit reads only its own partition of the staged text.
    todo_path = f"{out_dir}/_todo/{uuid.uuid4().hex}"
    chunk = F.pmod(F.xxhash64(*REVIEW_KEYS), F.lit(chunks)).cast("int")
    staged = unlabeled.withColumn("_chunk", chunk)
    try:
        staged.write.partitionBy("_chunk").parquet(todo_path)
        todo = spark.read.schema(staged.schema).parquet(todo_path)
        for c in range(chunks):
            part = todo.filter(F.col("_chunk") == c).drop("_chunk")
            labels(part).write.mode("append").parquet(labels_path)
    finally:
        remove_own_dir(spark, todo_path)
    stored = spark.read.schema(schema).parquet(labels_path)
    current = cleaned.withColumn("text_digest", digest).join(stored, keys).select(*FACT_COLUMNS)
    fact = publish_and_read(spark, current, fact_path)
    write_csv(fact, f"{out_dir}/fact_csv")
    sentiment_label_counts(fact).write.mode("overwrite").parquet(f"{out_dir}/label_counts")
    return {
        "fact": fact_path,
        "fact_csv": f"{out_dir}/fact_csv",
        "label_counts": f"{out_dir}/label_counts",
    }


def drop_blank_reviews(raw: DataFrame) -> DataFrame:
    """Keys and the unstripped message of commented reviews, one row per key."""
    msg = F.col("review_comment_message")
    return (
        raw.select("review_id", "order_id", "review_comment_message")
        .filter(is_commented(msg))
        .dropDuplicates(list(REVIEW_KEYS))
    )


def translated_review_sentiment(
    raw: DataFrame,
    translator_factory: Callable[[], object] = GlossaryTranslator,
    classifier_factory: Callable[[], object] = LexiconPromptClassifier,
    *,
    with_status: bool = False,
    requests_per_second: float | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Translate commented reviews into English, then label them by prompt.

    A failed translation keeps the original text; a failed or invalid reply
    gives neutral. With `requests_per_second`, the input is spread over
    `tasks` partitions and each task keeps to its share of the rate. With
    `with_status`, the flags `translation_fallback` and
    `classification_fallback` say which rows used a fallback.
    """
    kept = drop_blank_reviews(raw)
    if requests_per_second:
        tasks = tasks or kept.sparkSession.sparkContext.defaultParallelism
        kept = kept.repartition(tasks)
    done = translate_and_classify(
        kept, translator_factory, classifier_factory,
        requests_per_second=requests_per_second, tasks=tasks,
    )
    label = reply_label(F.col("reply"))
    cols = [
        "review_id",
        "order_id",
        F.col("translation").alias("review_comment_message"),
        label.alias("sentiment_label"),
        sentiment_polarity(label).alias("sentiment"),
    ]
    if with_status:
        cols += [
            F.col("translation_failed").alias("translation_fallback"),
            (F.col("classification_failed") | valid_label(F.col("reply")).isNull()).alias("classification_fallback"),
        ]
    return done.select(*cols)


def publish_translated_sentiment(spark: SparkSession, raw: DataFrame, out_dir: str,
                                 translator_factory: Callable[[], object] = GlossaryTranslator,
                                 classifier_factory: Callable[[], object] = LexiconPromptClassifier,
                                 *, requests_per_second: float | None = None,
                                 tasks: int | None = None, chunks: int = 8) -> dict[str, str]:
    """Run the translated labeling once and store its outputs under `out_dir`.

    Writes `labels` (Parquet, with fallback flags), `labels_csv` (the five
    columns as CSV with a header), `label_counts` and `fallbacks`, the rows
    that used a fallback.

    The hosted models are asked about each distinct message once, however many reviews have it. Their replies
    are kept in `replies`, by a digest of the message, and committed in `chunks` parts. A rerun after a stop, or
    with a newer export, asks the models only about messages that have no reply yet.
    """
    keys = [*REVIEW_KEYS, "text_digest"]
    asked = drop_blank_reviews(raw).withColumn("text_digest", F.sha2("review_comment_message", 256))
    replies, work = f"{out_dir}/replies", f"{out_dir}/_todo/{uuid.uuid4().hex}"

    def answered(part: DataFrame) -> DataFrame:
        labeled = translated_review_sentiment(
            part, translator_factory, classifier_factory, with_status=True,
            requests_per_second=requests_per_second, tasks=tasks)
        return labeled.join(part.select(*keys), list(REVIEW_KEYS))

    schema = answered(asked).schema
    todo = asked.dropDuplicates(["text_digest"])
    if path_exists(spark, replies):
        todo = todo.join(spark.read.schema(schema).parquet(replies).select("text_digest"), "text_digest", "left_anti")
    staged = todo.withColumn("_chunk", F.pmod(F.xxhash64("text_digest"), F.lit(chunks)).cast("int"))
    path = f"{out_dir}/labels"
    try:
        staged.write.partitionBy("_chunk").parquet(f"{work}/messages")
        messages = spark.read.schema(staged.schema).parquet(f"{work}/messages")
        for chunk in range(chunks):
            answered(messages.filter(F.col("_chunk") == chunk).drop("_chunk")).write.mode("append").parquet(replies)
        # A folder can hold replies to the same message for several reviews. One of them is stored before the
        # join, so that Spark can split the reviews of a very frequent message over tasks.
        given = publish_and_read(
            spark, spark.read.schema(schema).parquet(replies).drop(*REVIEW_KEYS).dropDuplicates(["text_digest"]),
            f"{work}/replies")
        asked.select(*keys).join(given, "text_digest").drop("text_digest").write.mode("overwrite").parquet(path)
    finally:
        remove_own_dir(spark, work)
    stored = spark.read.parquet(path)
    write_csv(stored.select(*TRANSLATED_COLUMNS), f"{out_dir}/labels_csv")
    sentiment_label_counts(stored).write.mode("overwrite").parquet(f"{out_dir}/label_counts")
    stored.filter(F.col("translation_fallback") | F.col("classification_fallback")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/fallbacks")
    return {"labels": path, "labels_csv": f"{out_dir}/labels_csv",
            "label_counts": f"{out_dir}/label_counts", "fallbacks": f"{out_dir}/fallbacks"}


def upsert_sentiment_fact(
    spark: SparkSession,
    path: str,
    raw_batch: DataFrame,
    model_factory: Callable[[], object] = DEFAULT_MODEL,
    *,
    batch_size: int = 256,
    buckets: int = 64,
    bucket: Column | None = None,
    calls=None,
) -> dict[str, int]:
    """Merge a review export into the sentiment fact stored at `path`.

    New reviews and reviews whose stripped text changed are scored and
    written; reviews with unchanged text keep their label, confidence and
    polarity, and take the batch's other columns. Fact rows missing from the
    batch stay. A second merge of the same batch scores nothing and writes
    nothing. `buckets` and `bucket` are those of `merge_into`.
    """
    cleaned = clean_reviews(raw_batch)
    if not path_exists(spark, path):
        labeled = label_reviews(cleaned, model_factory, batch_size, calls)
        return merge_into(spark, path, labeled, list(REVIEW_KEYS), buckets=buckets, bucket=bucket)
    keys = list(REVIEW_KEYS)
    own_bucket = key_bucket(keys, buckets) if bucket is None else bucket
    target = touched_buckets(spark, path, cleaned.select(own_bucket.alias(BUCKET))).select(*FACT_COLUMNS)
    same_text = [cleaned[k] == target[k] for k in keys] + [
        cleaned["review_comment_message"] == target["review_comment_message"]
    ]
    # Reviews whose text is new or changed go to the model.
    fresh = cleaned.join(target.select(*keys, "review_comment_message"),
                         keys + ["review_comment_message"], "left_anti")
    # Reviews with unchanged text keep the stored model outputs.
    kept = cleaned.alias("b").join(target.alias("t"), same_text, "inner").select(
        *[F.col(f"b.{c}").alias(c) for c in INPUT_COLUMNS],
        *[F.col(f"t.{c}").alias(c) for c in MODEL_COLUMNS],
    )
    changed_meta = kept.join(target, [kept[c].eqNullSafe(target[c]) for c in FACT_COLUMNS], "left_anti")
    fresh = checkpointed(fresh)
    labeled = label_reviews(fresh, model_factory, batch_size, calls)
    updates = labeled.unionByName(changed_meta.select(*FACT_COLUMNS))
    return merge_into(spark, path, updates, keys, buckets=buckets, bucket=bucket)


def reviews_created_before(raw: DataFrame, day: str) -> DataFrame:
    """Raw review rows whose creation date parses and falls before `day`."""
    return raw.filter(parse_date(F.col("review_creation_date")) < F.lit(day).cast("date"))
