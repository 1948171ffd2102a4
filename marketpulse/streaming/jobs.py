"""Structured Streaming jobs: order ingest, review labeling and running reports.

Sources are file streams over the raw exports. Copies that arrive after
their original are dropped with streaming deduplication on the table key.
No watermark is set, because no row may be dropped for lateness; the key
state therefore grows with the number of distinct keys and lives in the
RocksDB state store configured on the session.

Sinks are exactly-once: appends go to a Parquet file sink, whose commit log
makes a restarted query skip batches it already wrote; running tables are
rewritten whole from the complete aggregate on every micro-batch, which is
idempotent when a batch is replayed. Each query keeps its progress in its
own checkpoint folder and resumes from it after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpulse.functions.dates import month_end
from marketpulse.functions.text import parse_date, parse_int_score
from marketpulse.plans.alerts import delay_tail_flags
from marketpulse.plans.sentiment import DEFAULT_MODEL, clean_reviews, label_reviews
from marketpulse.sources.ingest import ORDER_COLUMNS, REVIEW_KEYS, order_rows, review_rows
from marketpulse.sources.store import latest_version, publish_version, read_latest, remove_own_dir
from marketpulse.sources.tables import ORDERS, RAW_SCHEMAS, REVIEWS, stream_path

#: Highest score that opens a support case.
MAX_COMPLAINT_SCORE = 2
CASE_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_message", "review_creation_date",
    "order_status", "purchase_ts", "carrier", "delay_days", "on_time",
)


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a raw export with its declared schema, oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def _run(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def stream_orders(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                  once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each new order to the typed order table at `target`.

    Rows are typed as in batch ingest; a row whose order_id was already seen
    adds nothing, however late it arrives.
    """
    typed = order_rows(read_stream(spark, source, ORDERS, max_files_per_trigger))
    deduped = typed.dropDuplicates(["order_id"]).select(*ORDER_COLUMNS)
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return _run(writer, once)


def stream_review_sentiment(spark: SparkSession, source: str, target: str, checkpoint: str,
                            model_factory: Callable[[], object] = DEFAULT_MODEL, *,
                            batch_size: int = 256, once: bool = True,
                            max_files_per_trigger: int | None = None, calls=None) -> StreamingQuery:
    """Label reviews as they arrive and append them to the sentiment fact.

    Copies are dropped before the model runs, so a copy arriving later is
    neither scored nor written again.
    """
    raw = read_stream(spark, source, REVIEWS, max_files_per_trigger)
    labeled = label_reviews(clean_reviews(raw), model_factory, batch_size, calls)
    writer = (
        labeled.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return _run(writer, once)


def _new_version(base: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Store each batch's whole result as a new version under `base`, for `read_latest`.

    The version before it stays for readers that have it open; older ones of this run are removed.
    """
    made: list[str] = []

    def write(batch: DataFrame, _epoch: int) -> None:
        publish_version(batch.sparkSession, prepare(batch), base)
        made.append(latest_version(batch.sparkSession, base))
        if len(made) > 2:
            remove_own_dir(batch.sparkSession, made.pop(0))
    return write


def stream_sentiment_counts(spark: SparkSession, fact_path: str, target: str, checkpoint: str, *,
                            schema=None, once: bool = True) -> StreamingQuery:
    """Keep review counts per sentiment label current while labeled reviews stream in.

    `fact_path` is the folder the labeling stream appends to. Each
    (review_id, order_id) counts once.
    """
    if schema is None:
        schema = spark.read.parquet(fact_path).schema
    labeled = spark.readStream.schema(schema).parquet(fact_path)
    counts = (
        labeled.dropDuplicates(list(REVIEW_KEYS))
        .groupBy("sentiment_label")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_new_version(target))
    )
    return _run(writer, once)


def stream_daily_review_score(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                              once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep review counts and the mean score per creation day current.

    Copies count once; rows whose creation date does not parse are left out.
    """
    raw = read_stream(spark, source, REVIEWS, max_files_per_trigger)
    rows = raw.select(
        "review_id",
        "order_id",
        parse_date(F.col("review_creation_date")).alias("day"),
        parse_int_score(F.col("review_score")).alias("score"),
    ).dropDuplicates(list(REVIEW_KEYS))
    daily = rows.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("score").alias("scores"),
        F.avg("score").alias("avg_score"),
    )
    writer = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_new_version(target))
    )
    return _run(writer, once)


def stream_delay_tail_alert(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                            days: int = 20, threshold_pct: int = 15, once: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the monthly long-delay alert current while orders stream in.

    Each order counts once, whenever its copies arrive; late rows update
    their month.
    """
    typed = order_rows(read_stream(spark, source, ORDERS, max_files_per_trigger))
    orders = typed.dropDuplicates(["order_id"])
    scope = orders.filter((F.col("order_status") == "delivered") & F.col("delivered_ts").isNotNull())
    counts = scope.groupBy(month_end(F.col("purchase_ts")).alias("month_end")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay_days") >= days).alias("tail_orders"),
    )

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_new_version(target, lambda batch: delay_tail_flags(batch, threshold_pct)))
    )
    return _run(writer, once)


def stream_complaint_cases(spark: SparkSession, orders: str, reviews: str, target: str, checkpoint: str, *,
                           once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append a case to `target` for each low-scored review once both it and its order have arrived.

    Whichever comes first waits in the state for the other, however long that takes. Only low-scored reviews
    are kept there. Copies on either side add nothing.
    """
    found = review_rows(read_stream(spark, reviews, REVIEWS, max_files_per_trigger))
    low = found.filter(F.col("review_score").between(1, MAX_COMPLAINT_SCORE)).dropDuplicates(list(REVIEW_KEYS))
    known = order_rows(read_stream(spark, orders, ORDERS, max_files_per_trigger)).dropDuplicates(["order_id"])
    cases = low.join(known, "order_id").select(*CASE_COLUMNS)
    writer = (
        cases.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return _run(writer, once)


def daily_score_table(spark: SparkSession, path: str) -> DataFrame:
    """The running daily score table, in day order."""
    return read_latest(spark, path).select("day", "reviews", "scores", "avg_score").orderBy("day")


def delay_tail_table(spark: SparkSession, path: str) -> DataFrame:
    """The running delay-tail alert table, in month order."""
    return read_latest(spark, path).select(
        "month_end", "orders", "tail_orders", "pct_tail", "flag"
    ).orderBy("month_end")


__all__ = [
    "DAILY_REVIEW_SCORE_SQL",
    "daily_score_table",
    "delay_tail_table",
    "read_stream",
    "stream_complaint_cases",
    "stream_daily_review_score",
    "stream_delay_tail_alert",
    "stream_orders",
    "stream_review_sentiment",
    "stream_sentiment_counts",
]


# DuckDB SQL over the raw review table that states the final daily score
# table: the batch aggregation that the stream must end up equal to.
DAILY_REVIEW_SCORE_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews),
s AS (
  SELECT CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(review_creation_date AS DATE) END AS day,
         CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(review_score) AS INTEGER) END AS score
  FROM r
)
SELECT day, count(*) AS reviews, count(score) AS scores, avg(score) AS avg_score
FROM s WHERE day IS NOT NULL GROUP BY day ORDER BY day
"""
