"""Review-score reports: monthly means, the worst month, delay bins, the
delay-score correlation and the shop's response time to reviews.

Reviews join orders on order_id and keep review grain: an order with two
reviews counts twice. The SQL reports' integer mean truncates toward zero
(scores 4, 5, 5 give 4.00); `integer_avg=False` gives the true mean instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.dates import DELAY_EDGES, delay_bin, delay_bin_order, month_end
from marketpulse.functions.numeric import exact_ratio, mean_of_counts, pct, truncated_mean
from marketpulse.functions.text import parse_date, parse_timestamp_ntz
from marketpulse.plans.reference_sql import rdiv, tdiv, with_typed
from marketpulse.sources.ingest import Marketplace


def _mean(total: F.Column, count: F.Column, integer_avg: bool) -> F.Column:
    if integer_avg:
        return truncated_mean(total, count, "decimal(4,2)")
    return mean_of_counts(total, count, "decimal(4,2)")


def _monthly_scores(m: Marketplace) -> DataFrame:
    o = m.orders().select("order_id", month_end(F.col("purchase_ts")).alias("month_end"))
    return (
        m.review_scores.select("order_id", "score")
        .join(o, "order_id")
        .groupBy("month_end")
        .agg(F.sum("score").alias("s"), F.count("score").alias("n"))
    )


def monthly_review_score(m: Marketplace, integer_avg: bool = True) -> DataFrame:
    """Mean review score by month of purchase over orders of any status."""
    return (
        _monthly_scores(m)
        .select("month_end", _mean(F.col("s"), F.col("n"), integer_avg).alias("avg_score"))
        .orderBy("month_end")
    )


MONTHLY_REVIEW_SCORE_SQL = with_typed(f"""
SELECT o.month_end, {tdiv('sum(r.score)', 'count(r.score)')} AS avg_score
FROM r JOIN o USING (order_id)
GROUP BY o.month_end ORDER BY o.month_end
""")


def worst_review_month(m: Marketplace, integer_avg: bool = True) -> DataFrame:
    """The purchase month with the lowest mean score; a month without any valid
    score sorts first, and ties go to the earliest month."""
    months = monthly_review_score(m, integer_avg)
    return (
        months.orderBy(F.col("avg_score").asc_nulls_first(), F.col("month_end").asc())
        .limit(1)
        .select("month_end", F.col("avg_score").alias("avg_score_min"))
    )


WORST_REVIEW_MONTH_SQL = with_typed(f"""
, mm AS (
  SELECT o.month_end, {tdiv('sum(r.score)', 'count(r.score)')} AS avg_score
  FROM r JOIN o USING (order_id) GROUP BY o.month_end
)
SELECT month_end, avg_score AS avg_score_min FROM mm
ORDER BY avg_score ASC NULLS FIRST, month_end ASC LIMIT 1
""")


def avg_review_score(m: Marketplace) -> DataFrame:
    """True mean of valid scores per purchase month, weighted by review."""
    return (
        _monthly_scores(m)
        .select(
            "month_end",
            F.col("n").alias("reviews"),
            mean_of_counts(F.col("s"), F.col("n"), "decimal(4,2)").alias("avg_review_score"),
        )
        .orderBy("month_end")
    )


AVG_REVIEW_SCORE_SQL = with_typed(f"""
SELECT o.month_end, count(r.score) AS reviews,
       {rdiv('sum(r.score)', 'count(r.score)', dtype='DECIMAL(4,2)')} AS avg_review_score
FROM r JOIN o USING (order_id)
GROUP BY o.month_end ORDER BY o.month_end
""")


def score_by_delay_bin(m: Marketplace, edges=DELAY_EDGES, integer_avg: bool = True) -> DataFrame:
    """Mean score and review rows per delivery-delay bin of delivered orders."""
    o = m.delivered(F.col("delivered_ts").isNotNull()).select("order_id", "delay_days")
    # Reviews are counted per order first; the bin is a function of the order.
    per_order = m.review_scores.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("score").alias("s"), F.count("score").alias("n")
    )
    j = per_order.join(o, "order_id").select(
        delay_bin(F.col("delay_days"), edges).alias("delay_bin"),
        delay_bin_order(F.col("delay_days"), edges).alias("pos"),
        "k", "s", "n",
    )
    return (
        j.groupBy("delay_bin", "pos")
        .agg(F.sum("k").alias("n_orders"), F.sum("s").alias("s"), F.sum("n").alias("n"))
        .orderBy("pos")
        .select(
            "delay_bin",
            _mean(F.col("s"), F.col("n"), integer_avg).alias("avg_review_score"),
            "n_orders",
        )
    )


SCORE_BY_DELAY_BIN_SQL = with_typed(f"""
, b AS (
  SELECT CASE WHEN o.delay_days < 5 THEN '0-4' WHEN o.delay_days < 10 THEN '5-9'
              WHEN o.delay_days < 15 THEN '10-14' WHEN o.delay_days < 20 THEN '15-19'
              ELSE '20+' END AS delay_bin,
         CASE WHEN o.delay_days < 5 THEN 0 WHEN o.delay_days < 10 THEN 1
              WHEN o.delay_days < 15 THEN 2 WHEN o.delay_days < 20 THEN 3 ELSE 4 END AS pos,
         r.score
  FROM o JOIN r USING (order_id)
  WHERE o.order_status = 'delivered' AND o.delivered_ts IS NOT NULL
)
SELECT delay_bin, {tdiv('sum(score)', 'count(score)')} AS avg_review_score, count(*) AS n_orders
FROM b GROUP BY delay_bin, pos ORDER BY pos
""")


def delay_score_correlation(m: Marketplace) -> DataFrame:
    """Pearson correlation of delivery delay (days) and review score.

    Pairs are reviews with a non-NULL raw score joined to delivered orders
    with a delivery date. An unparseable score stays in the pairs: it counts
    in n and enters the sums as 0, while mean_score skips it. The sums are
    exact integers, so the result does not depend on how rows are split.
    r is NULL when either side is constant.
    """
    o = m.delivered(F.col("delivered_ts").isNotNull()).select("order_id", "delay_days")
    pairs = (
        m.review_scores.filter(F.col("score_text").isNotNull())
        .join(o, "order_id")
        .select(F.col("delay_days").cast("long").alias("x"), F.col("score").cast("long").alias("y"))
    )
    y0 = F.coalesce(F.col("y"), F.lit(0))
    wide = "decimal(38,0)"
    sums = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(y0).alias("sy"),
        F.sum(y0 * y0).alias("syy"),
        F.sum(F.col("x") * y0).alias("sxy"),
        F.avg(F.col("x").cast("double")).alias("mean_delay"),
        F.avg(F.col("y").cast("double")).alias("mean_score"),
    )
    n, sx, sy = (F.col(c).cast(wide) for c in ("n", "sx", "sy"))
    sxx, syy, sxy = (F.col(c).cast(wide) for c in ("sxx", "syy", "sxy"))
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    den = vx.cast("double") * vy.cast("double")
    r = F.when((vx != 0) & (vy != 0), cov.cast("double") / F.sqrt(den))
    return sums.select("n", "mean_delay", "mean_score", r.alias("pearson_r"))


DELAY_SCORE_CORRELATION_SQL = with_typed("""
, pr2 AS (
  SELECT CAST(o.delay_days AS HUGEINT) AS x, CAST(r.score AS HUGEINT) AS y
  FROM r JOIN o USING (order_id)
  WHERE r.score_text IS NOT NULL AND o.order_status = 'delivered' AND o.delivered_ts IS NOT NULL
),
s AS (
  SELECT count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(coalesce(y, 0)) AS sy,
         sum(coalesce(y, 0) * coalesce(y, 0)) AS syy, sum(x * coalesce(y, 0)) AS sxy,
         avg(CAST(x AS DOUBLE)) AS mean_delay, avg(CAST(y AS DOUBLE)) AS mean_score
  FROM pr2
)
SELECT n, mean_delay, mean_score,
       CASE WHEN n * sxx - sx * sx = 0 OR n * syy - sy * sy = 0 THEN NULL
            ELSE CAST(n * sxy - sx * sy AS DOUBLE)
                 / sqrt(CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE)) END AS pearson_r
FROM s
""")


def review_response_time(m: Marketplace, within_hours: int = 48) -> DataFrame:
    """Per month of review creation: reviews, answered reviews, the mean hours
    from the review's creation date (midnight) to the shop's answer, and the
    share of reviews answered within `within_hours`.

    Copies of a review count once. A review whose creation date does not
    parse has no month and is left out; an answer timestamp that does not
    parse counts as unanswered. All measures come from per-month sums and
    counts, so the month groups are reduced map-side before the shuffle.
    """
    r = m.raw_reviews.select(
        "review_id", "order_id", "review_creation_date", "review_answer_timestamp"
    ).dropDuplicates(["review_id", "order_id"])
    created = parse_date(F.col("review_creation_date"))
    answered = parse_timestamp_ntz(F.col("review_answer_timestamp"))
    seconds = F.timestamp_diff("SECOND", created.cast("timestamp_ntz"), answered)
    rows = r.select(month_end(created).alias("month_end"), seconds.alias("secs")).filter(
        F.col("month_end").isNotNull()
    )
    g = rows.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("secs").alias("answered"),
        F.sum("secs").alias("secs"),
        F.count_if(F.col("secs") <= within_hours * 3600).alias("fast"),
    )
    return g.select(
        "month_end",
        "reviews",
        "answered",
        exact_ratio(F.col("secs"), F.col("answered") * 3600, dtype="decimal(9,2)").alias("avg_response_hours"),
        pct(F.col("fast"), F.col("reviews")).alias(f"pct_answered_within_{within_hours}h"),
    ).orderBy("month_end")


REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (
  SELECT
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(review_creation_date AS DATE) END AS created,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END AS answered
  FROM (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews)
),
s AS (
  SELECT CAST(last_day(created) AS DATE) AS month_end,
         date_diff('second', CAST(created AS TIMESTAMP), answered) AS secs
  FROM r WHERE created IS NOT NULL
)
SELECT month_end, count(*) AS reviews, count(secs) AS answered,
       {rdiv('sum(secs)', 'count(secs) * 3600', dtype='DECIMAL(9,2)')} AS avg_response_hours,
       {rdiv('count(*) FILTER (WHERE secs <= 172800)', 'count(*)', mult=100)} AS pct_answered_within_48h
FROM s GROUP BY month_end ORDER BY month_end
"""
