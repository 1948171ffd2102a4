"""Risk alerts: delay tail, score drop, price-sentiment lift and regional
hotspots.

Each alert returns every group it evaluated with its evidence and a `flag`
that is never NULL: it is false whenever the evidence is missing. Flags
compare exact fractions of integer sums, never rounded values.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import month_end
from marketpulse.functions.numeric import double_ratio, exact_ratio, pct
from marketpulse.plans.analyses import avg_delay, labeled, monthly_parts, pct_negative, regional_measures
from marketpulse.plans.reference_sql import rdiv, with_typed
from marketpulse.sources.ingest import Marketplace

_WIDE = "decimal(38,0)"


def _fraction(value: Fraction) -> tuple[Column, Column]:
    return F.lit(value.numerator).cast(_WIDE), F.lit(value.denominator).cast(_WIDE)


def delay_tail_counts(orders: DataFrame, days: int = 20) -> DataFrame:
    """Orders and long-delay orders per purchase month, for typed delivered
    orders with a delivery date."""
    return orders.groupBy(month_end(F.col("purchase_ts")).alias("month_end")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay_days") >= days).alias("tail_orders"),
    )


def delay_tail_flags(counts: DataFrame, threshold_pct: int = 15) -> DataFrame:
    """Share of long delays per month and a flag when it is above the threshold."""
    return counts.select(
        "month_end",
        "orders",
        "tail_orders",
        pct(F.col("tail_orders"), F.col("orders")).alias("pct_tail"),
        F.coalesce(F.col("tail_orders") * 100 > F.col("orders") * threshold_pct, F.lit(False)).alias("flag"),
    )


def alert_delay_tail(m: Marketplace, days: int = 20, threshold_pct: int = 15) -> DataFrame:
    """Flag purchase months where more than `threshold_pct` % of delivered
    orders took `days` days or more."""
    o = m.delivered(F.col("delivered_ts").isNotNull()).select("purchase_ts", "delay_days")
    return delay_tail_flags(delay_tail_counts(o, days), threshold_pct).orderBy("month_end")


ALERT_DELAY_TAIL_SQL = with_typed(f"""
, s AS (
  SELECT month_end, count(*) AS orders, count(*) FILTER (WHERE delay_days >= 20) AS tail_orders
  FROM o WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL GROUP BY month_end
)
SELECT month_end, orders, tail_orders, {rdiv('tail_orders', 'orders', mult=100)} AS pct_tail,
       tail_orders * 100 > orders * 15 AS flag
FROM s ORDER BY month_end
""")


def alert_score_drop(m: Marketplace, drop: float = 0.3, current_days: int = 7,
                     baseline_days: int = 30) -> DataFrame:
    """Per purchase day, flag a recent mean score at least `drop` below the
    mean of the `baseline_days` days before the recent period.

    Scores are summed per day first; the two periods are range frames over
    the calendar day number, so days without scores add nothing. The window
    runs over one row per day.
    """
    o = m.orders().select("order_id", F.to_date("purchase_ts").alias("day"))
    daily = (
        m.review_scores.filter(F.col("score").isNotNull())
        .join(o, "order_id")
        .groupBy("day")
        .agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    order = Window.orderBy(F.unix_date("day"))
    recent = order.rangeBetween(-(current_days - 1), 0)
    base = order.rangeBetween(-(current_days - 1 + baseline_days), -current_days)
    w = daily.select(
        "day",
        F.sum("n").over(recent).alias("rn"),
        F.sum("s").over(recent).alias("rs"),
        F.coalesce(F.sum("n").over(base), F.lit(0)).alias("bn"),
        F.sum("s").over(base).alias("bs"),
    )
    # drop <= baseline - recent, as a fraction: num/den with den > 0.
    least = Fraction(str(drop))
    rs, rn, bs, bn = (F.col(c).cast(_WIDE) for c in ("rs", "rn", "bs", "bn"))
    lhs = (bs * rn - rs * bn) * F.lit(least.denominator)
    rhs = F.lit(least.numerator) * bn * rn
    flag = F.coalesce((bn > 0) & (rn > 0) & (lhs >= rhs), F.lit(False))
    recent_avg = double_ratio(F.col("rs"), F.col("rn"))
    base_avg = double_ratio(F.col("bs"), F.col("bn"))
    return w.select(
        "day",
        F.col("rn").cast("long").alias("recent_scores"),
        recent_avg.alias("recent_avg"),
        F.col("bn").cast("long").alias("baseline_scores"),
        base_avg.alias("baseline_avg"),
        (base_avg - recent_avg).alias("score_drop"),
        flag.alias("flag"),
    ).orderBy("day")


ALERT_SCORE_DROP_SQL = with_typed("""
, d AS (
  SELECT CAST(o.purchase_ts AS DATE) AS day, sum(r.score) AS s, count(*) AS n
  FROM r JOIN o USING (order_id) WHERE r.score IS NOT NULL GROUP BY 1
),
w AS (
  SELECT a.day,
    (SELECT sum(n) FROM d b WHERE b.day BETWEEN a.day - 6 AND a.day) AS rn,
    (SELECT sum(s) FROM d b WHERE b.day BETWEEN a.day - 6 AND a.day) AS rs,
    coalesce((SELECT sum(n) FROM d b WHERE b.day BETWEEN a.day - 36 AND a.day - 7), 0) AS bn,
    (SELECT sum(s) FROM d b WHERE b.day BETWEEN a.day - 36 AND a.day - 7) AS bs
  FROM d a
)
SELECT day, CAST(rn AS BIGINT) AS recent_scores, CAST(rs AS DOUBLE) / rn AS recent_avg,
       CAST(bn AS BIGINT) AS baseline_scores,
       CASE WHEN bn > 0 THEN CAST(bs AS DOUBLE) / bn END AS baseline_avg,
       CASE WHEN bn > 0 THEN CAST(bs AS DOUBLE) / bn END - CAST(rs AS DOUBLE) / rn AS score_drop,
       coalesce(bn > 0 AND rn > 0 AND (CAST(bs AS HUGEINT) * rn - CAST(rs AS HUGEINT) * bn) * 10 >= 3 * bn * rn, false) AS flag
FROM w ORDER BY day
""")


def alert_price_sentiment(fact: DataFrame) -> DataFrame:
    """Flag months where the mean item price and the negative share both rose
    from the previous calendar month.

    Lifts are exact differences of fractions; a month whose previous calendar
    month has no row gets NULL lifts and no flag. The window runs over one
    row per month.
    """
    g = monthly_parts(fact).select(
        "month_end", "price_sum", "price_n", "neg", (labeled()).alias("lab")
    )
    prev = Window.orderBy("month_end")
    w = g.select(
        "*",
        F.lag("month_end").over(prev).alias("p_month"),
        F.lag("price_sum").over(prev).alias("p_price_sum"),
        F.lag("price_n").over(prev).alias("p_price_n"),
        F.lag("neg").over(prev).alias("p_neg"),
        F.lag("lab").over(prev).alias("p_lab"),
    )
    adjacent = F.col("p_month") == F.last_day(F.add_months(F.col("month_end"), -1))
    ps, pn = F.col("price_sum"), F.col("price_n").cast(_WIDE)
    qs, qn = F.col("p_price_sum"), F.col("p_price_n").cast(_WIDE)
    price_ok = adjacent & (pn != 0) & (qn != 0) & ps.isNotNull() & qs.isNotNull()
    price_num = ps * qn - qs * pn
    price_den = pn * qn
    ng, lb = F.col("neg").cast(_WIDE), F.col("lab").cast(_WIDE)
    qg, ql = F.col("p_neg").cast(_WIDE), F.col("p_lab").cast(_WIDE)
    neg_ok = adjacent & (lb != 0) & (ql != 0)
    neg_num = ng * ql - qg * lb
    neg_den = lb * ql
    price_lift = F.when(price_ok, exact_ratio(price_num, price_den, num_scale=2, dtype="decimal(18,2)"))
    negative_lift = F.when(neg_ok, exact_ratio(neg_num, neg_den, multiplier=100, dtype="decimal(5,2)"))
    flag = F.coalesce(price_ok & neg_ok & (price_num > 0) & (neg_num > 0), F.lit(False))
    return w.select(
        "month_end",
        exact_ratio(F.col("price_sum"), F.col("price_n"), num_scale=2, dtype="decimal(18,2)").alias("avg_price"),
        price_lift.alias("price_lift"),
        pct(F.col("neg"), F.col("lab")).alias("pct_negative"),
        negative_lift.alias("negative_lift"),
        flag.alias("flag"),
    ).orderBy("month_end")


def alert_region_hotspot(fact: DataFrame, level: str = "state", min_orders: int = 30,
                         delay: float | None = None, negative_pct: float | None = None) -> DataFrame:
    """Flag states or cities whose mean delay and negative share both exceed their thresholds.

    `delay` is in days and `negative_pct` in percent. A threshold that isn't given is the same
    measure over all delivered orders, taken from the summed parts of all groups.
    """
    keys = ["uf"] if level == "state" else ["uf", "city"]
    g = regional_measures(fact, level)
    everything = Window.partitionBy()
    tot = g.select(
        "*",
        F.sum("delay_sum").over(everything).alias("t_delay_sum"),
        F.sum("delay_n").over(everything).alias("t_delay_n"),
        F.sum("neg").over(everything).alias("t_neg"),
        F.sum(labeled()).over(everything).alias("t_lab"),
    )
    ds, dn = F.col("delay_sum").cast(_WIDE), F.col("delay_n").cast(_WIDE)
    tds, tdn = F.col("t_delay_sum").cast(_WIDE), F.col("t_delay_n").cast(_WIDE)
    ng, lb = F.col("neg").cast(_WIDE), labeled().cast(_WIDE)
    tng, tlb = F.col("t_neg").cast(_WIDE), F.col("t_lab").cast(_WIDE)
    if delay is not None:
        tds, tdn = _fraction(Fraction(str(delay)))
    if negative_pct is not None:
        tng, tlb = _fraction(Fraction(str(negative_pct)) / 100)
    above_delay = (dn > 0) & (tdn > 0) & (ds * tdn > tds * dn)
    above_neg = (lb > 0) & (tlb > 0) & (ng * tlb > tng * lb)
    flag = F.coalesce((F.col("orders") >= min_orders) & above_delay & above_neg, F.lit(False))
    return tot.select(
        *keys,
        "orders",
        avg_delay().alias("avg_delay_days"),
        pct_negative().alias("pct_negative"),
        flag.alias("flag"),
    )
