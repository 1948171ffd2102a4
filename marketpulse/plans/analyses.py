"""Cross-analyses over the order fact: sentiment against delivery, payment,
installments, price and region, plus the dashboard panels and scorecards.

Every analysis is one groupBy over the additive columns of the order fact
followed by ratios of the summed parts. Overall values for shifts and
thresholds come from a window over the few aggregated groups, never from a
second pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import DELAY_EDGES, delay_bin, delay_bin_order, month_end
from marketpulse.functions.numeric import double_ratio, exact_ratio, mean_of_counts, money_mean, money_pct, pct, to_money
from marketpulse.plans.reference_sql import rdiv, with_typed

# Installment bands: upper bounds (exclusive) and labels; the last is open.
INSTALLMENT_EDGES = (2, 4, 7)

def is_delivered() -> Column:
    """Fact rows of delivered orders."""
    return F.col("order_status") == "delivered"


def parts() -> list[Column]:
    """Summed parts that every measure below is built from."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("delay_days").alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        F.count_if("on_time").alias("on_time_n"),
        F.count("on_time").alias("timed_n"),
        F.count_if(F.col("delay_days") >= 20).alias("tail_n"),
        F.sum("review_count").alias("reviews"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_count").alias("score_count"),
        F.sum("negative_count").alias("neg"),
        F.sum("neutral_count").alias("neu"),
        F.sum("positive_count").alias("pos"),
        F.sum("revenue_brl").alias("sales"),
        F.count("revenue_brl").alias("sales_n"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_n"),
    ]


def labeled() -> Column:
    return F.col("neg") + F.col("neu") + F.col("pos")


def avg_delay() -> Column:
    return mean_of_counts(F.col("delay_sum"), F.col("delay_n"), "decimal(9,2)")


def pct_on_time() -> Column:
    return pct(F.col("on_time_n"), F.col("timed_n"))


def avg_score() -> Column:
    return mean_of_counts(F.col("score_sum"), F.col("score_count"), "decimal(4,2)")


def avg_sentiment() -> Column:
    return double_ratio(F.col("pos") - F.col("neg"), labeled())


def pct_negative() -> Column:
    return pct(F.col("neg"), labeled())


def score_shift(total_sum: Column, total_count: Column) -> Column:
    """Group mean score minus the overall mean, exact before rounding."""
    s, n = F.col("score_sum").cast("decimal(38,0)"), F.col("score_count").cast("decimal(38,0)")
    ts, tn = total_sum.cast("decimal(38,0)"), total_count.cast("decimal(38,0)")
    return F.when((n != 0) & (tn != 0), exact_ratio(s * tn - ts * n, n * tn, dtype="decimal(4,2)"))


def sentiment_by_delivery(fact: DataFrame) -> DataFrame:
    """Delay, on-time share, review score and sentiment of delivered orders by
    customer state, by carrier and by purchase month (yyyy-MM), in one pass.

    The three groupings run as grouping sets over one scan of the fact;
    `dimension` names the grouping and `dim_value` holds the group's value.
    """
    f = fact.filter(is_delivered()).select(
        "*", F.date_format("purchase_ts", "yyyy-MM").alias("month")
    )
    g = f.groupingSets([["uf"], ["carrier"], ["month"]], "uf", "carrier", "month").agg(
        F.grouping_id("uf", "carrier", "month").alias("gid"), *parts()
    )
    dimension = F.when(F.col("gid") == 3, "state").when(F.col("gid") == 5, "carrier").otherwise("month")
    value = F.when(F.col("gid") == 3, F.col("uf")).when(F.col("gid") == 5, F.col("carrier")).otherwise(F.col("month"))
    return g.select(
        dimension.alias("dimension"),
        value.alias("dim_value"),
        "orders",
        avg_delay().alias("avg_delay_days"),
        pct_on_time().alias("pct_on_time"),
        F.col("reviews"),
        avg_score().alias("avg_score"),
        avg_sentiment().alias("avg_sentiment"),
        pct_negative().alias("pct_negative"),
    )


def _review_measures(grouped: DataFrame, key: str) -> DataFrame:
    everything = Window.partitionBy()
    return grouped.select(
        key,
        "orders",
        "reviews",
        avg_score().alias("avg_score"),
        score_shift(F.sum("score_sum").over(everything), F.sum("score_count").over(everything)).alias(
            "score_shift"
        ),
        avg_sentiment().alias("avg_sentiment"),
        pct_negative().alias("pct_negative"),
    )


def sentiment_by_payment_type(fact: DataFrame) -> DataFrame:
    """Review measures per primary payment type, with the score's shift from
    the mean over all delivered orders with a known type."""
    f = fact.filter(is_delivered() & F.col("primary_payment_type").isNotNull())
    return _review_measures(f.groupBy("primary_payment_type").agg(*parts()), "primary_payment_type")


def installment_band(n: Column, edges=INSTALLMENT_EDGES) -> Column:
    """'up to 1', '2-3', '4-6', '7+' by default; NULL stays NULL."""
    expr = F.when(n < edges[0], f"up to {edges[0] - 1}")
    for low, high in zip(edges, edges[1:]):
        expr = expr.when(n < high, f"{low}-{high - 1}")
    return F.when(n.isNotNull(), expr.otherwise(f"{edges[-1]}+"))


def _band_order(n: Column, edges=INSTALLMENT_EDGES) -> Column:
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(n < edge, i) if expr is None else expr.when(n < edge, i)
    return F.when(n.isNotNull(), expr.otherwise(len(edges))).otherwise(len(edges) + 1)


def sentiment_by_installments(fact: DataFrame, edges=INSTALLMENT_EDGES) -> DataFrame:
    """Review measures by installment depth of delivered, paid orders."""
    paid = F.col("primary_payment_type").isNotNull() | F.col("max_installments").isNotNull()
    f = fact.filter(is_delivered() & paid).select(
        "*",
        installment_band(F.col("max_installments"), edges).alias("installment_band"),
        _band_order(F.col("max_installments"), edges).alias("bin_pos"),
    )
    return _ordered_bands(f.groupBy("installment_band", "bin_pos").agg(*parts()))


def _ordered_bands(g: DataFrame) -> DataFrame:
    everything = Window.partitionBy()
    return g.select(
        "installment_band",
        "orders",
        "reviews",
        avg_score().alias("avg_score"),
        score_shift(F.sum("score_sum").over(everything), F.sum("score_count").over(everything)).alias(
            "score_shift"
        ),
        avg_sentiment().alias("avg_sentiment"),
        pct_negative().alias("pct_negative"),
        "bin_pos",
    ).orderBy("bin_pos").drop("bin_pos")


def delay_rating_impact(fact: DataFrame, days: int = 20) -> DataFrame:
    """True mean score of deliveries under `days` against `days` or more."""
    f = fact.filter(is_delivered() & F.col("delay_days").isNotNull())
    below = F.col("delay_days") < days

    def side(cond: Column, name: str) -> list[Column]:
        return [
            F.count_if(cond).alias(f"orders_{name}"),
            F.sum(F.when(cond, F.col("score_count"))).alias(f"scores_{name}"),
            F.sum(F.when(cond, F.col("score_sum"))).alias(f"sum_{name}"),
        ]

    g = f.agg(*side(below, "below"), *side(~below, "above"))
    sb, nb = F.col("sum_below").cast("decimal(38,0)"), F.col("scores_below").cast("decimal(38,0)")
    sa, na = F.col("sum_above").cast("decimal(38,0)"), F.col("scores_above").cast("decimal(38,0)")
    drop = F.when((nb != 0) & (na != 0), exact_ratio(sb * na - sa * nb, nb * na, dtype="decimal(4,2)"))
    return g.select(
        "orders_below",
        F.coalesce(F.col("scores_below"), F.lit(0).cast("long")).alias("scores_below"),
        mean_of_counts(F.col("sum_below"), F.col("scores_below"), "decimal(4,2)").alias("avg_score_below"),
        "orders_above",
        F.coalesce(F.col("scores_above"), F.lit(0).cast("long")).alias("scores_above"),
        mean_of_counts(F.col("sum_above"), F.col("scores_above"), "decimal(4,2)").alias("avg_score_above"),
        drop.alias("score_drop"),
    )


def regional_measures(fact: DataFrame, level: str) -> DataFrame:
    """Orders, mean delay and negative share of delivered orders per state
    (`level='state'`) or per (state, city) (`level='city'`), NULL areas left out."""
    keys = ["uf"] if level == "state" else ["uf", "city"]
    cond = is_delivered()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return fact.filter(cond).groupBy(*keys).agg(*parts())


def regional_risk_rank(fact: DataFrame, level: str = "state", min_orders: int = 30, k: int = 10) -> DataFrame:
    """Rank areas by the sum of their ranks on mean delay and on negative share.

    Both ranks count from the highest value, share ranks on ties and put
    NULL last. Areas need at least `min_orders` delivered orders.
    """
    keys = ["uf"] if level == "state" else ["uf", "city"]
    g = regional_measures(fact, level).filter(F.col("orders") >= min_orders)
    delay_raw = double_ratio(F.col("delay_sum"), F.col("delay_n"))
    neg_raw = double_ratio(F.col("neg"), labeled())
    everything = Window.partitionBy()
    ranked = g.select(
        *keys, "orders", "delay_sum", "delay_n", "neg", "neu", "pos",
        F.rank().over(everything.orderBy(delay_raw.desc_nulls_last())).alias("delay_rank"),
        F.rank().over(everything.orderBy(neg_raw.desc_nulls_last())).alias("negative_rank"),
    )
    return (
        ranked.select(
            *keys,
            "orders",
            avg_delay().alias("avg_delay_days"),
            pct_negative().alias("pct_negative"),
            F.col("delay_rank").cast("int").alias("delay_rank"),
            F.col("negative_rank").cast("int").alias("negative_rank"),
            (F.col("delay_rank") + F.col("negative_rank")).cast("int").alias("risk_score"),
        )
        .orderBy("risk_score", *[F.col(c).asc() for c in keys])
        .limit(k)
    )


def price_score_trend(fact: DataFrame) -> DataFrame:
    """Mean item price (without freight) beside review score and negative share,
    per purchase month of delivered orders."""
    g = monthly_parts(fact)
    return g.select(
        "month_end",
        money_mean(F.col("price_sum"), F.col("price_n")).alias("avg_price"),
        "reviews",
        avg_score().alias("avg_score"),
        pct_negative().alias("pct_negative"),
    ).orderBy("month_end")


def monthly_parts(fact: DataFrame) -> DataFrame:
    """Summed parts of delivered orders per purchase month."""
    f = fact.filter(is_delivered()).withColumn("month_end", month_end(F.col("purchase_ts")))
    return f.groupBy("month_end").agg(*parts())


def monthly_kpi_panel(fact: DataFrame) -> DataFrame:
    """Core delivery, sales, payment and review KPIs per purchase month.

    Delivery, sales and payment measures cover delivered orders; the review
    score covers every order of the month, whatever its status.
    """
    f = fact.withColumn("month_end", month_end(F.col("purchase_ts")))
    d = is_delivered()
    g = f.groupBy("month_end").agg(
        F.count_if(d).alias("delivered_orders"),
        F.sum(F.when(d, F.col("revenue_brl"))).alias("sales"),
        F.count(F.when(d, F.col("revenue_brl"))).alias("sales_n"),
        F.count_if(d & F.col("on_time")).alias("on_time_n"),
        F.count(F.when(d, F.col("on_time"))).alias("timed_n"),
        F.sum(F.when(d, F.col("delay_days"))).alias("delay_sum"),
        F.count(F.when(d, F.col("delay_days"))).alias("delay_n"),
        F.count_if(d & (F.col("primary_payment_type") == "credit_card")).alias("card_n"),
        F.count(F.when(d, F.col("primary_payment_type"))).alias("paid_n"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_count").alias("score_count"),
    )
    return g.select(
        "month_end",
        "delivered_orders",
        to_money(F.col("sales")).alias("sales_brl"),
        money_mean(F.col("sales"), F.col("sales_n")).alias("aov_brl"),
        pct_on_time().alias("pct_on_time"),
        avg_delay().alias("avg_delay_days"),
        pct(F.col("card_n"), F.col("paid_n")).alias("pct_credit_card"),
        avg_score().alias("avg_review_score"),
    ).orderBy("month_end")


def state_scorecard(fact: DataFrame) -> DataFrame:
    """Sales, share, delivery timing, review score and negative share per state."""
    g = fact.filter(is_delivered()).groupBy("uf").agg(*parts())
    total = F.sum("sales").over(Window.partitionBy())
    return g.select(
        "uf",
        "orders",
        to_money(F.col("sales")).alias("sales_brl"),
        money_pct(F.col("sales"), total).alias("pct_of_sales"),
        avg_delay().alias("avg_delay_days"),
        pct_on_time().alias("pct_on_time"),
        avg_score().alias("avg_score"),
        pct_negative().alias("pct_negative"),
    ).orderBy(F.col("sales_brl").desc_nulls_last(), F.col("uf").asc_nulls_last())


def carrier_scorecard(fact: DataFrame) -> DataFrame:
    """Delivered orders, delay, on-time share, long-delay share and score per carrier."""
    g = fact.filter(is_delivered()).groupBy("carrier").agg(*parts())
    return g.select(
        "carrier",
        "orders",
        avg_delay().alias("avg_delay_days"),
        pct_on_time().alias("pct_on_time"),
        pct(F.col("tail_n"), F.col("delay_n")).alias("pct_tail"),
        avg_score().alias("avg_score"),
    ).orderBy(F.col("orders").desc(), F.col("carrier").asc_nulls_last())


def sentiment_by_delay_bin(fact: DataFrame, edges=DELAY_EDGES) -> DataFrame:
    """Star score and text sentiment per delivery-delay bin of delivered orders."""
    f = fact.filter(is_delivered() & F.col("delay_days").isNotNull()).select(
        "*",
        delay_bin(F.col("delay_days"), edges).alias("delay_bin"),
        delay_bin_order(F.col("delay_days"), edges).alias("bin_pos"),
    )
    g = f.groupBy("delay_bin", "bin_pos").agg(*parts())
    return g.select(
        "delay_bin",
        "orders",
        avg_score().alias("avg_score"),
        labeled().alias("labeled_reviews"),
        avg_sentiment().alias("avg_sentiment"),
        pct_negative().alias("pct_negative"),
        "bin_pos",
    ).orderBy("bin_pos").drop("bin_pos")


# The order fact without sentiment columns, as SQL common table expressions.
_FACT_CTES = """
, rs AS (SELECT order_id, sum(score) AS score_sum, count(score) AS score_count FROM r GROUP BY order_id),
f AS (
  SELECT o.*, rev.revenue_brl, ps.primary_payment_type,
         rs.score_sum, coalesce(rs.score_count, 0) AS score_count
  FROM o LEFT JOIN rev USING (order_id) LEFT JOIN ps USING (order_id) LEFT JOIN rs USING (order_id)
)
"""

_D = "order_status = 'delivered'"

MONTHLY_KPI_PANEL_SQL = with_typed(_FACT_CTES + f"""
SELECT month_end,
  count(*) FILTER (WHERE {_D}) AS delivered_orders,
  CAST(sum(revenue_brl) FILTER (WHERE {_D}) AS DECIMAL(18,2)) AS sales_brl,
  {rdiv(f'sum(revenue_brl) FILTER (WHERE {_D})', f'count(revenue_brl) FILTER (WHERE {_D})',
        num_scale=2, dtype='DECIMAL(18,2)')} AS aov_brl,
  {rdiv(f'count(*) FILTER (WHERE {_D} AND on_time)', f'count(on_time) FILTER (WHERE {_D})', mult=100)} AS pct_on_time,
  {rdiv(f'sum(delay_days) FILTER (WHERE {_D})', f'count(delay_days) FILTER (WHERE {_D})',
        dtype='DECIMAL(9,2)')} AS avg_delay_days,
  {rdiv(f"count(*) FILTER (WHERE {_D} AND primary_payment_type = 'credit_card')",
        f'count(primary_payment_type) FILTER (WHERE {_D})', mult=100)} AS pct_credit_card,
  {rdiv('sum(score_sum)', 'sum(score_count)', dtype='DECIMAL(4,2)')} AS avg_review_score
FROM f GROUP BY month_end ORDER BY month_end
""")

CARRIER_SCORECARD_SQL = with_typed(_FACT_CTES + f"""
SELECT carrier, count(*) AS orders,
  {rdiv('sum(delay_days)', 'count(delay_days)', dtype='DECIMAL(9,2)')} AS avg_delay_days,
  {rdiv('count(*) FILTER (WHERE on_time)', 'count(on_time)', mult=100)} AS pct_on_time,
  {rdiv('count(*) FILTER (WHERE delay_days >= 20)', 'count(delay_days)', mult=100)} AS pct_tail,
  {rdiv('sum(score_sum)', 'sum(score_count)', dtype='DECIMAL(4,2)')} AS avg_score
FROM f WHERE {_D}
GROUP BY carrier ORDER BY orders DESC, carrier ASC NULLS LAST
""")

DELAY_RATING_IMPACT_SQL = with_typed(_FACT_CTES + f"""
, g AS (
  SELECT count(*) FILTER (WHERE delay_days < 20) AS ob,
         sum(score_count) FILTER (WHERE delay_days < 20) AS nb,
         sum(score_sum) FILTER (WHERE delay_days < 20) AS sb,
         count(*) FILTER (WHERE delay_days >= 20) AS oa,
         sum(score_count) FILTER (WHERE delay_days >= 20) AS na,
         sum(score_sum) FILTER (WHERE delay_days >= 20) AS sa
  FROM f WHERE {_D} AND delay_days IS NOT NULL
)
SELECT ob AS orders_below, coalesce(nb, 0) AS scores_below,
       {rdiv('sb', 'nb', dtype='DECIMAL(4,2)')} AS avg_score_below,
       oa AS orders_above, coalesce(na, 0) AS scores_above,
       {rdiv('sa', 'na', dtype='DECIMAL(4,2)')} AS avg_score_above,
       CASE WHEN nb <> 0 AND na <> 0 THEN {rdiv('sb * na - sa * nb', 'nb * na', dtype='DECIMAL(4,2)')} END AS score_drop
FROM g
""")

# Delivered orders with their reviews, labels and prices. The labels are a view `review_labels` with the
# order_id and sentiment_label of each labeled review, as no SQL can state what a text model answers.
_LABELED_CTES = """
, rs AS (
  SELECT order_id, count(*) AS reviews, sum(score) AS score_sum, count(score) AS score_count FROM r GROUP BY order_id
),
l AS (
  SELECT order_id, count(*) FILTER (WHERE sentiment_label = 'negative') AS neg,
         count(*) FILTER (WHERE sentiment_label = 'positive') AS pos, count(sentiment_label) AS labeled
  FROM review_labels GROUP BY order_id
),
it AS (SELECT order_id, sum(price) AS price_sum, count(price) AS price_n FROM i GROUP BY order_id),
d AS (
  SELECT o.*, uf, city, primary_payment_type, max_installments, ps.order_id IS NOT NULL AS paid, price_sum, price_n,
         coalesce(reviews, 0) AS reviews, coalesce(score_sum, 0) AS score_sum, coalesce(score_count, 0) AS score_count,
         coalesce(neg, 0) AS neg, coalesce(pos, 0) AS pos, coalesce(labeled, 0) AS labeled
  FROM o LEFT JOIN c USING (customer_id) LEFT JOIN ps USING (order_id) LEFT JOIN rs USING (order_id)
    LEFT JOIN l USING (order_id) LEFT JOIN it USING (order_id)
  WHERE order_status = 'delivered'
)
"""
_AVG_SCORE = rdiv("sum(score_sum)", "sum(score_count)", dtype="DECIMAL(4,2)") + " AS avg_score"
_AVG_DELAY = rdiv("sum(delay_days)", "count(delay_days)", dtype="DECIMAL(9,2)") + " AS avg_delay_days"
_PCT_NEGATIVE = rdiv("sum(neg)", "sum(labeled)", mult=100) + " AS pct_negative"
_AVG_SENTIMENT = "CASE WHEN sum(labeled) > 0 THEN CAST(sum(pos) - sum(neg) AS DOUBLE) / sum(labeled) END AS avg_sentiment"

SENTIMENT_BY_DELIVERY_SQL = with_typed(_LABELED_CTES + f"""
SELECT dimension, dim_value, count(*) AS orders, {_AVG_DELAY},
       {rdiv('count(*) FILTER (WHERE on_time)', 'count(on_time)', mult=100)} AS pct_on_time,
       CAST(sum(reviews) AS BIGINT) AS reviews, {_AVG_SCORE}, {_AVG_SENTIMENT}, {_PCT_NEGATIVE}
FROM (
  SELECT 'state' AS dimension, uf AS dim_value, * FROM d UNION ALL
  SELECT 'carrier', carrier, * FROM d UNION ALL
  SELECT 'month', strftime(purchase_ts, '%Y-%m'), * FROM d
) GROUP BY ALL
""")


def _score_by_sql(group: str, scope: str) -> str:
    """Review measures of the delivered orders in `scope`, by the column `group` of x."""
    shift = rdiv("sum(score_sum) * any_value(tn) - any_value(ts) * sum(score_count)", "sum(score_count) * any_value(tn)",
                 dtype="DECIMAL(4,2)")
    return with_typed(_LABELED_CTES + f"""
, x AS (
  SELECT *, CASE WHEN max_installments <= 1 THEN 'up to 1' WHEN max_installments <= 3 THEN '2-3'
                 WHEN max_installments <= 6 THEN '4-6' WHEN max_installments > 6 THEN '7+' END AS installment_band
  FROM d WHERE {scope}
)
SELECT {group}, count(*) AS orders, CAST(sum(reviews) AS BIGINT) AS reviews, {_AVG_SCORE},
       {shift} AS score_shift, {_AVG_SENTIMENT}, {_PCT_NEGATIVE}
FROM x, (SELECT sum(score_sum) AS ts, sum(score_count) AS tn FROM x)
GROUP BY {group}
""")


SENTIMENT_BY_PAYMENT_TYPE_SQL = _score_by_sql("primary_payment_type", "primary_payment_type IS NOT NULL")
SENTIMENT_BY_INSTALLMENTS_SQL = _score_by_sql("installment_band", "paid")

SENTIMENT_BY_DELAY_BIN_SQL = with_typed(_LABELED_CTES + f"""
SELECT CASE WHEN delay_days < 5 THEN '0-4' WHEN delay_days < 10 THEN '5-9' WHEN delay_days < 15 THEN '10-14'
            WHEN delay_days < 20 THEN '15-19' ELSE '20+' END AS delay_bin,
       count(*) AS orders, {_AVG_SCORE}, CAST(sum(labeled) AS BIGINT) AS labeled_reviews, {_AVG_SENTIMENT}, {_PCT_NEGATIVE}
FROM d WHERE delay_days IS NOT NULL GROUP BY delay_bin
""")

PRICE_SCORE_TREND_SQL = with_typed(_LABELED_CTES + f"""
SELECT month_end, {rdiv('sum(price_sum)', 'sum(price_n)', num_scale=2, dtype='DECIMAL(18,2)')} AS avg_price,
       CAST(sum(reviews) AS BIGINT) AS reviews, {_AVG_SCORE}, {_PCT_NEGATIVE}
FROM d GROUP BY month_end ORDER BY month_end
""")

ALERT_PRICE_SENTIMENT_SQL = with_typed(_LABELED_CTES + f"""
, g AS (
  SELECT month_end, sum(price_sum) AS price, sum(price_n) AS n, sum(neg) AS neg, sum(labeled) AS labeled FROM d GROUP BY month_end
),
w AS (
  SELECT g.*, g.price * b.n - b.price * g.n AS price_top, g.n * b.n AS price_bottom,
         g.neg * b.labeled - b.neg * g.labeled AS neg_top, g.labeled * b.labeled AS neg_bottom
  FROM g LEFT JOIN g b ON b.month_end = last_day(g.month_end - INTERVAL 1 MONTH)
)
SELECT month_end, {rdiv('price', 'n', num_scale=2, dtype='DECIMAL(18,2)')} AS avg_price,
       {rdiv('price_top', 'price_bottom', num_scale=2, dtype='DECIMAL(18,2)')} AS price_lift,
       {rdiv('neg', 'labeled', mult=100)} AS pct_negative, {rdiv('neg_top', 'neg_bottom', mult=100)} AS negative_lift,
       coalesce(price_bottom > 0 AND neg_bottom > 0 AND price_top > 0 AND neg_top > 0, false) AS flag
FROM w ORDER BY month_end
""")


def _regions_sql(body: str) -> str:
    return with_typed(_LABELED_CTES + f"""
, g AS (
  SELECT uf, city, count(*) AS orders, {_AVG_DELAY}, {_PCT_NEGATIVE},
         CAST(sum(delay_days) AS DOUBLE) / nullif(count(delay_days), 0) AS delay,
         CAST(sum(neg) AS DOUBLE) / nullif(sum(labeled), 0) AS negative
  FROM d WHERE uf IS NOT NULL AND city IS NOT NULL GROUP BY uf, city
)
{body}
""")


REGIONAL_RISK_RANK_CITIES_SQL = _regions_sql("""
SELECT uf, city, orders, avg_delay_days, pct_negative, CAST(delay_rank AS INTEGER), CAST(negative_rank AS INTEGER),
       CAST(delay_rank + negative_rank AS INTEGER) AS risk_score
FROM (
  SELECT *, rank() OVER (ORDER BY delay DESC NULLS LAST) AS delay_rank, rank() OVER (ORDER BY negative DESC NULLS LAST) AS negative_rank
  FROM g WHERE orders >= 30
) ORDER BY risk_score, uf, city LIMIT 10
""")

ALERT_REGION_HOTSPOT_CITIES_SQL = _regions_sql("""
SELECT uf, city, orders, avg_delay_days, pct_negative,
       coalesce(orders >= 30 AND delay > all_delay AND negative > all_negative, false) AS flag
FROM g, (
  SELECT CAST(sum(delay_days) AS DOUBLE) / count(delay_days) AS all_delay, CAST(sum(neg) AS DOUBLE) / sum(labeled) AS all_negative
  FROM d WHERE uf IS NOT NULL AND city IS NOT NULL
)
""")
