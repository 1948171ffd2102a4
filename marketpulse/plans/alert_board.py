"""The monthly risk alerts of every customer state, carrier and seller."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.numeric import double_ratio
from marketpulse.sources.ingest import Marketplace

DIMENSIONS = ("state", "carrier", "seller")

_WIDE = "decimal(38,0)"


def order_sellers(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """`sellers` per order: an array with each distinct seller of its items, as structs so that an unknown one counts too."""
    keys = ["order_id", "order_item_id"]
    known = items.select(*keys).join(sellers.select(*keys, "seller_id"), keys, "left")
    return known.groupBy("order_id").agg(F.collect_set(F.struct("seller_id")).alias("sellers"))


def risk_alert_board(
    m: Marketplace, fact: DataFrame, sellers: DataFrame, *, dimensions: Sequence[str] = DIMENSIONS,
    tail_days: int = 20, tail_pct: float = 15, drop: float = 0.3, baseline_days: int = 30,
) -> DataFrame:
    """One row per slice value and month of purchase with orders, with three alerts.

    delay_flag: over `tail_pct` percent of the delivered orders took `tail_days` or more. score_flag: the mean
    review score is at least `drop` below that of the `baseline_days` days before the month. price_flag: the mean item price and
    the share of negative reviews both rose from the calendar month before. Comparisons are exact.
    Without evidence a value is NULL and its flag false.

    An order counts in full for each of its sellers. Orders are summed per slice value and day
    first; each day then joins its own month and those whose baseline it belongs to.
    """
    def value(name: str, of: Column) -> Column:
        return F.struct(F.lit(name).alias("dimension"), of.alias("dim_value"))

    slices = {"state": F.array(value("state", F.col("uf"))), "carrier": F.array(value("carrier", F.col("carrier")))}
    if "seller" in dimensions:
        fact = fact.join(order_sellers(m.items, sellers), "order_id", "left")
        # An order without items has no seller.
        own = F.transform("sellers", lambda x: value("seller", x["seller_id"]))
        slices["seller"] = F.coalesce(own, F.slice(slices["state"], 1, 0))
    values = F.concat(*(slices[name] for name in dimensions))
    delivered = F.col("order_status") == "delivered"
    timed = delivered & F.col("delay_days").isNotNull()

    def of_delivered(value: Column) -> Column:
        return F.sum(F.when(delivered, value))

    daily = fact.select("*", F.explode(values).alias("slice")).groupBy("slice", F.to_date("purchase_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(timed).alias("timed"),
        F.count_if(timed & (F.col("delay_days") >= tail_days)).alias("tail"),
        F.sum("score_sum").alias("score"), F.sum("score_count").alias("score_n"),
        of_delivered(F.col("price_sum")).alias("price"), of_delivered(F.col("price_count")).alias("price_n"),
        of_delivered(F.col("negative_count")).alias("negative"),
        of_delivered(F.col("negative_count") + F.col("neutral_count") + F.col("positive_count")).alias("labeled"))

    measures = [x for x in daily.columns if x not in ("slice", "day")]
    own = daily.select("slice", F.last_day("day").alias("month_end"), *measures)
    later, last = F.add_months(F.trunc("day", "MM"), 1), F.date_add("day", baseline_days)
    months = F.when(later <= last, F.sequence(later, last, F.expr("INTERVAL 1 MONTH")))
    baseline = daily.filter("score_n > 0").select("slice", "score", "score_n", F.explode(months).alias("month")).select(
        "slice", F.last_day("month").alias("month_end"), F.col("score").alias("base"), F.col("score_n").alias("base_n"))
    monthly = own.unionByName(baseline, allowMissingColumns=True).groupBy("slice", "month_end").agg(
        *(F.sum(name).alias(name) for name in (*measures, "base", "base_n"))).filter("orders > 0")

    before = Window.partitionBy("slice").orderBy("month_end")
    previous = F.lag(F.struct("month_end", "price", "price_n", "negative", "labeled")).over(before)
    rows = monthly.withColumn("previous", previous)
    adjacent = F.col("previous.month_end") == F.last_day(F.add_months("month_end", -1))

    def rose(part: str, whole: str, scale: int = 0) -> Column:
        """Whether part / whole is larger than in the month before."""
        def exact(name: str, digits: int = 0) -> Column:
            return (F.col(name) * 10**digits).cast(_WIDE)

        both = (F.col(whole) > 0) & (F.col(f"previous.{whole}") > 0)
        return both & (exact(part, scale) * exact(f"previous.{whole}") > exact(f"previous.{part}", scale) * exact(whole))

    least, most = Fraction(str(drop)), Fraction(str(tail_pct))
    score, score_n, base, base_n = (F.col(x).cast(_WIDE) for x in ("score", "score_n", "base", "base_n"))
    dropped = (score_n > 0) & (base_n > 0) & (
        (base * score_n - score * base_n) * least.denominator >= F.lit(least.numerator) * base_n * score_n)
    flags = {
        "delay_flag": F.col("tail") * 100 * most.denominator > F.col("timed") * most.numerator,
        "score_flag": dropped,
        "price_flag": adjacent & rose("price", "price_n", scale=2) & rose("negative", "labeled"),
    }
    flag = {name: F.coalesce(value, F.lit(False)).alias(name) for name, value in flags.items()}
    return rows.select(
        "slice.dimension", "slice.dim_value", "month_end",
        double_ratio(F.col("tail") * 100, F.col("timed")).alias("pct_tail"), flag["delay_flag"],
        double_ratio(F.col("score"), F.col("score_n")).alias("avg_score"),
        double_ratio(F.col("base"), F.col("base_n")).alias("baseline_score"), flag["score_flag"],
        double_ratio(F.col("price"), F.col("price_n")).alias("avg_price"),
        double_ratio(F.col("negative") * 100, F.col("labeled")).alias("pct_negative"), flag["price_flag"])
