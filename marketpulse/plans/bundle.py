"""Run the sixteen sales, basket, payment and review reports in one job.

The raw tables are staged once as Parquet with re-exported copies collapsed,
beside a table of revenue per order, so no report collapses copies or sums up
item rows again. Filters and column selection reach the staged tables. Each report is stored under
its own folder, and the result lists the stored reports with their row
counts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.plans import baskets, geo, payments, reviews, sales
from marketpulse.sources import tables as t
from marketpulse.sources.ingest import ORDER_KEYS, PAYMENT_KEYS, REVIEW_KEYS, Marketplace
from marketpulse.sources.store import publish_and_read

# Key columns whose equal rows are exact copies, per raw table.
_COPY_KEYS = {
    t.ORDERS: ORDER_KEYS,
    t.PAYMENTS: PAYMENT_KEYS,
    t.REVIEWS: REVIEW_KEYS,
}

REPORTS = (
    ("delivered_coverage", sales.delivered_coverage),
    ("total_sales", sales.total_sales),
    ("yearly_snapshot", sales.yearly_snapshot),
    ("quarterly_revenue", sales.quarterly_revenue),
    ("period_growth", sales.period_growth),
    ("payment_order_share", payments.payment_order_share),
    ("payment_revenue_share", payments.payment_revenue_share),
    ("single_installment_share", payments.single_installment_share),
    ("top_states", geo.top_states),
    ("single_item_orders", baskets.single_item_orders),
    ("single_item_customers", baskets.single_item_customers),
    ("categories_above_average", sales.categories_above_average),
    ("worst_review_month", reviews.worst_review_month),
    ("monthly_review_score", reviews.monthly_review_score),
    ("score_by_delay_bin", reviews.score_by_delay_bin),
    ("delay_score_correlation", reviews.delay_score_correlation),
)


def stage_tables(spark: SparkSession, m: Marketplace, out_dir: str) -> Marketplace:
    """Write the raw tables without copies, and the revenue per order; a Marketplace over them."""
    staged = {}
    for name, df in m.raw.items():
        keys = _COPY_KEYS.get(name)
        staged[name] = publish_and_read(spark, df.dropDuplicates(list(keys)) if keys else df, f"{out_dir}/{name}")
    once = Marketplace(staged, collapsed=True)
    return replace(once, revenue=publish_and_read(spark, once.order_revenue, f"{out_dir}/order_revenue"))


def run_report_bundle(spark: SparkSession, m: Marketplace, out_dir: str, reports=REPORTS) -> DataFrame:
    """Store every report under `out_dir/reports/<name>`; list them with row counts."""
    staged = stage_tables(spark, m, f"{out_dir}/staged")
    listing = None
    for name, report in reports:
        path = f"{out_dir}/reports/{name}"
        report(staged).write.mode("overwrite").parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        listing = row if listing is None else listing.unionByName(row)
    return listing
