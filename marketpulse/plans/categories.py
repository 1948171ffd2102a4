"""Reports on product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.numeric import double_ratio
from marketpulse.plans.analyses import is_delivered, labeled, parts
from marketpulse.sources.ingest import Marketplace


def category_review_score(m: Marketplace, fact: DataFrame) -> DataFrame:
    """Mean review score and share of negative reviews per category of delivered orders.

    An order counts once, in full, in each category that it has an item of. Items of
    unknown products are ignored; a product without a category belongs to NULL.
    """
    products = m.products.select("product_id", "product_category_name")
    # Repeated products of an order go before the join, so a best-seller's rows are fewer there.
    in_category = (
        m.items.select("order_id", "product_id").distinct()
        .join(products, "product_id").select("order_id", "product_category_name").distinct()
    )
    sums = fact.filter(is_delivered()).join(in_category, "order_id").groupBy("product_category_name").agg(*parts())
    return sums.select(
        "product_category_name", "orders", "reviews",
        double_ratio(F.col("score_sum"), F.col("score_count")).alias("avg_score"),
        labeled().alias("labeled_reviews"),
        double_ratio(F.col("neg") * 100, labeled()).alias("pct_negative"),
    )
