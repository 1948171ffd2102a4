"""Landing the CSV exports: typed tables as SQL views, and a profile of all their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators.views import order_revenue, payment_summary
from marketpulse.sources import tables as t
from marketpulse.sources.csv import export_table, load_export
from marketpulse.sources.ingest import ORDER_COLUMNS, typed_customers, typed_items, typed_orders, typed_payments, typed_products, typed_reviews

#: The raw table behind each view, and how the view is made of it.
VIEWS = {
    "v_orders": (t.ORDERS, lambda raw: typed_orders(raw).select(*ORDER_COLUMNS)),
    "v_order_items": (t.ITEMS, typed_items),
    "v_order_revenue": (t.ITEMS, order_revenue),
    "v_payments": (t.PAYMENTS, lambda raw: payment_summary(typed_payments(raw))),
    "v_products": (t.PRODUCTS, typed_products),
    "v_customers": (t.CUSTOMERS, typed_customers),
    "stg_order_reviews": (t.REVIEWS, typed_reviews),
}


def export_tables(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the raw tables of `root` as CSV exports, `<out_dir>/<table>.csv`."""
    for name in t.RAW_TABLES:
        export_table(t.read_table(spark, root, name), f"{out_dir}/{name}.csv")


def publish_views(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Load the CSV exports in `csv_dir` and register every view of VIEWS, for SQL to query by name."""
    views = {}
    for view, (table, build) in VIEWS.items():
        views[view] = build(load_export(spark, f"{csv_dir}/{table}.csv", t.RAW_SCHEMAS[table]))
        views[view].createOrReplaceTempView(view)
    return views


def profile(views: dict[str, DataFrame]) -> DataFrame:
    """One row per view and column: rows, values, distinct values and, for text, characters.

    Each view is read once. Its columns are turned into rows of name and value and counted by value first,
    so a value that fills a column is one row when it is shuffled. A column without rows gets zeros.
    """
    def values(view: str, df: DataFrame) -> DataFrame:
        cells = df.select(F.explode(F.array(*(
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                     F.lit(f.dataType == T.StringType()).alias("is_text")) for f in df.schema.fields))).alias("cell"))
        counted = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select("cell.*", "n")
        names = df.sparkSession.createDataFrame(
            [(f.name, None, f.dataType == T.StringType(), 0) for f in df.schema.fields], counted.schema)
        return counted.unionByName(names).select(F.lit(view).alias("view_name"), "*")

    cells = reduce(DataFrame.unionByName, (values(view, df) for view, df in views.items()))
    filled = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    characters = F.coalesce(F.sum(F.char_length("value") * F.col("n")), F.lit(0))
    return cells.groupBy("view_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(filled).alias("filled_count"), F.count("value").alias("distinct_count"),
        F.when(F.first("is_text"), characters).alias("char_count"))
