"""Raw marketplace tables: names, declared schemas and readers.

The raw export has six tables. Keys are strings, timestamps carry no zone,
money is decimal(12,2), and the review export is all text. Schemas are
declared, never inferred, so a CSV landing and a Parquet landing give the
same typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS = "shop_orders"
ITEMS = "order_items"
PAYMENTS = "order_payments"
PRODUCTS = "shop_products"
CUSTOMERS = "shop_customers"
PERSONS = "customer_persons"
REVIEWS = "order_reviews"
SELLERS = "order_item_sellers"

RAW_TABLES = (ORDERS, ITEMS, PAYMENTS, PRODUCTS, CUSTOMERS, REVIEWS)

_S, _TS, _I, _L = T.StringType(), T.TimestampNTZType(), T.IntegerType(), T.LongType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    ORDERS: _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("purchase_ts", _TS),
        ("delivered_ts", _TS), ("estimated_ts", _TS), ("carrier", _S),
    ),
    ITEMS: _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("price", _MONEY),
        ("freight_value", _MONEY), ("shipping_limit_ts", _TS),
    ),
    PAYMENTS: _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY),
    ),
    PRODUCTS: _schema(("product_id", _S), ("product_category_name", _S), ("product_weight_g", _L)),
    PERSONS: _schema(("customer_id", _S), ("person_id", _S)),
    SELLERS: _schema(("order_id", _S), ("order_item_id", _I), ("seller_id", _S)),
    CUSTOMERS: _schema(
        ("customer_id", _S), ("customer_uf", _S), ("customer_city", _S), ("customer_zip_prefix", _S),
    ),
    REVIEWS: _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _S), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _S), ("review_answer_timestamp", _S),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a raw table stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from Parquet under its declared schema.

    Declaring the schema skips footer inference, and the scan reads only the
    columns and row groups that the plan needs.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class LazyTables(dict):
    """Raw tables of one folder, each read on first use."""

    def __init__(self, spark: SparkSession, root: str, names=RAW_TABLES):
        super().__init__()
        self._spark = spark
        self._root = root
        self._names = tuple(names)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        df = read_table(self._spark, self._root, name)
        self[name] = df
        return df

    def __contains__(self, name) -> bool:
        return name in self._names

    def items(self):
        return [(n, self[n]) for n in self._names]

    def values(self):
        return [self[n] for n in self._names]

    def keys(self):
        return list(self._names)

    def __iter__(self):
        return iter(self._names)

    @property
    def spark(self) -> SparkSession:
        return self._spark


def read_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables of `root`, each read when a plan first uses it."""
    return LazyTables(spark, root, names)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts for `path`.

    A stream source lists a folder or a glob. A single file is turned into a
    glob that matches only that file.
    """
    path = path.rstrip("/")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    # A glob matches no single path, so it is looked up as a pattern.
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    if found and len(found) == 1 and found[0].isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path
