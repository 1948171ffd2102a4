"""Referential integrity checks between child and parent tables.

Each check is an anti-join of the child column against the distinct parent
keys: a shuffle of both sides on the key, with no collection of keys on the
driver. Orphan rows go to a quarantine table per relationship, and the
summary counts are taken from the written quarantine, so the anti-join runs
once per relationship.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.sources.ingest import Marketplace
from marketpulse.sources import tables as t


@dataclass(frozen=True)
class Relationship:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


RELATIONSHIPS = (
    Relationship(t.ITEMS, "order_id", t.ORDERS, "order_id"),
    Relationship(t.ITEMS, "product_id", t.PRODUCTS, "product_id"),
    Relationship(t.PAYMENTS, "order_id", t.ORDERS, "order_id"),
    Relationship(t.REVIEWS, "order_id", t.ORDERS, "order_id"),
    Relationship(t.ORDERS, "customer_id", t.CUSTOMERS, "customer_id"),
)


# Key columns whose equal rows are exact copies, per child table.
COPY_KEYS = {
    t.ORDERS: ["order_id"],
    t.PAYMENTS: ["order_id", "payment_sequential"],
    t.REVIEWS: ["review_id", "order_id"],
}


def without_copies(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a child table with exact copies counted once."""
    keys = COPY_KEYS.get(table)
    return rows.dropDuplicates(keys) if keys else rows


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose value appears nowhere in the parent column; NULL is an orphan."""
    keys = parent.select(F.col(parent_column).alias("_key"))
    return child.join(keys, child[column] == keys["_key"], "left_anti")


def integrity_report(spark: SparkSession, m: Marketplace, quarantine_dir: str,
                     relationships=RELATIONSHIPS) -> DataFrame:
    """Check each relationship, quarantine its orphan rows and count them.

    Keys match exactly; case and white space matter.
    """
    rows = []
    for rel in relationships:
        child = m.raw[rel.child_table]
        parent = m.raw[rel.parent_table]
        path = f"{quarantine_dir}/{rel.child_table}__{rel.child_column}"
        # Orphans are few, so their copies are collapsed after the search, not those of all rows before it.
        found = orphans(child, rel.child_column, parent, rel.parent_column)
        without_copies(found, rel.child_table).write.mode("overwrite").parquet(path)
        bad = spark.read.parquet(path)
        # One aggregate over the checked rows and the quarantined rows together.
        tagged = without_copies(child, rel.child_table).select(
            F.lit(1).alias("checked"), F.lit(0).alias("orphan"), F.lit(None).cast("string").alias("v")
        ).unionByName(
            bad.select(F.lit(0).alias("checked"), F.lit(1).alias("orphan"),
                       F.col(rel.child_column).cast("string").alias("v"))
        )
        rows.append(
            tagged.agg(
                F.sum("checked").cast("long").alias("rows_checked"),
                F.sum("orphan").cast("long").alias("orphan_rows"),
                F.count_distinct("v").alias("orphan_keys"),
            ).select(
                F.lit(rel.child_table).alias("child_table"),
                F.lit(rel.child_column).alias("child_column"),
                F.lit(rel.parent_table).alias("parent_table"),
                "rows_checked",
                "orphan_rows",
                "orphan_keys",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _copy_collapsed_sql(table: str) -> str:
    keys = COPY_KEYS.get(table)
    if not keys:
        return table
    return f"(SELECT DISTINCT ON ({', '.join(keys)}) * FROM {table})"


def _integrity_sql(relationships) -> str:
    parts = []
    for rel in relationships:
        col = rel.child_column
        parts.append(f"""
SELECT '{rel.child_table}' AS child_table, '{col}' AS child_column, '{rel.parent_table}' AS parent_table,
       count(*) AS rows_checked,
       count(*) FILTER (WHERE k._key IS NULL) AS orphan_rows,
       count(DISTINCT c.{col}) FILTER (WHERE k._key IS NULL) AS orphan_keys
FROM {_copy_collapsed_sql(rel.child_table)} c
LEFT JOIN (SELECT DISTINCT {rel.parent_column} AS _key FROM {rel.parent_table}
           WHERE {rel.parent_column} IS NOT NULL) k
  ON c.{col} = k._key""")
    return "\nUNION ALL".join(parts)


# DuckDB SQL over the raw tables that states the integrity report's counts.
REFERENTIAL_INTEGRITY_REPORT_SQL = _integrity_sql(RELATIONSHIPS)
