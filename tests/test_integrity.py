"""The integrity report counts what its SQL counts, and quarantines exactly
the orphan rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketpulse.operators.integrity import (
    REFERENTIAL_INTEGRITY_REPORT_SQL,
    RELATIONSHIPS,
    integrity_report,
    without_copies,
)
from marketpulse.sources.ingest import Marketplace, load_marketplace
from marketpulse.sources import tables as t
from tests.helpers import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    got = rows_of(integrity_report(spark, load_marketplace(spark, root), scratch_dir))
    expected = sql_rows(duck(root), REFERENTIAL_INTEGRITY_REPORT_SQL)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_quarantine_holds_the_orphans(spark, data_dir, scratch_dir):
    m = load_marketplace(spark, f"{data_dir}/odd")
    report = {(r["child_table"], r["child_column"]): r for r in integrity_report(spark, m, scratch_dir).collect()}
    for rel in RELATIONSHIPS:
        stored = spark.read.parquet(f"{scratch_dir}/{rel.child_table}__{rel.child_column}")
        parent_keys = {r[0] for r in m.raw[rel.parent_table].select(rel.parent_column).distinct().collect()}
        child = without_copies(m.raw[rel.child_table], rel.child_table).toPandas()
        orphan = child[~child[rel.child_column].isin(parent_keys - {None}) | child[rel.child_column].isna()]
        assert stored.count() == len(orphan) == report[(rel.child_table, rel.child_column)]["orphan_rows"]


def test_null_and_padded_keys_are_orphans(spark, scratch_dir):
    # Made-up rows: a NULL customer, a customer key with a trailing space and one that exists.
    ts = None
    orders = [
        ("o1", "c1", "delivered", ts, ts, ts, "x"),
        ("o2", None, "delivered", ts, ts, ts, "x"),
        ("o3", "c1 ", "delivered", ts, ts, ts, "x"),
        ("o3", "c1 ", "delivered", ts, ts, ts, "x"),
    ]
    customers = [("c1", "SP", "a", "1")]
    m = Marketplace({
        t.ORDERS: spark.createDataFrame(orders, t.RAW_SCHEMAS[t.ORDERS]),
        t.CUSTOMERS: spark.createDataFrame(customers, t.RAW_SCHEMAS[t.CUSTOMERS]),
    })
    rel = [r for r in RELATIONSHIPS if r.child_table == t.ORDERS]
    row = integrity_report(spark, m, scratch_dir, rel).collect()[0]
    assert (row["rows_checked"], row["orphan_rows"], row["orphan_keys"]) == (3, 2, 1)
    stored = spark.read.parquet(f"{scratch_dir}/{t.ORDERS}__customer_id")
    assert sorted(r[0] for r in stored.select("order_id").collect()) == ["o2", "o3"]
    assert stored.filter(F.col("customer_id").isNull()).count() == 1
