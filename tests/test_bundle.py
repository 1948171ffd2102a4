"""The report bundle stores each report exactly as computed on the raw tables."""

from __future__ import annotations

import pytest

from marketpulse.plans.bundle import REPORTS, run_report_bundle
from marketpulse.sources.ingest import load_marketplace
from tests.helpers import rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundle_stores_every_report(spark, data_dir, scratch_dir, folder):
    m = load_marketplace(spark, f"{data_dir}/{folder}")
    listing = {r["report"]: (r["path"], r["rows"]) for r in run_report_bundle(spark, m, scratch_dir).collect()}
    assert sorted(listing) == sorted(name for name, _ in REPORTS)
    for name, report in REPORTS:
        path, rows = listing[name]
        direct = report(m)
        stored = spark.read.parquet(path).select(*direct.columns)
        expected = rows_of(direct)
        assert rows == len(expected)
        assert sorted(rows_of(stored), key=repr) == sorted(expected, key=repr), name
