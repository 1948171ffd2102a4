"""Approximate distinct counts and percentiles for large groups.

Distinct counts use HyperLogLog sketches (`hll_sketch_agg`): each task
builds a fixed-size sketch per group and only sketches are shuffled, so the
cost does not grow with the number of distinct values. Small sets are held
exactly inside the sketch, which makes small groups exact. With
lg_config_k=16 the relative standard error is about 0.4 %.

Percentiles use Spark's Greenwald-Khanna summaries (`percentile_approx`),
which are also merged map-side; the rank error is at most
group size / accuracy, and groups smaller than the summary are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 16
DEFAULT_ACCURACY = 10000


def approx_distinct(col: str, lg_config_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of `col`, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_percentiles(col: str, quantiles, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of values of `col` at the given quantiles."""
    return F.percentile_approx(col, list(quantiles), accuracy)
