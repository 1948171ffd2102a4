"""Calendar expressions: reporting windows, months, delays and delay bins."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting windows of the sales reports, as half-open [start, end) ranges.
REPORT_WINDOW = ("2016-10-01", "2018-09-01")
REPORT_YEARS = ("2016-01-01", "2019-01-01")
BASE_YEAR = ("2017-01-01", "2018-01-01")
CURRENT_YTD = ("2018-01-01", "2018-09-01")

# Upper bounds of the delivery-delay bins; the last bin is open ended.
DELAY_EDGES = (5, 10, 15, 20)


def ts_literal(value: str | _dt.date | _dt.datetime) -> Column:
    """A zone-less timestamp literal, so range filters reach the Parquet scan."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if " " in value else f"{value} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def in_range(col: Column, start, end) -> Column:
    """start <= col < end on a timestamp column, both ends as literals."""
    return (col >= ts_literal(start)) & (col < ts_literal(end))


def month_end(ts: Column) -> Column:
    """Last day of the month of a timestamp, as a date."""
    return F.last_day(F.to_date(ts))


def day_count(start_ts: Column, end_ts: Column) -> Column:
    """Calendar days between the dates of two timestamps (midnights crossed)."""
    return F.datediff(F.to_date(end_ts), F.to_date(start_ts))


def delay_bin(days: Column, edges=DELAY_EDGES) -> Column:
    """Label of a delay: '0-4', '5-9', '10-14', '15-19', '20+' by default.

    Negative delays fall in the first bin.
    """
    expr = None
    low = 0
    for edge in edges:
        label = f"{low}-{edge - 1}"
        expr = F.when(days < edge, label) if expr is None else expr.when(days < edge, label)
        low = edge
    return expr.otherwise(f"{low}+")


def delay_bin_order(days: Column, edges=DELAY_EDGES) -> Column:
    """Position of a delay's bin, for sorting bins in their natural order."""
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(days < edge, i) if expr is None else expr.when(days < edge, i)
    return expr.otherwise(len(edges))
