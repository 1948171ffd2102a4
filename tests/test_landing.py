"""CSV exports give back every value, and the profile of the views counts what pandas counts."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpulse.plans.landing import export_tables, profile, publish_views

ODD = [None, "", " ", "\\N", "\\", "\\\\N", '"', '""', "a\nb", "a\r\nb\rc", "\r", "\n", ",", " a ", "\t", "é\U0001f600", "null", "NA", "#x",
       '\\"', '",\n"', "a" * 50_000]


def test_profile_of_an_empty_view(spark):
    found = profile({"nothing": spark.createDataFrame([], "a string, n int")}).collect()
    assert sorted(map(tuple, found)) == [("nothing", "a", 0, 0, 0, 0), ("nothing", "n", 0, 0, 0, None)]
