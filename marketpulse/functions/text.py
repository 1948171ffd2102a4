"""Text cleaning expressions shared by ingest and the sentiment jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field tokens that a spreadsheet-style CSV export uses for a missing
# value. A review field equal to one of these is treated as NULL.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Every character that Python's str.isspace() accepts (tab, LF, CR, no-break
# space, the Unicode spaces, ...). Stripping with this set matches str.strip().
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# An integer review score: optional sign, then digits.
_INT_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number as a CSV reader would coerce it: optional sign, digits with
# an optional fraction, optional exponent. 'NaN' and 'inf' are not numbers here.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, as str.strip() does."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def null_if_na_token(col: Column) -> Column:
    """NULL when the whole field is an NA token; the text itself otherwise."""
    return F.when(~col.isin(*NA_TOKENS), col)


def is_commented(col: Column) -> Column:
    """True for a message that is not NULL, not an NA token and not blank."""
    return col.isNotNull() & ~col.isin(*NA_TOKENS) & (strip_unicode(col) != F.lit(""))


def parse_int_score(col: Column) -> Column:
    """Integer score from text: surrounding spaces allowed, otherwise strict.

    ' 5' gives 5; '', 'x', '4.0', '4.5' and 'NaN' give NULL.
    """
    t = F.trim(col)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_decimal_score(col: Column) -> Column:
    """Numeric score from text as a double: '4.5' gives 4.5, ' 5' gives 5.0.

    Text that is not a plain decimal number ('x', '', 'NaN') gives NULL.
    """
    t = F.trim(col)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def parse_date(col: Column) -> Column:
    """Date from 'yyyy-MM-dd' text; anything else, or an impossible date, is NULL."""
    return F.when(col.rlike(_DATE_PATTERN), col.try_cast("date"))


def parse_timestamp_ntz(col: Column) -> Column:
    """Zone-less timestamp from 'yyyy-MM-dd HH:mm:ss' text; NULL otherwise."""
    return F.when(col.rlike(_TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))
