"""Exact ratios and rounding for money, shares and means.

Reports divide sums and counts and round half away from zero. Spark's decimal
division keeps only a few fraction digits once precision runs out, so a share
such as 0.1249996 % could first become 0.125000 and then 0.13. The helpers
below scale both sides to integers and round with integer arithmetic, which is
exact for any size of input. They are plain column expressions and cost
nothing next to the aggregations that feed them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_int(col: Column, scale: int) -> Column:
    """Unscaled integer value of a number with at most `scale` fraction digits."""
    if scale:
        col = col * F.lit(Decimal(10) ** scale)
    return col.cast(_WIDE)


def exact_ratio(
    num: Column,
    den: Column,
    *,
    scale: int = 2,
    num_scale: int = 0,
    den_scale: int = 0,
    multiplier: int = 1,
    dtype: str | None = None,
) -> Column:
    """round_half_away_from_zero(multiplier * num / den, scale), exactly.

    `num_scale` and `den_scale` are the fraction digits of the inputs (0 for
    counts, 2 for money). The result is NULL when either side is NULL or the
    denominator is 0. `dtype` is the decimal type of the result.
    """
    n = _as_int(num, num_scale)
    d = _as_int(den, den_scale)
    exp = den_scale - num_scale + scale
    top = F.abs(n) * F.lit(2 * multiplier * (10 ** max(exp, 0)))
    bottom = F.abs(d) * F.lit(10 ** max(-exp, 0))
    t = top + bottom
    b = bottom * F.lit(2)
    # floor(t / b) without a rounding division: subtract the remainder first.
    q = ((t - F.pmod(t, b)) / b).cast(_WIDE)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = signed * F.lit(Decimal(1).scaleb(-scale)) if scale else signed
    value = F.when(d != 0, value)
    return value.cast(dtype or f"decimal(38,{scale})")


def pct(part: Column, whole: Column, dtype: str = "decimal(5,2)") -> Column:
    """part x 100 / whole for counts, rounded to 2 places; NULL on a 0 whole."""
    return exact_ratio(part, whole, multiplier=100, dtype=dtype)


def money_pct(part: Column, whole: Column, dtype: str = "decimal(5,2)") -> Column:
    """part x 100 / whole for two amounts in cents, rounded to 2 places."""
    return exact_ratio(part, whole, num_scale=2, den_scale=2, multiplier=100, dtype=dtype)


def mean_of_counts(total: Column, count: Column, dtype: str) -> Column:
    """True mean of integers from their sum and count, rounded to 2 places."""
    return exact_ratio(total, count, dtype=dtype)


def money_mean(total: Column, count: Column, dtype: str = "decimal(18,2)") -> Column:
    """Amount in cents divided by a count, rounded to 2 places."""
    return exact_ratio(total, count, num_scale=2, dtype=dtype)


def truncated_mean(total: Column, count: Column, dtype: str = "decimal(4,2)") -> Column:
    """Integer mean truncated toward zero (4, 5, 5 gives 4), shown as a decimal.

    This is the mean that an integer AVG gives in the SQL reports.
    """
    n = total.cast(_WIDE)
    d = count.cast(_WIDE)
    q = ((F.abs(n) - F.pmod(F.abs(n), F.abs(d))) / F.abs(d)).cast(_WIDE)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed).cast(dtype)


def to_money(col: Column) -> Column:
    """Cast a sum of amounts to the reports' money type."""
    return col.cast("decimal(18,2)")


def double_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL on a 0 or NULL denominator."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
