"""Exact ratios with half-up rounding, and plain fractions.

Decimal division in Spark keeps only a bounded number of fraction digits, so a
quotient near a rounding tie can be rounded twice.  ``half_up_quotient`` works
on whole numbers in ``decimal(38,0)`` instead: for an integral numerator ``a``
and a positive integral denominator ``b`` it returns ``a / b`` rounded half
away from zero to ``scale`` places, computed as ``(2·|a|·10^s + b) div 2b``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_quotient(num: Column | str, den: Column | str, scale: int, out_type: str) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, exactly; null if den is 0."""
    n = _col(num).cast(_WHOLE)
    d = _col(den).cast(_WHOLE)
    a = F.abs(n) * F.lit(2 * 10**scale) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast(_WHOLE)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / F.lit(10**scale)).cast(out_type))


def rate_pct(part: Column | str, whole: Column | str) -> Column:
    """100 × part ÷ whole as ``decimal(5,2)``, for counts."""
    return half_up_quotient(_col(part).cast(_WHOLE) * F.lit(100), whole, 2, "decimal(5,2)")


def share_pct(part_money: Column | str, whole_money: Column | str) -> Column:
    """100 × part ÷ whole as ``decimal(5,2)``, for money with two places."""
    cents = (_col(part_money) * F.lit(100)).cast(_WHOLE)
    whole_cents = (_col(whole_money) * F.lit(100)).cast(_WHOLE)
    return half_up_quotient(cents * F.lit(100), whole_cents, 2, "decimal(5,2)")


def mean_half_up(total: Column | str, count: Column | str, total_scale: int, out_type: str) -> Column:
    """Mean of a sum with ``total_scale`` decimal places over a count, rounded half-up to 2 places."""
    units = (_col(total) * F.lit(10**total_scale)).cast(_WHOLE)
    return half_up_quotient(units, _col(count).cast(_WHOLE) * F.lit(10**total_scale), 2, out_type)


def fraction(part: Column | str, whole: Column | str) -> Column:
    """part ÷ whole as a double; 0 when whole is 0 or null."""
    return F.coalesce(F.try_divide(_col(part).cast("double"), _col(whole).cast("double")), F.lit(0.0))
