"""Tolerant parsing of text claim fields into typed values.

Every parser trims only U+0020 spaces (tabs and other white space are kept and
make a value unparseable), turns a blank value into null, and returns null for
any text that does not have the exact accepted form.  All of them are built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.schemas import CLAIM_STATUSES

_INT_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces (Spark's trim keeps tabs)."""
    return F.trim(_col(c))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with a value that trims to empty becoming null."""
    t = strip_spaces(c)
    return F.when(t != F.lit(""), t)


def parse_int(c: Column | str) -> Column:
    """An optional minus and digits that fit a 32-bit int; otherwise null."""
    t = strip_spaces(c)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """A valid calendar date written exactly ``yyyy-MM-dd``; otherwise null."""
    t = strip_spaces(c)
    return F.when(t.rlike(_DATE_PATTERN), t.try_cast("date"))


def parse_amount(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text rounded half-up to ``scale`` places.

    Accepts an optional minus, digits, and optionally a point followed by
    digits.  Half-up rounding to ``scale`` places depends only on the next
    digit, so the fraction is cut to ``scale + 1`` digits before the exact
    decimal rounding; that keeps arbitrarily long fractions exact.  Values
    that do not fit ``decimal(precision, scale)`` become null.
    """
    # possessive, so that text which doesn't match is read only once
    pattern = rf"^(-?[0-9]++(?:\.[0-9]{{1,{scale + 1}}}+)?+)[0-9]*+\z"
    exact = F.regexp_extract(strip_spaces(c), pattern, 1).try_cast(f"decimal(38,{scale + 1})")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def standardize_status(c: Column | str) -> Column:
    """Map a status to its canonical spelling, case-insensitively; else null."""
    u = F.upper(strip_spaces(c))
    out = None
    for status in CLAIM_STATUSES:
        cond = u == F.lit(status.upper())
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return out
