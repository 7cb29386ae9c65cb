"""Column-level building blocks: tolerant parsing and exact rounding."""

from claimlens.functions.parsing import (
    clean_text,
    parse_amount,
    parse_date,
    parse_int,
    standardize_status,
    strip_spaces,
)
from claimlens.functions.rounding import (
    fraction,
    half_up_quotient,
    mean_half_up,
    rate_pct,
    share_pct,
)

__all__ = [
    "clean_text",
    "fraction",
    "half_up_quotient",
    "mean_half_up",
    "parse_amount",
    "parse_date",
    "parse_int",
    "rate_pct",
    "share_pct",
    "standardize_status",
    "strip_spaces",
]
