"""Column-level helpers: rounding, text parsing and number formatting."""

from pricelens.functions.numeric import (
    exact_mean,
    r2,
    r4,
    round_half_even,
)
from pricelens.functions.text import (
    parse_decimal_text,
    parse_id_text,
    parse_quote_day,
    signed_fixed,
    trim_space,
    unsigned_fixed,
)

__all__ = [
    "exact_mean",
    "parse_decimal_text",
    "parse_id_text",
    "parse_quote_day",
    "r2",
    "r4",
    "round_half_even",
    "signed_fixed",
    "trim_space",
    "unsigned_fixed",
]
