"""Column-level helpers shared by all operators."""

from shelfwise.functions.numeric import exact_mean, exact_sum, round_half_away, safe_divide
from shelfwise.functions.parsing import (
    DATE_FORMS,
    blank_to_null,
    classify_date,
    classify_id,
    normalize_label,
    parse_date,
    parse_decimal,
    parse_id,
    parse_int,
)

__all__ = [
    "DATE_FORMS",
    "blank_to_null",
    "classify_date",
    "classify_id",
    "exact_mean",
    "exact_sum",
    "normalize_label",
    "parse_date",
    "parse_decimal",
    "parse_id",
    "parse_int",
    "round_half_away",
    "safe_divide",
]
