"""Parsing of the raw text feeds into typed values.

All rules run inside the JVM (regular expressions plus ``try_`` casts), so the
cleaning stays in whole-stage codegen and a bad value becomes NULL instead of
failing the job under ANSI mode.  Every rule trims the text first, because
drops pad values with spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is digits, optionally written with a trailing ".0" by spreadsheet exports.
ID_PATTERN = r"^[0-9]+(\.0)?$"
INT_PATTERN = r"^[0-9]+$"
# A plain decimal number with a dot; a decimal comma, "N/A" or exponents do not parse.
# Nor do over 18 digits before the dot: such a value could not be summed exactly.
DECIMAL_PATTERN = r"^[+-]?0*[0-9]{1,18}(\.[0-9]+)?$"

# Accepted sale date forms, in the order they are tried: (name, shape, Spark pattern).
# A slash means day first; a dash with a trailing year means month first.  The
# shape enforces a four-digit year and rejects trailing text; the pattern then
# rejects impossible calendar dates such as 31/02.
DATE_FORMS = (
    ("ymd", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("dmy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    ("mdy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    ("iso_time", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d'T'H:m:s"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def normalize_label(c: Column | str) -> Column:
    """Lower case of the trimmed text; blank stays '' and NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def _all_digits(t: Column) -> Column:
    """True for a non-empty string of ASCII digits (a character map, cheaper than a regex)."""
    return (F.length(t) > 0) & (F.translate(t, "0123456789", "") == "")


def parse_id(c: Column | str) -> Column:
    """bigint from digits optionally followed by '.0'; anything else is NULL."""
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^([0-9]+)(\.0)?$", 1)
    return F.when(_all_digits(t), t.try_cast("bigint")).when(digits != "", digits.try_cast("bigint"))  # most ids need no regex


def parse_int(c: Column | str) -> Column:
    """int from plain digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(_all_digits(t), t.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """double from a plain decimal with a dot, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _parse_form(t: Column, shape: str, pattern: str) -> Column:
    if "H" in pattern:
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(pattern)))
    else:
        parsed = F.try_to_date(t, pattern)
    return F.when(t.rlike(shape), parsed)


def _date_form_index(t: Column) -> Column:
    """Which accepted form a trimmed date can only be, judged by its separators.

    The four shapes never overlap ('/' only in dmy, 'T' only in iso_time, a
    dash after four leading digits only in ymd), so testing the one candidate
    form gives the same result as trying all four in order.
    """
    return (F.when(F.instr(t, "/") > 0, F.lit(1))
             .when(F.instr(t, "T") > 0, F.lit(3))
             .when(F.substring(t, 5, 1) == "-", F.lit(0))
             .otherwise(F.lit(2)))


def parse_date(c: Column | str) -> Column:
    """Date from the first accepted form that yields a real calendar date, else NULL."""
    t = F.trim(_col(c))
    form = _date_form_index(t)
    expr = None
    for i, (_, shape, pattern) in enumerate(DATE_FORMS):
        parsed = _parse_form(t, shape, pattern)
        expr = F.when(form == i, parsed) if expr is None else expr.when(form == i, parsed)
    return expr


def classify_date(c: Column | str) -> Column:
    """Name of the first accepted form that parses, else 'missing' or 'invalid'."""
    t = F.trim(_col(c))
    expr = F.when(t.isNull() | (t == ""), F.lit("missing"))
    for name, shape, pattern in DATE_FORMS:
        expr = expr.when(_parse_form(t, shape, pattern).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("invalid"))


def classify_id(c: Column | str) -> Column:
    """'integer', 'integer_dot_zero', 'missing' or 'other' for a raw id value."""
    t = F.trim(_col(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike(INT_PATTERN), F.lit("integer"))
        .when(t.rlike(r"^[0-9]+\.0$"), F.lit("integer_dot_zero"))
        .otherwise(F.lit("other"))
    )
