"""Built-in column expressions used across the operators.

Everything here is a JVM-side expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from journey_credit.functions.vocab import MODEL_ORDER, NULL_TOKENS

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0

# Leading or trailing whitespace: any Unicode space, tab, newline or separator.
EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A decimal number such as 3, 3.0, +3., .5 or 1e2.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# yyyy-MM-dd, a space or T, HH:mm:ss and an optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every Unicode whitespace character: tabs and line breaks, the file, group,
# record and unit separators, the space, next line, no-break space and the
# other Unicode space and line or paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_edges(c: str | Column) -> Column:
    """Strip leading and trailing whitespace, keeping case."""
    return F.trim(col_of(c).cast("string"), F.lit(WHITESPACE))


def drop_null_tokens(c: str | Column) -> Column:
    """Turn empty texts and null tokens into nulls."""
    text = col_of(c)
    return F.when(~((text == "") | text.isin(*NULL_TOKENS)), text)


def strip_text(c: str | Column) -> Column:
    """Strip leading and trailing whitespace, keeping case; null tokens become null."""
    return drop_null_tokens(trim_edges(c))


def parse_order(c: str | Column) -> Column:
    """Read a position written as a decimal number, truncated to a whole number."""
    text = col_of(c)
    as_double = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER), as_double.try_cast("bigint"))


def parse_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd[ T]HH:mm:ss[.f]`` into timestamp_ntz; anything else is null."""
    text = col_of(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def nan_to_null(c: str | Column) -> Column:
    value = col_of(c).cast("double")
    return F.when(~F.isnan(value), value)


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def days_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round by scaling and rounding half to even, as float rounding to places does."""
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves away from zero (report rounding)."""
    return F.round(col_of(c), places)


def rate_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator, rounded half up to 2 dp; null on a zero denominator."""
    return round_half_up(F.try_divide(col_of(numerator) * F.lit(100.0), col_of(denominator)))


def model_position(c: str | Column = "model") -> Column:
    """1-based position of a model in model order, 0 for an unknown model."""
    return F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), col_of(c))


def currency_text(c: str | Column) -> Column:
    """Text such as ``$1,234.50``, rounding the exact binary value."""
    return F.concat(F.lit("$"), F.format_number(col_of(c), 2))


def percent_text(c: str | Column) -> Column:
    """Text of 100 times a fraction with two decimals and ``%``, such as ``12.34%``."""
    return F.concat(F.format_number(col_of(c) * F.lit(100.0), 2), F.lit("%"))
