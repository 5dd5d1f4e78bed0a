"""Numeric parsing and validation. Invalid input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

SPACES = " "
ASCII_WHITESPACE = r"\s"

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def is_positive(number: Column) -> Column:
    """Check that the number is finite and above zero. NaN fails because Spark orders it above infinity."""
    return (number > 0) & (number < math.inf)


def is_not_zero(number: Column) -> Column:
    """Check that the number is not zero. Unlike `!= 0`, this is true for null."""
    return ~number.eqNullSafe(0)


def sum_or_zero(number: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def is_integer_text(text: Column, padding: str = SPACES) -> Column:
    """Check that the text is an optional sign followed by digits, ignoring leading and trailing `padding`."""
    return _matches_with_padding(text, _INTEGER_PATTERN, padding)


def is_decimal_text(text: Column, padding: str = SPACES) -> Column:
    """Check that the text is a decimal number with an optional sign, decimal point and exponent."""
    return _matches_with_padding(text, _DECIMAL_PATTERN, padding)


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse text such as ' 024 ' as an integer; null if it is invalid or out of range."""
    return when(is_integer_text(text), text.try_cast(data_type))


def to_number(text: Column, padding: str = SPACES) -> Column:
    """Parse decimal text as a finite double. A plain cast would also accept '24d', '0x1p3' and 'NaN'."""
    return when(is_decimal_text(text, padding), finite_or_null(text.try_cast("double")))


def tagged_number(text: Column, tag: str = "sprint") -> Column:
    """Extract the number after the first case-insensitive match of `tag` followed by one space.

    Returns 0 if the tag is absent and null if no number follows it:
    'R3 Sprint 13.3' gives 13.3, 'Backlog' gives 0 and 'Sprint demo' gives null.
    """
    tag_pattern = rf"(?i)\Q{tag}\E "
    digits = regexp_extract(text, rf"{tag_pattern}([0-9]*\.?[0-9]*)", 1)
    return when(~text.rlike(tag_pattern), 0.0).otherwise(digits.try_cast("double"))


def _matches_with_padding(text: Column, pattern: str, padding: str) -> Column:
    return text.rlike(rf"\A[{padding}]*+{pattern}[{padding}]*+\z")
