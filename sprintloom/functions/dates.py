"""Date parsing and closed-interval arithmetic, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, extract, lit, try_to_date, when

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST_DATE = "M/d/yyyy"

# Regex for a date format field, keyed by its number of pattern letters.
_DIGIT_PATTERNS_BY_WIDTH = {1: "[0-9]{1,2}", 2: "[0-9]{2}", 4: "(?!0000)[0-9]{4}"}


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse text in one of the all-numeric `formats` as a date; null if it is not a valid calendar date."""
    return coalesce(
        *(
            when(_matches_date_format(text, fmt), try_to_date(text, fmt))
            for fmt in formats
        )
    )


def parse_timestamp(text: Column) -> Column:
    """Parse text such as '2023-04-05 17:30:00' as a `timestamp_ntz`; null if it is invalid."""
    return when(
        _matches_date_format(text, ISO_TIMESTAMP), text.try_cast("timestamp_ntz")
    )


def count_days_inclusive(start: Column, end: Column) -> Column:
    """Count the calendar days from `start` to `end`, inclusive; null if `end` is before `start`."""
    return when(end >= start, datediff(end, start) + 1)


def count_24h_steps_inclusive(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods between two timestamps, plus one; null if `end` is before `start`."""
    return when(end >= start, extract(lit("DAY"), end - start) + 1)


def daily_rate(amount: Column, start: Column, end: Column) -> Column:
    """Return the amount per day when it is spread evenly over a closed date interval."""
    return amount / count_days_inclusive(start, end)


def _matches_date_format(text: Column, fmt: str) -> Column:
    """Pre-check the format with a regex; Spark's parsers throw on invalid text, which is far more expensive."""
    pattern = re.sub(
        r"([yMdHms])\1*",
        lambda match: _DIGIT_PATTERNS_BY_WIDTH[len(match[0])],
        re.escape(fmt),
    )
    return text.rlike(rf"\A{pattern}\z")
