"""CSV export with one row per interval and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sprintloom.functions.names import named
from sprintloom.operators.intervals import Span, expand_days
from sprintloom.sources.storage import write_csv


def write_daily_csv(
    df: DataFrame,
    span: Span,
    columns: Sequence[str],
    headers: Mapping[str, str],
    output: str,
    name: str,
) -> str:
    """Write the `columns` of `expand_days(df, span)` as CSV, renamed per `headers`, and return the directory.

    Formatting numbers and dates dominates the cost, so values are cast to strings before rows are exploded.
    """
    temp_span = Span("_first_day", "_last_day")
    string_cols = (
        named(column).cast("string") for column in columns if column != "work_date"
    )
    formatted = df.select(
        *string_cols,
        col(span.start).alias(temp_span.start),
        col(span.end).alias(temp_span.end)
    )
    aliased_cols = (
        named(column).alias(headers.get(column, column)) for column in columns
    )
    return write_csv(
        expand_days(formatted, temp_span).select(*aliased_cols), output, name
    )
