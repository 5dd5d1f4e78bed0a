"""Reshape values between delimited strings, columns and rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, posexplode

from sprintloom.functions.text import split_on

LIST_SEPARATOR = "; "


def split_to_rows(
    df: DataFrame,
    column: str,
    index_column: str,
    value_column: str,
    separator: str = LIST_SEPARATOR,
) -> DataFrame:
    """Explode a delimited `column` into one row per value, with its zero-based index. Null yields no rows."""
    return df.select(
        "*",
        posexplode(split_on(col(column), separator)).alias(index_column, value_column),
    ).drop(column)


def array_to_columns(
    df: DataFrame, column: str, prefix: str, width: int | None = None
) -> DataFrame:
    """Add the array's first `width` elements as numbered columns, padding shorter arrays with null.

    If `width` is omitted, the table is scanned once to find the maximum array length.
    """
    if width is None:
        width = df.agg(F.max(array_size(column))).first()[0] or 0
    return df.withColumns(
        {f"{prefix}{index}": get(column, index) for index in range(width)}
    )


def columns_to_rows(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    drop_null: bool = False,
) -> DataFrame:
    """Unpivot `columns` into `name_column` and `value_column`, with one row per input row and column."""
    unpivoted = df.unpivot(list(id_columns), list(columns), name_column, value_column)
    return unpivoted.filter(col(value_column).isNotNull()) if drop_null else unpivoted
