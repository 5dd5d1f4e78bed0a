"""Select rows by rank without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SortOrder = Sequence[Column | str]


def top_k_rows(
    df: DataFrame, order_by: SortOrder, k: int, rank_column: str, first_rank: int = 1
) -> DataFrame:
    """Return the top `k` rows, numbered in `rank_column`. Each task keeps `k` rows, and only the final `k` are ranked."""
    row_number = F.row_number().over(Window.orderBy(*order_by)) + (first_rank - 1)
    return df.orderBy(*order_by).limit(k).withColumn(rank_column, row_number)


def top_k_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_column`.

    Each task limits its groups to `k` rows before the shuffle, so a large group is never shuffled in full.
    Spark applies this for `k` up to spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def get_row_at(df: DataFrame, order_by: SortOrder, position: int) -> DataFrame:
    """Return the row at the zero-based `position`, or an empty DataFrame if it is out of range."""
    return df.orderBy(*order_by).offset(position).limit(1)
