"""Add group-level totals, shares and concatenations to each row.

A window function would move all rows of a group into one task, so these operators aggregate first
and join the per-group result back. Rows with a null key belong to no group and get null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)

from sprintloom.functions.numbers import sum_or_zero
from sprintloom.operators.joins import equi_join, lookup_join
from sprintloom.session import fits_broadcast, checkpoint_to_parquet


def with_group_total(
    df: DataFrame, keys: Sequence[str], column: str, total_column: str
) -> DataFrame:
    """Add the group's sum of `column` as `total_column`, or 0 if all its values are null."""
    totals = df.groupBy(*keys).agg(
        sum_or_zero(column).alias(total_column), count("*").alias("n_rows")
    )
    if not fits_broadcast(totals):
        # Checkpoint so the join gets accurate size statistics and can find skewed keys without rescanning `df`.
        totals = checkpoint_to_parquet(totals)
    return equi_join(
        df,
        totals.drop("n_rows"),
        keys,
        "left",
        right_is_lookup=True,
        left_counts=totals,
    )


def with_group_share(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    total_column: str,
    share_column: str,
) -> DataFrame:
    """Add the group total and each row's share of it. The share is null when the total is 0."""
    return with_group_total(df, keys, column, total_column).withColumn(
        share_column, try_divide(column, total_column)
    )


def with_group_concat(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the group's non-null strings concatenated by ascending `order_by`, nulls first.

    Range partitioning splits a large group into contiguous chunks. Each chunk is concatenated
    separately, so only the partial results are merged in a single task.
    """
    entries = df.dropna(subset=list(keys)).select(
        *keys, struct(*order_by).alias("_place"), column
    )
    partial_concats = (
        entries.repartitionByRange(*keys, "_place")
        .withColumn("_stretch", spark_partition_id())
        .groupBy(*keys, "_stretch")
        .agg(
            _concat_in_order(column, "_place").alias(column),
            F.min("_place").alias("_place"),
        )
    )
    group_concats = partial_concats.groupBy(*keys).agg(
        _concat_in_order(column, "_place").alias(output_column)
    )
    return lookup_join(df, group_concats, keys, "left")


def _concat_in_order(text_column: str, sort_column: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(sort_column, text_column)))[text_column], ""
    )
