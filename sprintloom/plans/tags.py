"""Queries over the delimited tag lists of block snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    explode,
    when,
    zeroifnull,
)

from sprintloom.functions.text import split_on
from sprintloom.operators.intervals import (
    aggregate_identical_intervals,
    split_intervals_by_period,
)
from sprintloom.operators.reshape import LIST_SEPARATOR, array_to_columns, split_to_rows
from sprintloom.operators.snapshots import SNAPSHOT_SPAN
from sprintloom.plans.inputs import read_valid_snapshots
from sprintloom.sources.tables import read_table

N_TAG_COLUMNS = 6


def sub_items_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tag list into one row per tag, with its position in the list."""
    tag_lists = read_table(spark, data_dir, "block_snapshots").select(
        "bbid", "exported_at", "sub_items"
    )
    return split_to_rows(tag_lists, "sub_items", "piece_index", "sub_item")


def sub_items_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tag list into numbered columns, keeping overflow tags as a delimited string in `further_items`."""
    tag_lists = read_table(spark, data_dir, "block_snapshots").select(
        "bbid", "exported_at", "sub_items"
    )
    tag_arrays = tag_lists.withColumn(
        "pieces", split_on(col("sub_items"), LIST_SEPARATOR)
    )
    tag_arrays = tag_arrays.withColumn("n_pieces", zeroifnull(array_size("pieces")))
    overflow = array_join(
        F.slice("pieces", N_TAG_COLUMNS + 1, col("n_pieces")), LIST_SEPARATOR
    )
    wide_df = array_to_columns(tag_arrays, "pieces", "sub_item_", N_TAG_COLUMNS)
    return wide_df.withColumn(
        "further_items", when(col("n_pieces") > N_TAG_COLUMNS, overflow)
    ).drop("pieces")


def sub_item_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hours per tag and week. A booking's full hours are counted once for each of its distinct tags."""
    tags = array_distinct(split_on(col("sub_items"), LIST_SEPARATOR))
    exploded = read_valid_snapshots(spark, data_dir).withColumn(
        "sub_item", explode(tags)
    )
    intervals = aggregate_identical_intervals(
        exploded, ["sub_item"], SNAPSHOT_SPAN, "person_hours"
    )
    by_tag_and_week = split_intervals_by_period(
        intervals, SNAPSHOT_SPAN, "week"
    ).groupBy("sub_item", "week_start")
    hours = col("load") * col("days_in_period")
    return by_tag_and_week.agg(
        F.sum("n_entries").alias("n_entries"), F.sum(hours).alias("tagged_hours")
    )
