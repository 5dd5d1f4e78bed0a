"""Workload plans that aggregate overlapping bookings by day or month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when, zeroifnull

from sprintloom.functions.numbers import finite_or_null
from sprintloom.operators.allocation import ITEM_SPAN
from sprintloom.operators.intervals import (
    Span,
    count_intervals_per_day,
    daily_load,
    build_date_spine_per_key,
    expand_days,
    build_load_segments,
    split_intervals_by_period,
)
from sprintloom.operators.joins import equi_join
from sprintloom.operators.snapshots import (
    SNAPSHOT_SPAN,
    filter_valid_snapshots,
    with_sprint_exists_flag,
)
from sprintloom.plans.inputs import read_valid_snapshots
from sprintloom.sources.tables import read_table

# Loads of at least this fraction of the peak count as ties, so floating-point summation order can't shift peak_date.
_PEAK_TOLERANCE = 0.999999


def engagement_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the daily rates of each engagement's overlapping bookings, excluding idle days."""
    snapshots = read_valid_snapshots(spark, data_dir).filter(
        col("engagement_id").isNotNull()
    )
    load_df = daily_load(snapshots, ["engagement_id"], SNAPSHOT_SPAN, "person_hours")
    return load_df.withColumnRenamed("load", "load_hours")


def engagement_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engagement's peak load, earliest peak date and mean load over its active days."""
    load = col("load_hours")
    is_peak = (
        load >= F.max(load).over(Window.partitionBy("engagement_id")) * _PEAK_TOLERANCE
    )
    daily_df = engagement_daily_load(spark, data_dir).withColumn(
        "peak_date", when(is_peak, col("work_date"))
    )
    return daily_df.groupBy("engagement_id").agg(
        count("*").alias("active_days"),
        avg(load).alias("mean_load"),
        F.max(load).alias("peak_load"),
        F.min("peak_date").alias("peak_date"),
    )


def category_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily load per category over the full date range, filling idle days with zero."""
    snapshots = read_table(spark, data_dir, "block_snapshots")
    keys = ["bb_ref_category"]
    load_df = daily_load(
        filter_valid_snapshots(snapshots), keys, SNAPSHOT_SPAN, "person_hours"
    )
    grid = build_date_spine_per_key(snapshots, keys, SNAPSHOT_SPAN).join(
        load_df, [*keys, "work_date"], "left"
    )
    return grid.select(*keys, "work_date", zeroifnull("load").alias("load_hours"))


def block_load_with_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's daily load and join every snapshot row of that block to each active day."""
    snapshots = read_table(spark, data_dir, "block_snapshots")
    segment_span = Span("first_day", "last_day")
    segments = build_load_segments(
        filter_valid_snapshots(snapshots),
        ["bbid"],
        SNAPSHOT_SPAN,
        "person_hours",
        segment_span,
    )
    detail_cols = ["exported_at", "snapshot_id", *SNAPSHOT_SPAN, "person_hours"]
    sources = snapshots.select("bbid", *detail_cols).withColumn(
        "person_hours", finite_or_null(col("person_hours"))
    )
    daily_df = expand_days(equi_join(sources, segments, ["bbid"]), segment_span)
    return daily_df.select(
        "bbid", "work_date", col("load").alias("load_hours"), *detail_cols
    )


def solution_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the exported hours per engagement, solution and month, with a running total."""
    keys = ["engagement_id", "solution_id"]
    snapshots = with_sprint_exists_flag(
        read_valid_snapshots(spark, data_dir), read_table(spark, data_dir, "sprints")
    )
    exported = snapshots.filter(col("sprint_known") & SNAPSHOT_SPAN.has_days).dropna(
        subset=keys
    )
    prorated_hours = col("person_hours") / SNAPSHOT_SPAN.n_days * col("days_in_period")
    monthly = split_intervals_by_period(exported, SNAPSHOT_SPAN, "month").groupBy(
        *keys, "month_start"
    )
    monthly = monthly.agg(
        F.sum(prorated_hours).alias("month_hours"),
        count_distinct("bbid").alias("n_blocks"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("month_start")
    return monthly.withColumn(
        "hours_to_date", F.sum("month_hours").over(cumulative_window)
    )


def calendar_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks that start, end and are open on each day of the tasks' date range."""
    return count_intervals_per_day(read_table(spark, data_dir, "dev_tasks"), ITEM_SPAN)
