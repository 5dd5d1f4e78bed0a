"""Operators for block snapshots, which record the hours booked on a building block during a sprint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sprintloom.functions.dates import daily_rate
from sprintloom.functions.numbers import finite_or_null, is_positive, tagged_number
from sprintloom.operators.intervals import Span, expand_days
from sprintloom.operators.joins import equi_join, lookup_join

SNAPSHOT_SPAN = Span("snapshot_start_date", "snapshot_end_date")


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep rows with both dates and finite positive hours. Duplicates and reversed date ranges are not removed."""
    start, end = SNAPSHOT_SPAN.bounds
    return snapshots.filter(
        start.isNotNull() & end.isNotNull() & is_positive(col("person_hours"))
    )


def with_sprint_number(snapshots: DataFrame) -> DataFrame:
    """Add `snapshot_num`, the sprint number parsed from the snapshot's free-text name."""
    return snapshots.withColumn("snapshot_num", tagged_number(col("snapshot_name")))


def with_sprint_exists_flag(snapshots: DataFrame, sprints: DataFrame) -> DataFrame:
    """Add `sprint_known`: whether the snapshot's sprint exists in `sprints`, which must be unique by `pkid`."""
    sprint_lookup = sprints.select(
        col("pkid").alias("snapshot_id"), lit(True).alias("sprint_known")
    )
    joined = lookup_join(snapshots, sprint_lookup, ["snapshot_id"], "left")
    return joined.withColumn("sprint_known", col("sprint_known").isNotNull())


def compute_snapshot_daily_rates(
    snapshots: DataFrame, sprints: DataFrame, sprints_may_repeat: bool = False
) -> DataFrame:
    """Join valid snapshots to their matching sprint rows and add hours per day as `exp_person_hours`.

    The join is null-safe, so null sprint ids match each other. The snapshot's `engagement_id`
    gets the suffix `_x`, and the sprint's gets `_y`.
    """
    sprint_details = sprints.withColumnRenamed("pkid", "snapshot_id")
    if "budget_hours" in sprint_details.columns:
        sprint_details = sprint_details.withColumn(
            "budget_hours", finite_or_null(col("budget_hours"))
        )
    valid_snapshots = with_sprint_number(filter_valid_snapshots(snapshots))
    enriched = equi_join(
        valid_snapshots,
        sprint_details,
        ["snapshot_id"],
        nulls_match=True,
        right_is_lookup=not sprints_may_repeat,
    )
    return enriched.withColumn(
        "exp_person_hours", daily_rate(col("person_hours"), *SNAPSHOT_SPAN.bounds)
    )


def explode_snapshot_daily_hours(snapshots: DataFrame, sprints: DataFrame) -> DataFrame:
    """Explode `compute_snapshot_daily_rates` into one row per `work_date`. Exploding last avoids shuffling daily rows."""
    return expand_days(compute_snapshot_daily_rates(snapshots, sprints), SNAPSHOT_SPAN)


def with_export_outcome(snapshots: DataFrame, sprints: DataFrame) -> DataFrame:
    """Add `outcome`: 'exported', or the first reason the row produces no daily hours."""
    hours, (start, end) = finite_or_null(col("person_hours")), SNAPSHOT_SPAN.bounds
    outcome = (
        when(hours.isNull(), "missing_hours")
        .when(start.isNull() | end.isNull(), "missing_date")
        .when(hours <= 0, "not_positive")
        .when(end < start, "reversed_dates")
        .when(~col("sprint_known"), "unknown_sprint")
        .otherwise("exported")
    )
    return (
        with_sprint_exists_flag(snapshots, sprints)
        .withColumn("outcome", outcome)
        .drop("sprint_known")
    )
