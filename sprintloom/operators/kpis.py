"""Weighted means, densities and time-weighted KPIs for work items.

The KPIs are defined on daily rows, but every term is a sum over items. They are therefore computed
from partial aggregates per sprint and category, without joining items to sprints or exploding days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from sprintloom.functions.numbers import sum_or_zero
from sprintloom.operators.allocation import (
    ITEM_SPAN,
    SPRINT_KEYS,
    filter_allocatable_items,
    staffed_effort,
    effort_to_hours,
)
from sprintloom.operators.intervals import split_intervals_by_period
from sprintloom.operators.reshape import columns_to_rows


def value_density(value: Column, weight: Column) -> Column:
    """Aggregate to value per unit of weight. Null values count as 0; a total weight of 0 gives null."""
    return try_divide(sum_or_zero(value), F.sum(weight))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to the weighted mean. Null values count as 0 and their weights are still included."""
    return value_density(weight * value, weight)


def effort_sums(items: DataFrame) -> DataFrame:
    """Sum work item effort per sprint and category. Results from separate batches can be unioned."""
    return _sum_effort(
        filter_allocatable_items(items), ITEM_SPAN.n_days, ["category_name"]
    )


def sum_effort_by_month(items: DataFrame) -> DataFrame:
    """Like `effort_sums`, but also grouped by `month_start`, prorating each item's effort by its days in each month."""
    monthly_items = split_intervals_by_period(
        filter_allocatable_items(items), ITEM_SPAN, "month"
    )
    fraction = coalesce(col("days_in_period") / ITEM_SPAN.n_days, lit(1.0))
    monthly_items = monthly_items.withColumn(
        "time_spent_value", col("time_spent_value") * fraction
    )
    return _sum_effort(
        monthly_items, col("days_in_period"), ["category_name", "month_start"]
    )


def convert_effort_sums_to_hours(sums: DataFrame) -> DataFrame:
    """Convert the effort sums of complete sprints to `hours` and `value_hours` for non-null categories.

    Effort with no category, days or developers counts toward the sprint total but is excluded from the output.
    Each window partition is small because it holds a sprint's aggregates rather than its items.
    """
    sums = sums.withColumn(
        "sprint_effort", F.sum("effort").over(Window.partitionBy(*SPRINT_KEYS))
    )
    hours_df = sums.withColumns(
        {
            "hours": effort_to_hours(col("staffed_effort"), col("sprint_effort")),
            "value_hours": effort_to_hours(col("valued_effort"), col("sprint_effort")),
        }
    )
    valid_df = hours_df.filter(
        col("hours").isNotNull() & col("category_name").isNotNull()
    )
    return valid_df.drop("effort", "sprint_effort", "staffed_effort", "valued_effort")


def aggregate_kpis(hours_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate hour sums into `total_hours`, `weighted_value` and `value_density` per key."""
    return hours_df.groupBy(*keys).agg(
        F.sum("hours").alias("total_hours"),
        value_density(col("value_hours"), col("hours")).alias("weighted_value"),
        value_density(col("value_days"), col("hours")).alias("value_density"),
    )


def build_kpi_panels(items: DataFrame) -> DataFrame:
    """Build the KPI chart data: `total_hours` and `kpi_value` per dataset, `metric` and category."""
    kpis = aggregate_kpis(
        convert_effort_sums_to_hours(effort_sums(items)), ["dataset", "category_name"]
    )
    metric_names = {"weighted_value": "weighted_mean", "value_density": "density"}
    id_columns = ["dataset", "category_name", "total_hours"]
    panels = columns_to_rows(
        kpis.withColumnsRenamed(metric_names),
        id_columns,
        list(metric_names.values()),
        "metric",
        "kpi_value",
    )
    return panels.select(
        "dataset", "metric", "category_name", "total_hours", "kpi_value"
    )


def _sum_effort(items: DataFrame, n_days: Column, group_by: Sequence[str]) -> DataFrame:
    has_daily_hours = n_days.isNotNull() & (col("num_developers") != 0)
    value = col("item_value")
    return items.groupBy(*SPRINT_KEYS, *group_by).agg(
        F.sum("time_spent_value").alias("effort"),
        F.sum(when(has_daily_hours, staffed_effort())).alias("staffed_effort"),
        F.sum(when(has_daily_hours, staffed_effort() * value)).alias("valued_effort"),
        F.sum(when(has_daily_hours, n_days * value)).alias("value_days"),
    )
