"""Convert the relative effort of work items to hours by allocating each sprint's capacity proportionally.

Features and tasks are two views of the same work, so each `dataset` gets a sprint's full capacity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from sprintloom.functions.dates import daily_rate
from sprintloom.functions.numbers import finite_or_null, is_positive
from sprintloom.operators.groups import with_group_total
from sprintloom.operators.intervals import Span

HOURS_PER_DEVELOPER = 40
ITEM_SPAN = Span("start_date", "end_date")
SPRINT_KEYS = ("sprint_id", "dataset")

# Name of the item value column in each dataset.
VALUE_COLUMNS = {"features": "business_value", "tasks": "complexityvalue"}


def to_work_items(df: DataFrame, dataset: str) -> DataFrame:
    """Convert feature or task rows to the common schema, with `dataset` and a finite or null `item_value`."""
    items = df.withColumnRenamed(VALUE_COLUMNS[dataset], "item_value")
    return items.select(lit(dataset).alias("dataset"), "*").withColumn(
        "item_value", finite_or_null(col("item_value"))
    )


def is_allocatable() -> Column:
    """Return whether an item has positive effort, a sprint id, and a finite sprint number, length and headcount."""
    condition = is_positive(col("time_spent_value")) & col("sprint_id").isNotNull()
    for name in ("sprint_num", "num_weeks", "num_developers"):
        condition &= finite_or_null(col(name)).isNotNull()
    return condition


def filter_allocatable_items(items: DataFrame) -> DataFrame:
    """Keep the items that are eligible for a share of sprint capacity."""
    return items.filter(is_allocatable())


def staffed_effort() -> Column:
    """Return an item's effort times its headcount. Unlike hours, this can be summed before the sprint total is known."""
    return col("time_spent_value") * col("num_developers")


def effort_to_hours(effort: Column, sprint_effort: Column) -> Column:
    """Convert headcount-weighted `effort` to hours, given the sprint's total effort."""
    return effort / sprint_effort * HOURS_PER_DEVELOPER


def item_hours(hours_per_developer: Column | float = HOURS_PER_DEVELOPER) -> Column:
    """Return an item's allocated hours. Requires the sprint's `total_time_spent_value` column."""
    share = col("time_spent_value") / col("total_time_spent_value")
    return share * hours_per_developer * col("num_developers")


def allocate_hours(
    items: DataFrame, hours_per_developer: Column | float = HOURS_PER_DEVELOPER
) -> DataFrame:
    """Return allocatable items with the sprint's `total_time_spent_value` and the item's `total_time_spent_hrs`.

    Sprint length is ignored by default; pass `40 * col("num_weeks")` to account for it.
    """
    with_totals = with_group_total(
        filter_allocatable_items(items),
        SPRINT_KEYS,
        "time_spent_value",
        "total_time_spent_value",
    )
    return with_totals.withColumn(
        "total_time_spent_hrs", item_hours(hours_per_developer)
    )


def compute_daily_item_rates(allocated_items: DataFrame) -> DataFrame:
    """Keep items with non-zero hours and a valid date range, and add hours per day as `daily_time_spent_hrs`."""
    hours = col("total_time_spent_hrs")
    valid_items = allocated_items.filter((hours != 0) & ITEM_SPAN.has_days)
    return valid_items.withColumn(
        "daily_time_spent_hrs", daily_rate(hours, *ITEM_SPAN.bounds)
    )
