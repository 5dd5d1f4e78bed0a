"""Work item plans that convert the relative effort of features and tasks into hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from sprintloom.functions.numbers import finite_or_null, sum_or_zero
from sprintloom.jobs.item_hours import export_daily_hours
from sprintloom.jobs.task_hours import TaskHoursTable
from sprintloom.operators.allocation import (
    ITEM_SPAN,
    filter_allocatable_items,
    allocate_hours,
    staffed_effort,
    effort_to_hours,
)
from sprintloom.operators.reshape import columns_to_rows
from sprintloom.plans.inputs import read_work_items
from sprintloom.session import resolve_output_dir
from sprintloom.sources.layouts import DEFAULT_FILE_SETTINGS, FileSettings
from sprintloom.sources.tables import read_table

FEATURE_MEASURES = (
    "sprint_num",
    "num_weeks",
    "num_developers",
    "time_spent_value",
    "business_value",
)
HOURS_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def allocate_sprint_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each sprint's capacity (40 hours per developer) to its features and, separately, to its tasks."""
    allocated = allocate_hours(read_work_items(spark, data_dir))
    return allocated.drop("sprint_num", "num_weeks", "category_id", "exported_at")


def feature_daily_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Export the allocated hours per application feature and calendar day as CSV."""
    return export_daily_hours(
        read_work_items(spark, data_dir),
        "features",
        resolve_output_dir(spark, output),
        files,
    )


def task_daily_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Export the allocated hours per development task and calendar day as CSV."""
    return export_daily_hours(
        read_work_items(spark, data_dir),
        "tasks",
        resolve_output_dir(spark, output),
        files,
    )


def task_hours_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert task exports in yearly batches into a table that holds hours only for each task's latest version."""
    table = TaskHoursTable(spark, resolve_output_dir(spark, output))
    table.merge_by_year(read_table(spark, data_dir, "dev_tasks"))
    return table.read()


def sprint_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sprint's headcount range and the hours excluded from the daily export due to invalid dates."""
    sprint_effort = F.sum("time_spent_value")
    undated_effort = sum_or_zero(when(ITEM_SPAN.n_days.isNull(), staffed_effort()))
    by_sprint = filter_allocatable_items(read_work_items(spark, data_dir)).groupBy(
        "dataset", "sprint_id"
    )
    return by_sprint.agg(
        count("*").alias("n_items"),
        F.min("num_developers").alias("min_developers"),
        F.max("num_developers").alias("max_developers"),
        effort_to_hours(F.sum(staffed_effort()), sprint_effort).alias(
            "allocated_hours"
        ),
        effort_to_hours(undated_effort, sprint_effort).alias("undated_hours"),
    )


def feature_task_hours_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature-based and task-based hours per sprint and category."""
    # Use conditional aggregation, because joining the two datasets on sprint would fan out their rows.
    grouped = filter_allocatable_items(read_work_items(spark, data_dir)).groupBy(
        "sprint_id", "category_name"
    )
    agg_exprs, hours_cols = [], []
    for dataset, name in (("features", "feature_hours"), ("tasks", "task_hours")):
        in_dataset = col("dataset") == dataset
        agg_exprs += [
            count_if(in_dataset).alias(f"n_{dataset}"),
            F.sum(when(in_dataset, col("time_spent_value"))).alias(f"{dataset}_effort"),
            F.sum(when(in_dataset, staffed_effort())).alias(f"{dataset}_staffed"),
        ]
        sprint_effort = F.sum(f"{dataset}_effort").over(Window.partitionBy("sprint_id"))
        hours_cols.append(
            effort_to_hours(col(f"{dataset}_staffed"), sprint_effort).alias(name)
        )
    comparison = grouped.agg(*agg_exprs).select(
        "sprint_id", "category_name", "n_features", "n_tasks", *hours_cols
    )
    return comparison.filter(col("category_name").isNotNull())


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of hours per item, by dataset and category."""
    items = allocate_hours(read_work_items(spark, data_dir)).filter(
        col("category_name").isNotNull()
    )
    quantiles = percentile_approx(
        "total_time_spent_hrs", list(HOURS_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return items.groupBy("dataset", "category_name").agg(
        count("*").alias("n_items"),
        *(quantiles[index].alias(name) for index, name in enumerate(HOURS_QUANTILES)),
    )


def feature_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric feature columns to long format for profiling and charting, keeping null values."""
    features = read_table(spark, data_dir, "app_features")
    long_df = columns_to_rows(
        features, ["pk_id", "exported_at"], FEATURE_MEASURES, "measure", "measure_value"
    )
    return long_df.withColumn("measure_value", finite_or_null(col("measure_value")))
