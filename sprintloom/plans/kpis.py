"""KPI queries: time-weighted business value or complexity, and value per hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sprintloom.functions.numbers import finite_or_null, is_positive, sum_or_zero
from sprintloom.jobs.item_hours import report_kpis
from sprintloom.operators.kpis import (
    value_density,
    effort_sums,
    convert_effort_sums_to_hours,
    build_kpi_panels,
    aggregate_kpis,
    sum_effort_by_month,
    weighted_mean,
)
from sprintloom.plans.inputs import read_work_items
from sprintloom.session import resolve_output_dir
from sprintloom.sources.deliveries import read_source_files
from sprintloom.sources.layouts import DEFAULT_FILE_SETTINGS, FileSettings
from sprintloom.sources.tables import read_table


def sprint_kpi_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Load the feature and task workbooks, allocate capacity, export daily hours and report KPIs per category."""
    return report_kpis(
        read_source_files(spark, data_dir, "workbook_files"),
        resolve_output_dir(spark, output),
        files,
    )


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours spent, time-weighted value and value per hour for each category over the full history."""
    return build_kpi_panels(read_work_items(spark, data_dir))


def monthly_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs per category and month, prorating each item by its days in that month."""
    hours = convert_effort_sums_to_hours(
        sum_effort_by_month(read_work_items(spark, data_dir))
    )
    return aggregate_kpis(hours, ["dataset", "category_name", "month_start"])


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs per engagement and category."""
    sprints = read_table(spark, data_dir, "sprints").filter(
        col("engagement_id").isNotNull()
    )
    hours = convert_effort_sums_to_hours(effort_sums(read_work_items(spark, data_dir)))
    engagement_hours = hours.join(
        sprints.select(col("pkid").alias("sprint_id"), "engagement_id"), "sprint_id"
    )
    return aggregate_kpis(
        engagement_hours, ["dataset", "engagement_id", "category_name"]
    )


def sprint_weighted_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sprint's task effort and complexity: totals, effort-weighted mean and complexity per unit effort."""
    effort = col("time_spent_value")
    complexity = finite_or_null(col("complexityvalue"))
    tasks = read_table(spark, data_dir, "dev_tasks").filter(
        col("sprint_id").isNotNull() & is_positive(effort)
    )
    return tasks.groupBy("sprint_id").agg(
        F.sum(effort).alias("total_effort"),
        sum_or_zero(complexity).alias("total_complexity"),
        weighted_mean(complexity, effort).alias("weighted_complexity"),
        value_density(complexity, effort).alias("complexity_density"),
    )
