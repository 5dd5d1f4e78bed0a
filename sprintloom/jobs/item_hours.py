"""CSV exports of daily feature and task hours, and the accompanying KPI report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sprintloom.jobs.daily_export import write_daily_csv
from sprintloom.jobs.intake import load_workbook_records
from sprintloom.operators.allocation import (
    ITEM_SPAN,
    VALUE_COLUMNS,
    allocate_hours,
    compute_daily_item_rates,
)
from sprintloom.operators.intervals import expand_days
from sprintloom.operators.kpis import build_kpi_panels
from sprintloom.session import checkpoint_to_parquet, repartition_if_small
from sprintloom.sources.layouts import FileSettings
from sprintloom.sources.storage import write_table

_ITEM_COLUMNS = """
    pk_id sprint_id sprint_num num_weeks num_developers time_spent_value start_date end_date category_id
    category_name item_value total_time_spent_value total_time_spent_hrs daily_time_spent_hrs
""".split()


def export_daily_hours(
    items: DataFrame, dataset: str, output: str, settings: FileSettings
) -> DataFrame:
    """Write a dataset's hours per item and day to the CSV directory `<dataset>_daily_hours`, and return them.

    `items` is scanned twice: for the sprint totals, and for the daily rates from which both the CSV and the
    returned DataFrame are expanded.
    """
    items = items.filter(col("dataset") == dataset)
    rates = compute_daily_item_rates(allocate_hours(items)).select(_ITEM_COLUMNS)
    rates = checkpoint_to_parquet(
        rates.withColumnRenamed("item_value", VALUE_COLUMNS[dataset])
    )
    columns = [*rates.columns, "work_date"]
    source_headers = {
        field.name: field.header for field in settings.workbook_layouts[dataset]
    }
    headers = settings.export_headers(
        {**source_headers, VALUE_COLUMNS[dataset]: source_headers["item_value"]}
    )
    write_daily_csv(
        repartition_if_small(rates),
        ITEM_SPAN,
        columns,
        headers,
        output,
        f"{dataset}_daily_hours",
    )
    return expand_days(rates, ITEM_SPAN)


def report_kpis(
    workbook_files: DataFrame, output: str, settings: FileSettings
) -> DataFrame:
    """Load the workbooks, write `work_items`, both datasets' daily hours and `kpi_panels`, and return the panels."""
    items = write_table(
        load_workbook_records(workbook_files, output, settings), output, "work_items"
    )
    for dataset in VALUE_COLUMNS:
        export_daily_hours(items, dataset, output, settings)
    return write_table(build_kpi_panels(items), output, "kpi_panels")
