"""Daily exports that preserve the headers and undeclared columns of the source files.

Headers are treated as data. Columns use internal names throughout and are renamed to their headers only on write.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from sprintloom.functions.numbers import sum_or_zero
from sprintloom.jobs.daily_export import write_daily_csv
from sprintloom.jobs.intake import (
    load_csv_records,
    receive_csv_files,
    receive_workbooks,
)
from sprintloom.operators.allocation import (
    ITEM_SPAN,
    allocate_hours,
    compute_daily_item_rates,
)
from sprintloom.operators.intervals import Span
from sprintloom.operators.snapshots import SNAPSHOT_SPAN, compute_snapshot_daily_rates
from sprintloom.session import checkpoint_to_parquet
from sprintloom.sources.csv_files import read_csv_records
from sprintloom.sources.deliveries import discover_extra_fields
from sprintloom.sources.layouts import Field, FileSettings, Layout
from sprintloom.sources.storage import read_csv, write_table
from sprintloom.sources.workbooks import read_dataset_records

# Computed columns that each export appends to the source columns.
_ITEM_COMPUTED_FIELDS = (
    Field("Total Time Spent Value", "total_time_spent_value", "double"),
    Field("Total Time Spent Hrs", "total_time_spent_hrs", "double"),
    Field("Daily Time Spent Hrs", "daily_time_spent_hrs", "double"),
    Field("date", "work_date", "date"),
)
_SNAPSHOT_COMPUTED_FIELDS = (
    Field("snapshotNum", "snapshot_num", "double"),
    Field("expPersonHours", "exp_person_hours", "double"),
    Field("date", "work_date", "date"),
)


def export_workbook_hours(
    workbook_files: DataFrame, output: str, settings: FileSettings
) -> DataFrame:
    """Write the `<dataset>_daily_hours` CSV directories, a file report and `control_totals`, and return the totals.

    Undeclared columns are passed through as strings. A computed column replaces a source column with the same header.
    """
    parsed_files = receive_workbooks(workbook_files, output, settings, all_columns=True)
    totals = []
    computed_headers = {field.header for field in _ITEM_COMPUTED_FIELDS}
    for dataset, declared_layout in settings.workbook_layouts.items():
        source_layout = declared_layout + discover_extra_fields(
            parsed_files, dataset, declared_layout
        )
        rates = compute_daily_item_rates(
            allocate_hours(
                checkpoint_to_parquet(
                    read_dataset_records(parsed_files, dataset, source_layout)
                )
            )
        )
        passthrough_fields = tuple(
            field for field in source_layout if field.header not in computed_headers
        )
        layout = _override_headers(
            passthrough_fields + _ITEM_COMPUTED_FIELDS, settings.output_headers
        )
        exported = _export_daily_rows(
            rates, ITEM_SPAN, layout, output, f"{dataset}_daily_hours"
        )
        totals.append(
            compute_control_totals(exported, layout).select(
                lit(dataset).alias("dataset"), "*"
            )
        )
    return write_table(reduce(DataFrame.unionByName, totals), output, "control_totals")


def export_snapshot_hours(
    snapshot_files: DataFrame,
    sprint_files: DataFrame,
    output: str,
    settings: FileSettings,
) -> DataFrame:
    """Write the file reports and the CSV directory `daily_hours`, which includes every sprint column as a string.

    Returns the exported rows, with non-null sprint values as a sorted array of 'header=text' in `sprint_cells`.
    """
    snapshot_layout = settings.csv_layouts["snapshots"]
    sprint_key = tuple(
        field for field in settings.csv_layouts["sprints"] if field.required
    )
    parsed_files = receive_csv_files(sprint_files, "sprints", sprint_key, output)
    extra_fields = discover_extra_fields(parsed_files, "sprints", sprint_key)
    sprints = checkpoint_to_parquet(
        read_csv_records(parsed_files, "sprints", sprint_key + extra_fields)
    )
    snapshots = checkpoint_to_parquet(
        load_csv_records(snapshot_files, "snapshots", snapshot_layout, output)
    )

    base_layout = snapshot_layout + _SNAPSHOT_COMPUTED_FIELDS
    layout = _override_headers(
        _merge_layouts(base_layout, extra_fields), settings.output_headers
    )
    rates = compute_snapshot_daily_rates(snapshots, sprints, sprints_may_repeat=True)
    exported = _export_daily_rows(rates, SNAPSHOT_SPAN, layout, output, "daily_hours")
    cells = array(
        *(
            concat(lit(f"{field.header}="), field.name)
            for field in layout[len(base_layout) :]
        )
    )
    sorted_cells = sort_array(array_compact(cells.cast("array<string>")))
    return exported.select(
        *(field.name for field in base_layout), sorted_cells.alias("sprint_cells")
    )


def compute_control_totals(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute `n_rows`, `n_filled` and, for double columns, `column_total` per `header` in a single pass."""

    def summarize_column(field: Field) -> Column:
        total = sum_or_zero(field.name) if field.data_type == "double" else lit(None)
        return struct(
            lit(field.header).alias("header"),
            count("*").alias("n_rows"),
            count(field.name).alias("n_filled"),
            total.cast("double").alias("column_total"),
        )

    return df.agg(array(*map(summarize_column, layout)).alias("columns")).select(
        inline("columns")
    )


def _export_daily_rows(
    rates: DataFrame, span: Span, layout: Layout, output: str, name: str
) -> DataFrame:
    """Write one CSV row per interval and day, then read the export back with the internal column names."""
    headers = {field.name: field.header for field in layout}
    export_path = write_daily_csv(rates, span, list(headers), headers, output, name)
    schema = ", ".join(f"{field.name} {field.data_type}" for field in layout)
    return read_csv(rates.sparkSession, export_path, schema, by_position=True)


def _merge_layouts(left: Layout, right: Layout) -> Layout:
    """Concatenate two layouts, suffixing shared headers with _x (left) or _y (right) until they are unique."""
    left_headers, right_headers = (
        {field.header for field in side} for side in (left, right)
    )
    shared_headers = left_headers & right_headers
    all_headers = left_headers | right_headers

    def disambiguate(field: Field, suffix: str) -> Field:
        header = field.header
        while field.header in shared_headers and header in all_headers:
            header += suffix
        return field._replace(header=header)

    return (
        *(disambiguate(field, "_x") for field in left),
        *(disambiguate(field, "_y") for field in right),
    )


def _override_headers(layout: Layout, overrides: Mapping[str, str]) -> Layout:
    """Apply header `overrides` to the layout, looking each field up by its default header, then by its name."""
    headers = [
        overrides.get(field.header, overrides.get(field.name, field.header))
        for field in layout
    ]
    if len(set(headers)) < len(headers):
        raise ValueError(
            f"Two exported columns would have the header {max(headers, key=headers.count)!r}."
        )
    return tuple(
        field._replace(header=header) for field, header in zip(layout, headers)
    )
