"""Read feature and task records from Excel workbooks.

Executors parse the workbooks and return their cells to Spark as strings. Header validation,
column selection and type casting are done with column expressions.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    get,
    lit,
    ltrim,
    posexplode,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sprintloom.functions.dates import parse_date
from sprintloom.functions.numbers import to_integer, to_number
from sprintloom.session import repartition_if_small
from sprintloom.sources.deliveries import (
    header_indices,
    build_intake_report,
    is_valid_file,
    null_if_missing,
    find_invalid_cells,
)
from sprintloom.sources.layouts import FileSettings, Layout
from sprintloom.sources.sheets import ERROR_CELL_PREFIX, Sheet, read_sheet

_ROWS_PER_CHUNK = 2_000
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "kind": pa.string(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "counts_days_from_1904": pa.bool_(),
        "header": pa.list_(pa.string()),
        "n_records": pa.int64(),
        "first_row": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)


def parse_workbooks(
    files: DataFrame, settings: FileSettings, all_columns: bool = False
) -> DataFrame:
    """Parse one sheet of each workbook into one or more chunks of rows.

    Only the columns declared in the layouts are read, unless `all_columns` is set. This step is
    expensive, so materialize its result before using it for both inspection and reading records.
    """
    declared_headers = {
        field.header
        for layout in settings.workbook_layouts.values()
        for field in layout
    }
    selected_headers = None if all_columns else declared_headers

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            content = file["file_bytes"]
            problem = file["problem"]
            sheet = (
                Sheet(problem)
                if problem
                else read_sheet(content, settings.sheet_names, selected_headers)
            )
            file_fields = {**file, **sheet._asdict(), "n_records": len(sheet.rows)}
            for first_row in range(0, max(len(sheet.rows), 1), _ROWS_PER_CHUNK):
                chunk = {
                    **file_fields,
                    "first_row": first_row,
                    "rows": sheet.rows[first_row : first_row + _ROWS_PER_CHUNK],
                }
                yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)

    files = repartition_if_small(
        files.select("file_id", "kind", "file_name", "file_bytes", "problem")
    )
    return files.mapInArrow(parse_batches, from_arrow_schema(_CHUNK_SCHEMA))


def inspect_workbooks(chunks: DataFrame, settings: FileSettings) -> DataFrame:
    """Return one row per parsed workbook with its `status`, `missing_columns` and `n_records`."""
    return build_intake_report(
        chunks.where(col("first_row") == 0), settings.workbook_layouts
    )


def read_workbook_records(chunks: DataFrame, settings: FileSettings) -> DataFrame:
    """Return the typed work items from all valid workbooks, each with its `file_id` and `dataset`.

    Cells that are absent, hold an error or a missing-value marker, or fail to cast become null. Their rows are kept.
    """
    return _cast_records(
        _select_layout_cells(chunks, settings.workbook_layouts),
        settings.workbook_layouts["features"],
    )


def read_dataset_records(chunks: DataFrame, kind: str, layout: Layout) -> DataFrame:
    """Like `read_workbook_records`, but read the workbooks of a single kind with the given layout."""
    return _cast_records(_select_layout_cells(chunks, {kind: layout}), layout)


def find_rejected_workbook_cells(
    chunks: DataFrame, kind: str, layout: Layout
) -> DataFrame:
    """Return the numeric and date cells in `kind` workbooks that become null due to a cell error or failed cast."""
    rejected = find_invalid_cells(
        _select_layout_cells(chunks, {kind: layout}), layout, _cast_cell
    )
    return rejected.withColumn("raw_value", ltrim("raw_value", lit(ERROR_CELL_PREFIX)))


def _select_layout_cells(chunks: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Explode valid workbooks into rows with the file columns, a 1-based `record_number` and raw field values in `cells`."""
    rows = posexplode(when(is_valid_file(layouts), col("rows"))).alias("index", "row")
    records = chunks.withColumn("places", header_indices(layouts)).select("*", rows)
    record_number = col("first_row") + col("index") + 1
    cells = transform("places", lambda index: get("row", index))
    return records.withColumns({"record_number": record_number, "cells": cells})


def _cast_records(records: DataFrame, layout: Layout) -> DataFrame:
    fields = (
        _cast_cell(get("cells", index), field.data_type).alias(field.name)
        for index, field in enumerate(layout)
    )
    return records.select("file_id", col("kind").alias("dataset"), *fields)


def _cast_cell(cell: Column, data_type: str) -> Column:
    match data_type:
        case "string":
            return when(~cell.startswith(ERROR_CELL_PREFIX), null_if_missing(cell))
        case "double":
            return to_number(cell)
        case "date":
            return coalesce(_excel_serial_to_date(to_number(cell)), parse_date(cell))
        case _:
            # Spreadsheets store every number as a double, so an ID may appear as 12.0 or 1.2E1.
            number = to_number(cell)
            is_exact_integer = (number % 1 == 0) & (F.abs(number) < 2**53)
            return coalesce(
                to_integer(cell, data_type),
                when(is_exact_integer, number.try_cast(data_type)),
            )


def _excel_serial_to_date(serial: Column) -> Column:
    """Convert an Excel serial number to a date, up to the year 9999.

    In the 1900 date system, day 1 is 1900-01-01 and day 60 is the nonexistent 1900-02-29, which becomes null.
    """
    day = floor(serial).try_cast("int")
    epoch = (
        when(col("counts_days_from_1904"), when(day >= 0, "1904-01-01"))
        .when(day > 60, "1899-12-30")
        .when(day.between(1, 59), "1899-12-31")
        .cast("date")
    )
    return when(day <= datediff(lit("9999-12-31"), epoch), date_add(epoch, day))
