"""Queries that ingest and validate source files, and export CSV in the source layout."""

from pyspark.sql import DataFrame, SparkSession

from sprintloom.jobs.intake import (
    find_rejected_cells,
    load_csv_records,
    load_workbook_records,
    screen_deliveries,
)
from sprintloom.jobs.source_exports import export_snapshot_hours, export_workbook_hours
from sprintloom.operators.corpus import TEXT_FIELDS
from sprintloom.session import resolve_output_dir
from sprintloom.sources.csv_files import (
    infer_column_types,
    infer_layout,
    open_csv_files,
    read_csv_records,
)
from sprintloom.sources.deliveries import read_source_files
from sprintloom.sources.layouts import DEFAULT_FILE_SETTINGS, FileSettings
from sprintloom.sources.storage import read_csv, write_csv
from sprintloom.sources.tables import read_table

MULTI_SHEET_SETTINGS = FileSettings(sheet_names=("Sheet1", "Export"))


def snapshot_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Ingest the snapshot CSV files into one typed table."""
    return _ingest_csv(spark, data_dir, "snapshots", output, files)


def sprint_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Ingest the sprint CSV files into one typed lookup table."""
    return _ingest_csv(spark, data_dir, "sprints", output, files)


def request_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Ingest the labelled request CSV files, preserving the free text verbatim."""
    return _ingest_csv(spark, data_dir, "requests", output, files)


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Ingest the feature and task workbooks into one typed table."""
    workbook_files = read_source_files(spark, data_dir, "workbook_files")
    return load_workbook_records(
        workbook_files, resolve_output_dir(spark, output), files
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each kind of CSV file from all its cells, with counts of populated and missing values."""
    return infer_column_types(read_source_files(spark, data_dir, "csv_files"))


def sprint_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the sprint CSV files using an inferred schema instead of a declared layout."""
    csv_files = read_source_files(spark, data_dir, "csv_files", "sprints")
    return read_csv_records(
        open_csv_files(csv_files), "sprints", infer_layout(csv_files, "sprints")
    )


def file_intake_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Report the status of every source file and quarantine invalid files, so that none is silently dropped."""
    csv_files, workbook_files = (
        read_source_files(spark, data_dir, name)
        for name in ("csv_files", "workbook_files")
    )
    report = screen_deliveries(
        csv_files, workbook_files, resolve_output_dir(spark, output), files
    )
    return report.select(
        "file_type", "file_id", "kind", "status", "missing_columns", "n_records"
    )


def rejected_cell_report(
    spark: SparkSession, data_dir: str, files: FileSettings = DEFAULT_FILE_SETTINGS
) -> DataFrame:
    """List the numeric and date values that parse to null, so that they can be corrected at the source."""
    csv_files, workbook_files = (
        read_source_files(spark, data_dir, name)
        for name in ("csv_files", "workbook_files")
    )
    return find_rejected_cells(csv_files, workbook_files, files)


def configured_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = MULTI_SHEET_SETTINGS,
) -> DataFrame:
    """Export daily feature and task hours with all workbook columns and headers, and return control totals."""
    workbook_files = read_source_files(spark, data_dir, "workbook_files")
    return export_workbook_hours(
        workbook_files, resolve_output_dir(spark, output), files
    )


def passthrough_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Export daily snapshot hours with the source headers, passing through all columns of the sprint files."""
    snapshots, sprints = (
        read_source_files(spark, data_dir, "csv_files", kind)
        for kind in ("snapshots", "sprints")
    )
    exported = export_snapshot_hours(
        snapshots, sprints, resolve_output_dir(spark, output), files
    )
    return exported.select(
        "bbid",
        "snapshot_id",
        "snapshot_num",
        "exp_person_hours",
        "work_date",
        "sprint_cells",
    )


def request_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the requests' free text to a directory of CSV files and read it back."""
    requests = read_table(spark, data_dir, "feature_requests").select(
        "bbid", *TEXT_FIELDS, "followup"
    )
    return read_csv(
        spark,
        write_csv(requests, resolve_output_dir(spark, output), "requests"),
        requests.schema,
    )


def _ingest_csv(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    output: str | None,
    files: FileSettings,
) -> DataFrame:
    csv_files = read_source_files(spark, data_dir, "csv_files", kind)
    return load_csv_records(
        csv_files, kind, files.csv_layouts[kind], resolve_output_dir(spark, output)
    )
