"""Jobs for daily building-block hours: a CSV export, a stored table, and an audit of rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from sprintloom.functions.names import named
from sprintloom.functions.numbers import is_positive, sum_or_zero
from sprintloom.jobs.daily_export import write_daily_csv
from sprintloom.jobs.intake import load_csv_records
from sprintloom.operators.intervals import expand_days
from sprintloom.operators.snapshots import (
    SNAPSHOT_SPAN,
    explode_snapshot_daily_hours,
    compute_snapshot_daily_rates,
    with_export_outcome,
)
from sprintloom.session import repartition_if_small
from sprintloom.sources.csv_files import infer_layout
from sprintloom.sources.layouts import FileSettings, Layout
from sprintloom.sources.storage import read_csv, write_table

DAILY_HOURS_COLUMNS = """
    bbid bb_ref_category bb_ref_name snapshot_id snapshot_name snapshot_status snapshot_start_date
    snapshot_end_date engagement_id_x engagement_name solution_id solution_name person_hours snapshot_num
    exp_person_hours work_date engagement_id_y team health planned_points budget_hours opened_at closed_at
""".split()


def export_daily_hours(
    snapshot_files: DataFrame,
    sprint_files: DataFrame,
    output: str,
    settings: FileSettings,
) -> DataFrame:
    """Build the CSV directory `daily_hours` from snapshot and sprint source files, and return its rows.

    Also writes the typed `snapshots` and `sprints` tables and their file reports under `output`.
    """
    snapshot_layout = settings.csv_layouts["snapshots"]
    sprint_layout = settings.csv_layouts["sprints"]
    extra_fields = (
        _infer_undeclared_columns(sprint_files, sprint_layout)
        if settings.all_sprint_columns
        else ()
    )
    snapshots = write_table(
        load_csv_records(snapshot_files, "snapshots", snapshot_layout, output),
        output,
        "snapshots",
    )
    sprints = write_table(
        load_csv_records(sprint_files, "sprints", sprint_layout + extra_fields, output),
        output,
        "sprints",
    )
    rates = compute_snapshot_daily_rates(snapshots, sprints, sprints_may_repeat=True)

    columns = [*DAILY_HOURS_COLUMNS, *(field.name for field in extra_fields)]
    fields = snapshot_layout + sprint_layout
    suffixes = ("", "_x", "_y")
    headers = settings.export_headers(
        {
            name + suffix: header + suffix
            for header, name, *_ in fields
            for suffix in suffixes
        }
    )
    export_path = write_daily_csv(
        rates, SNAPSHOT_SPAN, columns, headers, output, "daily_hours"
    )
    aliased_cols = (
        named(column).alias(headers.get(column, column)) for column in columns
    )
    return read_csv(
        rates.sparkSession,
        export_path,
        expand_days(rates, SNAPSHOT_SPAN).select(*aliased_cols).schema,
    )


def store_daily_hours(
    snapshots: DataFrame, sprints: DataFrame, output: str
) -> DataFrame:
    """Rebuild the `daily_hours` table from the full snapshot history, and return its rows."""
    daily_hours = explode_snapshot_daily_hours(repartition_if_small(snapshots), sprints)
    return write_table(daily_hours.select(DAILY_HOURS_COLUMNS), output, "daily_hours")


def audit_rejects(snapshots: DataFrame, sprints: DataFrame, output: str) -> DataFrame:
    """Write rows that produce no daily hours to `quarantine`; return counts and hours per engagement and outcome."""
    classified = with_export_outcome(snapshots, sprints)
    hours = col("person_hours")
    write_table(classified.filter(col("outcome") != "exported"), output, "quarantine")
    return classified.groupBy("engagement_id", "outcome").agg(
        count("*").alias("n_rows"),
        sum_or_zero(when(is_positive(hours), hours)).alias("positive_hours"),
    )


def _infer_undeclared_columns(
    sprint_files: DataFrame, declared_layout: Layout
) -> Layout:
    """Infer the undeclared columns of the sprint files and their types, appending _y to names that collide."""
    declared_headers = {field.header for field in declared_layout}
    used_names = {"file_id", "pkid", "engagement_id", *DAILY_HOURS_COLUMNS}
    extra_fields = []
    for field in infer_layout(sprint_files, "sprints"):
        if field.header not in declared_headers:
            while field.name.lower() in used_names:
                field = field._replace(name=f"{field.name}_y")
            used_names.add(field.name.lower())
            extra_fields.append(field)
    return tuple(extra_fields)
