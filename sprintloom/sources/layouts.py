"""Column layouts for each kind of source file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Field(NamedTuple):
    """A mapping from a source file header to its target column name and data type."""

    header: str
    name: str
    data_type: str
    required: bool = True


Layout = tuple[Field, ...]

# Cell values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN")

CSV_LAYOUTS: dict[str, Layout] = {
    "snapshots": (
        Field("bbid", "bbid", "bigint"),
        Field("bbRefCategory", "bb_ref_category", "string"),
        Field("bbRefName", "bb_ref_name", "string"),
        Field("snapshotId", "snapshot_id", "bigint"),
        Field("snapshotName", "snapshot_name", "string"),
        Field("snapshotStatus", "snapshot_status", "string"),
        Field("snapshotStartDate", "snapshot_start_date", "date"),
        Field("snapshotEndDate", "snapshot_end_date", "date"),
        Field("engagementId", "engagement_id", "bigint"),
        Field("engagementName", "engagement_name", "string"),
        Field("solutionId", "solution_id", "bigint"),
        Field("solutionName", "solution_name", "string"),
        Field("personHours", "person_hours", "double"),
    ),
    "sprints": (
        Field("pkid", "pkid", "bigint"),
        Field("engagementId", "engagement_id", "bigint", required=False),
        Field("team", "team", "string", required=False),
        Field("health", "health", "string", required=False),
        Field("plannedPoints", "planned_points", "string", required=False),
        Field("budgetHours", "budget_hours", "double", required=False),
        Field("openedAt", "opened_at", "timestamp_ntz", required=False),
        Field("closedAt", "closed_at", "timestamp_ntz", required=False),
    ),
    "requests": (
        Field("bbid", "bbid", "bigint"),
        Field("featureexplanation", "featureexplanation", "string"),
        Field("businesspurpose", "businesspurpose", "string"),
        Field("altsolutions", "altsolutions", "string"),
        Field("followup", "followup", "int"),
    ),
}

_WORK_ITEM_FIELDS = (
    Field("Pk Id", "pk_id", "bigint"),
    Field("Sprint Id", "sprint_id", "bigint"),
    Field("Sprint Num", "sprint_num", "double"),
    Field("Num Weeks", "num_weeks", "double"),
    Field("Num Developers", "num_developers", "double"),
    Field("Time Spent Value", "time_spent_value", "double"),
    Field("Start Date", "start_date", "date"),
    Field("End Date", "end_date", "date"),
    Field("Category Id", "category_id", "bigint"),
    Field("Category Name", "category_name", "string"),
)

# Both kinds load into the same table, so their layouts differ in only one source header.
WORKBOOK_LAYOUTS: dict[str, Layout] = {
    "features": (*_WORK_ITEM_FIELDS, Field("Business Value", "item_value", "double")),
    "tasks": (*_WORK_ITEM_FIELDS, Field("Complexityvalue", "item_value", "double")),
}


@dataclass(frozen=True)
class FileSettings:
    """Per-team overrides for source file layouts and export format.

    Only the first of `sheet_names` found in a workbook is read.
    `input_headers` maps declared headers to the ones used in the files, and `output_headers` maps
    exported columns to their headers. If `source_headers` is set, the remaining exported columns
    keep their source headers. If `all_sprint_columns` is set, the snapshot daily hours also include
    every undeclared column of the sprint files.
    """

    sheet_names: Sequence[str] = ("Sheet1",)
    input_headers: Mapping[str, str] = field(default_factory=dict)
    output_headers: Mapping[str, str] = field(default_factory=dict)
    source_headers: bool = False
    all_sprint_columns: bool = False

    def __post_init__(self) -> None:
        declared = {
            column.header
            for layout in (CSV_LAYOUTS | WORKBOOK_LAYOUTS).values()
            for column in layout
        }
        if unknown := sorted(self.input_headers.keys() - declared):
            raise ValueError(f"No kind of file has the headers {unknown}.")

    @property
    def csv_layouts(self) -> dict[str, Layout]:
        """The CSV layouts with the `input_headers` overrides applied."""
        return self._renamed(CSV_LAYOUTS)

    @property
    def workbook_layouts(self) -> dict[str, Layout]:
        """The workbook layouts with the `input_headers` overrides applied."""
        return self._renamed(WORKBOOK_LAYOUTS)

    def export_headers(self, source_header_map: Mapping[str, str]) -> dict[str, str]:
        """Return the column-to-header renames for an export, given each column's source header."""
        return {
            **(source_header_map if self.source_headers else {}),
            **self.output_headers,
        }

    def _renamed(self, layouts: Mapping[str, Layout]) -> dict[str, Layout]:
        def rename(column: Field) -> Field:
            return column._replace(
                header=self.input_headers.get(column.header, column.header)
            )

        return {kind: tuple(map(rename, layout)) for kind, layout in layouts.items()}


DEFAULT_FILE_SETTINGS = FileSettings()
