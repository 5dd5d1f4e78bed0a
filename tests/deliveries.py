"""Builders for test source files, and a pure-Python reference implementation of the CSV reader."""

import csv
import io
import math
import re
import zipfile
from contextlib import suppress
from datetime import date, datetime
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sprintloom.sources.layouts import CSV_LAYOUTS, MISSING_MARKERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """The raw XML that follows a cell's reference attribute, such as 't="e"><v>#N/A</v></c>'."""


def make_source_file_rows(*files):
    """Build source file table rows from (kind, content) pairs, with file IDs starting at 0."""
    delivered_at = datetime(2024, 1, 1)
    return [
        {
            "file_id": n,
            "kind": kind,
            "file_name": f"file_{n}",
            "delivered_at": delivered_at,
            "file_bytes": content,
        }
        for n, (kind, content) in enumerate(files)
    ]


def make_csv_bytes(rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def make_workbook_bytes(sheets, from_1904=False, inline_strings=False):
    """Build an .xlsx file from a mapping of sheet names to rows of strings, numbers, dates, `RawCell` or None (no cell)."""
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            value = (
                value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))
            ).days
        if not isinstance(value, str):
            return f"><v>{value}</v></c>"
        rich_text = f"<r><rPr><b/></rPr><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        text = (
            rich_text if len(value) % 2 else f"<t>{escape(value)}</t>"
        ) + "<rPh><t>hint</t></rPh>"
        shared_strings.append(f"<si>{text}</si>")
        return (
            f't="inlineStr"><is>{text}</is></c>'
            if inline_strings
            else f't="s"><v>{len(shared_strings) - 1}</v></c>'
        )

    def render_row(row_number, values):
        cells = (
            f'<c r="{chr(65 + n)}{row_number}" {render_cell(value)}'
            for n, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    for n, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/worksheets/{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{9 - n}" r:id="w{n}"/>'
        rels_xml += f'<Relationship Id="w{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/{n}.xml"/>'
    content = f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{content}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def reference_csv_rows(content):
    """Return the header and records of a CSV file, or an empty list if it is not valid UTF-8."""
    with suppress(UnicodeDecodeError):
        return [
            row
            for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            if row
        ]
    return []


def reference_csv_records(files, kind):
    """Return the typed records from the CSV files of the given kind as an Arrow table."""
    layout, records = CSV_LAYOUTS[kind], []
    for file in files:
        header, *rows = reference_csv_rows(file["file_bytes"]) or [[]]
        if file["kind"] == kind and all(
            field.header in header for field in layout if field.required
        ):
            for row in rows:
                cells = dict(reversed(list(zip(header, row))))
                typed_values = {
                    field.name: _parse_cell(
                        cells.get(field.header, ""), field.data_type
                    )
                    for field in layout
                }
                records.append({"file_id": file["file_id"], **typed_values})
    columns = ", ".join(f"{field.name} {field.data_type}" for field in layout)
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(f"file_id bigint, {columns}"))
    )


def fits_integer(text, bits=64):
    return bool(re.fullmatch(" *[+-]?[0-9]+ *", text)) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)


def is_decimal(text):
    return bool(
        re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    )


def _parse_cell(text, data_type):
    if text in MISSING_MARKERS:
        return None
    if data_type in ("int", "bigint"):
        return (
            int(text) if fits_integer(text, 32 if data_type == "int" else 64) else None
        )
    if data_type == "double":
        return float(text) if is_decimal(text) and math.isfinite(float(text)) else None
    if data_type == "string":
        return text
    for fmt in (
        ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%m/%d/%Y")
        if data_type == "date"
        else ("%Y-%m-%d %H:%M:%S",)
    ):
        with suppress(ValueError):
            timestamp = datetime.strptime(text, fmt)
            return timestamp.date() if data_type == "date" else timestamp
    return None
