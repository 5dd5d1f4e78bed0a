"""Tests for workbook ingestion and the file intake report. The corrupt files are synthetic."""

import itertools
from datetime import date

import pytest

from sprintloom.plans.files import file_intake_report, workbook_ingest
from sprintloom.sources.layouts import WORKBOOK_LAYOUTS
from tests.deliveries import RawCell, make_source_file_rows, make_workbook_bytes
from tests.support import sort_rows, collect_sorted_rows, write_input

HEADERS = {
    kind: [field.header for field in layout]
    for kind, layout in WORKBOOK_LAYOUTS.items()
}
ITEM = (
    7,
    2**62,
    3.0,
    2.0,
    4.5,
    0.5,
    date(2024, 2, 28),
    date(2024, 3, 1),
    12,
    " R&D <帳票> ",
    8.0,
)


def ingest_workbooks(spark, data_dir, *files):
    write_input(data_dir, "workbook_files", make_source_file_rows(*files))
    return workbook_ingest(spark, str(data_dir))


def test_records_round_trip_for_all_workbook_variants(spark, tmp_path):
    items = [
        ITEM,
        ITEM,
        *(
            ITEM[:null_index] + (None,) + ITEM[null_index + 1 :]
            for null_index in range(len(ITEM))
        ),
    ]
    files, expected = [], []
    for kind, use_1904_epoch, inline_strings in itertools.product(
        HEADERS, [False, True], [False, True]
    ):
        rows = [
            ["Remark", *reversed(HEADERS[kind])],
            [],
            [RawCell("/>")],
            *([None, *reversed(item)] for item in items),
        ]
        sheets = {"Draft": [HEADERS[kind], ITEM], "Sheet1": [*rows, ["only a remark"]]}
        expected += [
            (len(files), kind, *item) for item in [*items, (None,) * len(ITEM)]
        ]
        files.append(
            (kind, make_workbook_bytes(sheets, use_1904_epoch, inline_strings))
        )
    assert collect_sorted_rows(ingest_workbooks(spark, tmp_path, *files)) == sort_rows(
        expected
    )


def test_ingest_reads_all_rows_of_large_sheet(spark, tmp_path):
    content = make_workbook_bytes(
        {"Sheet1": [HEADERS["tasks"], *([n] for n in range(4_500))]}
    )
    assert collect_sorted_rows(
        ingest_workbooks(spark, tmp_path, ("tasks", content)), "pk_id"
    ) == [(n,) for n in range(4_500)]


EDGE_CASE_CELLS = {
    "sprint_id": {
        "12": 12,
        12.0: 12,
        "1.2E1": 12,
        12.5: None,
        1e30: None,
        "twelve": None,
    },
    "num_weeks": {
        " 2.5 ": 2.5,
        RawCell("><f>1+1</f><v>2</v></c>"): 2.0,
        RawCell('t="e"><f>1/0</f><v>#DIV/0!</v></c>'): None,
        RawCell('t="b"><v>1</v></c>'): None,
        "NaN": None,
        "2w": None,
    },
    "start_date": {
        45000.99: date(2023, 3, 15),
        "2023-03-15": date(2023, 3, 15),
        RawCell('t="d"><v>2023-03-15T10:00:00</v></c>'): date(2023, 3, 15),
        59: date(1900, 2, 28),
        61: date(1900, 3, 1),
        **dict.fromkeys([60, 0, -3, 3e6, 1e300, "2023-02-30", "3/15/2023", "TBD"]),
    },
    "category_name": {
        "": None,
        "n/a": None,
        "n/a ": "n/a ",
        RawCell('t="str"><f>A1</f><v>Forms</v></c>'): "Forms",
    },
}


@pytest.mark.parametrize("column", EDGE_CASE_CELLS)
def test_parses_edge_case_cells(spark, tmp_path, column):
    column_index = [field.name for field in WORKBOOK_LAYOUTS["tasks"]].index(column)
    rows = (
        [n, *[None] * (column_index - 1), cell]
        for n, cell in enumerate(EDGE_CASE_CELLS[column])
    )
    records_df = ingest_workbooks(
        spark,
        tmp_path,
        ("tasks", make_workbook_bytes({"Sheet1": [HEADERS["tasks"], *rows]})),
    )
    assert collect_sorted_rows(records_df, "pk_id", column) == list(
        enumerate(EDGE_CASE_CELLS[column].values())
    )


def test_intake_reports_status_per_file_and_quarantines_invalid_files(spark, tmp_path):
    valid_workbook = make_workbook_bytes({"Sheet1": [HEADERS["tasks"], ITEM, ITEM]})
    workbooks = {
        ("tasks", valid_workbook): ("ok", None, 2),
        ("sprints", valid_workbook): ("unknown_kind", None, 0),
        ("features", valid_workbook): ("missing_column", "Business Value", 0),
        ("tasks", valid_workbook[:-40]): ("unreadable", None, 0),
        ("tasks", b""): ("unreadable", None, 0),
        (
            "tasks",
            make_workbook_bytes(
                {"Sheet1": [HEADERS["tasks"], ITEM, [RawCell("><v>")]]}
            ),
        ): ("unreadable", None, 0),
        ("tasks", make_workbook_bytes({"Export": [HEADERS["tasks"], ITEM]})): (
            "missing_sheet",
            None,
            0,
        ),
        ("tasks", make_workbook_bytes({"Sheet1": [HEADERS["tasks"], []]})): (
            "no_records",
            None,
            0,
        ),
    }
    csv_files = {
        ("sprints", b"pkid\n1\n\nNA\n"): ("ok", None, 2),
        ("tasks", b""): ("unknown_kind", None, 0),
        ("sprints", b"\xef\xbb\xbf\n"): ("unreadable", None, 0),
        ("sprints", b"pkid\n\xff"): ("unreadable", None, 0),
        ("requests", b"businesspurpose,featureexplanation,Bbid"): (
            "missing_column",
            "altsolutions,bbid,followup",
            0,
        ),
        ("sprints", b"pkid\r\n\r\n"): ("no_records", None, 0),
    }
    write_input(tmp_path, "workbook_files", make_source_file_rows(*workbooks))
    write_input(tmp_path, "csv_files", make_source_file_rows(*csv_files))
    expected = [
        (file_type, n, kind, *validation_result, content)
        for file_type, files in (("csv", csv_files), ("workbook", workbooks))
        for n, ((kind, content), validation_result) in enumerate(files.items())
    ]
    assert collect_sorted_rows(
        file_intake_report(spark, str(tmp_path), str(tmp_path))
    ) == [row[:-1] for row in expected]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_type", "file_id", "status", "file_bytes"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (*row[:2], row[3], row[-1]) for row in expected if row[3] != "ok"
    ]
    assert (
        collect_sorted_rows(workbook_ingest(spark, str(tmp_path)))
        == [(0, "tasks", *ITEM)] * 2
    )
