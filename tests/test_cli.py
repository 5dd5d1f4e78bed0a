import csv
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from sprintloom.cli import main
from sprintloom.plans.catalog import get_all_queries
from sprintloom.plans.kpis import sprint_kpi_report
from sprintloom.sources.layouts import CSV_LAYOUTS, WORKBOOK_LAYOUTS
from tests.deliveries import make_csv_bytes, make_workbook_bytes
from tests.support import assert_same_rows, run_sql, write_files


def run(query, data_dir, *options):
    main(
        [
            "run",
            query,
            "--input",
            str(data_dir),
            "--output",
            str(data_dir / "output"),
            *options,
        ]
    )


def read_exported_rows(export_dir):
    return [
        row
        for part_file in export_dir.glob("*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_list_prints_all_queries(capsys):
    main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert query_names == list(get_all_queries())


def test_run_prints_result(spark, tiny_dir, capsys):
    main(["run", "class_counts", "--input", tiny_dir])
    assert "n_documents" in capsys.readouterr().out


def test_export_job_requires_output_path(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "sprint_kpi_report", "--input", tiny_dir])
    assert "--output" in capsys.readouterr().err


def test_job_runs_end_to_end_on_raw_file_directory(spark, tiny_dir, tmp_path):
    for file in run_sql(tiny_dir, "FROM workbook_files").to_pylist():
        path = (
            tmp_path
            / "delivered here"
            / "workbook_files"
            / file["kind"]
            / file["file_name"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    path_args = [
        "--input",
        str(tmp_path / "delivered here"),
        "--output",
        str(tmp_path / "output"),
    ]
    main(["run", "sprint_kpi_report", *path_args, "--save", "parquet"])
    assert_same_rows(
        sprint_kpi_report(spark, tiny_dir),
        pq.read_table(tmp_path / "output" / "sprint_kpi_report"),
    )


def test_sheet_name_and_header_mappings_are_configurable(spark, tmp_path):
    header = ["Ticket", *(field.header for field in WORKBOOK_LAYOUTS["tasks"][1:])]
    work_date = date(2024, 1, 1)
    workbook = make_workbook_bytes(
        {"Plan": [header, [5, 1, 1, 2, 3, 1, work_date, work_date, 1, "Forms", 2]]}
    )
    write_files(tmp_path, {"workbook_files/tasks/a.xlsx": workbook})
    header_args = [
        "--input-headers",
        "Pk Id=Ticket",
        "--source-headers",
        "--output-headers",
        "work_date=date",
    ]
    run("sprint_kpi_report", tmp_path, "--sheet-name", "Plan", *header_args)
    (row,) = read_exported_rows(tmp_path / "output" / "tasks_daily_hours")
    expected = {
        "Ticket": "5",
        "Complexityvalue": "2.0",
        "daily_time_spent_hrs": "120.0",
        "date": "2024-01-01",
    }
    assert expected.items() <= row.items()


def test_undeclared_sprint_columns_can_be_exported(spark, tmp_path):
    snapshot_row = [
        1,
        "",
        "",
        10,
        "Sprint 2",
        "",
        "2024-01-01",
        "2024-01-01",
        5,
        "",
        "",
        "",
        8,
    ]
    snapshots_csv = make_csv_bytes(
        [[field.header for field in CSV_LAYOUTS["snapshots"]], snapshot_row]
    )
    sprints_csv = b"pkid,engagementId,cost.center,bbid\n10,6,North,77"
    write_files(
        tmp_path / "csv_files",
        {"snapshots/a.csv": snapshots_csv, "sprints/a.csv": sprints_csv},
    )
    run("snapshot_hours_export", tmp_path, "--all-sprint-columns", "--source-headers")
    (row,) = read_exported_rows(tmp_path / "output" / "daily_hours")
    expected = {
        "bbid": "1",
        "engagementId_x": "5",
        "engagementId_y": "6",
        "cost.center": "North",
        "bbid_y": "77",
    }
    assert expected.items() <= row.items()


def test_different_seeds_produce_different_splits(spark, tiny_dir, tmp_path):
    splits = []
    for seed in ("1", "2"):
        path_args = ["--input", tiny_dir, "--output", str(tmp_path)]
        main(["run", "holdout_split", *path_args, "--save", "parquet", "--seed", seed])
        splits.append(pq.read_table(tmp_path / "holdout_split").sort_by("bbid"))
    assert (
        splits[0]["bbid"] == splits[1]["bbid"]
        and splits[0]["subset"] != splits[1]["subset"]
    )


@pytest.mark.parametrize(
    ("option", "value"), [("--seed", "3"), ("--input-headers", "Tikket=Ticket")]
)
def test_rejects_options_that_have_no_effect(tmp_path, capsys, option, value):
    with pytest.raises(SystemExit):
        run("workbook_ingest", tmp_path, option, value)
    assert re.search("no use for --seed|Tikket", capsys.readouterr().err)
