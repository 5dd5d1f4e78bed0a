"""Tests for CSV ingestion. The malformed files and text are synthetic."""

import codecs
import csv
import itertools
import random
from collections import Counter, defaultdict

import pytest

from sprintloom.plans import files as queries
from sprintloom.sources.layouts import CSV_LAYOUTS, MISSING_MARKERS
from tests.deliveries import (
    make_csv_bytes,
    reference_csv_records,
    reference_csv_rows,
    make_source_file_rows,
    fits_integer,
    is_decimal,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    measuring,
    collect_sorted_rows,
    run_sql,
    write_files,
    write_input,
)

INGEST_QUERIES = {
    "snapshots": queries.snapshot_csv_ingest,
    "sprints": queries.sprint_csv_ingest,
    "requests": queries.request_csv_ingest,
}
REQUEST_HEADER = b"bbid,featureexplanation,businesspurpose,altsolutions,followup\n"
CELLS = [
    *MISSING_MARKERS,
    *(
        "7",
        " -12 ",
        "3000000000",
        "9" * 20,
        "2.5",
        "1e3",
        "8h",
        "2023-04-05",
        "4/5/2023",
        "2023-04-05 17:00:00",
    ),
    *(
        "2023-02-30",
        " NA",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "crlf\r\n",
        "\n\n",
        "back\\",
        "帳票",
        " ",
    ),
]


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    rng, files = random.Random(4), []
    for kind, layout in list(CSV_LAYOUTS.items()) * 10:
        header = [field.header for field in layout] + ["remark", layout[1].header]
        header = rng.sample(header, len(header) - rng.choice([0, 0, 1]))
        row_lengths = [0, 1, 3, 20, *[len(header)] * 6]
        rows = [
            rng.choices(CELLS, k=rng.choice(row_lengths))
            for _ in range(rng.randrange(25))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        content = make_csv_bytes(
            [header, *rows], quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        files.append((kind, rng.choice([b"", codecs.BOM_UTF8, b"\r\n"]) + content))
    for _ in range(300):
        fuzzed_body = "".join(
            rng.choices(['"', '"', ",", ",", "\n", "\r\n", "a", "1", " "], k=25)
        )
        files.append(("requests", REQUEST_HEADER + fuzzed_body.encode()))
    files += [
        ("requests", b""),
        ("requests", REQUEST_HEADER + b"1,caf\xe9,,,0"),
        ("other", b"n,x,e\n1,2,\n 3 ,.5,NA"),
    ]
    data_dir = tmp_path_factory.mktemp("messy")
    write_input(data_dir, "csv_files", make_source_file_rows(*files))
    return str(data_dir)


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kind", INGEST_QUERIES)
def test_ingest_matches_reference_reader_and_reports_each_file(
    spark, data_dir, tmp_path, kind
):
    files = run_sql(data_dir, f"FROM csv_files WHERE kind = '{kind}'").to_pylist()
    expected = reference_csv_records(files, kind)
    assert expected.num_rows > 0
    assert_same_rows(INGEST_QUERIES[kind](spark, data_dir, str(tmp_path)), expected)

    record_counts = Counter(expected["file_id"].to_pylist())
    report_df = spark.read.parquet(str(tmp_path / f"{kind}_file_report"))
    file_ids = sorted(file["file_id"] for file in files)
    assert collect_sorted_rows(report_df, "file_id", "n_records") == [
        (file_id, record_counts[file_id]) for file_id in file_ids
    ]


def test_inferred_column_types_match_reference(spark, data_dir):
    file_counts, cells = Counter(), defaultdict(list)
    for file in run_sql(data_dir, "FROM csv_files").to_pylist():
        header, *rows = reference_csv_rows(file["file_bytes"]) or [[]]
        for name in set(header):
            file_counts[file["kind"], name] += 1
            cells[file["kind"], name] += [
                (row + [""] * len(header))[header.index(name)] for row in rows
            ]

    def profile_column(column):
        non_null = [cell for cell in cells[column] if cell not in MISSING_MARKERS]
        type_checks = {"bigint": fits_integer, "double": is_decimal}
        data_type = next(
            (
                name
                for name, check in type_checks.items()
                if non_null and all(map(check, non_null))
            ),
            "string",
        )
        return (
            *column,
            data_type,
            file_counts[column],
            len(non_null),
            len(cells[column]) - len(non_null),
        )

    assert collect_sorted_rows(queries.csv_column_types(spark, data_dir)) == sorted(
        map(profile_column, file_counts)
    )


def test_schema_inference_keeps_all_columns_with_inferred_types(spark, tmp_path):
    files = (
        ("sprints", b"pkid,cost,\n1,2,\n"),
        ("sprints", b"a.b,cost,pkid\n 7,.5,NA\nx"),
        ("requests", b"bbid\n1"),
    )
    write_input(tmp_path, "csv_files", make_source_file_rows(*files))
    sprints_df = queries.sprint_csv_inferred(spark, str(tmp_path))
    assert sprints_df.dtypes == [
        ("file_id", "bigint"),
        ("a.b", "string"),
        ("cost", "double"),
        ("pkid", "bigint"),
    ]
    assert collect_sorted_rows(sprints_df) == [
        (0, None, 2.0, 1),
        (1, " 7", 0.5, None),
        (1, "x", None, None),
    ]


def test_reports_each_raw_file_once_including_empty_files(spark, tmp_path):
    input_dir = tmp_path / "csv_files" / "sprints"
    input_dir.mkdir(parents=True)
    for name, content in {
        "empty + 100%.csv": b"",
        "full + 100%.csv": b"pkid\n1",
    }.items():
        (input_dir / name).write_bytes(content)
    assert collect_sorted_rows(
        queries.sprint_csv_ingest(spark, str(tmp_path), str(tmp_path)), "pkid"
    ) == [(1,)]
    report_df = spark.read.parquet(str(tmp_path / "sprints_file_report"))
    assert collect_sorted_rows(report_df, "file_name", "status") == [
        ("empty + 100%.csv", "unreadable"),
        ("full + 100%.csv", "ok"),
    ]


def test_nested_hidden_and_oversized_raw_files_are_loaded_or_reported(
    spark, tmp_path, small_file_limit
):
    expected_statuses = {
        "a.csv": "ok",
        "2024/05/b.csv": "ok",
        "_late.csv": "hidden_name",
        "2024/.draft.csv": "hidden_name",
        "_old/_older/c.csv": "hidden_name",
        "huge.csv": "too_large",
    }
    contents = {
        f"sprints/{name}": b"pkid\n%d" % n for n, name in enumerate(expected_statuses)
    }
    contents["sprints/huge.csv"] += b"\n" * small_file_limit
    write_files(tmp_path / "csv_files", {**contents, "stray.csv": b"pkid\n9"})

    assert collect_sorted_rows(
        queries.sprint_csv_ingest(spark, str(tmp_path), str(tmp_path)), "pkid"
    ) == [(0,), (1,)]
    report_df = spark.read.parquet(str(tmp_path / "sprints_file_report"))
    assert collect_sorted_rows(report_df, "file_name", "status") == sorted(
        expected_statuses.items()
    )
    assert queries.request_csv_ingest(spark, str(tmp_path)).count() == 0
    write_input(tmp_path, "workbook_files", [])
    intake_statuses = collect_sorted_rows(
        queries.file_intake_report(spark, str(tmp_path)), "status"
    )
    assert intake_statuses == sorted(
        (status,) for status in [*expected_statuses.values(), "unknown_kind"]
    )


def test_ingest_scans_input_once(spark, messy_dir):
    with measuring(spark) as metrics:
        queries.sprint_csv_ingest(spark, messy_dir).collect()
    assert metrics["csv_files.parquet"] == 1


def test_ingest_preserves_large_cell_and_bare_carriage_return(spark, tmp_path):
    text = 'a "quoted",\nline ' * 100_000
    content = (
        REQUEST_HEADER
        + make_csv_bytes([[1, text, "", "", 0]])
        + b"2,carriage\rreturn,,,1"
    )
    write_input(tmp_path, "csv_files", make_source_file_rows(("requests", content)))
    records_df = queries.request_csv_ingest(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "bbid", "featureexplanation") == [
        (1, text),
        (2, "carriage\rreturn"),
    ]


def test_round_trip_preserves_text_and_rerun_overwrites_export(spark, tmp_path):
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "é",
        "NA",
    ]
    texts = [
        "".join(combo)
        for length in range(4)
        for combo in itertools.product(fragments, repeat=length)
    ]
    requests = [
        {"bbid": n, "featureexplanation": text, "altsolutions": text[::-1]}
        for n, text in enumerate(texts)
    ]
    write_input(tmp_path, "feature_requests", requests)
    output_dir = tmp_path / "not" / "there" / "yet"
    queries.request_csv_round_trip(spark, str(tmp_path), str(output_dir))
    round_trip_df = queries.request_csv_round_trip(
        spark, str(tmp_path), str(output_dir)
    )
    assert_same_rows(
        round_trip_df, run_sql_definition(tmp_path, "request_csv_round_trip")
    )

    parts = [
        reference_csv_rows(part.read_bytes())
        for part in (output_dir / "requests").glob("*.csv")
    ]
    assert all(rows[0] == round_trip_df.columns for rows in parts)
    assert sorted(row[1] for rows in parts for row in rows[1:]) == sorted(texts)
