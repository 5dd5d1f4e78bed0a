from sprintloom.llm.line_dedup import remove_cross_site_lines, find_cross_site_lines
from sprintloom.llm.queries import CROSS_SITE_LINES_SQL, cross_site_lines
from tests.llm.corpora import make_documents_df, run_duckdb_query
from tests.support import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "doc_id bigint, source string, text string"
MANY_LINES = [f"line {n}" for n in range(50_000)]
# Input columns followed by the expected clean_text, n_lines and n_lines_removed.
CASES = [
    (1, "a", "Menu\nown\n\nlocal\nMenu", "own\n\nlocal", 5, 2),
    (2, "b", "  Menu\r\n\ntwo sites", "\ntwo sites", 3, 1),
    (3, "", "Menu", "", 1, 1),
    (4, "a", "local\n\ntwo sites", "local\n\ntwo sites", 3, 0),
    (5, None, "two sites\nMenu\nmenu", "two sites\nmenu", 3, 1),
    (6, "a", "local\nMenu", "local", 2, 1),
    (6, "a", "local\nMenu", "local", 2, 1),
    (6, "c", "Menu\n\nsame id", "\nsame id", 3, 1),
    (None, "a", "\nMenu\n".join(MANY_LINES), "\n".join(MANY_LINES), 99_999, 49_999),
    (7, "c", None, None, 0, 0),
    (8, "c", "", "", 1, 0),
]


def test_removes_lines_by_distinct_site_count_not_frequency(spark, without_broadcasts):
    cleaned_df = remove_cross_site_lines(
        make_documents_df(spark, (case[:3] for case in CASES), SCHEMA), min_sites=3
    )
    assert collect_sorted_rows(
        cleaned_df,
        "doc_id",
        "source",
        "text",
        "clean_text",
        "n_lines",
        "n_lines_removed",
    ) == sort_rows(CASES)


def test_threshold_is_exact_despite_sketch_error(spark):
    occurrences_df = spark.range(1, 1_200, 3).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS site"
    )
    cross_site_df = find_cross_site_lines(occurrences_df, min_sites=601, sketch_bits=8)
    assert collect_sorted_rows(cross_site_df) == [
        (line,) for line in range(601, 1_200, 3)
    ]


def test_handles_empty_input(spark):
    assert remove_cross_site_lines(make_documents_df(spark, [], SCHEMA)).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    result_df = cross_site_lines(spark, small_dir)
    expected = run_duckdb_query(small_dir, "documents", CROSS_SITE_LINES_SQL)
    assert_same_rows(result_df, expected)
    assert any(expected["n_lines_removed"].to_pylist())
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
