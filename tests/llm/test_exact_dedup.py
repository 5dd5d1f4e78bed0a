from sprintloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from sprintloom.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.corpora import make_documents_df, generate_text, run_duckdb_query
from tests.support import (
    assert_same_rows,
    sort_rows,
    measuring,
    get_physical_plan,
    collect_sorted_rows,
)

LONG_TEXT = generate_text(0, 100_000)
# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, "a b", 2, 3, False),
    (2, "a \t\n\v\f\rb", 2, 3, True),
    (3, "ab      ", 2, 3, False),
    (4, "a b", 4, 1, True),
    (5, "AB", 5, 1, True),
    (6, None, 8, 3, False),
    (7, "", 8, 3, False),
    (8, " ", 8, 3, True),
    (9, LONG_TEXT + "x", 9, 2, True),
    (10, LONG_TEXT + "y", 10, 1, True),
    (None, LONG_TEXT + "x", 9, 2, False),
    (11, "twice", 11, 2, True),
    (11, "twice", 11, 2, False),
    (11, "same id, other text", 11, 1, True),
    (None, "no id 😀", None, 1, True),
]


def test_mark_duplicates_handles_edge_cases_ties_and_shared_prefixes(
    spark, without_broadcasts
):
    marked = mark_exact_duplicates(
        make_documents_df(spark, (case[:2] for case in CASES))
    )
    assert collect_sorted_rows(
        marked, "doc_id", "text", "keep_id", "group_size", "kept"
    ) == sort_rows(CASES)


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, (case[:2] for case in CASES))
    expected = make_documents_df(spark, (case[:2] for case in CASES if case[-1]))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated
    ) == collect_sorted_rows(expected)


def test_texts_with_unique_lengths_are_not_shuffled(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "repeat('x', int(id)) AS text")
    marked = mark_exact_duplicates(docs)
    with measuring(spark) as metrics:
        assert len(marked.filter("kept").collect()) == 2_000
    assert metrics["rows_shuffled"] == 0


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, small_dir):
    result = exact_copies(spark, small_dir)
    assert_same_rows(
        result, run_duckdb_query(small_dir, "documents", EXACT_DUPLICATES_SQL)
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
