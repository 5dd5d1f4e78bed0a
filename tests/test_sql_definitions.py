"""Check that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from sprintloom.plans.catalog import get_all_queries, load_sql_definitions
from tests.support import assert_same_rows, run_sql_definition, get_physical_plan

pytestmark = pytest.mark.parametrize("name", load_sql_definitions())


def test_matches_sql_on_sample_tables(spark, tiny_dir, name):
    result_df = get_all_queries()[name](spark, tiny_dir)
    plan = get_physical_plan(result_df)
    assert_same_rows(result_df, run_sql_definition(tiny_dir, name))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
    assert plan.count("ArrowEvalPython") <= 1


def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    spark, awkward_dir, without_broadcasts, name
):
    expected = run_sql_definition(awkward_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(get_all_queries()[name](spark, awkward_dir), expected)
