import bisect
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from sprintloom.operators.allocation import allocate_hours
from sprintloom.plans import kpis, work_items
from sprintloom.plans.inputs import read_work_items
from tests.support import (
    run_sql_definition,
    get_physical_plan,
    collect_sorted_rows,
    write_input,
)


@pytest.fixture
def one_sprint(spark, tmp_path):
    sprint = {
        "sprint_id": 1,
        "sprint_num": 1.0,
        "num_weeks": 3.0,
        "num_developers": 2.0,
    }
    write_input(
        tmp_path,
        "app_features",
        ({**sprint, "time_spent_value": effort} for effort in (1.0, 3.0, 0.0, None)),
    )
    write_input(tmp_path, "dev_tasks", [{**sprint, "time_spent_value": 5.0}])
    return read_work_items(spark, str(tmp_path))


def test_allocates_full_capacity_to_each_dataset(one_sprint):
    hours = collect_sorted_rows(
        allocate_hours(one_sprint), "dataset", "total_time_spent_hrs"
    )
    assert hours == [("features", 20.0), ("features", 60.0), ("tasks", 80.0)]


def test_capacity_can_scale_with_sprint_length(one_sprint):
    allocated_df = allocate_hours(one_sprint, 40 * col("num_weeks"))
    assert collect_sorted_rows(allocated_df, "total_time_spent_hrs") == [
        (60.0,),
        (180.0,),
        (240.0,),
    ]


def test_category_kpis_plan_has_no_join_or_explode(spark, tiny_dir):
    plan = get_physical_plan(kpis.category_kpis(spark, tiny_dir))
    assert "Join" not in plan and "Generate" not in plan
    assert plan.count("FileScan") == 2 and "pk_id" not in plan


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hours_by_group = defaultdict(list)
    for item in run_sql_definition(data_dir, "allocate_sprint_hours").to_pylist():
        if item["category_name"] is not None:
            bisect.insort(
                hours_by_group[item["dataset"], item["category_name"]],
                item["total_time_spent_hrs"],
            )

    estimates = work_items.approx_hours_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_items for row in estimates} == {
        group: len(values) for group, values in hours_by_group.items()
    }
    for row in estimates:
        for name, quantile in work_items.HOURS_QUANTILES.items():
            ranks = (
                rank
                for rank, value in enumerate(hours_by_group[row[:2]], 1)
                if abs(value - row[name]) < 1e-9
            )
            assert (
                min(abs(rank - quantile * row.n_items) for rank in ranks)
                <= 0.005 * row.n_items + 1
            )
