from datetime import datetime

from pyspark.sql import functions as F

from sprintloom.jobs.task_hours import TaskHoursTable
from sprintloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    stopping_during_write,
    write_input,
)


def make_task(pk_id, year, sprint_id, time_spent):
    sprint = {
        "sprint_id": sprint_id,
        "sprint_num": 1.0,
        "num_weeks": 2.0,
        "num_developers": 1.0,
    }
    return {
        "pk_id": pk_id,
        "exported_at": datetime(year, 6, 1),
        "time_spent_value": time_spent,
        **sprint,
    }


def test_merge_rewrites_only_affected_sprints(spark, tmp_path):
    initial_tasks = [
        make_task(1, 2022, 10, 1.0),
        make_task(2, 2022, 10, 3.0),
        make_task(3, 2022, 20, 1.0),
        make_task(4, 2022, 30, 1.0),
    ]
    unchanged = make_task(5, 2022, 40, 2.0)
    moved = make_task(2, 2023, 20, 3.0)
    invalidated = make_task(4, 2023, None, 1.0)
    write_input(
        tmp_path, "dev_tasks", [*initial_tasks, unchanged, moved, moved, invalidated]
    )
    table = TaskHoursTable(spark, str(tmp_path / "output"), range_bits=0)
    table.merge_by_year(read_table(spark, str(tmp_path), "dev_tasks"))

    hours = collect_sorted_rows(
        table.read(), "pk_id", "sprint_id", "total_time_spent_hrs"
    )
    assert hours == [(1, 10, 40.0), (2, 20, 30.0), (3, 20, 10.0), (5, 40, 40.0)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output/task_hours/batch=1")), "pk_id"
    ) == [(1,), (2,), (3,)]


def test_merge_is_order_independent_idempotent_and_atomic(spark, awkward_dir, tmp_path):
    tasks_df = read_table(spark, awkward_dir, "dev_tasks")
    table = TaskHoursTable(spark, str(tmp_path))
    earlier_df, later_df = (
        tasks_df.filter(F.year("exported_at") == year) for year in (2023, 2024)
    )
    table.merge(later_df)
    rows_before_failure = collect_sorted_rows(table.read())
    with stopping_during_write("task_hours_index", batch_id=1):
        table.merge(earlier_df)
    assert collect_sorted_rows(table.read()) == rows_before_failure

    resumed_table = TaskHoursTable(spark, str(tmp_path))
    resumed_table.merge(later_df)
    resumed_table.merge(earlier_df)
    assert_same_rows(
        resumed_table.read(), run_sql_definition(awkward_dir, "task_hours_upsert")
    )
