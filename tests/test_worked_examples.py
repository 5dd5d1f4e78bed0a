"""Test reports on small datasets against hand-calculated expected values."""

from datetime import date, datetime

import pytest

from sprintloom.plans import followups, kpis, snapshots, work_items, workload
from tests.support import collect_sorted_rows, write_input

JANUARY, JAN_30, JAN_31, FEB_1, FEB_2 = (
    date(2024, *day) for day in [(1, 1), (1, 30), (1, 31), (2, 1), (2, 2)]
)

SNAPSHOT_COLUMNS = """
    bbid engagement_id solution_id snapshot_id snapshot_name bb_ref_category
    snapshot_start_date snapshot_end_date person_hours exported_at
""".split()
MARCH = datetime(2024, 3, 1)
APRIL = datetime(2024, 4, 1)
SNAPSHOTS = [
    (1, 7, 70, 1, "Sprint 1", "Forms", JAN_30, FEB_2, 8.0, MARCH),
    # A later export of block 1, with different dates and hours.
    (1, 7, 70, 1, "Sprint 1", "Forms", JAN_31, FEB_1, 2.0, APRIL),
    (2, 7, 70, 1, "sprint 1 extra", "Search", JAN_31, FEB_1, 6.0, MARCH),
    # Sprint 99 has no match in the sprints table.
    (3, 8, 80, 99, "Sprint 1", "Forms", FEB_1, FEB_1, 4.0, MARCH),
    # A reversed date range produces no daily rows, and negative hours are excluded from all reports.
    (4, 8, 80, 2, "Sprint 2", "Forms", FEB_2, FEB_1, 5.0, MARCH),
    (5, 8, 80, 2, "Sprint 2", "Search", FEB_1, FEB_2, -3.0, MARCH),
]

ITEM_COLUMNS = "sprint_id num_developers time_spent_value start_date end_date category_name".split()
# Sprint 1 has a capacity of 80 hours; the features are allocated 60 and 20.
FEATURES = [
    ((1, 2, 3, JAN_30, FEB_1, "Forms"), 10),
    ((1, 2, 1, FEB_1, FEB_2, "Forms"), 2),
]
# Sprint 1 tasks are allocated 20, 20 and 80 hours (the third has a different headcount). Sprint 2's task gets all 40.
TASKS = [
    ((1, 2, 1, FEB_1, FEB_2, "Forms"), 4),
    ((1, 2, 1, None, FEB_2, "Forms"), 5),
    ((1, 4, 2, JAN_31, FEB_1, "Search"), None),
    ((2, 1, 8, FEB_1, FEB_1, "Forms"), 1),
]
REQUESTS = [
    (1, 1, "the zebra zebra apple"),
    (2, 0, "zebra"),
    (3, 0, "apple mango"),
    (4, None, "apple"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    write_input(
        input_dir,
        "block_snapshots",
        (dict(zip(SNAPSHOT_COLUMNS, row)) for row in SNAPSHOTS),
    )
    write_input(
        input_dir,
        "sprints",
        [{"pkid": 1, "engagement_id": 7}, {"pkid": 2, "engagement_id": 8}],
    )
    for table, column, items in (
        ("app_features", "business_value", FEATURES),
        ("dev_tasks", "complexityvalue", TASKS),
    ):
        rows = (
            dict(zip(ITEM_COLUMNS, row), sprint_num=1, num_weeks=2) | {column: value}
            for row, value in items
        )
        write_input(input_dir, table, rows)
    write_input(
        input_dir,
        "feature_requests",
        (dict(zip(("bbid", "followup", "altsolutions"), row)) for row in REQUESTS),
    )
    stop_words = ("the", "featureexplanation", "businesspurpose", "altsolutions")
    write_input(input_dir, "stop_words", ({"word": word} for word in stop_words))
    return lambda query: [
        pytest.approx(row) for row in collect_sorted_rows(query(spark, str(input_dir)))
    ]


def test_peak_load_breaks_ties_by_earliest_date(report):
    # Daily hours for engagement 7 are 2, 2 + 1 + 3, 2 + 1 + 3 and 2.
    assert report(workload.engagement_peak_load) == [
        (7, 4, 4.0, 6.0, JAN_31),
        (8, 1, 4.0, 4.0, FEB_1),
    ]


def test_monthly_hours_exclude_unmatched_sprints_and_invalid_date_ranges(report):
    assert report(workload.solution_monthly_hours) == [
        (7, 70, JANUARY, 8.0, 2, 8.0),
        (7, 70, FEB_1, 8.0, 2, 16.0),
    ]


def test_category_shares_sum_to_one_per_sprint_number(report):
    expected = [
        (1, "Forms", 14.0, 0.7, 2),
        (1, "Search", 6.0, 0.3, 1),
        (2, "Forms", 5.0, 1.0, 1),
    ]
    assert report(snapshots.sprint_number_category_mix) == expected


def test_superseded_export_inflates_total_hours(report):
    assert report(snapshots.repeated_export_hours) == [
        (7, 3, 2, 16.0, 8.0, 2.0),
        (8, 2, 2, 9.0, 9.0, 1.0),
    ]


def test_engagement_kpis_weight_by_hours_and_sum_value_over_days(report):
    assert report(kpis.engagement_kpis) == [
        ("features", 7, "Forms", 80.0, (60 * 10 + 20 * 2) / 80, (3 * 10 + 2 * 2) / 80),
        ("tasks", 7, "Forms", 20.0, 4.0, 2 * 4 / 20),
        ("tasks", 7, "Search", 80.0, 0.0, 0.0),
        ("tasks", 8, "Forms", 40.0, 1.0, 1 / 40),
    ]


def test_monthly_kpis_prorate_items_by_day(report):
    assert report(kpis.monthly_category_kpis) == [
        ("features", "Forms", JANUARY, 40.0, 10.0, 2 * 10 / 40),
        ("features", "Forms", FEB_1, 40.0, (20 * 10 + 20 * 2) / 40, (10 + 2 * 2) / 40),
        ("tasks", "Forms", FEB_1, 60.0, (20 * 4 + 40 * 1) / 60, (2 * 4 + 1) / 60),
        ("tasks", "Search", JANUARY, 40.0, 0.0, 0.0),
        ("tasks", "Search", FEB_1, 40.0, 0.0, 0.0),
    ]


def test_capacity_check_reports_inconsistent_headcounts_and_undated_hours(report):
    assert report(work_items.sprint_capacity_check) == [
        ("features", 1, 2, 2.0, 2.0, 80.0, 0.0),
        ("tasks", 1, 3, 2.0, 4.0, 120.0, 20.0),
        ("tasks", 2, 1, 1.0, 1.0, 40.0, 0.0),
    ]


def test_feature_task_comparison_avoids_join_fanout(report):
    assert report(work_items.feature_task_hours_compare) == [
        (1, "Forms", 2, 2, 80.0, 40.0),
        (1, "Search", 0, 1, None, 80.0),
        (2, "Forms", 0, 1, None, 40.0),
    ]


def test_followup_effort_counts_each_labelled_block_once(report):
    expected = [("Forms", 2, 1, 0.5, 14.0, 10.0), ("Search", 1, 0, 0.0, 6.0, 0.0)]
    assert report(followups.followup_effort_by_category) == expected


def test_top_words_count_each_request_once_per_category(report):
    assert report(followups.category_top_words) == [
        ("Forms", 1, "apple", 3),
        ("Forms", 2, "zebra", 2),
        ("Forms", 3, "mango", 1),
        ("Search", 1, "zebra", 1),
    ]
