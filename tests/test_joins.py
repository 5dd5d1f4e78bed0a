import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from sprintloom.operators.joins import equi_join, interval_join, lookup_join
from sprintloom.sources.tables import create_literal_df
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

# Key 1 is skewed on the left, 2 on the right and null on both sides; 3 and 4 are skewed but unmatched.
LEFT_ROWS = [
    (key, n % 5)
    for key, count in {1: 60, 2: 2, 3: 150, None: 12, 5: 1, 6: 1}.items()
    for n in range(count)
]
RIGHT_ROWS = [
    (key, n % 3)
    for key, count in {1: 3, 2: 70, 4: 150, None: 9, 5: 1, 7: 1}.items()
    for n in range(count)
]


def reference_join(how, nulls_match):
    def keys_match(a, b):
        return a == b and (nulls_match or a is not None)

    rows = [(a, x, y) for a, x in LEFT_ROWS for b, y in RIGHT_ROWS if keys_match(a, b)]
    if how != "inner":
        rows += [
            (a, x, None)
            for a, x in LEFT_ROWS
            if not any(keys_match(a, b) for b, _ in RIGHT_ROWS)
        ]
    if how == "full":
        rows += [
            (b, None, y)
            for b, y in RIGHT_ROWS
            if not any(keys_match(a, b) for a, _ in LEFT_ROWS)
        ]
    return sort_rows(rows)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skewed_join_does_not_drop_or_duplicate_rows(
    spark, without_broadcasts, how, nulls_match
):
    left_df, right_df = (
        create_literal_df(spark, rows, "key int, value int")
        for rows in (LEFT_ROWS, RIGHT_ROWS)
    )
    joined_df = equi_join(left_df, right_df, ["key"], how, nulls_match=nulls_match)
    assert joined_df.columns == ["key", "value_x", "value_y"]
    assert collect_sorted_rows(joined_df) == reference_join(how, nulls_match)


def test_small_right_side_is_broadcast_without_shuffle(spark):
    left_df, right_df = (
        create_literal_df(spark, rows, "key int, value int")
        for rows in (LEFT_ROWS, RIGHT_ROWS)
    )
    joined_df = equi_join(left_df, right_df, ["key"], "left", nulls_match=True)
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == reference_join("left", nulls_match=True)


def test_identical_rows_of_skewed_key_are_spread_across_partitions(
    spark, without_broadcasts, fixed_partitions
):
    facts_df = spark.range(0, 90_000, numPartitions=24).select(
        expr("if(id % 3 = 0, 0, id)").alias("key")
    )
    lookup_df = spark.range(90_000).select(
        col("id").alias("key"), lit("found").alias("detail")
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 4


def test_lookup_join_with_duplicate_keys_returns_all_matches(spark, without_broadcasts):
    left_df, right_df = (
        create_literal_df(spark, rows, "key int, value int")
        for rows in (LEFT_ROWS, RIGHT_ROWS)
    )
    assert collect_sorted_rows(
        lookup_join(left_df, right_df, ["key"], "left")
    ) == reference_join("left", nulls_match=False)


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError, match="cross"):
        equi_join(spark.range(1), spark.range(1), ["id"], "cross")


def test_interval_join_matches_nested_loop_join(spark):
    rng = random.Random(2)
    dates = [None, date.min, date(1960, 1, 1), date(1999, 1, 1), date.max]
    dates += [date(1969, 11, 1) + timedelta(days=4 * n) for n in range(40)]
    points = [(rng.choice([1, 2, None]), rng.choice(dates)) for _ in range(80)]
    intervals = [
        (rng.choice([1, 2, None]), rng.choice(dates), rng.choice(dates))
        for _ in range(80)
    ]
    joined_df = interval_join(
        create_literal_df(spark, points, "key int, at date"),
        create_literal_df(spark, intervals, "key int, start date, end date"),
        ["key"],
        *("at", "start", "end"),
    )
    pairs = (
        (*point, *interval[1:])
        for point in points
        for interval in intervals
        if point[0] == interval[0]
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        pair for pair in pairs if all(pair) and pair[2] <= pair[1] <= pair[3]
    )
