import pytest
from pyspark.sql.functions import col, desc

from sprintloom.operators.groups import with_group_concat, with_group_share
from sprintloom.operators.kpis import value_density, weighted_mean
from sprintloom.operators.ranking import get_row_at, top_k_rows, top_k_rows_per_group
from sprintloom.operators.reshape import (
    array_to_columns,
    columns_to_rows,
    split_to_rows,
)
from sprintloom.sources.tables import create_literal_df
from tests.support import get_physical_plan, collect_sorted_rows


def test_group_share(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", None), ("c", -2.0), ("c", 2.0), (None, 5.0)]
    shares_df = with_group_share(
        create_literal_df(spark, rows, "key string, x double"),
        ["key"],
        "x",
        "total",
        "share",
    )
    assert "Window" not in get_physical_plan(shares_df)
    totals_and_shares = [
        (4.0, 0.25),
        (4.0, 0.75),
        (0.0, None),
        (0.0, None),
        (0.0, None),
        (None, None),
    ]
    assert collect_sorted_rows(shares_df) == [
        row + extra for row, extra in zip(rows, totals_and_shares)
    ]


def test_group_concat_preserves_order_across_partitions(spark, fixed_partitions):
    df = spark.range(3_000).selectExpr(
        "id < 2990 AS large", "-id AS place", "string(nullif(id % 10, 7)) AS digit"
    )
    concatenated_df = with_group_concat(
        df.repartition(5), ["large"], "digit", ["place"], "trail"
    )
    expected = [(False, "986543210", 10), (True, "986543210" * 299, 2990)]
    assert (
        collect_sorted_rows(concatenated_df.groupBy("large", "trail").count())
        == expected
    )


def test_weighted_mean_and_density(spark):
    rows = [
        ("a", 1, 3),
        ("a", 3, 2),
        ("a", 6, 8),
        ("b", 4, 1),
        ("b", None, 3),
        ("c", None, 2),
        ("d", 5, 0),
    ]
    df = create_literal_df(spark, rows, "key string, value int, hours int")
    value = col("value")
    hours = col("hours")
    _, means, densities = zip(
        *collect_sorted_rows(
            df.groupBy("key").agg(
                weighted_mean(value, hours), value_density(value, hours)
            )
        )
    )
    assert means == pytest.approx((57 / 13, 1.0, 0.0, None))
    assert densities == pytest.approx((10 / 13, 1.0, 0.0, None))


def test_selects_rows_by_rank_without_full_sort(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2).repartition(4)
    top_df = top_k_rows(df, [desc("id")], 2, "rank")
    top_per_group_df = top_k_rows_per_group(df, ["parity"], [desc("id")], 2, "rank")
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_df
    ) and "TakeOrderedAndProject" in get_physical_plan(get_row_at(df, ["id"], 5))
    assert get_physical_plan(top_per_group_df).count("WindowGroupLimit") == 2
    assert collect_sorted_rows(top_df, "rank", "id") == [(1, 99), (2, 98)]
    assert collect_sorted_rows(top_per_group_df, "rank", "id") == [
        (1, 98),
        (1, 99),
        (2, 96),
        (2, 97),
    ]
    assert collect_sorted_rows(get_row_at(df, ["id"], 5), "id") == [(5,)]
    assert collect_sorted_rows(get_row_at(df, ["id"], 100)) == []


def test_split_to_rows(spark):
    df = create_literal_df(
        spark, [(1, "ui; api"), (2, ""), (3, None), (4, "a;b; ")], "id int, tags string"
    )
    expected = [(1, 0, "ui"), (1, 1, "api"), (2, 0, ""), (4, 0, "a;b"), (4, 1, "")]
    assert collect_sorted_rows(split_to_rows(df, "tags", "index", "tag")) == expected


def test_array_to_columns_pads_to_longest_array_and_unpivots(spark):
    df = create_literal_df(
        spark, [(1, ["a", "b"]), (2, ["c"]), (3, None)], "id int, tags array<string>"
    )
    wide_df = array_to_columns(df, "tags", "tag_").drop("tags")
    assert collect_sorted_rows(wide_df) == [
        (1, "a", "b"),
        (2, "c", None),
        (3, None, None),
    ]
    long_df = columns_to_rows(
        wide_df, ["id"], ["tag_0", "tag_1"], "column", "tag", drop_null=True
    )
    assert collect_sorted_rows(long_df) == [
        (1, "tag_0", "a"),
        (1, "tag_1", "b"),
        (2, "tag_0", "c"),
    ]
