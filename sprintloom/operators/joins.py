"""Skew-resistant joins.

If the right side fits Spark's broadcast threshold, it is broadcast and the left side is not shuffled.
Otherwise, one pass over the join keys finds the skewed keys, which are then salted: for each key,
the side with more rows is split across salt buckets and the other is replicated to every bucket.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    when,
)

from sprintloom.functions.names import named
from sprintloom.session import fits_broadcast, get_shuffle_partitions

# Target size of a salt bucket, as a fraction of the average work per task.
_SALT_BUCKET_TASK_FRACTION = 0.25

# Bin width is scaled so that each interval is shorter than this many bins.
_MAX_BINS = 128.0


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    right_is_lookup: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or full join on same-named keys, which may have duplicates on both sides.

    Each key column appears once, and other columns present on both sides get `suffixes`.
    `nulls_match` enables null-safe key comparison. `right_is_lookup` hints that the right side has
    few rows per key, which skips counting them; it does not affect the result.

    On large tables this call eagerly runs a job to count rows per key. To avoid scanning `left` in
    that job, pass `left_counts` with its keys and their row counts in `n_rows`.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be 'inner', 'left' or 'full', not {how!r}")
    overlapping_columns = set(left.columns) & set(right.columns) - set(keys)
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_columns}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_columns}
    )
    columns = [
        *map(named, left.columns),
        *(named(name) for name in right.columns if name not in keys),
    ]

    unsalted_join = _join_on_keys(left, right, keys, how, nulls_match).select(columns)
    if (how != "full" and fits_broadcast(right)) or (
        right_is_lookup and fits_broadcast(left)
    ):
        return unsalted_join
    if left_counts is None:
        left_counts = left.select(*keys, lit(1).alias("n_rows"))
    skewed_keys = _find_skewed_keys(
        left_counts, None if right_is_lookup else right, keys, nulls_match
    )
    if skewed_keys is None:
        return unsalted_join

    left = _with_salt(left, "left", keys, skewed_keys, by_content=not right_is_lookup)
    right = _with_salt(
        right, "right", keys, skewed_keys, by_content=not right_is_lookup
    )
    joined = _join_on_keys(left, right, [*keys, "_salt"], how, nulls_match)
    # A replicated row always has a match in some salt bucket, so drop unmatched replicas from outer joins.
    is_matched = col("_left_copied").isNotNull() & col("_right_copied").isNotNull()
    return joined.filter(
        is_matched | ~coalesce("_left_copied", "_right_copied")
    ).select(columns)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a `lookup` table that has one row per key."""
    return equi_join(facts, lookup, keys, how, right_is_lookup=True)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    start_column: str,
    end_column: str,
    bin_days: int = 16,
) -> DataFrame:
    """Join each point to the intervals that match its keys and contain its time, bounds inclusive.

    Time bins act as an extra join key, so a point is compared only with nearby intervals rather
    than all intervals with its keys. Very long intervals use wider bins to limit the bin count,
    and each point is replicated once per bin width in use.
    """

    def to_epoch_day(column: str) -> Column:
        return unix_date(col(column).cast("date"))

    def to_bin_index(column: str) -> Column:
        return floor(to_epoch_day(column) / col("_width"))

    n_base_bins = greatest(
        (to_epoch_day(end_column) - to_epoch_day(start_column)) / bin_days, lit(1)
    )
    bin_width = (bin_days * F.pow(_MAX_BINS, floor(log(_MAX_BINS, n_base_bins)))).cast(
        "bigint"
    )
    intervals = intervals.filter(col(start_column) <= col(end_column)).withColumn(
        "_width", bin_width
    )
    points = points.withColumn("_width", intervals.agg(collect_set("_width")).scalar())
    points = points.withColumn("_width", explode("_width")).withColumn(
        "_bin", to_bin_index(time_column)
    )
    intervals = intervals.withColumn(
        "_bin", explode(sequence(to_bin_index(start_column), to_bin_index(end_column)))
    )
    candidates = equi_join(points, intervals, [*keys, "_width", "_bin"])
    return candidates.filter(
        col(time_column).between(col(start_column), col(end_column))
    ).drop("_width", "_bin")


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _find_skewed_keys(
    left_counts: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    nulls_match: bool,
) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, or None. There are at most two per task, regardless of input size."""
    can_match = (
        lit(True)
        if nulls_match
        else reduce(operator.and_, (col(key).isNotNull() for key in keys))
    )
    counts = left_counts.select(
        *keys, col("n_rows").alias("_n_left"), lit(0).alias("_n_right")
    )
    if right is not None:
        counts = counts.union(right.select(*keys, lit(0), lit(1)))
    n_left = F.sum("_n_left")
    n_right = F.sum("_n_right")
    n_pairs = when(can_match, n_left.cast("double") * n_right).otherwise(0)
    key_stats = counts.groupBy(*keys).agg(
        (n_pairs + n_left + n_right).alias("_work"),
        greatest(n_left, n_right).alias("_n_split_rows"),
        when(can_match, when(n_left >= n_right, "right").otherwise("left")).alias(
            "_copied_side"
        ),
    )
    work_per_bucket = (
        key_stats.agg(F.sum("_work")).scalar()
        / get_shuffle_partitions(left_counts)
        * _SALT_BUCKET_TASK_FRACTION
    )
    n_buckets = least(floor(col("_work") / work_per_bucket), "_n_split_rows").cast(
        "int"
    )
    skewed_keys = key_stats.select(
        *keys, "_copied_side", n_buckets.alias("_n_pieces")
    ).filter(col("_n_pieces") > 1)
    arrow_table = skewed_keys.toArrow()
    return (
        left_counts.sparkSession.createDataFrame(arrow_table, skewed_keys.schema)
        if arrow_table.num_rows
        else None
    )


def _with_salt(
    df: DataFrame,
    side: str,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    by_content: bool,
) -> DataFrame:
    """Add `_salt`, assigning each row to one bucket of its key or, on the replicated side, to every bucket."""
    # The input partition id spreads identical rows across buckets and, unlike a random number or
    # a row counter, is deterministic across task retries.
    salt_source = (
        F.hash(spark_partition_id(), *map(named, df.columns))
        if by_content
        else spark_partition_id()
    )
    n_buckets = coalesce("_n_pieces", lit(1))
    is_replicated = col("_copied_side").eqNullSafe(side)
    salts = when(is_replicated, sequence(lit(0), n_buckets - 1)).otherwise(
        array(pmod(salt_source, n_buckets))
    )
    with_skew_info = _join_on_keys(
        df, broadcast(skewed_keys), keys, "left", nulls_match=True
    )
    return with_skew_info.select(
        *map(named, df.columns),
        is_replicated.alias(f"_{side}_copied"),
        explode(salts).alias("_salt"),
    )
