"""Prorate amounts over closed time intervals and aggregate overlapping intervals."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    make_dt_interval,
    month,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from sprintloom.functions.dates import (
    daily_rate,
    count_24h_steps_inclusive,
    count_days_inclusive,
)


class Span(NamedTuple):
    """Start and end column names of an inclusive interval. Null or reversed bounds give an empty interval."""

    start: str
    end: str

    @property
    def bounds(self) -> tuple[Column, Column]:
        return col(self.start), col(self.end)

    @property
    def has_days(self) -> Column:
        return col(self.start) <= col(self.end)

    @property
    def n_days(self) -> Column:
        return count_days_inclusive(*self.bounds)


def expand_days(df: DataFrame, span: Span) -> DataFrame:
    """Explode each row into one row per calendar day of its interval, adding `work_date`."""
    days = df.withColumn("_day", explode(_zero_based_sequence(span.n_days)))
    return days.withColumn("work_date", date_add(span.start, "_day")).drop("_day")


def spread_over_days(
    df: DataFrame, span: Span, amount_column: str, rate_column: str
) -> DataFrame:
    """Like `expand_days`, with `amount_column` split evenly into `rate_column`. Rows expand independently, with no join fan-out."""
    return expand_days(
        df.withColumn(rate_column, daily_rate(col(amount_column), *span.bounds)), span
    )


def spread_over_day_steps(
    df: DataFrame, span: Span, amount_column: str, rate_column: str
) -> DataFrame:
    """Split `amount_column` evenly over the `n_days` 24-hour steps between two timestamps, one row per `step_at`."""
    start, end = span.bounds
    steps = df.withColumn("n_days", count_24h_steps_inclusive(start, end))
    steps = steps.withColumn("_step", explode(_zero_based_sequence(col("n_days"))))
    return steps.withColumns(
        {
            "step_at": start + make_dt_interval("_step"),
            rate_column: col(amount_column) / col("n_days"),
        }
    ).drop("_step")


def split_intervals_by_period(
    df: DataFrame, span: Span, period: Literal["week", "month"]
) -> DataFrame:
    """Split each interval at week (Monday to Sunday) or month boundaries, without exploding it into days.

    Adds the period's first day as `week_start` or `month_start`, and `days_in_period`.
    A row with an empty interval is kept once, with null in both columns.
    """
    start, end = span.bounds
    first_period_start = trunc(start, period)
    period_index = col("_period")
    if period == "week":
        n_periods = (datediff(end, first_period_start) / 7).cast("int") + 1
        period_start = date_add(first_period_start, period_index * 7)
        period_end = date_add(first_period_start, period_index * 7 + 6)
    elif period == "month":
        n_periods = (year(end) - year(start)) * 12 + month(end) - month(start) + 1
        period_start = add_months(first_period_start, period_index)
        period_end = F.last_day(period_start)
    else:
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    periods = df.withColumn(
        "_period", explode_outer(_zero_based_sequence(when(span.has_days, n_periods)))
    )
    days_in_period = count_days_inclusive(
        greatest(start, period_start), least(end, period_end)
    )
    return periods.withColumns(
        {f"{period}_start": period_start, "days_in_period": days_in_period}
    ).drop("_period")


def aggregate_identical_intervals(
    df: DataFrame, keys: Sequence[str], span: Span, amount_column: str
) -> DataFrame:
    """Return one row per key and distinct interval, with its row count `n_entries` and total daily `load`.

    Rows in the same sprint share their dates, so this shrinks the table before it is exploded into
    days. Even a heavily skewed key is reduced to one row per distinct pair of dates.
    """
    grouped = df.filter(span.has_days).groupBy(*keys, *span)
    return grouped.agg(
        count("*").alias("n_entries"),
        daily_rate(F.sum(amount_column), *span.bounds).alias("load"),
    )


def aggregate_daily_load(
    intervals: DataFrame, keys: Sequence[str], span: Span
) -> DataFrame:
    """Sum `n_entries` and `load` of pre-aggregated intervals per key and `work_date`."""
    grouped = expand_days(intervals, span).groupBy(*keys, "work_date")
    return grouped.agg(
        F.sum("n_entries").alias("n_entries"), F.sum("load").alias("load")
    )


def daily_load(
    df: DataFrame, keys: Sequence[str], span: Span, amount_column: str
) -> DataFrame:
    """Return the number of active intervals (`n_entries`) and their total `load` per key and covered `work_date`."""
    return aggregate_daily_load(
        aggregate_identical_intervals(df, keys, span, amount_column), keys, span
    )


def build_load_segments(
    df: DataFrame,
    keys: Sequence[str],
    span: Span,
    amount_column: str,
    segment_span: Span,
) -> DataFrame:
    """Return the daily load as disjoint segments of constant `load`, for joining before exploding into days.

    A key with a single distinct interval yields one row; other keys yield one row per day.
    """
    intervals = aggregate_identical_intervals(df, keys, span, amount_column)
    intervals = intervals.withColumn(
        "_alone", count("*").over(Window.partitionBy(*keys)) == 1
    )
    start, end = span.bounds
    n_segments = when(col("_alone"), 1).otherwise(span.n_days)
    exploded = intervals.withColumn("_day", explode(_zero_based_sequence(n_segments)))
    first_day = date_add(start, "_day")
    last_day = when(col("_alone"), end).otherwise(first_day)
    segments = exploded.groupBy(
        *keys, first_day.alias(segment_span.start), last_day.alias(segment_span.end)
    )
    return segments.agg(F.sum("load").alias("load"))


def get_date_bounds(df: DataFrame, span: Span) -> DataFrame:
    """Return a single row with the earliest start and latest end, using the span's column names."""
    return df.agg(F.min(span.start).alias(span.start), F.max(span.end).alias(span.end))


def build_date_spine(df: DataFrame, span: Span) -> DataFrame:
    """Return one row per `work_date` from the table's earliest start to its latest end."""
    return expand_days(get_date_bounds(df, span), span).select("work_date")


def count_intervals_per_day(df: DataFrame, span: Span) -> DataFrame:
    """Count the intervals that start, end and are open on each day of the date spine.

    Only start and end events are aggregated, so the running sum processes one row per calendar day.
    """
    events = df.filter(span.has_days).select(
        posexplode(array(*span)).alias("_side", "work_date")
    )
    is_start = col("_side") == 0
    counts = events.groupBy("work_date").agg(
        count_if(is_start).alias("n_starting"), count_if(~is_start).alias("n_ending")
    )
    days = build_date_spine(df, span).join(counts, "work_date", "left").fillna(0)
    n_open_after_day = F.sum(col("n_starting") - col("n_ending")).over(
        Window.orderBy("work_date")
    )
    return days.withColumn("n_open", n_open_after_day + col("n_ending"))


def build_date_spine_per_key(
    df: DataFrame, keys: Sequence[str], span: Span
) -> DataFrame:
    """Return one row per distinct non-null key and `work_date` in the whole table's date range."""
    bounds = get_date_bounds(df, span).select(struct(*span)).scalar()
    keys_with_bounds = (
        df.select(*keys)
        .dropna()
        .distinct()
        .withColumn("_bounds", bounds)
        .select(*keys, "_bounds.*")
    )
    return expand_days(keys_with_bounds, span).drop(*span)


def _zero_based_sequence(length: Column) -> Column:
    return sequence(lit(0), length - 1)
