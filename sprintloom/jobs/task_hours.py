"""A table of allocated task hours, updated incrementally by merging export batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from sprintloom.operators.allocation import filter_allocatable_items, item_hours
from sprintloom.operators.groups import with_group_total
from sprintloom.operators.versions import apply_changes, upsert_latest
from sprintloom.sources.range_table import RANGE_BITS, RangeTable

_TASK_COLUMNS = (
    "pk_id",
    "exported_at",
    "sprint_id",
    "sprint_num",
    "num_weeks",
    "num_developers",
    "time_spent_value",
)

_TASKS_SCHEMA = """
    pk_id bigint, exported_at timestamp_ntz, sprint_id bigint, sprint_num double, num_weeks double,
    num_developers double, time_spent_value double
"""
_TASK_HOURS_SCHEMA = """
    pk_id bigint, exported_at timestamp_ntz, sprint_id bigint, num_developers double, time_spent_value double,
    total_time_spent_value double, total_time_spent_hrs double
"""

# A sprint has roughly 2^4 tasks, so task id ranges are wider than sprint id ranges by that factor.
_TASKS_PER_SPRINT_BITS = 4


class TaskHoursTable:
    """Allocated hours for the latest export of each task.

    A merge upserts into `tasks`, range-partitioned by task id, then rewrites only the sprint id partitions
    of `task_hours` in which a task was added, removed or updated. It commits when that last write completes,
    so an interrupted merge is invisible to readers. Merges are idempotent and independent of batch order.
    """

    def __init__(
        self, spark: SparkSession, output: str, range_bits: int = RANGE_BITS
    ) -> None:
        self.tasks = RangeTable(
            spark,
            output,
            "tasks",
            _TASKS_SCHEMA,
            "pk_id",
            range_bits + _TASKS_PER_SPRINT_BITS,
        )
        self.hours = RangeTable(
            spark, output, "task_hours", _TASK_HOURS_SCHEMA, "sprint_id", range_bits
        )

    def merge(self, tasks: DataFrame) -> None:
        """Upsert a batch of exported tasks. Merges must not run concurrently."""
        batch_id = max(self.hours.index.batch_ids(), default=-1) + 1
        changes = filter_allocatable_items(
            upsert_latest(
                self.tasks, batch_id, tasks.select(*_TASK_COLUMNS), "exported_at"
            )
        )

        base_version = self.hours.version(before=batch_id)
        partitions = self.hours.parts_of(changes)
        existing = base_version.read(partitions).drop(
            "total_time_spent_value", "total_time_spent_hrs"
        )
        merged = apply_changes(existing, changes, "pk_id")
        with_totals = with_group_total(
            merged, ["sprint_id"], "time_spent_value", "total_time_spent_value"
        )
        base_version.replace(
            batch_id,
            partitions,
            with_totals.withColumn("total_time_spent_hrs", item_hours()),
        )

    def merge_by_year(self, tasks: DataFrame) -> None:
        """Backfill historical exports, merging one batch per calendar year of `exported_at`."""
        exported_at = col("exported_at")
        year_ranges = tasks.groupBy(year(exported_at)).agg(
            F.min(exported_at), F.max(exported_at)
        )
        for _, min_ts, max_ts in sorted(year_ranges.collect()):
            # Unlike a filter on year(), a range predicate is pushed down, so the scan skips other years' files.
            bounds = (
                lit(ts.isoformat()).cast("timestamp_ntz") for ts in (min_ts, max_ts)
            )
            self.merge(tasks.filter(exported_at.between(*bounds)))

    def read(self) -> DataFrame:
        """Return one row per allocatable task, as of the last committed merge."""
        return self.hours.version().read()
