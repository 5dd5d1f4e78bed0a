"""Streaming jobs that process block snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log

from sprintloom.functions.dates import daily_rate
from sprintloom.operators.intervals import aggregate_daily_load
from sprintloom.operators.snapshots import (
    SNAPSHOT_SPAN,
    explode_snapshot_daily_hours,
    filter_valid_snapshots,
)
from sprintloom.operators.versions import upsert_latest
from sprintloom.session import repartition_if_small
from sprintloom.sources.batch_table import BatchTable
from sprintloom.sources.range_table import RangeTable
from sprintloom.streaming.stream_job import StreamJob

_DAILY_HOURS_SCHEMA = """
    bbid bigint, exported_at timestamp_ntz, snapshot_id bigint, snapshot_num double, team string,
    work_date date, exp_person_hours double
"""
_INTERVAL_SCHEMA = (
    "bb_ref_category string, snapshot_start_date date, snapshot_end_date date"
)
_BLOCKS_SCHEMA = (
    f"bbid bigint, exported_at timestamp_ntz, {_INTERVAL_SCHEMA}, person_hours double"
)
_INTERVAL_TOTALS_SCHEMA = (
    f"{_INTERVAL_SCHEMA}, magnitude bigint, n_entries bigint, hours double"
)
_DAILY_LOAD_SCHEMA = (
    "bb_ref_category string, work_date date, n_blocks bigint, load_hours double"
)


class DailyHoursStream(StreamJob):
    """Stateless job that appends the daily hours of each incoming snapshot to `daily_hours`."""

    def __init__(self, sprints: DataFrame, output: str) -> None:
        super().__init__(output)
        self.sprints = sprints
        self.daily_hours = BatchTable(
            sprints.sparkSession, output, "daily_hours", _DAILY_HOURS_SCHEMA
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.daily_hours.write(
            batch_id,
            explode_snapshot_daily_hours(repartition_if_small(batch), self.sprints),
        )

    def read(self) -> DataFrame:
        return self.daily_hours.read_all()


class CategoryLoadStream(StreamJob):
    """Maintains `daily_load` per category, using only the latest export of each block.

    Each micro-batch is upserted into the affected ID range partitions of `blocks`. Only the resulting
    changes are applied to `interval_totals`, whose size depends on categories and dates rather than
    on the number of blocks. The daily load is then recomputed from those totals.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(output)
        self.blocks = RangeTable(
            spark, output, "blocks", _BLOCKS_SCHEMA, "bbid", range_bits=16
        )
        self.totals = BatchTable(
            spark, output, "interval_totals", _INTERVAL_TOTALS_SCHEMA
        )
        self.daily_load = BatchTable(spark, output, "daily_load", _DAILY_LOAD_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "bbid", "exported_at", "bb_ref_category", *SNAPSHOT_SPAN, "person_hours"
        )
        changes = upsert_latest(self.blocks, batch_id, updates, "exported_at")
        totals = self.totals.write(
            batch_id,
            _update_interval_totals(self.totals.read_last(before=batch_id), changes),
        )
        intervals = totals.withColumn(
            "load", daily_rate(col("hours"), *SNAPSHOT_SPAN.bounds)
        )
        daily_load = aggregate_daily_load(intervals, ["bb_ref_category"], SNAPSHOT_SPAN)
        self.daily_load.write(
            batch_id,
            daily_load.withColumnsRenamed(
                {"n_entries": "n_blocks", "load": "load_hours"}
            ),
        )

    def read(self) -> DataFrame:
        return self.daily_load.read_last()


def _update_interval_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the hours of inserted rows to their interval's total and subtract those of retracted rows.

    Hours are summed separately by order of magnitude (base 1000). Otherwise one huge, mistyped value
    would destroy the floating-point precision of its interval's total, even after being retracted.
    """
    hours, sign = col("person_hours"), col("sign")
    valid_changes = filter_valid_snapshots(changes).filter(
        SNAPSHOT_SPAN.has_days & col("bb_ref_category").isNotNull()
    )
    deltas = valid_changes.withColumns(
        {
            "magnitude": floor(log(1000.0, hours)),
            "n_entries": sign,
            "hours": sign * hours,
        }
    )
    return (
        totals.unionByName(deltas.select(totals.columns))
        .groupBy("bb_ref_category", *SNAPSHOT_SPAN, "magnitude")
        .agg(F.sum("n_entries").alias("n_entries"), F.sum("hours").alias("hours"))
        .filter(col("n_entries") > 0)
    )
