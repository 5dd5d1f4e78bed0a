"""Streaming jobs that process tasks and workbooks."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sprintloom.operators.allocation import SPRINT_KEYS, to_work_items
from sprintloom.operators.kpis import (
    effort_sums,
    convert_effort_sums_to_hours,
    aggregate_kpis,
)
from sprintloom.session import checkpoint
from sprintloom.sources.batch_table import BatchTable
from sprintloom.sources.deliveries import find_skipped_files, with_null_problem
from sprintloom.sources.layouts import (
    DEFAULT_FILE_SETTINGS,
    WORKBOOK_LAYOUTS,
    FileSettings,
)
from sprintloom.sources.range_table import RANGE_BITS, RangeTable
from sprintloom.sources.storage import is_directory, write_table
from sprintloom.sources.workbooks import (
    inspect_workbooks,
    parse_workbooks,
    read_workbook_records,
)
from sprintloom.streaming.stream_job import StreamJob, stream_raw_files, stream_table

_EFFORT_COLUMNS = ("effort", "staffed_effort", "valued_effort", "value_days")
_EFFORT_SUMS_SCHEMA = (
    "dataset string, sprint_id bigint, category_name string, "
    + ", ".join(f"{e} double" for e in _EFFORT_COLUMNS)
)
_PARTITION_HOURS_SCHEMA = "part int, category_name string, hours double, value_hours double, value_days double"
_KPIS_SCHEMA = "category_name string, total_hours double, weighted_value double, value_density double"
_WORK_ITEMS_SCHEMA = "file_id bigint, dataset string, " + ", ".join(
    f"{field.name} {field.data_type}" for field in WORKBOOK_LAYOUTS["tasks"]
)
_FILE_REPORT_SCHEMA = "file_id bigint, kind string, file_name string, status string, missing_columns string, n_records bigint"


class TaskKpiStream(StreamJob):
    """Incrementally maintains `kpis` per category.

    A new task changes the hours allocated across its whole sprint. Each micro-batch therefore merges
    its tasks into the affected sprint range partitions of `effort_sums` and recomputes the hours of
    those partitions. The other rows of `range_hours` carry over unchanged. Nothing is subtracted,
    which avoids accumulating rounding errors.
    """

    def __init__(
        self, spark: SparkSession, output: str, range_bits: int = RANGE_BITS
    ) -> None:
        super().__init__(output)
        self.effort_sums = RangeTable(
            spark, output, "effort_sums", _EFFORT_SUMS_SCHEMA, "sprint_id", range_bits
        )
        self.range_hours = BatchTable(
            spark, output, "range_hours", _PARTITION_HOURS_SCHEMA
        )
        self.kpis = BatchTable(spark, output, "kpis", _KPIS_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        previous_version = self.effort_sums.version(before=batch_id)
        partitions = self.effort_sums.parts_of(batch)
        sums = previous_version.read(partitions).unionByName(
            effort_sums(to_work_items(batch, "tasks"))
        )
        merged = sums.groupBy(*SPRINT_KEYS, "category_name").agg(
            *(F.sum(name).alias(name) for name in _EFFORT_COLUMNS)
        )
        updated_sums = previous_version.replace(batch_id, partitions, merged).read(
            partitions
        )

        agg_exprs = (
            F.sum(name).alias(name) for name in ("hours", "value_hours", "value_days")
        )
        recomputed = (
            convert_effort_sums_to_hours(updated_sums)
            .groupBy(self.effort_sums.part(), "category_name")
            .agg(*agg_exprs)
        )
        unchanged = self.range_hours.read_last(before=batch_id).filter(
            ~col("part").isin(partitions)
        )
        range_hours = self.range_hours.write(
            batch_id, unchanged.unionByName(recomputed).hint("rebalance")
        )
        self.kpis.write(batch_id, aggregate_kpis(range_hours, ["category_name"]))

    def read(self) -> DataFrame:
        return self.kpis.read_last()


class WorkbookStream(StreamJob):
    """Appends the records of each incoming workbook to `work_items`, and its status to `file_report`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: FileSettings = DEFAULT_FILE_SETTINGS,
    ) -> None:
        super().__init__(output)
        self.spark, self.settings = spark, settings
        self.work_items = BatchTable(spark, output, "work_items", _WORK_ITEMS_SCHEMA)
        self.file_report = BatchTable(spark, output, "file_report", _FILE_REPORT_SCHEMA)

    def load(self, data_dir: str) -> DataFrame:
        """Ingest new raw files from `<data_dir>/workbook_files` if that directory exists, else from the table of that name.

        File streams skip empty and hidden files, so each run reports those in `unlisted_file_report`.
        """
        root = posixpath.join(data_dir, "workbook_files")
        if not is_directory(self.spark, root):
            return self.catch_up(
                with_null_problem(
                    stream_table(self.spark, data_dir, "workbook_files", self.output)
                )
            )
        skipped = parse_workbooks(
            find_skipped_files(self.spark, root, root), self.settings
        )
        write_table(
            inspect_workbooks(skipped, self.settings),
            self.output,
            "unlisted_file_report",
        )
        return self.catch_up(stream_raw_files(self.spark, root))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        chunks = checkpoint(parse_workbooks(batch, self.settings))
        self.file_report.write(batch_id, inspect_workbooks(chunks, self.settings))
        self.work_items.write(batch_id, read_workbook_records(chunks, self.settings))

    def read(self) -> DataFrame:
        return self.work_items.read_all()
