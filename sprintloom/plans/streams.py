"""Streaming jobs that process all available input and stop. Reruns with the same `output` process only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from sprintloom.functions.numbers import sum_or_zero
from sprintloom.jobs.classification import (
    has_model,
    load_model,
    store_model,
    train_model,
)
from sprintloom.learning.forest import DEFAULT_FOREST, ForestSettings
from sprintloom.session import resolve_output_dir
from sprintloom.sources.layouts import DEFAULT_FILE_SETTINGS, FileSettings
from sprintloom.sources.tables import read_stop_words, read_table
from sprintloom.streaming.requests import ScoringStream, WordCountStream
from sprintloom.streaming.snapshots import CategoryLoadStream, DailyHoursStream
from sprintloom.streaming.stream_job import stream_table
from sprintloom.streaming.work_items import TaskKpiStream, WorkbookStream


def stream_snapshot_daily_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append to the daily hours table as snapshots arrive, avoiding a full rebuild."""
    job = DailyHoursStream(
        read_table(spark, data_dir, "sprints"), resolve_output_dir(spark, output)
    )
    return job.catch_up(stream_table(spark, data_dir, "block_snapshots", job.output))


def stream_category_daily_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily load per category. A re-exported block replaces its previous hours."""
    job = CategoryLoadStream(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "block_snapshots", job.output))


def stream_task_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the task KPIs per category as tasks arrive."""
    job = TaskKpiStream(spark, resolve_output_dir(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "dev_tasks", job.output))


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: FileSettings = DEFAULT_FILE_SETTINGS,
) -> DataFrame:
    """Ingest each workbook exactly once, and summarise the loaded records per sprint."""
    items = WorkbookStream(spark, resolve_output_dir(spark, output), files).load(
        data_dir
    )
    effort = col("time_spent_value")
    return items.groupBy("dataset", "sprint_id").agg(
        count("*").alias("n_records"),
        count_distinct("file_id").alias("n_files"),
        sum_or_zero(when(effort > 0, effort)).alias("total_effort"),
    )


def stream_class_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the content word counts per class as requests arrive."""
    job = WordCountStream(
        read_stop_words(spark, data_dir), resolve_output_dir(spark, output)
    )
    return job.catch_up(stream_table(spark, data_dir, "feature_requests", job.output))


def stream_followup_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Score incoming unlabelled requests. The first run trains and saves the model, and later runs reuse it."""
    stop_words = read_stop_words(spark, data_dir)
    output = resolve_output_dir(spark, output)
    if not has_model(spark, output):
        store_model(
            spark,
            train_model(
                read_table(spark, data_dir, "feature_requests"), stop_words, forest
            ),
            output,
        )
    job = ScoringStream(load_model(spark, output), stop_words, output)
    return job.catch_up(stream_table(spark, data_dir, "feature_requests", output))
